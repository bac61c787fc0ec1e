count(*) FILTER (events NOT IN ('walk', 'intent_walk', 'hit_by_pitch', 'sac_bunt', 'sac_fly', 'catcher_interf'))
    AS at_bats,
count(*) FILTER (events IN ('single', 'double', 'triple', 'home_run')) AS hits,
count(*) FILTER (events = 'single') AS singles,
count(*) FILTER (events = 'double') AS doubles,
count(*) FILTER (events = 'triple') AS triples,
count(*) FILTER (events = 'home_run') AS home_runs,
count(*) FILTER (events IN ('walk', 'intent_walk')) AS walks,
count(*) FILTER (events IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
count(*) FILTER (events = 'sac_fly') AS sac_flies

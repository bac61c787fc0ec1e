sum(COLUMNS('^(plate_appearances|at_bats|hits|singles|doubles|triples|home_runs|walks|strikeouts|sac_flies)$'))::BIGINT

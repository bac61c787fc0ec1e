-- Every history line in the ten counts, up to 2019.
SELECT playerid, yearid::SMALLINT AS season, stint, teamid AS team, ab + bb + hbp + sf + sh AS plate_appearances,
    ab AS at_bats, h AS hits, greatest(h - h2 - h3 - hr, 0) AS singles, h2 AS doubles, h3 AS triples, hr AS home_runs,
    bb AS walks, so AS strikeouts, sf AS sac_flies
FROM (
    SELECT playerid, yearid, stint, teamid, coalesce(COLUMNS('^(ab|h|h2|h3|hr|bb|so|hbp|sh|sf)$'), 0) FROM hist_batting
)
WHERE yearid BETWEEN 1871 AND 2019

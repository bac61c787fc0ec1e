SELECT playerid,
    CASE WHEN namefirst <> '' AND namelast <> '' THEN namefirst || ' ' || namelast
         WHEN namefirst || namelast <> '' THEN namefirst || namelast
         ELSE playerid END AS player_name
FROM (
    SELECT playerid, regexp_replace(coalesce(COLUMNS('^name'), ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM hist_people
)

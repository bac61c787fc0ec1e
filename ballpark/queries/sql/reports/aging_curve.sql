WITH league AS (
    SELECT season, ${rates} FROM (SELECT season, ${summed_counts} FROM hist_player_seasons GROUP BY season)
),
played AS (
    SELECT playerid, season, plate_appearances AS turns, s.ops - league.ops AS relative
    FROM hist_player_seasons s JOIN league USING (season) WHERE plate_appearances > 0
)
SELECT *, sum(ops_change) OVER (ORDER BY age) AS cumulative_change
FROM (
    SELECT b.season - birthyear AS age, count(*) AS pairs,
        weighted_avg(b.relative - a.relative, 2 * a.turns * b.turns / (a.turns + b.turns)) AS ops_change
    FROM played a JOIN played b ON a.playerid = b.playerid AND b.season = a.season + 1
    JOIN hist_people p ON p.playerid = a.playerid
    WHERE birthyear IS NOT NULL GROUP BY 1
)

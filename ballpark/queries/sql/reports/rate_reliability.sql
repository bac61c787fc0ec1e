WITH played AS (
    UNPIVOT (SELECT * FROM player_season_metrics WHERE plate_appearances > 0)
    ON avg, obp, slg, ops, bb_rate, k_rate, k_bb_ratio, iso, xbh_rate, hr_rate, bb_minus_k_rate, babip, contact_rate,
        runs_created
    INTO NAME rate VALUE reading
),
paired AS (
    SELECT a.source_system, a.rate, a.reading AS x, b.reading AS y,
        2 * a.plate_appearances * b.plate_appearances / (a.plate_appearances + b.plate_appearances) AS w
    FROM played a JOIN played b
        ON a.batter = b.batter AND a.source_system = b.source_system AND a.rate = b.rate AND b.season = a.season + 1
),
centered AS (
    SELECT *, x - sum(w * x) OVER alike / sum(w) OVER alike AS dx, y - sum(w * y) OVER alike / sum(w) OVER alike AS dy
    FROM paired WINDOW alike AS (PARTITION BY source_system, rate)
)
SELECT source_system, rate, count(*) AS pairs,
    if(min(x) < max(x) AND min(y) < max(y), sum(w * dx * dy) / sqrt(sum(w * dx * dx) * sum(w * dy * dy)), NULL)
        AS correlation,
    if(min(x) < max(x) AND min(y) < max(y), sum(w * dx * dy) / sum(w * dx * dx), NULL) AS slope
FROM centered GROUP BY source_system, rate

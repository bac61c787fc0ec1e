-- The feed and the later download in the working columns, with where and when each row arrived.
SELECT origin.download AS download, origin.fetched_at AS fetched_at, origin.raw AS raw, ${working_columns}
FROM (
    SELECT ${readable_numbers}
    FROM (
        SELECT *,
            {'download': download, 'fetched_at': fetched_at, 'raw': [zone, release_speed, launch_speed]} AS origin,
            year(window_start)::SMALLINT AS season,
            strftime(window_start, '%m') AS month,
            if(inning_topbot = 'Top', away_team, home_team) AS batting_team
        FROM (SELECT *, 'feed' AS download FROM pitch_feed UNION ALL SELECT *, 'refetch' FROM pitch_refetch)
    )
)

SELECT *, DATE '2015-01-01' AS window_start_date, DATE '2019-08-18' AS window_end_date,
    concat_ws(',',
        if(EXISTS (FROM hist_batting_lines) OR EXISTS (FROM manager_season_metrics), 'lahman', NULL),
        if(EXISTS (FROM pitch_feed), 'statcast', NULL)
    ) AS datasets
FROM publish_snapshot

SELECT * FROM (
    SELECT game_pk, at_bat_number, pitch_number, season, month, concat_ws(',',
        if(balls IN (0, 1, 2, 3) AND strikes IN (0, 1, 2) AND outs_when_up IN (0, 1, 2), NULL, 'bad_count'),
        if(game_date IS NULL, 'bad_date', NULL),
        if(game_pk IS NULL OR at_bat_number IS NULL OR pitch_number IS NULL, 'incomplete_key', NULL),
        if(batter IS NULL, 'no_batter', NULL),
        if(batting_team IS NULL, 'no_team', NULL),
        if(strftime(game_date, '%Y%m') <> season || month, 'outside_window', NULL),
        if(count(game_pk || '' || at_bat_number || pitch_number)
            OVER (PARTITION BY game_pk, at_bat_number, pitch_number) > 1,
           'repeated_key', NULL),
        if(list_count(raw) > list_count([zone, release_speed, launch_speed]), 'unreadable_number', NULL)
    ) AS reasons
    FROM delivered_pitches WHERE download = 'feed'
) WHERE reasons <> ''

WITH totals AS (
    SELECT batter AS who, ${career_totals}, ${summed_counts} FROM refreshed_player_seasons GROUP BY batter
),
careers AS (SELECT who, ${career_line} FROM (SELECT *, ${rates} FROM totals))
SELECT who::VARCHAR AS batter, player_name, careers.* EXCLUDE (who)
FROM careers JOIN (
    SELECT batter AS named, player_name FROM refreshed_pitches
    QUALIFY row_number() OVER (PARTITION BY batter ORDER BY ${last_played_first}) = 1
) ON named IS NOT DISTINCT FROM who

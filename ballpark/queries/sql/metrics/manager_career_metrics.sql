SELECT *, career_wins - career_losses AS career_games_above_500,
    if(career_games > 0, career_wins / career_games, 0) AS career_win_pct,
    dense_rank() OVER (ORDER BY career_wins DESC) AS career_wins_rank, 'lahman' AS source_system
FROM (
    SELECT manager_id, manager_name, count(DISTINCT season) AS seasons,
        sum(COLUMNS('^(teams_managed|games|wins|losses)$'))::BIGINT AS 'career_\0'
    FROM manager_season_metrics GROUP BY manager_id, manager_name
)

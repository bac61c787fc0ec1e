SELECT who AS team, ${career_line}
FROM (
    SELECT *, ${rates}
    FROM (SELECT team AS who, ${career_totals}, ${summed_counts} FROM feed_team_seasons GROUP BY team)
)

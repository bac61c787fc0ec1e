SELECT stand, pitch_type, cell_x, cell_z, plate_appearances AS pitches, at_bats, hits, avg, slg
FROM (
    SELECT *, ${rates}
    FROM (
        SELECT stand, pitch_type, least(greatest(floor(4 * plate_x::DOUBLE), -12), 11)::INT AS cell_x,
            least(greatest(floor(4 * plate_z::DOUBLE), 0), 23)::INT AS cell_z, count(*) AS plate_appearances,
            ${outcome_counts}
        FROM normalize_pitches WHERE plate_x IS NOT NULL AND plate_z IS NOT NULL GROUP BY ALL
    )
)

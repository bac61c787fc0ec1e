SELECT if(player_ids_in_output > 0, COLUMNS(*), 0)
FROM (
    SELECT (SELECT count(*) FROM id_mapping) AS mapping_file_rows,
        (SELECT count(DISTINCT playerid) FROM id_mapping) AS mapping_file_player_ids,
        (
            SELECT count(playerid)
            FROM (SELECT playerid FROM crosswalk_lines GROUP BY 1 HAVING count(DISTINCT mapped_batter) > 1)
        )
            AS ambiguous_player_ids,
        count(*) AS player_ids_in_output,
        count(mapped_batter) AS mapped_player_ids_in_output,
        count(*) - count(mapped_batter) AS unmapped_player_ids_in_output
    FROM (SELECT DISTINCT playerid FROM hist_batting_lines) LEFT JOIN resolve_id_mapping USING (playerid)
)

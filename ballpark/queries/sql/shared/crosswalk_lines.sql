SELECT playerid,
    nullif(regexp_replace(regexp_replace(key_mlbam, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '^([0-9]+)\.0$',
        '\1'), '')
        AS mapped_batter,
    line_no
FROM id_mapping

-- Versions of complete keys, numbered from the newest: within their download, and over both downloads.
SELECT * EXCLUDE (raw, fetched_at),
    row_number() OVER (PARTITION BY download, game_pk, at_bat_number, pitch_number ORDER BY ${version_order})
        AS in_download,
    row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY ${version_order}) AS overall
FROM delivered_pitches
WHERE game_pk IS NOT NULL AND at_bat_number IS NOT NULL AND pitch_number IS NOT NULL

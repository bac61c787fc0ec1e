SELECT dataset_prefix, coalesce(runs, 0) AS complete_runs, snapshot_id, manifest_path, detail_path,
    if(regexp_full_match(mark, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(mark AS DATE), NULL) AS high_water_mark
FROM (SELECT DISTINCT dataset_prefix FROM run_manifests)
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY dataset_prefix) AS runs, body ->> '$.outputs.detail.path' AS detail_path,
        coalesce(nullif(body ->> '$.source.window_end_date', ''), left(body ->> '$.generated_at_utc', 10)) AS mark
    FROM complete_manifests
    QUALIFY row_number() OVER (PARTITION BY dataset_prefix ORDER BY snapshot_id DESC, manifest_path DESC) = 1
) USING (dataset_prefix)

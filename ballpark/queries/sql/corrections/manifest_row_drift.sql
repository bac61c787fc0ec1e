SELECT *, detail_rows - previous_rows AS row_change, coalesce(row_change < 0, false) AS shrank
FROM (
    SELECT manifest_path, dataset_prefix, snapshot_id, (body ->> '$.outputs.detail.rows')::BIGINT AS detail_rows,
        lag(detail_rows) OVER (PARTITION BY dataset_prefix ORDER BY snapshot_id, manifest_path) AS previous_rows
    FROM complete_manifests
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '$.outputs.detail.rows') IN ('BIGINT', 'UBIGINT') END
)

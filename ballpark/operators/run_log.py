"""Query run history from the table of run manifests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ballpark.functions.coercion import parse_iso_date_sql


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Extract ``is_complete`` and the fields that jobs rely on. An interrupted run leaves no valid JSON object."""

    def field_sql(path: str, data_type: str = "string") -> str:
        return f"try_variant_get(document, '$[0].{path}', '{data_type}')"

    high_water_mark_sql = f"coalesce(nullif({field_sql('source.window_end_date')}, ''), left({field_sql('generated_at_utc')}, 10))"
    row_count_path = "outputs.detail.rows"
    is_object = "startswith(schema_of_variant(variant_get(document, '$[0]')), 'OBJECT')"
    # Spark ignores trailing text after a JSON value. Detect it with a sentinel that must be the second array element.
    return manifests.selectExpr(
        "*", """try_parse_json(concat('[', body, ',"', md5(body), '"]')) AS document"""
    ).selectExpr(
        "dataset_prefix",
        "snapshot_id",
        "manifest_path",
        f"coalesce(try_variant_get(document, '$[1]', 'string') = md5(body) AND {is_object}, false) AS is_complete",
        f"{field_sql('outputs.detail.path')} AS detail_path",
        f"IF(schema_of_variant({field_sql(row_count_path, 'variant')}) = 'BIGINT', {field_sql(row_count_path, 'bigint')}, NULL) AS detail_rows",
        f"{parse_iso_date_sql(high_water_mark_sql)} AS high_water_mark",
    )


def latest_runs(manifests: DataFrame) -> DataFrame:
    """Return each dataset's complete run count and latest complete run. Null fields never fall back to older runs."""
    run_cols = ("snapshot_id", "manifest_path", "detail_path", "high_water_mark")
    return (
        parse_manifests(manifests)
        .groupBy("dataset_prefix")
        .agg(
            expr("count_if(is_complete) AS complete_runs"),
            expr(
                f"max(struct({', '.join(run_cols)})) FILTER (WHERE is_complete) AS newest"
            ),
        )
        .selectExpr("dataset_prefix", "complete_runs", "newest.*")
    )


def high_water_mark(manifests: DataFrame, dataset: str) -> date | None:
    """Return the date a dataset is loaded through according to its latest complete run, or None if unavailable."""
    latest = latest_runs(manifests.filter(col("dataset_prefix") == dataset)).first()
    return latest.high_water_mark if latest else None


def row_drift(manifests: DataFrame) -> DataFrame:
    """Compare each run's pitch row count with the previous run's, flagging snapshots that shrank."""
    return (
        parse_manifests(manifests)
        .filter("is_complete AND detail_rows IS NOT NULL")
        .selectExpr(
            "manifest_path",
            "dataset_prefix",
            "snapshot_id",
            "detail_rows",
            "lag(detail_rows) OVER (PARTITION BY dataset_prefix ORDER BY snapshot_id, manifest_path) AS previous_rows",
        )
        .selectExpr(
            "*",
            "detail_rows - previous_rows AS row_change",
            "coalesce(row_change < 0, false) AS shrank",
        )
    )

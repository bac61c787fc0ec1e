"""SparkSession factory with recommended settings. The jobs also run on any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so have Spark fall back to smaller generated methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Clean up unreferenced checkpoints so that iterative jobs do not fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def create_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit`` or from ``settings``."""
    return (
        SparkSession.builder.appName("ballpark")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )

"""SparkSession factory with defaults tuned for these jobs. Any other session works too."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training epochs and micro-batches repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording a Python call site for every expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("wickline").config(
        map=SETTINGS | (overrides or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()

"""SparkSession setup with default configuration for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Let Spark delete its checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for every column takes longer than building the query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Keep Arrow batches of high-dimensional vectors small enough to fit in the CPU cache.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shared directory come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_CONFIG | dict(settings or {})
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark

"""SparkSession factory with default configuration tuned for these jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Backfills explode rows after the last shuffle, so even small shuffles need parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallyloom", conf: dict[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``DEFAULT_SPARK_CONF`` and any overrides in ``conf``.

    Results never depend on the defaults, so any other session works too.
    """
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=DEFAULT_SPARK_CONF | (conf or {})).getOrCreate()

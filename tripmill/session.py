"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column takes longer than planning a small report.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set the master and any tuning via ``extra_conf`` or spark-submit."""
    conf = DEFAULT_SPARK_CONF | (extra_conf or {})
    return SparkSession.builder.appName("tripmill").config(map=conf).getOrCreate()

"""SparkSession configuration for the CLI and tests."""

from pyspark.sql import SparkSession

SPARK_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamp encoding has no statistics, which prevents data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep per-key streaming state on executor disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "logflow") -> SparkSession.Builder:
    """Return a session builder with defaults tuned for these jobs. None of them affect results."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_DEFAULTS)

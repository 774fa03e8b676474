"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods larger than this, so skip whole-stage codegen for those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs that repeat the same plans across runs or micro-batches exceed the default cache size of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The default INT96 timestamps have no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("placeflow").config(
        map=SPARK_CONFIG | (config_overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()

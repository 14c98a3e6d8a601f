"""SparkSession builders and default Spark configuration for the jobs."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Streaming state is retained for the whole late-data window, so it is too large for the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SESSION_SETTINGS = {
    **_ROCKSDB_STATE_SETTINGS,
    # AQE chooses broadcast joins from runtime sizes and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh compiles several hundred classes, which the default cache would keep evicting.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to `spark-submit`."""
    builder = SparkSession.builder.appName("tillhouse")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def build_streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Return a copy of the session that uses the RocksDB state store for streaming queries.

    `state_partitions` sets the shuffle partition count, which permanently fixes a query's number
    of state stores when it first starts.
    """
    settings = {**spark.conf.getAll, **_ROCKSDB_STATE_SETTINGS}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    session = spark.newSession()
    for key, value in settings.items() - session.conf.getAll.items():
        # A reused session also lists application-level settings, which cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session

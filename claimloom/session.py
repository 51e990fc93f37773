"""SparkSession setup and library-specific configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SMALL_TABLE_BYTES_CONF = "spark.claimloom.smallTableBytes"
HOT_KEY_ROWS_CONF = "spark.claimloom.hotKeyRows"
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing column expression call sites and rendering full plans for the Spark UI both add planning time.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many short stages overflow the default codegen cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries keep state for every claim, which does not fit in the JVM heap.
    STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER_CLASS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. All jobs also run in any other session."""
    builder = SparkSession.builder.appName("claimloom").config(
        map={**_SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the maximum stored size, in bytes, at which a table may be broadcast and skips hot key detection."""
    return int(spark.conf.get(SMALL_TABLE_BYTES_CONF, str(10 * 1024 * 1024)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is never worth splitting across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

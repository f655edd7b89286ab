"""SparkSession factories for the CLI and local runs."""

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs that process many loads reuse the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_cluster_session() -> SparkSession:
    """Create a session that takes its master, memory and parallelism from ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger").config(map=_DEFAULT_CONF)
    return builder.config(
        "spark.sql.streaming.stateStore.providerClass", _ROCKSDB_STATE_STORE
    ).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session sized for one machine; ``settings`` override the defaults."""
    local_conf = {
        "spark.driver.memory": memory,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("skyledger")
    return builder.config(
        map=_DEFAULT_CONF | local_conf | (settings or {})
    ).getOrCreate()

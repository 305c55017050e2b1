"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from factorpanel.runtime import is_local

APPLICATION_SETTINGS = {
    "spark.app.name": "factorpanel",
    "spark.ui.enabled": "false",
    # Let Spark clean up an iterative job's checkpoints once later iterations supersede them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Facts and closing prices compress to a few bytes per row, so use smaller input splits.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.files.openCostInBytes": "512k",
    # Collected lists are short (the years of one line item), so delay the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Streams never drop late rows, so their state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code for reuse, including across sessions cloned by streaming and caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a Spark session, with ``settings`` overriding all other configuration.

    Cluster settings and ``spark-submit --conf`` also take precedence over :data:`SQL_DEFAULTS`.
    """
    app_settings = {**APPLICATION_SETTINGS, **(settings or {})}
    sc = SparkContext.getOrCreate(SparkConf().setAll(app_settings.items()))
    defaults, conf = dict(SQL_DEFAULTS), sc.getConf()
    if is_local(sc):
        # Streams keep state files per partition, and the default 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_defaults = {
        name: value for name, value in defaults.items() if not conf.contains(name)
    }
    return SparkSession.builder.config(map=unset_defaults).getOrCreate()

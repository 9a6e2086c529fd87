"""Spark session setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that only take effect at session startup.
STARTUP_CONFIG = {
    "spark.app.name": "paytally",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single audit overflows the default codegen cache, and streaming runs the audit repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RUNTIME_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a large employer, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keys and amounts compress well, so file size alone underestimates a table's broadcast size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Late rows are never dropped, so streaming state is unbounded. Keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(config_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session. ``config_overrides`` and cluster settings override ``RUNTIME_CONFIG``."""
    spark = SparkSession.builder.config(
        map={**STARTUP_CONFIG, **(config_overrides or {})}
    ).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for key, value in RUNTIME_CONFIG.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark

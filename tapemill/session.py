"""Spark session creation and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, TIMESTAMP_MICROS has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Objects with duplicate keys are still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streams checkpoint intermediate DataFrames in every batch, so let Spark clean up the files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Each batch runs many small queries. Reduce the per-query overhead of capturing Python call
    # sites, formatting plans for the Spark UI and recompiling generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tapemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily override the shuffle partition count. Streams started in the block keep it."""
    conf_key = "spark.sql.shuffle.partitions"
    original_count = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_count)

"""Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Whole-stage codegen handles all of a row's columns in one method. For full impression rows
# the JVM JIT-compiles that method late or never, so limit it to stages with fewer columns.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "40"}

# AQE coalesces shuffle partitions to at least 1 MB even if that leaves cores idle, but 1 MB of
# compressed log text takes about half a second to parse. Large loads are not affected.
PARSING_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k"}

RECOMMENDED_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    # Full explain output for wide plans and per-column call site capture slow down planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A load generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keyed state covers the full history, so keep it on disk and checkpoint only per-batch changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which the library does not require."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("adweir").config(map=merged_settings).getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

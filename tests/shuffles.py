"""Helpers for measuring how many rows a job shuffles."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from adweir.session import temporary_settings
from adweir.sources import parquet

_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def capture_shuffle_row_counts(spark: SparkSession) -> Iterator[list[int]]:
    """Count rows per shuffle for writes in a ``with`` block, with AQE and auto-broadcast off."""
    counts, original_write = [], parquet.write

    def measure_and_write(df: DataFrame, *args, **kwargs) -> None:
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        counts.extend(_iter_exchange_row_counts(plan))
        original_write(df, *args, **kwargs)

    with temporary_settings(spark, _STATIC_PLAN_CONF), patch.object(
        parquet, "write", measure_and_write
    ):
        yield counts


def _iter_exchange_row_counts(plan) -> Iterator[int]:
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    for index in range(plan.children().size()):
        yield from _iter_exchange_row_counts(plan.children().apply(index))

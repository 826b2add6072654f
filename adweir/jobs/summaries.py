"""Summary tables refreshed incrementally on each merge into the impression table.

Only the hours affected by a merge are recomputed from the merged rows. Subtracting replaced rows
from running sums would be cheaper, but floating-point sums would drift and a single infinite
value would permanently corrupt an hour's total.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, when

from adweir.operators.reports import hourly_totals
from adweir.sources.store import Transaction, Store, Table
from adweir.sources.tables import BUYER_HOURS, BUYER_TOTALS, HOURLY_TOTALS, IMPRESSIONS


def enable_hourly_totals(store: Store) -> None:
    """Materialize record counts and revenue per hour. Subsequent merges keep them up to date."""
    _initialize_summary(store, HOURLY_TOTALS)


def enable_buyer_totals(store: Store) -> None:
    """Materialize record counts and revenue per buyer. Subsequent merges keep them up to date."""
    _initialize_summary(store, BUYER_HOURS)


def list_summary_tables(txn: Transaction) -> list[Table]:
    """Return the hourly summary tables enabled in this store."""
    return [table for table in (HOURLY_TOTALS, BUYER_HOURS) if txn.has(table)]


def refresh_hourly_summaries(
    txn: Transaction, days: Collection[str], hours: Collection[int | None]
) -> None:
    """Recompute the given hours in every summary table, reading only their day partitions.

    ``hours`` contains epoch hours, with None representing rows that have a null timestamp.
    """
    if not hours:
        return
    for table in list_summary_tables(txn):
        is_stale = _is_in_hours(hours)
        recomputed_df = _aggregate_hourly(txn.read(IMPRESSIONS, days), table).filter(
            is_stale
        )
        _write_summary(
            txn, table, txn.read(table).filter(~is_stale).unionByName(recomputed_df)
        )


def rebuild_summaries(txn: Transaction) -> None:
    """Fully recompute every summary table, as required after overwriting the impression table."""
    for table in list_summary_tables(txn):
        _write_summary(txn, table, _aggregate_hourly(txn.read(IMPRESSIONS), table))


def _initialize_summary(store: Store, table: Table) -> None:
    with store.transaction() as txn:
        txn.create(IMPRESSIONS)
        if not txn.has(table):
            _write_summary(txn, table, _aggregate_hourly(txn.read(IMPRESSIONS), table))


def _aggregate_hourly(df: DataFrame, table: Table) -> DataFrame:
    return hourly_totals(df, by=["buyer"] if table == BUYER_HOURS else [])


def _is_in_hours(hours: Collection[int | None]) -> Column:
    hour_literals = ", ".join("NULL" if hour is None else str(hour) for hour in hours)
    is_listed = expr(f"(unix_date(day) * 24L + hour IN ({hour_literals})) IS TRUE")
    return when(isnull("day"), None in hours).otherwise(is_listed)


def _write_summary(txn: Transaction, table: Table, totals_df: DataFrame) -> None:
    txn.replace(table, totals_df.hint("rebalance"))
    if table == BUYER_HOURS:
        aggregations = [
            F.sum("record_count").alias("record_count"),
            F.sum("total_backfill_revenue").alias("total_revenue"),
        ]
        txn.replace(
            BUYER_TOTALS, txn.read(BUYER_HOURS).groupBy("buyer").agg(*aggregations)
        )

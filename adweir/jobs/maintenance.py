"""Table maintenance jobs: create, append, overwrite, compact and export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from adweir.jobs import summaries
from adweir.jobs.upsert import compact_small_files
from adweir.operators.duplicates import count_key_violations
from adweir.operators.ordering import sort_newest_first
from adweir.sources import parquet
from adweir.sources.store import Store, Table
from adweir.sources.tables import IMPRESSIONS


@dataclass(frozen=True)
class KeyCheckResult:
    """Counts of input rows, null-key rows and duplicate keys from a primary key check."""

    offered_rows: int
    null_key_rows: int
    repeated_keys: int


class PrimaryKeyViolationError(Exception):
    """Raised when input rows have null or duplicate primary keys."""

    def __init__(self, check: KeyCheckResult):
        super().__init__(
            f"{check.null_key_rows} rows have a null in the key; {check.repeated_keys} keys repeat"
        )
        self.check = check


def create_table(store: Store, table: Table) -> None:
    """Create an empty table from its declared schema if it does not exist."""
    with store.transaction() as txn:
        txn.create(table)


def append_rows(store: Store, table: Table, df: DataFrame) -> None:
    """Append rows by column name without key checks. Reject batches with unknown columns."""
    if table.name == IMPRESSIONS.name:
        raise ValueError(f"{table.name} holds one row per key; merge into it instead")
    with store.transaction() as txn:
        txn.append(table, df)


def replace_impressions(store: Store, df: DataFrame) -> KeyCheckResult:
    """Overwrite the impression table, or raise ``PrimaryKeyViolationError`` and change nothing.

    The primary key is validated on the staged copy, which is exactly what readers would see.
    """
    with store.transaction() as txn:
        txn.replace_days(IMPRESSIONS, df.drop("received_at"))
        check = KeyCheckResult(
            **count_key_violations(txn.read(IMPRESSIONS)).first().asDict()
        )
        if check.null_key_rows or check.repeated_keys:
            raise PrimaryKeyViolationError(check)
        summaries.rebuild_summaries(txn)
    return check


def compact(store: Store, table: Table) -> None:
    """Compact a table's small files into fewer, evenly sized files."""
    with store.transaction() as txn:
        if table == IMPRESSIONS:
            compact_small_files(txn, beyond=0)
        else:
            txn.compact(table, beyond=0)


def export_newest_first(impressions_df: DataFrame, path: str) -> DataFrame:
    """Export numbered impressions to a new directory, sorted newest first in file name order."""
    sorted_df = sort_newest_first(impressions_df)
    parquet.write(sorted_df, path)
    return parquet.read(impressions_df.sparkSession, [path], sorted_df.schema)

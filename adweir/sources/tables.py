"""Definitions of the tables that jobs maintain in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import MapType

from adweir.schema import (
    BIGINT,
    COLUMN_TYPES,
    DATE,
    DELIVERY_SCHEMA,
    DOUBLE,
    INT,
    LEDGER_SCHEMA,
    RAW_FIELDS,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from adweir.sources.store import Snapshot, Store, Table

# One row per impression. Streams break ties by received_at, so it is stored for the rows they
# write. For all other rows it is null, which sorts as earliest.
IMPRESSIONS = Table("ad_data", DELIVERY_SCHEMA, widens=True)

# Base names of the files that have already been processed.
LEDGER = Table("processed_files", LEDGER_SCHEMA)

# The processing outcome of each inspected file.
FILE_REPORTS = Table(
    "file_reports",
    struct_of(
        source_file=TEXT,
        uploaded_at=TIMESTAMP,
        status=TEXT,
        problem=TEXT,
        missing_columns=TEXT,
        unknown_columns=TEXT,
        record_count=BIGINT,
    ),
)

# Raw log records with string fields, before casting and validation.
TEXT_RECORDS = Table(
    "text_records",
    struct_of(
        source_file=TEXT, row_no=BIGINT, format=TEXT, **dict.fromkeys(RAW_FIELDS, TEXT)
    ),
)

# Malformed lines from JSON Lines files. row_no is the line number.
MALFORMED_LINES = Table(
    "broken_lines", struct_of(source_file=TEXT, row_no=BIGINT, line=TEXT)
)

# Raw records that failed validation, with a map of their original field values.
QUARANTINE = Table(
    "quarantine",
    struct_of(
        source_file=TEXT,
        row_no=BIGINT,
        reasons=TEXT,
        bad_columns=TEXT,
        original=MapType(TEXT, TEXT),
    ),
)

# Records that passed validation, cast to their column types but not deduplicated.
CLEAN_RECORDS = Table(
    "clean_records", struct_of(source_file=TEXT, row_no=BIGINT, **COLUMN_TYPES)
)

# Typed records that could not be merged because part of their key is null.
KEYLESS_RECORDS = Table("keyless_records", DELIVERY_SCHEMA)

# Aggregate reports, updated as batches are merged.
HOURLY_TOTALS = Table(
    "hourly_totals",
    struct_of(day=DATE, hour=INT, record_count=BIGINT, total_backfill_revenue=DOUBLE),
)
BUYER_HOURS = Table(
    "buyer_hours",
    struct_of(
        day=DATE,
        hour=INT,
        buyer=TEXT,
        record_count=BIGINT,
        total_backfill_revenue=DOUBLE,
    ),
)
BUYER_TOTALS = Table(
    "buyer_totals", struct_of(buyer=TEXT, record_count=BIGINT, total_revenue=DOUBLE)
)

APPEND_ONLY_TABLES = (
    LEDGER,
    FILE_REPORTS,
    TEXT_RECORDS,
    MALFORMED_LINES,
    QUARANTINE,
    CLEAN_RECORDS,
    KEYLESS_RECORDS,
)
ALL_TABLES = (
    IMPRESSIONS,
    *APPEND_ONLY_TABLES,
    HOURLY_TOTALS,
    BUYER_HOURS,
    BUYER_TOTALS,
)


def read_impressions(source: Store | Snapshot) -> DataFrame:
    """Read the impression table's public columns: the 46 declared ones and any added later."""
    return source.read(IMPRESSIONS).drop("received_at")


def bootstrap_from_existing(
    store: Store, table_path: str | None = None, ledger_path: str | None = None
) -> Store:
    """Register an existing impression table and ledger, skipping any the store already has."""
    txn = store.begin()
    if table_path:
        txn.adopt(IMPRESSIONS, table_path, optional=["received_at"])
    if ledger_path:
        txn.adopt(LEDGER, ledger_path)
    txn.publish()
    return store

"""Tests for the load job, using local buckets. The invalid files and records are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from adweir.jobs import load
from adweir.jobs.load import run_load
from adweir.sources import parquet
from adweir.sources.tables import FILE_REPORTS, LEDGER, QUARANTINE, read_impressions
from tests.compare import assert_same_rows, collect_rows
from tests.samples import to_csv_bytes, march_datetime, landing, make_text_record


def collect_keyparts(store) -> list[str]:
    return sorted(
        keypart
        for (keypart,) in collect_rows(read_impressions(store).select("keypart"))
    )


def test_uncommitted_staging_data_is_not_visible_and_is_cleaned_up(spark, store):
    load.stage_load(
        store.begin(),
        landing(spark, {"a.csv": to_csv_bytes([make_text_record("lost")])}),
    )
    assert store.obsolete()
    run_load(store, landing(spark, {"b.csv": to_csv_bytes([make_text_record("kept")])}))
    assert (collect_keyparts(store), store.obsolete()) == (["kept"], [])


def test_mark_files_processed_is_idempotent(spark, store):
    files_df = landing(spark, {"x/b": b"", "y/b": b"", "a": b""})
    load.mark_files_processed(store, files_df, march_datetime(1))
    load.mark_files_processed(store, files_df, march_datetime(2))
    assert_same_rows(
        store.read(LEDGER), [(1, "a", march_datetime(1)), (2, "b", march_datetime(1))]
    )
    assert store.versions() == [1]

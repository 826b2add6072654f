"""Test publishing, cleanup and maintenance of stored tables."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adweir.jobs import maintenance
from adweir.jobs.summaries import enable_hourly_totals
from adweir.schema import BIGINT, IMPRESSION_SCHEMA, LEDGER_SCHEMA, TEXT, struct_of
from adweir.session import temporary_settings
from adweir.sources import scratch
from adweir.sources.store import ConcurrentPublishError, Store, Table
from adweir.sources.tables import (
    HOURLY_TOTALS,
    IMPRESSIONS,
    bootstrap_from_existing,
    read_impressions,
)
from tests.compare import assert_same_rows, collect_rows
from tests.samples import march_datetime, make_df, make_impression, write_parquet

NUMBERS = Table("numbers", struct_of(id=BIGINT, name=TEXT))


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def replace(store: Store, row_count: int) -> None:
    with store.transaction() as txn:
        txn.replace(NUMBERS, store.spark.range(row_count))


def test_staged_rows_are_invisible_until_published(spark, store):
    replace(store, 1)
    txn = store.begin()
    txn.append(NUMBERS, spark.range(2))
    assert (txn.read(NUMBERS).count(), store.read(NUMBERS).count()) == (3, 1)
    txn.publish()
    assert store.read(NUMBERS).count() == 3


def test_failed_transaction_is_rolled_back(spark, store):
    replace(store, 1)
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace(NUMBERS, spark.range(5))
        raise ZeroDivisionError
    assert (store.read(NUMBERS).count(), store.versions(), store.obsolete()) == (
        1,
        [1],
        [],
    )


def test_stale_transaction_cannot_publish(spark, store):
    stale_txn = store.begin()
    replace(store, 1)
    replace(store, 2)
    stale_txn.replace(NUMBERS, spark.range(9))
    with pytest.raises(ConcurrentPublishError):
        stale_txn.publish()
    assert store.read(NUMBERS).count() == 2


def test_publish_fails_after_staged_files_are_cleaned_up(spark, store):
    txn = store.begin()
    txn.replace(NUMBERS, spark.range(9))
    store.clean()
    with pytest.raises(ConcurrentPublishError):
        txn.publish()


def test_retained_versions_are_readable_and_expired_versions_are_deleted(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), keep_versions=2)
    replace(store, 1)
    first_snapshot = store.snapshot()
    replace(store, 2)
    assert first_snapshot.read(NUMBERS).count() == 1
    replace(store, 3)
    assert store.versions() == [2, 3]
    assert not any(to_local_path(path).exists() for path in first_snapshot.paths())


def test_obsolete_files_from_other_runs_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    replace(store, 1)
    store_copy = Store(
        spark, str(shutil.copytree(to_local_path(store.root), tmp_path / "copy"))
    )
    existing_paths = {store_copy.version_file(1), *store_copy.snapshot().paths()}
    replace(store_copy, 2)
    assert set(store_copy.obsolete()) == existing_paths
    assert all(
        to_local_path(path).is_relative_to(tmp_path / "copy") for path in existing_paths
    )
    assert all(to_local_path(path).exists() for path in existing_paths)


def test_bootstrap_source_is_never_modified(spark, store, tmp_path):
    source = tmp_path / "old.parquet"
    write_parquet(source, [make_impression("a")], IMPRESSION_SCHEMA)
    original_bytes = source.read_bytes()
    bootstrap_from_existing(store, str(source))
    maintenance.replace_impressions(store, make_df(spark, [make_impression("b")]))
    bootstrap_from_existing(store, str(source))
    assert collect_rows(read_impressions(store).select("keypart")) == [("b",)]
    assert (source.read_bytes(), store.obsolete()) == (original_bytes, [])


def test_bootstrap_rejects_schema_mismatch(store, tmp_path):
    write_parquet(tmp_path / "ledger.parquet", [], LEDGER_SCHEMA)
    with pytest.raises(ValueError, match="does not fit ad_data"):
        bootstrap_from_existing(store, str(tmp_path / "ledger.parquet"))


def test_reading_missing_table_raises(store):
    with pytest.raises(LookupError):
        store.read(NUMBERS)


def test_append_matches_columns_by_name_and_create_is_idempotent(spark, store):
    maintenance.create_table(store, NUMBERS)
    assert store.read(NUMBERS).dtypes == [("id", "bigint"), ("name", "string")]
    maintenance.append_rows(store, NUMBERS, spark.sql("SELECT 'one' AS Name, 1 AS ID"))
    maintenance.create_table(store, NUMBERS)
    maintenance.append_rows(store, NUMBERS, spark.range(1))
    assert_same_rows(store.read(NUMBERS), [(1, "one"), (0, None)])


def test_append_rejects_unknown_column_before_writing(spark, store):
    with pytest.raises(ValueError, match="Unknown columns: colour"):
        maintenance.append_rows(
            store, NUMBERS, spark.sql("SELECT 1 AS id, 'red' AS colour")
        )
    assert not to_local_path(store.root).exists()


def test_compaction_merges_parts_and_preserves_rows(spark, store):
    for row_count in (1, 2, 3):
        maintenance.append_rows(store, NUMBERS, spark.range(row_count))
    rows_before = collect_rows(store.read(NUMBERS))
    maintenance.compact(store, NUMBERS)
    assert len(store.snapshot().parts(NUMBERS)) == 1
    assert_same_rows(store.read(NUMBERS), rows_before)


@pytest.mark.parametrize("keyparts", [["b", "b"], ["b", None]])
def test_replace_rejects_primary_key_violations(spark, store, keyparts):
    maintenance.replace_impressions(store, make_df(spark, [make_impression("a")]))
    with pytest.raises(maintenance.PrimaryKeyViolationError):
        maintenance.replace_impressions(
            store, make_df(spark, map(make_impression, keyparts))
        )
    assert collect_rows(read_impressions(store).select("keypart")) == [("a",)]
    assert store.obsolete() == []


def test_replace_recomputes_summary_tables(spark, store):
    enable_hourly_totals(store)
    maintenance.replace_impressions(
        store, make_df(spark, [make_impression("a", march_datetime(1, 5), revenue=2.0)])
    )
    assert collect_rows(store.read(HOURLY_TOTALS)) == [
        (march_datetime(1).date(), 5, 1, 2.0)
    ]


def test_cached_row_count_is_invalidated_when_table_changes(spark, store):
    with store.transaction() as txn:
        txn.replace_days(
            IMPRESSIONS, make_df(spark, [make_impression("a", march_datetime(2))])
        )
        txn.row_counts[IMPRESSIONS.name] = 99
    assert store.snapshot().count(IMPRESSIONS) == 99
    with store.transaction() as txn:
        txn.replace_days(IMPRESSIONS, make_df(spark, []))
    assert store.snapshot().count(IMPRESSIONS) == 0


def test_export_is_sorted_newest_first_across_files(spark, tmp_path):
    rows = [
        make_impression(
            f"{n:03}", march_datetime(1 + n % 3 * n % 20) if n % 7 else None
        )
        for n in range(300)
    ]
    multi_file_conf = {
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, multi_file_conf):
        maintenance.export_newest_first(make_df(spark, rows), str(tmp_path / "export"))
    files = sorted((tmp_path / "export").glob("*.parquet"))
    exported = pa.concat_tables(map(pq.read_table, files))
    expected = sorted(rows, key=lambda row: -row["time"].day if row["time"] else 0)
    assert len(files) == 12
    assert exported["position"].to_pylist() == list(range(1, 301))
    assert exported["keypart"].to_pylist() == [row["keypart"] for row in expected]


def test_scratch_folder_is_created_under_shared_folder(spark):
    shared_folder = to_local_path(scratch.get_shared_folder(spark))
    assert to_local_path(scratch.create_scratch_folder(spark, "test")).is_relative_to(
        shared_folder
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.adweir.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_folder(spark)

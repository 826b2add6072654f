"""Test streams across multiple micro-batches, with failures injected before and after publishing."""

from __future__ import annotations

import os
from dataclasses import replace

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from adweir.jobs.load import run_load
from adweir.jobs.summaries import enable_buyer_totals, enable_hourly_totals
from adweir.plans import merges_sql, records_sql, streams_sql
from adweir.sources import parquet, tables
from adweir.sources.bucket import list_bucket
from adweir.sources.dataset import SCHEMAS, Dataset
from adweir.sources.store import Store
from adweir.streaming import monitors
from adweir.streaming.loads import (
    build_file_stream,
    build_upsert_stream,
    build_validation_stream,
)
from adweir.streaming.runner import StoreStream
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import (
    to_csv_bytes,
    march_datetime,
    make_edge_case_tables,
    make_impression,
    make_text_record,
    write_dataset,
    write_files,
    write_parquet,
)


class StreamFeeder:
    """Feeds an edge-case table to a stream in three interleaved batches."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.rows = make_edge_case_tables()
        self.inbox.mkdir()
        self.data = Dataset(spark, write_dataset(folder / "data", **self.rows))
        self.duck = duckdb.connect()
        for table in SCHEMAS:
            self.duck.read_parquet(self.data.path(table)).create_view(table)

    def source(self, table: str):
        return parquet.stream(self.spark, str(self.inbox), SCHEMAS[table])

    def run(self, stream: StoreStream, table: str) -> None:
        """Feed all three batches, restarting the stream after each injected failure.

        The first batch fails before publishing. The second fails after publishing but before
        Spark commits it to the checkpoint.
        """
        for batch_index, publishes in enumerate([False, True, None]):
            write_parquet(
                self.inbox / f"{batch_index}.parquet",
                self.rows[table][batch_index::3],
                SCHEMAS[table],
            )
            if publishes is not None:
                _run_with_injected_failure(stream, publishes)
            stream.start().awaitTermination()
        assert stream.store.obsolete() == []


def _run_with_injected_failure(stream: StoreStream, publishes: bool) -> None:
    class FailAfterPublishStream(StoreStream):
        def _publish_batch(self, batch_df, batch_id):
            super()._publish_batch(batch_df, batch_id)
            raise OSError("made-up failure")

    def step_then_fail(txn, batch_df):
        stream.step(txn, batch_df)
        raise OSError("made-up failure")

    failing_stream = (
        FailAfterPublishStream(**vars(stream))
        if publishes
        else replace(stream, step=step_then_fail)
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        failing_stream.start().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path) -> StreamFeeder:
    return StreamFeeder(spark, tmp_path)


def test_table_and_summaries_are_unaffected_by_batching_and_restarts(feed, store):
    tables.bootstrap_from_existing(store, feed.data.path("ad_data"))
    enable_hourly_totals(store)
    enable_buyer_totals(store)
    feed.run(
        build_upsert_stream(feed.source("new_impressions"), store), "new_impressions"
    )
    assert_matches_sql(
        tables.read_impressions(store), feed.duck, merges_sql.MERGED_TABLE
    )
    hourly_df = store.read(tables.HOURLY_TOTALS)
    buyers_df = store.read(tables.BUYER_TOTALS)
    assert_matches_sql(hourly_df, feed.duck, streams_sql.MERGED_HOURLY_TOTALS)
    assert_matches_sql(buyers_df, feed.duck, streams_sql.MERGED_BUYER_TOTALS)


def test_new_pairs_are_emitted_exactly_once(feed, store):
    records_df = feed.source("new_impressions")
    history_df = feed.data.read("ad_data")
    feed.run(
        monitors.build_new_pair_stream(records_df, history_df, store), "new_impressions"
    )
    emitted_df = store.read(monitors.ANNOUNCED_PAIRS)
    assert_matches_sql(emitted_df, feed.duck, streams_sql.NEW_ADVERTISER_DEVICES)


def test_records_are_counted_exactly_once(feed, store, monkeypatch):
    monkeypatch.setattr(monitors, "_MOST_CHANGE_PARTS", 1)
    records_df = feed.source("new_impressions")
    history_df = feed.data.stream("ad_data", True)
    feed.run(
        monitors.build_duplicate_count_stream(records_df, history_df, store),
        "new_impressions",
    )
    counts_df = monitors.read_duplicate_counts(store)
    assert_matches_sql(counts_df, feed.duck, streams_sql.DUPLICATES_BY_LINE_ITEM)


def test_duplicate_count_stream_reads_history_only_once(feed, store):
    records_df = feed.source("new_impressions")
    history_df = feed.data.stream("ad_data", True)
    stream = monitors.build_duplicate_count_stream(records_df, history_df, store)
    stream.start().awaitTermination()
    write_parquet(feed.inbox / "late.parquet", feed.rows["ad_data"][:1])
    query = stream.start()
    query.awaitTermination()
    sources = [
        source for progress in query.recentProgress for source in progress.sources
    ]
    assert {
        source.numInputRows for source in sources if "ad_data" in source.description
    } == {0}
    assert [row[2:] for row in collect_rows(monitors.read_duplicate_counts(store))] == [
        (1, 0, 1)
    ]


def test_each_raw_record_is_routed_to_exactly_one_output(feed, store):
    feed.run(
        build_validation_stream(feed.source("raw_impressions"), store),
        "raw_impressions",
    )
    rejected_sql = records_sql.REJECTED_RECORDS
    accepted_sql = f"""FROM ({records_sql.CONFORMED_RECORDS})
        ANTI JOIN ({rejected_sql}) USING (source_file, row_no)"""
    assert_matches_sql(
        store.read(tables.QUARANTINE).drop("original"), feed.duck, rejected_sql
    )
    assert_matches_sql(store.read(tables.CLEAN_RECORDS), feed.duck, accepted_sql)


def test_files_arriving_in_a_bucket_are_loaded_and_recorded_once(
    spark, store, tmp_path
):
    bucket = tmp_path / "landing zone"
    write_files(
        bucket,
        {"x/a%20 (1).csv": to_csv_bytes([make_text_record("tie", buyer="earlier")])},
    )
    stream = build_file_stream(str(bucket), store)
    _run_with_injected_failure(stream, publishes=True)
    later_files = {
        "y/a%20 (1).csv": to_csv_bytes([make_text_record("hidden")]),
        "b.csv": to_csv_bytes(
            [make_text_record("tie", buyer="later"), make_text_record("")]
        ),
    }
    write_files(bucket, later_files)
    stream.catch_up()
    assert_same_rows(
        tables.read_impressions(store).select("keypart", "buyer"), [("tie", "later")]
    )
    ledger_df = store.read(tables.LEDGER).select("id", "filename")
    assert_same_rows(ledger_df, [(1, "a%20 (1).csv"), (2, "b.csv")])
    assert store.read(tables.QUARANTINE).count() == 1


def test_backlog_with_hidden_and_empty_files_matches_batch_load(spark, store, tmp_path):
    names = ["a.csv", "_late.csv", ".dot.csv", "_x/in.csv"]
    files = {name: to_csv_bytes([make_text_record(name)]) for name in names} | {
        "empty.csv": b""
    }
    bucket = write_files(tmp_path / "bucket", files)
    batch_store = Store(spark, str(tmp_path / "batch"))
    for upload_time, name in enumerate(files):
        os.utime(f"{bucket}/{name}", (upload_time, upload_time))
    run_load(batch_store, list_bucket(spark, bucket))
    stream = build_file_stream(bucket, store, files_per_load=2)
    stream.start().awaitTermination()

    assert_same_rows(
        tables.read_impressions(store),
        collect_rows(tables.read_impressions(batch_store)),
    )
    assert_same_rows(
        store.read(tables.FILE_REPORTS),
        collect_rows(batch_store.read(tables.FILE_REPORTS)),
    )
    expected_order = ["_late.csv", "a.csv", ".dot.csv", "in.csv", "empty.csv"]
    assert_same_rows(
        store.read(tables.LEDGER).select("id", "filename"), enumerate(expected_order, 1)
    )
    version = store.latest_version()
    stream.start().awaitTermination()
    assert store.latest_version() == version


def test_streamed_row_overwrites_batch_loaded_row_on_tie(feed, store, tmp_path):
    initial_csv = to_csv_bytes(
        [make_text_record(key, buyer="stored") for key in ("file", "record")]
    )
    bucket = write_files(tmp_path / "bucket", {"a.csv": initial_csv})
    run_load(store, list_bucket(feed.spark, bucket))
    write_files(
        tmp_path / "bucket",
        {"b.csv": to_csv_bytes([make_text_record("file", buyer="streamed")])},
    )
    os.utime(f"{bucket}/b.csv", (0, 0))
    build_file_stream(bucket, store).start().awaitTermination()
    record = make_impression(
        "record", march_datetime(1), buyer="streamed", received_at=march_datetime(1)
    )
    write_parquet(feed.inbox / "a.parquet", [record])
    build_upsert_stream(
        feed.source("new_impressions"), store
    ).start().awaitTermination()
    assert (
        collect_rows(tables.read_impressions(store).select("buyer"))
        == [("streamed",)] * 2
    )


def test_concurrent_streams_in_one_application_can_share_a_store(feed, store):
    write_parquet(feed.inbox / "all.parquet", feed.rows["new_impressions"])
    records_df = feed.source("new_impressions")
    streams = [
        monitors.build_new_pair_stream(records_df, feed.data.read("ad_data"), store),
        monitors.build_duplicate_count_stream(
            records_df, feed.data.stream("ad_data", True), store
        ),
    ]
    queries = [stream.start() for stream in streams]
    for query in queries:
        query.awaitTermination()
    expected_batch_ids = {
        f"{stream.name}/{query.id}": 0 for stream, query in zip(streams, queries)
    }
    assert store.snapshot().stream_batches == expected_batch_ids
    counts_df = monitors.read_duplicate_counts(store)
    assert_matches_sql(counts_df, feed.duck, streams_sql.DUPLICATES_BY_LINE_ITEM)

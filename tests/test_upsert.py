"""Tests for upserting batches into a table partitioned by day."""

from __future__ import annotations

import math

import pytest

from adweir.jobs import upsert as upsert_job
from adweir.jobs.maintenance import compact
from adweir.jobs.summaries import enable_buyer_totals, enable_hourly_totals
from adweir.jobs.upsert import MergeResult, replay_backlog, upsert, upsert_changes_only
from adweir.operators import merge, reports
from adweir.schema import COLUMNS, REVENUE
from adweir.session import temporary_settings
from adweir.sources.store import Store
from adweir.sources.tables import (
    BUYER_TOTALS,
    HOURLY_TOTALS,
    IMPRESSIONS,
    KEYLESS_RECORDS,
    read_impressions,
)
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    march_datetime,
    make_edge_case_tables,
    make_df,
    make_impression,
)


def get_day_partition_paths(store: Store) -> dict[str, str]:
    return {part.day: part.path for part in store.snapshot().parts(IMPRESSIONS)}


@pytest.mark.parametrize("combine", [merge.merge_latest, merge.merge_small_batch])
def test_merge_deduplicates_by_event_time_then_arrival_time_then_smallest_row(
    spark, combine
):
    existing_rows = [
        make_impression("newer", march_datetime(1), buyer="loses"),
        make_impression("older", march_datetime(2), buyer="wins"),
        make_impression("untimed", march_datetime(1), buyer="wins"),
        make_impression(
            "tie", march_datetime(1), buyer="loses", received_at=march_datetime(30)
        ),
        make_impression("alone", None, buyer="wins"),
    ]
    batch_rows = [
        make_impression("newer", march_datetime(2), buyer="wins"),
        make_impression("older", march_datetime(1), buyer="loses"),
        make_impression("untimed", None, buyer="loses"),
        make_impression("tie", march_datetime(1), buyer="wins"),
        make_impression("arrival", None, buyer="loses", received_at=march_datetime(25)),
        make_impression("arrival", None, buyer="wins", received_at=march_datetime(26)),
        make_impression(
            "smallest", march_datetime(1), buyer="loses", advertiserid=None
        ),
        make_impression("smallest", march_datetime(1), buyer="loses", advertiserid=2),
        make_impression("smallest", march_datetime(1), buyer="wins", advertiserid=1),
        make_impression(None, march_datetime(1), buyer="loses"),
    ]
    merged_df = combine(make_df(spark, existing_rows), make_df(spark, batch_rows))
    assert_same_rows(merged_df.select("buyer"), [("wins",)] * 7)


def test_upsert_rewrites_only_changed_partitions(spark, store):
    day_by_key = {"untouched": 1, "moves": 2, "newest": 3}
    upsert(
        store,
        make_df(
            spark,
            [
                make_impression(key, march_datetime(day))
                for key, day in day_by_key.items()
            ],
        ),
    )
    paths_before = get_day_partition_paths(store)

    batch_rows = [
        make_impression("moves", march_datetime(4)),
        make_impression("newest", march_datetime(1)),
        make_impression(None, march_datetime(1)),
    ]
    result = upsert(store, make_df(spark, batch_rows))

    paths_after = get_day_partition_paths(store)
    assert sorted(paths_after) == ["2024-03-01", "2024-03-03", "2024-03-04"]
    assert all(
        paths_after[day] == paths_before[day] for day in ("2024-03-01", "2024-03-03")
    )
    assert result == MergeResult(
        batch_rows=3, keyless_rows=1, duplicates_dropped=2, table_rows=3
    )
    assert collect_rows(store.read(KEYLESS_RECORDS).select("keypart")) == [(None,)]
    assert store.obsolete() == []


@pytest.mark.parametrize("broadcasts", [False, True], ids=["shuffled", "broadcast"])
def test_upsert_rewrites_only_files_with_replaced_rows(
    spark, tmp_path, monkeypatch, broadcasts
):
    monkeypatch.setattr(upsert_job, "may_broadcast", lambda *_: broadcasts)
    store = Store(spark, str(tmp_path / "a store%20"))

    def upsert_and_list_files(*keys: str) -> set[str]:
        upsert(
            store,
            make_df(
                spark,
                [
                    make_impression(key, march_datetime(1), buyer=keys[0])
                    for key in keys
                ],
            ),
        )
        return set(read_impressions(store).inputFiles())

    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        initial_files = upsert_and_list_files(*"abcdef")
    files_after_insert = upsert_and_list_files("g")
    assert len(initial_files) == 3 and initial_files < files_after_insert
    assert len(files_after_insert - upsert_and_list_files("c")) == 1
    assert (
        store.snapshot().row_counts == {IMPRESSIONS.name: 7} and store.obsolete() == []
    )

    compact(store, IMPRESSIONS)
    assert len(read_impressions(store).inputFiles()) == 1 and store.obsolete() == []
    assert_same_rows(
        read_impressions(store).select("keypart", "buyer"), zip("abcdefg", "aacaaag")
    )


def test_backlog_replay_matches_single_merge(spark, store):
    tables = make_edge_case_tables()
    existing_df = make_df(spark, tables["ad_data"])
    backlog_df = make_df(spark, tables["new_impressions"])
    upsert(store, existing_df)
    *_, last_day_stats = sorted(collect_rows(replay_backlog(store, backlog_df)))
    expected_rows = collect_rows(
        merge.merge_latest(existing_df, backlog_df).select(COLUMNS)
    )
    assert_same_rows(read_impressions(store), expected_rows)
    assert last_day_stats[-1] == len(expected_rows)


def test_stale_batch_does_not_create_new_version(spark, store):
    upsert(store, make_df(spark, [make_impression("a", march_datetime(2))]))
    upsert(
        store,
        make_df(
            spark, [make_impression("a", march_datetime(1)), make_impression("a", None)]
        ),
    )
    assert store.versions() == [1]


def test_upsert_changes_only_skips_partition_receiving_only_exact_duplicates(
    spark, store
):
    duplicate_row = make_impression("copied", march_datetime(1), revenue=math.nan)
    upsert(
        store,
        make_df(spark, [duplicate_row, make_impression("restated", None, cityid=1)]),
    )
    paths_before = get_day_partition_paths(store)
    batch_df = make_df(
        spark, [duplicate_row, make_impression("restated", None, browserid=1)]
    )
    stats_df = upsert_changes_only(store, batch_df)
    assert_same_rows(
        stats_df, [(march_datetime(1).date(), 1, 0, 0, 1), (None, 1, 1, 1, 1)]
    )
    assert get_day_partition_paths(store)["2024-03-01"] == paths_before["2024-03-01"]
    assert get_day_partition_paths(store)["undated"] != paths_before["undated"]


@pytest.mark.parametrize("broadcasts", [False, True], ids=["shuffled", "broadcast"])
def test_incremental_upserts_match_single_merge(spark, store, monkeypatch, broadcasts):
    monkeypatch.setattr(upsert_job, "may_broadcast", lambda *_: broadcasts)
    tables = make_edge_case_tables()
    existing_rows = tables["ad_data"]
    new_rows = tables["new_impressions"][:120]
    upsert(store, make_df(spark, existing_rows))
    for received_at in sorted({row["received_at"] for row in new_rows}):
        upsert(
            store,
            make_df(
                spark, [row for row in new_rows if row["received_at"] == received_at]
            ),
        )
    expected_df = merge.merge_latest(
        make_df(spark, existing_rows), make_df(spark, new_rows)
    )
    assert_same_rows(read_impressions(store), collect_rows(expected_df.select(COLUMNS)))


def test_summary_tables_exclude_replaced_rows(spark, store):
    initial_rows = [
        make_impression("wild", march_datetime(1, 5), revenue=math.inf, buyer="a"),
        make_impression("tame", march_datetime(1, 5), revenue=0.1, buyer="a"),
        make_impression("other hour", march_datetime(1, 6), revenue=0.2, buyer="a"),
        make_impression("untimed", None, revenue=0.3, buyer="leaves"),
    ]
    upsert(store, make_df(spark, initial_rows))
    enable_hourly_totals(store)
    enable_buyer_totals(store)
    upsert(
        store,
        make_df(
            spark,
            [
                make_impression("wild", march_datetime(2)),
                make_impression("untimed", march_datetime(2)),
            ],
        ),
    )

    impressions_df = read_impressions(store)
    assert math.inf not in impressions_df.toArrow()[REVENUE].to_pylist()
    assert_same_rows(
        store.read(HOURLY_TOTALS), collect_rows(reports.hourly_totals(impressions_df))
    )
    assert_same_rows(store.read(BUYER_TOTALS), [("a", 2, 0.3), (None, 2, None)])

"""Test adding a column to the stored table and rolling back deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql.types import BinaryType, VarcharType

from adweir.jobs import revisions
from adweir.jobs.load import run_load
from adweir.jobs.revisions import add_column, roll_back_deliveries
from adweir.jobs.summaries import enable_buyer_totals
from adweir.jobs.upsert import upsert
from adweir.schema import COLUMNS, INT
from adweir.sources.tables import BUYER_TOTALS, QUARANTINE, read_impressions
from tests.compare import assert_same_rows
from tests.samples import (
    to_csv_bytes,
    to_json_bytes,
    march_datetime,
    make_df,
    make_impression,
    landing,
    make_text_record,
)
from tests.shuffles import capture_shuffle_row_counts


def test_add_column_reloads_rejected_files_and_persists_schema(
    spark, store, monkeypatch
):
    files = {
        "old.csv": to_csv_bytes([make_text_record("old")]),
        "new.json": to_json_bytes(
            [make_text_record("tie", Zone=zone) for zone in (None, "b", "a", "long")]
        ),
        "other.csv": to_csv_bytes([make_text_record("other", zone="a", area="b")]),
    }
    run_load(store, landing(spark, files))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(revisions, "stage_merge", None)
        add_column(store, "Zone", VarcharType(3), landing(spark, files))
    assert read_impressions(store).columns == COLUMNS

    add_column(store, "Zone", VarcharType(3), landing(spark, files))
    later_files = {
        "a.csv": to_csv_bytes([make_text_record("a", zone="c")]),
        "b.csv": to_csv_bytes([make_text_record("b")]),
    }
    run_load(store, landing(spark, later_files))
    assert read_impressions(store).columns == [*COLUMNS, "zone"]
    expected = [("old", None), ("tie", "a"), ("a", "c"), ("b", None)]
    assert_same_rows(read_impressions(store).select("keypart", "zone"), expected)
    rejected_df = store.read(QUARANTINE).select(
        "reasons", "bad_columns", "original.zone"
    )
    assert_same_rows(rejected_df, [("too_long", "zone", "long")])
    with pytest.raises(ValueError, match="another type"):
        add_column(store, "zone", INT, landing(spark, {}))


@pytest.mark.parametrize(
    "name, kind", [("Buyer", INT), ("a`b", INT), ("zone", BinaryType())]
)
def test_add_column_rejects_invalid_name_or_type(spark, store, name, kind):
    with pytest.raises(ValueError, match="cannot"):
        add_column(store, name, kind, landing(spark, {}))


def test_rollback_restores_overwritten_rows_and_preserves_later_loads(spark, store):
    def make_record(
        key: str, day: int, received_day: int | None, buyer: str = "good"
    ) -> dict:
        return make_impression(
            key,
            march_datetime(day),
            received_at=received_day and march_datetime(received_day),
            buyer=buyer,
        )

    good_rows = [
        make_record("displaced", 1, None),
        make_record("copied", 2, 25),
        make_record("overtaken", 9, 28),
    ]
    bad_rows = [
        make_record(key, 5, 27, "bad")
        for key in ("displaced", "only", "overtaken", None)
    ]
    archive_df = make_df(spark, [*good_rows, *bad_rows, make_record("copied", 2, 27)])
    upsert(store, archive_df)
    enable_buyer_totals(store)
    unaffected_files = {
        file
        for file in read_impressions(store).inputFiles()
        if "2024-03-05" not in file
    }

    changes_df = roll_back_deliveries(
        store, archive_df, march_datetime(27), march_datetime(28)
    )
    assert_same_rows(
        changes_df.select("keypart", "action", "time_before", "time_after"),
        [
            ("displaced", "restored", march_datetime(5), march_datetime(1)),
            ("only", "removed", march_datetime(5), None),
        ],
    )
    assert (
        unaffected_files < set(read_impressions(store).inputFiles())
        and store.obsolete() == []
    )
    assert_same_rows(store.read(BUYER_TOTALS), [("good", 3, None)])
    version = store.latest_version()
    assert roll_back_deliveries(
        store, archive_df, march_datetime(27), march_datetime(28)
    ).isEmpty()
    assert store.latest_version() == version


def test_rollback_shuffles_only_rows_for_affected_keys(spark, store):
    good_rows = [
        make_impression(str(n), march_datetime(5), buyer="good") for n in range(1000)
    ]
    bad_rows = [
        make_impression(
            str(n), march_datetime(5), received_at=march_datetime(27), buyer="bad"
        )
        for n in range(995, 1005)
    ]
    archive_df = make_df(spark, good_rows + bad_rows)
    upsert(store, archive_df)

    with capture_shuffle_row_counts(spark) as shuffle_counts:
        changes_df = roll_back_deliveries(
            store, archive_df, march_datetime(27), march_datetime(28)
        )
    assert_same_rows(
        changes_df.groupBy("action").count(), [("restored", 5), ("removed", 5)]
    )
    expected = [(str(n), "good") for n in range(1000)]
    assert_same_rows(read_impressions(store).select("keypart", "buyer"), expected)
    assert 0 < max(shuffle_counts) <= 2 * len(bad_rows)

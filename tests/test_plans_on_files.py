"""Test the predefined queries that read log files against a brute-force reference reader."""

from __future__ import annotations

import pytest

from adweir.plans import loads, reports_sql, streams
from adweir.plans.shared_sql import COLUMNS, validated_records_sql, latest_per_key_sql
from tests.brute_force import LandingFile, to_raw_table, read_landing
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


class ExpectedStore:
    """Reference store that maintains the DuckDB table ``expected`` and a ledger across loads."""

    def __init__(self, duck, empty: bool = False):
        self.duck = duck
        self.bucket = read_landing(duck)
        where_clause = f"WHERE NOT {empty}"
        self.ledger = [
            row[1]
            for row in duck.sql(f"FROM processed_files {where_clause}").fetchall()
        ]
        duck.sql(f"CREATE TABLE expected AS FROM ad_data {where_clause}")

    def value(self, sql: str):
        return self.duck.sql(sql).fetchall()[0][0]

    def sizes(self) -> tuple[int, int]:
        return self.value("SELECT count(*) FROM expected"), len(self.ledger)

    def pending(self) -> list[LandingFile]:
        return [file for file in self.bucket if file.base_name not in self.ledger]

    def load(
        self, new_files: list[LandingFile], **options
    ) -> tuple[int, int, int, int]:
        self.ledger += {file.base_name for file in new_files}
        return len(new_files), *self.merge(
            [file for file in new_files if file.status == "ok"], **options
        )

    def merge(
        self,
        accepted_files: list[LandingFile],
        cap=None,
        strict_flags=False,
        by_upload=False,
    ):
        records = to_raw_table(accepted_files, cap)
        self.duck.register("raw_impressions", records)
        self.duck.sql(f"""CREATE OR REPLACE TABLE valid AS
            SELECT {COLUMNS}, {"epoch_us(uploaded_at)" if by_upload else "1"} AS arrival
            FROM ({validated_records_sql(strict_flags)}) JOIN landing_files ON source_file = object_name
            WHERE reasons = ''""")
        valid_count = self.value("SELECT count(*) FROM valid")
        count_before = self.sizes()[0]
        merged_sql = latest_per_key_sql(
            "FROM valid UNION ALL SELECT *, NULL FROM expected", "arrival"
        )
        self.duck.sql(
            f"CREATE OR REPLACE TABLE expected AS SELECT {COLUMNS} FROM ({merged_sql})"
        )
        return (
            len(records),
            len(records) - valid_count,
            valid_count + count_before - self.sizes()[0],
        )


@pytest.mark.parametrize(
    "plan, starts_empty, cap",
    [
        (loads.incremental_load, False, None),
        (loads.initial_load, True, None),
        (loads.trial_load, False, 1000),
    ],
)
def test_load_publishes_the_merged_table(spark, dataset, duck, plan, starts_empty, cap):
    expected = ExpectedStore(duck, starts_empty)
    expected.load(expected.pending(), cap=cap)
    assert_matches_sql(plan(spark, dataset), duck, "FROM expected")


def build_expected_reports_sql(duplicate_count: int) -> str:
    return f"""WITH ad_data AS (FROM expected)
        SELECT 'records_by_hour' AS report, day, hour, NULL AS buyer, NULL AS advertiser,
               NULL AS device_category, record_count, NULL AS revenue
        FROM ({reports_sql.RECORDS_BY_HOUR})
        UNION ALL SELECT 'revenue_by_hour', date, hour, NULL, NULL, NULL, NULL, #3
        FROM ({reports_sql.REVENUE_BY_HOUR})
        UNION ALL SELECT 'buyer_summary', NULL, NULL, buyer, NULL, NULL, #2, #3
        FROM ({reports_sql.BUYER_SUMMARY})
        UNION ALL SELECT 'advertiser_devices', NULL, NULL, NULL, #1, #2, NULL, NULL
        FROM ({reports_sql.ADVERTISER_DEVICES})
        UNION ALL SELECT 'duplicate_count', NULL, NULL, NULL, NULL, NULL, {duplicate_count}, NULL"""


def test_load_and_report(spark, dataset, duck):
    expected = ExpectedStore(duck)
    *_, duplicate_count = expected.load(expected.pending())
    assert_matches_sql(
        loads.load_and_report(spark, dataset),
        duck,
        build_expected_reports_sql(duplicate_count),
    )


def test_widen_table(spark, dataset, duck):
    expected = ExpectedStore(duck)
    rejected_files = [file for file in expected.bucket if file.status == "bad_columns"]
    accepted_files = [
        file
        for file in rejected_files
        if (file.missing, file.unknown) == ([], ["consentstate"])
    ]
    expected.merge(accepted_files)
    widened_df = loads.widen_table(spark, dataset)
    assert_matches_sql(widened_df.drop("consentstate"), duck, "FROM expected")
    source_pairs = {
        (row.get("keypart"), row.get("consentstate"))
        for f in accepted_files
        for row in f.records
    }
    stored_pairs = set(
        collect_rows(widened_df.select("keypart", "consentstate").dropna())
    )
    assert stored_pairs <= source_pairs and bool(stored_pairs) == bool(source_pairs)


def test_repeated_loads(spark, dataset, duck):
    expected = ExpectedStore(duck)
    first_run_files = [
        file
        for file in expected.pending()
        if file.uploaded_at < loads.DEFAULT_FIRST_RUN
    ]
    first_run = (1, *expected.load(first_run_files), *expected.sizes())
    second_run = (2, *expected.load(expected.pending()), *expected.sizes())
    third_run = (3, 0, 0, 0, 0, *expected.sizes())
    assert_same_rows(
        loads.repeated_loads(spark, dataset), [first_run, second_run, third_run]
    )


def test_load_restart(spark, dataset, duck):
    expected = ExpectedStore(duck)

    def get_state() -> tuple:
        table_rows, ledger_rows = expected.sizes()
        revenue = expected.value("SELECT sum(estimatedbackfillrevenue) FROM expected")
        return table_rows, revenue, ledger_rows, len(expected.pending())

    initial_state = get_state()
    expected.load(expected.pending())
    assert_same_rows(
        loads.load_restart(spark, dataset),
        [(1, *initial_state), (2, *get_state()), (3, *get_state())],
    )


def test_strict_load(spark, dataset, duck):
    expected = ExpectedStore(duck)
    statuses = [file.status for file in expected.pending()]
    rejected_file_count = statuses.count("unreadable") + statuses.count("bad_columns")
    sizes_before = expected.sizes()
    _, read_count, invalid_count, _ = expected.load(expected.pending())
    published = rejected_file_count + invalid_count == 0
    sizes = expected.sizes() if published else sizes_before
    outcome = (
        published,
        statuses.count("skipped"),
        rejected_file_count,
        read_count,
        invalid_count,
        *sizes,
    )
    assert_same_rows(loads.strict_load(spark, dataset), [outcome])


def test_stream_load_files(spark, dataset, duck):
    expected = ExpectedStore(duck)
    first_file_by_name = {file.base_name: file for file in reversed(expected.pending())}
    expected.load(list(first_file_by_name.values()), by_upload=True)
    assert_matches_sql(streams.stream_load_files(spark, dataset), duck, "FROM expected")

"""Test that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from adweir.operators import sketches
from adweir.plans import estimates
from adweir.plans.shared_sql import COLUMNS, HAS_KEY, KEY
from adweir.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.samples import march_datetime, make_df, make_impression

DATASETS = ["awkward", "empty", "sf0.01"]


def generate_keys(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=5).selectExpr(
        "1L AS orderid",
        "id % 3 AS lineitemid",
        "string(id) AS keypart",
        "timestamp_ntz'2024-03-25' AS received_at",
    )


def test_distinct_keys_per_day_and_overall(spark, dataset, duck):
    exact = duck.sql(
        f"""SELECT day, count(*), count(DISTINCT ({KEY}))
        FROM (SELECT *, received_at::DATE AS day FROM new_impressions) GROUP BY ROLLUP (day)"""
    )
    result = {
        day: counts
        for day, *counts in collect_rows(
            estimates.approx_duplicate_count(spark, dataset)
        )
    }
    for day, expected_records, expected_keys in exact.fetchall():
        record_count, distinct_count, duplicate_count = result.pop(day)
        assert (
            record_count == expected_records == distinct_count + duplicate_count
            and duplicate_count >= 0
        )
        assert distinct_count == pytest.approx(expected_keys, rel=0.03, abs=3)
    assert not result


def test_distinct_keys_of_a_large_batch(spark):
    batch_df = generate_keys(spark, 0, 600_000).union(generate_keys(spark, 0, 200_000))
    for _, record_count, distinct_count, _ in collect_rows(
        sketches.estimate_duplicates(batch_df)
    ):
        assert (record_count, distinct_count) == (
            800_000,
            pytest.approx(600_000, rel=0.02),
        )


def test_keys_with_nulls_in_different_columns_are_distinct(spark):
    rows = [
        {"orderid": 1, "received_at": march_datetime(1)},
        {"lineitemid": 1, "received_at": march_datetime(1)},
    ]
    assert {
        row[2]
        for row in collect_rows(sketches.estimate_duplicates(make_df(spark, rows)))
    } == {2}


def test_bloom_filter_has_no_false_negatives(spark, dataset, duck):
    exact = duck.sql(
        f"""SELECT DISTINCT {KEY}, ad_data.keypart IS NOT NULL
        FROM (FROM new_impressions WHERE {HAS_KEY}) LEFT JOIN ad_data USING ({KEY})"""
    ).fetchall()
    result = collect_rows(estimates.approx_stored_key_filter(spark, dataset))
    mismatches = set(result) - set(exact)
    assert sorted(row[:3] for row in result) == sorted(row[:3] for row in exact)
    assert all(maybe_stored for *_, maybe_stored in mismatches)
    assert len(mismatches) <= 0.02 * sum(not is_stored for *_, is_stored in exact) + 5


def test_bloom_filter_size_and_false_positive_rate_are_bounded(spark):
    bloom_filter = materialize(
        sketches.build_bloom_filter(generate_keys(spark, 0, 200_000)), "filter"
    )
    probed_df = sketches.probe_bloom_filter(
        generate_keys(spark, 100_000, 400_000), bloom_filter
    )
    assert bloom_filter.count() * len(bloom_filter.columns) * 8 <= 2 * 200_000
    assert probed_df.filter("NOT maybe_stored AND bigint(keypart) < 200000").isEmpty()
    assert probed_df.filter("maybe_stored").count() - 100_000 < 0.01 * 200_000


def test_quantiles_are_within_rank_error_bound(spark, dataset, duck):
    exact = duck.sql(
        """SELECT buyer, list_sort(list(estimatedbackfillrevenue)) FROM ad_data
        WHERE isfinite(estimatedbackfillrevenue) GROUP BY buyer"""
    )
    values_by_buyer = dict(exact.fetchall())
    for buyer, count, *approx_values in collect_rows(
        estimates.approx_revenue_quantiles(spark, dataset)
    ):
        values = values_by_buyer.pop(buyer)
        tolerance = 0.005 * count + 1
        assert count == len(values) and approx_values == sorted(approx_values)
        for quantile, value in zip((0.5, 0.9, 0.99), approx_values, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not values_by_buyer


def test_quantiles_ignore_non_finite_values(spark):
    rows = [
        make_impression("k", revenue=value)
        for value in (math.nan, math.inf, -math.inf, None, -1.0)
    ]
    assert collect_rows(sketches.estimate_revenue_quantiles(make_df(spark, rows))) == [
        (None, 1, -1.0, -1.0, -1.0)
    ]


def assert_heavy_hitters(result, exact_counts: dict[tuple, int]) -> None:
    total = sum(exact_counts.values())
    reported = {
        (order_id, line_item_id): counts
        for order_id, line_item_id, *counts in collect_rows(result)
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.01 * total
    } <= reported.keys()
    for pair, (estimate, total_records) in reported.items():
        assert total_records == total and exact_counts[pair] >= 0.005 * total
        assert abs(estimate - exact_counts[pair]) <= 0.005 * total


def test_heavy_hitter_line_items(spark, dataset, duck):
    exact_counts = duck.sql(
        """SELECT (orderid, lineitemid), count(*) FROM new_impressions
        WHERE orderid IS NOT NULL AND lineitemid IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert_heavy_hitters(
        estimates.approx_heavy_line_items(spark, dataset), dict(exact_counts)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    batch_df = spark.range(200_000, numPartitions=7).selectExpr(
        "-1L AS orderid", "if(id % 100 < 30, id % 100, id + 100) AS lineitemid"
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_rows(batch_df.groupBy("orderid", "lineitemid").count())
    }
    assert_heavy_hitters(sketches.find_frequent_line_items(batch_df), exact_counts)


def test_sample_includes_all_rows_for_sampled_keys(spark, dataset, duck):
    sample = estimates.sample_by_key(spark, dataset).toArrow()
    duck.register("chosen", sample)
    duck.sql(
        f"""CREATE VIEW everything AS SELECT 'stored' AS origin, {COLUMNS} FROM ad_data
        UNION ALL SELECT 'new', {COLUMNS} FROM new_impressions"""
    )
    expected = duck.sql(
        f"""FROM everything SEMI JOIN (SELECT ({KEY}) AS picked FROM chosen)
        ON ({KEY}) IS NOT DISTINCT FROM picked"""
    )
    assert_same_rows(sample, expected.fetchall())
    [(total_keys,)], [(sampled_keys,)] = (
        duck.sql(f"SELECT count(DISTINCT ({KEY})) FROM {name}").fetchall()
        for name in ("everything", "chosen")
    )
    assert abs(sampled_keys - total_keys / 10) <= 1.5 * math.sqrt(total_keys) + 3


def test_sampling_is_stable_when_rows_are_added(spark):
    large_sample_df = sketches.sample_keys(generate_keys(spark, 0, 9000).repartition(3))
    small_sample_df = sketches.sample_keys(generate_keys(spark, 0, 3000))
    assert_same_rows(
        large_sample_df.filter("bigint(keypart) < 3000"), collect_rows(small_sample_df)
    )

"""Test the models against simple baselines on held-out rows and with minimal training data."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, explode, median

from adweir.models.device import predict_device
from adweir.models.revenue import estimate_buyer_revenue, predict_revenue
from adweir.models.traffic import forecast_last_week, flag_hourly_anomalies
from adweir.operators.columns import align_to_schema
from adweir.operators.sketches import is_finite
from adweir.plans import estimates
from adweir.plans.shared_sql import KEY
from adweir.schema import IMPRESSION_SCHEMA, REVENUE
from tests.compare import assert_same_rows, collect_rows
from tests.samples import march_datetime, make_df, make_impression

DATASETS = ["awkward", "empty", "sf0.01"]
IS_TRAINING_ROW = (
    "coalesce(time::DATE <= (SELECT max(time)::DATE - 7 FROM ad_data), false)"
)
MIN_ROWS = 2000


def split(duck, usable_condition: str) -> int:
    """Create the ``training`` and ``held_out`` views and return the training row count."""
    is_training = f"({IS_TRAINING_ROW} AND coalesce({usable_condition}, false))"
    duck.sql(f"CREATE VIEW training AS FROM ad_data WHERE {is_training}")
    duck.sql(f"CREATE VIEW held_out AS FROM ad_data WHERE NOT {is_training}")
    return duck.sql("SELECT count(*) FROM training").fetchall()[0][0]


def test_revenue_model_beats_median_by_size_baseline(spark, dataset, duck):
    training_count = split(duck, f"isfinite({REVENUE})")
    result = estimates.predict_missing_revenue(spark, dataset).toArrow()
    expected = duck.sql(f"SELECT {KEY}, {REVENUE} FROM held_out").fetchall()
    assert_same_rows(result.drop_columns("predicted_revenue"), expected)
    for estimate in result["predicted_revenue"].to_pylist():
        assert math.isfinite(estimate) if training_count else estimate is None
    duck.register("predicted", result)
    [(model_mae, baseline_mae)] = duck.sql(f"""
        SELECT avg(abs(actual_revenue - predicted_revenue)),
               avg(abs(actual_revenue - coalesce(usual, (SELECT median({REVENUE}) FROM training))))
        FROM predicted JOIN held_out USING ({KEY})
        LEFT JOIN (SELECT creativesize, median({REVENUE}) AS usual FROM training GROUP BY ALL)
            USING (creativesize)""").fetchall()
    assert training_count < MIN_ROWS or model_mae < 0.9 * baseline_mae


def test_device_model_beats_mode_by_os_baseline(spark, dataset, duck):
    training_count = split(duck, "devicecategory <> ''")
    result = estimates.predict_device_category(spark, dataset).toArrow()
    expected = duck.sql(f"SELECT {KEY}, devicecategory FROM held_out").fetchall()
    assert_same_rows(result.drop_columns("predicted_category"), expected)
    training_labels = duck.sql("SELECT devicecategory FROM training").fetchall()
    assert set(zip(result["predicted_category"].to_pylist())) <= set(
        training_labels or [(None,)]
    )
    duck.register("predicted", result)
    [(model_errors, baseline_errors)] = duck.sql(f"""
        SELECT count(*) FILTER (actual_category <> predicted_category),
               count(*) FILTER (
                   actual_category <> coalesce(usual, (SELECT mode(devicecategory) FROM training)))
        FROM predicted JOIN held_out USING ({KEY})
        LEFT JOIN (SELECT osid, mode(devicecategory) AS usual FROM training GROUP BY ALL)
            USING (osid)
        WHERE actual_category <> ''""").fetchall()
    assert training_count < MIN_ROWS or model_errors < 0.9 * baseline_errors


def test_forecast_beats_mean_by_weekday_and_hour_baseline(spark, dataset, duck):
    training_count = split(duck, "true")
    result = estimates.forecast_hourly_records(spark, dataset).toArrow()
    duck.sql(
        """CREATE VIEW hours AS
        WITH calendar AS (
            SELECT unnest(range(min(time)::DATE, max(time)::DATE + 1, INTERVAL 1 HOUR)) AS start
            FROM ad_data)
        SELECT start AS time, start::DATE AS day, hour(start) AS hour, count(keypart) AS records
        FROM calendar LEFT JOIN ad_data ON date_trunc('hour', ad_data.time) = start GROUP BY ALL"""
    )
    last_week = duck.sql(
        f"SELECT day, hour, records FROM hours WHERE NOT {IS_TRAINING_ROW}"
    ).fetchall()
    assert_same_rows(result.drop_columns("expected_count"), last_week)
    assert all(0 <= count < math.inf for count in result["expected_count"].to_pylist())
    duck.register("predicted", result)
    [(model_mae, baseline_mae)] = duck.sql(f"""
        SELECT avg(abs(record_count - expected_count)), avg(abs(record_count - usual))
        FROM predicted JOIN (
            SELECT isodow(day) AS weekday, hour AS clock, avg(records) AS usual
            FROM hours WHERE {IS_TRAINING_ROW} GROUP BY ALL) ON weekday = isodow(day) AND clock = hour
        """).fetchall()
    assert training_count < MIN_ROWS or model_mae < baseline_mae


def make_patterned_rows(held_out_revenue: float, held_out_category: str) -> list[dict]:
    """Build training rows plus two held-out rows with the given labels.

    In the training rows, the buyer determines revenue and the mobile flag independently
    determines the device category.
    """

    def make_row(n: int, day: int, revenue: float, category: str) -> dict:
        features = {"buyer": "ab"[n % 2], "mobiledevice": n % 4 < 2}
        return make_impression(
            f"{day}-{n}",
            march_datetime(day),
            revenue=revenue,
            devicecategory=category,
            **features,
        )

    training_rows = [
        make_row(n, 1, [1.0, 4.0][n % 2], ["Phone", "Desktop"][n % 4 // 2])
        for n in range(400)
    ]
    return training_rows + [
        make_row(n, 20, held_out_revenue, held_out_category) for n in (0, 3)
    ]


@pytest.mark.parametrize(
    "predict, expected",
    [
        (predict_revenue, pytest.approx([1.0, 4.0], rel=0.02)),
        (predict_device, ["Phone", "Desktop"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(spark, predict, expected):
    with_labels, without_labels = (
        [
            row[-1]
            for row in sorted(
                collect_rows(predict(make_df(spark, make_patterned_rows(*held_out))))
            )
        ]
        for held_out in [(1e9, "TV"), (None, None)]
    )
    assert with_labels == expected and without_labels == pytest.approx(with_labels)


@pytest.mark.parametrize("predict", [predict_revenue, predict_device])
def test_predictions_are_null_without_training_rows(spark, predict):
    rows = [
        make_impression("a", march_datetime(1), revenue=1.0, devicecategory="TV"),
        make_impression("b", None),
    ]
    assert [row[-1] for row in collect_rows(predict(make_df(spark, rows)))] == [
        None,
        None,
    ]


@pytest.mark.parametrize(
    "predict, expected", [(predict_revenue, -2.0), (predict_device, "TV")]
)
def test_predicts_from_single_training_row(spark, predict, expected):
    rows = [
        make_impression(
            "a",
            march_datetime(1),
            revenue=-2.0,
            devicecategory="TV",
            osid=1,
            creativesize="1x1",
        ),
        make_impression("b", march_datetime(8), osid=2, creativesize="2x2"),
        make_impression("c", march_datetime(1), revenue=math.nan, devicecategory=""),
    ]
    assert [row[-1] for row in collect_rows(predict(make_df(spark, rows)))] == [
        expected
    ] * 2


def test_predicts_majority_class_when_features_are_identical(spark):
    rows = [
        make_impression(str(n), march_datetime(1), devicecategory="aab"[n % 3])
        for n in range(60)
    ]
    result = predict_device(
        make_df(spark, [*rows, make_impression("new", march_datetime(20))])
    )
    assert [row[-1] for row in collect_rows(result)] == ["a"]


def test_missing_revenue_is_imputed_from_similar_impressions(spark):
    result = sorted(
        collect_rows(
            estimate_buyer_revenue(make_df(spark, make_patterned_rows(None, None)))
        )
    )
    assert [row[:4] for row in result] == [("a", 201, 200.0, 1), ("b", 201, 800.0, 1)]
    assert [row[4] for row in result] == pytest.approx([1.0, 4.0], rel=0.02)


def generate_impressions(spark, count: int, **column_exprs: str):
    """Generate impressions from SQL expressions over ``id``, with the last sixth in the last week."""
    time_expr = f"timestamp_ntz'2024-03-01' + make_dt_interval(if(id < {count * 5 // 6}, 0, 20))"
    columns = {
        "orderid": "1",
        "lineitemid": "1",
        "keypart": "id",
        "time": time_expr,
        **column_exprs,
    }
    df = spark.range(count).selectExpr(
        *[f"{expr} AS {name}" for name, expr in columns.items()]
    )
    return align_to_schema(df, IMPRESSION_SCHEMA)


def test_revenue_model_handles_high_cardinality_creative_size(spark):
    price_expr = (
        "(1 + pmod(hash(id % 3000), 1000) / 100) * (1 + pmod(hash(id), 100) / 5000)"
    )
    df = generate_impressions(
        spark, 36_000, creativesize="id % 3000", **{REVENUE: price_expr}
    )
    training_df = df.filter("day(time) = 1")
    medians_df = training_df.groupBy("creativesize").agg(median(REVENUE).alias("rule"))
    scored_df = predict_revenue(df).join(df, "keypart").join(medians_df, "creativesize")
    mae_exprs = [
        avg(F.abs(col(name) - col(REVENUE))) for name in ("predicted_revenue", "rule")
    ]
    model_mae, baseline_mae = scored_df.agg(*mae_exprs).first()
    assert model_mae <= baseline_mae * (1 + 1e-9)


@pytest.mark.parametrize("clue", ["osid", "creativesize"])
def test_device_model_handles_high_cardinality_features_and_many_classes(spark, clue):
    df = generate_impressions(
        spark, 36_000, devicecategory="id % 3000 % 40", **{clue: "id % 3000"}
    )
    assert (
        predict_device(df).filter("actual_category = predicted_category").count()
        == 6000
    )


def test_missing_revenue_is_imputed_with_mean_for_skewed_prices(spark):
    price_expr = "(1 + id % 3) * array(0, -1, 1, 1, 1, 2, 40)[int(id % 7)]"
    df = generate_impressions(
        spark,
        21_000,
        buyer="id % 3",
        **{REVENUE: f"if(id % 5 = 0, NULL, {price_expr})"},
    )
    totals = sorted(
        collect_rows(estimate_buyer_revenue(df).select("buyer", "estimated_revenue"))
    )
    assert [total for _, total in totals] == pytest.approx(
        [8800, 17_600, 26_400], rel=0.01
    )


def test_every_buyer_with_unpriced_impressions_gets_an_estimate(spark, dataset, duck):
    result = estimates.unpriced_revenue_by_buyer(spark, dataset)
    unpriced_count_sql = f"count(*) FILTER (NOT coalesce(isfinite({REVENUE}), false))"
    expected_sql = f"""SELECT buyer, count(*), sum({REVENUE}) FILTER (isfinite({REVENUE})),
        {unpriced_count_sql}, {unpriced_count_sql} > 0 FROM ad_data GROUP BY buyer"""
    flagged_df = result.withColumn("estimated_revenue", is_finite("estimated_revenue"))
    assert_same_rows(flagged_df, duck.sql(expected_sql).fetchall())


def test_anomalies_are_rare_and_include_all_peak_hour_outages(spark, dataset):
    hours = estimates.hourly_anomalies(spark, dataset).collect()
    assert (
        len(hours) in (0, 168) and sum(hour.verdict != "normal" for hour in hours) < 10
    )
    outage_hours = [
        hour for hour in hours if hour.record_count == 0 and hour.expected_count > 7
    ]
    assert all(hour.verdict == "short" for hour in outage_hours)


def test_flags_missing_and_doubled_hours_but_not_weekly_peak(spark):
    def get_record_count(hour) -> int:
        baseline = 900 if (hour.weekday(), hour.hour) == (4, 20) else 100
        return {march_datetime(25, 3): 0, march_datetime(26, 4): 200}.get(
            hour, baseline
        )

    hours = [march_datetime(1) + timedelta(hours=n) for n in range(28 * 24)]
    df = make_df(
        spark,
        [make_impression("k", hour, cityid=get_record_count(hour)) for hour in hours],
    )
    df = df.select("time", explode(array_repeat("time", "cityid")))
    anomalies_df = flag_hourly_anomalies(forecast_last_week(df)).filter(
        "verdict <> 'normal'"
    )
    assert_same_rows(
        anomalies_df.select("day", "hour", "expected_count", "verdict"),
        [
            (march_datetime(25).date(), 3, 100.0, "short"),
            (march_datetime(26).date(), 4, 100.0, "excess"),
        ],
    )


def test_forecast_covers_full_week_for_single_day_input(spark):
    result = collect_rows(
        forecast_last_week(
            make_df(spark, [make_impression("a", march_datetime(10, 2, 30))])
        )
    )
    assert len(result) == 168 and {row[3] for row in result} == {0.0}
    assert [row[:3] for row in result if row[2]] == [(march_datetime(10).date(), 2, 1)]

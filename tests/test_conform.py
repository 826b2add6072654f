"""Tests for casting and validating raw records. The malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from adweir.operators.conform import (
    conform_records,
    restore_quarantined_records,
    validate_records,
)
from adweir.schema import COLUMNS, RAW_FIELDS, REVENUE
from adweir.session import temporary_settings
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_raw_df, make_text_record


def cast_values(
    spark, column: str, raw_values, source_file: str = "a.csv", **options
) -> dict:
    records = [{"source_file": source_file, column: text} for text in raw_values]
    result_df = conform_records(make_raw_df(spark, records), **options).select(
        "row_no", column
    )
    return dict(
        zip(
            raw_values,
            [value for _, value in sorted(collect_rows(result_df))],
            strict=True,
        )
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(request, spark):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_timestamps(any_mode):
    timestamp = datetime(2024, 3, 10, 2, 30)
    expected = {
        "2024-03-10 02:30:00": timestamp,
        "2024-03-10-02:30:00": timestamp,
        " 03/10/2024T02:30:00Z ": timestamp,
        "2024-03-10T02:30:00-08:00": timestamp,
        "2024-03-10 02:30:00.5+02:00": timestamp.replace(microsecond=500000),
        "2024-03-10 02:30:00.000001": timestamp.replace(microsecond=1),
        "02/29/2024": datetime(2024, 2, 29),
        "0001-01-01": datetime(1, 1, 1),
        "1582-10-10": datetime(1582, 10, 10),
        "9999-12-31 23:59:59.999999": datetime.max,
    }
    invalid_values = [
        *[
            None,
            "",
            " ",
            "soon",
            "2024",
            "2024-3-10",
            "2024-03-10Z",
            "2024-03-10 02:30",
        ],
        *["0000-01-01", "01/01/0000", "2023-02-29", "13/01/2024", "2024-00-10"],
        "\u0662\u0660\u0662\u0664-03-10",
        *["2024-03-10 24:00:00", "2024-03-10 02:60:00", "2024-03-10 02:30:60"],
        *[
            "2024-03-10 02:30:00.1234567",
            "2024-03-10  02:30:00",
            "2024-03-10\n",
            "\t2024-03-10",
        ],
    ]
    expected |= dict.fromkeys(invalid_values)
    assert cast_values(any_mode, "time", expected) == expected


def test_parses_integers(any_mode):
    expected = {
        "12": 12,
        "007": 7,
        " +3 ": 3,
        "12.0": 12,
        "2.5": 3,
        "-2.5": -3,
        "1e1": 10,
    }
    expected |= {"25E-1": 3, "0.5": 1, "0.4" + "9" * 60: 0, "0" * 50 + "1": 1, "-0": 0}
    expected |= {
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        "1" + "0" * 60 + "e-60": 1,
    }
    expected |= {"1e-999999999": 0, "0e99999999999999": 0, "0." + "0" * 60 + "7e61": 7}
    invalid_values = [
        None,
        "",
        "2147483647.5",
        "1e999999999",
        ".5",
        "5.",
        "1d",
        "0x1",
        "1\n",
        "\t1",
    ]
    expected |= dict.fromkeys(
        [*invalid_values, "1,0", "1 0", "NaN", "--1", "1e", "\u0663"]
    )
    assert cast_values(any_mode, "cityid", expected) == expected


def test_bigint_ids_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    raw_values = [
        f"{sign}{2**63 + offset}{fraction}"
        for sign in ("", "-")
        for offset in (-2, -1, 0, 1)
        for fraction in ("", ".49", ".5")
    ]
    raw_values += [
        f"{rng.getrandbits(60)}.{rng.randrange(99)}e{n}" for n in range(-25, 5)
    ]
    rounded = {
        text: int(Decimal(text).to_integral_value(ROUND_HALF_UP)) for text in raw_values
    }
    expected = {
        text: n if -(2**63) <= n < 2**63 else None for text, n in rounded.items()
    }
    assert cast_values(spark, "gfpcontentid", raw_values) == expected


def test_parses_doubles(any_mode):
    expected = {" 1.5E-4 ": 0.00015, "+3": 3.0, "-0.1": -0.1, "1e-999": 0.0}
    expected |= dict.fromkeys(
        [None, " ", "1e999", "Infinity", "NaN", "1f", "0,0012", "$1"]
    )
    assert cast_values(any_mode, REVENUE, expected) == expected


def test_parses_flags_by_truthiness(spark):
    expected = dict.fromkeys([" FALSE ", "0", "0.0", "-0", "0e3"], False)
    expected |= dict.fromkeys(
        ["true", "N", "no", "f", "2", "0.", "1e-999", None, "", " "], True
    )
    assert cast_values(spark, "anonymous", expected) == expected


def test_missing_flags_are_false_in_json_files(spark):
    expected = {None: False, "": False, " ": False, "no": True}
    assert cast_values(spark, "anonymous", expected, source_file="a.json") == expected


def test_parses_flags_in_strict_mode(spark):
    expected = dict.fromkeys(["TRUE", " t ", "Yes", "y", "1"], True)
    expected |= dict.fromkeys(["False", "f", "NO", "n", "0"], False)
    expected |= dict.fromkeys([None, "", "2", "0.0", "Handset", "true\n"])
    assert cast_values(spark, "anonymous", expected, strict_flags=True) == expected


def test_strings_are_preserved_unless_empty(spark):
    expected = {"007": "007", " ": " ", "NA": "NA", "x" * 300: "x" * 300, "": None}
    assert cast_values(spark, "keypart", expected) == expected


def test_column_matching_ignores_case_and_order(spark):
    raw_df = spark.sql(
        "SELECT 'site' AS Domain, '5' AS OrderId, 'a.csv' AS source_file"
    )
    result_df = conform_records(raw_df)
    assert result_df.columns == ["source_file", *COLUMNS]
    assert collect_rows(result_df.select("orderid", "buyer")) == [(5, None)]


def test_rejects_columns_that_differ_only_in_case(spark):
    with pytest.raises(ValueError, match="Repeated columns: time"):
        conform_records(spark.sql("SELECT '' AS Time, '' AS TIME"))


def test_validation_errors_are_deduplicated_and_sorted(spark):
    records = [
        make_text_record(
            time=None, anonymous="?", domain="x" * 999, creativesize="\U0001f600" * 10
        ),
        make_text_record(keypart=""),
        make_text_record(orderid="x"),
        make_text_record(orderid=" "),
        make_text_record(
            time="soon",
            osid="1e10",
            cityid="-",
            creativesize="300x250    ",
            keypart=None,
        ),
    ]
    assert_same_rows(
        validate_records(make_raw_df(spark, records)).select(
            "row_no", "reasons", "bad_columns"
        ),
        [
            (1, "", ""),
            (2, "null_key", "keypart"),
            (3, "bad_number,null_key", "orderid"),
            (4, "null_key", "orderid"),
            (
                5,
                "bad_number,bad_time,null_key,too_long",
                "cityid,creativesize,keypart,osid,time",
            ),
        ],
    )


def test_invalid_records_preserve_raw_values(spark):
    raw_df = make_raw_df(
        spark, [{name: f" {name} " for name in RAW_FIELDS}, {"keypart": ""}]
    )
    assert_same_rows(
        restore_quarantined_records(validate_records(raw_df)), collect_rows(raw_df)
    )

"""Tests for reading log files and listing buckets. The corrupt files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import math
import os
import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from adweir.operators.ledger import describe_files
from adweir.sources import bucket as buckets
from adweir.sources import logfiles
from adweir.sources.bucket import list_bucket
from adweir.sources.logfiles import ReadOptions
from adweir.sources.tables import FILE_REPORTS
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    to_csv_bytes,
    to_json_bytes,
    make_edge_case_tables,
    landing,
    write_files,
)


def fields(spark, filename: str, data: bytes, *columns: str, **options) -> list[tuple]:
    entries_df = logfiles.read_entries(
        landing(spark, {filename: data}), options=ReadOptions(**options)
    )
    records_df = entries_df.filter("kind = 'record'").select("row_no", *columns)
    return [row[1:] for row in sorted(collect_rows(records_df))]


def test_csv_dialect(spark):
    data = (
        '\ufeff"BUYER",other,KeyPart,buyer\r\n'
        '"x ""y"", z",1,007,second\r\n'
        "\r\n"
        '"two\r\nlines",2, padded ,second,surplus\n'
        'back\\,3,"NA"\n'
        '""\n'
        "na"
    )
    assert fields(spark, "a.csv", data.encode(), "buyer", "keypart", "time") == [
        ('x "y", z', "007", None),
        ("two\r\nlines", " padded ", None),
        ("back\\", None, None),
        (None, None, None),
        ("na", None, None),
    ]


def test_random_csv_matches_stdlib_reader(spark):
    rng = random.Random(2)
    fragments = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\\",
        "\0",
        "a b",
        "\U0001f600",
        "x" * 300,
    ]
    text = "buyer,keypart,product\n" + "".join(rng.choices(fragments, k=100_000))
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
    expected = [tuple(field or None for field in [*row, "", ""][:3]) for row in rows]
    assert (
        fields(spark, "a.csv", text.encode(), "buyer", "keypart", "product") == expected
    )


def test_long_fields_and_multi_member_gzip_are_not_truncated(spark):
    long_text = 'x"\n' * 500_000
    data = gzip.compress(to_csv_bytes([{"buyer": long_text}])) + gzip.compress(
        b"second\n"
    )
    assert fields(spark, "a.csv.gz", data, "buyer") == [(long_text,), ("second",)]


def test_json_values_preserve_literal_text(spark):
    data = rb"""[{"Buyer": 12345678901234567890123}, {"buyer": 1.50E-4}, {"BUYER": true},
        {"Buyer": "NA"}, {"Buyer": ""}, {"Buyer": null}, {"other": 1}, {"Buyer": "\u00e9\n"},
        {"Buyer": "first", "buyer": "second"}, {"Buyer": "half \ud83d"}]"""
    expected = [
        "12345678901234567890123",
        "1.50E-4",
        "true",
        "NA",
        "",
        None,
        None,
        "\u00e9\n",
    ]
    assert fields(spark, "a.json", data, "buyer") == list(
        zip([*expected, "first", "half ?"])
    )


@pytest.mark.parametrize("layout", ["records", "lines", "arrays", "maps"])
def test_all_json_layouts_return_same_records_up_to_limit(spark, layout):
    records = [
        {"KeyPart": f"k\u2028{n}", **({"OSId": n} if n % 2 else {})}
        for n in range(1200)
    ]
    data = to_json_bytes(records, layout, indent=2).replace(
        rb"\u2028", "\u2028".encode()
    )
    expected = [(f"k\u2028{n}", str(n) if n % 2 else None) for n in range(1001)]
    assert (
        fields(spark, "a.json", data, "keypart", "osid", max_records_per_file=1001)
        == expected
    )


def test_listing_includes_empty_hidden_and_nested_objects(spark, tmp_path):
    names = [
        "_SUCCESS",
        ".hidden/a%20b (1).csv",
        "1/2/3/4/5/6/deep.json",
        "day=1/[x].csv.gz",
    ]
    bucket = write_files(
        tmp_path, {name: b"x" * size for size, name in enumerate(names)}
    )
    for name in names:
        os.utime(tmp_path / name, (86400, 86400))
    formats = ["unsupported", "csv", "json", "csv.gz"]
    assert_same_rows(
        describe_files(list_bucket(spark, bucket)),
        [
            (name, name.split("/")[-1], formats[size], size, datetime(1970, 1, 2))
            for size, name in enumerate(names)
        ],
    )


def test_flat_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(buckets, "_ENTRIES_PER_BATCH", 4)
    bucket = write_files(tmp_path, {f"{n}.csv": b"" for n in range(10)})
    root_batch = pa.record_batch({"object_name": [""], "is_folder": [True]})
    assert [
        len(batch) for batch in buckets._expand_folders([root_batch], bucket, True)
    ] == [0, 4, 4, 2]


def test_bucket_and_landing_table_return_same_entries(spark, tmp_path):
    files = {
        row["object_name"]: row["file_bytes"]
        for row in make_edge_case_tables()["landing_files"]
    }
    bucket_df = logfiles.read_entries(list_bucket(spark, write_files(tmp_path, files)))
    table_df = logfiles.read_entries(landing(spark, files))
    assert_same_rows(
        bucket_df.drop("uploaded_at"), collect_rows(table_df.drop("uploaded_at"))
    )


def test_storage_error_fails_job_instead_of_rejecting_file(spark, tmp_path):
    listing_df = list_bucket(spark, write_files(tmp_path, {"a.csv.gz": b""}))
    missing_file_df = listing_df.withColumn("object_name", lit("b.csv.gz"))
    with pytest.raises(PythonException, match="FileNotFoundError"):
        logfiles.check_files(missing_file_df).collect()


def test_listing_missing_bucket_raises(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        list_bucket(spark, str(tmp_path / "absent"))

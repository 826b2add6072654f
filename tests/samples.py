"""Builders for small test inputs. All names, records and corrupt files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adweir.schema import DELIVERY_SCHEMA, FLAGS, LANDING_SCHEMA, RAW_SCHEMA, REVENUE
from adweir.sources.dataset import SCHEMAS


def march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2024."""
    return datetime(2024, 3, day, hour, minute)


def make_impression(
    keypart: str | None, time: datetime | None = None, **values
) -> dict:
    """Build a typed record for order 1, line item 1; ``revenue`` is an alias for ``REVENUE``."""
    values[REVENUE] = values.pop("revenue", None)
    return {"orderid": 1, "lineitemid": 1, "keypart": keypart, "time": time, **values}


def make_text_record(
    keypart: str | None = "k", time: str | None = "2024-03-01", **fields
) -> dict:
    """Build a valid raw record with all required fields."""
    required = {"time": time, "orderid": "1", "lineitemid": "1", "keypart": keypart}
    return {**required, **dict.fromkeys(FLAGS, "true"), **fields}


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = DELIVERY_SCHEMA
):
    """Create a DataFrame from the given rows, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    """Create a DataFrame of raw records numbered from 1, defaulting to a single CSV source file."""
    return make_df(spark, add_source_metadata(records), RAW_SCHEMA)


def add_source_metadata(records: Sequence[dict]) -> list[dict]:
    """Add default ``source_file`` and ``row_no`` values to raw records."""
    return [
        {"source_file": "a.csv", "row_no": n, **record}
        for n, record in enumerate(records, 1)
    ]


def make_landing_rows(
    files: Mapping[str, bytes], first_upload: datetime = march_datetime(28)
) -> list[dict]:
    """Build one landing row per file, with upload times an hour apart in the given order."""
    return [
        {
            "object_name": name,
            "uploaded_at": first_upload + timedelta(hours=n),
            "file_bytes": data,
        }
        for n, (name, data) in enumerate(files.items())
    ]


def landing(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Create a landing DataFrame from the given files."""
    return make_df(spark, make_landing_rows(files), LANDING_SCHEMA)


def to_csv_bytes(records: Sequence[dict], **dialect) -> bytes:
    """Serialize records as CSV with a header row."""
    buffer = io.StringIO()
    columns = list({name: None for record in records for name in record})
    writer = csv.DictWriter(buffer, columns, **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue().encode()


def to_json_bytes(
    records: Sequence[dict], layout: str = "records", indent: int | None = None
) -> bytes:
    """Serialize to JSON as ``records``, ``lines``, column ``arrays`` or column ``maps``."""
    if layout == "lines":
        return "".join(json.dumps(record) + "\n" for record in records).encode()
    columns = list({name: None for record in records for name in record})
    reversed_rows = list(enumerate(records))[::-1]
    layouts = {
        "records": records,
        "arrays": {name: [record.get(name) for record in records] for name in columns},
        "maps": {
            name: {n: row[name] for n, row in reversed_rows if name in row}
            for name in columns
        },
    }
    return json.dumps(layouts[layout], indent=indent).encode()


def write_parquet(
    path: Path, rows: Iterable[dict], schema: StructType = DELIVERY_SCHEMA
) -> None:
    """Write a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_files(bucket_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write files to a local bucket directory and return its path."""
    for name, data in files.items():
        (bucket_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (bucket_dir / name).write_bytes(data)
    return str(bucket_dir)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a dataset directory. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{table}.parquet", tables.get(table, []), schema)
    return str(data_dir)


# U+FFFF sorts before the emoji by code point, but after it in UTF-16.
_NAMES = [
    None,
    "",
    "NA",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uffff",
    "\U0001f600",
    'x,"y"\n\\',
]
_KEYPARTS = [
    "0",
    "007",
    "7",
    "k",
    "K",
    "k ",
    "\uffff",
    "\U0001f600",
    *map(str, range(10, 30)),
]
# 02:30 on 10 March falls in New York's daylight saving time gap.
_TIMES = [
    None,
    march_datetime(9, 23, 59),
    march_datetime(10),
    march_datetime(10, 2, 30),
    march_datetime(10, 3),
    march_datetime(12, 7),
    march_datetime(26, 1),
]
_TEXT_CHOICES = {
    "time": [
        None,
        " ",
        "03/10/2024 02:30:00",
        "2024-03-10T02:30:00.5+02:00",
        "2024-02-30",
    ],
    "orderid": [None, "2", " 1 ", "1.0", "+2", "1e0", "x"],
    "lineitemid": ["", "2", "1.5"],
    "cityid": ["12.0", "-2.5", "2147483648", "unknown"],
    "gfpcontentid": ["9007199254740993", "9223372036854775808"],
    "creativesize": ["\U0001f600" * 10, "300x250     "],
    REVENUE: ["1.5E-4", "-0.25", "1e999", "0,0012", ".5"],
    "mobiledevice": [None, " ", "FALSE", "0e3", "no", "2", " Y "],
    "buyer": _NAMES,
    "domain": ["x" * 300],
}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate low-cardinality tables with frequent ties, nulls and near-identical strings."""
    rng = random.Random(5)

    def generate_impression(orderid, lineitemid, keypart) -> dict:
        return make_impression(
            keypart,
            rng.choice(_TIMES),
            orderid=orderid,
            lineitemid=lineitemid,
            revenue=rng.choice([None, 0.0, -0.5, 0.1, 0.007]),
            advertiserid=rng.choice([None, 1, -1]),
            timeusec2=rng.choice([None, -(2**63), 2**63 - 1, 1000]),
            osid=rng.choice([None, 1, 2]),
            anonymous=rng.choice([None, True, False]),
            buyer=rng.choice(_NAMES + [f"buyer {n}" for n in range(4)]),
            advertiser=rng.choice(_NAMES),
            devicecategory=rng.choice(_NAMES[:6]),
            impressionid=rng.choice([None, "", f"id{rng.randrange(200)}"]),
        )

    def generate_raw_record() -> dict:
        overrides = {
            name: rng.choice(choices)
            for name, choices in _TEXT_CHOICES.items()
            if rng.random() < 0.3
        }
        return {
            **make_text_record(rng.choice(["", *_KEYPARTS]), "2024-03-10"),
            **overrides,
        }

    def generate_raw_records(count: int = 12) -> list[dict]:
        return [generate_raw_record() for _ in range(count)]

    keys = [
        (order, item, part) for order in (1, 2) for item in (1, 2) for part in _KEYPARTS
    ]
    existing_rows = [generate_impression(*key) for key in rng.sample(keys, 70)]
    null_keys = [(None, 1, "k"), (1, None, "k"), (1, 1, None), (None, None, None)]
    new_rows = [
        generate_impression(*key)
        for key in rng.choices(keys, k=150) + [keys[0]] * 100 + null_keys * 3
    ]
    new_rows += existing_rows[:20] + new_rows[:20]
    source_files = ["old/a.csv", "old/b.json", "again/a.csv", "c.csv.gz", "d.json"]
    shared_csv = to_csv_bytes(generate_raw_records())
    files = {
        "logs/plain.csv": shared_csv,
        "logs/seen.csv": to_csv_bytes(generate_raw_records()),
        "logs/SEEN.csv": to_csv_bytes(
            generate_raw_records(), quoting=csv.QUOTE_ALL, lineterminator="\n"
        ),
        "bom (1).csv": b"\xef\xbb\xbf\r\n"
        + to_csv_bytes(generate_raw_records())
        + b"\n \n2024-03-11,2,2,short\n",
        "reversed.csv": to_csv_bytes(
            [
                {k.upper(): v for k, v in reversed(r.items())}
                for r in generate_raw_records()
            ]
        ),
        "long.csv.gz": gzip.compress(
            to_csv_bytes([make_text_record(f"n{n}") for n in range(1200)])
        ),
        "zipped.csv.gz": gzip.compress(to_csv_bytes(generate_raw_records())),
        "cut.csv.gz": gzip.compress(to_csv_bytes(generate_raw_records()))[:-9],
        "plain.csv.gz": shared_csv,
        "latin.csv": shared_csv + b"\xe9",
        "empty.csv": b"",
        "blank.json": b" \n",
        "header.csv": shared_csv.splitlines()[0],
        "lacking.csv.gz": gzip.compress(b"OrderId,LineItemId,KeyPart\n9,9,lacking\n"),
        "extra.csv": to_csv_bytes([make_text_record(Zone="1", area="2")]),
        "consent.csv": to_csv_bytes(
            [make_text_record("consent", ConsentState="granted")]
        ),
        "records.json": to_json_bytes(generate_raw_records(), indent=1),
        "arrays.json": to_json_bytes(generate_raw_records(), "arrays"),
        "maps.json": to_json_bytes(
            [make_text_record(f"m{n}") for n in range(1100)], "maps"
        ),
        "lines.json": to_json_bytes(generate_raw_records(), "lines"),
        "broken.json": b'[1]\n\n{"time": \n'.join(
            to_json_bytes(generate_raw_records(n), "lines") for n in (12, 1)
        ),
        "cut.json": to_json_bytes(generate_raw_records())[:-5],
        "upper.CSV": shared_csv,
        "x.json.gz": gzip.compress(to_json_bytes(generate_raw_records())),
        "a/_SUCCESS": b"",
        "b/_SUCCESS": b"",
        "late/plain.csv": to_csv_bytes(generate_raw_records()),
        "late/fresh.csv": to_csv_bytes(generate_raw_records()),
        "later/fresh.csv": to_csv_bytes(generate_raw_records()),
    }
    processed_filenames = [
        "seen.csv",
        "seen.csv",
        "a.csv",
        "b.json",
        "gone.csv",
        "PLAIN.csv",
        "x.json.gz",
    ]
    return {
        "ad_data": existing_rows,
        "new_impressions": [
            {
                **row,
                "received_at": rng.choice(
                    [march_datetime(25), march_datetime(25, 1), march_datetime(27)]
                ),
            }
            for row in new_rows
        ],
        "raw_impressions": add_source_metadata(
            [
                {**record, "source_file": rng.choice(source_files)}
                for record in generate_raw_records(400)
            ]
        ),
        "landing_files": make_landing_rows(files),
        "processed_files": [
            {
                "id": 3 * n,
                "filename": name,
                "processed_at": [None, march_datetime(1), march_datetime(31)][n % 3],
            }
            for n, name in enumerate(processed_filenames)
        ],
    }

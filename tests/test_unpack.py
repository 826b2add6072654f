"""Properties of the step that cuts a file into records, on generated content."""

from __future__ import annotations

import csv
import io
import json
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adweir.functions.filenames import FORMATS
from adweir.functions.json_fields import JsonGrammar
from adweir.sources import unpack

SETTINGS = unpack.UnpackSettings(JsonGrammar().flat_record)
hypothesis_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)

json_values = st.recursive(
    st.none() | st.booleans() | st.floats() | st.sampled_from(["", "x", "\ud83d"]),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(
        st.sampled_from(["Time", "time", "0", "10", "\ud83d"]), inner, max_size=3
    ),
    max_leaves=10,
)


def unpack_to_blocks(file_format: str, data: bytes) -> list[dict]:
    files = pa.RecordBatch.from_pylist([{"format": file_format, "file_bytes": data}])
    batches = unpack.unpack_files(iter([files]), ["format"], SETTINGS)
    return [block for batch in batches for block in batch.to_pylist()]


def flatten_records(blocks: list[dict]) -> list[list]:
    return [record for block in blocks for record in block["records"] or []]


@hypothesis_settings
@given(st.text('a,"\r\n'), st.integers(1, 8))
def test_csv_records_do_not_depend_on_where_a_read_ends(body, read_size):
    with patch.multiple(unpack, _READ_SIZE=read_size, _KEPT_CHARACTERS=12):
        records = flatten_records(unpack_to_blocks("csv", f"header\n{body}".encode()))
    expected = list(filter(None, csv.reader(io.StringIO(body, newline=""))))
    assert [row for record in records for row in csv.reader(record)] == expected


@hypothesis_settings
@given(
    st.lists(st.dictionaries(st.text('a}"\\'), st.text('],}{"\\\n'))), st.integers(1, 8)
)
def test_json_records_do_not_depend_on_where_a_read_ends(items, read_size):
    with patch.multiple(unpack, _READ_SIZE=read_size, _KEPT_CHARACTERS=12):
        records = flatten_records(
            unpack_to_blocks("json", json.dumps(items, indent=read_size % 2).encode())
        )
    assert [json.loads(text) for (text,) in records] == items


@hypothesis_settings
@given(
    st.sampled_from(FORMATS),
    st.binary()
    | st.binary().map(lambda rest: b"\x1f\x8b\x08" + rest)
    | st.lists(json_values.map(json.dumps), max_size=3).map("\n".join).map(str.encode),
)
def test_any_content_gets_one_verdict_that_all_its_blocks_share(file_format, data):
    *content, verdict = unpack_to_blocks(file_format, data)
    assert verdict["kind"] == unpack.FILE
    assert verdict["record_count"] == len(flatten_records(content))
    assert all(block["kind"] != unpack.FILE for block in content)
    assert all(block["problem"] == verdict["problem"] for block in content)

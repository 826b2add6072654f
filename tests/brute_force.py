"""A slow, simple reference parser for log files that shares no code with the library's parser."""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pandas.io.parsers.readers import STR_NA_VALUES
from pyspark.sql.pandas.types import to_arrow_schema

from adweir.schema import RAW_FIELDS, RAW_SCHEMA, REQUIRED_FIELDS

_CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')


@dataclass
class LandingFile:
    """A landing file and its parsed content. ``layout`` is None if nothing could be read."""

    name: str
    uploaded_at: datetime
    format: str | None
    layout: str | None = None
    columns: set[str] = field(default_factory=set)
    records: list[dict] = field(default_factory=list)
    broken_lines: list[tuple[int, str]] = field(default_factory=list)

    @property
    def base_name(self) -> str:
        return self.name.split("/")[-1]

    @property
    def missing(self) -> list[str]:
        return sorted(set(REQUIRED_FIELDS) - self.columns)

    @property
    def unknown(self) -> list[str]:
        return sorted(self.columns - set(RAW_FIELDS))

    @property
    def status(self) -> str:
        if self.format is None:
            return "skipped"
        if self.layout is None or self.broken_lines:
            return "unreadable"
        return "bad_columns" if self.missing or self.unknown else "ok"


def read_landing(duck) -> list[LandingFile]:
    """Parse every file in the landing table, in upload order."""
    rows = duck.sql("FROM landing_files ORDER BY uploaded_at, object_name").fetchall()
    return [_read(*row) for row in rows]


def to_raw_table(
    files: list[LandingFile], max_records_per_file: int | None = None
) -> pa.Table:
    """Convert the files' records to an Arrow table with the ``raw_impressions`` schema."""
    rows = [
        {**record, "source_file": file.name, "row_no": row_no}
        for file in files
        for row_no, record in enumerate(file.records[:max_records_per_file], 1)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMA))


def _read(name: str, uploaded_at: datetime, data: bytes) -> LandingFile:
    suffix = re.search(r"\.(csv|csv\.gz|json)\Z", name)
    file = LandingFile(name, uploaded_at, suffix and suffix[1])
    try:
        text = (zlib.decompress(data, 31) if file.format == "csv.gz" else data).decode(
            "utf-8-sig"
        )
    except (zlib.error, UnicodeDecodeError):
        return file
    if file.format and text.strip():
        (_read_json if file.format == "json" else _read_csv)(file, text)
    return file


def _read_csv(file: LandingFile, text: str) -> None:
    rows, row = [], []
    for match in _CSV_FIELD.finditer(text):
        quoted, unquoted, delimiter = match.groups()
        row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if delimiter != ",":
            if len(row) > 1 or match[0].strip():
                rows.append(row)
            row = []
    header = [name.lower() for name in rows[0]]
    file.layout, file.columns = "csv", set(header)
    for values in rows[1:]:
        pairs = reversed(list(zip(header, values)))
        file.records.append(
            {name: None if text in STR_NA_VALUES else text for name, text in pairs}
        )


def _read_json(file: LandingFile, text: str) -> None:
    lines = [(n, line) for n, line in enumerate(text.split("\n"), 1) if line.strip()]
    if _is_flat(_try_parse_json(lines[0][1])):
        file.layout = "json_lines"
        records = [
            _try_parse_json(line)
            for _, line in lines
            if _is_flat(_try_parse_json(line))
        ]
        file.broken_lines = [
            (n, line) for n, line in lines if not _is_flat(_try_parse_json(line))
        ]
    else:
        records = _extract_document_records(_try_parse_json(text))
        if records is None or not all(map(_is_flat, records)):
            return
        file.layout = "json_document"
    file.columns = {name.lower() for record in records for name in record}
    file.records = [
        {
            k.lower(): json.dumps(v) if isinstance(v, bool) else v
            for k, v in record.items()
        }
        for record in records
    ]


def _extract_document_records(value: object) -> list | None:
    if not isinstance(value, dict):
        return value if isinstance(value, list) else None
    column_types = {type(column) for column in value.values()}
    if column_types == {list} and len({len(column) for column in value.values()}) == 1:
        return [dict(zip(value, row)) for row in zip(*value.values())]
    if column_types == {dict}:
        indexes = sorted(
            {index for column in value.values() for index in column}, key=int
        )
        return [
            {name: column.get(index) for name, column in value.items()}
            for index in indexes
        ]
    return None


def _try_parse_json(text: str) -> object:
    try:
        return json.loads(text, parse_int=str, parse_float=str)
    except ValueError:
        return None


def _is_flat(value: object) -> bool:
    if not isinstance(value, dict):
        return False
    return len(value) > 0 and not any(
        isinstance(item, list | dict) for item in value.values()
    )

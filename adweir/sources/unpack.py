"""Open log files inside a Spark task and split them into blocks of records.

Spark's built-in readers are unsuitable: they bind CSV columns by position across files and emit
partial data from corrupt archives. Record parsing is still left to Spark (see ``logfiles``).

This module is pickled by value, so executors do not need the package installed.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import filterfalse, islice
from typing import BinaryIO, NamedTuple, TextIO

import pyarrow as pa
from pyarrow.fs import FileSystem

FILE = "file"
RECORD = "record"
COLUMNS = "columns"
BROKEN_LINE = "broken_line"
CSV = "csv"
JSON_DOCUMENT = "json_document"
JSON_LINES = "json_lines"

BLOCK_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "layout": pa.string(),
        "problem": pa.string(),
        "columns": pa.list_(pa.string()),
        "row_no": pa.int64(),
        "records": pa.list_(pa.list_(pa.string())),
        "record_count": pa.int64(),
    }
)

RECORDS_PER_BLOCK = 500

_RECORDS_PER_BATCH = 2000
_READ_SIZE = 1 << 20
_MAX_FIELD_SIZE = (1 << 31) - 1

# Files up to this size are fetched and decompressed once. Larger files are streamed twice.
_KEPT_CHARACTERS = 16 << 20

# A record ends at the first unquoted line break. Quoting can only begin at the start of a field.
_CSV_RECORD = re.compile(r'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"?|")++')

# Matches a JSON array element and its leading separator, up to the first unquoted closing brace.
_UP_TO_BRACE = re.compile(r'(?:[^"}]++|"(?:[^"\\]++|\\.?)*+"?)++\}?|\}', re.DOTALL)
_JSON_WHITESPACE = " \t\r\n"


class UnpackSettings(NamedTuple):
    """The first-line regex that detects JSON Lines, a layout filter and a CSV record limit."""

    flat_record: str
    only_layout: str | None = None
    max_csv_records: int | None = None


class FileContent(NamedTuple):
    """A file's metadata and records. ``records`` are read lazily as unparsed text.

    JSON Lines records include their line number. Columnar JSON (``COLUMNS``) is a single item.
    """

    layout: str | None = None
    problem: str | None = None
    columns: list[str] | None = None
    records: Iterable[list[str]] = ()
    kind: str = RECORD


def resolve_bucket_filesystem(bucket: str) -> tuple[FileSystem, str]:
    """Return the file system and root path for a bucket URI or local path."""
    filesystem, root = FileSystem.from_uri(bucket.replace("s3a://", "s3://", 1))
    return filesystem, root.rstrip("/")


def unpack_files(
    batches: Iterator[pa.RecordBatch], carried: list[str], settings: UnpackSettings
) -> Iterator[pa.RecordBatch]:
    """Convert batches of files to batches of blocks, passing through the ``carried`` columns."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    for files in batches:
        passthrough = files.select(carried)
        file_indices, blocks, batch_size = [], [], 0
        for file_index, (file_format, open_bytes) in enumerate(
            _iter_file_openers(files)
        ):
            for block in _iter_blocks(
                _inspect_file(file_format, open_bytes, settings), settings
            ):
                file_indices.append(file_index)
                blocks.append(block)
                batch_size += 1 + len(block.get("records", ()))
                if batch_size >= _RECORDS_PER_BATCH:
                    yield _to_batch(passthrough.take(file_indices), blocks)
                    file_indices, blocks, batch_size = [], [], 0
        if blocks:
            yield _to_batch(passthrough.take(file_indices), blocks)


def _iter_file_openers(
    files: pa.RecordBatch,
) -> Iterator[tuple[str, Callable[[], BinaryIO]]]:
    filesystem_cache = {}
    for index in range(files.num_rows):
        [file] = files.slice(index, 1).to_pylist()
        if "file_bytes" in file:
            yield file["format"], partial(io.BytesIO, file["file_bytes"])
            continue
        if file["bucket"] not in filesystem_cache:
            filesystem_cache[file["bucket"]] = resolve_bucket_filesystem(file["bucket"])
        filesystem, root = filesystem_cache[file["bucket"]]
        path = f"{root}/{file['source_file']}"
        yield file["format"], partial(
            filesystem.open_input_stream, path, None, _READ_SIZE
        )


def _iter_blocks(content: FileContent, settings: UnpackSettings) -> Iterator[dict]:
    if content.layout and settings.only_layout not in (None, content.layout):
        return
    metadata = {
        "layout": content.layout,
        "problem": content.problem,
        "columns": content.columns,
    }
    records, count = iter(content.records), 0
    limited_records = islice(
        records, settings.max_csv_records if content.layout == CSV else None
    )
    while block := list(islice(limited_records, RECORDS_PER_BLOCK)):
        yield {**metadata, "kind": content.kind, "row_no": count + 1, "records": block}
        count += len(block)
    yield {**metadata, "kind": FILE, "record_count": count + sum(1 for _ in records)}


def _to_batch(passthrough: pa.RecordBatch, blocks: list[dict]) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_pylist(blocks, BLOCK_SCHEMA)
    names = passthrough.schema.names + batch.schema.names
    return pa.RecordBatch.from_arrays(passthrough.columns + batch.columns, names)


def _inspect_file(
    file_format: str, open_bytes: Callable[[], BinaryIO], settings: UnpackSettings
) -> FileContent:
    """Decode the entire file to detect corruption before emitting any records.

    Only content errors are caught. A storage error fails the task so that Spark retries it.
    """
    if file_format not in ("csv", "csv.gz", "json"):
        return FileContent(problem="unsupported suffix")

    def open_stream() -> TextIO:
        stream = gzip.open(open_bytes()) if file_format == "csv.gz" else open_bytes()
        return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n")

    try:
        with open_stream() as reader:
            open_text = partial(io.StringIO, reader.read(_KEPT_CHARACTERS))
            while reader.read(_READ_SIZE):
                open_text = open_stream
    except (gzip.BadGzipFile, zlib.error, EOFError):
        return FileContent(problem="cannot be decompressed")
    except UnicodeDecodeError:
        return FileContent(problem="not UTF-8")
    if file_format == "json":
        return _inspect_json(open_text, settings.flat_record)
    records = filterfalse(str.isspace, _iter_matches(open_text, _CSV_RECORD))
    if (header := next(records, None)) is None:
        return FileContent(problem="blank")
    [names] = csv.reader([header.lower()])
    return FileContent(CSV, columns=names, records=([record] for record in records))


def _iter_matches(
    open_text: Callable[[], TextIO], pattern: re.Pattern
) -> Iterator[str]:
    """Yield all matches, buffering each chunk's last match since it may continue in the next."""
    with open_text() as reader:
        buffer = ""
        while chunk := reader.read(max(_READ_SIZE, len(buffer))):
            buffer += chunk
            *complete_matches, last_match = pattern.findall(buffer) or [""]
            yield from complete_matches
            buffer = buffer[buffer.rfind(last_match) :]
        yield from pattern.findall(buffer)


def _inspect_json(
    open_text: Callable[[], TextIO], flat_record_pattern: str
) -> FileContent:
    with open_text() as reader:
        head = next(
            filterfalse(str.isspace, iter(partial(reader.readline, _READ_SIZE), "")),
            None,
        )
        if head is None:
            return FileContent(problem="blank")
        if head.lstrip().startswith("["):
            return FileContent(JSON_DOCUMENT, records=_iter_array_records(open_text))
        first_line = head if head.endswith("\n") else head + reader.readline()
        if re.match(flat_record_pattern, first_line):
            return FileContent(JSON_LINES, records=_iter_numbered_lines(open_text))
        return FileContent(
            JSON_DOCUMENT, records=[[first_line + reader.read()]], kind=COLUMNS
        )


def _iter_numbered_lines(open_text: Callable[[], TextIO]) -> Iterator[list[str]]:
    with open_text() as reader:
        for line_no, line in enumerate(reader, start=1):
            if not line.isspace():
                yield [line.rstrip("\r\n"), str(line_no)]


def _iter_array_records(open_text: Callable[[], TextIO]) -> Iterator[list[str]]:
    """Yield JSON array elements. Invalid delimiters yield an empty record that fails to parse."""
    separator, trailing = "[", ""
    for fragment in _iter_matches(open_text, _UP_TO_BRACE):
        fragment = fragment.lstrip(_JSON_WHITESPACE)
        if fragment.endswith("}"):
            yield [fragment[1:] if fragment.startswith(separator) else ""]
            separator = ","
        else:
            trailing = re.sub(f"[{_JSON_WHITESPACE}]+", "", fragment)
    if trailing != ("]" if separator == "," else "[]"):
        yield [""]

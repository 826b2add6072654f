"""Read CSV, gzipped CSV and JSON logs into a single DataFrame of string fields.

``files_df`` has the columns ``object_name``, ``uploaded_at`` and either ``file_bytes`` (the file
content) or ``bucket`` (where to fetch it from, as returned by ``bucket.list_bucket``).

The task that opens a file only splits it into blocks of records. Blocks are rebalanced before
parsing, so a very large file is processed across the whole cluster. CSV files are validated by
their header. A JSON file's validation result depends on all its records, so the parsed records are
materialized and then joined with that result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat_ws,
    count,
    expr,
    size,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from adweir.functions.csv_fields import parse_csv_fields
from adweir.functions.filenames import UNSUPPORTED, detect_file_format
from adweir.functions.json_fields import JsonGrammar, string_array_literal
from adweir.schema import RAW_FIELDS, REQUIRED_FIELDS
from adweir.session import PARSING_SETTINGS, temporary_settings
from adweir.sources import json_blocks, unpack
from adweir.sources.json_blocks import FILE_METADATA_COLUMNS
from adweir.sources.scratch import materialize
from adweir.sources.unpack import CSV, FILE, RECORD

cloudpickle.register_pickle_by_value(unpack)

OK = "ok"
SKIPPED = "skipped"
UNREADABLE = "unreadable"
BAD_COLUMNS = "bad_columns"

_VALIDATION_COLUMNS = [
    "status",
    "problem",
    "missing_columns",
    "unknown_columns",
    "record_count",
]
_BUCKET_BYTES_PER_TASK = 64 << 20


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading log files.

    ``max_records_per_file`` returns only the first N records of each file; all are still validated.
    ``bare_nan`` allows unquoted NaN (read as null), Infinity and -Infinity in JSON.
    ``only_layout`` skips files whose detected layout is different.
    ``added_fields`` lists the fields allowed in addition to the declared ones.
    """

    max_records_per_file: int | None = None
    bare_nan: bool = False
    only_layout: str | None = None
    added_fields: Sequence[str] = ()

    @property
    def fields(self) -> list[str]:
        """The names of all fields to read."""
        return [*RAW_FIELDS, *self.added_fields]


def check_files(files_df: DataFrame, options: ReadOptions = ReadOptions()) -> DataFrame:
    """Return one row per file with its layout, columns and validation result."""
    json_files_df, other_files_df = _split_off_json(files_df)
    json_summaries_df = json_blocks.summarize(
        _parse_json(json_files_df, options, with_values=False)
    )
    summaries_df = _unpack_blocks(
        other_files_df, replace(options, max_records_per_file=0)
    )
    summaries_df = summaries_df.unionByName(json_summaries_df, allowMissingColumns=True)
    return _with_validation_status(summaries_df, options).select(
        *FILE_METADATA_COLUMNS, "layout", "columns", *_VALIDATION_COLUMNS
    )


def read_entries(
    files_df: DataFrame,
    take: Column | None = None,
    options: ReadOptions = ReadOptions(),
    save: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Read files into three kinds of entries, producing records and reports in a single pass.

    - ``record``: ``row_no`` and the fields as strings, matched by the file's column names.
    - ``file``: a file's validation result. Every file has exactly one, regardless of status.
    - ``broken_line``: a malformed ``line`` from a JSON Lines file.

    ``take`` is a predicate on the validation result that selects which files' content to return.
    JSON is parsed eagerly and materialized with ``save``.
    """
    json_files_df, other_files_df = _split_off_json(files_df)
    blocks_df = _unpack_blocks(other_files_df, options).selectExpr(
        "*", "columns header", "string(NULL) line"
    )
    if not json_files_df.isEmpty():
        with temporary_settings(files_df.sparkSession, PARSING_SETTINGS):
            parsed_df = save(_parse_json(json_files_df, options), "json")
        blocks_df = blocks_df.unionByName(json_blocks.with_summaries(parsed_df))
    blocks_df = _with_validation_status(blocks_df, options)
    if take is not None:
        blocks_df = blocks_df.where((col("kind") == FILE) | take)

    metadata_columns = ["kind", *FILE_METADATA_COLUMNS, *_VALIDATION_COLUMNS, "line"]
    fields = options.fields
    positions = f"transform({string_array_literal(fields)}, name -> int(array_position(header, name)) - 1)"
    records_df = (
        blocks_df.selectExpr(
            *metadata_columns,
            "layout",
            "row_no",
            "records",
            f"{positions} AS positions",
        )
        .hint("rebalance")
        .selectExpr("*", "posexplode_outer(records) AS (place, record)")
        .selectExpr(
            *metadata_columns,
            "positions",
            "row_no + coalesce(place, 0) AS row_no",
            f"if(layout = '{CSV}', {parse_csv_fields('get(record, 0)')}, record) AS record",
        )
    )
    if (limit := options.max_records_per_file) is not None:
        records_df = records_df.where(
            (col("kind") != RECORD) | (col("row_no") <= limit)
        )
    field_exprs = [
        f"get(record, positions[{i}]) AS `{name}`" for i, name in enumerate(fields)
    ]
    return records_df.selectExpr(*metadata_columns, "row_no", *field_exprs)


def read_loadable_records(files_df: DataFrame) -> DataFrame:
    """Return the raw records from files that pass validation, excluding report entries."""
    entries_df = read_entries(files_df, take=col("status") == OK)
    return entries_df.where(col("kind") == RECORD).select(
        "source_file", "row_no", *RAW_FIELDS
    )


def _split_off_json(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    content_column = "file_bytes" if "file_bytes" in files_df.columns else "bucket"
    if content_column == "bucket":
        files_df = _repartition_by_size(files_df)
    with_format_df = files_df.select(
        col("object_name").alias("source_file"),
        "uploaded_at",
        detect_file_format("object_name").alias("format"),
        content_column,
    )
    return with_format_df.where("format = 'json'"), with_format_df.where(
        "format <> 'json'"
    )


def _repartition_by_size(listing_df: DataFrame) -> DataFrame:
    """Repartition a listing based on total file size, which Spark cannot infer from its rows."""
    file_count, total_bytes = listing_df.agg(count("*"), F.sum("size_bytes")).first()
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        file_count, max(parallelism, (total_bytes or 0) // _BUCKET_BYTES_PER_TASK)
    )
    return listing_df.repartition(max(num_partitions, 1))


def _unpack_blocks(files_df: DataFrame, options: ReadOptions) -> DataFrame:
    settings = unpack.UnpackSettings(
        JsonGrammar(options.bare_nan).flat_record,
        options.only_layout,
        options.max_records_per_file,
    )
    metadata_fields = [files_df.schema[name] for name in FILE_METADATA_COLUMNS]
    return files_df.mapInArrow(
        partial(unpack.unpack_files, carried=FILE_METADATA_COLUMNS, settings=settings),
        StructType(metadata_fields + from_arrow_schema(unpack.BLOCK_SCHEMA).fields),
    )


def _parse_json(
    files_df: DataFrame, options: ReadOptions, with_values: bool = True
) -> DataFrame:
    return json_blocks.parse(
        _unpack_blocks(files_df, options), JsonGrammar(options.bare_nan), with_values
    )


def _with_validation_status(blocks_df: DataFrame, options: ReadOptions) -> DataFrame:
    missing_columns = sort_array(
        array_except(expr(string_array_literal(REQUIRED_FIELDS)), "columns")
    )
    unknown_columns = sort_array(
        array_except("columns", expr(string_array_literal(options.fields)))
    )
    is_readable = col("problem").isNull()
    status = (
        when(col("format") == UNSUPPORTED, SKIPPED)
        .when(~is_readable, UNREADABLE)
        .when(size(missing_columns) + size(unknown_columns) > 0, BAD_COLUMNS)
        .otherwise(OK)
    )
    return blocks_df.withColumns(
        {
            "status": status,
            "missing_columns": when(is_readable, concat_ws(",", missing_columns)),
            "unknown_columns": when(is_readable, concat_ws(",", unknown_columns)),
            "record_count": when(is_readable, col("record_count")),
        }
    )

"""Parse the JSON blocks produced by ``unpack`` and aggregate them into per-file summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adweir.functions.json_fields import JsonGrammar, bind_variable, extract_map_values
from adweir.sources.unpack import (
    BROKEN_LINE,
    COLUMNS,
    FILE,
    JSON_LINES,
    RECORD,
    RECORDS_PER_BLOCK,
)

FILE_METADATA_COLUMNS = ["source_file", "uploaded_at", "format"]

_ENTRY_FIELD_TYPES = {
    "row_no": "bigint",
    "header": "array<string>",
    "records": "array<array<string>>",
    "line": "string",
}


def parse(
    blocks_df: DataFrame, grammar: JsonGrammar, with_values: bool = True
) -> DataFrame:
    """Parse each block into a ``header`` and ``records``, plus one row per malformed fragment.

    A column-oriented document arrives whole and is split into blocks. If ``with_values`` is false,
    every record is null, which is enough to validate a file and count its records.
    """
    parse_expr = f"""CASE kind
        WHEN '{RECORD}' THEN {_parse_record_layout(grammar, with_values)}
        WHEN '{COLUMNS}' THEN {_parse_column_layout(grammar, with_values)}
        ELSE array({_build_entry_struct(FILE)}) END"""
    entries_df = blocks_df.hint("rebalance").selectExpr(
        *FILE_METADATA_COLUMNS, "layout", "problem", f"inline({parse_expr})"
    )
    return entries_df.selectExpr("*", "greatest(size(records), 0) AS record_count")


def summarize(parsed_df: DataFrame) -> DataFrame:
    """Aggregate parsed blocks into ``problem``, ``columns`` and ``record_count`` for each file."""
    error_expr = (
        f"if(layout = '{JSON_LINES}', 'has broken lines', 'not a table in JSON')"
    )
    return parsed_df.groupBy(*FILE_METADATA_COLUMNS, "layout").agg(
        expr(
            f"if(bool_or(kind = '{BROKEN_LINE}'), {error_expr}, max(problem)) AS problem"
        ),
        expr("sort_array(array_distinct(flatten(collect_set(header)))) AS columns"),
        expr("sum(record_count) AS record_count"),
    )


def with_summaries(parsed_df: DataFrame) -> DataFrame:
    """Join blocks to their file's summary. Only JSON Lines files keep records after an error."""
    blocks_df = parsed_df.filter(f"kind <> '{RECORD}' OR record_count > 0")
    blocks_df = blocks_df.select(
        "source_file", "kind", "row_no", "header", "records", "line"
    )
    is_usable = f"kind = '{FILE}' OR layout = '{JSON_LINES}' OR isnull(problem)"
    return blocks_df.join(summarize(parsed_df), "source_file").filter(is_usable)


def _build_entry_struct(kind: str, **field_exprs: str) -> str:
    fields = [
        f"cast({field_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in _ENTRY_FIELD_TYPES.items()
    ]
    return f"struct('{kind}' AS kind, {', '.join(fields)})"


def _lowercase_names(names: str) -> str:
    return f"transform({names}, each -> lower(each))"


def _parse_record_layout(grammar: JsonGrammar, with_values: bool) -> str:
    """Build the SQL expression that parses a block of row-oriented JSON.

    Per-record, case-insensitive lookup is used only if the block has names that differ only in case.
    """
    case_insensitive_lookup = bind_variable(
        "own",
        _lowercase_names("map_keys(record)"),
        "transform(names, n -> get(map_values(record), int(array_position(own, lower(n))) - 1))",
    )
    exact_lookup = extract_map_values("parsed", "names")
    records = f"""if(size(array_distinct({_lowercase_names("names")})) = size(names),
        {exact_lookup}, transform(parsed, record -> {case_insensitive_lookup}))"""
    records = records if with_values else "array_repeat(NULL, size(parsed))"
    block = _build_entry_struct(
        RECORD, row_no="row_no", header=_lowercase_names("names"), records=records
    )
    names = "array_distinct(flatten(transform(parsed, record -> map_keys(record))))"
    flat_json_strings = (
        "transform(filter(records, (_, n) -> is_flat[n]), piece -> piece[0])"
    )
    block = bind_variable(
        "parsed",
        grammar.records(flat_json_strings),
        bind_variable("names", names, block),
    )

    malformed = _build_entry_struct(
        BROKEN_LINE, row_no="bigint(get(piece, 1))", line="piece[0]"
    )
    malformed = (
        f"transform(filter(records, (_, n) -> NOT is_flat[n]), piece -> {malformed})"
    )
    is_flat = f"transform(records, piece -> piece[0] RLIKE r'{grammar.flat_record}')"
    return bind_variable("is_flat", is_flat, f"concat(array({block}), {malformed})")


def _parse_column_layout(grammar: JsonGrammar, with_values: bool) -> str:
    first_column = "coalesce(get(document.cells, 0), array())"
    record = (
        "transform(document.cells, cells -> cells[first + n - 1])"
        if with_values
        else "NULL"
    )
    records = f"transform(slice({first_column}, first, {RECORDS_PER_BLOCK}), (_, n) -> {record})"
    block = _build_entry_struct(
        RECORD,
        row_no="first",
        header=_lowercase_names("document.names"),
        records=records,
    )
    block_starts = (
        f"sequence(1, greatest(size({first_column}), 1), {RECORDS_PER_BLOCK})"
    )
    blocks = f"""if(isnull(document),
        array({_build_entry_struct(BROKEN_LINE)}), transform({block_starts}, first -> {block}))"""
    return bind_variable("document", grammar.table("records[0][0]"), blocks)

"""Type conversion and validation of raw text records.

Both steps are projections, with no shuffle or Python UDFs. Records require a ``source_file``
column, and columns that are not log fields pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType

from adweir.functions import parsing
from adweir.operators.columns import lowercase_columns
from adweir.schema import (
    BIGINT,
    BOOLEAN,
    COLUMNS,
    DECLARED_TYPES,
    DOUBLE,
    DROPPED_FIELDS,
    INT,
    KEY,
    RAW_FIELDS,
    TEXT,
    TIMESTAMP,
    get_max_lengths,
    get_storage_types,
)

ACCEPTED = "accepted"
REJECTED = "rejected"


def _text_column_name(name: str) -> str:
    return f"_text_{name}"


def _is_malformed(name: str) -> str:
    return f"(`{name}` IS NULL AND trim({_text_column_name(name)}) <> '')"


def _without_codegen(expression: str) -> str:
    """Exclude the projection containing ``expression`` from whole-stage code generation.

    Fused into one method, the rules for 46 columns are too large to JIT-compile and run at half
    speed. Adding a lambda makes Spark generate many small methods regardless of session config.
    """
    return f"transform(array({expression}), same -> same)[0]"


def _build_validation_rules(
    declared_types: Mapping[str, DataType],
) -> dict[str, dict[str, str]]:
    """Map each rule, in alphabetical order, to the per-column SQL predicates for a violation."""
    numeric_columns = [
        name for name, dtype in declared_types.items() if dtype in (INT, BIGINT, DOUBLE)
    ]
    timestamp_columns = [
        name for name, dtype in declared_types.items() if dtype == TIMESTAMP
    ]
    max_lengths = get_max_lengths(declared_types)
    return {
        "bad_number": {name: _is_malformed(name) for name in numeric_columns},
        "bad_time": {
            name: _without_codegen(_is_malformed(name)) for name in timestamp_columns
        },
        "null_key": {name: f"`{name}` IS NULL" for name in KEY},
        "too_long": {
            name: f"length({_text_column_name(name)}) > {limit}"
            for name, limit in max_lengths.items()
        },
    }


def conform_records(records: DataFrame, strict_flags: bool = False) -> DataFrame:
    """Parse log fields into the table's 46 typed columns and drop the three unused fields.

    Field names are matched case-insensitively. Missing and malformed values become null.
    """
    typed_df, passthrough_columns = _with_typed_columns(
        records, strict_flags, DECLARED_TYPES
    )
    return typed_df.select(*passthrough_columns, *COLUMNS)


def validate_records(
    records: DataFrame,
    strict_flags: bool = False,
    declared_types: Mapping[str, DataType] = DECLARED_TYPES,
) -> DataFrame:
    """Conform records and annotate each with its validation errors.

    Adds ``reasons`` and ``bad_columns``, comma-separated and empty for a valid record, and
    ``original``, a map from field name to raw text for an invalid record.
    """
    typed_df, passthrough_columns = _with_typed_columns(
        records, strict_flags, declared_types
    )
    rules = _build_validation_rules(declared_types)
    checks_by_rule = {rule: list(checks.values()) for rule, checks in rules.items()}
    checks_by_column = {
        name: [checks[name] for checks in rules.values() if name in checks]
        for name in sorted({name for checks in rules.values() for name in checks})
    }
    raw_entries = ", ".join(
        f"'{name}', {_text_column_name(name)}"
        for name in [*declared_types, *DROPPED_FIELDS]
    )
    return typed_df.selectExpr(
        "*", f"{_concat_failed_labels(checks_by_rule)} AS reasons"
    ).selectExpr(
        *[f"`{name}`" for name in [*passthrough_columns, *declared_types]],
        "reasons",
        f"if(reasons = '', '', {_concat_failed_labels(checks_by_column)}) AS bad_columns",
        f"if(reasons = '', NULL, map({raw_entries})) AS original",
    )


def is_valid() -> Column:
    """Return whether a record passed all validation rules."""
    return col("reasons") == ""


def validation_outcome() -> Column:
    """Return ``ACCEPTED`` or ``REJECTED`` for a validated record."""
    return when(is_valid(), ACCEPTED).otherwise(REJECTED)


def restore_quarantined_records(quarantine: DataFrame) -> DataFrame:
    """Restore quarantined records to raw text columns for repair and reprocessing."""
    fields = [f"original['{name}'] AS `{name}`" for name in RAW_FIELDS]
    return quarantine.selectExpr("source_file", "row_no", *fields)


def _with_typed_columns(
    records: DataFrame, strict_flags: bool, declared_types: Mapping[str, DataType]
) -> tuple[DataFrame, list[str]]:
    records = lowercase_columns(records)
    input_columns = records.columns
    log_fields = [*declared_types, *DROPPED_FIELDS]
    passthrough_columns = [name for name in input_columns if name not in log_fields]
    source_exprs = {
        name: f"`{name}`" if name in input_columns else "NULL" for name in log_fields
    }
    text_df = records.selectExpr(
        *[f"`{name}`" for name in passthrough_columns],
        *[
            f"cast({expr} AS string) AS {_text_column_name(name)}"
            for name, expr in source_exprs.items()
        ],
    )
    types = get_storage_types(declared_types)
    parse_exprs = [
        f"{_build_parse_expr(name, dtype, strict_flags)} AS `{name}`"
        for name, dtype in types.items()
    ]
    return text_df.selectExpr("*", *parse_exprs), passthrough_columns


def _build_parse_expr(name: str, dtype: DataType, strict_flags: bool) -> str:
    text_column = _text_column_name(name)
    if dtype == TEXT:
        return f"if({text_column} = '', NULL, {text_column})"
    if dtype == TIMESTAMP:
        return _without_codegen(parsing.parse_timestamp(text_column))
    if dtype == DOUBLE:
        return parsing.parse_double(text_column)
    if dtype == BOOLEAN and strict_flags:
        return parsing.parse_strict_boolean(text_column)
    if dtype == BOOLEAN:
        return parsing.parse_truthy_boolean(text_column, "source_file")
    return parsing.parse_integer(text_column, dtype.simpleString())


def _concat_failed_labels(checks_by_label: dict[str, list[str]]) -> str:
    labels = [
        f"if({' OR '.join(checks)}, '{label}', NULL)"
        for label, checks in checks_by_label.items()
    ]
    return f"concat_ws(',', {', '.join(labels)})"

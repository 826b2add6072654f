"""Shared DuckDB SQL fragments for parsing, validating and merging records."""

from __future__ import annotations

from adweir import schema

COLUMNS = ", ".join(schema.COLUMNS)
KEY = ", ".join(schema.KEY)
HAS_KEY = "(" + " AND ".join(f"{name} IS NOT NULL" for name in schema.KEY) + ")"
DAY = "CAST(time AS DATE)"
HOUR = "CAST(hour(time) AS INTEGER)"
NUMBER_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
TIEBREAK_ORDER = ", ".join(f"{name} ASC NULLS LAST" for name in schema.COLUMNS[1:])


def base_name(path_expr: str) -> str:
    """Build SQL that extracts the last component of a path."""
    return f"string_split({path_expr}, '/')[-1]"


def latest_per_key_sql(source_query: str, arrival_col: str) -> str:
    """Build a query for the latest row per key, breaking ties by descending ``arrival_col``."""
    return f"""SELECT * FROM ({source_query}) QUALIFY row_number() OVER (PARTITION BY {KEY}
        ORDER BY time DESC NULLS LAST, {arrival_col} DESC NULLS LAST, {TIEBREAK_ORDER}) = 1"""


def strict_flag_sql(expr: str) -> str:
    """Build SQL that parses a boolean string, returning null for unrecognized values."""
    return f"""CASE WHEN lower(trim({expr}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim({expr}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def validated_records_sql(strict_flags: bool = False) -> str:
    """Build a query that parses ``raw_impressions`` and adds ``reasons`` and ``bad_columns``."""
    typed_columns = ", ".join(
        f"{_parse_column_sql(name, strict_flags)} AS typed_{name}"
        for name in schema.COLUMNS
    )
    violations = ", ".join(
        f"CASE WHEN {condition} THEN ['{rule}', '{name}'] END"
        for name in schema.COLUMNS
        for rule, condition in _validation_rules_sql(name).items()
    )
    return f"""SELECT source_file, row_no,
        {", ".join(f"typed_{name} AS {name}" for name in schema.COLUMNS)},
        {_failed_labels_sql(1)} AS reasons, {_failed_labels_sql(2)} AS bad_columns
    FROM (SELECT *, [{violations}] AS faults FROM (SELECT *, {typed_columns} FROM raw_impressions))"""


def _failed_labels_sql(label_index: int) -> str:
    labels = f"list_sort(list_distinct([fault[{label_index}] FOR fault IN faults]))"
    return f"coalesce(array_to_string({labels}, ','), '')"


def _parse_column_sql(name: str, strict_flags: bool) -> str:
    data_type = schema.COLUMN_TYPES[name]
    trimmed = f"trim({name}, ' ')"
    is_number = f"regexp_full_match({trimmed}, {NUMBER_PATTERN})"
    if data_type == schema.TEXT:
        return f"nullif({name}, '')"
    if data_type == schema.TIMESTAMP:
        return _parse_timestamp_sql(trimmed)
    if data_type == schema.DOUBLE:
        value = f"TRY_CAST({trimmed} AS DOUBLE)"
        return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"
    if data_type == schema.BOOLEAN and strict_flags:
        return strict_flag_sql(name)
    if data_type == schema.BOOLEAN:
        return f"""CASE WHEN coalesce({trimmed}, '') = '' THEN NOT ends_with(source_file, '.json')
            WHEN {is_number} THEN regexp_matches({trimmed}, '^[^eE]*[1-9]')
            ELSE lower({trimmed}) <> 'false' END"""
    value = f"TRY_CAST(round(TRY_CAST({trimmed} AS DECIMAL(38, 18))) AS {data_type.simpleString()})"
    return f"CASE WHEN {is_number} THEN {value} END"


def _parse_timestamp_sql(expr: str) -> str:
    date_regex = "([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
    time_regex = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
    tz_regex = "(Z|[+-][0-9]{2}:[0-9]{2})"
    return f"""CASE WHEN regexp_full_match({expr}, '{date_regex}([ T-]{time_regex}{tz_regex}?)?')
        AND NOT contains({expr}[:10], '0000')
        THEN CAST(try_strptime({expr}[:10], ['%Y-%m-%d', '%m/%d/%Y']) AS DATE)
            + coalesce(TRY_CAST(regexp_extract({expr}[12:], '^{time_regex}') AS TIME), TIME '00:00:00')
        END"""


def _validation_rules_sql(name: str) -> dict[str, str]:
    rules = {"null_key": f"typed_{name} IS NULL"} if name in schema.KEY else {}
    if name in schema.MAX_LENGTHS:
        rules["too_long"] = f"length({name}) > {schema.MAX_LENGTHS[name]}"
    elif name not in schema.FLAGS:
        rule = "bad_time" if name == "time" else "bad_number"
        rules[rule] = f"trim({name}, ' ') <> '' AND typed_{name} IS NULL"
    return rules


VALIDATED_RECORDS = validated_records_sql()

STORED_AND_NEW_ROWS = f"""
SELECT {COLUMNS}, CAST(NULL AS TIMESTAMP) AS received_at FROM ad_data
UNION ALL SELECT {COLUMNS}, received_at FROM new_impressions"""

KEYED_ROWS = f"SELECT * FROM ({STORED_AND_NEW_ROWS}) WHERE {HAS_KEY}"

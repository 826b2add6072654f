"""Spark SQL expression for splitting a CSV record into fields.

``from_csv`` needs to know the number of columns in advance, but every file has its own header.
"""

from __future__ import annotations

# CSV field values treated as null, whether quoted or not.
NULL_VALUES = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"?'


def parse_csv_fields(record: str) -> str:
    """Parse a record into an array of unquoted, untrimmed fields, with null for missing values."""
    raw_fields = f"""if(contains({record}, '"'),
        regexp_extract_all(',' || {record}, r',((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)'), split({record}, ','))"""
    unquoted = f"""CASE
        WHEN NOT startswith(field, '"') THEN field
        WHEN locate('"', field, 2) = length(field) THEN btrim(field, '"')
        ELSE replace(regexp_extract(field, r'^{_QUOTED_FIELD_PATTERN}'), r'""', '"')
            || regexp_replace(field, r'^{_QUOTED_FIELD_PATTERN}', '') END"""
    null_literals = ", ".join(f"'{value}'" for value in NULL_VALUES)
    return f"""transform(transform({raw_fields}, field -> {unquoted}),
        text -> if(text IN ({null_literals}), NULL, text))"""

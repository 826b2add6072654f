"""Parsers that convert raw log fields to typed values.

Each function takes and returns a Spark SQL expression, for use in ``selectExpr``, ``F.expr`` or
a stored report. Invalid input returns null and never raises, with or without ANSI mode.
Values are validated by regex before casting because Spark's casts accept formats that are not
valid in the logs (``1d``, ``NaN``, ``2024-3-1``).
"""

from __future__ import annotations

NUMBER = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"

_ZERO = r"[+-]?0+(?:\.0+)?(?:[eE][+-]?\d+)?"
_YEAR = r"(?!0000)(\d{4})"
_DATE = rf"(?:{_YEAR}-(\d\d)-(\d\d)|(\d\d)/(\d\d)/{_YEAR})"
_TIME_OF_DAY = r"[ T-](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?"
_TIMESTAMP = rf"{_DATE}(?:{_TIME_OF_DAY})?"
_ISO_TIMESTAMP_REPLACEMENT = "$1$6-$2$4-$3$5 $7"

# Maximum number of digits guaranteed to fit in each integer type.
_SAFE_DIGITS = {"int": 9, "bigint": 18}


def _padded_regex_literal(pattern: str) -> str:
    return rf"r'^ *(?:{pattern}) *\z'"


def is_missing(text: str) -> str:
    """Return true for null, empty or space-only strings."""
    return f"({text} IS NULL OR trim({text}) = '')"


def parse_timestamp(text: str) -> str:
    """Parse ``YYYY-MM-DD`` or ``MM/DD/YYYY`` with an optional time, ignoring any UTC offset."""
    pattern = _padded_regex_literal(_TIMESTAMP)
    return f"""CASE WHEN {text} RLIKE {pattern}
        THEN try_cast(regexp_replace({text}, {pattern}, '{_ISO_TIMESTAMP_REPLACEMENT}') AS timestamp_ntz) END"""


def parse_integer(text: str, type_name: str) -> str:
    """Parse an ``int`` or ``bigint`` without precision loss, rounding half away from zero.

    Plain digits are cast directly. Other formats are cast via decimal, after a magnitude check
    that keeps extreme exponents such as ``1e-999999999`` out of decimal arithmetic.
    """
    return rf"""CASE
        WHEN {text} RLIKE r'^\d{{1,{_SAFE_DIGITS[type_name]}}}\z' THEN cast({text} AS {type_name})
        WHEN {text} RLIKE {_padded_regex_literal(NUMBER)} THEN CASE
            WHEN abs(try_cast({text} AS double)) < 0.25 THEN 0
            WHEN abs(try_cast({text} AS double)) < 1e19
            THEN try_cast(try_cast({text} AS decimal(38, 0)) AS {type_name}) END END"""


def parse_double(text: str) -> str:
    """Parse a finite 64-bit floating-point number."""
    return f"""CASE WHEN {text} RLIKE {_padded_regex_literal(NUMBER)}
        AND abs(try_cast({text} AS double)) < double('Infinity')
        THEN try_cast({text} AS double) END"""


def parse_truthy_boolean(text: str, file_name: str) -> str:
    """Parse a boolean by truthiness: only ``false`` and zero are false, so ``no`` is true.

    A missing value is false in JSON files and true in all other formats.
    """
    return f"""CASE WHEN {is_missing(text)} THEN NOT endswith({file_name}, '.json')
        ELSE {text} NOT RLIKE {_padded_regex_literal(f"(?i:false)|{_ZERO}")} END"""


def parse_strict_boolean(text: str) -> str:
    """Parse true/t/yes/y/1 or false/f/no/n/0, ignoring case. Anything else is null."""
    return f"""CASE WHEN {text} RLIKE {_padded_regex_literal("(?i:true|t|yes|y|1)")} THEN true
        WHEN {text} RLIKE {_padded_regex_literal("(?i:false|f|no|n|0)")} THEN false END"""

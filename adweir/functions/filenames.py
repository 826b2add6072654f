"""Column expressions that derive the base name and file format from an object name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring_index, when

# Supported file extensions (case-sensitive).
FORMATS = ("csv", "csv.gz", "json")
UNSUPPORTED = "unsupported"


def base_name(path_col: str | Column) -> Column:
    """Return the text after the last slash. The ledger identifies files by base name only."""
    return substring_index(path_col, "/", -1)


def detect_file_format(path_col: str) -> Column:
    """Return the entry in ``FORMATS`` that matches the file extension, or ``unsupported``."""
    matches = [when(col(path_col).endswith(f".{suffix}"), suffix) for suffix in FORMATS]
    return coalesce(*matches, lit(UNSUPPORTED))

"""Run user-defined reports stored as SQL files."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from adweir.session import temporary_settings

# Parse "Total Revenue" as an identifier, as in standard SQL, rather than as a string literal.
_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}
_QUOTED_OR_COMMENT = r"""'(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
_BARE_SEMICOLON = re.compile(f"({_QUOTED_OR_COMMENT})|;", re.DOTALL)
_TOKEN = re.compile(rf"{_QUOTED_OR_COMMENT}|\.?\w+|\S", re.DOTALL)

# Tokens that can follow the last sort key of a query or window.
_ORDER_BY_TERMINATORS = {")", "LIMIT", "OFFSET", "ROWS", "RANGE", "WINDOW"}


def run_report(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Run a query against ``tables``, renaming its columns by position if ``labels`` is given.

    The tables are exposed as common table expressions. This leaves the session's views unchanged
    and makes any statement other than a query a syntax error. Unless the query specifies a null
    ordering, nulls sort as larger than all other values, as in PostgreSQL.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    body = _add_null_ordering("(" + _BARE_SEMICOLON.sub(r"\1", query) + "\n)")
    body = body.replace("{", "{{").replace("}", "}}")
    with temporary_settings(spark, _ANSI_QUOTING_SETTINGS):
        report = spark.sql(f"WITH {ctes} {body}", **tables)
    return report if labels is None else label_columns(report, labels)


def label_columns(report: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rename a report's columns by position."""
    if len(labels) != len(report.columns):
        raise ValueError(
            f"{len(labels)} labels do not fit the columns {report.columns}"
        )
    return report.toDF(*labels)


def _add_null_ordering(query: str) -> str:
    """Default sort keys to NULLS LAST, or NULLS FIRST if descending. Spark has no such setting."""
    # One entry per nesting level: the tokens of the current sort key, or None outside ORDER BY.
    sort_key_stack: list[list[str] | None] = [None]
    previous_token = ""

    def rewrite_token(match: re.Match) -> str:
        nonlocal previous_token
        token, sort_key, null_ordering = match[0].upper(), sort_key_stack[-1], ""
        if token.startswith(("--", "/*")):
            return match[0]
        if (
            sort_key
            and sort_key[-1] not in "+-*/%|=<>"
            and (token == "," or token in _ORDER_BY_TERMINATORS)
        ):
            if sort_key[-2:-1] != ["NULLS"]:
                null_ordering = (
                    " NULLS FIRST " if sort_key[-1] == "DESC" else " NULLS LAST "
                )
            sort_key_stack[-1] = [] if token == "," else None
        elif sort_key is not None:
            sort_key.append(token)
        elif (previous_token, token) == ("ORDER", "BY"):
            sort_key_stack[-1] = []
        if token == "(":
            sort_key_stack.append(None)
        elif token == ")" and len(sort_key_stack) > 1:
            sort_key_stack.pop()
        previous_token = token
        return null_ordering + match[0]

    return _TOKEN.sub(rewrite_token, query)

"""Order-insensitive row comparisons, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving their order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left}\n!=\n{right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, duck, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual = df.toArrow()
    expected = duck.sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert_same_rows(actual, collect_rows(expected))


def _type_name(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other

"""Column name normalisation and schema alignment."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if the result has duplicates."""
    names = [name.lower() for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Repeated columns: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to ``schema``, matching names case-insensitively.

    Missing columns are filled with null. Unknown columns raise ``ValueError`` before any job runs.
    """
    df = lowercase_columns(df)
    if df.dtypes == [(field.name, field.dataType.simpleString()) for field in schema]:
        return df
    input_columns = set(df.columns)
    if unknown_columns := sorted(input_columns - set(schema.names)):
        raise ValueError(f"Unknown columns: {', '.join(unknown_columns)}")
    source_exprs = [
        f"`{name}`" if name in input_columns else "NULL" for name in schema.names
    ]
    return df.selectExpr(
        *[
            f"cast({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for expr, field in zip(source_exprs, schema, strict=True)
        ]
    )

"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from adweir.operators.joins import with_bloom_filter_flag


def nest_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_columns`` at the top level."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return df.select(struct("*").alias("row"), *aliased_columns)


def unnest_columns(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    field_names = df.schema["row"].dataType.names
    columns = {
        name.lower(): col("row").getField(name).alias(name) for name in field_names
    }
    columns |= {
        name.lower(): column.alias(name)
        for name, column in (result_columns or {}).items()
    }
    return df.select(*columns.values())


def join_decisions(
    documents: DataFrame, id_column: str, decisions: DataFrame
) -> DataFrame:
    """Nest document columns and left-join materialised ``decisions`` on ``id``.

    Only a minority of documents are expected to have a decision. Those ruled out by a Bloom filter
    bypass the join and are never shuffled.
    """
    nested_df = nest_columns(documents, id=col(id_column).cast("bigint"))
    nested_df = with_bloom_filter_flag(
        nested_df, "id", decisions.select("id"), "is_concerned"
    )
    joined_df = nested_df.filter("is_concerned").join(decisions, "id", "left")
    return joined_df.unionByName(
        nested_df.filter("NOT is_concerned"), allowMissingColumns=True
    )

"""Return job metrics as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def build_metrics_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], ddl: str
) -> DataFrame:
    """Build a small DataFrame from literals, since ``createDataFrame`` starts a Python worker."""
    schema = StructType.fromDDL(ddl)
    structs = [struct(*map(lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))

"""Duplicate impression metrics: counts, conflicts, revenue impact and sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
)

from adweir.functions.clock import event_day
from adweir.functions.keys import has_non_null_key, row_digest
from adweir.operators.joins import join_group_summary
from adweir.operators.merge import merge_latest, union_history
from adweir.schema import KEY, REVENUE, VALUE_COLUMNS
from adweir.sources.scratch import materialize

# Column sets that could serve as the key of an impression.
CANDIDATE_KEYS = [
    KEY,
    ["orderid", "keypart"],
    ["lineitemid", "keypart"],
    ["keypart", "timeusec2"],
    ["keypart"],
    ["impressionid"],
]


def _coalesce_zero(metric: Column) -> Column:
    return coalesce(metric, lit(0))


def _count_rows_per_key(df: DataFrame) -> DataFrame:
    return df.groupBy(*KEY).agg(count("*").alias("rows"))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row count of the rows deduplication would drop. Nulls in keys compare equal."""
    duplicate_count = _coalesce_zero(F.sum(col("rows") - 1))
    return _count_rows_per_key(df).agg(duplicate_count.alias("duplicates_dropped"))


def count_key_violations(df: DataFrame) -> DataFrame:
    """Return one row with counts of input rows, rows with a null key column, and duplicate keys."""
    return _count_rows_per_key(df).agg(
        _coalesce_zero(F.sum("rows")).alias("offered_rows"),
        _coalesce_zero(F.sum(when(~has_non_null_key(), col("rows")))).alias(
            "null_key_rows"
        ),
        count_if(has_non_null_key() & (col("rows") > 1)).alias("repeated_keys"),
    )


def repeated_keys(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return duplicate keys with their row counts and number of distinct versions."""
    versions = (
        union_history(stored, batch)
        .groupBy(*KEY, "time", row_digest())
        .agg(count("*").alias("copies"), bool_or(~col("is_new")).alias("is_stored"))
    )
    return (
        versions.groupBy(*KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            bool_or("is_stored").alias("is_stored"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .filter(col("row_count") > 1)
    )


def count_conflicts_by_column(df: DataFrame) -> DataFrame:
    """Count the keys with conflicting values in each non-key column.

    Only duplicate keys are checked. Comparing min and max detects conflicts without distinct
    counts and allows map-side aggregation. Null columns are tracked in a bitmask.
    """
    conflict_exprs = ", ".join(
        f"min(`{name}`) <> max(`{name}`)" for name in VALUE_COLUMNS
    )
    null_bitmask = " | ".join(
        f"if(isnull(`{name}`), {1 << index}L, 0L)"
        for index, name in enumerate(VALUE_COLUMNS)
    )
    duplicate_keys = (
        df.filter(has_non_null_key()).groupBy(*KEY).count().filter("count > 1")
    )
    conflict_flags = (
        df.join(
            materialize(duplicate_keys.select(KEY), "repeated-keys"), KEY, "left_semi"
        )
        .withColumn("nulls", expr(null_bitmask))
        .groupBy(*reversed(KEY))
        .agg(
            expr(f"array({conflict_exprs})").alias("differs"),
            bit_or("nulls").bitwiseXOR(bit_and("nulls")).alias("partly_null"),
        )
    )
    count_exprs = ", ".join(
        f"('{name}', count_if(differs[{index}]), count_if(getbit(partly_null, {index}) = 1))"
        for index, name in enumerate(VALUE_COLUMNS)
    )
    return conflict_flags.agg(expr(f"array({count_exprs}) AS counts")).selectExpr(
        "inline(counts) AS (column_name, conflicting_keys, partly_null_keys)"
    )


def compute_overstatement_by_buyer(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the record counts and revenue that a merge keeps and drops for each buyer.

    Dropped rows are found by counting each revenue value before and after the merge. This avoids
    ranking every row of a hot key and subtracting one floating-point sum from another.
    """
    before = union_history(stored, batch.filter(has_non_null_key())).withColumn(
        "is_kept", lit(False)
    )
    after = merge_latest(stored, batch).withColumn("is_kept", lit(True))
    output_count = count_if("is_kept")
    input_count = count_if(~col("is_kept"))
    value_counts = (
        before.select("buyer", REVENUE, "is_kept")
        .union(after.select("buyer", REVENUE, "is_kept"))
        .groupBy("buyer", REVENUE)
        .agg(output_count.alias("kept"), (input_count - output_count).alias("dropped"))
    )
    metrics = []
    for outcome in ("kept", "dropped"):
        revenue = when(col(outcome) > 0, col(outcome) * col(REVENUE))
        metrics += [
            F.sum(outcome).alias(f"{outcome}_count"),
            F.sum(revenue).alias(f"{outcome}_revenue"),
        ]
    return value_counts.groupBy("buyer").agg(*metrics)


def count_duplicates_by_source(records: DataFrame) -> DataFrame:
    """Count duplicates in typed records by source file and the first file, by name, with the key."""
    key_and_file = [*KEY, "source_file"]
    counts = (
        records.filter(has_non_null_key(key_and_file))
        .groupBy(key_and_file)
        .agg(count("*").alias("records"))
    )
    duplicates = join_group_summary(
        counts,
        group=KEY,
        summary=[
            F.min("source_file").alias("first_file"),
            F.sum("records").alias("in_all_files"),
        ],
        having=col("in_all_files") > 1,
        spread_by=["source_file"],
    )
    is_first_file = (col("source_file") == col("first_file")).cast("int")
    return (
        duplicates.withColumn("repeats", col("records") - is_first_file)
        .filter(col("repeats") > 0)
        .groupBy("source_file", "first_file")
        .agg(
            F.sum("repeats").alias("repeated_records"),
            count("*").alias("repeated_keys"),
        )
    )


def compare_candidate_keys(
    df: DataFrame, candidates: Sequence[Sequence[str]] = CANDIDATE_KEYS
) -> DataFrame:
    """Count the rows each candidate key would treat as duplicates, in a single scan."""
    key_columns = list(
        dict.fromkeys(name for candidate in candidates for name in candidate)
    )

    def build_key_struct(index: int, candidate: Sequence[str]) -> Column:
        is_complete = has_non_null_key(candidate)
        values = [
            when(is_complete & lit(name in candidate), col(name)).alias(name)
            for name in key_columns
        ]
        return struct(
            lit(index).alias("number"), is_complete.alias("is_complete"), *values
        )

    def build_metrics(index: int, candidate: Sequence[str]) -> Column:
        row_count = when(col("number") == index, col("count"))
        group_size = when(col("is_complete"), row_count)
        return struct(
            lit(",".join(candidate)).alias("candidate"),
            _coalesce_zero(F.sum(when(~col("is_complete"), row_count))).alias(
                "null_rows"
            ),
            count(group_size).alias("distinct_values"),
            _coalesce_zero(F.sum(group_size - 1)).alias("surplus_rows"),
            _coalesce_zero(F.max(group_size)).alias("largest_group"),
        )

    indexed_keys = list(enumerate(candidates))
    key_values = df.select(
        inline(array(*[build_key_struct(*pair) for pair in indexed_keys]))
    )
    key_counts = key_values.groupBy(*key_values.columns).count()
    report = key_counts.agg(
        array(*[build_metrics(*pair) for pair in indexed_keys]).alias("figures")
    )
    return report.select(inline("figures"))


def summarize_late_arrivals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Aggregate record counts, revenue and stored-key matches by arrival day and days late.

    Rows are pre-aggregated by key and delay before the join, reducing a hot key to a few rows.
    """
    delay_columns = ["received_day", "days_late"]
    received_day = event_day("received_at")
    arrivals = batch.groupBy(
        *KEY,
        received_day.alias("received_day"),
        datediff(received_day, event_day()).alias("days_late"),
    ).agg(count("*").alias("rows"), F.sum(REVENUE).alias("revenue"))
    stored_keys = stored.select(*KEY, lit(True).alias("is_stored"))
    return (
        arrivals.join(stored_keys, KEY, "left")
        .groupBy(*delay_columns)
        .agg(
            F.sum("rows").alias("record_count"),
            F.sum(when(col("is_stored"), col("rows")).otherwise(0)).alias(
                "stored_key_count"
            ),
            F.sum("revenue").alias("total_revenue"),
        )
    )

"""Data quality profiles and audits for log files and their raw records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from adweir.functions.filenames import detect_file_format
from adweir.functions.parsing import NUMBER, parse_strict_boolean, parse_truthy_boolean
from adweir.operators.conform import is_valid, validate_records
from adweir.operators.joins import estimate_broadcast_size, may_broadcast
from adweir.operators.ledger import filter_recorded_files
from adweir.schema import FLAGS, KEY, RAW_FIELDS, REVENUE

_VALUE_CLASSES = ["boolean", "int", "bigint", "decimal", "text"]


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("rows")).otherwise(0))


def profile_fields(records: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Profile each raw field: missing and distinct counts, maximum length and inferred types.

    Values are pre-aggregated map-side, so each distinct value is classified only once.
    """
    value_counts = (
        records.unpivot([], list(fields), "column_name", "text")
        .groupBy("column_name", "text")
        .agg(count("*").alias("rows"))
    )
    field_placeholders = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fields))).alias("column_name"), lit(0).alias("rows")
    )
    text = col("text")
    is_present = coalesce(text != "", lit(False))
    is_integer = text.rlike(r"^[+-]?\d+\z")
    value_class = (
        when(text.rlike(r"^(?i:true|false)\z"), "boolean")
        .when(
            is_integer & text.try_cast("bigint").between(-(1 << 31), (1 << 31) - 1),
            "int",
        )
        .when(is_integer & text.try_cast("bigint").isNotNull(), "bigint")
        .when(text.rlike(rf"^{NUMBER}\z"), "decimal")
        .when(is_present, "text")
    )
    class_aggs = [
        _count_rows_where(col("class") == c).alias(f"{c}_count") for c in _VALUE_CLASSES
    ]
    return (
        value_counts.withColumn("class", value_class)
        .unionByName(field_placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _count_rows_where(~is_present).alias("missing_count"),
            count_if(is_present).alias("distinct_count"),
            F.max(when(is_present, length(text))).alias("max_length"),
            *class_aggs,
        )
    )


def summarize_schema_drift(file_checks: DataFrame) -> DataFrame:
    """Group validated files by their missing and unknown columns, with the upload time range."""
    expected_columns = lit(RAW_FIELDS)
    missing_columns = array_join(
        sort_array(array_except(expected_columns, "columns")), ","
    )
    return (
        file_checks.filter(isnull("problem"))
        .groupBy(
            "format",
            missing_columns.alias("absent_columns"),
            "unknown_columns",
            "status",
        )
        .agg(
            count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )


def summarize_file_quality(records: DataFrame) -> DataFrame:
    """Return each file's total, rejected and duplicate record counts, time range and revenue."""
    valid = col("is_valid")
    return (
        _aggregate_by_file_and_key(records)
        .groupBy("source_file")
        .agg(
            F.sum("rows").alias("record_count"),
            _count_rows_where(~valid).alias("rejected_count"),
            (_count_rows_where(valid) - count_if(valid)).alias("duplicate_count"),
            F.min(when(valid, col("first_time"))).alias("first_time"),
            F.max(when(valid, col("last_time"))).alias("last_time"),
            F.sum(when(valid, col("revenue"))).alias("total_revenue"),
        )
    )


def check_load_completeness(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each file's valid records whose key is missing from the stored table."""
    key_stats = _aggregate_by_file_and_key(records)
    stored_keys = stored.select(*KEY, lit(True).alias("is_stored"))
    file_stats = (
        key_stats.join(stored_keys, KEY, "left")
        .groupBy("source_file")
        .agg(
            F.sum("rows").alias("record_count"),
            _count_rows_where(col("is_valid")).alias("valid_count"),
            _count_rows_where(col("is_valid") & isnull("is_stored")).alias(
                "missing_count"
            ),
        )
    )
    status = (
        when(col("missing_count") == 0, "complete")
        .when(col("missing_count") == col("valid_count"), "not_loaded")
        .otherwise("partial")
    )
    return file_stats.withColumn("status", status)


def audit_recorded_files(
    records: DataFrame, ledger: DataFrame, stored: DataFrame
) -> DataFrame:
    """Run ``check_load_completeness`` for the files recorded in the ledger.

    A ledger small enough to broadcast filters the records as they are read. A larger one is
    joined after aggregation, since joining on filename would shuffle a large file to one task.
    """
    if may_broadcast(
        ledger.sparkSession, ledger.agg(estimate_broadcast_size("filename")).first()[0]
    ):
        return check_load_completeness(
            filter_recorded_files(records, broadcast(ledger), "source_file"), stored
        )
    return filter_recorded_files(
        check_load_completeness(records, stored), ledger, "source_file"
    ).drop("filename")


def summarize_errors_by_column(records: DataFrame) -> DataFrame:
    """Return each failing column's error count, distinct invalid value count and most common value.

    ``records`` holds validated or quarantined records. Nulls are treated as empty strings.
    """
    invalid_columns = regexp_extract_all("bad_columns", lit("([^,]+)"))
    value_counts = (
        records.select(explode(invalid_columns).alias("column_name"), "original")
        .groupBy(
            "column_name", expr("coalesce(original[column_name], '')").alias("text")
        )
        .agg(count("*").alias("rows"))
    )
    return value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("record_count"),
        count("*").alias("distinct_texts"),
        F.min(struct((-col("rows")).alias("rank"), "text"))["text"].alias(
            "commonest_text"
        ),
        F.max("rows").alias("commonest_count"),
    )


def count_flag_disagreements(records: DataFrame) -> DataFrame:
    """Count the flag values for which truthy and strict boolean parsing disagree.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    value_counts = (
        records.unpivot("source_file", FLAGS, "flag", "text")
        .groupBy(
            "flag",
            "text",
            concat(lit("."), detect_file_format("source_file")).alias("suffix"),
        )
        .agg(count("*").alias("rows"))
    )
    return (
        value_counts.withColumn("truthy", expr(parse_truthy_boolean("text", "suffix")))
        .withColumn("strict", expr(parse_strict_boolean("text")))
        .filter(~col("truthy").eqNullSafe(col("strict")))
        .groupBy("flag", "text", "truthy", "strict")
        .agg(F.sum("rows").alias("record_count"))
    )


def _aggregate_by_file_and_key(records: DataFrame) -> DataFrame:
    """Validate records and aggregate by file and key to limit skew from big files and hot keys."""
    return (
        validate_records(records)
        .withColumn("is_valid", is_valid())
        .groupBy("source_file", "is_valid", *KEY)
        .agg(
            count("*").alias("rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum(REVENUE).alias("revenue"),
        )
    )

"""Queries that parse, validate and profile raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweir.functions import parsing
from adweir.jobs.intake import stage_clean_records
from adweir.operators import quality
from adweir.operators.conform import conform_records, validate_records
from adweir.schema import FLAGS
from adweir.sources.dataset import Dataset
from adweir.sources.store import Store
from adweir.sources.tables import QUARANTINE

_LINEAGE_COLUMNS = ["source_file", "row_no"]


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's timestamp and flag non-missing values that fail to parse."""
    raw_df = Dataset(spark, data_dir).read("raw_impressions")
    parsed_df = raw_df.selectExpr(
        *_LINEAGE_COLUMNS, "time AS text", f"{parsing.parse_timestamp('time')} AS time"
    )
    is_invalid = f"time IS NULL AND NOT {parsing.is_missing('text')}"
    return parsed_df.selectExpr(*_LINEAGE_COLUMNS, "time", f"{is_invalid} AS bad_time")


def flags_truthy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six flags in the default mode, where values other than false and zero are true."""
    return conform_records(Dataset(spark, data_dir).read("raw_impressions")).select(
        *_LINEAGE_COLUMNS, *FLAGS
    )


def flags_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six flags in strict mode, where unrecognized boolean strings become null."""
    raw_df = Dataset(spark, data_dir).read("raw_impressions")
    return conform_records(raw_df, strict_flags=True).select(*_LINEAGE_COLUMNS, *FLAGS)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw records to the impression table schema."""
    return conform_records(Dataset(spark, data_dir).read("raw_impressions"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into clean and quarantine tables and return the rejection reasons."""
    store = Store.in_scratch(spark)
    with store.transaction() as txn:
        stage_clean_records(txn, Dataset(spark, data_dir).text_records())
    return store.read(QUARANTINE).select(*_LINEAGE_COLUMNS, "reasons", "bad_columns")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation errors by column, including the most frequent invalid value."""
    validated_df = validate_records(Dataset(spark, data_dir).text_records())
    return quality.summarize_errors_by_column(validated_df)


def flag_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flag values that parse differently in default and strict modes."""
    return quality.count_flag_disagreements(
        Dataset(spark, data_dir).read("raw_impressions")
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column to help verify its declared type and length."""
    return quality.profile_fields(Dataset(spark, data_dir).read("raw_impressions"))


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid and duplicate record counts for each archived file."""
    return quality.summarize_file_quality(Dataset(spark, data_dir).text_records())


def incomplete_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the files in the ledger were fully loaded into the impression table."""
    dataset = Dataset(spark, data_dir)
    return quality.audit_recorded_files(
        dataset.read("raw_impressions"),
        dataset.read("processed_files"),
        dataset.read("ad_data"),
    )

"""Test the physical plan properties that keep jobs fast on large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from adweir.operators.joins import join_group_summary, with_bloom_filter_flag
from adweir.operators.ledger import filter_files_by_name
from adweir.plans import duplicates, merges, records, reports
from adweir.schema import KEY, REVENUE
from adweir.session import temporary_settings
from adweir.sources import logfiles
from tests.samples import (
    to_csv_bytes,
    to_json_bytes,
    landing,
    make_text_record,
    write_dataset,
)

LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def explain(spark, tmp_path, capsys):
    def get_physical_plan(query) -> str:
        query(spark, write_dataset(tmp_path)).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "query, columns",
    [
        (reports.records_by_hour, {"time"}),
        (reports.buyer_summary, {"buyer", REVENUE}),
        (duplicates.duplicate_count, set(KEY)),
        (duplicates.duplicate_sources, {"source_file", *KEY}),
    ],
)
def test_unused_columns_are_pruned(explain, query, columns):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", explain(query)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


def test_type_casting_needs_no_shuffle_or_python_udf(explain):
    assert not re.search("Exchange|Python|Arrow", explain(records.conform_schema))


def test_deduplication_applies_group_limit_before_single_shuffle(explain):
    plan_nodes = re.findall(
        r"^\(\d+\) (WindowGroupLimit|Exchange)", explain(merges.dedup_latest), re.M
    )
    assert plan_nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_skewed_join_key_is_spread_across_partitions(spark):
    df = spark.range(20_000).withColumn("group", lit(1) + (col("id") < 0).cast("int"))
    with temporary_settings(spark, LARGE_TABLE_CONF):
        agg_exprs = [F.min("id").alias("first")]
        joined_df = join_group_summary(df, ["group"], agg_exprs, spread_by=["id"])
        assert joined_df.filter("first = 0").count() == 20_000
        assert max_partition_fraction(joined_df) < 0.3


def test_large_csv_file_is_cast_in_parallel(spark):
    bucket = landing(
        spark,
        {"a.csv": to_csv_bytes([make_text_record(str(n)) for n in range(20_000)])},
    )
    with temporary_settings(spark, LARGE_TABLE_CONF):
        assert max_partition_fraction(logfiles.read_loadable_records(bucket)) < 0.2


@pytest.mark.parametrize("layout", ["lines", "records"])
def test_large_json_file_is_parsed_in_parallel(spark, layout):
    bucket = landing(
        spark,
        {"a.json": to_json_bytes([{"keypart": n} for n in range(20_000)], layout)},
    )
    partition_fractions = []

    def record_skew(parsed_df: DataFrame, _: str) -> DataFrame:
        partition_fractions.append(max_partition_fraction(parsed_df))
        return parsed_df

    with temporary_settings(spark, LARGE_TABLE_CONF):
        logfiles.read_entries(bucket, save=record_skew)
    assert max(partition_fractions) < 0.2


def test_unmatched_file_contents_are_filtered_before_shuffle(spark, capsys):
    bucket = landing(spark, {f"{n}.csv": b"" for n in range(50)})
    names_df = spark.createDataFrame([("7.csv",), ("gone.csv",)], ["object_name"])
    with temporary_settings(spark, LARGE_TABLE_CONF):
        matched_df = filter_files_by_name(bucket, names_df)
        assert [row.object_name for row in matched_df.collect()] == ["7.csv"]
        filter_files_by_name(bucket, names_df).explain()
    assert re.search(
        r"Exchange hash.*\n.*Project .*file_bytes.*\n.*_bits", capsys.readouterr().out
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df = with_bloom_filter_flag(
        spark.range(200_000), "id", spark.range(50_000), "likely"
    ).filter("likely")
    assert (
        candidates_df.filter("id < 50000").count() == 50_000
        and candidates_df.count() < 50_020
    )

"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset folder. Models are
trained on the folder's labelled documents rather than on a stage's input, because very few
negative examples remain after the first filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from adweir.llm import queries
from adweir.llm.near_dedup import drop_near_duplicates
from adweir.llm.packing import tokenize_and_split, pack_pieces
from adweir.llm.passage_dedup import drop_repeated_passages
from adweir.llm.quality_classifier import filter_by_quality
from adweir.llm.quality_rules import filter_by_rules
from adweir.sources.scratch import materialize, materialization_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or fail a learned rule."""
    return filter_by_rules(docs, queries.build_quality_rules(spark, sf_dir))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the subword classifier."""
    return filter_by_quality(docs, queries.build_quality_model(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left blank."""
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs, sequence and offset."""
    return pack_pieces(tokenize_and_split(docs, queries.load_byte_pair_tokenizer()))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_stage_name, last_stage) = STAGES
    with materialization_scope(spark, "corpus") as materialize_intermediate:
        for _, stage in cleaning_stages:
            docs = materialize_intermediate(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_stage_name)

"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, and ``embeddings`` (vec_id, embedding). Vocabularies are loaded from the
directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from adweir.llm import packing
from adweir.llm.decision_list import DecisionList
from adweir.llm.embedding_dedup import find_near_duplicate_vectors
from adweir.llm.licenses import scan_licenses
from adweir.llm.near_dedup import find_near_duplicate_groups
from adweir.llm.passage_dedup import remove_repeated_passages
from adweir.llm.pieces import Vocabulary
from adweir.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from adweir.llm.quality_rules import apply_quality_rules, learn_quality_rules
from adweir.llm.segmentation import sample_segmentations
from adweir.llm.sharding import shuffle_into_shards
from adweir.llm.tokens import BytePairTokenizer
from adweir.llm.toxicity import score_toxicity, train_toxicity_model
from adweir.sources.parquet import ensure_min_partitions

SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document for subword regularisation."""
    vocabulary = Vocabulary(_tokenizer_path(PIECE_MODEL).read_bytes())
    return sample_segmentations(_read_repartitioned_texts(spark, sf_dir), vocabulary)


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group vectors connected by cosine similarity >= 0.9 and keep the first of each group."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings")).groups


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and any failed rule."""
    return apply_quality_rules(
        _read_repartitioned_texts(spark, sf_dir), build_quality_rules(spark, sf_dir)
    ).drop("text")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the manifest for a shuffle into eight shards balanced by row count.

    This sharding strategy (``law``) has no stable assignment when shards are added, so
    ``grown_shard`` is null.
    """
    text = coalesce("text", lit("")).cast("binary")
    manifest_df = _read_texts(spark, sf_dir).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded_df = shuffle_into_shards(manifest_df, SHARDS)
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        *manifest_df.columns, "shard", "slot", grown_shard, "row_number"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of them are ``held_out`` of training."""
    is_holdout = _id_hash_bucket(3) == 1
    labels = _read_labels(spark, sf_dir, "toxic").filter(~is_holdout)
    model = train_toxicity_model(_read_texts(spark, sf_dir), labels)
    scored_df = score_toxicity(_read_repartitioned_texts(spark, sf_dir), model)
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality. A fifth of them are ``held_out`` of training."""
    scored_df = score_quality(
        _read_repartitioned_texts(spark, sf_dir), build_quality_model(spark, sf_dir)
    )
    return scored_df.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents by 5-word shingle Jaccard similarity >= 0.75 and keep the first per group."""
    return find_near_duplicate_groups(_read_repartitioned_texts(spark, sf_dir))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(_read_repartitioned_texts(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout of documents packed into 1,024-token sequences, with piece checksums."""
    pieces_df = packing.tokenize_and_split(
        _read_repartitioned_texts(spark, sf_dir), load_byte_pair_tokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences named or quoted in each document, and the most restrictive one."""
    return scan_licenses(_read_repartitioned_texts(spark, sf_dir)).drop("text")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def build_quality_rules(spark: SparkSession, sf_dir: str) -> DecisionList:
    """Learn a decision list from the labelled documents in ``sf_dir``."""
    return learn_quality_rules(
        _read_texts(spark, sf_dir), _read_labels(spark, sf_dir, "quality")
    )


def build_quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Train the classifier on the labelled documents in ``sf_dir``, excluding the holdout set."""
    labels = _read_labels(spark, sf_dir, "quality").filter(~_is_quality_holdout())
    return train_quality_model(_read_texts(spark, sf_dir), labels)


def load_byte_pair_tokenizer() -> BytePairTokenizer:
    """Load the BPE tokenizer used for sequence packing."""
    return BytePairTokenizer(
        _tokenizer_path(BYTE_PAIR_MODEL).read_text(encoding="utf-8")
    )


def _tokenizer_path(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _read_repartitioned_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ensure_min_partitions(_read_texts(spark, sf_dir), "doc_id")


def _read_labels(spark: SparkSession, sf_dir: str, label_column: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").select(
        "doc_id", col(label_column).alias("label")
    )


def _id_hash_bucket(num_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_buckets


def _is_quality_holdout() -> Column:
    return _id_hash_bucket(5) == 0

"""Bounded sampling of labelled documents for model training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64, zeroifnull

from adweir.llm.arrays import odd_multipliers
from adweir.llm.text import Words, as_bytes, select_id_and_text
from adweir.sources.scratch import materialization_scope

# MinHash signature length, and the number of previously seen hashes that marks a near-duplicate.
_SKETCH_HASHES, _SEEN_HASHES = 12, 4


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and text bytes to sample for each of the two labels."""

    rows_per_label: int = 2000
    bytes_per_label: int = 16 << 20


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``rows_per_label`` documents per label as a random ``rank``, ``label`` and ``text``.

    ``labels`` contains the id and a ``label`` of 0 or 1; other labels and unknown ids are ignored.
    Rows are deduplicated by id, keeping the maximum label and the minimum text. Sampling depends
    only on the ids, and only the sampled texts are shuffled.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    valid_labels = (
        labels.select(
            col(id_column).cast("bigint").alias("id"), col("label").cast("int")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .withColumn("rank", xxhash64("id"))
    )
    negatives, positives = (
        valid_labels.filter(col("label") == label).orderBy("rank").limit(rows_per_label)
        for label in (0, 1)
    )
    sample = texts.join(broadcast(negatives.union(positives)), "id")
    return sample.groupBy("rank", "label").agg(F.min("text").alias("text"))


def collect_examples(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    id_column: str,
    text_column: str,
) -> tuple[list[bytes], np.ndarray]:
    """Collect untruncated texts and labels within ``limits``, in a deterministic random order.

    Near-duplicates are dropped after the first occurrence so models do not memorize one document.
    """
    sample = sample_labelled_documents(
        documents, labels, limits.rows_per_label, id_column, text_column
    )
    with materialization_scope(documents.sparkSession, "sample") as materialize:
        sample = materialize(sample)
        sizes = sample.select("rank", "label", zeroifnull(length("text"))).collect()
        remaining_bytes = [limits.bytes_per_label] * 2
        excluded_ranks = []
        for rank, label, size in sorted(sizes):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
            else:
                excluded_ranks.append(rank)
        examples = (
            sample.filter(~col("rank").isin(excluded_ranks)).toArrow().sort_by("rank")
        )
    texts = as_bytes(examples["text"])
    targets = examples["label"].to_numpy()
    deduplicated_indices = _get_deduplicated_indices(texts, targets)
    return [texts[index] for index in deduplicated_indices], targets[
        deduplicated_indices
    ]


def _get_deduplicated_indices(texts: list[bytes], labels: np.ndarray) -> list[int]:
    multipliers = odd_multipliers(_SKETCH_HASHES)[:, None]
    seen_hashes = (set(), set())
    deduplicated_indices = []
    for index, (text, label) in enumerate(zip(texts, labels, strict=True)):
        shingles, _ = Words([text], lower_case=True).shingles()
        signature = (
            (multipliers * shingles)
            .min(axis=1, initial=np.iinfo(np.uint64).max)
            .tolist()
        )
        if len(seen_hashes[label].intersection(signature)) < _SEEN_HASHES:
            deduplicated_indices.append(index)
        seen_hashes[label].update(signature)
    return deduplicated_indices

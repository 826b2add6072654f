"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature keeps 16 bits of each min-hash (Li and König, "b-bit minwise hashing", 2010), and the
distance between two signatures is the number of min-hashes that differ. Signatures are split into
m chunks. By the pigeonhole principle, two signatures at a distance below 2m have a chunk with at
most one mismatch (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index
hashing", 2012). Each chunk is indexed once per position, with that position left out, so every pair
within the distance shares a join key.

The join clusters documents into candidate groups. Only the candidates' texts are read again, and
each match is verified against the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from adweir.llm.arrays import (
    lengths_to_offsets,
    mix64,
    factorize,
    odd_multipliers,
    sorted_distinct,
)
from adweir.llm.buckets import Batches, find_shared_key_entries
from adweir.llm.rows import unnest_columns, join_decisions
from adweir.llm.text import SHINGLE_WORDS, Words, iter_text_chunks
from adweir.llm.tiles import SLICE_BYTES, Test, find_components_within_groups
from adweir.operators.joins import join_group_summary, with_bloom_filter_flag
from adweir.sources.scratch import materialize, materialization_scope

_SKETCH_SCHEMA = "id bigint, n_shingles bigint, digest binary, signature binary"
_MEMBER_SCHEMA = "group bigint, id bigint, payload binary"

# Shingles found in at least 1/N of a tile's documents are compared using bitsets.
_COMMON_SHINGLE_DIVISOR = 32


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    The defaults join all signatures that differ in at most 47 of 120 positions. The false negative
    rate is about 2 in 10,000 at exactly 75% similarity, and 1 in a million at 80%.
    For a lower threshold, use more, shorter chunks.
    """

    similarity_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    chunks: int = 24
    chunk_length: int = 5
    slice_bytes: int = SLICE_BYTES

    def __post_init__(self) -> None:
        if 100 * self.max_distance < (100 - self.similarity_percent) * self.length:
            raise ValueError(
                "Chunks this long would miss most pairs of the given similarity"
            )

    @property
    def length(self) -> int:
        """The number of min-hashes in a signature."""
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees a chunk with at most one mismatch."""
        return 2 * self.chunks - 1


def find_near_duplicate_groups(
    documents: DataFrame,
    options: NearDuplicateOptions = NearDuplicateOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``kept``.

    Each document is represented by its set of shingles after ASCII lowercasing. Two documents match
    if the Jaccard similarity of their sets meets the threshold. ``component_id`` is the smallest
    id in the connected component, and ``kept`` marks the document with that id.

    A text shorter than one shingle is treated as a single shingle. Null and blank texts have an
    empty set and match nothing, and texts are never truncated. Duplicate rows all get the same
    result; different texts that share an id may merge their components. A row with a null id has
    no component and is kept. Other columns are ignored, and empty input produces an empty result.
    """
    rows = documents.select(
        col(id_column).cast("bigint").alias("id"),
        col(text_column).cast("binary").alias("text"),
    )
    is_matchable = col("id").isNotNull() & (col("n_shingles") > 0)
    with materialization_scope(documents.sparkSession, "near-duplicates") as save:
        sketches = save(
            rows.mapInArrow(partial(_compute_sketches, options=options), _SKETCH_SCHEMA)
        )

        # Deduplicate identical shingle sets: match only the smallest id; the rest inherit its component.
        exact_groups = join_group_summary(
            sketches.filter(is_matchable).drop("signature"),
            group=["digest"],
            summary=[F.min("id").alias("node")],
            spread_by=["id"],
        )
        exact_groups = save(exact_groups.drop("digest"))
        representatives = sketches.filter(is_matchable).join(
            exact_groups.filter("id = node"), "id", "left_semi"
        )
        candidates = hamming_components(
            representatives.select("id", "signature"), options
        )

        texts = with_bloom_filter_flag(
            rows, "id", candidates.select("node"), "in_family"
        ).filter("in_family")
        members = texts.join(candidates.toDF("id", "group"), "id").mapInArrow(
            partial(_serialize_shingle_sets, width=options.shingle_words),
            _MEMBER_SCHEMA,
        )
        matcher = partial(_make_jaccard_matcher, percent=options.similarity_percent)
        verified = find_components_within_groups(
            save(members), matcher, options.slice_bytes
        )

        labelled = exact_groups.join(verified, "node", "left").unionByName(
            sketches.filter(~is_matchable), allowMissingColumns=True
        )
        component = coalesce("component", "node", "id")
        groups = labelled.select(
            col("id").alias(id_column),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("id")).alias("kept"),
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame,
    options: NearDuplicateOptions = NearDuplicateOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, with all columns, one row per id."""
    groups = find_near_duplicate_groups(documents, options, id_column, text_column)
    decisions = (
        groups.groupBy(col(id_column).alias("id"))
        .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        .filter("id IS NOT NULL AND (NOT kept OR repeats > 1)")
    )
    decisions = materialize(decisions, "exceptions")
    rows = join_decisions(documents, id_column, decisions)
    unaffected_rows = rows.filter("kept IS NULL")
    if decisions.filter("kept").isEmpty():
        return unnest_columns(unaffected_rows)
    return unnest_columns(
        unaffected_rows.union(rows.filter("kept").dropDuplicates(["id"]))
    )


def hamming_components(
    signatures: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Connect all ids whose ``signature`` values differ in at most ``options.max_distance`` positions.

    Returns each matched ``node`` with the smallest id in its connected component as ``component``.
    """
    with materialization_scope(signatures.sparkSession, "hamming-join") as save:
        signatures = save(signatures)
        make_keys = partial(_generate_index_keys, options=options)
        buckets = find_shared_key_entries(
            signatures, make_keys, "key bigint, id bigint"
        )
        members = buckets.select(col("bucket").alias("group"), "id").distinct()
        members = members.join(
            signatures.withColumnRenamed("signature", "payload"), "id"
        )
        matcher = partial(_make_hamming_matcher, max_distance=options.max_distance)
        return find_components_within_groups(
            save(members), matcher, options.slice_bytes
        )


def _build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    shingles, bounds = Words(texts, lower_case=True).shingles(width)
    return [
        sorted_distinct(shingles[start:stop])
        for start, stop in pairwise(bounds.tolist())
    ]


def _compute_sketches(batches: Batches, options: NearDuplicateOptions) -> Batches:
    multipliers = odd_multipliers(options.length).astype(np.uint32)
    for chunk, texts in iter_text_chunks(batches):
        shingle_sets = _build_shingle_sets(texts, options.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        shingles, starts = (
            np.concatenate(shingle_sets).astype(np.uint32),
            lengths_to_offsets(sizes[sizes > 0])[:-1],
        )
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures = np.zeros((len(shingle_sets), options.length), np.uint16)
        signatures[sizes > 0] = np.stack(min_hashes, axis=1).astype(np.uint16)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def _signature_matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), -1)


def _generate_index_keys(batches: Batches, options: NearDuplicateOptions) -> Batches:
    """Generate one key per signature position by hashing its chunk with that position left out."""
    position_salts = np.arange(1, options.length + 1, dtype=np.uint64) << 16
    for batch in batches:
        terms = mix64(
            _signature_matrix(batch["signature"].to_pylist()) + position_salts
        )
        terms = terms.reshape(len(batch), options.chunks, options.chunk_length)
        keys = terms.sum(axis=2, keepdims=True) - terms
        ids = np.repeat(batch["id"].to_numpy(), options.length)
        yield pa.record_batch({"key": keys.ravel().view(np.int64), "id": ids})


def _make_hamming_matcher(payloads: list[bytes], max_distance: int) -> Test:
    signatures = _signature_matrix(payloads)
    return (
        lambda query, candidates: (signatures[candidates] != signatures[query]).sum(
            axis=1
        )
        <= max_distance
    )


def _serialize_shingle_sets(batches: Batches, width: int) -> Batches:
    for chunk, texts in iter_text_chunks(batches):
        payloads = [
            shingles.tobytes() for shingles in _build_shingle_sets(texts, width)
        ]
        yield pa.record_batch(
            {"group": chunk["group"], "id": chunk["id"], "payload": payloads}
        )


def _make_jaccard_matcher(payloads: list[bytes], percent: int) -> Test:
    """Build an exact Jaccard matcher. Bitsets of the tile's common shingles resolve nearly every pair."""
    shingle_sets = [np.frombuffer(payload, np.uint64) for payload in payloads]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
    codes, _ = factorize(np.concatenate(shingle_sets))
    doc_freq = np.bincount(codes)
    is_common = doc_freq >= max(2, len(shingle_sets) // _COMMON_SHINGLE_DIVISOR)
    rare_counts = np.bincount(
        doc_indices[((doc_freq > 1) & ~is_common)[codes]], minlength=len(shingle_sets)
    )

    membership = np.zeros((len(shingle_sets), is_common.sum() // 64 * 64 + 64), bool)
    common_mask = is_common[codes]
    membership[doc_indices[common_mask], np.cumsum(is_common)[codes[common_mask]]] = (
        True
    )
    bitsets = np.packbits(membership, axis=1).view(np.uint64)

    def is_match(query: int, candidates: np.ndarray) -> np.ndarray:
        required_overlap = -(
            -percent * (sizes[query] + sizes[candidates]) // (100 + percent)
        )
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[query]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = overlap + np.minimum(rare_counts[query], rare_counts[candidates])
        for i in np.flatnonzero(
            (overlap < required_overlap) & (required_overlap <= max_overlap)
        ):
            overlap[i] = len(
                np.intersect1d(
                    shingle_sets[query], shingle_sets[candidates[i]], assume_unique=True
                )
            )
        return overlap >= required_overlap

    return is_match

"""Pack documents into fixed-length training sequences with few splits and little padding.

A document is split only if it is longer than a sequence. The cutting-stock solver plans patterns
from the histogram of piece lengths, and pieces are assigned to them by rank within each length.

Token ids are serialized as little-endian uint32, so Spark moves them as a single binary value and a
trainer can read them with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from adweir.llm.arrays import lengths_to_offsets, concat_ranges
from adweir.llm.buckets import Batches
from adweir.llm.cutting_stock import Pattern, plan_patterns
from adweir.llm.rows import nest_columns, unnest_columns
from adweir.llm.text import iter_text_chunks
from adweir.llm.tokens import BytePairTokenizer
from adweir.sources.scratch import materialize

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = "id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "side_by_side",
    "offset",
]

# Pieces of each length are ranked in hash buckets ("lanes"). These set the minimum target bucket
# size and the total bucket budget across all lengths.
_LEAST_LANE_PIECES, _MOST_LANES = 256, 1 << 17


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: BytePairTokenizer,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split every ``sequence_tokens`` tokens.

    Each piece has its document id, its token offset as ``start``, its ``length``, the document's
    token count as ``doc_tokens``, and its token ``ids``. A null or empty text yields only
    ``end_id``. Null ids and duplicate rows are processed like any others, other columns are
    ignored, and empty input produces no pieces.
    """
    rows = documents.select(
        col(id_column).cast("bigint").alias("id"),
        col(text_column).cast("binary").alias("text"),
    )
    split_batches = partial(
        _tokenize_and_split_batches,
        tokenizer=tokenizer,
        size=sequence_tokens,
        end_id=end_id,
    )
    return rows.mapInArrow(split_batches, _PIECE_SCHEMA).withColumnRenamed(
        "id", id_column
    )


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` by its ``length``, with no gaps in either.

    Pieces of equal length are ranked by a hash of all their columns, so the result does not depend
    on partitioning, and duplicate rows each get their own slot. A null or out-of-range length
    raises ``ValueError``. The added columns replace existing columns of the same name.
    """
    rows = nest_columns(pieces, length=col("length")).withColumn(
        "order", xxhash64("row")
    )
    rows = materialize(rows, "pieces")
    demand = np.zeros(sequence_tokens + 1, np.int64)
    valid_length = when(col("length").between(1, sequence_tokens), col("length"))
    for length, count in rows.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(
                f"{count} pieces do not have 1 to {sequence_tokens} tokens"
            )
        demand[length] = count

    placements = rows.sparkSession.createDataFrame(
        _build_placement_table(plan_patterns(demand))
    )
    packed_pieces = (
        _rank_within_length(rows, demand)
        .join(broadcast(placements), "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return unnest_columns(
        packed_pieces,
        {
            "sequence_id": expr(
                "first_sequence + (rank - first_rank) div side_by_side"
            ),
            "offset": expr("`offset` + (rank - first_rank) % side_by_side * length"),
        },
    )


def assemble_sequences(
    packed_pieces: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    padding_id: int = 0,
) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and its pieces' start ``offsets``.

    A sequence is padded to full length unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        pieces["offset"].alias("offsets"),
    )
    padding = np.array(padding_id, _TOKEN_ID_DTYPE).tobytes()
    padded = rpad("ids", sequence_tokens * len(padding), lit(padding))
    is_power_of_two = bit_count(F.length("ids")) == 1
    return sequences.withColumn(
        "ids", when(is_power_of_two, col("ids")).otherwise(padded)
    )


def _tokenize_and_split_batches(
    batches: Batches, tokenizer: BytePairTokenizer, size: int, end_id: int
) -> Batches:
    encode = tokenizer.encoder()
    for chunk, texts in iter_text_chunks(batches):
        ids, bounds = encode([text.decode(errors="replace").encode() for text in texts])
        ids, doc_tokens = (
            np.insert(ids, bounds[1:], end_id).astype(_TOKEN_ID_DTYPE),
            np.diff(bounds) + 1,
        )
        piece_counts = -(-doc_tokens // size)
        rows = np.repeat(np.arange(len(texts)), piece_counts)
        starts = concat_ranges(0, piece_counts) * size
        lengths = np.minimum(doc_tokens[rows] - starts, size)
        yield pa.record_batch(
            {
                "id": chunk["id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
                "ids": [
                    ids[start:stop].tobytes()
                    for start, stop in pairwise(lengths_to_offsets(lengths))
                ],
            }
        )


def _rank_within_length(rows: DataFrame, demand: np.ndarray) -> DataFrame:
    """Add a zero-based rank within each length. Common lengths span many buckets to avoid skew."""
    bucket_size = max(_LEAST_LANE_PIECES, math.ceil(demand.sum() / _MOST_LANES))
    bucket_counts = expr(f"array({', '.join(map(str, demand // bucket_size + 1))})")
    rows = rows.withColumn("lane", pmod("order", bucket_counts[col("length")]))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    buckets = (
        rows.groupBy("length", "lane")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("order")
    )
    ranked = rows.withColumn("in_lane", rank_in_bucket).join(
        broadcast(buckets), ["length", "lane"]
    )
    return ranked.withColumn("rank", col("before") + col("in_lane") - 1)


def _build_placement_table(plan: dict[Pattern, int]) -> pa.Table:
    """Build a lookup table from rank ranges to sequences, with one row per pattern and piece length."""
    placements = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, count in Counter(pattern).items():
            end_rank = next_rank[length] + count * num_sequences
            placements.append(
                [length, next_rank[length], end_rank, first_sequence, count, offset]
            )
            next_rank[length], offset = end_rank, offset + count * length
        first_sequence += num_sequences
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns, strict=True)))

"""Sampling and decoding of distinct SentencePiece segmentations of whole texts.

Adding Gumbel noise to each segmentation's log probability and taking the top k gives a sample
without replacement (Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019).
A* search finds the top k without enumerating the rest (Maddison, Tarlow and Minka, "A* sampling",
2014). A hypothesis is a prefix whose priority is the maximum perturbed score of its completions.
That maximum can be sampled directly because the lattice stores their total weight. One child always
inherits its parent's priority, so the best hypothesis extends to a result without backtracking.
Sibling branches along that path are pushed onto the priority queue with lower priorities.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.types import StructType

from adweir.llm.arrays import lengths_to_offsets
from adweir.llm.buckets import Batches
from adweir.llm.pieces import Lattice, Vocabulary
from adweir.llm.text import iter_text_chunks

_SAMPLE_SCHEMA = (
    "sample_rank int, piece_ids array<int>, log_probability double, log_inclusion double, "
    "round_trips boolean"
)

# Double-precision Gumbel noise cannot overcome a log probability gap this large.
_NOISE_RANGE = 90


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``samples`` distinct segmentations per document, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to the power ``alpha``. Each output row contains the document key, a zero-based ``sample_rank``,
    the ``piece_ids``, their ``log_probability``, the ``log_inclusion`` probability needed for
    unbiased importance-weighted estimates, and ``round_trips``, which is true if the ids decode to
    the original text.

    Samples depend only on ``seed``, key and text, so duplicate rows get identical samples. Null
    keys are treated like any other key. Texts are neither truncated nor normalised. A null or empty
    text yields one sample with no ids. Other columns are ignored. Empty input returns no rows.
    """
    if samples < 1 or alpha <= 0:
        raise ValueError("samples and alpha must be positive")
    input_df = documents.select(
        col(key_column).alias("key"),
        xxhash64(lit(seed), key_column).alias("seed"),
        col(text_column).cast("binary").alias("text"),
    )
    schema = StructType([input_df.schema["key"], *StructType.fromDDL(_SAMPLE_SCHEMA)])
    sample_fn = partial(
        _sample_batches, vocabulary=vocabulary, samples=samples, alpha=alpha
    )
    return input_df.mapInArrow(sample_fn, schema).withColumnRenamed("key", key_column)


def decode_pieces(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Null ids, control pieces and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes become the
    replacement character.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > vocabulary.none), vocabulary.none, ids)
        texts = vocabulary.decode(
            ids, lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        )
        texts = [text.decode(errors="replace") for text in texts]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return arrow_udf(decode, "string")(piece_ids)


@dataclass(order=True)
class _Hypothesis:
    """Completions of ``prefix`` whose next piece, at byte offset ``place``, is not in ``taken``."""

    cost: float
    place: int = field(compare=False)
    prefix: np.ndarray = field(compare=False)
    log_probability: float = field(compare=False)
    taken: tuple[int, ...] = field(compare=False)


class _SearchState:
    """A* priority queue and results for one text. Costs are negated perturbed scores."""

    def __init__(self, lattice: Lattice, text_index: int, seed: int, samples: int):
        self._lattice, self._samples = lattice, samples
        start, self._end = lattice.bounds[text_index : text_index + 2].tolist()
        self._random = np.random.default_rng(seed)
        root = _Hypothesis(
            -self._random.gumbel(), start, np.empty(0, np.int32), 0.0, ()
        )
        self._agenda, self._current = [root], None
        self.results: list[tuple[np.ndarray, float]] = []

    def begin_descent(self, uniforms: np.ndarray) -> int:
        """Pop the best hypothesis, fill its ``uniforms`` and return the offset to sample from."""
        self._current = heapq.heappop(self._agenda) if self._agenda else None
        if self._current is None:
            return self._end
        if self._current.taken:
            self._current = self._branch(self._current)
        self._random.random(
            dtype=np.float32, out=uniforms[self._current.place : self._end]
        )
        return self._current.place

    def end_descent(
        self, offsets: np.ndarray, pieces: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """Record the sampled path and enqueue sibling branches that can still affect the output."""
        if (current := self._current) is None:
            return
        path = np.concatenate([current.prefix, pieces])
        cum_log_probs = current.log_probability + np.cumsum(log_probs)
        self.results.append(
            (path, cum_log_probs[-1] if len(cum_log_probs) else current.log_probability)
        )

        if not len(branches := np.flatnonzero(log_probs < 0)):
            return
        top_k = min(self._samples + 1 - len(self.results), len(branches))
        branches = branches[
            : branches.searchsorted(
                np.sum(
                    cum_log_probs > cum_log_probs[branches[top_k - 1]] - _NOISE_RANGE
                )
            )
        ]
        log_probs = log_probs.take(branches)
        prefix_log_probs = cum_log_probs.take(branches) - log_probs
        exponentials = self._random.standard_exponential(len(branches))
        costs = np.log(exponentials / -np.expm1(log_probs)) - prefix_log_probs
        for i in np.argpartition(costs, top_k - 1)[:top_k]:
            step = branches[i]
            cost = np.logaddexp(current.cost, costs[i])
            prefix = path[: len(current.prefix) + step]
            sibling = _Hypothesis(
                cost, offsets[step], prefix, prefix_log_probs[i], (pieces[step],)
            )
            heapq.heappush(self._agenda, sibling)

    def log_inclusion(self, log_probability: float) -> float:
        """Return the log probability that a perturbed score exceeds the best unsampled score."""
        margin = log_probability + self._agenda[0].cost if self._agenda else math.inf
        return (
            margin
            if margin < -30
            else math.log(-math.expm1(-math.exp(min(margin, 30))))
        )

    def _branch(self, hypothesis: _Hypothesis) -> _Hypothesis:
        """Sample the piece that inherits the cost and enqueue the alternatives at a higher cost."""
        cost, offset, prefix, prefix_log_prob, excluded = vars(hypothesis).values()
        candidates = self._lattice.choices(offset)
        candidates = {
            piece: log_prob
            for piece, log_prob in candidates.items()
            if piece not in excluded
        }
        piece = max(
            candidates,
            key=lambda candidate: candidates[candidate] + self._random.gumbel(),
        )
        log_prob = candidates.pop(piece)
        if candidates:
            log_weight = prefix_log_prob + np.logaddexp.reduce(
                list(candidates.values())
            )
            sibling_cost = np.logaddexp(cost, -self._random.gumbel(log_weight))
            sibling = _Hypothesis(
                sibling_cost, offset, prefix, prefix_log_prob, (*excluded, piece)
            )
            heapq.heappush(self._agenda, sibling)
        offset += self._lattice.vocabulary.lengths[piece]
        prefix = np.append(prefix, np.int32(piece))
        return _Hypothesis(cost, offset, prefix, prefix_log_prob + log_prob, ())


def _sample_batches(
    batches: Batches, vocabulary: Vocabulary, samples: int, alpha: float
) -> Batches:
    transitions = vocabulary.transitions()
    for chunk, texts in iter_text_chunks(batches):
        lattice = Lattice(texts, vocabulary, transitions, alpha)
        seeds = chunk["seed"].to_numpy().view(np.uint64).tolist()
        searches = [
            _SearchState(lattice, i, seed, samples) for i, seed in enumerate(seeds)
        ]
        uniforms = np.empty(lattice.bounds[-1], np.float32)
        for _ in range(samples):
            starts = np.array([search.begin_descent(uniforms) for search in searches])
            steps = lattice.sample_from(starts, uniforms)
            step_offsets = np.searchsorted(steps[0], lattice.bounds).tolist()
            for search, start, stop in zip(searches, step_offsets, step_offsets[1:]):
                search.end_descent(*(values[start:stop] for values in steps))
        yield _build_sample_batch(chunk["key"], texts, searches, vocabulary)


def _build_sample_batch(
    keys: pa.Array,
    texts: list[bytes],
    searches: list[_SearchState],
    vocabulary: Vocabulary,
) -> pa.RecordBatch:
    row_indices, ranks, paths, log_probabilities, log_inclusions = zip(
        *[
            (
                row_index,
                rank,
                path,
                log_probability,
                search.log_inclusion(log_probability),
            )
            for row_index, search in enumerate(searches)
            for rank, (path, log_probability) in enumerate(search.results)
        ]
    )
    ids = np.concatenate(paths)
    offsets = lengths_to_offsets([len(path) for path in paths])
    decoded_texts = vocabulary.decode(ids, offsets)
    return pa.record_batch(
        {
            "key": keys.take(list(row_indices)),
            "sample_rank": pa.array(ranks, pa.int32()),
            "piece_ids": pa.ListArray.from_arrays(offsets, ids),
            "log_probability": pa.array(log_probabilities),
            "log_inclusion": pa.array(log_inclusions),
            "round_trips": [
                text == texts[i] for i, text in zip(row_indices, decoded_texts)
            ],
        }
    )

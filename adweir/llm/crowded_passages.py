"""Verify passages against all earlier documents that share a min-hash, even for hot keys.

1. Read the text around those documents' windows and flag each shingle of an unresolved passage that
   occurs there in an earlier document. This prunes most passages in linear time.
2. Deduplicate contexts, keeping the earliest. A window's context is the shingles within one passage
   length of its centre. Distinct contexts are compared with the remaining passages in tiles of
   bounded size. Only their fingerprints are shuffled until it is known which tiles need them.
3. For a frequent min-hash, compare passages with a sample of the contexts first, which resolves
   most of them. Compare those still unresolved with all remaining contexts.
4. Apply prefix filtering within each tile. A similar passage can lack only a few shingles, so each
   passage is compared with the sources that contain its rarest ones, stopping at the first match.
   Near-duplicates that differ only in unshared shingles are compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from adweir.llm.arrays import (
    lengths_to_offsets,
    coverage_counts,
    mix64,
    odd_multipliers,
    is_run_start,
    concat_ranges,
    sorted_distinct,
)
from adweir.llm.buckets import Batches
from adweir.llm.bundles import (
    BUNDLE_SCHEMA,
    bundle_records,
    coalesce_arrays,
    estimate_partition_count,
    unbundle_records,
)
from adweir.llm.passage_arrays import (
    COMPARISON_BATCH_SIZE,
    flatten_records,
    is_in,
    count_distinct,
    iter_records_by_row,
    similar_starts,
)
from adweir.llm.text import Words, iter_text_chunks
from adweir.operators.joins import with_bloom_filter_flag

if TYPE_CHECKING:
    from adweir.llm.passage_dedup import PassageOptions

CheckpointFn = Callable[[DataFrame], DataFrame]

# Shingle hashes are stored as 32-bit halves. Contexts are compared on the low halves only.
_CONTEXT_SCHEMA = (
    "id bigint, low binary, high binary, open_starts array<bigint>, open_places array<bigint>,"
    " windows array<struct<key: bigint, centre: int, first: int, stop: int, offset: bigint,"
    " fingerprint: bigint, has_repeats: boolean>>"
)

# A query is a window's context and the starts of its unresolved passages. Some overlap so little
# with earlier texts that only a source with a repeated shingle can match; they skip other sources.
_QUERY_SCHEMA = (
    "key bigint, only_repetitive boolean, id bigint, centre int, context binary,"
    " starts array<bigint>"
)
_GROUP_COLUMNS = ["key", "only_repetitive"]

_SHINGLE_DTYPE = np.dtype(
    [("shingle", "i8"), ("id", "i8"), ("is_asked", "?"), ("is_copied", "?")]
)

_SHINGLE_BYTES_PER_PARTITION = 1 << 20
_FIRST_PASS_SOURCES = 128
_PAIR_BATCH_SIZE = 1 << 20


def find_remaining_duplicate_spans(
    texts: DataFrame,
    windows: DataFrame,
    unresolved: DataFrame,
    duplicate_spans: DataFrame,
    options: PassageOptions,
    save: CheckpointFn,
) -> DataFrame:
    """Return the word spans of ``unresolved`` passages that match an earlier document.

    ``unresolved`` contains ranges of passage starts, and ``duplicate_spans`` the word spans already
    marked for removal. Both have the columns ``id``, ``start`` and ``stop``.
    """
    unresolved_ranges = _collect_ranges_by_document(unresolved, "runs")
    removed_spans = _collect_ranges_by_document(duplicate_spans, "cut")
    contexts = save(
        _read_contexts(texts, windows, unresolved_ranges, removed_spans, options, save)
    )
    copied_shingles = _find_copied_shingles(contexts, options.width)
    query_docs = contexts.filter("size(open_starts) > 0").join(copied_shingles, "id")
    queries = save(
        query_docs.mapInArrow(
            partial(_generate_queries, options=options), _QUERY_SCHEMA
        )
    )
    sources = save(_find_distinct_sources(contexts, queries, options, save))

    search = partial(_search, surroundings=contexts, options=options, save=save)
    matches = search(queries, sources.filter("is_first"))
    remaining_sources = sources.filter("NOT is_first")
    if not remaining_sources.isEmpty():
        matches = save(matches)
        matches = matches.union(
            search(
                save(_filter_unresolved_queries(queries, matches, remaining_sources)),
                remaining_sources,
            )
        )
    return matches.withColumn("stop", col("start") + options.passage_words)


def _collect_ranges_by_document(ranges: DataFrame, name: str) -> DataFrame:
    return ranges.groupBy("id").agg(collect_list(struct("start", "stop")).alias(name))


def _read_contexts(
    texts: DataFrame,
    windows: DataFrame,
    unresolved_ranges: DataFrame,
    removed_spans: DataFrame,
    options: PassageOptions,
    save: CheckpointFn,
) -> DataFrame:
    """Return each candidate document's windows, context shingles and unresolved passage starts."""
    first, stop = col("first"), col("stop")
    overlaps = exists("runs", lambda run: (run.start < stop) & (run.stop > first))
    query_windows = (
        _prefilter_by_document_id(windows, unresolved_ranges)
        .join(unresolved_ranges, "id")
        .filter(overlaps)
    )
    query_keys = save(query_windows.groupBy("key").agg(F.max("id").alias("last_asker")))
    prefiltered = with_bloom_filter_flag(
        windows, "key", query_keys.select("key"), "is_asked"
    ).filter("is_asked")
    candidate_windows = (
        prefiltered.join(query_keys, "key").filter("id <= last_asker").repartition("id")
    )
    window = struct("key", "centre", "first", "stop")
    windows_by_doc = save(
        candidate_windows.groupBy("id").agg(collect_set(window).alias("windows"))
    )
    candidate_docs = _prefilter_by_document_id(texts, windows_by_doc).join(
        windows_by_doc, "id"
    )
    return (
        candidate_docs.join(unresolved_ranges, "id", "left")
        .join(removed_spans, "id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("runs", "cut")})
        .mapInArrow(partial(_extract_contexts, options=options), _CONTEXT_SCHEMA)
    )


def _prefilter_by_document_id(df: DataFrame, documents: DataFrame) -> DataFrame:
    """Drop most rows whose ``id`` is not in ``documents``; a Bloom filter avoids a shuffle."""
    return with_bloom_filter_flag(df, "id", documents.select("id"), "is_wanted").filter(
        "is_wanted"
    )


def _fingerprints(rows: np.ndarray) -> np.ndarray:
    return (mix64(rows.astype(np.uint64)) @ odd_multipliers(rows.shape[1])).view(
        np.int64
    )


def _count_repeats(contexts: np.ndarray) -> np.ndarray:
    ordered = np.sort(contexts, axis=1)
    return ((ordered[:, 1:] == ordered[:, :-1]) & (ordered[:, 1:] != 0)).sum(axis=1)


def _extract_contexts(batches: Batches, options: PassageOptions) -> Batches:
    """Extract the shingles around each window. Hashes are made odd to reserve zero for padding."""
    radius = options.width - 1
    for chunk, texts in iter_text_chunks(batches):
        shingles, bounds = Words(texts, lower_case=True).shingles(options.shingle_words)
        windows, rows = flatten_records(chunk["windows"])
        lengths = np.diff(bounds)
        window_bounds = lengths_to_offsets(chunk["windows"].value_lengths())
        min_lengths = np.maximum.reduceat(windows["centre"], window_bounds[:-1]) + 1
        doc_offsets = lengths_to_offsets(
            np.maximum(lengths, min_lengths) + radius + options.passage_words
        )
        padded = np.zeros(doc_offsets[-1], np.uint64)
        padded[concat_ranges(doc_offsets[:-1] + radius, lengths)] = shingles | 1

        context_starts = doc_offsets[rows] + windows["centre"]
        context_indices = np.flatnonzero(
            coverage_counts(
                context_starts, context_starts + 2 * radius + 1, len(padded)
            )
            > 0
        )
        hashes, hash_bounds = padded[context_indices], np.searchsorted(
            context_indices, doc_offsets
        )
        low, high = hashes.astype(np.uint32), (hashes >> 32).astype(np.uint32)
        offsets, contexts = np.searchsorted(
            context_indices, context_starts
        ), sliding_window_view(low, 2 * radius + 1)
        offset_batches = np.array_split(
            offsets, len(offsets) // COMPARISON_BATCH_SIZE + 1
        )
        fields = {name: windows[name] for name in windows.dtype.names} | {
            "offset": offsets - hash_bounds[rows],
            "fingerprint": np.concatenate(
                [_fingerprints(contexts[batch]) for batch in offset_batches]
            ),
            "has_repeats": np.concatenate(
                [_count_repeats(contexts[batch]) for batch in offset_batches]
            )
            > 0,
        }
        window_structs = pa.record_batch(fields).to_struct_array()

        starts, query_rows = _find_unresolved_starts(
            chunk, doc_offsets, options.passage_words
        )
        positions = (
            np.searchsorted(context_indices, starts + radius) - hash_bounds[query_rows]
        )
        unresolved_bounds = np.searchsorted(starts, doc_offsets)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "low": [
                    low[start:stop].tobytes() for start, stop in pairwise(hash_bounds)
                ],
                "high": [
                    high[start:stop].tobytes() for start, stop in pairwise(hash_bounds)
                ],
                "open_starts": pa.ListArray.from_arrays(
                    unresolved_bounds, starts - doc_offsets[query_rows]
                ),
                "open_places": pa.ListArray.from_arrays(unresolved_bounds, positions),
                "windows": pa.ListArray.from_arrays(window_bounds, window_structs),
            }
        )


def _find_unresolved_starts(
    chunk: pa.RecordBatch, doc_offsets: np.ndarray, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and row indices of unresolved passages that are not fully removed.

    Starts index the concatenated documents, which begin at ``doc_offsets``.
    """

    def build_coverage_mask(name: str) -> np.ndarray:
        spans, rows = flatten_records(chunk[name])
        span_bounds = np.minimum(
            doc_offsets[rows] + [spans["start"], spans["stop"]], doc_offsets[rows + 1]
        )
        return coverage_counts(*span_bounds, doc_offsets[-1]) > 0

    starts = np.flatnonzero(build_coverage_mask("runs"))
    cumulative_retained = lengths_to_offsets(~build_coverage_mask("cut"))
    starts = starts[
        cumulative_retained[starts + passage_words] > cumulative_retained[starts]
    ]
    return starts, np.searchsorted(doc_offsets, starts, side="right") - 1


def _shingles_by_row(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for halves in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
        low, high = (np.frombuffer(half, np.uint32) for half in halves)
        yield high.astype(np.int64) << 32 | low


def _find_copied_shingles(surroundings: DataFrame, width: int) -> DataFrame:
    """For each ``id``, find the unresolved passages' shingles that an earlier candidate has."""
    num_partitions = estimate_partition_count(
        surroundings, "low", _SHINGLE_BYTES_PER_PARTITION
    )
    bundles = surroundings.select("id", "low", "high", "open_places").mapInArrow(
        partial(_bundle_shingles, parts=num_partitions, width=width), BUNDLE_SCHEMA
    )
    copied_shingles = bundles.groupBy("part").applyInArrow(
        _find_copied_in_partition, "id bigint, shingle bigint"
    )
    return (
        copied_shingles.repartition("id")
        .groupBy("id")
        .agg(collect_list("shingle").alias("copied"))
    )


def _generate_shingle_records(batches: Batches, width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        documents = zip(
            batch["id"].to_pylist(), _shingles_by_row(batch), batch["open_places"]
        )
        for doc_id, shingles, positions in documents:
            records = np.zeros(len(shingles), _SHINGLE_DTYPE)
            records["shingle"], records["id"] = shingles, doc_id
            if len(positions := positions.values.to_numpy()):
                records["is_asked"] = (
                    coverage_counts(positions, positions + width, len(shingles)) > 0
                )
            yield records.compress(shingles != 0)


def _mark_copies(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort records by shingle and flag those whose shingle also occurs under a smaller id."""
    records = records.take(np.argsort(records["shingle"]))
    starts = np.flatnonzero(is_run_start(records["shingle"]))
    min_ids = np.minimum.reduceat(records["id"], starts)
    return records, records["id"] > np.repeat(
        min_ids, np.diff(starts, append=len(records))
    )


def _bundle_shingles(batches: Batches, parts: int, width: int) -> Batches:
    """Partition records by shingle, avoiding skew from frequent shingles.

    Within a batch, only the earliest document's records go to the shingle's own partition. Known
    copies are salted by id if queried and dropped otherwise.
    """
    for records in coalesce_arrays(_generate_shingle_records(batches, width)):
        records, is_copied = _mark_copies(records)
        records["is_copied"] = is_copied
        records = records.compress(records["is_asked"] | ~is_copied)
        yield bundle_records(
            records, records["shingle"] + records["id"] * records["is_copied"], parts
        )


def _find_copied_in_partition(bundles: pa.Table) -> pa.Table:
    records, is_copied = _mark_copies(unbundle_records(bundles, _SHINGLE_DTYPE))
    is_queried_copy = records["is_asked"] & (is_copied | records["is_copied"])
    return pa.table(
        {name: records[name][is_queried_copy] for name in ("id", "shingle")}
    )


def _generate_queries(batches: Batches, options: PassageOptions) -> Batches:
    """Build queries for unresolved passages with enough copied shingles, including both ends."""
    width = options.width
    percent = options.similarity_percent
    for batch in batches:
        queries = []
        documents = zip(iter_records_by_row(batch["windows"]), _shingles_by_row(batch))
        for row, (windows, shingles) in enumerate(documents):
            starts, positions, copied_shingles = (
                batch[name][row].values.to_numpy()
                for name in ("open_starts", "open_places", "copied")
            )
            is_copied = is_in(shingles, copied_shingles)
            has_copied_ends = is_copied[positions] & is_copied[positions + width - 1]
            if not has_copied_ends.any():
                continue
            starts = starts[has_copied_ends]
            passages = positions[has_copied_ends, None] + np.arange(width)
            copied_positions = np.where(is_copied[passages], passages, passages[:, :1])
            num_distinct = count_distinct(shingles[passages])
            num_shared = count_distinct(shingles[copied_positions])
            can_match_any = (100 + percent) * num_shared >= percent * (
                num_distinct + width
            )
            can_match_repetitive = ~can_match_any & (
                100 * num_shared >= percent * num_distinct
            )
            for only_repetitive, can_match in (
                (False, can_match_any),
                (True, can_match_repetitive),
            ):
                if can_match.any():
                    doc_id = batch["id"][row].as_py()
                    columns = _build_window_queries(
                        starts[can_match], windows, shingles, width
                    )
                    count = len(columns["key"])
                    constant_columns = {
                        "only_repetitive": [only_repetitive] * count,
                        "id": [doc_id] * count,
                    }
                    queries.append(
                        pa.record_batch(
                            {"key": columns["key"], **constant_columns, **columns}
                        )
                    )
        if queries:
            yield from pa.Table.from_batches(queries).combine_chunks().to_batches(
                1 << 12
            )


def _build_window_queries(
    starts: np.ndarray, windows: np.ndarray, shingles: np.ndarray, width: int
) -> dict[str, pa.Array]:
    """Build query columns for the windows that contain any of the sorted ``starts``."""
    lower, upper = (
        np.searchsorted(starts, windows[field]) for field in ("first", "stop")
    )
    window_indices = np.flatnonzero(upper > lower)
    counts = (upper - lower)[window_indices]
    low_hashes = shingles.astype(np.uint32)
    contexts = [
        low_hashes[offset : offset + 2 * width - 1].tobytes()
        for offset in windows["offset"][window_indices].tolist()
    ]
    query_starts = starts[concat_ranges(lower[window_indices], counts)]
    return {
        "key": pa.array(windows["key"][window_indices]),
        "centre": pa.array(windows["centre"][window_indices]),
        "context": pa.array(contexts, pa.binary()),
        "starts": pa.ListArray.from_arrays(lengths_to_offsets(counts), query_starts),
    }


def _find_distinct_sources(
    surroundings: DataFrame,
    questions: DataFrame,
    options: PassageOptions,
    save: CheckpointFn,
) -> DataFrame:
    """Deduplicate the contexts that queries may need, keeping the earliest ``id`` and its offset.

    ``is_first`` flags first-pass sources: all of a small group, or a bounded sample of a large one.
    """
    repetition_flags = array_distinct(array(lit(False), "has_repeats"))
    windows = surroundings.select("id", inline("windows"))
    windows = with_bloom_filter_flag(
        windows, "key", questions.select("key"), "is_asked"
    ).filter("is_asked")
    sources = save(
        windows.withColumn("only_repetitive", explode(repetition_flags))
        .groupBy(*_GROUP_COLUMNS, "fingerprint")
        .agg(F.min("id").alias("id"), min_by("offset", "id").alias("offset"))
    )
    num_buckets = ceil(
        F.count("*") / min(_FIRST_PASS_SOURCES, options.tile_windows)
    ).alias("shares")
    large_groups = save(
        sources.groupBy(*_GROUP_COLUMNS).agg(num_buckets).filter("shares > 1")
    )
    is_first_pass = pmod(xxhash64("id", "offset"), coalesce("shares", lit(1))) == 0
    return (
        sources.join(large_groups, _GROUP_COLUMNS, "left")
        .withColumn("is_first", is_first_pass)
        .drop("shares")
    )


def _filter_unresolved_queries(
    questions: DataFrame, matches: DataFrame, sources: DataFrame
) -> DataFrame:
    """Remove already matched starts and keep the queries that may still match ``sources``."""
    matched_starts = matches.groupBy("id").agg(collect_set("start").alias("settled"))
    prefiltered = with_bloom_filter_flag(
        questions, "key", sources.select("key"), "is_held"
    ).filter("is_held")
    starts = coalesce(array_except("starts", "settled"), "starts")
    remaining = prefiltered.join(matched_starts, "id", "left").withColumn(
        "starts", starts
    )
    return remaining.filter("size(starts) > 0").select(questions.columns)


def _search(
    questions: DataFrame,
    sources: DataFrame,
    surroundings: DataFrame,
    options: PassageOptions,
    save: CheckpointFn,
) -> DataFrame:
    """Return the ``id`` and ``start`` of each query passage that is similar to an earlier source.

    Each group is split into a grid of tiles, with one row per slice of queries and one column per
    slice of sources.
    """
    num_slices = ceil(F.count("*") / options.tile_windows)
    query_groups = questions.groupBy(*_GROUP_COLUMNS).agg(
        F.max("id").alias("last_asker"), num_slices.alias("height")
    )
    earlier_sources = sources.join(save(query_groups), _GROUP_COLUMNS).filter(
        "id < last_asker"
    )
    grids = save(
        earlier_sources.groupBy(*query_groups.columns).agg(num_slices.alias("width"))
    )

    context_ref = struct(*_GROUP_COLUMNS, "height", "width", "offset")
    candidates = (
        sources.join(grids, _GROUP_COLUMNS).filter("id < last_asker").repartition("id")
    )
    candidates = save(
        candidates.groupBy("id").agg(collect_list(context_ref).alias("places"))
    )
    context = substring(
        "low", (4 * col("offset") + 1).cast("int"), 4 * (2 * options.width - 1)
    )
    source_contexts = (
        _prefilter_by_document_id(surroundings, candidates)
        .join(candidates, "id")
        .select("id", "low", inline("places"))
        .select(*_GROUP_COLUMNS, "height", "width", "id", context.alias("context"))
    )

    height = col("height")
    width = col("width")
    salt = xxhash64("id", "context")
    row_start = pmod(salt, height) * width
    row_tiles = sequence(row_start, row_start + width - 1)
    column_tiles = sequence(pmod(salt, width), height * width - 1, width)
    return (
        questions.join(grids, _GROUP_COLUMNS)
        .unionByName(source_contexts, allowMissingColumns=True)
        .withColumn(
            "tile",
            explode(when(col("centre").isNotNull(), row_tiles).otherwise(column_tiles)),
        )
        .repartition(*_GROUP_COLUMNS, "tile")
        .groupBy(*_GROUP_COLUMNS, "tile")
        .agg(collect_list(struct("id", "centre", "context", "starts")).alias("members"))
        .select("members")
        .mapInArrow(partial(_search_tiles, options=options), "id bigint, start bigint")
    )


def _search_tiles(batches: Batches, options: PassageOptions) -> Batches:
    for batch in batches:
        members = batch["members"].flatten()
        order = np.argsort(members.field("id").to_numpy())
        tiles = np.repeat(np.arange(len(batch)), batch["members"].value_lengths())[
            order
        ]
        ids, centres, contexts, starts = members.take(order).flatten()
        ids = ids.to_numpy()
        is_source = centres.is_null().to_numpy(zero_copy_only=False)
        contexts = np.frombuffer(b"".join(contexts.to_pylist()), np.uint32).reshape(
            len(ids), -1
        )

        query_rows = np.repeat(np.arange(len(ids)), starts.value_lengths().fill_null(0))
        starts = starts.flatten().to_numpy()
        centres = centres.fill_null(0).to_numpy()
        if not len(starts) or not is_source.any():
            continue
        positions = (
            query_rows * contexts.shape[1]
            + starts
            - centres[query_rows]
            + options.width
            - 1
        )
        index = _SourceIndex(
            tiles, ids, contexts, np.flatnonzero(is_source), positions, options
        )
        is_matched = index.has_similar(positions)
        yield pa.record_batch(
            {"id": ids[query_rows[is_matched]], "start": starts[is_matched]}
        )


def _hash_canonical_shingles(rows: np.ndarray, is_unshared: np.ndarray) -> np.ndarray:
    """Hash each row of shingles, representing unshared ones only by their repetition pattern."""
    columns = np.arange(rows.shape[1], dtype=np.uint32)
    sorted_keys = np.sort(
        rows.astype(np.uint64) << 32 | (columns << 1 | is_unshared), axis=1
    )
    shingles = sorted_keys >> 32
    position_tags = sorted_keys.astype(np.uint32)
    is_new = np.diff(shingles, axis=1, prepend=shingles[:, :1]) != 0
    first_tags = np.take_along_axis(
        position_tags, np.maximum.accumulate(is_new * columns, axis=1), axis=1
    )
    # Unshared shingles get even ids, which cannot collide with the odd shingle hashes.
    canonical_ids = np.where(position_tags & 1, first_tags + 1, shingles)
    return mix64(canonical_ids << 32 | position_tags).sum(axis=1).view(np.int64)


def _compute_in_batches(
    compute: Callable[[np.ndarray], np.ndarray], positions: np.ndarray
) -> np.ndarray:
    batches = np.array_split(positions, len(positions) // COMPARISON_BATCH_SIZE + 1)
    return np.concatenate([compute(batch) for batch in batches])


class _SourceIndex:
    """Per-tile inverted index from the shingles of the passages at ``positions`` to their sources.

    Input rows must be sorted by id.
    """

    def __init__(
        self,
        tiles: np.ndarray,
        ids: np.ndarray,
        contexts: np.ndarray,
        sources: np.ndarray,
        positions: np.ndarray,
        options: PassageOptions,
    ):
        self._shingles = contexts.ravel()
        self._span = contexts.shape[1]
        self._options = options
        self._tiles = tiles
        query_indices = np.flatnonzero(
            coverage_counts(positions, positions + options.width, contexts.size) > 0
        )
        encoded = pc.dictionary_encode(
            tiles[query_indices // self._span] << 32 | self._shingles[query_indices]
        )
        source_contexts = contexts[sources]
        shingle_codes = pc.index_in(
            (tiles[sources, None] << 32 | source_contexts).ravel(), encoded.dictionary
        )
        shingle_codes = (
            shingle_codes.fill_null(-1).to_numpy().reshape(source_contexts.shape)
        )

        # Lower bound on the distinct shingle count of any source passage in the tile.
        repeat_counts = _count_repeats(source_contexts)
        max_repeats = np.zeros(len(ids), np.int64)
        np.maximum.at(max_repeats, tiles[sources], repeat_counts)
        self._fewest = options.width - max_repeats[tiles]

        # Sources that differ only in shingles absent from all later passages give the same
        # matches, so keep only the earliest.
        num_earlier_rows = np.searchsorted(ids, ids)[query_indices // self._span]
        row_cutoffs = np.zeros(len(encoded.dictionary) + 1, np.int64)
        np.maximum.at(row_cutoffs, encoded.indices.to_numpy(), num_earlier_rows)
        is_shared = sources[:, None] < row_cutoffs[shingle_codes]
        signatures = (
            _hash_canonical_shingles(
                source_contexts, ~is_shared & (source_contexts != 0)
            )
            + tiles[sources]
        )
        unique_indices = np.unique(signatures, return_index=True)[1]
        shingle_codes = shingle_codes[unique_indices].astype(np.int64)
        postings = sorted_distinct(
            (shingle_codes << 32 | sources[unique_indices, None])[
                is_shared[unique_indices]
            ]
        )
        self._holders = postings & 0xFFFFFFFF

        start_keys = encoded.indices.to_numpy().astype(np.int64) << 32
        self._firsts, self._earlier = np.zeros((2, contexts.size), np.int64)
        self._firsts[query_indices] = np.searchsorted(postings, start_keys)
        self._earlier[query_indices] = (
            np.searchsorted(postings, start_keys | num_earlier_rows)
            - self._firsts[query_indices]
        )

    def has_similar(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each passage at the sorted ``positions`` has a similar earlier source."""
        # Among passages that differ only in shingles absent from earlier sources, the latest has
        # the most candidate sources. If it has no match, the others can be skipped.
        reversed_positions = positions[::-1]
        signatures = _compute_in_batches(self._passage_likeness, reversed_positions)
        _, latest_indices, group_ids = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        is_matched = _compute_in_batches(
            self._search, reversed_positions[latest_indices]
        )[group_ids]
        unverified = np.flatnonzero(
            is_matched & (latest_indices[group_ids] != np.arange(len(positions)))
        )
        is_matched[unverified] = _compute_in_batches(
            self._search, reversed_positions[unverified]
        )
        return is_matched[::-1]

    def _passage_likeness(self, positions: np.ndarray) -> np.ndarray:
        passages = positions[:, None] + np.arange(self._options.width)
        rows, offsets = np.divmod(positions, self._span)
        signatures = _hash_canonical_shingles(
            self._shingles[passages], self._earlier[passages] == 0
        )
        return signatures + self._tiles[rows] * self._span + offsets

    def _search(self, positions: np.ndarray) -> np.ndarray:
        width = self._options.width
        percent = self._options.similarity_percent
        passages = positions[:, None] + np.arange(width)
        frequency_keys = self._earlier[passages] << 32 | self._shingles[passages]
        rarest_first = positions[:, None] + np.argsort(frequency_keys, axis=1)
        # Count each shingle once, even if it repeats within the passage.
        is_new = (
            np.diff(self._shingles[rarest_first], axis=1, prepend=np.uint32(0)) != 0
        )
        ranks = np.cumsum(is_new, axis=1)
        num_distinct = ranks[:, -1]
        min_total_size = num_distinct + self._fewest[positions // self._span]
        min_overlap = -np.minimum(
            -percent * num_distinct // 100, -percent * min_total_size // (100 + percent)
        )
        is_probe = is_new & (ranks <= (num_distinct - min_overlap + 1)[:, None])
        probes = rarest_first[is_probe]
        starts = np.repeat(positions, is_probe.sum(axis=1))

        is_matched = np.zeros(len(self._shingles), bool)
        num_checked = 0
        while (
            is_pending := (self._earlier[probes] > num_checked) & ~is_matched[starts]
        ).any():
            probes = probes[is_pending]
            starts = starts[is_pending]
            step = max(min(num_checked, _PAIR_BATCH_SIZE // len(probes)), 1)
            counts = np.minimum(self._earlier[probes] - num_checked, step)
            query_starts = np.repeat(starts, counts)
            source_rows = self._holders[
                concat_ranges(self._firsts[probes] + num_checked, counts)
            ]
            shifts = (source_rows - query_starts // self._span) * self._span
            is_matched[
                similar_starts(self._shingles, query_starts, shifts, width, percent)
            ] = True
            num_checked += step
        return is_matched[positions]

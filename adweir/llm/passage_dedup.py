"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. For each of several hash functions, build every document's compact windows over word shingles.
   Shuffle the windows by min-hash and record the earliest one in each group as the source.
2. Run an interval join within each document to find candidate passages: those covered by shared
   windows under enough hash functions.
3. Re-read only the text blocks around those windows and verify each candidate against its sources,
   so the number of comparisons is linear rather than quadratic in the number of copies.
4. When a min-hash has three or more windows, the source may be only a partial copy. Passages that
   lie entirely in such windows and do not equal a source are therefore also grouped by exact hash.
5. Verify passages that are still unresolved and lie in enough such windows against all other
   earlier documents that share those min-hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    struct,
    when,
)

from adweir.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    coverage_counts,
    odd_multipliers,
    is_run_start,
    concat_ranges,
    rolling_hashes,
    find_true_runs,
)
from adweir.llm.buckets import Batches
from adweir.llm.bundles import (
    BUNDLE_SCHEMA,
    bundle_records,
    coalesce_arrays,
    estimate_partition_count,
    unbundle_records,
)
from adweir.llm.compact_windows import build_compact_windows, scramble_positions
from adweir.llm.crowded_passages import CheckpointFn, find_remaining_duplicate_spans
from adweir.llm.passage_arrays import (
    flatten_records,
    is_in,
    iter_records_by_row,
    batch_row_ranges,
    similar_starts,
)
from adweir.llm.rows import unnest_columns, join_decisions
from adweir.llm.text import SHINGLE_WORDS, Words, select_id_and_text, iter_text_chunks
from adweir.operators.joins import join_group_summary, with_bloom_filter_flag
from adweir.sources.scratch import materialize, materialization_scope

# A window's passages start at shingle positions first:stop and all contain the shingle at centre.
_WINDOW_DTYPE = np.dtype(
    {
        "names": ["key", "id", "centre", "first", "stop", "is_popular"],
        "formats": ["i8", "i8", "i4", "i4", "i4", "?"],
    }
)
_WINDOW_SCHEMA = (
    "key bigint, id bigint, centre int, first int, stop int, is_popular boolean,"
    " source bigint, source_centre int, holders bigint"
)
_SOURCED_WINDOW_DTYPE = np.dtype(
    {
        "names": [
            "id",
            "centre",
            "first",
            "stop",
            "source",
            "source_centre",
            "holders",
        ],
        "formats": ["i8", "i4", "i4", "i4", "i8", "i4", "i8"],
    }
)
_CANDIDATE_SCHEMA = (
    "id bigint, windows array<struct<centre: int, first: int, stop: int, source: bigint,"
    " source_centre: int, holders: bigint>>, needs array<struct<holder: bigint, block: bigint>>"
)
_MATCH_SCHEMA = (
    "id bigint, start bigint, stop bigint, exact_hash bigint, is_unsettled boolean"
)

_BLOCK_SHINGLES = 128
_SHINGLE_BATCH_SIZE = 1 << 16
_TEXT_BYTES_PER_PARTITION = 4 << 20

# A min-hash is a hot key (is_popular) if at least this many windows in one bundled batch share it.
_HOT_KEY_THRESHOLD = 8


@dataclass(frozen=True)
class PassageOptions:
    """Match criteria and hash function counts for duplicate passage detection.

    Exact duplicates are always found. With the defaults, an isolated passage with one word changed
    becomes a candidate 98% of the time, and a longer span gets many such chances. For a hot key,
    each task compares about ``tile_windows`` windows with as many others; this setting does not
    affect the results.
    """

    passage_words: int = 50
    similarity_percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 6
    agreeing_hashes: int = 3
    tile_windows: int = 2048

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.agreeing_hashes <= self.hashes:
            raise ValueError(
                "A passage needs a whole shingle, and 1 to all hashes must agree"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1


def find_repeated_passages(
    documents: DataFrame,
    options: PassageOptions = PassageOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``id`` and ``word_spans`` for each document that repeats text from one with a smaller id.

    A passage is ``passage_words`` consecutive words after ASCII lowercasing. It is a duplicate if
    it equals a passage in an earlier document, or if their shingle sets meet the similarity
    threshold and its first and last shingles are also duplicated. Spans are the unions of duplicate
    passages, as half-open ranges of word indices. Duplicates within a single document are ignored.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    parts = estimate_partition_count(texts, "text", _TEXT_BYTES_PER_PARTITION)
    with materialization_scope(documents.sparkSession, "passages") as save:
        windows = save(_find_shared_windows(texts, options, parts))
        with materialization_scope(documents.sparkSession, "blocks") as save_temp:
            candidates = save_temp(_find_candidates(windows, options, parts))
            matches = save(
                _match_earliest_sources(texts, candidates, options, save_temp)
            )
        unresolved, matches = matches.filter("is_unsettled"), matches.filter(
            "NOT is_unsettled"
        )

        exact_duplicates = join_group_summary(
            matches, ["exact_hash"], [F.min("id").alias("earliest")], spread_by=["id"]
        ).filter("id > earliest")
        duplicates = matches.filter("exact_hash IS NULL").unionByName(
            exact_duplicates.drop("earliest")
        )
        duplicates = duplicates.select("id", "start", "stop")
        if not unresolved.isEmpty():
            confirmed = save(duplicates)
            remaining = find_remaining_duplicate_spans(
                texts, windows, unresolved, confirmed, options, save
            )
            duplicates = confirmed.unionByName(remaining)
        spans = duplicates.groupBy("id").agg(
            collect_list(struct("start", "stop")).alias("spans")
        )
        merged = spans.mapInArrow(
            _merge_spans,
            "id bigint, word_spans array<struct<start: bigint, stop: bigint>>",
        )
        return materialize(merged, "passages")


def remove_repeated_passages(
    documents: DataFrame,
    options: PassageOptions = PassageOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove spans found by ``find_repeated_passages`` and add ``removed_words`` and ``word_spans``.

    The earliest occurrence of a passage is kept. Each span is removed with its trailing whitespace,
    so a fully duplicated text becomes blank. Every row is returned with its other columns; the two
    added columns replace any of the same name. Null, blank and short texts and rows with a null id
    are unchanged, and texts are never truncated. Duplicate rows count as one document and all get
    the same result. Different texts with the same id share their spans. Empty input produces an
    empty result.
    """
    word_spans = coalesce("word_spans", array())
    removed_words = aggregate(
        word_spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span.stop - span.start,
    )
    return unnest_columns(
        _with_deduplicated_text(documents, options, id_column, text_column),
        {
            text_column: col("remainder"),
            "removed_words": removed_words,
            "word_spans": word_spans,
        },
    )


def drop_repeated_passages(
    documents: DataFrame,
    options: PassageOptions = PassageOptions(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop rows whose text becomes blank."""
    rows = _with_deduplicated_text(documents, options, id_column, text_column)
    remaining = rows.filter(col("word_spans").isNull() | col("remainder").rlike(r"\S"))
    return unnest_columns(remaining, {text_column: col("remainder")})


def _with_deduplicated_text(
    documents: DataFrame, options: PassageOptions, id_column: str, text_column: str
) -> DataFrame:
    spans = find_repeated_passages(documents, options, id_column, text_column)
    text = col("row").getField(text_column)
    has_spans = col("word_spans").isNotNull()
    remove_spans_udf = arrow_udf(_remove_spans, "binary").asNondeterministic()
    deduplicated_text = remove_spans_udf(
        when(has_spans, text.cast("binary")), "word_spans"
    ).cast("string")
    rows = join_decisions(documents, id_column, spans)
    return rows.withColumn("remainder", coalesce(deduplicated_text, text))


def _find_shared_windows(
    texts: DataFrame, options: PassageOptions, parts: int
) -> DataFrame:
    """Return windows whose min-hash occurs in multiple documents or is a hot key, with their sources.

    Hot keys are salted across all partitions, so the sources of their windows are provisional.
    """
    # Sort first so that a retried task bundles the same windows together.
    bundles = texts.sortWithinPartitions("id").mapInArrow(
        partial(_bundle_windows, options=options, parts=parts), BUNDLE_SCHEMA
    )
    return bundles.groupBy("part").applyInArrow(_find_sources, _WINDOW_SCHEMA)


def _generate_windows(
    batches: Batches, options: PassageOptions
) -> Iterator[np.ndarray]:
    for chunk, texts in iter_text_chunks(batches):
        shingles, bounds = Words(texts, lower_case=True).shingles(options.shingle_words)
        ids = chunk["id"].to_numpy()
        positions = scramble_positions(bounds)
        max_offset = options.width - 1
        for multiplier in odd_multipliers(options.hashes):
            hashes = shingles * multiplier
            doc_indices, start, centre, stop = build_compact_windows(
                hashes, bounds, positions, options.width
            )
            windows = np.zeros(len(doc_indices), _WINDOW_DTYPE)
            windows["key"] = hashes[bounds[doc_indices] + centre].view(np.int64)
            windows["id"], windows["centre"] = ids[doc_indices], centre
            windows["first"] = np.maximum(start, centre - max_offset)
            windows["stop"] = np.minimum(stop - max_offset, centre + 1)
            yield windows


def _bundle_windows(batches: Batches, options: PassageOptions, parts: int) -> Batches:
    """Partition windows by min-hash, salting all but one window per hot key in each batch."""
    for windows in coalesce_arrays(_generate_windows(batches, options)):
        keys = windows["key"].copy()
        sorted_keys = np.sort(windows["key"])
        lead_keys = sorted_keys[_HOT_KEY_THRESHOLD - 1 :]
        windows["is_popular"] = is_in(
            keys, lead_keys[lead_keys == sorted_keys[: len(lead_keys)]]
        )
        hot_indices = np.flatnonzero(windows["is_popular"])
        salted_indices = np.delete(
            hot_indices, np.unique(keys[hot_indices], return_index=True)[1]
        )
        keys[salted_indices] += salted_indices
        yield bundle_records(windows, keys, parts)


def _find_sources(bundles: pa.Table) -> pa.Table:
    windows = unbundle_records(bundles, _WINDOW_DTYPE)
    windows = windows.take(np.argsort(windows["key"]))
    starts = np.flatnonzero(is_run_start(windows["key"]))
    sizes = np.diff(starts, append=len(windows))
    ids = windows["id"]

    def aggregate_over_key(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(ufunc.reduceat(values, starts), sizes)

    sources = aggregate_over_key(np.minimum, ids)
    source_centres = np.where(
        ids == sources, windows["centre"], windows["centre"].max()
    )
    columns = {name: windows[name] for name in _WINDOW_DTYPE.names} | {
        "is_popular": aggregate_over_key(np.logical_or, windows["is_popular"]),
        "source": sources,
        "source_centre": aggregate_over_key(np.minimum, source_centres),
        "holders": np.repeat(sizes, sizes),
    }
    shared_indices = np.flatnonzero(
        columns["is_popular"] | (sources < aggregate_over_key(np.maximum, ids))
    )
    return pa.table({name: values[shared_indices] for name, values in columns.items()})


def _match_earliest_sources(
    texts: DataFrame, candidates: DataFrame, options: PassageOptions, save: CheckpointFn
) -> DataFrame:
    block_refs = candidates.select("id", inline("needs"))
    blocks = save(_read_blocks(texts, block_refs, options.shingle_words))
    candidate_blocks = (
        block_refs.join(blocks, ["holder", "block"])
        .repartition("id")
        .groupBy("id")
        .agg(collect_list(struct("holder", "block", "shingles")).alias("blocks"))
    )
    verify = partial(_verify_candidates, options=options)
    candidates_with_blocks = candidates.drop("needs").join(candidate_blocks, "id")
    return candidates_with_blocks.mapInArrow(verify, _MATCH_SCHEMA)


def _find_candidates(
    windows: DataFrame, options: PassageOptions, parts: int
) -> DataFrame:
    """Return the documents to verify, with their windows, sources and required blocks."""
    earliest = F.min(struct("id", "centre"))
    summary = [
        earliest["id"].alias("source"),
        earliest["centre"].alias("source_centre"),
        count("*").alias("holders"),
        F.max("id").alias("latest"),
    ]
    hot_windows = windows.filter("is_popular").drop(
        "source", "source_centre", "holders"
    )
    hot_windows = join_group_summary(
        hot_windows, ["key"], summary, ["id"], having="source < latest"
    )
    shared_windows = windows.filter("NOT is_popular").unionByName(
        hot_windows.drop("latest")
    )
    bundles = shared_windows.select(*_SOURCED_WINDOW_DTYPE.names).mapInArrow(
        partial(_bundle_by_document, parts=parts), BUNDLE_SCHEMA
    )
    return bundles.groupBy("part").applyInArrow(
        lambda partition: _join_intervals(partition, options), _CANDIDATE_SCHEMA
    )


def _bundle_by_document(batches: Batches, parts: int) -> Batches:
    records = (
        np.rec.fromarrays(batch.columns, dtype=_SOURCED_WINDOW_DTYPE)
        for batch in batches
    )
    for windows in coalesce_arrays(records):
        yield bundle_records(windows, windows["id"], parts)


def _candidate_and_frequent_masks(
    doc_ids: np.ndarray, windows: np.ndarray, size: int, options: PassageOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate and frequent masks over passage start positions.

    A passage is a candidate if enough of its windows have an earlier source, and frequent if each
    of its min-hashes has three or more windows.
    """
    with_source = windows[windows["source"] < doc_ids]
    frequent = windows[windows["holders"] > 2]
    return (
        coverage_counts(with_source["first"], with_source["stop"], size)
        >= options.agreeing_hashes,
        coverage_counts(frequent["first"], frequent["stop"], size) >= options.hashes,
    )


def _shift_windows(windows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    windows = windows.copy()
    for field in ("first", "stop"):
        windows[field] += offsets
    return windows


def _join_intervals(bundles: pa.Table, options: PassageOptions) -> pa.Table:
    """Filter to windows that contain a passage to verify, and group them by document."""
    windows = unbundle_records(bundles, _SOURCED_WINDOW_DTYPE)
    windows = windows.take(np.argsort(windows["id"]))
    bounds = np.append(np.flatnonzero(is_run_start(windows["id"])), len(windows))
    sizes = np.maximum.reduceat(windows["stop"], bounds[:-1])
    keep_masks = []
    for start, stop in batch_row_ranges(sizes, _SHINGLE_BATCH_SIZE):
        offsets = lengths_to_offsets(sizes[start:stop])
        counts = np.diff(bounds[start : stop + 1])
        shifted = _shift_windows(
            windows[bounds[start] : bounds[stop]], np.repeat(offsets[:-1], counts)
        )
        masks = _candidate_and_frequent_masks(
            shifted["id"], shifted, offsets[-1], options
        )
        prefix_counts = lengths_to_offsets(np.logical_or(*masks))
        keep_masks.append(
            prefix_counts[shifted["stop"]] > prefix_counts[shifted["first"]]
        )

    windows = windows.compress(np.concatenate(keep_masks))
    ids, counts = np.unique(windows["id"], return_counts=True)
    names = _SOURCED_WINDOW_DTYPE.names[1:]
    values = pa.StructArray.from_arrays([windows[name] for name in names], names)
    lists = pa.ListArray.from_arrays(lengths_to_offsets(counts), values)
    block_refs = _find_required_blocks(ids, counts, values, options.width)
    return pa.table({"id": ids, "windows": lists, "needs": block_refs})


def _find_required_blocks(
    ids: np.ndarray, counts: np.ndarray, windows: pa.StructArray, width: int
) -> pa.ListArray:
    """For each document, list the blocks within one passage width of its window and source centres."""
    rows = np.repeat(np.arange(len(ids)), counts)
    doc_ids = np.append(ids[rows], windows.field("source"))
    centres = np.append(windows.field("centre"), windows.field("source_centre"))
    first_blocks = np.maximum(centres - width + 1, 0) // _BLOCK_SHINGLES
    block_counts = (centres + width - 1) // _BLOCK_SHINGLES - first_blocks + 1
    block_refs = pa.table(
        {
            "row": np.repeat(np.tile(rows, 2), block_counts),
            "holder": np.repeat(doc_ids, block_counts),
            "block": concat_ranges(first_blocks, block_counts),
        }
    )
    block_refs = (
        block_refs.group_by(block_refs.column_names, use_threads=False)
        .aggregate([])
        .sort_by("row")
    )
    bounds = np.searchsorted(block_refs["row"], np.arange(len(ids) + 1))
    fields = [block_refs[name].combine_chunks() for name in ("holder", "block")]
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(fields, ["holder", "block"])
    )


def _read_blocks(
    texts: DataFrame, block_refs: DataFrame, shingle_words: int
) -> DataFrame:
    blocks_by_doc = block_refs.groupBy(col("holder").alias("id")).agg(
        collect_set("block").alias("blocks")
    )
    prefiltered = with_bloom_filter_flag(
        texts, "id", block_refs.select("holder"), "is_wanted"
    ).filter("is_wanted")
    return prefiltered.join(blocks_by_doc, "id").mapInArrow(
        partial(_extract_blocks, shingle_words=shingle_words),
        "holder bigint, block bigint, shingles binary",
    )


def _extract_blocks(batches: Batches, shingle_words: int) -> Batches:
    for chunk, texts in iter_text_chunks(batches):
        shingles, bounds = Words(texts, lower_case=True).shingles(shingle_words)
        shingles = shingles.astype(np.uint32) | 1
        rows = np.repeat(np.arange(len(chunk)), chunk["blocks"].value_lengths())
        blocks = chunk["blocks"].flatten()
        starts = bounds[rows] + blocks.to_numpy() * _BLOCK_SHINGLES
        stops = np.minimum(starts + _BLOCK_SHINGLES, bounds[rows + 1])
        payloads = [
            shingles[start:stop].tobytes() for start, stop in zip(starts, stops)
        ]
        doc_ids = chunk["id"].take(rows)
        yield pa.record_batch(
            {"holder": doc_ids, "block": blocks, "shingles": payloads}
        )


def _verify_candidates(batches: Batches, options: PassageOptions) -> Batches:
    """Yield confirmed duplicate word spans, plus unconfirmed spans with an ``exact_hash`` to group by.

    Rows marked ``is_unsettled`` are ranges of passage starts that may still match another document
    sharing their min-hashes.
    """
    for batch in batches:
        sizes = batch["blocks"].value_lengths().to_numpy()
        for start, stop in batch_row_ranges(
            sizes, _SHINGLE_BATCH_SIZE // _BLOCK_SHINGLES
        ):
            ids, starts, stops, hashes, unresolved = _verify_documents(
                batch[start:stop], options
            )
            columns = {"id": ids, "start": starts, "stop": stops}
            exact_hashes = pa.array(hashes, mask=hashes == 0)
            yield pa.record_batch(
                columns | {"exact_hash": exact_hashes, "is_unsettled": unresolved > 0}
            )


def _verify_documents(batch: pa.RecordBatch, options: PassageOptions) -> np.ndarray:
    ids = batch["id"].to_numpy()
    buffer = _BlockBuffer(ids, batch["blocks"], gap=options.width)
    windows, rows = flatten_records(batch["windows"])
    doc_ids = ids[rows]
    centres = buffer.locate(rows, doc_ids, windows["centre"])
    shifts = buffer.locate(rows, windows["source"], windows["source_centre"]) - centres
    windows = _shift_windows(windows, centres - windows["centre"])

    hashes = rolling_hashes(buffer.shingles.astype(np.uint64), options.width) | 1
    is_candidate, is_frequent = _candidate_and_frequent_masks(
        doc_ids, windows, len(hashes), options
    )
    is_exact = is_candidate.copy()
    is_exact[is_candidate] = buffer.is_in_source(hashes, np.flatnonzero(is_candidate))

    is_pending = is_candidate & ~is_exact
    endpoints = np.flatnonzero(is_pending) + np.array([[0], [options.width - 1]])
    is_pending[endpoints[0]] = buffer.is_in_source(buffer.shingles, endpoints).all(
        axis=0
    )
    pending = np.flatnonzero(is_pending)
    with_source = np.flatnonzero(windows["source"] < doc_ids)
    firsts, stops = (
        np.searchsorted(pending, windows[field][with_source])
        for field in ("first", "stop")
    )
    starts = pending[concat_ranges(firsts, stops - firsts)]
    shifts = np.repeat(shifts[with_source], stops - firsts)
    is_duplicate = is_exact.copy()
    width = options.width
    percent = options.similarity_percent
    is_duplicate[similar_starts(buffer.shingles, starts, shifts, width, percent)] = True

    firsts, stops = find_true_runs(is_duplicate)
    frequent_starts = np.flatnonzero(is_frequent & ~is_exact)
    firsts = np.append(firsts, frequent_starts)
    lasts = np.append(stops - 1, frequent_starts)
    exact_hashes = np.append(
        np.zeros_like(stops), hashes[frequent_starts].view(np.int64)
    )
    spans = buffer.places[firsts], buffer.places[lasts] + options.passage_words
    matches = [ids[buffer.rows[firsts]], *spans, exact_hashes, np.zeros_like(firsts)]

    # If a matching document is not the source of any window it shares, each of those min-hashes
    # must have at least three windows.
    ambiguous = windows[(windows["source"] < doc_ids) & (windows["holders"] > 2)]
    may_match_other = (
        coverage_counts(ambiguous["first"], ambiguous["stop"], len(hashes))
        >= options.agreeing_hashes
    )
    firsts, stops = find_true_runs(may_match_other & ~is_duplicate)
    runs = buffer.places[firsts], buffer.places[stops - 1] + 1
    unresolved = [
        ids[buffer.rows[firsts]],
        *runs,
        np.zeros_like(firsts),
        np.ones_like(firsts),
    ]
    return np.hstack([matches, unresolved])


class _BlockBuffer:
    """A flat buffer of each row's blocks, ordered by document id and zero-padded where text is skipped."""

    def __init__(self, ids: np.ndarray, blocks: pa.ListArray, gap: int):
        doc_ids, block_ids, payloads = blocks.flatten().flatten()
        doc_ids = doc_ids.to_numpy()
        block_ids = block_ids.to_numpy()
        rows = np.repeat(np.arange(len(ids)), blocks.value_lengths())
        lengths = pc.binary_length(payloads).to_numpy() // 4
        self._holders = np.unique(doc_ids)
        self._stride = block_ids.max() + 2
        addresses = self._address(rows, doc_ids, block_ids)

        # Rows that share an id each produce the same block, so deduplicate by keeping the longest.
        order = np.lexsort([lengths, addresses])[::-1]
        selected = order[is_run_start(addresses[order])][::-1]
        self._addresses = addresses[selected]
        gaps = gap * (np.diff(self._addresses, prepend=-2) > 1)
        sizes = gaps + lengths[selected]
        self._offsets = (
            lengths_to_offsets(sizes)[:-1]
            + gaps
            - block_ids[selected] * _BLOCK_SHINGLES
        )
        segments = zip(gaps.tolist(), payloads.take(selected).to_pylist())
        joined = b"".join(bytes(4 * padding) + payload for padding, payload in segments)
        self.shingles = np.frombuffer(joined + bytes(4 * gap), np.uint32)
        self.places = np.arange(sizes.sum()) - np.repeat(self._offsets, sizes)
        self.rows = np.repeat(rows[selected], sizes)
        self._in_sources = np.flatnonzero(
            np.repeat((doc_ids < ids[rows])[selected], sizes)
        )

    def locate(
        self, rows: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map shingle positions within documents to buffer indices."""
        addresses = self._address(rows, doc_ids, positions // _BLOCK_SHINGLES)
        return positions + self._offsets[np.searchsorted(self._addresses, addresses)]

    def is_in_source(self, values: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
        """Return whether the value at each query index also occurs in a source of the same row."""
        has_query = (
            np.bincount(self.rows[query_idx].ravel(), minlength=self.rows[-1] + 1) > 0
        )
        source_idx = self._in_sources[has_query[self.rows[self._in_sources]]]
        keys, source_keys = (
            values[i] + self.rows[i].view(np.uint64) * GOLDEN_RATIO_64
            for i in (query_idx, source_idx)
        )
        return is_in(keys, source_keys)

    def _address(
        self, rows: np.ndarray, doc_ids: np.ndarray, block_ids: np.ndarray
    ) -> np.ndarray:
        row_doc_keys = rows * len(self._holders) + np.searchsorted(
            self._holders, doc_ids
        )
        return row_doc_keys * self._stride + block_ids


def _merge_spans(batches: Batches) -> Batches:
    for batch in batches:
        merged = [
            find_true_runs(
                coverage_counts(spans["start"], spans["stop"], spans["stop"].max()) > 0
            )
            for spans in iter_records_by_row(batch["spans"])
        ]
        spans = pa.StructArray.from_arrays(list(np.hstack(merged)), ["start", "stop"])
        lists = pa.ListArray.from_arrays(
            lengths_to_offsets([len(starts) for starts, _ in merged]), spans
        )
        yield pa.record_batch({"id": batch["id"], "word_spans": lists})


def _remove_spans(texts: pa.Array, word_spans: pa.Array) -> pa.Array:
    deduplicated_texts = [None] * len(texts)
    for row in np.flatnonzero(texts.is_valid()):
        text = texts[row].as_py()
        word_starts = np.append(Words([text]).starts, len(text))
        word_indices = [
            index for span in word_spans[row].as_py() for index in span.values()
        ]
        bounds = [0, *word_starts.take(word_indices, mode="clip"), len(text)]
        deduplicated_texts[row] = b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
    return pa.array(deduplicated_texts, pa.binary())

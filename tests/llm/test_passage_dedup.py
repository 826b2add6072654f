"""Tests for passage deduplication against a brute-force comparison of all passages."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from adweir.llm.arrays import lengths_to_offsets, mix64, odd_multipliers
from adweir.llm.compact_windows import build_compact_windows, scramble_positions
from adweir.llm.passage_dedup import (
    PassageOptions,
    drop_repeated_passages,
    remove_repeated_passages,
)
from adweir.llm.text import Words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    split_words,
)
from tests.shuffles import capture_shuffle_row_counts

PASSAGE = generate_text(120, "passage")


def embed_passage(passage: str, seed: object) -> str:
    return f"{generate_text(70, (seed, 1))}\n{passage}\n{generate_text(90, (seed, 2))}"


def build_corpus() -> dict[str, str | None]:
    passage_words = PASSAGE.split()
    base_text = generate_text(300, "family")
    long_text = generate_text(60_000, "long")
    texts = {f"odd {n}": text for n, text in enumerate(EDGE_CASE_TEXTS * 2)}
    # These excerpts precede the passage and cover all its shingles, but each is under 50 words.
    texts |= {
        f"part {n}": embed_passage(" ".join(passage_words[n : n + 40]), n)
        for n in range(0, 100, 10)
    }
    texts |= {"first": embed_passage(PASSAGE, "first"), "whole": PASSAGE}
    texts |= {
        f"copy {n}": embed_passage(PASSAGE.replace("ba", "BA"), f"copy {n}")
        for n in range(30)
    }
    for count in (49, 50):
        texts |= {
            f"{count} words {n}": embed_passage(generate_text(count, count), (count, n))
            for n in (0, 1)
        }
    source_words = generate_text(200, "near").split()
    edited_words = [
        f"new{n}" if n % 45 == 22 else word for n, word in enumerate(source_words)
    ]
    texts |= {
        "source": embed_passage(" ".join(source_words), 1),
        "near": embed_passage(" ".join(edited_words), 2),
    }
    texts |= {f"family {n}": replace_words(base_text, 25 - n, n) for n in range(24)}
    texts |= {
        f"stutter {n}": embed_passage("la " * (200 - n) + "di da " * 90, -n)
        for n in (1, 2)
    }
    texts |= {
        "twice within": embed_passage(
            generate_text(80, "own") + " " + generate_text(80, "own"), "own"
        )
    }
    return texts | {
        "long": long_text,
        "end of long": embed_passage(long_text[-2000:], "end"),
    }


@pytest.fixture(scope="module")
def results(spark) -> dict[str, dict]:
    names, texts = zip(*build_corpus().items())
    rows = (
        remove_repeated_passages(make_documents_df(spark, texts)).toArrow().to_pylist()
    )
    assert len(rows) == len(texts)
    return {names[row["doc_id"]]: row for row in rows}


def test_removes_all_exact_duplicates_without_false_positives(results):
    seen = set()
    passages_by_shingle = defaultdict(list)
    for name, text in build_corpus().items():
        words = split_words(text, lower_case=True)
        shingles = [hash(tuple(words[n : n + 5])) for n in range(len(words) - 4)]
        passages = [tuple(shingles[n : n + 46]) for n in range(len(words) - 49)]
        spans = results[name]["word_spans"]
        removed = {
            position
            for span in spans
            for position in range(span["start"], span["stop"])
        }
        exact_matches = {
            n + offset
            for n, passage in enumerate(passages)
            if passage in seen
            for offset in range(50)
        }
        assert exact_matches <= removed, name

        unmatched = removed - exact_matches
        for start, shingle_set in enumerate(map(set, passages)):
            if unmatched.intersection(range(start, start + 50)):
                candidates = {
                    passage
                    for shingle in shingle_set
                    for passage in passages_by_shingle[shingle]
                }
                if any(
                    100 * len(shingle_set & set(passage))
                    >= 75 * len(shingle_set.union(passage))
                    for passage in candidates
                ):
                    unmatched -= set(range(start, start + 50))
        assert not unmatched, name

        remaining_words = [
            word for n, word in enumerate(split_words(text)) if n not in removed
        ]
        assert split_words(results[name]["text"]) == remaining_words
        assert results[name]["removed_words"] == len(removed)
        assert removed or results[name]["text"] == text
        for passage in set(passages) - seen:
            for shingle in passage[::15]:
                passages_by_shingle[shingle].append(passage)
        seen.update(passages)


def test_removes_injected_passages_at_exact_boundaries(results):
    assert results["copy 7"]["text"] == embed_passage("", "copy 7").replace(
        "\n\n", "\n"
    )
    expected = {
        "first": 0,
        "whole": 120,
        "49 words 1": 0,
        "50 words 1": 50,
        "twice within": 0,
    }
    assert {name: results[name]["removed_words"] for name in expected} == expected


def test_detects_near_duplicate_with_an_edit_in_every_window(results):
    assert results["source"]["word_spans"] == []
    assert results["near"]["word_spans"] == [{"start": 70, "stop": 270}]


def find_similar_passage_words(
    texts: list[str], min_matching_hashes: int
) -> list[set[int]]:
    """Return each text's word positions in near-duplicate passages, using brute force.

    If ``min_matching_hashes`` is nonzero, a pair must also share at least that many MinHash
    values and have the same first and last shingles.
    """
    earlier_passages, duplicate_positions = [], []
    for text in texts:
        shingles, _ = Words([text.encode()], lower_case=True).shingles(5)
        windows = [shingles[n : n + 46] for n in range(len(shingles) - 45)]
        passages = [
            (
                set(window.tolist()),
                (window[0], window[-1]),
                (window * odd_multipliers(6)[:, None]).min(axis=1),
            )
            for window in windows
        ]
        starts = {
            start
            for start, (shingle_set, endpoints, minhashes) in enumerate(passages)
            for other_set, other_endpoints, other_minhashes in earlier_passages
            if not min_matching_hashes
            or (
                endpoints == other_endpoints
                and sum(minhashes == other_minhashes) >= min_matching_hashes
            )
            if 175 * len(shingle_set & other_set)
            >= 75 * (len(shingle_set) + len(other_set))
        }
        duplicate_positions.append(
            {start + offset for start in starts for offset in range(50)}
        )
        earlier_passages += passages
    return duplicate_positions


@pytest.mark.parametrize("options", [PassageOptions(), PassageOptions(tile_windows=2)])
def test_near_duplicates_preceded_by_excerpts_match_brute_force(spark, options):
    words = PASSAGE.split()
    near_duplicate = " ".join(
        f"new{n}" if n % 45 == 22 else word for n, word in enumerate(words)
    )
    excerpts = [" ".join(words[max(n, 0) : n + 40]) for n in range(-30, 115, 5)]
    texts = [
        f"{generate_text(12, (n, 1))} {excerpt} {generate_text(30, (n, 2))}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        PASSAGE,
        near_duplicate,
        *[replace_words(PASSAGE, 2 + n % 4, n) for n in range(12)],
    ]
    rows = (
        remove_repeated_passages(make_documents_df(spark, texts), options)
        .sort("doc_id")
        .collect()
    )
    removed = [
        {position for span in row.word_spans for position in range(*span)}
        for row in rows
    ]

    assert removed[len(excerpts) : len(excerpts) + 2] == [set(), set(range(120))]
    minhash_matches, jaccard_matches = (
        find_similar_passage_words(texts, min_matching_hashes)
        for min_matching_hashes in (3, 0)
    )
    for lower_bound, actual, upper_bound in zip(
        minhash_matches, removed, jaccard_matches, strict=True
    ):
        assert lower_bound <= actual <= upper_bound


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(700, "repeated")
    texts = [text] * 4 + [f"{text} more", None, PASSAGE]
    ids = [1, 1, None, 2, 3, 4, 4]
    df = make_documents_df(spark, texts, ids).withColumns(
        {"word_spans": lit(5), "id": lit("x")}
    )
    result_df = drop_repeated_passages(df)
    expected = [
        (1, text),
        (1, text),
        (None, text),
        (3, "more"),
        (4, None),
        (4, PASSAGE),
    ]
    assert_same_rows(result_df, [(*row, 5, "x") for row in expected])


def test_detects_near_duplicate_despite_duplicate_rows_and_ids(spark):
    source = generate_text(700, "source")
    near_duplicate = " ".join(
        f"new{n}" if n % 45 == 12 else word for n, word in enumerate(source.split())
    )
    df = make_documents_df(
        spark,
        [source, source, "short", near_duplicate, near_duplicate],
        [1, 1, 1, 2, 2],
    )
    result_df = remove_repeated_passages(df).select("doc_id", "removed_words")
    assert_same_rows(result_df, [(1, 0)] * 3 + [(2, 700)] * 2)


def test_windows_are_not_shuffled_as_individual_rows(spark):
    texts = [generate_text(20_000, n) for n in (0, 1, 2, 0)]
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        result_df = remove_repeated_passages(make_documents_df(spark, texts))
    expected = [(0, 0), (1, 0), (2, 0), (3, 20_000)]
    assert_same_rows(result_df.select("doc_id", "removed_words"), expected)
    assert 0 < max(shuffle_row_counts) < 1000


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("distinct_values", [3, 1000])
def test_each_passage_maps_to_exactly_one_window_with_its_minhash(distinct_values):
    offsets = lengths_to_offsets([40, 0, 7, 8, 90])
    width = 8
    hashes = mix64(
        np.random.default_rng(0).integers(distinct_values, size=offsets[-1], dtype="u8")
    )
    actual = [
        (
            offsets[text_index] + first,
            offsets[text_index] + end,
            hashes[offsets[text_index] + centre],
        )
        for text_index, start, centre, stop in zip(
            *build_compact_windows(hashes, offsets, scramble_positions(offsets), width)
        )
        for first in range(start, centre + 1)
        for end in range(max(centre + 1, first + width), stop + 1)
    ]
    assert sorted(actual) == [
        (first, end, hashes[first:end].min())
        for start, stop in zip(offsets, offsets[1:])
        for first in range(start, stop)
        for end in range(first + width, stop + 1)
    ]

"""Tests for tokenizer parity with the ``tokenizers`` library and lossless sequence packing."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from adweir.llm.cutting_stock import plan_patterns, solve_relaxation
from adweir.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from adweir.llm.queries import BYTE_PAIR_MODEL, load_byte_pair_tokenizer
from adweir.llm.tokens import BytePairTokenizer
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

hypothesis_settings = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)
FRAGMENTS = [*"ab1 \n\t.'sé語  \x85\x1c", "  ", "'ll", "\r\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_MODEL)
    )


@pytest.fixture(scope="module")
def encode():
    return load_byte_pair_tokenizer().encoder()


def make_histogram(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(length, 0) for length in range(capacity + 1)])


@hypothesis_settings
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_token_ids_match_reference_tokenizer(library, encode, texts):
    ids, offsets = encode([text.encode() for text in texts])
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("unit", ["a", " ", "\n", "語", "=-"])
def test_tokenizes_very_long_run_of_repeated_characters(library, encode, unit):
    text = f"x {unit * 1_100_000}y z"
    ids, _ = encode([text.encode()])
    assert np.array_equal(ids, library.encode(text, add_special_tokens=False).ids)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


def test_column_generation_beats_first_fit():
    # For these lengths, first-fit decreasing needs 11 sequences for every 9 in the optimal packing.
    demand = make_histogram(100, {51: 600, 27: 600, 26: 600, 23: 1200})
    assert sum(solve_relaxation(demand, 0).values()) == pytest.approx(1100, abs=0.1)
    assert plan_patterns(demand) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


@settings(hypothesis_settings, max_examples=60)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 20) | st.integers(1, 10**11)))
def test_patterns_fit_capacity_and_meet_demand_exactly(counts):
    packed_counts = Counter()
    for pattern, num_sequences in plan_patterns(make_histogram(40, counts)).items():
        assert sum(pattern) <= 40 and num_sequences > 0
        for length in pattern:
            packed_counts[length] += num_sequences
    assert packed_counts == counts


def test_documents_round_trip_through_packed_sequences(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 0),
        *["same text"] * 600,
        *(generate_text(n, n) for n in range(300)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, texts), load_byte_pair_tokenizer(), 96
        ),
        96,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, _ in collect_rows(
            assemble_sequences(packed_df, 96, padding_id=60_000)
        )
    }
    restored = defaultdict(list)
    for doc_id, start, length, _, _, sequence_id, offset in sorted(
        collect_rows(packed_df)
    ):
        assert start == len(restored[doc_id])
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    expected = [
        library.encode(text or "", add_special_tokens=False).ids + [0] for text in texts
    ]
    assert restored == dict(enumerate(expected))

    assert sorted(sequences) == list(range(len(sequences)))
    assert all(
        len(ids) == 96 or len(ids).bit_count() == 1 for ids in sequences.values()
    )
    token_masks = [np.trim_zeros(ids != 60_000, "b") for ids in sequences.values()]
    assert (
        sum(map(len, token_masks))
        == sum(map(len, expected))
        > 0.995 * 96 * len(sequences)
    )


def test_packing_is_independent_of_partitioning_and_assigns_duplicates_unique_positions(
    spark,
):
    lengths = [(None, 5)] * 3 + [(n, 1 + n % 7) for n in range(40)]
    pieces_df = spark.createDataFrame(lengths, "doc_id bigint, length bigint")
    pieces_df = pieces_df.withColumns({"offset": lit("x"), "rank": lit("y")})
    packed_df = pack_pieces(pieces_df, 8)
    assert packed_df.columns == ["doc_id", "length", "offset", "rank", "sequence_id"]
    assert packed_df.select("sequence_id", "offset").distinct().count() == 43
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 8), collect_rows(packed_df))
    with pytest.raises(ValueError, match="1 to 6 tokens"):
        pack_pieces(pieces_df, 6)


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(
        tokenize_and_split(make_documents_df(spark, []), load_byte_pair_tokenizer())
    ).isEmpty()

"""Tests for sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

import math
import os
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit

from adweir.llm.pieces import Vocabulary
from adweir.llm.queries import PIECE_MODEL
from adweir.llm.segmentation import decode_pieces, sample_segmentations
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary(model)


@pytest.fixture(scope="module")
def processor(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def enumerate_segmentations(
    text: str, processor, vocabulary, alpha: float
) -> dict[tuple, float]:
    def iter_paths(suffix: str):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if (piece_id := processor[suffix[:size]]) != processor.unk_id():
                yield from ((piece_id, *tail) for tail in iter_paths(suffix[size:]))

    paths = iter_paths("▁" + text.replace(" ", "▁"))
    weights = {
        path: math.exp(alpha * vocabulary.scores[list(path)].sum()) for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def build_unigram_model(piece_probs: dict[str, float]) -> bytes:
    """Build a synthetic unigram model with byte fallback, serialized as a protocol buffer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type = 1
    unknown_type = 2
    byte_type = 6
    byte_fallback_field = b"\x98\x02\x01"
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    pieces += [
        encode_piece(text, math.log(prob), normal_type)
        for text, prob in piece_probs.items()
    ]
    return b"".join(pieces) + encode_field(2, byte_fallback_field)


def test_sample_probabilities_match_unigram_model(spark):
    model = build_unigram_model({"▁": 0.4, "a": 0.3, "▁a": 0.2, "aa": 0.1})
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    weights = {"▁ a a": 0.4 * 0.3 * 0.3, "▁a a": 0.2 * 0.3, "▁ aa": 0.4 * 0.1}
    total = sum(weights.values())
    samples_df = sample_segmentations(
        make_documents_df(spark, ["aa"]), Vocabulary(model), 5, 1.0
    )
    assert_same_rows(
        samples_df.select("piece_ids", F.round(exp("log_probability"), 4)),
        [
            (processor.piece_to_id(path.split()), round(w / total, 4))
            for path, w in weights.items()
        ],
    )


def test_samples_are_distinct_and_decode_to_original_text(spark, vocabulary, processor):
    texts = [*EDGE_CASE_TEXTS, " " * 70, "a" * 3000, generate_text(200_000, 1)]
    texts += [generate_text(40, n) for n in range(20)]
    samples_df = sample_segmentations(
        make_documents_df(spark, texts), vocabulary, samples=3
    )
    paths_by_doc = defaultdict(list)
    for row in (
        samples_df.withColumn("text", decode_pieces("piece_ids", vocabulary))
        .toArrow()
        .to_pylist()
    ):
        assert (
            row["text"]
            == processor.decode(row["piece_ids"])
            == (texts[row["doc_id"]] or "")
        )
        assert row["round_trips"] and row["log_inclusion"] <= 0
        paths_by_doc[row["doc_id"]].append(tuple(row["piece_ids"]))
    assert [len(set(paths_by_doc[n])) for n in range(len(texts))] == [1, 1, 2] + [3] * (
        len(texts) - 3
    )
    assert paths_by_doc[0] == paths_by_doc[1] == [()]


def test_excess_sample_count_returns_each_segmentation_once(
    spark, vocabulary, processor
):
    expected = enumerate_segmentations("the cat", processor, vocabulary, alpha=0.5)
    samples_df = sample_segmentations(
        make_documents_df(spark, ["the cat"]), vocabulary, len(expected) + 5
    )
    assert_same_rows(
        samples_df.select("piece_ids", exp("log_probability"), "log_inclusion"),
        [(list(path), prob, 0.0) for path, prob in expected.items()],
    )


def test_distribution_matches_sampling_without_replacement(
    spark, vocabulary, processor
):
    num_draws = 8000
    path_probs = enumerate_segmentations("to be", processor, vocabulary, alpha=0.1)
    documents_df = make_documents_df(spark, ["to be"] * num_draws)
    freqs_by_rank = [Counter(), Counter(), Counter()]
    weighted_freqs = Counter()
    for _, rank, ids, _, log_inclusion, _ in collect_rows(
        sample_segmentations(documents_df, vocabulary, 3, 0.1)
    ):
        freqs_by_rank[rank][tuple(ids)] += 1 / num_draws
        weighted_freqs[tuple(ids)] += math.exp(-log_inclusion) / num_draws
    for path, prob in path_probs.items():
        other_probs = [p for other_path, p in path_probs.items() if other_path != path]
        second_draw_prob = sum(p * prob / (1 - p) for p in other_probs)
        assert freqs_by_rank[0][path] == pytest.approx(prob, abs=0.02)
        assert freqs_by_rank[1][path] == pytest.approx(second_draw_prob, abs=0.02)
        assert weighted_freqs[path] == pytest.approx(
            1, abs=4 / math.sqrt(num_draws * prob)
        )


def test_samples_depend_only_on_key_and_seed(spark, vocabulary):
    text = generate_text(60, 1)

    def collect_samples(df, seed=0):
        return sorted(
            collect_rows(sample_segmentations(df, vocabulary, seed=seed).drop("doc_id"))
        )

    baseline = collect_samples(make_documents_df(spark, [text], [5]))
    mixed_df = make_documents_df(
        spark, [generate_text(9, 2), text, text, text, "x"], [1, 5, 5, None, 2]
    ).coalesce(1)
    actual = collect_samples(
        mixed_df.withColumns({"seed": lit("x"), "piece_ids": lit(1)})
    )
    assert [actual.count(row) for row in baseline] == [2] * len(baseline)
    assert collect_samples(make_documents_df(spark, [text], [5]), seed=1) != baseline


def test_edge_case_ids_decode_and_empty_input_has_no_samples(
    spark, vocabulary, processor
):
    ids = [None, [], [1, processor["▁a"], None, -7, 10**6, 2], [processor["<0xFF>"]]]
    ids_df = spark.createDataFrame(list(zip(ids)), "ids array<int>")
    assert collect_rows(ids_df.select(decode_pieces("ids", vocabulary))) == [
        (None,),
        ("",),
        ("a",),
        ("�",),
    ]
    assert sample_segmentations(make_documents_df(spark, []), vocabulary).isEmpty()

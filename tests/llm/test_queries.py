"""Tests for the built-in corpus queries and the pipeline, using the smallest dataset."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import accumulate, groupby

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adweir.llm import queries, queries_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import replace_words, generate_text

TABLES = ["documents", "labels", "embeddings"]


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def tables(folder):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        yield connection


@pytest.fixture
def texts(tables) -> dict[int, str]:
    return dict(
        tables.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, queries_sql.SHINGLE_GROUPS_SQL),
        (queries.embedding_near_duplicates, queries_sql.COSINE_GROUPS_SQL),
    ],
    ids=["shingles", "vectors"],
)
def test_near_duplicate_groups_match_reference_sql(
    spark, folder, tables, query, statement
):
    assert_matches_sql(query(spark, folder), tables, statement)


def test_shard_manifest_covers_every_document(spark, folder, texts):
    manifest_df = queries.shuffled_shards(spark, folder)
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (n, len(text) + 1, zlib.crc32(text), "rows", None)
        for n, text in encoded.items()
    ]
    assert_same_rows(manifest_df.drop("shard", "slot", "row_number"), expected)
    assert_same_rows(
        manifest_df.select("slot", "shard"), [divmod(n, 8) for n in range(len(texts))]
    )


def test_packed_pieces_match_token_checksums_and_are_contiguous(spark, folder, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_PAIR_MODEL)
    encode = Tokenizer.from_file(path).encode
    token_ids = {
        n: encode(text, add_special_tokens=False).ids + [0] for n, text in texts.items()
    }
    pieces = (
        queries.packed_pieces(spark, folder).sort("sequence_id", "offset").collect()
    )
    for piece in pieces:
        piece_tokens = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(token_ids[piece.doc_id]),
        )
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *[(piece.offset, piece.length) for piece in sequence_pieces]
        )
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= 1024
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.97 * 1024 * (pieces[-1].sequence_id + 1)
    )


@pytest.mark.parametrize(
    "query, label, modulus, remainder",
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 3, 1),
    ],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, data_root, tmp_path, query, label, modulus, remainder
):
    data_dir = data_root / "sf0.01"
    labels = pq.read_table(data_dir / "labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(
        lambda n: zlib.crc32(str(n).encode()) % modulus == remainder
    )
    true_labels = dict(zip(labels.doc_id[is_held_out], labels[label][is_held_out]))
    labels.loc[is_held_out, label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")

    scored_df = query(spark, str(tmp_path)).where("held_out")
    predicted = dict(collect_rows(scored_df.select("doc_id", "predicted")))
    assert (
        np.mean([predicted[doc_id] == value for doc_id, value in true_labels.items()])
        > 0.94
    )


def test_quality_rules_match_labels_when_base_checks_pass(spark, folder, tables):
    tables.register("verdicts", queries.quality_rule_verdicts(spark, folder).toArrow())
    mismatch_sql = "FROM verdicts JOIN labels USING (doc_id) WHERE NOT base_failed AND kept <> quality"
    assert tables.sql(mismatch_sql).fetchall() == []


def test_every_document_is_segmented_twice_and_scanned_for_licenses(
    spark, folder, texts
):
    samples_df = queries.sampled_segmentations(spark, folder).where("round_trips")
    assert Counter(samples_df.toArrow()["doc_id"].to_pylist()) == dict.fromkeys(
        texts, 2
    )
    findings_df = queries.license_findings(spark, folder).where("category <> 'unknown'")
    expected_ids = [
        n for n, text in texts.items() if "icense" in text or "rights reserved" in text
    ]
    assert_same_rows(findings_df.select("doc_id"), zip(expected_ids))


def test_pipeline_applies_every_stage(spark, tmp_path, monkeypatch):
    clean = [generate_text(120, n) for n in range(60)]
    passage = generate_text(60, "passage")
    low_quality = [
        "!! ".join(generate_text(100, -n).split()).upper() for n in range(30)
    ]
    short_or_duplicate = ["too short", None, clean[0], replace_words(clean[1], 1, 0)]
    with_shared_passage = [
        f"{generate_text(100, 'a')} {passage}",
        f"{generate_text(100, 'b')} {passage}",
        passage,
    ]
    texts = [*clean, *low_quality, *short_or_duplicate, *with_shared_passage]
    rows = [(n, text, "en", "made-up", len(text or "")) for n, text in enumerate(texts)]
    documents_df = spark.createDataFrame(
        rows, ["doc_id", "text", "lang", "source", "n_chars"]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(n, int(n < 60)) for n in range(90)], ["doc_id", "quality"]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    stage_inputs = []

    def spy_on_stage(stage):
        def record_and_run(session, df, folder):
            stage_inputs.append(collect_rows(df))
            return stage(session, df, folder)

        return record_and_run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    assert list(map(len, stage_inputs)) == [97, 65, 65, 63, 62]
    deduplicated_text = generate_text(100, "b") + " "
    expected = [
        *rows[:60],
        rows[94],
        (95, deduplicated_text, "en", "made-up", len(deduplicated_text)),
    ]
    assert sorted(stage_inputs[-1]) == expected
    assert_same_rows(
        packed_df.select("doc_id").distinct(), [row[:1] for row in expected]
    )
    filtered_df = corpus_pipeline.quality_classifier(
        spark, documents_df.limit(90), str(tmp_path)
    )
    assert_same_rows(filtered_df, rows[:60])

"""Tests for the quality and toxicity classifiers on held-out texts. Toxic words are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from adweir.llm import gru
from adweir.llm.evidence import FeatureCounts
from adweir.llm.quality_classifier import (
    filter_by_quality,
    fit_quality_model,
    score_quality,
    train_quality_model,
)
from adweir.llm.subwords import Subwords, extract_subwords
from adweir.llm.text import Words
from adweir.llm.toxicity import fit_toxicity_model, score_toxicity, train_toxicity_model
from adweir.llm.training import SampleLimits, collect_examples
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    make_labels_df,
    generate_text,
    words,
)


def generate_junk_text(number: int) -> str:
    tokens = words(60, number)
    variants = [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(sorted(tokens[:6] * 10)),
    ]
    return variants[number // 2 % 3]


def generate_abusive_text(num_words: int, seed: int) -> str:
    """Generate text whose toxic words have random suffixes, so only subwords identify them."""
    tokens = words(num_words, seed)
    rng = random.Random(seed)
    for suffix in words(3, -seed):
        tokens[rng.randrange(num_words)] = f"grox{suffix}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def quality(spark):
    texts = [
        generate_text(5 + n, n) if n % 2 else generate_junk_text(n) for n in range(200)
    ]
    return train_quality_model(
        make_documents_df(spark, texts), make_labels_df(spark, [0, 1] * 100)
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        generate_abusive_text(5 + n, n) if n % 2 else generate_text(5 + n, n)
        for n in range(200)
    ]
    return train_toxicity_model(
        make_documents_df(spark, texts), make_labels_df(spark, [0, 1] * 100)
    )


def collect_predictions(scored_df) -> list[int]:
    return [
        predicted
        for _, predicted in sorted(
            collect_rows(scored_df.select("doc_id", "predicted"))
        )
    ]


def test_quality_model_separates_held_out_junk_from_prose(spark, quality):
    df = make_documents_df(
        spark,
        [
            generate_text(80, n) if n % 2 else generate_junk_text(n)
            for n in range(1000, 1100)
        ],
    )
    assert collect_predictions(score_quality(df, quality)) == [0, 1] * 50
    filtered_df = filter_by_quality(df, quality)
    assert sorted(collect_rows(filtered_df.select("doc_id"))) == list(
        zip(range(1, 100, 2))
    )


def test_quality_model_does_not_truncate_long_text(spark, quality):
    prefix = generate_text(30_000, 1)
    df = make_documents_df(
        spark, [prefix, " ".join([prefix, *map(generate_junk_text, range(3000))])]
    )
    assert collect_predictions(score_quality(df, quality)) == [1, 0]


def test_toxicity_model_detects_held_out_abuse_from_subwords(spark, toxicity):
    texts = [
        generate_abusive_text(150, n) if n % 2 else generate_text(150, n)
        for n in range(1000, 1100)
    ]
    assert (
        collect_predictions(score_toxicity(make_documents_df(spark, texts), toxicity))
        == [0, 1] * 50
    )


def test_toxicity_model_detects_abuse_at_any_position(spark, toxicity):
    clean_words = words(70, 1)
    long_text = generate_text(200_000, 2)
    texts = [
        " ".join([*clean_words[:n], "GROXba, groxlo!", *clean_words[n:]])
        for n in range(71)
    ]
    df = make_documents_df(spark, [*texts, f"{long_text} groxba groxlo", long_text])
    assert collect_predictions(score_toxicity(df, toxicity)) == [1] * 72 + [0]


@pytest.mark.parametrize(
    "name, score", [("quality", score_quality), ("toxicity", score_toxicity)]
)
def test_edge_case_scores_are_independent_of_partitioning(spark, request, name, score):
    model = request.getfixturevalue(name)
    df = make_documents_df(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS))
    single_partition_df = score(
        df.coalesce(1).withColumns({"score": lit("x"), "row": lit(1)}), model
    )
    assert single_partition_df.columns == [
        "doc_id",
        "text",
        "score",
        "row",
        "predicted",
    ]
    repartitioned_scores = dict(
        collect_rows(score(df.repartition(40, "text"), model).select("text", "score"))
    )
    for text, value in collect_rows(single_partition_df.select("text", "score")):
        assert 0 <= value <= 1 and value == pytest.approx(
            repartitioned_scores[text], abs=1e-5
        )
    assert repartitioned_scores[None] == repartitioned_scores[""]


@pytest.mark.parametrize(
    "train, score",
    [(train_quality_model, score_quality), (train_toxicity_model, score_toxicity)],
)
def test_empty_training_set_yields_neutral_scores(spark, train, score):
    model = train(make_documents_df(spark, []), make_labels_df(spark, [1]))
    assert score(make_documents_df(spark, []), model).isEmpty()
    assert collect_rows(
        score(make_documents_df(spark, ["some words"]), model).select("score")
    ) == [(0.5,)]


@pytest.mark.parametrize(
    "fit, score",
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)
def test_model_trained_on_single_class_predicts_that_class(spark, fit, score):
    model = fit([b"", generate_text(50, 1).encode()], np.array([0, 0]))
    assert collect_predictions(
        score(make_documents_df(spark, [generate_text(50, 2)]), model)
    ) == [0]


def extract_features(text: str) -> Subwords:
    return extract_subwords(Words([text.encode()]), (3, 4), 20)


def count_features(texts: list[str], labels: list[int]) -> FeatureCounts:
    return FeatureCounts.of(map(extract_features, texts), np.array(labels), 20)


def test_word_surprise_is_higher_in_short_abusive_texts_than_in_long_ones():
    short_texts = [f"{generate_text(8, n)} grox" for n in range(3)]
    long_texts = [f"{generate_text(5000, n)} plif" for n in range(3)]
    clean_texts = [generate_text(300, -n) for n in range(50)]
    evidence = count_features(
        [*short_texts, *long_texts, *clean_texts], [1] * 6 + [0] * 50
    ).evidence()
    grox, plif, unseen = extract_features("grox plif wyx").word_buckets
    assert evidence.log_ratios[grox] == evidence.log_ratios[plif]
    assert (
        evidence.surprises[grox]
        > 0.5
        > evidence.surprises[plif]
        >= evidence.surprises[unseen]
    )


def test_subtracted_fold_does_not_leak_into_evidence():
    train_counts = count_features(
        [generate_abusive_text(40, 1), generate_text(90, 2), ""], [1, 0, 1]
    )
    fold_counts = count_features(
        [generate_abusive_text(70, 3), generate_text(20, 4)], [1, 0]
    )
    features = extract_features(
        f"{generate_abusive_text(40, 1)} {generate_abusive_text(70, 3)}"
    )
    actual = (train_counts + fold_counts - fold_counts).evidence().of_words(features)
    assert actual == pytest.approx(train_counts.evidence().of_words(features), abs=1e-5)


def test_sampling_respects_limits_and_skips_near_duplicates(spark):
    near_duplicates = [
        replace_words(generate_text(200, "family"), 1, n) for n in range(30)
    ]
    texts = [
        *near_duplicates,
        generate_text(50_000, "long"),
        *(generate_text(20, n) for n in range(9)),
    ]
    labels_df = make_labels_df(spark, [1] * 30 + [0] * 9 + [None, 1])
    limits = SampleLimits(rows_per_label=20, bytes_per_label=10_000)
    examples, targets = collect_examples(
        make_documents_df(spark, texts), labels_df, limits, "doc_id", "text"
    )
    assert sorted(targets) == [0] * 8 + [1] and {
        text.decode() for text in examples
    } <= set(texts)


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: x.astype(float) for name, x in gru.initialize_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 3, 4))
    logit_grads = rng.standard_normal(4)
    word_mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    weight_grads, input_grads = gru.ForwardPass(weights, inputs, word_mask).gradients(
        logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    gru.ForwardPass(weights, inputs, word_mask).logits @ logit_grads
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )

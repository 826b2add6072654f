"""Tests for text statistics against a reference implementation, and for decision list learning."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from adweir.llm.decision_list import DecisionList, learn_decision_list
from adweir.llm.quality_rules import (
    filter_by_rules,
    apply_quality_rules,
    learn_quality_rules,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    split_words,
)

NO_RULES = DecisionList(())


def compute_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_counts_match_reference_implementation(spark):
    repeated_phrase = generate_text(15, "run")
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(19, 1),
            generate_text(20, 1),
            generate_text(20, 1),
            "la " * 8,
            "la " * 9,
            generate_text(200_000, 2),
        ],
        *[
            f"{repeated_phrase} {generate_text(count, 3)} {repeated_phrase}"
            for count in (69, 70)
        ],
        "a <b> #1\n\n \na <b> #1\na <b> #1\r\n \n\n100% *&|$\nA <b> #1",
    ]
    result_df = apply_quality_rules(make_documents_df(spark, texts), NO_RULES).drop(
        "text", "rule"
    )
    expected_counts = list(map(compute_base_counts, texts))
    assert_same_rows(
        result_df, [(n, *row, not row[-1]) for n, row in enumerate(expected_counts)]
    )


def test_learns_conjunctions_from_noisy_labels_and_evaluates_them_in_spark(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        ((features.a > 0.6) & (features.b <= 0.5)) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    model = learn_decision_list(features[:4000], noisy_labels[:4000])
    assert len(model.rules) <= 4 and " AND " in str(model)

    match_expr = model.first_match({name: col(name) for name in features})
    matched_rules = [
        rule
        for (rule,) in collect_rows(
            spark.createDataFrame(features[4000:]).select(match_expr)
        )
    ]
    assert set(matched_rules) <= {None, *str(model).splitlines()}
    assert (
        np.mean([rule is not None for rule in matched_rules] == true_labels[4000:])
        > 0.98
    )


@pytest.mark.parametrize("targets", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_constant_features_yield_no_rules(targets):
    features = pd.DataFrame({"a": [1.0] * len(targets)})
    assert learn_decision_list(features, np.array(targets, bool)) == NO_RULES


def test_learned_rules_reject_held_out_junk_without_false_positives(spark):
    transforms = [str, str, str, str.upper, lambda text: text.replace(" ", " | ")]
    texts = [transforms[n % 5](generate_text(40 + n, n)) for n in range(300)]
    labels_df = make_labels_df(
        spark, [None if n == 3 else int(n % 5 < 3) for n in range(200)]
    )
    df = make_documents_df(spark, texts).withColumns(
        {"kept": lit("x"), "counts": lit(None)}
    )
    rules = learn_quality_rules(df, labels_df.union(labels_df), rows_per_label=60)
    filtered_df = filter_by_rules(df.union(df), rules)
    assert filtered_df.columns == df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(n, "x") for n in range(300) if n % 5 < 3] * 2,
    )


def test_empty_input_returns_no_rules_and_no_rows(spark):
    df = make_documents_df(spark, [])
    assert learn_quality_rules(df, make_labels_df(spark, [0, 1])) == NO_RULES
    assert apply_quality_rules(df, NO_RULES).isEmpty()

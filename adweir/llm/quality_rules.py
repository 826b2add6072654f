"""Document filtering with two fixed base rules and a learned, interpretable decision list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from adweir.llm.decision_list import DecisionList, learn_decision_list
from adweir.llm.rows import nest_columns, unnest_columns
from adweir.llm.text_statistics import text_counts, text_ratios
from adweir.llm.training import sample_labelled_documents

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DecisionList:
    """Learn rules to reject documents with ``label`` 0 that pass the base rules.

    Rules are fitted on statistics from at most ``rows_per_label`` documents per label. No text is
    collected to the driver. If either label has no examples, the list is empty and rejects nothing.
    """
    sample_df = sample_labelled_documents(
        documents, labels, rows_per_label, id_column, text_column
    )
    ratios = text_ratios(col("counts"))
    examples = (
        sample_df.withColumn("counts", text_counts("text"))
        .where(~_fails_base_rules(col("counts")))
        .withColumns(ratios)
        .select("rank", "label", *ratios)
        .toArrow()
        .sort_by("rank")
        .to_pandas()
    )
    return learn_decision_list(
        examples[list(ratios)], examples["label"].to_numpy() == 0
    )


def apply_quality_rules(
    documents: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Add ``BASE_COUNTS``, ``base_failed``, ``kept`` and the rejecting learned ``rule``, if any.

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and
    blank texts) or more than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated sequences.
    Texts are not truncated. Rows are evaluated independently without a shuffle, so ids, duplicate
    rows and other columns do not affect the result. Output columns replace existing columns of the
    same name. Empty input returns an empty DataFrame.
    """
    result_columns = {name: col("counts")[name] for name in BASE_COUNTS}
    result_columns |= {name: col(name) for name in ("base_failed", "kept", "rule")}
    return unnest_columns(
        _with_rule_results(documents, rules, text_column), result_columns
    )


def filter_by_rules(
    documents: DataFrame, rules: DecisionList, text_column: str = "text"
) -> DataFrame:
    """Return the documents that pass ``apply_quality_rules``, with their original columns."""
    return unnest_columns(
        _with_rule_results(documents, rules, text_column).where("kept")
    )


def _with_rule_results(
    documents: DataFrame, rules: DecisionList, text_column: str
) -> DataFrame:
    counts = col("counts")
    return (
        nest_columns(documents, counts=text_counts(text_column))
        .withColumn("base_failed", _fails_base_rules(counts))
        .withColumn(
            "rule", when(~col("base_failed"), rules.first_match(text_ratios(counts)))
        )
        .withColumn("kept", ~col("base_failed") & col("rule").isNull())
    )


def _fails_base_rules(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    return (counts.n_words < MIN_WORDS) | is_repetitive

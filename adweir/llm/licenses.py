"""Licence detection by sentence matching, using only Spark SQL expressions.

Each text is split into sentences, licence-related sentences are normalised and mapped to ids, and
the resulting id sequence is matched against ordered rules (German, Manabe and Inoue, "A
sentence-matching method for automatic license identification of source code files", 2010).
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from adweir.llm import license_rules as known
from adweir.llm.rows import nest_columns, unnest_columns

# Do not split on a single newline, since notices are line-wrapped, or on the dot in "v. 2".
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r]*\n"


def scan_licenses(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add columns describing the licence notices found anywhere in each text.

    ``sentence_ids`` lists the recognised sentences in order, and ``licenses`` lists the matched
    licences, most restrictive first. ``license`` and ``category`` describe the first match. Both
    are null, and the lists are empty, if the text is null, empty or has no notice. A grant of an
    unrecognised licence gets the category ``unknown``. Rows are processed independently without a
    shuffle, so ids, duplicate rows and other columns do not affect the result. Existing columns
    with the same names are overwritten, and empty input returns an empty result.
    """
    scanned_df = nest_columns(documents, sentence_ids=sentence_ids(col(text_column)))
    scanned_df = scanned_df.withColumn("found", _match_rules(col("sentence_ids")))
    strictest_match = get("found", 0)
    return unnest_columns(
        scanned_df,
        {
            "sentence_ids": col("sentence_ids"),
            "licenses": array_distinct(col("found.license")),
            "license": strictest_match["license"],
            "category": strictest_match["category"],
        },
    )


def sentence_ids(text: Column) -> Column:
    """Return the ids of the licence sentences in ``text``, in order of appearance."""
    sentences = F.filter(split(lower(text), _SENTENCE_END), _has_keyword)
    ids_per_sentence = transform(
        transform(sentences, _normalise_sentence), _match_sentence_ids
    )
    return coalesce(flatten(ids_per_sentence), array())


def _has_keyword(sentence: Column) -> Column:
    return reduce(or_, map(sentence.contains, known.KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    without_dots = regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    cleaned = trim(regexp_replace(without_dots, r"[^\p{L}\d.]+", " "))
    return replace(cleaned, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return matching ids in order. Unpunctuated lines are not split, so several may match."""
    positions = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("place"), lit(name).alias("name")
        )
        for name, pattern in known.SENTENCE_PATTERNS.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*positions), lambda match: match.place > 0)
    )["name"]
    fallback_ids = when(
        sentence.rlike(known.UNKNOWN_SENTENCE_PATTERN), lit([known.UNKNOWN])
    )
    candidates = F.filter(array(matched_ids, fallback_ids), lambda ids: size(ids) > 0)
    return flatten(F.slice(candidates, 1, 1))


def _sequence_pattern(rule: known.LicenseRule) -> str:
    """Build a regex that matches the rule's sentence ids, each enclosed in angle brackets."""

    def build_id_pattern(sentence_id: str) -> str:
        return f"(?:<{re.escape(sentence_id.rstrip('?'))}>){'?' * sentence_id.endswith('?')}"

    header_pattern = "".join(map(build_id_pattern, known.HEADER_SENTENCE_IDS.split()))
    return f"(?:{header_pattern})?" + "".join(
        map(build_id_pattern, rule.sentences.split())
    )


def _match_rules(sentence_ids: Column) -> Column:
    """Return matching rules, strictest first. Each sees only ids not consumed by earlier rules."""
    rules = array(
        *[
            struct(
                lit(known.CATEGORY_PRECEDENCE.index(rule.category)).alias("leniency"),
                lit(rule.license).alias("license"),
                lit(rule.category).alias("category"),
                lit(_sequence_pattern(rule)).alias("pattern"),
            )
            for rule in known.RULES
        ]
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        next_state = struct(
            regexp_replace(state.rest, rule.pattern, lit("|")).alias("rest"),
            concat(state.found, array(rule)).alias("found"),
        )
        return when(regexp_like(state.rest, rule.pattern), next_state).otherwise(state)

    no_matches = F.slice(rules, 1, 0)
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial_state = struct(sequence.alias("rest"), no_matches.alias("found"))
    matches = sort_array(aggregate(rules, initial_state, apply_rule)["found"])
    return when(size(sentence_ids) > 0, matches).otherwise(no_matches)

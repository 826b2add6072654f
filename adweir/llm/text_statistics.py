"""Document-level counts and ratios used by the quality rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from adweir.llm.arrays import GOLDEN_RATIO_64, coverage_counts, factorize, concat_ranges
from adweir.llm.text import Words, apply_text_udf

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# Ratios available to quality rules, as (numerator, denominator) count names.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

# Byte values included in each character count. Only a UTF-8 character's leading byte is counted.
_COUNTED_BYTES = {
    "word_chars": {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode()),
    "n_symbols": SYMBOLS.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_BYTE_TABLE = np.array(
    [
        [byte in char_class for char_class in _COUNTED_BYTES.values()]
        for byte in range(256)
    ]
)


def text_counts(text_column: str) -> Column:
    """Compute a struct of ``COUNTS`` for a text column. All counts are 0 for null or blank text.

    - ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``SYMBOLS``.
    - Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts duplicates
      of an earlier line.
    - ``n_repeat_words`` counts the words covered by a repeated 8-gram, including its first
      occurrence. ``n_doubled_words`` counts the words that equal the previous word.
    """
    return apply_text_udf(
        _compute_counts, text_column, ", ".join(f"{name} bigint" for name in COUNTS)
    )


def text_ratios(counts: Column) -> dict[str, Column]:
    """Compute ``RATIOS`` from a struct of counts. A ratio is 0 when its denominator is 0."""
    return {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _compute_counts(texts: list[bytes]) -> pa.StructArray:
    counts = _character_counts(texts) | _line_counts(texts) | _word_counts(Words(texts))
    return pa.StructArray.from_arrays(
        [np.array(counts[name], np.int64) for name in COUNTS], COUNTS
    )


def _character_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    byte_counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts
    ]
    return dict(
        zip(_COUNTED_BYTES, (np.array(byte_counts) @ _BYTE_TABLE).T, strict=True)
    )


def _line_counts(texts: list[bytes]) -> dict[str, list[int]]:
    lines_per_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _word_counts(words: Words) -> dict[str, np.ndarray]:
    text_indices = words.owners()
    num_texts = len(words.counts)
    text_salts = text_indices.view(np.uint64) * GOLDEN_RATIO_64
    salted_hashes = words.hashes + text_salts
    _, distinct_indices = factorize(salted_hashes)

    shingle_hashes, offsets = words.shingles(REPEAT_WORDS)
    shingle_starts = concat_ranges(words.bounds[:-1], np.diff(offsets))
    codes, _ = factorize(shingle_hashes + text_salts[shingle_starts])
    repeat_starts = shingle_starts[np.bincount(codes)[codes] > 1]
    is_repeated = (
        coverage_counts(repeat_starts, repeat_starts + REPEAT_WORDS, len(text_indices))
        > 0
    )
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(
            text_indices[distinct_indices], minlength=num_texts
        ),
        "n_doubled_words": np.bincount(
            text_indices[1:][salted_hashes[1:] == salted_hashes[:-1]],
            minlength=num_texts,
        ),
        "n_repeat_words": np.bincount(text_indices[is_repeated], minlength=num_texts),
    }

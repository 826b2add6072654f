"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu ach eon str éè ñö".split()

# Null, empty and blank texts, every kind of whitespace, and 2- to 4-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\twords\n",
    "no break em   space\x85 \x1c\x00",
    "日本語のテキスト \U0001f600 ▁ ÀÉ  àé\n\n\nend ",
]


def words(count: int, seed: object) -> list[str]:
    """Generate seeded random words in which repeated 5-grams are very unlikely."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words: int, seed: object) -> str:
    """Generate a single line of space-separated random words."""
    return " ".join(words(num_words, seed))


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace randomly chosen words with tokens unique to the seed and position."""
    tokens = text.split(" ")
    for position in random.Random(str(seed)).sample(
        range(len(tokens)), num_replacements
    ):
        tokens[position] = f"x{seed}y{position}"
    return " ".join(tokens)


def split_words(text: str | None, lower_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace (reference implementation of word splitting)."""
    text = (text or "").encode().lower().decode() if lower_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions. ``ids`` defaults to 0..n-1."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).coalesce(3)


def make_labels_df(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    """Create a labels DataFrame with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, label int")


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    components = list(range(num_nodes))
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        if low != high:
            components = [
                low if component == high else component for component in components
            ]
    return components

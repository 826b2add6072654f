"""Batch tokenization using a byte-level BPE definition from the ``tokenizers`` library."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

import numpy as np
import tiktoken

from adweir.llm.arrays import (
    PADDING,
    lengths_to_offsets,
    factorize,
    concat_ranges,
    hash_spans,
)

# The byte-level pre-tokenizer's split pattern. Merges never cross these splits. Whitespace is
# matched in bounded runs because a million-character run would overflow the regex engine's stack.
_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|\s++$|(?>\s{1,1000}(?=\s))+|\s"
)

# Bytes that byte-level vocabularies map to themselves. The rest map to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

EncodeFn = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class BytePairTokenizer:
    """A faster tokenizer whose ids match ``tokenizers`` with ``add_special_tokens=False``.

    ``tiktoken`` applies the merges once per distinct word in a chunk. As in ``tokenizers``, a
    special token's string in the input is encoded as that token.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        merges = ["".join(pair).replace(" ", "") for pair in model.get("merges", [])]
        merged_ids = [model["vocab"][token] for token in merges]
        is_supported = pre_tokenizer.get("use_regex") and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            config["normalizer"]
            or not is_supported
            or merged_ids != sorted(set(merged_ids))
        ):
            raise ValueError(
                "Expected plain byte-level BPE whose ids follow the order of merges"
            )
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        non_printable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte |= {
            chr(256 + index): byte for index, byte in enumerate(non_printable_bytes)
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in model["vocab"].items()
            if token not in self._special
        }

    def encoder(self) -> EncodeFn:
        """Return a function that encodes texts as a flat token id array and per-text offsets."""
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )
        vocabulary = self._ranks | {
            token.encode(): token_id for token, token_id in self._special.items()
        }
        sizes = np.zeros(encoding.n_vocab, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return partial(_encode, encoding=encoding, token_sizes=sizes)


def _encode(
    texts: list[bytes], encoding: tiktoken.Encoding, token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts in segments, split where whitespace follows non-whitespace.

    These are always pre-tokenizer boundaries, so inner segments can be concatenated in any order
    and encoded in one call. The first and last segments of each text are encoded separately.
    """

    def encode_bytes(text: np.ndarray) -> np.ndarray:
        return encoding.encode_to_numpy(text.tobytes().decode(), allowed_special="all")

    data = np.frombuffer(b"".join([*texts, PADDING]), np.uint8)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    whitespace_indices = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # Visible ASCII characters and two-byte characters from U+00C0 up are never whitespace.
    is_after_visible = (data[whitespace_indices - 1] - np.uint8(0x21) < 0x5E) | (
        data[whitespace_indices - 2] >= 0xC3
    )
    is_split = np.zeros(len(data), bool)
    is_split[whitespace_indices[is_after_visible]] = is_split[text_offsets] = True
    splits = np.flatnonzero(is_split[: text_offsets[-1] + 1])
    starts = splits[:-1]
    stops = splits[1:]
    segment_offsets = np.searchsorted(splits, text_offsets)

    is_text_boundary = np.zeros(len(splits), bool)
    is_text_boundary[segment_offsets] = True
    is_outer = is_text_boundary[:-1] | is_text_boundary[1:]
    inner = np.flatnonzero(~is_outer)
    outer = np.flatnonzero(is_outer)
    codes = np.empty(len(starts), np.int64)
    codes[inner], distinct_indices = factorize(
        hash_spans(data, starts[inner], stops[inner])
    )
    codes[outer] = len(distinct_indices) + np.arange(len(outer))

    distinct_inner = inner[distinct_indices]
    sizes = stops - starts
    encoded = [
        encode_bytes(data[concat_ranges(starts[distinct_inner], sizes[distinct_inner])])
    ]
    ids = np.concatenate(
        encoded
        + [encode_bytes(data[starts[segment] : stops[segment]]) for segment in outer]
    )
    byte_offsets = lengths_to_offsets(sizes[np.append(distinct_inner, outer)])
    id_offsets = np.searchsorted(
        lengths_to_offsets(token_sizes.take(ids)), byte_offsets
    )
    counts = np.diff(id_offsets)[codes]
    return (
        ids.take(concat_ranges(id_offsets[codes], counts)),
        lengths_to_offsets(counts)[segment_offsets],
    )

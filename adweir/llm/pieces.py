"""Array-backed SentencePiece vocabulary and segmentation lattice."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from adweir.llm.arrays import (
    PADDING,
    lengths_to_offsets,
    factorize,
    concat_ranges,
    hash_spans,
)

# This byte never occurs in UTF-8, so no piece can span it.
_SEPARATOR = 0xFF

# Small enough for the arrays of one sampling step to fit in the CPU cache.
_UNIT_BATCH_SIZE = 1 << 14


class Vocabulary:
    """Byte sequences and log probabilities for the pieces of a model with byte fallback.

    Unigram scores are used unchanged. BPE models only provide a merge order, so their piece
    probabilities follow Zipf's law by merge rank. ``none`` is the sentinel id for no piece.
    """

    def __init__(self, model_proto: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.none = len(processor)
        self.prefix = b" " if processor.normalize("a").startswith("▁") else b""
        self.byte_pieces = np.array(
            [processor[f"<0x{byte:02X}>"] for byte in range(256)]
        )
        if not processor.is_byte(int(self.byte_pieces[0])):
            raise ValueError(
                "The model has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i for i in range(self.none) if not any(check(i) for check in special_checks)
        ]
        piece_to_id = {
            processor.id_to_piece(i).replace("▁", " ").encode(): i for i in normal_ids
        }

        id_to_piece = {i: piece for piece, i in piece_to_id.items()}
        id_to_piece |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_pieces.tolist())
        }
        piece_bytes = [id_to_piece.get(i, b"") for i in range(self.none + 1)]
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.lengths = np.array([len(piece) for piece in piece_bytes])

        self.scores = np.array([*processor.get_score(list(range(self.none))), -np.inf])
        if all(score.is_integer() for score in self.scores[normal_ids]):
            weights = 1 / np.arange(1, len(normal_ids) + 1)
            self.scores[normal_ids] = np.log(weights / weights.sum())
        self.scores[self.byte_pieces] = self.scores[normal_ids].min()

        # Pieces that match at the same offset form a linked list, from longest to shortest.
        self.shorter = np.full(self.none + 1, self.none)
        for piece, i in piece_to_id.items():
            prefixes = (
                piece_to_id.get(piece[:size]) for size in range(len(piece) - 1, 0, -1)
            )
            fallback = (
                self.none if len(piece.decode()) == 1 else self.byte_pieces[piece[0]]
            )
            self.shorter[i] = next(
                (prefix for prefix in prefixes if prefix is not None), fallback
            )

        # Lookup table of the byte bigrams that occur in any piece.
        self.spans_pair = np.zeros(1 << 16, bool)
        self.spans_pair[
            [256 * a + b for piece in piece_to_id for a, b in pairwise(piece)]
        ] = True

        # Byte trie of the pieces. State 0 is the dead state and state 1 is the root.
        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, start=1)}
        self.piece_at = np.array(
            [self.none, *(piece_to_id.get(p, self.none) for p in prefixes)]
        )
        self._edges = np.array(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )

    def transitions(self) -> np.ndarray:
        """Build the trie transition table, indexed by ``256 * state + byte``. Called per task."""
        num_states = len(self.piece_at)
        table = np.zeros(256 * num_states, np.min_scalar_type(num_states))
        table[self._edges] = np.arange(2, num_states)
        return table

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each id sequence delimited by ``offsets``. Control pieces produce no output."""
        piece_bytes = self.spellings.take(ids)
        _, byte_offsets, data = piece_bytes.buffers()
        text_offsets = np.frombuffer(byte_offsets, np.int64)[offsets].tolist()
        return [
            bytes(data[start:stop]).removeprefix(self.prefix)
            for start, stop in pairwise(text_offsets)
        ]


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of their piece probabilities.

    Texts are concatenated, with text ``n`` at bytes ``bounds[n]:bounds[n + 1]``. They are split
    into units at every offset that no piece can span, and identical units share nodes. Each node
    stores its longest matching piece and its backward score: the log of the total weight of all
    paths to the end of its unit.
    """

    def __init__(
        self,
        texts: list[bytes],
        vocabulary: Vocabulary,
        transitions: np.ndarray,
        alpha: float,
    ):
        self.vocabulary = vocabulary
        self._scores = alpha * vocabulary.scores
        texts = [vocabulary.prefix + text if text else text for text in texts]
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(b"".join([*texts, PADDING]), np.uint8)

        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.append(True, ~vocabulary.spans_pair.take(byte_pairs))
        is_boundary[self.bounds] = True
        self._cuts = np.flatnonzero(is_boundary[: self.bounds[-1] + 1])

        starts, stops = self._cuts[:-1], self._cuts[1:]
        unit_codes, unique_indices = factorize(hash_spans(data, starts, stops))
        unit_lengths = stops[unique_indices] - starts[unique_indices]
        node_offsets = lengths_to_offsets(unit_lengths + 1)
        unit_bytes = data[concat_ranges(starts[unique_indices], unit_lengths + 1)]
        unit_bytes[node_offsets[1:] - 1] = _SEPARATOR
        self._to_node = node_offsets[unit_codes] - starts
        self._longest = self._longest_pieces(unit_bytes, transitions)
        self._longest[node_offsets[1:] - 1] = vocabulary.none
        self._rest = self._sum_backwards(node_offsets[1:] - 1, unit_lengths)

    def choices(self, offset: int) -> dict[int, float]:
        """Return each candidate piece's log probability, given a piece boundary at ``offset``."""
        node = offset + self._to_node[self._cuts.searchsorted(offset, "right") - 1]
        log_probs, piece = {}, int(self._longest[node])
        while piece != self.vocabulary.none:
            backward_score = self._rest[node + self.vocabulary.lengths[piece]]
            log_probs[piece] = self._scores[piece] + backward_score - self._rest[node]
            piece = int(self.vocabulary.shorter[piece])
        return log_probs

    def sample_from(
        self, offsets: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sample the rest of each text's segmentation, starting at its entry in ``offsets``.

        Sampling is vectorised across units and takes one uniform variate per byte. Returns the
        offset, id and conditional log probability of each piece, ordered by offset.
        """
        first_units = np.searchsorted(self._cuts, offsets, "right") - 1
        unit_counts = np.searchsorted(self._cuts, self.bounds[1:]) - first_units
        units = concat_ranges(first_units, unit_counts)
        starts = np.maximum(self._cuts.take(units), np.repeat(offsets, unit_counts))
        sampled_ids = np.full(len(uniforms), -1, np.int32)
        log_probs = np.empty(len(uniforms))
        for batch_start in range(0, len(units), _UNIT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _UNIT_BATCH_SIZE)
            offsets = starts[batch]
            nodes = offsets + self._to_node.take(units[batch])
            longest = self._longest.take(nodes)
            while len(nodes):
                pieces, log_probs[offsets] = self._draw(
                    nodes, longest, uniforms.take(offsets)
                )
                sampled_ids[offsets] = pieces
                lengths = self.vocabulary.lengths.take(pieces)
                nodes, offsets = nodes + lengths, offsets + lengths
                longest = self._longest.take(nodes)
                active = np.flatnonzero(longest != self.vocabulary.none)
                nodes, offsets, longest = (
                    x.take(active) for x in (nodes, offsets, longest)
                )
        offsets = np.flatnonzero(sampled_ids >= 0)
        return offsets, sampled_ids.take(offsets), log_probs.take(offsets)

    def _through(
        self, nodes: np.ndarray, pieces: np.ndarray, backward_scores: np.ndarray
    ) -> np.ndarray:
        return self._scores.take(pieces) + backward_scores.take(
            nodes + self.vocabulary.lengths.take(pieces)
        )

    def _draw(
        self, nodes: np.ndarray, pieces: np.ndarray, uniforms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Draw one piece per node by inverse transform sampling, starting from the longest."""
        log_probs = self._through(nodes, pieces, self._rest) - self._rest.take(nodes)
        residuals = uniforms - np.exp(log_probs)
        active = np.arange(len(nodes))
        while len(pending := np.flatnonzero(residuals > 0)):
            active = active.take(pending)
            active_nodes = nodes.take(active)
            shorter = self.vocabulary.shorter.take(pieces.take(active))
            shorter_log_probs = self._through(
                active_nodes, shorter, self._rest
            ) - self._rest.take(active_nodes)
            pieces[active], log_probs[active] = shorter, shorter_log_probs
            has_more = self.vocabulary.shorter.take(shorter) != self.vocabulary.none
            residuals = (residuals.take(pending) - np.exp(shorter_log_probs)) * has_more
        return pieces, log_probs

    def _longest_pieces(
        self, unit_bytes: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        longest = self.vocabulary.byte_pieces.take(unit_bytes)
        nodes = np.arange(len(unit_bytes))
        states = np.ones(len(unit_bytes), np.int64)
        depth = 0
        while len(nodes):
            states = transitions.take(256 * states + unit_bytes[depth:].take(nodes))
            active = np.flatnonzero(states != 0)
            nodes = nodes.take(active)
            states = states.take(active).astype(np.int64)
            depth = depth + 1
            pieces = self.vocabulary.piece_at.take(states)
            matches = np.flatnonzero(pieces != self.vocabulary.none)
            longest[nodes.take(matches)] = pieces.take(matches)
        return longest

    def _sum_backwards(
        self, end_nodes: np.ndarray, unit_lengths: np.ndarray
    ) -> np.ndarray:
        backward_scores = np.zeros(len(self._longest))
        order = np.argsort(unit_lengths, kind="stable")
        end_nodes = end_nodes[order]
        unit_lengths = unit_lengths[order]
        for distance in range(1, unit_lengths.max(initial=0) + 1):
            nodes = end_nodes[unit_lengths.searchsorted(distance) :] - distance
            pieces = self._longest.take(nodes)
            longest_log_weights = self._through(nodes, pieces, backward_scores)
            relative_sums = np.ones(len(nodes))
            active = np.arange(len(nodes))
            while True:
                pieces = self.vocabulary.shorter.take(pieces)
                if not len(pending := np.flatnonzero(pieces != self.vocabulary.none)):
                    break
                active = active.take(pending)
                pieces = pieces.take(pending)
                log_weights = self._through(nodes.take(active), pieces, backward_scores)
                relative_sums[active] += np.exp(
                    log_weights - longest_log_weights.take(active)
                )
            backward_scores[nodes] = longest_log_weights + np.log(relative_sums)
        return backward_scores

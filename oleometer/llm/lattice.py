"""Segmentation lattices over a SentencePiece vocabulary, with marginal likelihoods, expected counts and sampling."""

import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from oleometer.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# This byte never occurs in valid UTF-8, so no piece can match across it.
_SENTINEL_BYTE = 0xFF
# Each lattice pass takes one step per character of a segment. Longer chains of overlapping pieces (e.g. a repeated
# letter) are split at multiples of this length, and pieces that cross a split are discarded.
MAX_SEGMENT_LENGTH = 4096


class _Trie:
    """A byte trie stored in flat arrays for vectorised lookups. State 0 is the dead (no match) state."""

    ROOT = 1

    def __init__(self, pieces: dict[bytes, int]):
        children: list[dict[int, int]] = [{}, {}]
        piece_by_state = {}
        for surface, piece in pieces.items():
            state = self.ROOT
            for byte in surface:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            piece_by_state[state] = piece
        # Each state's transition row spans its lowest to highest child byte, followed by a dead-state entry.
        spans = [
            range(min(edges), max(edges) + 1) if edges else range(0)
            for edges in children
        ]
        self.piece = np.array(
            [piece_by_state.get(state, -1) for state in range(len(children))], np.int32
        )
        self._lowest = np.array([span.start for span in spans], np.uint8)
        self._width = np.array([len(span) for span in spans], np.uint8)
        self._row = lengths_to_offsets(self._width.astype(np.int64) + 1).astype(
            np.int32
        )
        self._next = np.array(
            [
                edges.get(b, 0)
                for edges, span in zip(children, spans)
                for b in (*span, None)
            ],
            np.int32,
        )

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        # Bytes below the lowest child wrap around in uint8, so they also map to the dead state.
        column = np.minimum(
            next_bytes - self._lowest.take(states), self._width.take(states)
        )
        return self._next.take(self._row.take(states) + column)


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback. Defaults to `DEFAULT_MODEL` in `TOKENIZER_DIR`.

    In a lattice, ids `size` to `size + 3` represent out-of-vocabulary characters of one to four bytes.
    """

    def __init__(self, model_path: str | None = None):
        path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so some texts could not be encoded without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        texts = [text.replace("▁", " ") for text in model.id_to_piece(normal_ids)]
        if any(re.search("[^ ] ", text) for text in texts):
            raise ValueError(f"{path} has pieces that span several words")

        surfaces = {piece: text.encode() for piece, text in zip(normal_ids, texts)}
        self.trie = _Trie({surface: piece for piece, surface in surfaces.items()})
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece, b"") for piece in range(self.size)], pa.large_binary()
        )
        self.n_bytes = np.append(
            pc.binary_length(self.surfaces).to_numpy(), [1, 2, 3, 4]
        )
        self.n_chars = np.ones(self.size + 4, np.int32)
        self.n_chars[normal_ids] = [len(text) for text in texts]
        normal_log_probs = _as_log_probs(np.array(model.get_score(normal_ids)))
        self.log_probs = self.n_bytes * normal_log_probs.min()
        self.log_probs[normal_ids] = normal_log_probs


def _as_log_probs(scores: np.ndarray) -> np.ndarray:
    """Convert scores to log-probabilities. Unigram scores are used as is; BPE scores are ranks, so use Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


class Lattice:
    """A segmentation lattice for a batch of UTF-8 strings, with a node after each character and an edge per piece.

    Strings are split into segments at boundaries that no piece crosses. Nodes are ordered by depth within their
    segment, so each dynamic programming step processes one depth across all segments. Edges are sorted by target
    node, then by descending length, so a node's last incoming edge is always its single-character edge.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array):
        self._vocabulary = vocabulary
        data, offsets = to_bytes(strings)
        char_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        matches = _match_pieces(
            vocabulary,
            np.insert(data, offsets[1:], _SENTINEL_BYTE),
            np.diff(char_offsets),
        )
        char_indices = matches[0][0]

        max_end = char_indices.copy()
        for first, last, _ in matches[1:]:
            max_end[first] = last
        depth = concat_ranges(
            0,
            np.diff(
                np.flatnonzero(np.maximum.accumulate(max_end) == char_indices),
                prepend=-1,
            ),
        )
        if depth.max(initial=0) >= MAX_SEGMENT_LENGTH:
            depth %= MAX_SEGMENT_LENGTH
            matches = [
                np.stack(match)[:, depth[match[0]] <= depth[match[1]]]
                for match in matches
            ]
        last_chars = np.flatnonzero(np.roll(depth == 0, -1))
        node_ids = np.empty_like(char_indices)
        node_ids[np.argsort(depth.astype(np.uint16), kind="stable")] = char_indices
        self._start = len(char_indices)
        self._layers = lengths_to_offsets(np.bincount(depth)).tolist()
        self._store_edges(
            matches,
            node_ids,
            np.where(depth == 0, np.int32(self._start), np.roll(node_ids, 1)),
        )

        segment_ends = char_offsets[last_chars + 1]
        self._segments = np.searchsorted(segment_ends, offsets, "right")
        self._segment_string = offsets_to_row_indices(self._segments)
        self._segment_node = node_ids[last_chars]
        self._segment_end = segment_ends - offsets[self._segment_string]

    def _store_edges(
        self, matches: list, node_after: np.ndarray, node_before: np.ndarray
    ) -> None:
        targets = [node_after.take(last) for _, last, _ in matches]
        self._edges = lengths_to_offsets(np.bincount(np.concatenate(targets)))
        self._target = offsets_to_row_indices(self._edges)
        self._source, self._piece = np.empty((2, self._edges[-1]), np.int32)
        free_slots = self._edges[1:] - 1
        for (first, _, piece), target in zip(matches, targets):
            slots = free_slots.take(target)
            free_slots[target] = slots - 1
            self._source[slots], self._piece[slots] = node_before.take(first), piece

    def _forward(self, log_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's forward log-probability and each edge's probability given its target node."""
        log_alpha = np.zeros(self._start + 1)
        edge_probs = np.empty(len(self._piece))
        for low, high in pairwise(self._layers):
            edges = slice(self._edges[low], self._edges[high])
            nodes = self._target[edges] - low
            edge_scores = log_alpha.take(self._source[edges]) + log_probs.take(
                self._piece[edges]
            )
            # Shift by the single-character edge's score to keep the log-sum-exp within floating-point range.
            baseline = edge_scores.take(
                self._edges[low + 1 : high + 1] - (edges.start + 1)
            )
            weights = np.exp(edge_scores - baseline.take(nodes))
            totals = np.bincount(nodes, weights)
            log_alpha[low:high] = baseline + np.log(totals)
            edge_probs[edges] = weights / totals.take(nodes)
        return log_alpha, edge_probs

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-probability of each string, marginalised over all segmentations."""
        log_alpha, _ = self._forward(log_probs)
        return np.bincount(
            self._segment_string, log_alpha[self._segment_node], len(self._segments) - 1
        )

    def expected_counts(
        self, log_probs: np.ndarray, string_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the strings by `string_counts`."""
        _, edge_counts = self._forward(log_probs)
        node_counts = np.zeros(self._start + 1)
        node_counts[self._segment_node] = string_counts[self._segment_string]
        for high, low in pairwise(reversed(self._layers)):
            edges = slice(self._edges[low], self._edges[high])
            edge_counts[edges] *= node_counts.take(self._target[edges])
            np.add.at(node_counts, self._source[edges], edge_counts[edges])
        return np.bincount(self._piece, edge_counts, len(log_probs))

    def sample(
        self,
        log_probs: np.ndarray,
        string_ids: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
    ) -> np.ndarray:
        """Sample a segmentation of a text in which string `string_ids[i]` starts at byte `offsets[i]`.

        Returns the id of the piece ending at each byte, or -1 if there is none. The random draw at a byte position
        depends only on `seeds[i] + position * GOLDEN_GAMMA`, not on the other strings in the lattice.
        """
        _, edge_probs = self._forward(log_probs)
        # Each node's last edge absorbs any rounding error.
        edge_probs[self._edges[1:] - 1] = np.inf
        counts = np.diff(self._segments)[string_ids]
        segments = concat_ranges(self._segments[string_ids], counts)
        nodes = self._segment_node[segments]
        seeds = np.repeat(seeds, counts)
        ends = np.repeat(offsets[:-1], counts) + self._segment_end[segments]
        piece_by_end = np.full(offsets[-1], -1, np.int32)
        while len(nodes):
            edges = self._edges.take(nodes)
            residual = (
                mix64(seeds + ends.view(np.uint64) * GOLDEN_GAMMA) >> 11
            ) * 2.0**-53 - edge_probs.take(edges)
            pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual[pending] -= edge_probs.take(edges.take(pending))
                pending = pending[residual.take(pending) >= 0]
            piece_by_end[ends - 1] = pieces = self._piece.take(edges)
            nodes = self._source.take(edges)
            ends = ends - self._vocabulary.n_bytes.take(pieces)
            active = np.flatnonzero(nodes != self._start)
            nodes = nodes.take(active)
            ends = ends.take(active)
            seeds = seeds.take(active)
        return piece_by_end


def _match_pieces(
    vocabulary: Vocabulary, delimited: np.ndarray, widths: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Find all piece matches as (first character index, last character index, piece id), by ascending byte length.

    The first entry contains all single characters, using fallback ids for those that are out of vocabulary.
    """
    starts = np.arange(len(widths), dtype=np.int32)
    char_pieces = (vocabulary.size - 1 + widths).astype(np.int32)
    matches = [(starts, starts, char_pieces)]
    cursors = np.flatnonzero(
        ((delimited & 0xC0) != 0x80) & (delimited != _SENTINEL_BYTE)
    )
    states = np.full(len(starts), _Trie.ROOT)
    while len(states):
        states = vocabulary.trie.step(states, delimited.take(cursors))
        active = np.flatnonzero(states > 0)
        states = states.take(active)
        cursors = cursors.take(active) + 1
        starts = starts.take(active)
        pieces = vocabulary.trie.piece.take(states)
        n_chars = vocabulary.n_chars.take(pieces) * (pieces >= 0)
        single = np.flatnonzero(n_chars == 1)
        multi = np.flatnonzero(n_chars > 1)
        char_pieces[starts.take(single)] = pieces.take(single)
        matches.append(
            (
                starts.take(multi),
                starts.take(multi) + n_chars.take(multi) - 1,
                pieces.take(multi),
            )
        )
    return matches

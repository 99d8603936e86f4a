"""SentencePiece vocabulary and segmentation lattice."""

from __future__ import annotations

from collections.abc import Sequence
from math import exp, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from callsieve.llm.blocks import sizes_to_offsets
from callsieve.llm.words import GOLDEN_GAMMA, mix64

_SPACE_MARK = "▁"
_NONE = -1

# Low enough that byte fallback is used only where no regular piece matches.
_FALLBACK_LOG_WEIGHT = -1e4

# One vectorized step costs as much as dozens of scalar steps, so longer strings are processed individually.
_MAX_VECTORIZED_BYTES = 1024
_SEGMENT_BYTES = 2**14


class PieceVocabulary:
    """A trie of the pieces in a byte-fallback model, stored as UTF-8 with plain spaces.

    A segmentation's probability is proportional to the product of its piece probabilities raised to ``alpha``.
    Unigram models provide these probabilities. BPE models only provide ranks, so Zipf's law is assumed.
    """

    def __init__(self, model_file: str, alpha: float = 1.0):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text without loss"
            )
        piece_bytes = [_piece_bytes(model, i) for i in ids]
        regular_ids = [i for i in ids if piece_bytes[i] and not model.is_byte(i)]

        self.spellings = pa.array(piece_bytes, pa.binary())
        self.lengths = np.array([len(piece) for piece in piece_bytes])
        # Lookup tables indexed by piece or trie node end with a sentinel entry for index -1.
        self.log_weights = np.full(len(ids) + 1, -np.inf)
        self.log_weights[regular_ids] = alpha * _log_probabilities(
            np.array([model.get_score(i) for i in regular_ids])
        )
        self.log_weights[byte_ids] = _FALLBACK_LOG_WEIGHT * max(alpha, 1)

        piece_to_id = {piece_bytes[i]: i for i in [*byte_ids, *regular_ids]}
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate([*prefixes, b""])}
        self.root = nodes[b""]
        self.piece_at = np.array(
            [*[piece_to_id.get(prefix, _NONE) for prefix in prefixes], _NONE], np.int32
        )
        self._branches = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._separable = np.ones(2**16, bool)
        self._separable[
            [prefix[-2] * 256 + prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = False

    def follow(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each column of trie ``nodes`` by that column's byte, returning -1 where there is no transition."""
        next_nodes = np.full(nodes.shape, _NONE)
        is_active = nodes != _NONE
        next_nodes[is_active] = self._branches.get_indexer(
            (nodes * 256 + data)[is_active]
        )
        return next_nodes

    def pieces_ending(self, data: np.ndarray) -> np.ndarray:
        """Return the ids of the pieces of length 1, 2, ... ending at each byte, or -1 where none matches."""
        nodes = np.full(len(data), self.root)
        pieces_by_length = []
        while ((nodes := self.follow(nodes, data)) != _NONE).any():
            pieces_by_length.append(self.piece_at[nodes])
            nodes = np.append(_NONE, nodes[:-1])
        return np.column_stack(pieces_by_length)

    def cuts_before(self, data: np.ndarray) -> np.ndarray:
        """Flag the boundaries shared by all segmentations: those between byte pairs that occur in no piece."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._separable[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        return is_boundary


class Lattice:
    """A segmentation lattice for a batch of strings, built byte by byte in a vectorized forward pass.

    Each node is a byte prefix of a string. Its edges are the pieces that can end there, each weighted by its
    fraction of the prefix's total segmentation weight. Long strings would prolong the pass after the rest of
    the batch has finished, so they are handled by :func:`sample_long_string`.
    """

    def __init__(self, vocabulary: PieceVocabulary, strings: Sequence[bytes]):
        self._vocabulary = vocabulary
        self._strings = strings
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self._lengths = np.where(lengths > _MAX_VECTORIZED_BYTES, 0, lengths)
        longest_first = np.argsort(-self._lengths, kind="stable")
        self._column = np.argsort(longest_first)
        data = np.frombuffer(b"".join(strings), np.uint8)
        starts = sizes_to_offsets(lengths)[longest_first]
        widths = len(strings) - np.cumsum(np.bincount(self._lengths))[:-1]
        self._first_node = sizes_to_offsets(widths)

        # Row r tracks the piece starting r bytes back: its trie node and the log weight of the preceding prefix.
        nodes = np.empty((0, len(strings)), np.int64)
        log_prefix = np.empty((0, len(strings)))
        log_total = np.zeros(len(strings))
        edges = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))]
        for depth, width in enumerate(widths):
            nodes = np.vstack([np.full(width, vocabulary.root), nodes[:, :width]])
            nodes = vocabulary.follow(nodes, data[starts[:width] + depth])
            n_rows = np.flatnonzero((nodes != _NONE).any(axis=1))[-1] + 1
            nodes = nodes[:n_rows]
            log_prefix = np.vstack(
                [log_total[:width], log_prefix[: n_rows - 1, :width]]
            )

            pieces = vocabulary.piece_at[nodes[::-1]]
            log_joint = log_prefix[::-1] + vocabulary.log_weights[pieces]
            log_max = log_joint.max(axis=0)
            cumulative = np.exp(log_joint - log_max).cumsum(axis=0)
            log_total = log_max + np.log(cumulative[-1])
            has_edge = (pieces != _NONE).T
            edges.append(
                (
                    has_edge.sum(axis=1),
                    pieces.T[has_edge],
                    (cumulative / cumulative[-1]).T[has_edge],
                )
            )
        edge_counts, self._pieces, self._cumulative = map(np.concatenate, zip(*edges))
        self._first_edge = sizes_to_offsets(edge_counts)

    def sample(
        self, indices: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the backward pass to sample one segmentation per string index, deterministically for each seed.

        Returns the concatenated piece ids and the start offset of each segmentation.
        """
        lengths = self._lengths[indices]
        active, unbatched = np.flatnonzero(lengths), np.flatnonzero(lengths == 0)
        unbatched_ids = [
            sample_long_string(self._vocabulary, self._strings[indices[i]], seeds[i])
            for i in unbatched
        ]
        remaining, column, seeds = (
            lengths[active],
            self._column[indices[active]],
            seeds[active],
        )
        steps = []
        sizes = np.zeros(len(indices), np.int64)
        sizes[unbatched] = list(map(len, unbatched_ids))
        while len(active):
            seeds = mix64(seeds + GOLDEN_GAMMA)
            draws = _hash_to_uniform(seeds)
            edge = self._first_edge[self._first_node[remaining - 1] + column]
            pending = np.flatnonzero(self._cumulative[edge] <= draws)
            while len(pending):
                edge[pending] += 1
                pending = pending[self._cumulative[edge[pending]] <= draws[pending]]
            pieces = self._pieces[edge]
            steps.append((active, pieces))
            sizes[active] = len(steps)
            remaining = remaining - self._vocabulary.lengths[pieces]
            unfinished = np.flatnonzero(remaining)
            active, remaining, column, seeds = (
                array[unfinished] for array in (active, remaining, column, seeds)
            )

        offsets = sizes_to_offsets(sizes)
        ids = np.empty(offsets[-1], np.int32)
        for from_end, (active, pieces) in enumerate(steps, 1):
            ids[offsets[1:][active] - from_end] = pieces
        for start, pieces in zip(offsets[unbatched], unbatched_ids):
            ids[start : start + len(pieces)] = pieces
        return ids, offsets


def sample_long_string(
    vocabulary: PieceVocabulary,
    string: bytes,
    seed: np.uint64,
    stretch_bytes: int = _SEGMENT_BYTES,
) -> np.ndarray:
    """Sample a segmentation of a string with no guaranteed boundary, such as a separator line or repeated letter.

    Edges are materialized for ``stretch_bytes`` bytes at a time. The forward pass samples each node's last piece
    as soon as the node's weight is known, so the backward pass only has to backtrack.
    """
    data = np.frombuffer(string, np.uint8)
    max_piece_bytes = vocabulary.lengths.max()
    log_totals = np.append(0, np.full(len(data), -np.inf))
    last_pieces = np.zeros(len(data) + 1, np.int32)
    log_totals_view = memoryview(log_totals)
    for offset in range(0, len(data), stretch_bytes):
        ends = np.arange(offset, min(offset + stretch_bytes, len(data))) + 1
        pieces = vocabulary.pieces_ending(
            data[max(offset - max_piece_bytes, 0) : ends[-1]]
        )[-len(ends) :]
        starts = np.maximum(ends[:, None] - np.arange(pieces.shape[1]) - 1, 0)
        weights = vocabulary.log_weights[pieces]
        edges = np.nonzero(pieces != _NONE)
        for start, end, weight in zip(
            starts[edges].tolist(), ends[edges[0]].tolist(), weights[edges].tolist()
        ):
            log_joint = log_totals_view[start] + weight
            log_total = log_totals_view[end]
            log_totals_view[end] = max(log_joint, log_total) + log1p(
                exp(-abs(log_joint - log_total))
            )
        cumulative = np.exp(
            log_totals[starts] + weights - log_totals[ends, None]
        ).cumsum(axis=1)
        draws = _hash_to_uniform(mix64(seed + ends.view(np.uint64) * GOLDEN_GAMMA))
        last_pieces[ends] = pieces[
            np.arange(len(ends)),
            (cumulative / cumulative[:, -1:] <= draws[:, None]).sum(axis=1),
        ]

    on_path = np.zeros(len(log_totals), bool)
    lengths = memoryview(vocabulary.lengths[last_pieces])
    end = len(data)
    while end:
        on_path[end] = True
        end -= lengths[end]
    return last_pieces[on_path]


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    ):
        return b""
    return piece.replace(_SPACE_MARK, " ").encode()


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert piece scores to log probabilities, treating all-integer scores as BPE merge ranks in id order."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())

"""Vectorised tokenisation of a block of texts, with word hashes, n-gram hashes and minimisers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from callsieve.llm.blocks import sizes_to_offsets, expand_run_indices

# Byte translation tables that map word delimiters to spaces.
CASE_PRESERVING_TABLE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWER_ALPHANUMERIC_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(_LANE_BYTES + 1)], np.uint64
)
_LOW_32_MASK = _LOW_BYTE_MASKS[4]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


class Minimisers(NamedTuple):
    """Selected n-grams. The windows that selected each one extend ``left`` words before it and ``right`` after it."""

    index: np.ndarray
    hashes: np.ndarray
    left: np.ndarray
    right: np.ndarray


class Words:
    """Tokenised texts stored as flat arrays: text ``t`` spans the words ``offsets[t]:offsets[t + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).translate(
            translation_table
        )
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        self.hashes = self._hash(self._starts, self.lengths)

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` bytes and the hashes of their ``length``-byte prefixes."""
        long_words = np.flatnonzero(self.lengths > length)
        return long_words, self._hash(
            self._starts[long_words], np.full(len(long_words), length)
        )

    def minimisers(self, ngram_size: int, window_size: int) -> Minimisers:
        """Select the leftmost minimum-hash n-gram in each sliding window of ``window_size`` words within a text.

        Selection depends only on the window's words, so identical windows select the same n-gram at any position.
        """
        windows = np.flatnonzero(
            np.arange(len(self.hashes)) + window_size <= self.offsets[1:][self.text_of]
        )
        if not len(windows):
            return Minimisers(windows, self.hashes[:0], windows, windows)
        hashes = self._run_hashes(ngram_size)
        # Pack the position into the low 32 bits so that a window's minimum also encodes its argmin.
        minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        ngrams_per_window = window_size - ngram_size + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        argmins = (minima[windows] & _LOW_32_MASK).view(np.int64)
        run_starts = np.flatnonzero(np.diff(argmins, prepend=-1))
        index = argmins[run_starts]
        last_windows = windows[np.append(run_starts[1:], len(windows)) - 1]
        return Minimisers(
            index,
            hashes[index],
            index - windows[run_starts],
            last_windows + window_size - index - ngram_size,
        )

    def _run_hashes(self, ngram_size: int) -> np.ndarray:
        hashes = np.zeros(len(self.hashes) - ngram_size + 1, np.uint64)
        for offset in range(ngram_size):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + len(hashes)]
        return mix64(hashes)

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash byte ranges in 8-byte lanes. Most words fit in a single lane."""
        lanes = np.ndarray(
            len(self._data) - _LANE_BYTES + 1, "<u8", self._data, strides=(1,)
        )

        def hash_lane(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content_hash = mix64(
                lanes[start] & _LOW_BYTE_MASKS[np.minimum(remaining, _LANE_BYTES)]
            )
            return mix64(content_hash + remaining.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_lane(starts, lengths)
        long_words = np.flatnonzero(lengths > _LANE_BYTES)
        word_index, lane_index = expand_run_indices(
            (lengths[long_words] - 1) // _LANE_BYTES
        )
        word_index = long_words[word_index]
        byte_offset = (lane_index + 1) * _LANE_BYTES
        np.add.at(
            hashes,
            word_index,
            hash_lane(
                starts[word_index] + byte_offset, lengths[word_index] - byte_offset
            ),
        )
        return hashes

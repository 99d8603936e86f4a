"""Bloom filters built with Spark, and filter cascades for exact membership tests (Larisch et al., IEEE S&P 2017)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, arrow_udf, bit_or

from callsieve.llm.blocks import to_list_array, sizes_to_offsets, broadcast_with_code
from callsieve.llm.words import GOLDEN_GAMMA, mix64
from callsieve.sources.scratch import scratch_table

MAX_FILTER_BYTES = 32 * 2**20

_WORD_BITS = np.uint64(64)
_DEEPER_ERROR_RATE = 1 / 32


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes with no false negatives and a low false positive rate."""

    words: np.ndarray
    probes: int

    @classmethod
    def build(cls, hashes: DataFrame, num_keys: int, error_rate: float) -> BloomFilter:
        """Build a filter from the single column of ``hashes``, which has about ``num_keys`` distinct values.

        The size is capped at ``MAX_FILTER_BYTES``, at the cost of a higher false positive rate.
        """
        bits_per_key = -math.log2(error_rate) / math.log(2)
        num_words = min(
            max(math.ceil(num_keys * bits_per_key / 64), 1), MAX_FILTER_BYTES // 8
        )
        num_probes = max(
            round(min(bits_per_key, 64 * num_words / max(num_keys, 1)) * math.log(2)), 1
        )

        def generate_bitmasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                state = batch[0].to_numpy().view(np.uint64)
                for _ in range(num_probes):
                    state, word_index, bitmask = _next_probe(state, num_words)
                    yield pa.record_batch(
                        {"word": word_index, "bits": bitmask.view(np.int64)}
                    )

        bitmasks = hashes.mapInArrow(generate_bitmasks, "word long, bits long")
        nonzero_words = (
            bitmasks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64), num_probes)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be members."""
        candidates, state = np.arange(len(hashes)), hashes
        for _ in range(self.probes):
            state, word_index, bitmask = _next_probe(state, len(self.words))
            is_set = (self.words[word_index] & bitmask) != 0
            candidates = candidates[is_set]
            state = state[is_set]
        return candidates


@dataclass(frozen=True)
class BloomFilterCascade:
    """A cascade of Bloom filters that tests membership exactly for every key in a known universe.

    The first level holds the member keys, the second the first level's false positives, the third
    the members that pass the second, and so on until a level has no false positives.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomFilterCascade:
        """Build a cascade from two DataFrames with a non-null string column ``key``, which may have duplicates.

        The first level is sized to yield about as many false positives as members. Only the keys that pass it
        are kept from the universe scan, and the cascade grows logarithmically with the size of the universe.
        """
        included = scratch_table(members.select("key").distinct())
        universe_size = universe.agg(approx_count_distinct("key")).first()[0]
        excluded, levels = universe.select("key"), []
        while num_keys := included.count():
            depth = len(levels)
            error_rate = (
                _DEEPER_ERROR_RATE
                if depth
                else min(num_keys / (universe_size + 1), _DEEPER_ERROR_RATE)
            )
            levels.append(
                BloomFilter.build(
                    included.select(_key_hash_column(depth)), num_keys, error_rate
                )
            )
            matches = excluded.filter(_might_contain(levels[-1], depth))
            included, excluded = (
                scratch_table(
                    matches if depth else matches.distinct().subtract(included)
                ),
                included,
            )
        return cls(tuple(levels))

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask for ``keys``. A key is a member if it passes an odd number of levels."""
        encoded = keys.dictionary_encode()
        candidates = np.arange(len(encoded.dictionary))
        is_member = np.zeros(len(encoded.dictionary), bool)
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                level.passing(_hash_keys(encoded.dictionary.take(candidates), depth))
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member[encoded.indices.to_numpy()]

    def listed_among(self, spark: SparkSession, keys: Column) -> Column:
        """Filter an array column of keys to those that are members."""
        broadcast_cascade = broadcast_with_code(spark, self)

        @arrow_udf("array<string>")
        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            is_member = broadcast_cascade.value.contains(flat_keys)
            offsets = sizes_to_offsets(arrays.value_lengths().fill_null(0).to_numpy())
            return to_list_array(
                flat_keys.filter(is_member), sizes_to_offsets(is_member)[offsets]
            )

        return filter_members(keys)


def _next_probe(
    state: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Advance each hash's PRNG state and return the new state with the word index and bitmask to probe."""
    state = mix64(state + GOLDEN_GAMMA)
    word_index = (state // _WORD_BITS % np.uint64(num_words)).view(np.int64)
    return state, word_index, np.uint64(1) << (state % _WORD_BITS)


def _hash_keys(keys: pa.Array, depth: int) -> np.ndarray:
    """Hash the keys with ``depth`` as the seed, so that collisions on one level do not carry over to the next."""
    return np.array(
        [
            xxhash.xxh3_64_intdigest(key, depth)
            for key in keys.cast(pa.binary()).to_pylist()
        ],
        np.uint64,
    )


def _key_hash_column(depth: int) -> Column:
    @arrow_udf("long")
    def hash_keys_udf(keys: pa.Array) -> pa.Array:
        return pa.array(_hash_keys(keys, depth).view(np.int64))

    return hash_keys_udf("key")


def _might_contain(level: BloomFilter, depth: int) -> Column:
    @arrow_udf("boolean")
    def might_contain_udf(keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        return pa.array(
            np.isin(
                encoded.indices.to_numpy(),
                level.passing(_hash_keys(encoded.dictionary, depth)),
            )
        )

    return might_contain_udf("key")

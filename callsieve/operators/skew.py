"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from callsieve.session import get_shuffle_partitions

BUSY_KEY_ROWS = 20_000

_SAMPLE_FRACTION = 0.005
_HOT_KEYS_PER_PARTITION = 4

# The row count at which a single key saturates a task, and the maximum number of such keys to track.
_OVERSIZED_KEY_ROWS = 200_000
_MAX_OVERSIZED_KEYS = 2000


@dataclass(frozen=True)
class KeySkewEstimate:
    """An estimate of a table's row count and hot keys.

    It is based on a sample, so it must only affect the execution strategy, never the result.
    """

    rows: int
    busy_keys: int
    is_busy: Column

    @classmethod
    def estimate(cls, df: DataFrame, keys: Sequence[str]) -> KeySkewEstimate:
        """Estimate skew by sampling only the key columns.

        A key is hot if it has at least ``BUSY_KEY_ROWS`` rows and a quarter of an average partition's rows, or if it
        would saturate a task regardless of the partition count. Both criteria require a minimum fraction of all
        rows, so the list of hot keys is bounded without being truncated.
        """
        key_hash_sql = f"xxhash64({', '.join(keys)})"
        max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        sampled_keys = (
            df.select(*keys)
            .sample(_SAMPLE_FRACTION, seed=0)
            .selectExpr(f"{key_hash_sql} AS key")
        )
        # The rollup adds a grand total row with a null key, which gives the sample size.
        key_counts = (
            sampled_keys.rollup("key")
            .count()
            .filter(f"key IS NULL OR count >= {BUSY_KEY_ROWS * _SAMPLE_FRACTION}")
        )
        top_key_counts = dict(
            key_counts.orderBy(desc("count")).head(
                max(max_hot_keys, _MAX_OVERSIZED_KEYS) + 1
            )
        )
        sample_size = top_key_counts.pop(None, 0)
        estimated_rows = round(sample_size / _SAMPLE_FRACTION)
        max_hot_keys = max(
            max_hot_keys, min(estimated_rows / _OVERSIZED_KEY_ROWS, _MAX_OVERSIZED_KEYS)
        )
        hot_keys = [
            str(key_hash)
            for key_hash, count in top_key_counts.items()
            if count * max_hot_keys >= sample_size
        ]
        is_hot_key = expr(
            f"{key_hash_sql} IN ({', '.join(hot_keys)})" if hot_keys else "false"
        )
        return cls(estimated_rows, len(hot_keys), is_hot_key)

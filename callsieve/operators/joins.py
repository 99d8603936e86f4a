"""Join helpers for null and skewed keys in call data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when

from callsieve.operators.skew import KeySkewEstimate
from callsieve.session import get_shuffle_partitions

_SALT = "_salt"
_MAX_SALTS = 2000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left (outer, semi or anti) joins.

    Records with a null MSISDN are treated as one subscriber, which a regular equi-join would drop.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per ``key``, salting hot keys to handle skew in ``df``.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching lookup row is replicated
    for each salt value. All other keys join as usual, and neither side needs to be small.
    """
    is_hot_key = KeySkewEstimate.estimate(df, [key]).is_busy
    num_salts = when(
        is_hot_key, min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    ).otherwise(1)
    salted = df.withColumn(_SALT, pmod(F.hash(spread_by), num_salts))
    replicated = lookup.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def with_membership(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag rows whose key exists in ``members``. Duplicate members are ignored and null keys never match."""
    member_keys = members.select(*keys).distinct().withColumn(flag_col, lit(True))
    return df.join(member_keys, list(keys), "left").fillna({flag_col: False})

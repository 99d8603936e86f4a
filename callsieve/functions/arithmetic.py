"""Exact arithmetic expressions that are safe against division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def rounded_quotient(numerator: str, denominator: str, decimals: int = 2) -> Column:
    """Divide an integer by a count (both SQL expressions), rounding half away from zero; null if the count is 0.

    Rules compare these values with thresholds, so the last digit matters. Integer arithmetic avoids
    floating-point rounding errors (23 / 160 * 100 evaluates to slightly less than 14.375).
    """
    scale = 10**decimals
    dividend = f"abs(bigint({numerator}))"
    divisor = f"bigint({denominator})"
    scaled = f"{dividend} div {divisor} * {scale} + ({dividend} % {divisor} * {2 * scale} + {divisor}) div (2 * {divisor})"
    return expr(
        f"if({divisor} > 0, if({numerator} < 0, -1, 1) * ({scaled}) / {scale}, NULL)"
    )


def rounded_percent(part: str, whole: str, decimals: int = 2) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded like :func:`rounded_quotient`."""
    return rounded_quotient(f"100 * bigint({part})", whole, decimals)


def ceil_div(count_col: str, divisor: int) -> Column:
    """Divide a count column by a positive integer, rounding up."""
    return expr(f"(`{count_col}` + {divisor - 1}) div {divisor}")


def to_hundredths(col_name: str) -> Column:
    """Convert a two-decimal column to integer hundredths for exact sums and comparisons."""
    return expr(f"bigint(round(`{col_name}` * 100))")


def safe_divide(part: Column, whole: Column, if_empty: float = 0.0) -> Column:
    """Return ``part / whole``, or ``if_empty`` if ``whole`` is 0 or either operand is null."""
    return coalesce(try_divide(part, whole), lit(if_empty))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def number_or_zero(col_name: str) -> Column:
    """Cast a column to double, replacing null, NaN and unparseable values with 0."""
    return expr(f"coalesce(nanvl(try_cast(`{col_name}` AS DOUBLE), 0D), 0D)")


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add,
        (when(condition, 1).otherwise(0) for condition in conditions),
        lit(0),
    )


def fingerprint(value: Column) -> Column:
    """Hash a value to 64 bits for equality comparisons, preserving nulls."""
    return when(value.isNotNull(), xxhash64(value))


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random 64-bit integer that depends only on the seed and the key columns.

    Unlike ``rand()``, it is deterministic across repartitioning and task retries.
    """
    return xxhash64(lit(seed), *key_cols)


def seeded_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Map :func:`seeded_hash` to a uniform value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *key_cols), 11) / float(2**53)

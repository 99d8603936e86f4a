"""Train/test splits, cross-validation folds and samples of exact size.

Rows are ordered by a seeded hash of their key, which must be unique. Results are therefore
deterministic regardless of input order, partitioning or retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from callsieve.functions.arithmetic import seeded_hash
from callsieve.operators.ordering import SortedRows, with_rank

TRAIN, TEST = "train", "test"
SEED = 42


@dataclass(frozen=True)
class HoldoutConfig:
    """The fraction of rows held out for testing, and the seed used to select them."""

    test_share: float = 0.3
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 <= self.test_share <= 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, not {self.test_share}"
            )

    def training_size(self, rows: int) -> int:
        """Return the number of training rows. The test set size is rounded up."""
        return rows - math.ceil(rows * Fraction(str(self.test_share)))

    def training_quotas(self, normal_count: int, fraud_count: int) -> tuple[int, int]:
        """Return proportional (normal, fraud) training row counts, rounded so that they sum to the training size."""
        train_size = self.training_size(normal_count + fraud_count)
        fraud_quota = round(
            Fraction(fraud_count * train_size, max(normal_count + fraud_count, 1))
        )
        return train_size - fraud_quota, fraud_quota


def is_train() -> Column:
    return col("split") == TRAIN


def is_test() -> Column:
    return col("split") == TEST


def random_split(
    rows: DataFrame, holdout: HoldoutConfig = HoldoutConfig(), key: str = "msisdn"
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly the holdout fraction of the rows, ``train`` for the rest."""
    permuted = SortedRows.of(rows, _random_sort_keys(holdout.seed, key))
    return _split_by_rank(permuted, lit(holdout.training_size(permuted.rows().count())))


def stratified_split(
    labelled: DataFrame, holdout: HoldoutConfig = HoldoutConfig(), key: str = "msisdn"
) -> DataFrame:
    """Split like :func:`random_split`, preserving each ``label``'s proportion in both sets to within one row."""
    is_fraud = col("label") == 1
    permuted = SortedRows.of(
        labelled, _random_sort_keys(holdout.seed, key), by=["label"]
    )
    class_counts = permuted.rows().agg(count_if(~is_fraud), count_if(is_fraud)).first()
    normal_quota, fraud_quota = holdout.training_quotas(*class_counts)
    return _split_by_rank(permuted, when(is_fraud, fraud_quota).otherwise(normal_quota))


def assign_stratified_folds(
    labelled: DataFrame, n_folds: int = 5, seed: int = SEED, key: str = "msisdn"
) -> DataFrame:
    """Add a 1-based ``fold`` column. Rows are assigned round-robin, class by class, to keep the folds balanced."""
    ranked = with_rank(labelled, ["label", *_random_sort_keys(seed, key)], name="place")
    return ranked.select(
        *labelled.columns, ((col("place") - 1) % n_folds + 1).cast("int").alias("fold")
    )


def sample_by_class(
    rows: DataFrame,
    class_col: str,
    sizes: Mapping[int, int],
    seed: int = SEED,
    key: str = "msisdn",
) -> DataFrame:
    """Sample the number of rows given in ``sizes`` for each ``class_col`` value, or all of them if there are fewer."""
    sort_keys = _random_sort_keys(seed, key)
    samples = [
        rows.filter(col(class_col) == value).orderBy(sort_keys).limit(size)
        for value, size in sizes.items()
    ]
    return reduce(DataFrame.unionByName, samples)


def _random_sort_keys(seed: int, key: str) -> list[Column | str]:
    return [seeded_hash(seed, key), key]


def _split_by_rank(permuted: SortedRows, train_size: Column) -> DataFrame:
    split = when(col("place") <= train_size, TRAIN).otherwise(TEST)
    return (
        permuted.with_rank("place")
        .rows()
        .select(*permuted.rows().columns, split.alias("split"))
    )

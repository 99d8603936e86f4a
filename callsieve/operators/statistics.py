"""Exact statistics for feature columns. Missing values are treated as 0 throughout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from callsieve.models.scaler import Scaler
from callsieve.operators.aggregation import aggregate_to_rows
from callsieve.operators.ordering import SortedRows
from callsieve.operators.profiles import clean_features

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_features(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one ``(feature, value)`` row per profile and feature."""
    return clean_features(profiles, features).unpivot(
        [], list(features), "feature", "value"
    )


def exact_quantiles(
    profiles: DataFrame,
    features: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per feature with the named quantiles, using linear interpolation.

    Spark's ``percentile`` holds all of a column's values in one task. To avoid that, this counts each
    distinct value and uses the cumulative counts to find the value at a given rank.
    """
    value_counts = (
        unpivot_features(profiles, features)
        .groupBy("feature", "value")
        .agg(count("*").alias("copies"))
    )
    cumulative_counts = (
        SortedRows.of(value_counts, ["value"], by=["feature"])
        .with_running_sums(passed=col("copies"))
        .rows()
    )

    def get_value_at_rank(rank: Column) -> Column:
        contains_rank = (col("passed") - col("copies") <= rank) & (rank < col("passed"))
        return F.max(when(contains_rank, col("value")))

    def interpolate_quantile(probability: float) -> Column:
        rank = (col("passed_total") - 1) * probability
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return cumulative_counts.groupBy("feature").agg(
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ]
    )


def describe_features(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    stat_exprs = [
        f"('{name}' AS feature, count(*) AS subscribers, avg({name}) AS mean, stddev_samp({name}) AS std,"
        f" min({name}) AS minimum, max({name}) AS maximum)"
        for name in features
    ]
    basic_stats = aggregate_to_rows(
        clean_features(profiles, features), map(expr, stat_exprs)
    )
    summary = basic_stats.join(exact_quantiles(profiles, features), "feature", "left")
    return summary.select(
        "feature", "subscribers", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def feature_correlation(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of features, or null if either is constant.

    For standardized features, ``r`` is the mean of their product, so all pairs are computed in one scan.
    """
    scaler = Scaler.fit(profiles, features)
    corr_exprs = {}
    for a, b in combinations_with_replacement(features, 2):
        if not (scaler.deviations[a] and scaler.deviations[b]):
            corr_exprs[a, b] = corr_exprs[b, a] = "CAST(NULL AS DOUBLE)"
        else:
            corr_exprs[a, b] = corr_exprs[b, a] = (
                "1D"
                if a == b
                else f"greatest(-1D, least(1D, sum(`{a}` * `{b}`) / count(*)))"
            )
    row_exprs = [
        f"('{a}' AS feature_a, '{b}' AS feature_b, {corr_exprs[a, b]} AS r)"
        for a, b in product(features, repeat=2)
    ]
    return aggregate_to_rows(scaler.transform(profiles), map(expr, row_exprs))

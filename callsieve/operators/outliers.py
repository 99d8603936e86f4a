"""Unsupervised outlier detection on subscriber profiles. Missing feature values are treated as 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from callsieve.functions.arithmetic import count_true, number_or_zero, safe_divide
from callsieve.models.scaler import Scaler
from callsieve.operators.aggregation import aggregate_to_rows
from callsieve.operators.ordering import top_ranked
from callsieve.operators.sampling import TEST, TRAIN
from callsieve.operators.statistics import exact_quantiles

IQR_MULTIPLIER = 1.5

# Floating-point tolerance: a value this close to an IQR fence is treated as equal to it.
_FENCE_TOLERANCE = 1e-9


def with_fences(quartiles: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``low_fence`` and ``high_fence``, ``multiplier`` interquartile ranges beyond ``q1`` and ``q3``."""
    margin = (col("q3") - col("q1")) * multiplier
    return quartiles.withColumns(
        {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    )


def is_outside_fences(feature: str, low_fence: float, high_fence: float) -> Column:
    return ~number_or_zero(feature).between(
        low_fence - _FENCE_TOLERANCE, high_fence + _FENCE_TOLERANCE
    )


def zscore_outliers(
    profiles: DataFrame, scaler: Scaler, z_threshold: float = 3, min_features: int = 3
) -> DataFrame:
    """Add ``z_count``, the number of absolute z-scores above ``z_threshold``, and the ``z_outlier`` flag."""
    z_count = count_true(
        F.abs(scaler.z(feature)) > z_threshold for feature in scaler.features
    )
    return profiles.withColumn("z_count", z_count).withColumn(
        "z_outlier", _threshold_flag("z_count", min_features)
    )


def iqr_outliers(
    profiles: DataFrame,
    features: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
    min_features: int = 3,
) -> DataFrame:
    """Add ``iqr_count``, the number of features outside their IQR fences, and the ``iqr_outlier`` flag."""
    fences = with_fences(exact_quantiles(profiles, features), multiplier).collect()
    iqr_count = count_true(
        is_outside_fences(row.feature, row.low_fence, row.high_fence) for row in fences
    )
    return profiles.withColumn("iqr_count", iqr_count).withColumn(
        "iqr_outlier", _threshold_flag("iqr_count", min_features)
    )


def with_consensus(flagged: DataFrame, min_votes: int = 2) -> DataFrame:
    """Add the ``votes`` of the three detection methods, and flag rows with at least ``min_votes`` as ``suspect``."""
    votes = col("z_outlier") + col("iqr_outlier") + col("is_anomaly")
    return flagged.withColumn("votes", votes).withColumn(
        "suspect", _threshold_flag("votes", min_votes)
    )


def abnormal_features(
    profiles: DataFrame, scaler: Scaler, z_threshold: float = 2
) -> DataFrame:
    """Return one row per subscriber and feature whose absolute z-score exceeds ``z_threshold``."""
    feature_structs = [
        struct(
            lit(name).alias("feature"),
            number_or_zero(name).alias("feature_value"),
            scaler.z(name).alias("z"),
        )
        for name in scaler.features
    ]
    return profiles.select("msisdn", inline(array(*feature_structs))).filter(
        F.abs("z") > z_threshold
    )


def method_summary(consensus: DataFrame) -> DataFrame:
    """Count the subscribers flagged by each method, and the subscribers with each number of votes."""
    flag_cols = {
        "zscore": "z_outlier",
        "iqr": "iqr_outlier",
        "forest": "is_anomaly",
        "consensus": "suspect",
    }
    measures = {name: col(flag_col) == 1 for name, flag_col in flag_cols.items()}
    measures.update({f"votes_{votes}": col("votes") == votes for votes in range(4)})
    counts = consensus.agg(
        count("*").alias("population"),
        *[count_if(condition).alias(name) for name, condition in measures.items()],
    )
    return counts.unpivot(
        "population", list(measures), "measure", "subscribers"
    ).select(
        "measure",
        "subscribers",
        "population",
        safe_divide(col("subscribers") * 100, col("population")).alias("pct"),
    )


def label_overlap(scored: DataFrame) -> DataFrame:
    """Count the rows in each split that are labelled as fraud, flagged as anomalous, and both."""
    is_fraud = col("label") == 1
    is_anomaly = col("is_anomaly") == 1

    def build_split_counts(split: str) -> Column:
        in_split = col("split") == split
        return struct(
            lit(split).alias("split"),
            count_if(in_split).alias("subscribers"),
            count_if(in_split & is_fraud).alias("labelled"),
            count_if(in_split & is_anomaly).alias("anomalous"),
            count_if(in_split & is_fraud & is_anomaly).alias("overlap"),
        )

    split_counts = aggregate_to_rows(
        scored, [build_split_counts(TRAIN), build_split_counts(TEST)]
    )
    return split_counts.withColumn(
        "anomaly_pct", safe_divide(col("anomalous") * 100, col("subscribers"))
    )


def top_anomalies(scored: DataFrame, n: int, extra_cols: Sequence[str]) -> DataFrame:
    """Return the ``n`` subscribers with the lowest ``anomaly_score``, with their rank and ``extra_cols``."""
    selected = scored.select("msisdn", *extra_cols, "anomaly_score")
    return top_ranked(selected, ["anomaly_score", asc_nulls_last("msisdn")], n)


def _threshold_flag(count_col: str, min_count: int) -> Column:
    return (col(count_col) >= min_count).cast("int")

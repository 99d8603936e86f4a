"""Monitoring for the detection pipeline: data quality, feature drift and revenue at risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    when,
)

from callsieve.functions import calls as call
from callsieve.functions.arithmetic import total
from callsieve.operators.aggregation import repartition_by_key
from callsieve.operators.review import PENDING
from callsieve.operators.skew import KeySkewEstimate
from callsieve.operators.statistics import exact_quantiles, unpivot_features

KNOWN_CALL_TYPES = (call.OUTGOING, call.INCOMING, "sms", "callForwarding")

# Conventional thresholds for the population stability index (PSI).
MODERATE_DRIFT, MAJOR_DRIFT = 0.1, 0.25

_BINS = 10
# Added to each bin's count to keep the PSI finite when a bin is empty.
_SMOOTHING = 0.5


def call_defects(calls: DataFrame) -> DataFrame:
    """Count records, duplicates and failures of each data quality check that affects profiles, per date."""
    checks = {
        "missing_subscriber": col("msisdn") != "",
        "unknown_call_type": col("call_type").isin(*KNOWN_CALL_TYPES),
        "missing_device": call.has_valid_imei(),
        "missing_location": (col("lac") != "") & (col("cell_id") != ""),
        "missing_peer": (call.direction() == "other") | (call.peer() != ""),
        "bad_duration": (call.direction() == "other") | (col("duration_seconds") >= 0),
    }
    copies = col("copies")
    return (
        _deduplicate_with_counts(calls)
        .groupBy(call.call_date().alias("call_date"))
        .agg(
            total(copies).alias("records"),
            total(copies - 1).alias("repeats"),
            *[
                total(when(is_valid, 0).otherwise(copies)).alias(defect)
                for defect, is_valid in checks.items()
            ],
        )
    )


def _deduplicate_with_counts(calls: DataFrame) -> DataFrame:
    """Deduplicate records and add each one's occurrence count as ``copies``.

    Nearly all records are unique, so map-side aggregation would only hold each input split in memory.
    It is used just for hot (``msisdn``, ``call_time``) keys, such as when a feed keeps resending a record.
    """
    skew = KeySkewEstimate.estimate(calls, ["msisdn", "call_time"])
    copies = count("*").alias("copies")
    deduped = (
        repartition_by_key(calls.filter(~skew.is_busy), calls.columns, skew.rows)
        .groupBy(calls.columns)
        .agg(copies)
    )
    if skew.busy_keys:
        deduped = deduped.unionByName(
            calls.filter(skew.is_busy).groupBy(calls.columns).agg(copies)
        )
    return deduped


def median_hour(calls: DataFrame) -> int:
    """Return the median calendar hour of the records, which is robust to a few very old timestamps."""
    # The unpartitioned window is safe because there is only one row per calendar hour.
    hours = calls.groupBy(call.calendar_hour().alias("hour")).count()
    is_past_half = 2 * F.sum("count").over(Window.orderBy("hour")) >= F.sum(
        "count"
    ).over(Window.partitionBy())
    return (
        hours.withColumn("is_past_half", is_past_half)
        .filter("is_past_half")
        .agg(F.min("hour"))
        .first()[0]
        or 0
    )


def feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index for ``current``, binned by the deciles of ``baseline``.

    Values below the baseline minimum get their own bin, as does any value that spans a whole decile.
    """
    deciles = {f"decile_{i}": i / _BINS for i in range(_BINS)}
    bin_edges = exact_quantiles(baseline, features, deciles).select(
        "feature", array(*deciles).alias("cuts")
    )
    values = unpivot_features(baseline, features).withColumn("is_current", lit(False))
    values = values.unionByName(
        unpivot_features(current, features).withColumn("is_current", lit(True))
    )
    passed = "size(filter(cuts, cut -> value > cut + 1e-9))"
    reached = "size(filter(cuts, cut -> value > cut - 1e-9))"
    bin_id = f"CASE WHEN {reached} - {passed} > 1 THEN {passed} + 0.5 WHEN {reached} > 0 THEN greatest({passed}, 1) END"
    # Safe to broadcast and window: each feature has one row of bin edges and about ten bins.
    bins = (
        values.join(broadcast(bin_edges), "feature")
        .groupBy("feature", expr(bin_id))
        .agg(
            count_if(~col("is_current")).alias("before"),
            count_if("is_current").alias("now"),
        )
    )
    baseline_share, current_share = (
        (col(count_col) + _SMOOTHING)
        / F.sum(col(count_col) + _SMOOTHING).over(Window.partitionBy("feature"))
        for count_col in ("before", "now")
    )
    psi = col("psi")
    return (
        bins.withColumn(
            "psi",
            (current_share - baseline_share) * log(current_share / baseline_share),
        )
        .groupBy("feature")
        .agg(
            F.sum("before").alias("baseline_size"),
            F.sum("now").alias("current_size"),
            F.sum(psi).alias("psi"),
        )
        .withColumn(
            "drift",
            when(psi >= MAJOR_DRIFT, "major").when(psi >= MODERATE_DRIFT, "moderate"),
        )
        .fillna({"drift": "none"})
    )


def revenue_at_risk(
    suspects: DataFrame, verdicts: DataFrame, loss_per_minute: float
) -> DataFrame:
    """Aggregate suspects' outgoing traffic by review status and estimate the loss if it is bypass traffic.

    ``loss_per_day`` projects the daily loss from each suspect's average talk time per active day.
    """
    minutes = F.sum("out_talk_time") / 60
    minutes_per_day = F.sum(col("out_talk_time") / col("active_days")) / 60
    return (
        suspects.join(verdicts.select("msisdn", "status"), "msisdn", "left")
        .fillna({"status": PENDING})
        .groupBy("status")
        .agg(
            count("*").alias("suspects"),
            F.sum("out_calls").alias("out_calls"),
            minutes.alias("out_minutes"),
            (minutes * loss_per_minute).alias("estimated_loss"),
            (minutes_per_day * loss_per_minute).alias("loss_per_day"),
        )
    )

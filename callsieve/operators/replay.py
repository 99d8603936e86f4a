"""Backtest of an hourly blacklist refresh that avoids recomputing the blacklist for each hour.

A cumulative distinct count is the number of values first seen by a given hour. Each value's first hour
is therefore computed once, and running sums give every subscriber's profile as of each active hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    when,
)

from callsieve.functions import calls as call
from callsieve.functions.arithmetic import rounded_percent
from callsieve.operators.aggregation import repartition_by_key
from callsieve.operators.rules import BroadRule
from callsieve.operators.skew import KeySkewEstimate


def detection_delays(calls: DataFrame, rule: BroadRule = BroadRule()) -> DataFrame:
    """Return subscribers an hourly run would have blacklisted, with outgoing traffic before and after first listing.

    Non-skewed keys are shuffled once by ``msisdn``, and all later steps reuse that partitioning. Hot keys are
    first shuffled by value, until aggregation reduces them to one row per hour.
    """
    skew = KeySkewEstimate.estimate(calls, ["msisdn"])
    records = calls.select(
        "msisdn",
        call.calendar_hour().alias("hour"),
        when(call.is_outgoing(), col("call_time")).alias("called_at"),
        when(call.is_outgoing(), greatest("duration_seconds", lit(0)))
        .otherwise(0)
        .alias("seconds"),
        when(call.is_outgoing(), col("called_number")).alias("out_peers"),
        col("imei").alias("devices"),
        call.location().alias("locations"),
    )
    delays = _first_listings(
        _hourly_profiles(
            repartition_by_key(records.filter(~skew.is_busy), ["msisdn"], skew.rows)
        ),
        rule,
    )
    if skew.busy_keys:
        delays = delays.unionByName(
            _first_listings(_hourly_profiles(records.filter(skew.is_busy)), rule)
        )
    return delays


def _hourly_profiles(records: DataFrame) -> DataFrame:
    """Compute each subscriber's cumulative rule features and talk time as of the end of each active hour."""
    distinct_cols = ("out_peers", "devices", "locations")
    stack_args = ", ".join(
        f"{kind}, string({name})" for kind, name in enumerate(["hour", *distinct_cols])
    )
    deltas = (
        records.selectExpr(
            "*", f"stack({len(distinct_cols) + 1}, {stack_args}) AS (kind, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("msisdn", "kind", "value")
        .agg(
            F.min("hour").alias("hour"),
            F.min("called_at").alias("called_at"),
            count("called_at").alias("out_calls"),
            F.sum("seconds").alias("seconds"),
        )
        .groupBy("msisdn", "hour")
        .agg(
            F.min("called_at").alias("called_at"),
            *[
                expr(f"sum({name}) FILTER (WHERE kind = 0) AS {name}")
                for name in ("out_calls", "seconds")
            ],
            *[
                count_if(col("kind") == kind).alias(name)
                for kind, name in enumerate(distinct_cols, start=1)
            ],
        )
    )
    window = (
        Window.partitionBy("msisdn")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = deltas.withColumns(
        {
            name: F.sum(name).over(window)
            for name in ("out_calls", "seconds", *distinct_cols)
        }
    )
    return totals.withColumn("out_diversity", rounded_percent("out_peers", "out_calls"))


def _first_listings(hourly_profiles: DataFrame, rule: BroadRule) -> DataFrame:
    """Find each subscriber's first listing. Hour, calls and talk time never decrease, so min() while listed works."""
    monotonic_cols = ("hour", "out_calls", "seconds")
    is_listed = rule.matches()
    subscribers = hourly_profiles.groupBy("msisdn").agg(
        F.min("called_at").alias("first_call"),
        *[
            F.min(when(is_listed, col(name))).alias(f"{name}_then")
            for name in monotonic_cols
        ],
        *[F.max(name).alias(name) for name in monotonic_cols],
        max_by(is_listed, "hour").alias("still_listed"),
    )
    listed_at = "TIMESTAMP_NTZ '1970-01-01' + (hour_then + 1) * INTERVAL 1 HOUR"
    return subscribers.filter("hour_then IS NOT NULL").selectExpr(
        "msisdn",
        "first_call",
        f"{listed_at} AS first_listed_at",
        f"double(CAST({listed_at} - first_call AS DECIMAL(20, 6))) / 3600 AS delay_hours",
        "out_calls_then AS calls_before",
        "out_calls - out_calls_then AS calls_after",
        "seconds - seconds_then AS duration_after",
        "still_listed",
    )

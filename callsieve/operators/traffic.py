"""Traffic and subscriber aggregates for data quality checks and dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, hour, lit, when

from callsieve.functions import calls as call
from callsieve.functions.arithmetic import (
    count_true,
    to_hundredths,
    rounded_percent,
    rounded_quotient,
    total,
)
from callsieve.operators.cohort import Cohort

# The profile features required by each summary.
SUMMARY_FEATURES = ("calls", "total_duration", "timed_calls", "first_call", "last_call")
KPI_FEATURES = ("out_calls", "in_calls", "out_avg_duration", "locations")

# Inclusive upper bounds of the outgoing-call buckets; larger values go in a final overflow bucket.
VOLUME_BUCKETS = (10, 50, 100, 500, 1000)


def summarize_traffic(profiles: DataFrame) -> DataFrame:
    """Return one row with the non-null subscriber count, record count, mean duration and time range."""
    return profiles.agg(
        count("msisdn").alias("subscribers"),
        total("calls").alias("calls"),
        rounded_quotient("sum(total_duration)", "sum(timed_calls)").alias(
            "avg_duration"
        ),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    )


def count_daily_rows(calls: DataFrame) -> DataFrame:
    """Count records per date and append a grand total row."""
    daily_counts = calls.groupBy(call.call_date().alias("call_date")).agg(
        count("*").alias("row_count")
    )
    return with_total_row(daily_counts, total("row_count").alias("row_count"))


def with_total_row(daily_stats: DataFrame, *total_exprs: Column) -> DataFrame:
    """Append a grand total row aggregated with ``total_exprs``, with ``is_total`` set and a null date."""
    total_row = daily_stats.agg(*total_exprs).withColumn("is_total", lit(True))
    measures = [name for name in daily_stats.columns if name != "call_date"]
    daily_rows = daily_stats.select(
        "call_date", lit(False).alias("is_total"), *measures
    )
    return daily_rows.unionByName(total_row, allowMissingColumns=True)


def aggregate_hourly_traffic(calls: DataFrame, suspects: Cohort) -> DataFrame:
    """Aggregate call count and duration by date, hour and direction, both overall and for ``suspects``."""
    group_cols = {
        "call_date": call.call_date(),
        "hour_of_day": hour("call_time"),
        "direction": call.direction(),
    }
    return (
        suspects.mark(calls, "suspect", spread_by="call_time")
        .withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("calls"),
            total("duration_seconds").alias("total_duration"),
            count_if("suspect").alias("suspect_calls"),
            total(when(col("suspect"), col("duration_seconds"))).alias(
                "suspect_duration"
            ),
        )
    )


def aggregate_volume_buckets(
    profiles: DataFrame, *agg_exprs: Column, bounds: Sequence[int] = VOLUME_BUCKETS
) -> DataFrame:
    """Count subscribers and compute any ``agg_exprs`` per ``out_calls`` bucket. Bucket 0 means no outgoing calls."""
    bucket_no = count_true(col("out_calls") > bound for bound in (0, *bounds))
    bucket_labels = [f"{low + 1}-{high}" for low, high in zip([0, *bounds], bounds)] + [
        f"{bounds[-1]}+"
    ]
    buckets = profiles.groupBy(bucket_no.alias("bucket_no")).agg(
        count("*").alias("subscribers"), *agg_exprs
    )
    return buckets.withColumn("bucket", get(lit(bucket_labels), col("bucket_no") - 1))


def aggregate_usage_by_volume(profiles: DataFrame) -> DataFrame:
    """Compute usage totals per volume bucket, from which all dashboard metrics are derived."""
    return aggregate_volume_buckets(
        profiles,
        *[F.sum(name).alias(name) for name in ("out_calls", "in_calls", "locations")],
        F.sum(to_hundredths("out_avg_duration")).alias("centiseconds"),
        count("out_avg_duration").alias("timed_subscribers"),
    )


def compute_fraud_kpis(usage: DataFrame, suspect_count: int) -> DataFrame:
    """Return one row with the subscriber count, suspect count, fraud rate and average usage per subscriber."""

    def compute_rounded_mean(expr: str) -> Column:
        return rounded_quotient(f"sum({expr})", "sum(subscribers)", decimals=0)

    return usage.agg(
        total("subscribers").alias("subscribers"),
        lit(suspect_count).cast("long").alias("suspects"),
        rounded_percent(str(suspect_count), "sum(subscribers)", decimals=4).alias(
            "fraud_rate_pct"
        ),
        compute_rounded_mean("out_calls + in_calls").alias("avg_calls"),
        compute_rounded_mean("out_calls").alias("avg_out_calls"),
        compute_rounded_mean("in_calls").alias("avg_in_calls"),
        rounded_quotient(
            "sum(centiseconds)", "100 * sum(timed_subscribers)", decimals=1
        ).alias("avg_out_duration"),
        compute_rounded_mean("locations").alias("avg_locations"),
    ).fillna(0)


def call_volume_distribution(buckets: DataFrame) -> DataFrame:
    """Return the subscriber count per ``out_calls`` bucket, excluding subscribers with no outgoing calls."""
    return buckets.filter(col("bucket_no") > 0).select(
        "bucket", "bucket_no", "subscribers"
    )

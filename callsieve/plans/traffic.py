"""Jobs that summarize the call table and compute dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import listings, sketches, traffic
from callsieve.operators.cohort import Cohort
from callsieve.operators.profiles import build_profiles
from callsieve.operators.rules import BroadRule, get_required_features
from callsieve.plans.blacklists import BROAD, get_blacklisted_profiles
from callsieve.plans.run import Run, Workspace
from callsieve.session import run_concurrently, materialize


def preview_calls(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rows: int = 100,
) -> DataFrame:
    """Return up to ``rows`` raw call records without a full table scan."""
    return Run(spark, data_dir, workspace).calls().limit(rows)


def daily_row_counts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count records per day and in total, to detect missing data before a long run."""
    return traffic.count_daily_rows(Run(spark, data_dir, workspace).calls())


def traffic_summary(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Summarize the call table in one row: subscriber count, record count, mean duration and time range."""
    calls = Run(spark, data_dir, workspace).calls()
    return traffic.summarize_traffic(build_profiles(calls, traffic.SUMMARY_FEATURES))


def hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
) -> DataFrame:
    """Aggregate traffic by date, hour and direction, with subtotals for blacklisted subscribers."""
    run = Run(spark, data_dir, workspace)
    return traffic.aggregate_hourly_traffic(
        run.calls(), Cohort(get_blacklisted_profiles(run, blacklist))
    )


def call_volume_distribution(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count subscribers in each outgoing call volume bucket."""
    profiles = Run(spark, data_dir, workspace).profiles(["out_calls"])
    return traffic.call_volume_distribution(traffic.aggregate_volume_buckets(profiles))


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
) -> DataFrame:
    """Return the dashboard's KPIs and write the data for its two charts as reports."""
    run = Run(spark, data_dir, workspace)
    profiles = run.settled_profiles(
        get_required_features([BroadRule()], *traffic.KPI_FEATURES)
    )
    from_profiles = blacklist == BROAD and not run.workspace.reuse
    suspects = (
        profiles.filter(BroadRule().matches())
        if from_profiles
        else get_blacklisted_profiles(run, blacklist)
    )
    usage, suspect_count = run_concurrently(
        spark,
        lambda: materialize(traffic.aggregate_usage_by_volume(profiles)),
        suspects.count,
    )
    run.report(
        "dashboard",
        call_volumes=traffic.call_volume_distribution(usage),
        top_suspects=listings.top_suspects(suspects, 10).drop("msisdn"),
    )
    return traffic.compute_fraud_kpis(usage, suspect_count)


def approx_daily_reach(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate distinct subscribers, devices and callees per day and overall.

    One small sketch is stored per day. The sketches can be merged to estimate any date range.
    """
    run = Run(spark, data_dir, workspace)
    return sketches.reach(
        run.table("daily_sketches").replace(sketches.daily_sketches(run.calls()))
    )

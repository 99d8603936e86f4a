"""Jobs that monitor input data quality, feature drift and revenue at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callsieve.functions.calls import calendar_hour
from callsieve.operators import monitoring
from callsieve.operators.cohort import Cohort
from callsieve.operators.profiles import PROFILE_FEATURES, build_profiles
from callsieve.plans.blacklists import BROAD, get_blacklisted_profiles
from callsieve.plans.run import Run, Workspace
from callsieve.session import materialize


def call_data_quality(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count duplicate and invalid records per day, so that feed errors are not mistaken for fraud."""
    return monitoring.call_defects(Run(spark, data_dir, workspace).calls())


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    since: str | None = None,
) -> DataFrame:
    """Measure drift in each profile feature between the earlier and later halves of the call records.

    Pass a timestamp as ``since`` to split there instead of at the median hour. Significant drift means
    the rule thresholds should be reviewed and the model retrained.
    """
    calls_df = Run(spark, data_dir, workspace).calls()
    if since:
        is_later = col("call_time") >= lit(since).cast("timestamp_ntz")
    else:
        is_later = calendar_hour() > monitoring.median_hour(calls_df)
    period_profiles_df = materialize(
        build_profiles(calls_df, per={"is_later": is_later})
    )
    return monitoring.feature_drift(
        period_profiles_df.filter("NOT is_later"),
        period_profiles_df.filter("is_later"),
        PROFILE_FEATURES,
    )


def revenue_at_risk(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
    loss_per_minute: float = 0.15,
) -> DataFrame:
    """Estimate the revenue lost to blacklisted subscribers' traffic, by review status.

    ``loss_per_minute`` is the international termination rate minus the local rate, in any currency.
    Negative durations are feed errors and count as 0.
    """
    run = Run(spark, data_dir, workspace)
    usage_df = Cohort(get_blacklisted_profiles(run, blacklist)).profiles(
        run.calls(), ["out_calls", "out_talk_time", "active_days"]
    )
    return monitoring.revenue_at_risk(usage_df, run.verdicts(), loss_per_minute)

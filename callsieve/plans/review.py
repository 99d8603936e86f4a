"""Jobs that record fraud review decisions and use them to evaluate the rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import review
from callsieve.operators.rules import (
    SCREENING_RULES,
    BroadRule,
    Rule,
    get_required_features,
)
from callsieve.plans.blacklists import BROAD, get_blacklisted_profiles
from callsieve.plans.run import Run, Workspace


def upsert_verdicts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert verdict requests into the verdict table and report those with an invalid status."""
    run = Run(spark, data_dir, workspace)
    requests = run.input("verdict_requests")
    run.report("verdicts", rejected=review.rejected_requests(requests))
    return run.table("verdicts").replace(
        review.upsert_verdicts(run.verdicts(), requests)
    )


def apply_case_changes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply manual entries and deletions to the case table, and report entries without an MSISDN."""
    run = Run(spark, data_dir, workspace)
    entries = run.input("case_entries")
    run.report("cases", rejected=review.rejected_entries(entries))
    updated_cases = review.delete_cases(
        review.append_cases(run.cases(), entries), run.input("case_deletions")
    )
    return run.table("review_cases").replace(updated_cases)


def list_cases(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    kind: str | None = None,
) -> DataFrame:
    """List review cases for display, newest first."""
    return review.list_cases(Run(spark, data_dir, workspace).cases(), kind)


def review_counts(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Count the verdicts by status and the cases by kind."""
    run = Run(spark, data_dir, workspace)
    return review.review_counts(run.verdicts(), run.cases())


def review_queue(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    blacklist: str = BROAD,
) -> DataFrame:
    """Return each blacklisted subscriber's review status, with a queue rank for those still pending."""
    run = Run(spark, data_dir, workspace)
    return review.review_queue(
        get_blacklisted_profiles(run, blacklist), run.verdicts(), run.cases()
    )


def rule_precision_from_verdicts(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rules: Sequence[Rule] = SCREENING_RULES,
) -> DataFrame:
    """Evaluate each fraud rule against the verdicts and count the subscribers flagged by that rule alone."""
    run = Run(spark, data_dir, workspace)
    return review.rule_precision(
        run.profiles(get_required_features(rules)), run.verdicts(), rules
    )


def rule_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    min_calls: Sequence[int] = (3, 7, 15, 30),
    min_diversity: Sequence[int] = (85, 90, 95, 100),
    min_devices: Sequence[int] = (2, 3),
) -> DataFrame:
    """Compute the blacklist size and verdict counts for each combination of broad rule thresholds."""
    run = Run(spark, data_dir, workspace)
    rule = BroadRule()
    param_grid = {
        "min_calls": min_calls,
        "min_diversity": min_diversity,
        "min_devices": min_devices,
    }
    return review.threshold_sweep(
        run.profiles(rule.features), run.verdicts(), rule, **param_grid
    )

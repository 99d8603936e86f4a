"""Fraud review tables: one verdict per subscriber, and manually entered cases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
)

from callsieve.functions.text import null_to_empty, strip_whitespace
from callsieve.operators.aggregation import aggregate_to_rows, latest_per_key
from callsieve.operators.listings import order_by_activity
from callsieve.operators.ordering import with_rank
from callsieve.operators.rules import SCREENING_RULES, BroadRule, Rule, match_rules

# A verdict's status is CONFIRMED or FALSE_POSITIVE; a case's kind is FRAUD or FALSE_POSITIVE.
CONFIRMED = "confirmed"
FALSE_POSITIVE = "false_positive"
FRAUD = "fraud"
PENDING = "pending"


def case_kind() -> Column:
    """Return a stored case's kind, defaulting to fraud when it is null."""
    return coalesce("kind", lit(FRAUD))


def has_valid_status() -> Column:
    return coalesce(col("status").isin(CONFIRMED, FALSE_POSITIVE), lit(False))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return verdict requests with a missing or unknown status, with the rejection ``reason``."""
    reason = when(col("status").isNull(), "missing_status").otherwise("unknown_status")
    return requests.filter(~has_valid_status()).withColumn("reason", reason)


def requested_verdicts(requests: DataFrame) -> DataFrame:
    """Convert valid requests to the verdict schema, keeping ``request_id``."""
    return requests.filter(has_valid_status()).select(
        null_to_empty("msisdn").alias("msisdn"),
        "status",
        null_to_empty("remark").alias("remark"),
        "reviewer",
        col("requested_at").alias("verified_at"),
        "request_id",
    )


def resolve_latest_verdicts(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest verdict per ``msisdn``, giving precedence to rows with a ``request_id``."""
    candidates = current.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(
        candidates,
        ["msisdn"],
        [col("request_id").isNotNull(), "verified_at", "request_id"],
    )


def upsert_verdicts(verdicts: DataFrame, requests: DataFrame) -> DataFrame:
    """Upsert a batch of requests into the verdict table. The operation is idempotent."""
    return resolve_latest_verdicts(verdicts, requested_verdicts(requests)).drop(
        "request_id"
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return raw case entries with a blank ``msisdn``, with the rejection ``reason``."""
    return entries.filter(strip_whitespace("msisdn") == "").withColumn(
        "reason", lit("missing_number")
    )


def append_cases(cases: DataFrame, entries: DataFrame) -> DataFrame:
    """Clean ``entries`` and append them to ``cases``, skipping any with a blank ``msisdn`` or existing ``case_id``."""
    cleaned = entries.withColumns(
        {name: strip_whitespace(name) for name in ("msisdn", "origin", "remark")}
    ).withColumn(
        "kind",
        when(strip_whitespace("kind") == FALSE_POSITIVE, FALSE_POSITIVE).otherwise(
            FRAUD
        ),
    )
    return cases.unionByName(
        cleaned.filter(col("msisdn") != "").join(cases, "case_id", "left_anti")
    )


def delete_cases(cases: DataFrame, deletions: DataFrame) -> DataFrame:
    """Remove cases whose ``case_id`` appears in ``deletions``. Unknown IDs are ignored."""
    return cases.join(deletions.select("case_id").distinct(), "case_id", "left_anti")


def list_cases(cases: DataFrame, kind: str | None = None) -> DataFrame:
    """Format cases for display, ranked newest first overall and within each kind, optionally filtered by ``kind``."""
    newest_first = [desc("added_at"), desc("case_id")]
    filled = cases.withColumn("kind", case_kind()).fillna("", ["origin", "remark"])
    # Remarks can be long, so exclude them from both sorts.
    ranks = with_rank(filled.select("case_id", "added_at", "kind"), newest_first)
    ranks = with_rank(ranks, newest_first, by=["kind"], name="kind_rank").select(
        "case_id", "rank", "kind_rank"
    )
    formatted = filled.withColumn(
        "added_at", substring_index(col("added_at").cast("string"), ".", 1)
    )
    return (formatted if kind is None else formatted.filter(col("kind") == kind)).join(
        ranks, "case_id"
    )


def review_counts(verdicts: DataFrame, cases: DataFrame) -> DataFrame:
    """Return a single row with verdict counts by status and case counts by kind."""
    combined = verdicts.select(null_to_empty("status").alias("status")).unionByName(
        cases.select(case_kind().alias("kind")), allowMissingColumns=True
    )
    return combined.agg(
        count_if(col("status") == CONFIRMED).alias("confirmed"),
        count_if(col("status") == FALSE_POSITIVE).alias("false_positives"),
        count("status").alias("total_verdicts"),
        count_if(col("kind") == FRAUD).alias("fraud_cases"),
        count_if(col("kind") == FALSE_POSITIVE).alias("false_positive_cases"),
        count("kind").alias("total_cases"),
    )


def review_queue(
    suspects: DataFrame, verdicts: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return each suspect's review status and case count, with a ``queue_rank`` for those without a verdict."""
    case_counts = cases.groupBy("msisdn").agg(count("*").alias("case_count"))
    enriched = (
        suspects.select("msisdn", "out_calls")
        .join(verdicts.select("msisdn", "status", "reviewer"), "msisdn", "left")
        .join(case_counts, "msisdn", "left")
        .withColumn("waiting", col("status").isNull())
        .fillna({"status": PENDING, "case_count": 0})
    )
    ranked = with_rank(enriched, order_by_activity(), by=["waiting"])
    queue_rank = when(col("waiting"), col("rank")).alias("queue_rank")
    return ranked.select(
        "msisdn", "out_calls", "status", "reviewer", "case_count", queue_rank
    )


def rule_precision(
    profiles: DataFrame, verdicts: DataFrame, rules: Sequence[Rule] = SCREENING_RULES
) -> DataFrame:
    """Return each rule's total and exclusive match counts, review outcomes, precision and recall."""
    rule_metrics = [
        struct(
            lit(rule.name).alias("rule_name"),
            expr(f"count_if({rule.name} AND rules_matched = 1) AS flagged_alone"),
            *_outcome_aggregates(rule.name),
            count_if(col("status") == CONFIRMED).alias("all_confirmed"),
        )
        for rule in rules
    ]
    reviewed_count = col("confirmed") + col("false_positives")
    return aggregate_to_rows(
        match_rules(_with_review_status(profiles, verdicts), rules), rule_metrics
    ).select(
        "rule_name",
        "flagged",
        "flagged_alone",
        "confirmed",
        "false_positives",
        (col("flagged") - reviewed_count).alias("pending"),
        try_divide("confirmed", reviewed_count).alias("precision"),
        try_divide("confirmed", "all_confirmed").alias("recall"),
    )


def threshold_sweep(
    profiles: DataFrame,
    verdicts: DataFrame,
    rule: Rule = BroadRule(),
    **choices: Sequence[float],
) -> DataFrame:
    """Evaluate ``rule`` for every combination of the threshold values in ``choices``, in a single scan."""
    variant_metrics = []
    for values in product(*choices.values()):
        thresholds = dict(zip(choices, values))
        threshold_cols = [lit(value).alias(name) for name, value in thresholds.items()]
        variant_metrics.append(
            struct(
                *threshold_cols,
                *_outcome_aggregates(replace(rule, **thresholds).condition()),
            )
        )
    return aggregate_to_rows(_with_review_status(profiles, verdicts), variant_metrics)


def _with_review_status(profiles: DataFrame, verdicts: DataFrame) -> DataFrame:
    return profiles.join(verdicts.select("msisdn", "status"), "msisdn", "left")


def _outcome_aggregates(condition: str) -> list[Column]:
    return [
        expr(f"count_if({condition}) AS flagged"),
        expr(f"count_if(({condition}) AND status = '{CONFIRMED}') AS confirmed"),
        expr(
            f"count_if(({condition}) AND status = '{FALSE_POSITIVE}') AS false_positives"
        ),
    ]

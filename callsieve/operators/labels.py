"""Training labels: 1 for fraud and 0 for normal, from rules, lists or analysts' decisions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from callsieve.functions.arithmetic import safe_divide
from callsieve.operators.aggregation import latest_per_key
from callsieve.operators.joins import with_membership
from callsieve.operators.review import CONFIRMED, FALSE_POSITIVE, FRAUD, case_kind
from callsieve.operators.rules import BroadRule, Rule, VoteRule


def label_by_rule(
    profiles: DataFrame, rule: Rule = BroadRule(), label_col: str = "label"
) -> DataFrame:
    """Label the profiles that match ``rule`` as fraud."""
    return profiles.withColumn(label_col, rule.matches().cast("int"))


def label_by_vote(basic_profiles: DataFrame, rule: VoteRule = VoteRule()) -> DataFrame:
    """Add each profile's ``votes`` and the resulting ``label``."""
    return label_by_rule(basic_profiles.withColumn("votes", rule.votes()), rule)


def label_by_list(
    profiles: DataFrame, blacklist: DataFrame, label_col: str = "label"
) -> DataFrame:
    """Label the profiles whose MSISDN is in ``blacklist`` as fraud."""
    return with_membership(profiles, blacklist, ["msisdn"], label_col).withColumn(
        label_col, col(label_col).cast("int")
    )


def verdict_label() -> Column:
    """Map a verdict's status to a label, or to null if the status is unknown."""
    return when(col("status") == CONFIRMED, 1).when(col("status") == FALSE_POSITIVE, 0)


def label_by_feedback(
    profiles: DataFrame, verdicts: DataFrame, cases: DataFrame, rule: Rule = BroadRule()
) -> DataFrame:
    """Add ``rule_label``, ``label`` and ``label_origin``, with the latest analyst decision overriding the rule.

    On equal timestamps, verdicts take precedence over cases, and higher case IDs over lower ones.
    """
    case_label = when(case_kind() == FRAUD, 1).when(case_kind() == FALSE_POSITIVE, 0)

    def select_decisions(
        df: DataFrame, origin: str, label: Column, time_col: str, *extra_cols: str
    ) -> DataFrame:
        columns = [
            label.alias("label"),
            lit(origin).alias("label_origin"),
            col(time_col).alias("decided_at"),
        ]
        return df.select("msisdn", *columns, *extra_cols).dropna(subset=["label"])

    decisions = select_decisions(
        verdicts, "verdict", verdict_label(), "verified_at"
    ).unionByName(
        select_decisions(cases, "case", case_label, "added_at", "case_id"),
        allowMissingColumns=True,
    )
    latest = latest_per_key(
        decisions,
        ["msisdn"],
        ["decided_at", col("label_origin") == "verdict", "case_id"],
    )
    return (
        label_by_rule(profiles, rule, "rule_label")
        .join(latest.select("msisdn", "label", "label_origin"), "msisdn", "left")
        .withColumn("label", coalesce("label", "rule_label"))
        .fillna({"label_origin": "rule"})
    )


def fraud_weight(negatives: Column, positives: Column) -> Column:
    """Return the fraud class weight that balances the two classes, given a normal class weight of 1."""
    return negatives / greatest(positives, lit(1))


def class_balance(
    labelled: DataFrame, schemes: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the size, percentage and training weight of both classes per labelling scheme in a single scan.

    ``schemes`` maps each scheme's display name to its label column.
    """
    counts = labelled.groupBy(*by).agg(
        count("*").alias("population"),
        *[
            count_if(col(label_col) == 1).alias(label_col)
            for label_col in schemes.values()
        ],
    )
    class_stats = []
    for scheme, label_col in schemes.items():
        positives = col(label_col)
        negatives = col("population") - col(label_col)
        for label, size, weight in (
            (0, negatives, lit(1.0)),
            (1, positives, fraud_weight(negatives, positives)),
        ):
            class_stats.append(
                struct(
                    lit(scheme).alias("scheme"),
                    lit(label).alias("label"),
                    size.alias("subscribers"),
                    safe_divide(size * 100, col("population")).alias("pct"),
                    weight.alias("weight"),
                )
            )
    return counts.select(*by, inline(array(*class_stats)))


def with_class_weights(labelled: DataFrame, training: Column) -> DataFrame:
    """Add a ``weight`` column that balances the classes among the ``training`` rows and is null for other rows."""
    is_fraud = col("label") == 1
    weight = (
        labelled.filter(training)
        .agg(fraud_weight(count_if(~is_fraud), count_if(is_fraud)))
        .scalar()
    )
    return labelled.withColumn(
        "weight", when(training & is_fraud, weight).when(training, 1.0)
    )

"""Jobs that label, split and sample subscribers for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callsieve.operators import blacklists, labels, sampling, statistics
from callsieve.operators.joins import with_membership
from callsieve.operators.profiles import BASIC_FEATURES, PROFILE_FEATURES
from callsieve.operators.review import FRAUD, case_kind
from callsieve.operators.rules import (
    BroadRule,
    StrictRule,
    VoteRule,
    get_required_features,
)
from callsieve.operators.sampling import SEED, HoldoutConfig, is_train
from callsieve.plans.blacklists import STRICT_BLACKLIST, strict_blacklist
from callsieve.plans.profiles import basic_features, subscriber_features
from callsieve.plans.run import Run, Workspace
from callsieve.session import run_concurrently, materialize
from callsieve.sources.formats import CSV

FEATURE_FILES = "files/features"
LABELLED_FILES = "files/labelled"

# Scatter plot features, and the maximum sample sizes for the normal (0) and suspect (1) classes.
PLOTTED_FEATURES = ("out_calls", "in_calls", "out_diversity", "locations")
PLOT_SAMPLE_SIZES = {0: 5000, 1: 2000}


def export_train_test_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    holdout: HoldoutConfig = HoldoutConfig(),
) -> DataFrame:
    """Split the stored basic profiles into training and test CSV files, and report feature statistics."""
    run = Run(spark, data_dir, workspace)
    run.require(basic_features)
    profiles = run.stored_basic_profiles().fillna(0)
    run_concurrently(
        spark,
        lambda: run.report(
            "feature_files",
            statistics=statistics.describe_features(profiles, BASIC_FEATURES),
        ),
        lambda: _write_splits(
            run, FEATURE_FILES, materialize(sampling.random_split(profiles, holdout))
        ),
    )
    return read_splits(run, FEATURE_FILES)


def label_feature_files(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: VoteRule = VoteRule(),
) -> DataFrame:
    """Label the training and test files with the five-indicator voting rule, and report class balance per split."""
    run = Run(spark, data_dir, workspace)
    run.require(export_train_test_files)
    labelled = labels.label_by_vote(read_splits(run, FEATURE_FILES), rule)
    run_concurrently(
        spark,
        lambda: run.report(
            "feature_files",
            class_balance=labels.class_balance(labelled, {"vote": "label"}, ["split"]),
        ),
        lambda: _write_splits(run, LABELLED_FILES, labelled),
    )
    return read_splits(run, LABELLED_FILES).select("msisdn", "split", "votes", "label")


def label_by_case_list(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Label each profile by whether its MSISDN appears in a review case marked as fraud."""
    run = Run(spark, data_dir, workspace)
    return labels.label_by_list(
        run.profiles(PROFILE_FEATURES), run.cases().filter(case_kind() == FRAUD)
    )


def feedback_labels(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: BroadRule = BroadRule(),
) -> DataFrame:
    """Override rule-based labels with analyst verdicts and review cases, for use in retraining."""
    run = Run(spark, data_dir, workspace)
    labelled = labels.label_by_feedback(
        run.profiles(rule.features), run.verdicts(), run.cases(), rule
    )
    return labelled.select("msisdn", "rule_label", "label", "label_origin")


def class_balance(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the class distribution and class weights for each labelling scheme."""
    run = Run(spark, data_dir, workspace)
    vote = VoteRule()
    broad = BroadRule()
    strict = StrictRule()
    cell_subscribers = blacklists.exclusive_cell_subscribers(run.calls())
    profiles = with_membership(
        run.profiles(get_required_features([vote, broad, strict])),
        cell_subscribers,
        ["msisdn"],
        "in_cell",
    )
    schemes = {
        "vote": vote.matches(),
        "rule": broad.matches(),
        "strict": strict.matches() & col("in_cell"),
    }
    labelled = profiles.select(
        [is_fraud.cast("int").alias(name) for name, is_fraud in schemes.items()]
    )
    return labels.class_balance(labelled, {name: name for name in schemes})


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: BroadRule = BroadRule(),
    holdout: HoldoutConfig = HoldoutConfig(),
) -> DataFrame:
    """Create a stratified split of the rule-labelled subscribers, and add class weights to the training rows."""
    labelled = labels.label_by_rule(
        Run(spark, data_dir, workspace).profiles(rule.features), rule
    )
    splits = sampling.stratified_split(labelled.select("msisdn", "label"), holdout)
    return labels.with_class_weights(splits, training=is_train())


def sample_by_class(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    rule: BroadRule = BroadRule(),
    seed: int = SEED,
) -> DataFrame:
    """Sample normal and suspect subscribers for scatter plots, up to ``PLOT_SAMPLE_SIZES`` per class."""
    profiles = Run(spark, data_dir, workspace).profiles(
        get_required_features([rule], *PLOTTED_FEATURES)
    )
    labelled = labels.label_by_rule(profiles, rule, "suspect").select(
        "msisdn", "suspect", *PLOTTED_FEATURES
    )
    return sampling.sample_by_class(
        labelled.fillna(0), "suspect", PLOT_SAMPLE_SIZES, seed
    )


def vote_examples(run: Run) -> DataFrame:
    """Return the same vote-labelled rows as the labelled files, without writing the files."""
    return materialize(
        sampling.random_split(
            labels.label_by_vote(run.profiles(BASIC_FEATURES).fillna(0))
        )
    )


def rule_examples(run: Run) -> DataFrame:
    """Return a stratified split of the stored profiles, labelled by the broad rule."""
    run.require(subscriber_features)
    return materialize(
        sampling.stratified_split(labels.label_by_rule(run.stored_profiles().fillna(0)))
    )


def blacklist_examples(run: Run) -> DataFrame:
    """Return a stratified split of the stored profiles, labelled by the stored strict blacklist."""
    run.require(strict_blacklist)
    labelled = labels.label_by_list(
        run.stored_profiles().fillna(0), run.table(STRICT_BLACKLIST).read()
    )
    return materialize(sampling.stratified_split(labelled))


def read_splits(run: Run, table_name: str) -> DataFrame:
    """Read the training and test files into one DataFrame, with ``msisdn`` and ``split`` as the first columns."""
    splits = run.table(table_name, CSV).read()
    return splits.select("msisdn", "split", *splits.drop("msisdn", "split").columns)


def _write_splits(run: Run, table_name: str, splits: DataFrame) -> None:
    """Write both splits as partitions of one table version, so readers never see a mix of old and new files."""
    run.table(table_name, CSV).replace(splits, partition_by=["split"])

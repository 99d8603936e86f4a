"""Jobs that train and evaluate fraud classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from callsieve.models import selection
from callsieve.models.classifier import (
    BoostedTrees,
    Classifier,
    Learner,
    Logistic,
    RandomForest,
)
from callsieve.operators import labels, sampling, sequences
from callsieve.operators.evaluation import CONFUSION, QUALITY, Evaluation
from callsieve.operators.joins import join_null_safe
from callsieve.operators.profiles import BASIC_FEATURES, PROFILE_FEATURES
from callsieve.operators.sampling import TEST, TRAIN, is_test, is_train
from callsieve.plans import datasets
from callsieve.plans.run import Run, Workspace
from callsieve.session import run_concurrently, materialize
from callsieve.sources.formats import CSV, JSON, PARQUET, FileFormat
from callsieve.sources.stored import SnapshotTable


@dataclass(frozen=True)
class ModelSpec:
    """A classifier's configuration: features, dataset, learner and output locations."""

    name: str
    features: Sequence[str]
    examples: Callable[[Run], DataFrame]
    learner: BoostedTrees = BoostedTrees()
    score_format: FileFormat = PARQUET

    def reported_examples(self, run: Run) -> DataFrame:
        """Return the labelled train and test examples, and report each split's class balance."""
        examples = self.examples(run)
        run.report(
            self.name,
            class_balance=labels.class_balance(
                examples, {self.name: "label"}, ["split"]
            ),
        )
        return examples

    def train(self, run: Run, examples: DataFrame, learner: Learner) -> Classifier:
        """Fit on the training split of ``examples`` and save the model."""
        model = Classifier.fit(examples.filter(is_train()), self.features, learner)
        run.save_model(self.name, model)
        return model

    def saved_model(self, run: Run, learner: Learner) -> Classifier:
        """Load the saved model, training it first unless the workspace is being reused."""
        if not run.workspace.reuse:
            self.train(run, self.examples(run), learner)
        return run.load_model(self.name, Classifier)

    def test_scores(self, run: Run) -> SnapshotTable:
        return run.table(f"{self.name}/test_scores", self.score_format)

    def suspects(self, run: Run, split: str) -> SnapshotTable:
        return run.table(f"{self.name}/{split}_suspects")

    def metrics(self, run: Run) -> SnapshotTable:
        return run.table(f"{self.name}/metrics", JSON)

    def test(self, run: Run, model: Classifier, examples: DataFrame) -> DataFrame:
        """Score the test split of ``examples`` and store the results."""
        return self.test_scores(run).replace(model.score(examples.filter(is_test())))

    def publish(self, run: Run, train_df: DataFrame, scored: DataFrame) -> None:
        """Write the train and test suspect lists, then write the metrics last as a completion marker."""
        train_suspects = train_df.filter(col("label") == 1).select(
            "msisdn", *self.features
        )
        test_suspects = scored.filter(col("prediction") == 1).select(
            "msisdn", *self.features, "score"
        )
        *_, metrics_record = run_concurrently(
            run.spark,
            lambda: self.suspects(run, TRAIN).replace(train_suspects),
            lambda: self.suspects(run, TEST).replace(test_suspects),
            lambda: Evaluation(self.named(scored)).metrics_record(self.named(train_df)),
        )
        self.metrics(run).replace(metrics_record)

    def named(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("run_name", lit(self.name))


VOTE_MODEL = ModelSpec(
    "vote_model", BASIC_FEATURES, datasets.vote_examples, score_format=CSV
)
RULE_MODEL = ModelSpec("rule_model", PROFILE_FEATURES, datasets.rule_examples)
BLACKLIST_MODEL = ModelSpec(
    "blacklist_model",
    PROFILE_FEATURES,
    datasets.blacklist_examples,
    BoostedTrees(trees=300),
)


def train_on_vote_labels(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = VOTE_MODEL.learner,
) -> DataFrame:
    """Train on the vote labels in the labelled files; save the model, its test scores and a report."""
    run = Run(spark, data_dir, workspace)
    run.require(datasets.label_feature_files)
    examples = datasets.read_splits(run, datasets.LABELLED_FILES)
    model = VOTE_MODEL.train(run, examples, learner)
    scored = VOTE_MODEL.test(run, model, examples)
    evaluation = Evaluation(VOTE_MODEL.named(scored))
    run.report(
        VOTE_MODEL.name,
        classes=evaluation.classification_report(),
        summary=evaluation.summary(),
        importances=model.importances(spark),
    )
    return _join_test_predictions(examples, scored)


def train_on_rule_labels(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = RULE_MODEL.learner,
) -> DataFrame:
    """Train on stored profiles labelled by the broad rule; publish suspect lists, model and metrics."""
    return train_and_publish(Run(spark, data_dir, workspace), RULE_MODEL, learner)


def train_on_blacklist_labels(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = BLACKLIST_MODEL.learner,
) -> DataFrame:
    """Train on strict blacklist labels using only behavioural features; publish suspect lists, model and metrics.

    The cell ID is not a feature, so the model can detect the same behaviour anywhere in the network.
    """
    return train_and_publish(Run(spark, data_dir, workspace), BLACKLIST_MODEL, learner)


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = VOTE_MODEL.learner,
) -> DataFrame:
    """Rank the basic features by their importance in the vote model."""
    return VOTE_MODEL.saved_model(Run(spark, data_dir, workspace), learner).importances(
        spark
    )


def cross_validate_classifier(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = VOTE_MODEL.learner,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate the vote model on its training split to check its stability."""
    train_df = VOTE_MODEL.examples(Run(spark, data_dir, workspace)).filter(is_train())
    return selection.cross_validate(train_df, VOTE_MODEL.features, learner, folds)


def compare_learners(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learners: Sequence[Learner] = (RULE_MODEL.learner, RandomForest()),
) -> DataFrame:
    """Train each learner on the same rule-labelled examples and compare their test metrics."""
    examples = RULE_MODEL.examples(Run(spark, data_dir, workspace))
    fits = [
        partial(
            Classifier.fit, examples.filter(is_train()), RULE_MODEL.features, learner
        )
        for learner in learners
    ]
    models = {
        learner.name: model
        for learner, model in zip(learners, run_concurrently(spark, *fits))
    }
    scored = selection.score_with_models(models, examples.filter(is_test()), "learner")
    test_size = sum(col(column) for column in CONFUSION).alias("test_size")
    return (
        Evaluation(scored, by="learner")
        .summary()
        .select("learner", test_size, *CONFUSION, *QUALITY, "auc")
    )


def retrain_with_feedback(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = RULE_MODEL.learner,
) -> DataFrame:
    """Retrain on labels corrected by fraud reviewers, and deploy the new model only if F1 improves.

    Both models are trained on the same rows: the old one on rule labels, the new one on corrected labels.
    Both are evaluated against the corrected labels of the test split.
    """
    run = Run(spark, data_dir, workspace)
    labelled = labels.label_by_feedback(
        run.profiles(PROFILE_FEATURES), run.verdicts(), run.cases()
    )
    examples = materialize(sampling.stratified_split(labelled))
    train_df = examples.filter(is_train())
    test_df = examples.filter(is_test())
    old_model, new_model = run_concurrently(
        spark,
        lambda: Classifier.fit(
            train_df.withColumn("label", col("rule_label")), PROFILE_FEATURES, learner
        ),
        lambda: Classifier.fit(train_df, PROFILE_FEATURES, learner),
    )
    scored = materialize(
        selection.score_with_models(
            {"old": old_model, "new": new_model}, test_df, "model"
        )
    )
    metrics = run.table("retraining/metrics", JSON).replace(
        Evaluation(scored, by="model").summary()
    )
    f1_by_model = dict(metrics.select("model", "f1").collect())

    improved = f1_by_model["new"] > f1_by_model["old"]
    if improved or not run.model_folder(RULE_MODEL.name).exists():
        run.save_model(RULE_MODEL.name, new_model if improved else old_model)

    scores = scored.groupBy("msisdn").pivot("model", ["old", "new"]).max("score")
    return join_null_safe(examples, scores, ["msisdn"], "left").select(
        "msisdn",
        "split",
        "rule_label",
        "label",
        col("old").alias("old_score"),
        col("new").alias("new_score"),
        lit("new" if improved else "old").alias("deployed"),
    )


def call_sequence_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Train a fraud classifier on call sequence features and score all subscribers.

    Labels come from verdicts rather than the rules. Subscribers without a verdict go in the
    ``unreviewed`` split, where high scores are candidates for review. Test metrics are written to the reports.
    """
    run = Run(spark, data_dir, workspace)
    verdict_labels = run.verdicts().select(
        "msisdn", labels.verdict_label().alias("label")
    )
    subscribers = materialize(
        sequences.build_sequence_profiles(run.calls()).join(
            verdict_labels, "msisdn", "left"
        )
    )
    reviewed = materialize(
        sampling.stratified_split(subscribers.dropna(subset=["label"]))
    )
    unreviewed = subscribers.filter(col("label").isNull()).withColumn(
        "split", lit("unreviewed")
    )

    model = Classifier.fit(
        reviewed.filter(is_train()), sequences.SEQUENCE_FEATURES, learner
    )
    scored = model.score(reviewed.unionByName(unreviewed))
    run_concurrently(
        spark,
        lambda: run.save_model("sequence_model", model),
        lambda: run.report(
            "sequence_model",
            quality=Evaluation(model.score(reviewed), by="split").summary(),
        ),
    )
    return scored.select("msisdn", "steps", "split", "label", "score", "prediction")


def train_and_publish(run: Run, spec: ModelSpec, learner: Learner) -> DataFrame:
    examples = spec.reported_examples(run)
    scored = spec.test(run, spec.train(run, examples, learner), examples)
    spec.publish(run, examples.filter(is_train()), scored)
    return _join_test_predictions(examples, scored)


def _join_test_predictions(examples: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each subscriber's split and label, with score and prediction set only for test rows."""
    all_examples = scored.unionByName(
        examples.filter(is_train()), allowMissingColumns=True
    )
    return all_examples.select("msisdn", "split", "label", "score", "prediction")

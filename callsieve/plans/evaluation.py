"""Jobs that evaluate past model runs using their test set scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsieve.operators import evaluation, sketches
from callsieve.operators.evaluation import THRESHOLD, Evaluation
from callsieve.operators.sampling import is_test, is_train
from callsieve.plans.run import Run, Workspace
from callsieve.sources.formats import JSON

_METRICS_TABLE = "evaluation/metrics"


def evaluate_scored_runs(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each run's classification report and write the data for its four charts."""
    run = Run(spark, data_dir, workspace)
    results = Evaluation(_read_test_scores(run), threshold=threshold)
    run.store_all("evaluation", results.charts())
    return results.classification_report()


def confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compute each run's confusion matrix at the given alert threshold, in a single scan."""
    return evaluation.confusion_matrix(
        _read_test_scores(Run(spark, data_dir, workspace)), threshold=threshold
    )


def metrics_record(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write one JSON record per run: split sizes, precision, recall, F1, AUC and confusion matrix."""
    run = Run(spark, data_dir, workspace)
    metrics_df = Evaluation(_read_test_scores(run)).metrics_record(
        run.input("past_scores").filter(is_train())
    )
    return run.table(_METRICS_TABLE, JSON).replace(metrics_df)


def metrics_summary(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Summarize the stored metrics records without rerunning the evaluation."""
    run = Run(spark, data_dir, workspace)
    run.require(metrics_record)
    return evaluation.metrics_summary(run.table(_METRICS_TABLE, JSON).read())


def roc_curve(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    drop_intermediate: bool = True,
) -> DataFrame:
    """Compute each run's exact ROC curve."""
    return Evaluation(_read_test_scores(Run(spark, data_dir, workspace))).roc_curve(
        drop_intermediate
    )


def precision_recall_curve(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute each run's precision and recall at every distinct score threshold."""
    return Evaluation(
        _read_test_scores(Run(spark, data_dir, workspace))
    ).precision_recall_curve()


def score_histogram(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    bins: int = 50,
) -> DataFrame:
    """Compute each run's score histograms for the normal and fraud classes."""
    return Evaluation(
        _read_test_scores(Run(spark, data_dir, workspace))
    ).score_histogram(bins)


def compare_model_runs(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report whether each run improved on the previous run's F1 and how many alerts changed."""
    return evaluation.compare_runs(_read_test_scores(Run(spark, data_dir, workspace)))


def approx_roc_auc(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate each run's AUC in a single scan, without sorting its scores."""
    return sketches.approx_auc(_read_test_scores(Run(spark, data_dir, workspace)))


def _read_test_scores(run: Run) -> DataFrame:
    return run.input("past_scores").filter(is_test())

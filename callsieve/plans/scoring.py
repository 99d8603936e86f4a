"""Jobs that score subscribers with a saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from callsieve.models.classifier import Learner
from callsieve.models.isolation_forest import ForestSettings
from callsieve.operators import labels, listings
from callsieve.operators.joins import join_null_safe
from callsieve.operators.profiles import (
    OUTLIER_FEATURES,
    PROFILE_FEATURES,
    clean_features,
)
from callsieve.plans.outliers import load_or_fit_forest
from callsieve.plans.profiles import load_requests_and_profiles
from callsieve.plans.run import Run, Workspace
from callsieve.plans.training import BLACKLIST_MODEL, RULE_MODEL
from callsieve.plans.uploads import (
    get_profiles_before_and_after_upload,
    ingest_call_uploads,
    refresh_features_with_uploads,
)


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = RULE_MODEL.learner,
) -> DataFrame:
    """Refresh the profiles with uploaded records, score them all with the saved model and store the scores.

    The rule-based ``label`` is included for comparison only; it is not a model input.
    """
    run = Run(spark, data_dir, workspace)
    model = RULE_MODEL.saved_model(run, learner)
    run.require(ingest_call_uploads)
    profiles = refresh_features_with_uploads(spark, data_dir, run.workspace.reused())
    scored = labels.label_by_rule(model.score(profiles)).select(
        "msisdn", "label", "score", "prediction"
    )
    return run.table("scores").replace(scored)


def score_with_saved_forest(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rescore the subscribers in the uploaded files with the saved isolation forest, without refitting it.

    The threshold is fixed, so a change from ``previous_score`` reflects only the subscriber's own activity.
    """
    run = Run(spark, data_dir, workspace)
    model = load_or_fit_forest(run, forest)
    before, after = map(
        model.score, get_profiles_before_and_after_upload(run, OUTLIER_FEATURES)
    )
    previous_scores = before.select(
        "msisdn", col("anomaly_score").alias("previous_score")
    )
    joined = join_null_safe(after, previous_scores, ["msisdn"], "left")
    return joined.select("msisdn", "previous_score", "anomaly_score", "is_anomaly")


def predict_requested_subscribers(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    learner: Learner = BLACKLIST_MODEL.learner,
    numbers: Sequence[str] = (),
) -> DataFrame:
    """Return a verdict, fraud probability and profile for each request, or only for ``numbers`` if given.

    Blank or unknown numbers get a ``status`` of ``empty`` or ``unknown`` and do not fail the batch.
    """
    run = Run(spark, data_dir, workspace)
    model = BLACKLIST_MODEL.saved_model(run, learner)
    requests, profiles = load_requests_and_profiles(run, numbers)
    requested_msisdns = (
        listings.normalize_request_numbers(requests).select("msisdn").distinct()
    )
    profiles = clean_features(
        profiles.join(requested_msisdns, "msisdn", "left_semi"), PROFILE_FEATURES
    )
    scored = model.score(profiles).select(
        "msisdn",
        lit("scored").alias("status"),
        when(col("prediction") == 1, "fraud").otherwise("normal").alias("verdict"),
        F.round(col("score") * 100, 2).alias("fraud_pct"),
        *PROFILE_FEATURES,
    )
    error_status = when(col("msisdn") == "", "empty").otherwise("unknown")
    predictions = listings.lookup_subscribers(requests, scored, keep_unmatched=True)
    predictions = run.table("predictions").replace(
        predictions.withColumn("status", coalesce("status", error_status))
    )
    run.report("predictions", statuses=predictions.groupBy("status").count())
    return predictions

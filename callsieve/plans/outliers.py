"""Jobs that compute subscriber summary statistics and detect outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callsieve.models.isolation_forest import ForestSettings, IsolationForest
from callsieve.models.scaler import Scaler
from callsieve.operators import outliers, sampling, sketches, statistics
from callsieve.operators.clustering import (
    CLUSTERED_FEATURES,
    DensityParams,
    density_clusters,
)
from callsieve.operators.profiles import BASIC_FEATURES, OUTLIER_FEATURES
from callsieve.operators.sampling import is_test, is_train
from callsieve.plans import datasets
from callsieve.plans.run import Run, Workspace
from callsieve.session import run_concurrently
from callsieve.sources.formats import CSV

_OUTLIER_FOREST = "outlier_forest"

# Columns shown in the top anomaly reports, for each feature set.
_OUTLIER_DISPLAY_COLUMNS = (
    "out_calls",
    "in_calls",
    "out_avg_duration",
    "out_diversity",
    "locations",
    "votes",
)
_BASIC_DISPLAY_COLUMNS = ("calls", "avg_duration", "short_call_pct", "cells")


def describe_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each basic feature."""
    profiles_df = Run(spark, data_dir, workspace).settled_profiles(BASIC_FEATURES)
    return statistics.describe_features(profiles_df, BASIC_FEATURES)


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Estimate each outlier feature's quartiles and IQR fences without sorting the profiles."""
    return sketches.approx_quartiles(
        _get_outlier_profiles(Run(spark, data_dir, workspace)), OUTLIER_FEATURES
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute the Pearson correlation of each pair of outlier features."""
    return statistics.feature_correlation(
        _get_outlier_profiles(Run(spark, data_dir, workspace)), OUTLIER_FEATURES
    )


def standardize_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Standardize the outlier features and save the fitted scaler for use on new data."""
    run = Run(spark, data_dir, workspace)
    profiles_df = _get_outlier_profiles(run)
    scaler = Scaler.fit(profiles_df, OUTLIER_FEATURES)
    run.save_model("outlier_scaler", scaler)
    return scaler.transform(profiles_df)


def zscore_outliers(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    z_threshold: float = 3,
    min_features: int = 3,
) -> DataFrame:
    """Flag subscribers whose absolute z-score exceeds ``z_threshold`` on at least ``min_features`` features."""
    profiles_df = _get_outlier_profiles(Run(spark, data_dir, workspace))
    flagged_df = outliers.zscore_outliers(
        profiles_df,
        Scaler.fit(profiles_df, OUTLIER_FEATURES),
        z_threshold,
        min_features,
    )
    return flagged_df.drop(*OUTLIER_FEATURES)


def iqr_outliers(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    iqr_multiplier: float = outliers.IQR_MULTIPLIER,
    min_features: int = 3,
) -> DataFrame:
    """Flag subscribers outside the IQR fences on at least ``min_features`` features."""
    profiles_df = _get_outlier_profiles(Run(spark, data_dir, workspace))
    return outliers.iqr_outliers(
        profiles_df, OUTLIER_FEATURES, iqr_multiplier, min_features
    ).drop(*OUTLIER_FEATURES)


def abnormal_features(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    z_threshold: float = 2,
) -> DataFrame:
    """For each subscriber, list the basic features whose absolute z-score exceeds ``z_threshold``."""
    profiles_df = Run(spark, data_dir, workspace).settled_profiles(BASIC_FEATURES)
    return outliers.abnormal_features(
        profiles_df, Scaler.fit(profiles_df, BASIC_FEATURES), z_threshold
    )


def behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    density: DensityParams = DensityParams(),
) -> DataFrame:
    """Cluster subscribers by behaviour with DBSCAN, treating noise points as anomalies."""
    profiles_df = Run(spark, data_dir, workspace).settled_profiles(CLUSTERED_FEATURES)
    return density_clusters(profiles_df.dropna(subset=["msisdn"]), density)


def outlier_consensus(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Flag subscribers detected by at least two of the z-score, IQR and isolation forest methods.

    Also saves the fitted forest, the full results and the chart data.
    """
    run = Run(spark, data_dir, workspace)
    model, consensus_df = _run_outlier_ensemble(run, forest)
    plot_df = consensus_df.select("msisdn", "suspect", *datasets.PLOTTED_FEATURES)
    run_concurrently(
        spark,
        lambda: run.save_model(_OUTLIER_FOREST, model),
        lambda: run.table("outliers", CSV).replace(consensus_df),
        lambda: run.report(
            "outliers",
            correlation=statistics.feature_correlation(consensus_df, OUTLIER_FEATURES),
        ),
        lambda: run.report(
            "outliers",
            sample=sampling.sample_by_class(
                plot_df, "suspect", datasets.PLOT_SAMPLE_SIZES
            ),
        ),
        lambda: run.report("outliers", methods=outliers.method_summary(consensus_df)),
        lambda: run.report(
            "outliers",
            most_anomalous=outliers.top_anomalies(
                consensus_df, 20, _OUTLIER_DISPLAY_COLUMNS
            ),
        ),
    )
    return consensus_df.select(
        "msisdn",
        "z_count",
        "z_outlier",
        "iqr_count",
        "iqr_outlier",
        "anomaly_score",
        "is_anomaly",
        "votes",
        "suspect",
    )


def outlier_method_summary(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare how many subscribers each outlier method flags and how often the methods agree."""
    _, consensus_df = _run_outlier_ensemble(Run(spark, data_dir, workspace), forest)
    return outliers.method_summary(consensus_df)


def top_anomalies(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
    count: int = 20,
) -> DataFrame:
    """Return the most anomalous subscribers by isolation forest score."""
    _, consensus_df = _run_outlier_ensemble(Run(spark, data_dir, workspace), forest)
    return outliers.top_anomalies(consensus_df, count, _OUTLIER_DISPLAY_COLUMNS)


def isolation_forest_holdout(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit an isolation forest on the training split, ignoring labels, and score both the training and test splits."""
    run = Run(spark, data_dir, workspace)
    run.require(datasets.label_feature_files)
    splits_df = datasets.read_splits(run, datasets.LABELLED_FILES)
    model, scored_df = IsolationForest.fit_and_score(
        splits_df, BASIC_FEATURES, forest, fit_on=is_train()
    )
    test_df = scored_df.filter(is_test())
    top_anomalies_df = outliers.top_anomalies(test_df, 10, _BASIC_DISPLAY_COLUMNS)
    run_concurrently(
        spark,
        lambda: run.save_model("holdout_forest", model),
        lambda: run.table("holdout_forest/test_scores", CSV).replace(test_df),
        lambda: run.report(
            "holdout_forest",
            splits=outliers.label_overlap(scored_df),
            most_anomalous=top_anomalies_df,
        ),
    )
    return scored_df.select("msisdn", "split", "label", "anomaly_score", "is_anomaly")


def anomaly_label_overlap(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Measure agreement between the unsupervised isolation forest and the vote labels, per split."""
    examples_df = datasets.vote_examples(Run(spark, data_dir, workspace))
    _, scored_df = IsolationForest.fit_and_score(
        examples_df, BASIC_FEATURES, forest, fit_on=is_train()
    )
    return outliers.label_overlap(scored_df)


def load_or_fit_forest(run: Run, settings: ForestSettings) -> IsolationForest:
    """Load the outlier forest from storage, fitting and saving it first unless the workspace is being reused."""
    if not run.workspace.reuse:
        model, _ = IsolationForest.fit_and_score(
            _get_outlier_profiles(run), OUTLIER_FEATURES, settings
        )
        run.save_model(_OUTLIER_FOREST, model)
    return run.load_model(_OUTLIER_FOREST, IsolationForest)


def _get_outlier_profiles(run: Run) -> DataFrame:
    return run.settled_profiles(OUTLIER_FEATURES).fillna(0)


def _run_outlier_ensemble(
    run: Run, settings: ForestSettings
) -> tuple[IsolationForest, DataFrame]:
    model, scored_df = IsolationForest.fit_and_score(
        _get_outlier_profiles(run), OUTLIER_FEATURES, settings
    )
    flagged_df = outliers.iqr_outliers(
        outliers.zscore_outliers(scored_df, model.scaler), OUTLIER_FEATURES
    )
    return model, outliers.with_consensus(flagged_df)

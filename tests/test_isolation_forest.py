from __future__ import annotations

import math
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit

from callsieve.models.isolation_forest import ForestSettings, IsolationForest
from callsieve.models.isolation_trees import expected_path_length, grow_tree, raw_scores
from callsieve.models.scaler import Scaler
from callsieve.plans import datasets_sql, outliers, outliers_sql, scoring, uploads_sql
from callsieve.plans.run import Run, Workspace
from callsieve.sources.formats import CSV, JSON
from tests.builders import index_by_key, call, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows

FEATURES = ["x", "y", "constant"]
SMALL_FOREST_SETTINGS = ForestSettings(trees=40)


@pytest.fixture(scope="module")
def cloud(spark):
    """Return 2,000 points around the origin. The first ten are outliers, and one point has a null feature."""
    outlier_offset = "if(id < 10, 12, 0)"
    return spark.range(2000, numPartitions=4).selectExpr(
        "string(id) AS msisdn",
        f"randn(1) + {outlier_offset} AS x",
        f"if(id = 50, NULL, randn(2) - {outlier_offset}) AS y",
        "0.1D AS constant",
    )


@pytest.fixture(scope="module")
def fitted(cloud):
    forest, scored_df = IsolationForest.fit_and_score(
        cloud, FEATURES, SMALL_FOREST_SETTINGS
    )
    return forest, index_by_key(scored_df)


@pytest.fixture(scope="module")
def consensus(spark, sample_dir, tmp_path_factory):
    run = Run(spark, sample_dir, Workspace(str(tmp_path_factory.mktemp("consensus"))))
    return run, outliers.outlier_consensus(spark, sample_dir, run.workspace)


def path_length(tree, sample, point):
    """Compute a point's path length node by node, tracking the sample rows that reach the same leaf."""
    features, thresholds, _ = tree
    node, depth = 1, 0
    while node < len(features) and math.isfinite(thresholds[node]):
        goes_right = point[features[node]] > thresholds[node]
        sample = sample[(sample[:, features[node]] > thresholds[node]) == goes_right]
        node, depth = 2 * node + goes_right, depth + 1
    return depth + expected_path_length(len(sample))


@pytest.mark.parametrize("size", [2, 3, 100, 256])
def test_batch_scores_match_naive_tree_traversal(size):
    rng = np.random.default_rng(size)
    samples = rng.poisson(2, (5, size, 3)).astype(float)
    points = rng.poisson(3, (50, 3)).astype(float)
    trees = [grow_tree(sample, rng) for sample in samples]
    lengths = [
        mean(path_length(tree, sample, point) for tree, sample in zip(trees, samples))
        for point in points
    ]
    expected = [-(2 ** (-length / expected_path_length(size))) for length in lengths]
    assert raw_scores(trees, size, np.asfortranarray(points)) == pytest.approx(expected)


def test_expected_path_lengths():
    assert [expected_path_length(size) for size in (0, 1, 2, 256)] == pytest.approx(
        [0, 0, 1, 10.2448], abs=1e-4
    )


def test_outliers_score_lowest_and_five_percent_of_rows_are_flagged(fitted):
    forest, rows = fitted
    assert len(forest.trees) == 40 and {
        len(lengths) for *_, lengths in forest.trees
    } == {256}
    assert set(sorted(rows, key=lambda key: rows[key].anomaly_score)[:10]) == set(
        map(str, range(10))
    )
    assert sum(row.is_anomaly for row in rows.values()) == 100


def test_scores_are_independent_of_partitioning(cloud, fitted):
    _, rescored_df = IsolationForest.fit_and_score(
        cloud.repartition(7), FEATURES, SMALL_FOREST_SETTINGS
    )
    assert_same_rows(rescored_df.collect(), fitted[1].values())


def test_save_and_load_preserves_scores(spark, cloud, fitted, tmp_path):
    forest, rows = fitted
    forest.save(spark, str(tmp_path))
    assert index_by_key(IsolationForest.load(spark, str(tmp_path)).score(cloud)) == rows


def test_rows_excluded_from_fit_do_not_affect_scores(cloud, fitted):
    extra_df = cloud.withColumns(
        {"msisdn": concat(lit("other "), "msisdn"), "x": col("x") * 1000}
    )
    is_train = ~col("msisdn").startswith("other")
    _, scored_df = IsolationForest.fit_and_score(
        cloud.unionByName(extra_df), FEATURES, SMALL_FOREST_SETTINGS, fit_on=is_train
    )
    assert_same_rows(scored_df.filter(is_train).collect(), fitted[1].values())


def test_consensus_is_majority_vote_of_outlier_methods(consensus, sample_dir):
    _, result = consensus
    assert_matches_sql(
        result.select("msisdn", "z_count", "z_outlier"),
        sample_dir,
        outliers_sql.ZSCORE_OUTLIERS,
    )
    assert_matches_sql(
        result.select("msisdn", "iqr_count", "iqr_outlier"),
        sample_dir,
        outliers_sql.IQR_OUTLIERS,
    )
    rows = result.collect()
    for row in rows:
        assert row.is_anomaly == (row.anomaly_score < 0)
        assert (row.votes, row.suspect) == (
            row.z_outlier + row.iqr_outlier + row.is_anomaly,
            row.votes >= 2,
        )
    assert abs(sum(row.is_anomaly for row in rows) - len(rows) / 20) <= 1
    outlier_mean, inlier_mean = (
        mean(row.anomaly_score for row in rows if row.z_outlier == flag)
        for flag in (1, 0)
    )
    assert outlier_mean < 0 < inlier_mean


def test_consensus_job_outputs_match_standalone_reports(spark, consensus, sample_dir):
    run, result = consensus
    rows = result.collect()

    def read_report(name):
        return run.table(f"reports/outliers/{name}", JSON).read().collect()

    summary = outliers.outlier_method_summary(spark, sample_dir).collect()
    assert_same_rows(summary, read_report("methods"))
    counts = {row.measure: row.subscribers for row in summary}
    assert [counts[f"votes_{votes}"] for votes in range(4)] == [
        sum(row.votes == n for row in rows) for n in range(4)
    ]
    assert counts["consensus"] == counts["votes_2"] + counts["votes_3"]

    top_anomalies = sorted(outliers.top_anomalies(spark, sample_dir).collect())
    assert_same_rows(top_anomalies, read_report("most_anomalous"))
    assert [row.anomaly_score for row in top_anomalies] == sorted(
        row.anomaly_score for row in rows
    )[:20]

    assert len(read_report("correlation")) == 169
    assert (
        len(read_report("sample"))
        == run.table("outliers", CSV).read().count()
        == len(rows)
    )


def test_subscribers_in_uploads_are_rescored_with_saved_forest(
    spark, consensus, sample_dir
):
    run, result = consensus
    rescored_df = scoring.score_with_saved_forest(
        spark, sample_dir, run.workspace.reused()
    )
    uploaded_msisdns_sql = (
        f"SELECT DISTINCT msisdn FROM ({uploads_sql.INGEST_CALL_UPLOADS})"
    )
    assert_matches_sql(rescored_df.select("msisdn"), sample_dir, uploaded_msisdns_sql)
    fitted_scores = dict(result.select("msisdn", "anomaly_score").collect())
    rows = rescored_df.collect()
    assert all(row.previous_score == fitted_scores.get(row.msisdn) for row in rows)
    assert mean(row.anomaly_score != row.previous_score for row in rows) > 0.9


def test_holdout_forest_outputs_and_label_overlap(spark, awkward_dir, workspace):
    result = outliers.isolation_forest_holdout(spark, awkward_dir, workspace)
    labels_sql = f"SELECT msisdn, label FROM ({datasets_sql.VOTES})"
    assert_matches_sql(result.select("msisdn", "label"), awkward_dir, labels_sql)
    train, test = (
        [row for row in result.collect() if row.split == split]
        for split in ("train", "test")
    )
    assert abs(sum(row.is_anomaly for row in train) - len(train) / 20) <= 1

    def compute_overlap(rows):
        labelled, anomalous = (
            {row.msisdn for row in rows if row[flag]}
            for flag in ("label", "is_anomaly")
        )
        return (
            len(rows),
            len(labelled),
            len(anomalous),
            len(labelled & anomalous),
            100 * len(anomalous) / len(rows),
        )

    overlap = outliers.anomaly_label_overlap(spark, awkward_dir).collect()
    assert_same_rows(
        overlap, [("train", *compute_overlap(train)), ("test", *compute_overlap(test))]
    )
    run = Run(spark, awkward_dir, workspace)
    assert run.table("holdout_forest/test_scores", CSV).read().count() == len(test)
    assert run.load_model("holdout_forest", IsolationForest).sample_size == len(train)


@pytest.mark.parametrize(
    "calls", [[], [call("alone")]], ids=["nobody", "one subscriber"]
)
def test_no_anomalies_with_too_few_subscribers(spark, tmp_path, calls):
    rows = outliers.top_anomalies(
        spark, write_tables(tmp_path, cdr=calls), forest=SMALL_FOREST_SETTINGS
    ).collect()
    assert [(row.votes, row.anomaly_score) for row in rows] == [(0, 0)] * len(calls)


def test_saved_scaler_reproduces_standardized_features(spark, awkward_dir, workspace):
    outliers.standardize_features(spark, awkward_dir, workspace)
    run = Run(spark, awkward_dir, workspace)
    scaler = run.load_model("outlier_scaler", Scaler)
    assert_matches_sql(
        scaler.transform(run.profiles(scaler.features)),
        awkward_dir,
        outliers_sql.STANDARDIZE_FEATURES,
    )

"""Test training jobs on held-out subscribers. Most tests use small ensembles for speed."""

from __future__ import annotations

import math
from functools import partial
from statistics import mean, pstdev

import pytest
from pyspark.sql.functions import expr, lit

from callsieve.functions.calls import INCOMING
from callsieve.models.classifier import BoostedTrees, Classifier, RandomForest
from callsieve.operators.profiles import PROFILE_FEATURES
from callsieve.operators.rules import VoteRule
from callsieve.plans import (
    blacklists_sql,
    datasets_sql,
    detection,
    profiles_sql,
    scoring,
    training,
    uploads_sql,
)
from callsieve.plans.run import Run, Workspace
from callsieve.plans.training import BLACKLIST_MODEL, RULE_MODEL, VOTE_MODEL
from callsieve.session import run_concurrently
from callsieve.sources.files import MissingTableError
from callsieve.sources.formats import JSON
from tests.builders import (
    WATCHED_CELL_FIELDS,
    make_simbox_calls,
    index_by_key,
    call,
    verdict,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows

SMALL_GBT_CONFIG = BoostedTrees(trees=5)


def f1(rows, get_prediction=lambda row: row.prediction):
    true_positives = sum(row.label and get_prediction(row) for row in rows)
    return 2 * true_positives / sum(row.label + get_prediction(row) for row in rows)


def held_out(result_df):
    """Validate a training job's split and predictions, then return its test rows."""
    rows = list(index_by_key(result_df).values())
    test_rows = [row for row in rows if row.split == "test"]
    assert len(test_rows) == math.ceil(len(rows) * 3 / 10)
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in test_rows
    )
    assert {
        (row.split, row.score, row.prediction) for row in rows if row.split != "test"
    } == {("train", None, None)}
    return test_rows


@pytest.fixture(scope="module")
def examples(spark):
    """Return an imbalanced dataset whose rare fraud label depends on two of three features."""
    feature_exprs = ["id % 50 AS a", "nullif(id % 7, 0) AS b", "id % 11 AS c"]
    features_df = spark.range(3000).selectExpr("string(id) AS msisdn", *feature_exprs)
    return features_df.withColumn("label", expr("if(a >= 48 AND b > 2, 1, 0)"))


@pytest.fixture(scope="module")
def model(examples):
    return Classifier.fit(examples, ["a", "b", "c"], SMALL_GBT_CONFIG)


@pytest.fixture(scope="module")
def blacklist_run(spark, large_sample_dir, tmp_path_factory):
    run = Run(
        spark,
        large_sample_dir,
        Workspace(str(tmp_path_factory.mktemp("blacklist_model"))),
    )
    return run, training.train_on_blacklist_labels(
        spark, large_sample_dir, run.workspace, learner=SMALL_GBT_CONFIG
    )


def test_default_ensemble_hyperparameters(spark):
    estimators = [
        spec.learner.estimator() for spec in (VOTE_MODEL, RULE_MODEL, BLACKLIST_MODEL)
    ]
    assert [gbt.getMaxIter() for gbt in estimators] == [200, 200, 300]
    assert {
        (gbt.getMaxDepth(), gbt.getStepSize(), gbt.getLossType()) for gbt in estimators
    } == {(6, 0.1, "logistic")}
    assert max(gbt.getMinInfoGain() for gbt in estimators) <= 1e-12


def test_model_identifies_informative_features(spark, examples, model):
    assert f1(model.score(examples).collect()) == 1
    importances = model.importances(spark).collect()
    assert [row.feature for row in importances] == ["a", "b", "c"]
    assert importances[-1].importance == 0 and sum(
        row.importance for row in importances
    ) == pytest.approx(1)


def test_model_is_independent_of_row_order_and_partitioning(examples, model):
    refitted_model = Classifier.fit(
        examples.orderBy("c").repartition(5), ["a", "b", "c"], SMALL_GBT_CONFIG
    )
    assert index_by_key(refitted_model.score(examples)) == index_by_key(
        model.score(examples)
    )


def test_reloaded_model_scores_match_regardless_of_column_order(
    spark, examples, model, tmp_path
):
    model.save(spark, str(tmp_path / "model"))
    scores_df = Classifier.load(spark, str(tmp_path / "model")).score(
        examples.select(examples.columns[::-1])
    )
    assert index_by_key(scores_df.select("msisdn", "score")) == index_by_key(
        model.score(examples).select("msisdn", "score")
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_produces_constant_model(spark, examples, label):
    constant_model = Classifier.fit(
        examples.withColumn("label", lit(label)), ["a", "b"], SMALL_GBT_CONFIG
    )
    assert {row.prediction for row in constant_model.score(examples).collect()} == {
        label
    }
    assert [row.importance for row in constant_model.importances(spark).collect()] == [
        0,
        0,
    ]


def test_fit_raises_on_empty_training_set(examples):
    with pytest.raises(ValueError, match="no labelled rows"):
        Classifier.fit(examples.limit(0), ["a"])


def test_vote_model_labels_metrics_and_feature_importance(
    spark, large_sample_dir, workspace
):
    result_df = training.train_on_vote_labels(
        spark, large_sample_dir, workspace, learner=SMALL_GBT_CONFIG
    )
    labels_sql = f"SELECT msisdn, label FROM ({datasets_sql.VOTES})"
    assert_matches_sql(
        result_df.select("msisdn", "label"), large_sample_dir, labels_sql
    )
    test_rows = held_out(result_df)
    summary = (
        Run(spark, large_sample_dir, workspace)
        .table("reports/vote_model/summary", JSON)
        .read()
        .first()
    )
    assert summary.f1 == f1(test_rows) > 0.8

    importances = training.feature_importance(
        spark, large_sample_dir, workspace.reused()
    ).collect()
    assert [row.rank for row in importances] == list(range(1, 13))
    assert (
        sum(row.importance for row in importances if row.feature in VoteRule.features)
        > 0.5
    )


def test_cross_validation(spark, sample_dir):
    folds = index_by_key(
        training.cross_validate_classifier(spark, sample_dir, learner=SMALL_GBT_CONFIG),
        "fold",
    )
    assert sorted(folds) == [1, 2, 3, 4, 5]
    fold_sizes = [row.tn + row.fp + row.fn + row.tp for row in folds.values()]
    assert (
        sum(fold_sizes)
        == VOTE_MODEL.examples(Run(spark, sample_dir)).filter("split = 'train'").count()
    )
    assert max(fold_sizes) - min(fold_sizes) <= 1
    f1_scores = [2 * row.tp / (2 * row.tp + row.fp + row.fn) for row in folds.values()]
    assert (folds[1].mean_f1, folds[1].std_f1) == pytest.approx(
        (mean(f1_scores), pstdev(f1_scores))
    )
    assert mean(f1_scores) > 0.8


def test_rule_model_training_comparison_and_scoring(spark, sample_dir, workspace):
    result_df = training.train_on_rule_labels(
        spark, sample_dir, workspace, learner=SMALL_GBT_CONFIG
    )
    suspects_sql = f"SELECT msisdn FROM ({profiles_sql.SUSPECTS})"
    assert_matches_sql(
        result_df.filter("label = 1").select("msisdn"), sample_dir, suspects_sql
    )
    test_rows = held_out(result_df)
    assert f1(test_rows) > 0.8

    learner_metrics = index_by_key(
        training.compare_learners(
            spark, sample_dir, learners=(SMALL_GBT_CONFIG, RandomForest(trees=20))
        ),
        "learner",
    )
    assert learner_metrics["boosted_trees"].f1 == f1(test_rows)
    assert learner_metrics["random_forest"].f1 > 0.8 and learner_metrics[
        "random_forest"
    ].test_size == len(test_rows)

    scores_df = scoring.score_with_saved_model(
        spark, sample_dir, learner=SMALL_GBT_CONFIG
    )
    refreshed_sql = uploads_sql.REFRESH_FEATURES_WITH_UPLOADS
    labels_sql = (
        f"SELECT msisdn, {profiles_sql.BROAD_RULE}::INT AS label FROM ({refreshed_sql})"
    )
    assert_matches_sql(scores_df.select("msisdn", "label"), sample_dir, labels_sql)
    assert f1(scores_df.collect()) > 0.8


def test_blacklist_model_writes_suspect_lists_and_metrics(blacklist_run):
    run, result_df = blacklist_run
    blacklisted_sql = f"SELECT msisdn FROM ({blacklists_sql.STRICT_BLACKLIST})"
    assert_matches_sql(
        result_df.filter("label = 1").select("msisdn"), run.data_dir, blacklisted_sql
    )
    test_rows = held_out(result_df)
    metrics = BLACKLIST_MODEL.metrics(run).read().first()
    assert (metrics.test_size, metrics.f1) == (len(test_rows), f1(test_rows))
    assert metrics.auc > 0.9

    train_suspects, test_suspects = (
        index_by_key(run.table(f"blacklist_model/{split}_suspects").read())
        for split in ("train", "test")
    )
    assert (
        train_suspects.keys()
        == index_by_key(result_df.filter("split = 'train' AND label = 1")).keys()
    )
    expected_scores = {row.msisdn: row.score for row in test_rows if row.prediction}
    assert {key: row.score for key, row in test_suspects.items()} == expected_scores
    assert run.load_model("blacklist_model", Classifier).features == list(
        PROFILE_FEATURES
    )


def test_predictions_use_saved_model(spark, blacklist_run):
    run, result_df = blacklist_run
    predictions_df = scoring.predict_requested_subscribers(
        spark, run.data_dir, run.workspace.reused()
    )
    matched_sql = f"""
        SELECT request_id, msisdn, coalesce(COLUMNS(* EXCLUDE (request_id, msisdn)), 0)::DOUBLE
        FROM ({profiles_sql.LOOKUP_SUBSCRIBERS})
    """
    assert_matches_sql(
        predictions_df.filter("status = 'scored'").drop(
            "status", "verdict", "fraud_pct"
        ),
        run.data_dir,
        matched_sql,
    )

    rows = index_by_key(predictions_df, "request_id").values()
    scores = {row.msisdn: row.score for row in held_out(result_df)}
    assert len(rows) == run.input("lookup_requests").count()
    assert {row.status for row in rows} == {"scored", "empty", "unknown"}
    for row in rows:
        if row.status != "scored":
            assert set(row[3:]) == {None} and (row.status == "empty") == (
                row.msisdn == ""
            )
        elif row.msisdn in scores:
            assert row.fraud_pct == pytest.approx(100 * scores[row.msisdn], abs=0.005)
            assert row.verdict == ("fraud" if scores[row.msisdn] > 0.5 else "normal")


def test_resumed_run_matches_uninterrupted_run(spark, blacklist_run, workspace):
    baseline_run, result_df = blacklist_run
    stages = detection.resumable_detection_run(
        spark, baseline_run.data_dir, workspace, learner=SMALL_GBT_CONFIG
    ).collect()
    assert [(row.stage_no, row.reused) for row in stages] == [
        (stage_no, stage_no <= 3) for stage_no in range(1, 7)
    ]
    row_counts = {row.stage: row.row_count for row in stages}
    assert (
        row_counts["profiles"]
        == row_counts["training_set"] + row_counts["test_scores"]
        == result_df.count()
    )

    resumed_run = Run(spark, baseline_run.data_dir, workspace)
    for get_table in (BLACKLIST_MODEL.test_scores, BLACKLIST_MODEL.metrics):
        assert_same_rows(
            get_table(resumed_run).read().collect(),
            get_table(baseline_run).read().collect(),
        )
    class_balance_dfs = [
        run.table("reports/blacklist_model/class_balance", JSON).read()
        for run in (resumed_run, baseline_run)
    ]
    assert_same_rows(*[df.collect() for df in class_balance_dfs])


def test_default_ensembles_meet_f1_thresholds(spark, large_sample_dir):
    jobs = training.train_on_blacklist_labels, training.retrain_with_feedback
    strict_df, retrained_df = run_concurrently(
        spark, *[partial(job, spark, large_sample_dir) for job in jobs]
    )
    assert f1(held_out(strict_df)) > 0.8
    assert (
        f1(
            retrained_df.filter("split = 'test'").collect(),
            lambda row: row.new_score > 0.5,
        )
        > 0.7
    )


def test_interrupted_stage_is_recomputed(spark, awkward_dir, workspace):
    detection.detection_run(spark, awkward_dir, workspace, stop_after=1)
    spark.range(1).write.parquet(
        f"{workspace.folder}/cell_lists/412-54312/version=000000000-cutshort"
    )
    stages = detection.detection_run(
        spark, awkward_dir, workspace, stop_after=3
    ).collect()
    assert [row[1:] for row in stages[1:]] == [
        ("cell_list", 4, False),
        ("blacklist", 2, False),
    ]
    assert stages[0].reused


@pytest.mark.parametrize("box_size", [20, 40_000])
def test_profiles_and_cell_list_share_single_cdr_scan(
    spark, tmp_path, workspace, written_plans, box_size
):
    """The larger SIM box is a hot key, so its calls are distributed across several tasks."""
    msisdns = [
        None,
        "",
        "twice",
        "twice",
        "called elsewhere",
        "moved",
        "no area",
        "no cell",
    ]
    calls = [
        *make_simbox_calls("box", box_size, **WATCHED_CELL_FIELDS),
        *[call(msisdn, **WATCHED_CELL_FIELDS) for msisdn in msisdns],
        call("called elsewhere", INCOMING),
        call("moved", peer="412-54312", imei="412-54312"),
        call("no area", lac=None, cell_id="54312"),
        call("no cell", lac="412-54312", cell_id=None),
        call("only called", INCOMING, **WATCHED_CELL_FIELDS),
        call("no type", None, **WATCHED_CELL_FIELDS),
    ]
    write_tables(tmp_path, cdr=calls[::2])
    run = Run(spark, write_tables(tmp_path, cdr=calls[1::2]), workspace)
    stages_df = detection.detection_run(spark, run.data_dir, workspace, stop_after=2)
    assert len(written_plans) == 2 and not any(
        "FileScan" in plan or "Aggregate" in plan for plan in written_plans
    )
    assert stages_df.collect() == [
        (1, "profiles", 10, False),
        (2, "cell_list", 5, False),
    ]
    cell_call_counts = dict(run.table("cell_lists/412-54312").read().collect())
    assert cell_call_counts == {
        "box": box_size,
        None: 1,
        "": 1,
        "twice": 2,
        "called elsewhere": 1,
    }
    assert_matches_sql(
        run.table("profiles").read(), run.data_dir, profiles_sql.SUBSCRIBER_FEATURES
    )


def test_empty_stages_are_reported(spark, empty_dir):
    stages_df = detection.detection_run(spark, empty_dir, stop_after=3)
    assert stages_df.dtypes == [
        ("stage_no", "int"),
        ("stage", "string"),
        ("row_count", "bigint"),
        ("reused", "boolean"),
    ]
    assert stages_df.collect() == [
        (1, "profiles", 0, False),
        (2, "cell_list", 0, False),
        (3, "blacklist", 0, False),
    ]


def test_detection_run_raises_on_missing_cdr_table(spark, tmp_path):
    with pytest.raises(MissingTableError, match="'cdr' is missing"):
        detection.detection_run(spark, str(tmp_path))


@pytest.mark.parametrize(("cleared", "deployed"), [(0, "old"), (40, "new")])
def test_retraining_deploys_new_model_only_if_better(
    spark, tmp_path, workspace, model, cleared, deployed
):
    """Call centres match the SIM box rule but have longer calls. The model needs verdicts to separate them."""
    caller_types = {"box": (20, 10), "call centre": (20, 500), "person": (3, 60)}
    calls = [
        record
        for caller_type, (call_count, duration_seconds) in caller_types.items()
        for index in range(40)
        for record in make_simbox_calls(
            f"{caller_type} {index}", call_count, duration_seconds=duration_seconds
        )
    ]
    verdicts = [
        verdict(f"call centre {index}", "false_positive") for index in range(cleared)
    ]
    run = Run(
        spark,
        write_tables(tmp_path, cdr=calls, verdicts=verdicts, review_cases=[]),
        workspace,
    )
    run.save_model(RULE_MODEL.name, model)

    result_df = training.retrain_with_feedback(
        spark, run.data_dir, workspace, learner=SMALL_GBT_CONFIG
    )
    test_rows = result_df.filter("split = 'test'").collect()
    assert {row.deployed for row in test_rows} == {deployed}
    assert f1(test_rows, lambda row: row.new_score > 0.5) == 1
    assert all((row.old_score > 0.5) == row.rule_label for row in test_rows)
    assert result_df.filter(
        "split = 'train' AND coalesce(old_score, new_score) IS NOT NULL"
    ).isEmpty()
    assert run.model_folder(RULE_MODEL.name).latest().number == (deployed == "new")
    assert set(index_by_key(run.table("retraining/metrics", JSON).read(), "model")) == {
        "old",
        "new",
    }

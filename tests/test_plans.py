"""Test the physical plan properties that jobs rely on to scale to very large tables."""

from __future__ import annotations

import re
from functools import partial
from types import SimpleNamespace

import pytest

from callsieve.models import classifier
from callsieve.operators import blacklists
from callsieve.operators.monitoring import call_defects
from callsieve.operators.profiles import PartialProfiles, build_profiles
from callsieve.operators.replay import detection_delays
from callsieve.operators.sequences import build_sequence_profiles
from callsieve.operators.skew import KeySkewEstimate
from callsieve.plans import datasets, evaluation, listings, review, traffic, uploads
from callsieve.plans.run import Run
from callsieve.session import get_shared_dir
from callsieve.sources.scratch import scratch_table
from callsieve.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def calls(spark, sample_dir):
    return read_table(spark, sample_dir, "cdr")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("tables", "busy_keys"), [("sample_dir", 0), ("large_sample_dir", 1)]
)
def test_profiles_shuffle_calls_once_and_use_only_hash_aggregates(
    spark, request, plan_of, tables, busy_keys
):
    calls_df = read_table(spark, request.getfixturevalue(tables), "cdr")
    assert KeySkewEstimate.estimate(calls_df, ["msisdn"]).busy_keys == busy_keys
    nodes = [
        node
        for node in steps(plan_of(build_profiles(calls_df)))
        if node not in ("Project", "Filter")
    ]
    assert nodes[:5] == [
        "Scan",
        "Exchange",
        "Generate",
        "HashAggregate",
        "HashAggregate",
    ]
    assert nodes.count("Scan") == 1
    assert {node for node in nodes if node.endswith("Aggregate")} == {"HashAggregate"}


def test_building_and_merging_partial_profiles_each_shuffle_once(calls, plan_of):
    partials = PartialProfiles()
    nodes = steps(plan_of(partials.of(calls)))
    assert nodes.count("Exchange") == 1 and nodes.index("Exchange") < nodes.index(
        "Generate"
    )
    stored_df = scratch_table(partials.of(calls))
    assert (
        steps(plan_of(partials.profiles(partials.added(stored_df, stored_df)))).count(
            "Exchange"
        )
        == 1
    )


def test_profiles_before_and_after_upload_shuffle_calls_once(
    spark, sample_dir, plan_of, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        uploads,
        "materialize",
        lambda df: materialized_dfs.append(df) or scratch_table(df),
    )
    uploads.get_profiles_before_and_after_upload(
        Run(spark, sample_dir), ["out_calls", "devices"]
    )
    nodes = steps(plan_of(materialized_dfs[-1]))
    assert nodes.count("Exchange") == 1 and nodes.index("Exchange") < nodes.index(
        "Generate"
    )


def test_profiles_prune_unused_columns(calls, plan_of):
    assert "ReadSchema: struct<imei:string,msisdn:string>" in plan_of(
        build_profiles(calls, ["devices"])
    )


def test_cell_blacklist_pushes_down_call_type_filter(calls, plan_of):
    assert re.search(
        r"PushedFilters: .*call_type,mSOriginating",
        plan_of(blacklists.exclusive_cell_subscribers(calls)),
    )


def test_hourly_traffic_aggregates_before_shuffle(spark, sample_dir, plan_of):
    nodes = steps(plan_of(traffic.hourly_traffic(spark, sample_dir)))
    assert (
        nodes.count("Exchange") == 1
        and nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    )


def test_duplicate_count_avoids_map_side_aggregation(calls, plan_of):
    assert steps(plan_of(call_defects(calls)))[:3] == [
        "Scan",
        "Exchange",
        "HashAggregate",
    ]


def test_sequence_profiles_shuffle_once(calls, plan_of):
    assert steps(plan_of(build_sequence_profiles(calls))).count("Exchange") == 1


def test_replay_shuffles_calls_once(calls, plan_of):
    assert steps(plan_of(detection_delays(calls))).count("Exchange") == 1


@pytest.mark.parametrize(
    "job",
    [
        listings.search_blacklist,
        partial(listings.rank_blacklist, page=2),
        datasets.sample_by_class,
    ],
)
def test_pagination_and_sampling_use_top_k_without_global_sort(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        listings.rank_blacklist,
        review.list_cases,
        evaluation.roc_curve,
        evaluation.score_histogram,
    ],
)
def test_plan_has_no_single_partition_cross_join_broadcast_or_python_udf(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BroadcastExchange|EvalPython", plan
    )


def test_medium_training_set_uses_multiple_partitions(spark, monkeypatch):
    partition_counts = []
    monkeypatch.setattr(
        classifier,
        "materialize",
        lambda df: partition_counts.append(df.rdd.getNumPartitions()) or df,
    )
    labelled_df = spark.range(150_000).selectExpr(
        "string(id) AS msisdn", "int(id % 2) AS label", "id % 2 AS calls"
    )
    classifier.Classifier.fit(labelled_df, ["calls"], classifier.BoostedTrees(trees=1))
    assert partition_counts == [3]


def mock_cluster_session(checkpoint_dir):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dir and f"{checkpoint_dir}/app",
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    assert get_shared_dir(mock_cluster_session("hdfs:///scratch")) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session(None))

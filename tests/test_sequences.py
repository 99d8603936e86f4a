from __future__ import annotations

import random

import pytest

from callsieve.functions.calls import INCOMING, OUTGOING
from callsieve.operators.sequences import SEQUENCE_FEATURES, build_sequence_profiles
from callsieve.operators.skew import KeySkewEstimate
from callsieve.plans.run import Run
from callsieve.plans.training import call_sequence_model
from callsieve.sources.formats import JSON
from tests.awkward import make_random_calls
from tests.builders import (
    at,
    index_by_key,
    call,
    make_input_df,
    settings,
    verdict,
    write_tables,
)


def test_transitions_follow_call_time_not_input_order(spark, cluster_like):
    redial = call("a", OUTGOING, "x", call_time=at(seconds=60), duration_seconds=5)
    calls = [
        call(
            "a", INCOMING, "y", call_time=at(days=3), imei="other phone", cell_id=None
        ),
        redial,
        redial,
        call("a", OUTGOING, "x", call_time=at(), duration_seconds=100),
        call(None),
    ]
    profiles = index_by_key(build_sequence_profiles(make_input_df(spark, "cdr", calls)))
    assert (profiles["a"].steps, profiles[None].steps) == (2, 0)
    features = [
        "long_out_then_short_out",
        "short_out_then_in",
        "pause_up_to_60s",
        "pause_longer",
    ]
    features += ["same_peer", "other_peer", "same_cell", "same_device", "other_device"]
    assert {
        col: profiles["a"][col] for col in SEQUENCE_FEATURES if profiles["a"][col]
    } == dict.fromkeys(features, 0.5)


def test_transitions_are_preserved_when_hot_key_spans_partitions(
    spark, cluster_like, monkeypatch
):
    calls_df = make_input_df(spark, "cdr", make_random_calls(random.Random(1), 1500))
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_profiles = index_by_key(build_sequence_profiles(calls_df))
    monkeypatch.setattr("callsieve.operators.skew.BUSY_KEY_ROWS", 1)
    assert KeySkewEstimate.estimate(calls_df, ["msisdn"]).busy_keys
    assert index_by_key(build_sequence_profiles(calls_df)) == single_partition_profiles


def test_model_separates_classes_by_call_order_alone(spark, tmp_path):
    """Both classes have ten outgoing and ten incoming calls over the same timestamps; only the order differs."""
    sequences = {
        "confirmed": [OUTGOING] * 10 + [INCOMING] * 10,
        "false_positive": [OUTGOING, INCOMING] * 10,
    }
    calls = [
        call(f"{status} {i}", call_type, call_time=at(minutes=minute))
        for status, sequence in sequences.items()
        for i in range(30)
        for minute, call_type in enumerate(sequence)
    ]
    verdicts = [
        verdict(f"{status} {i}", status) for status in sequences for i in range(20)
    ]
    rows = call_sequence_model(
        spark, write_tables(tmp_path, cdr=calls, verdicts=verdicts)
    ).collect()
    assert [
        sum(row.split == split for row in rows)
        for split in ("train", "test", "unreviewed")
    ] == [28, 12, 20]
    assert all(row.prediction == row.msisdn.startswith("confirmed") for row in rows)


def test_model_predicts_held_out_verdicts(spark, large_sample_dir, workspace):
    test_rows = (
        call_sequence_model(spark, large_sample_dir, workspace)
        .filter("split = 'test'")
        .collect()
    )
    metrics_df = (
        Run(spark, large_sample_dir, workspace)
        .table("reports/sequence_model/quality", JSON)
        .read()
    )
    metrics = index_by_key(metrics_df, "split")["test"]
    accuracy = sum(row.prediction == row.label for row in test_rows) / len(test_rows)
    assert accuracy == pytest.approx((metrics.tn + metrics.tp) / len(test_rows))
    assert accuracy > 0.85 and metrics.auc > 0.85

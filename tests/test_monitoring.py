"""Edge-case tests for feature drift, revenue loss and known-target matching."""

from __future__ import annotations

import pytest

from callsieve.operators import blacklists, monitoring
from callsieve.plans.monitoring import feature_drift, revenue_at_risk
from callsieve.sources.tables import read_table, create_small_df
from tests.builders import at, make_simbox_calls, call, make_input_df, write_tables


def test_single_stale_record_does_not_change_drift_severity(
    spark, sample_dir, tmp_path
):
    read_table(spark, sample_dir, "cdr").write.parquet(str(tmp_path / "cdr.parquet"))
    stale_dir = write_tables(tmp_path, cdr=[call("stray", call_time=at(days=-400))])
    before_df, after_df = (
        feature_drift(spark, path).select("feature", "drift")
        for path in (sample_dir, stale_dir)
    )
    severities = dict(before_df.collect())
    assert len(severities) == 16 and dict(after_df.collect()) == severities


def test_call_defects_counts_heavily_duplicated_records(spark):
    duplicates_df = (
        spark.range(60_000)
        .crossJoin(make_input_df(spark, "cdr", [call(None)]))
        .drop("id")
    )
    stats = monitoring.call_defects(
        duplicates_df.unionByName(
            make_input_df(spark, "cdr", make_simbox_calls("a", 5) * 2)
        )
    ).first()
    assert (stats.records, stats.repeats, stats.missing_subscriber) == (
        60_010,
        60_004,
        60_000,
    )


def test_drift_is_detected_in_both_directions(spark):
    baseline = spark.range(500).selectExpr(
        "100 AS falls", "100 AS rises", "if(id < 9, 0, 100) AS sinks", "id AS stays"
    )
    current = spark.range(500).selectExpr(
        "1 AS falls", "200 AS rises", "if(id < 9, 0, 1) AS sinks", "id AS stays"
    )
    severities = dict(
        monitoring.feature_drift(baseline, current, baseline.columns)
        .select("feature", "drift")
        .collect()
    )
    assert severities == {
        "falls": "major",
        "rises": "major",
        "sinks": "major",
        "stays": "none",
    }


def test_negative_durations_do_not_reduce_estimated_loss(spark, tmp_path):
    calls = [
        *make_simbox_calls("box", 20),
        call("box", duration_seconds=-6000, call_time=at(days=1)),
    ]
    row = revenue_at_risk(
        spark, write_tables(tmp_path, cdr=calls, verdicts=[]), loss_per_minute=0.5
    ).first()
    assert (row.out_minutes, row.estimated_loss, row.loss_per_day) == pytest.approx(
        (20, 10, 5)
    )


def test_findings_count_malformed_targets_and_ignore_public_numbers(spark):
    public_calls = [
        call(f"person {i}", peer=peer)
        for i in range(30)
        for peer in ("+100", "555", "")
    ]
    peers_by_caller = {
        "box": ["+1", "+2"],
        "unlisted": ["+2", "+3"],
        "friend": ["+3", "+100"],
    }
    calls = public_calls + [
        call(msisdn, peer=peer)
        for msisdn, peers in peers_by_caller.items()
        for peer in peers
    ]
    targets = [
        {"called_number": number}
        for number in ("1", " +2\t", "+3", "+3", "+100", "555", "", None)
    ]
    suspects_df = create_small_df(spark, [("box",), ("person 1",)], "msisdn STRING")
    input_dfs = make_input_df(spark, "cdr", calls), make_input_df(
        spark, "known_targets", targets
    )
    findings = dict(
        blacklists.known_target_callers(*input_dfs, suspects_df)
        .select("msisdn", "finding")
        .collect()
    )
    incidental_findings = {f"person {i}": "incidental" for i in range(30)}
    assert findings == {
        "box": "corroborated",
        "unlisted": "new_lead",
        "friend": "incidental",
        **incidental_findings,
    }


def test_calls_to_high_traffic_targets_are_reported_separately(spark):
    calls = [call(f"sim {i}", peer="+1") for i in range(26) for _ in range(2)]
    calls += [call(f"sim {i}", peer="+2") for i in range(25)] + [
        call("stranger", peer="+3")
    ]
    input_dfs = make_input_df(spark, "cdr", calls), make_input_df(
        spark, "known_targets", [{"called_number": n} for n in ("+1", "+2")]
    )
    rows = blacklists.known_target_callers(
        *input_dfs, create_small_df(spark, [("sim 0",)], "msisdn STRING")
    ).collect()
    actual = {
        row.msisdn: (row.target_calls, row.targets_called, row.finding) for row in rows
    }
    assert actual == {
        **{f"sim {i}": (1, 1, "incidental") for i in range(25)},
        "sim 25": (0, 0, "incidental"),
    }
    assert {row.busy_target_calls for row in rows} == {2}

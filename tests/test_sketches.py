"""Compare each approximate aggregation with its exact result."""

from __future__ import annotations

import pytest

from callsieve.operators import sketches
from callsieve.operators.evaluation import Evaluation
from callsieve.operators.profiles import OUTLIER_FEATURES
from callsieve.plans import (
    evaluation,
    evaluation_sql,
    outliers,
    profiles,
    profiles_sql,
    traffic,
)
from tests.builders import index_by_key
from tests.comparison import run_sql

ESTIMATED_FEATURES = ["out_peers", "in_peers", "locations", "devices", "active_hours"]


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, sql):
    return run_sql(data_dir, sql)[1]


def is_close(estimate, count):
    return abs(estimate - count) <= max(2, 0.05 * count) and (estimate == 0) == (
        count == 0
    )


def test_approx_subscriber_features_within_tolerance(spark, data_dir):
    estimates = index_by_key(profiles.approx_subscriber_features(spark, data_dir))
    columns = ", ".join(["msisdn", "out_calls", "in_calls", *ESTIMATED_FEATURES])
    exact_rows = query_exact_rows(
        data_dir, f"SELECT {columns} FROM ({profiles_sql.SUBSCRIBER_FEATURES})"
    )
    assert len(estimates) == len(exact_rows)
    for msisdn, out_calls, in_calls, *counts in exact_rows:
        row = estimates[msisdn]
        assert (row.out_calls, row.in_calls) == (out_calls, in_calls)
        assert all(
            is_close(row[name], count)
            for name, count in zip(ESTIMATED_FEATURES, counts)
        )
        assert row.out_diversity == (
            min(100, 100 * row.out_peers / out_calls) if out_calls else None
        )


def test_approx_daily_reach_within_tolerance(spark, data_dir):
    estimates = index_by_key(traffic.approx_daily_reach(spark, data_dir), "call_date")
    count_exprs = "count(*), count(DISTINCT msisdn), count(DISTINCT imei), count(DISTINCT called_number)"
    exact_rows = query_exact_rows(
        data_dir,
        f"SELECT call_time::DATE AS call_date, {count_exprs} FROM cdr GROUP BY ROLLUP (call_date)",
    )
    assert len(estimates) == len(exact_rows)
    for date, call_count, *distinct_counts in exact_rows:
        row = estimates[date]
        assert (row.is_total, row.calls) == (date is None, call_count)
        assert all(map(is_close, row[3:], distinct_counts))


def test_approx_quartiles_within_tolerance(spark, data_dir):
    estimates = index_by_key(
        outliers.approx_feature_quartiles(spark, data_dir), "feature"
    )
    exact_rows = query_exact_rows(
        data_dir,
        f"SELECT coalesce(COLUMNS(* EXCLUDE msisdn), 0) FROM ({profiles_sql.OUTLIER_FEATURES})",
    )
    assert len(estimates) == (len(OUTLIER_FEATURES) if exact_rows else 0)
    for feature, values in zip(OUTLIER_FEATURES, zip(*exact_rows)):
        row, size = estimates[feature], len(values)
        for quantile, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * size + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * size - 1
            )
        assert (row.low_fence, row.high_fence) == (
            row.q1 - 1.5 * (row.q3 - row.q1),
            row.q3 + 1.5 * (row.q3 - row.q1),
        )
        assert row.outside == sum(
            not row.low_fence - 1e-9 <= value <= row.high_fence + 1e-9
            for value in values
        )
        assert row.subscribers == size


def test_approx_auc_within_tolerance(spark, data_dir):
    estimates = index_by_key(evaluation.approx_roc_auc(spark, data_dir), "run_name")
    columns = "run_name, test_positives, test_size - test_positives, auc"
    exact_rows = query_exact_rows(
        data_dir, f"SELECT {columns} FROM ({evaluation_sql.METRICS_RECORD})"
    )
    assert len(estimates) == len(exact_rows)
    for run_name, *metrics in exact_rows:
        assert list(estimates[run_name][1:]) == pytest.approx(metrics, abs=0.002)


@pytest.mark.parametrize(
    "crowding",
    ["{} * 1e-12", "1 - (1 - {}) * 1e-12", "0.5 + {} * 1e-9", "round({}, 1)"],
)
def test_approx_auc_handles_tightly_clustered_scores(spark, crowding):
    score_expr = crowding.format("pow(rand(1), if(id % 20 = 0, 0.5, 2))")
    scores_df = spark.range(100_000).selectExpr(
        "'run' AS run_name", "int(id % 20 = 0) AS label", f"{score_expr} AS score"
    )
    assert sketches.approx_auc(scores_df).first().auc == pytest.approx(
        Evaluation(scores_df).summary().first().auc, abs=0.002
    )

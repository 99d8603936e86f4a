"""Test that the separate code path for hot keys does not change aggregation or join results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, hour

from callsieve.operators.aggregation import DistinctCount, Total, aggregate
from callsieve.operators.cohort import Cohort
from callsieve.operators.joins import salted_lookup
from callsieve.operators.profiles import PartialProfiles
from callsieve.operators.skew import KeySkewEstimate
from callsieve.operators.traffic import aggregate_hourly_traffic
from callsieve.plans import (
    blacklists,
    blacklists_sql,
    profiles,
    profiles_sql,
    traffic_sql,
)
from callsieve.plans.run import Run
from tests.builders import COALESCE_PARTITIONS_CONF, settings
from tests.comparison import assert_matches_sql, assert_same_rows, max_partition_size

pytestmark = pytest.mark.usefixtures("cluster_like")

NUM_ROWS = 180_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 499) END"
    return spark.range(NUM_ROWS).selectExpr(
        "id", f"{key_expr} AS key", "nullif(pmod(hash(id), 30000), 7) AS value"
    )


def test_detects_hot_keys(rows):
    skew = KeySkewEstimate.estimate(rows, ["key"])
    assert {
        row.key for row in rows.filter(skew.is_busy).select("key").distinct().collect()
    } == {"hot", None}
    assert skew.rows == pytest.approx(NUM_ROWS, rel=0.15)


def test_detects_hot_key_by_row_count_with_few_partitions(spark):
    """The hot key has 300,000 rows, only 2% of the total. A second key with 60,000 rows is not hot."""
    large_df = spark.range(15_000_000).selectExpr(
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        skew = KeySkewEstimate.estimate(large_df, ["key"])
    assert [row.key for row in large_df.filter(skew.is_busy).distinct().collect()] == [
        -1
    ]


def test_aggregate_matches_builtin_aggregations(rows):
    measures = {
        "amount": Total("value"),
        "lowest": Total("value", fold="min"),
        "different": DistinctCount("value"),
        "on_odd_rows": DistinctCount("value", mark="id % 2"),
        "pairs": DistinctCount("value % 50", mark="shiftleft(1, int(id % 7))"),
    }
    expected_df = rows.groupBy("key").agg(
        F.sum("value"),
        F.min("value"),
        count_distinct("value"),
        expr("count(DISTINCT if(id % 2 = 1, value, NULL))"),
        expr("count(DISTINCT value % 50, id % 7)"),
    )
    assert_same_rows(
        aggregate(rows, ["key"], measures).collect(), expected_df.collect()
    )


def test_partitions_stay_small_with_coalescing_enabled(spark):
    large_df = spark.range(1_000_000).selectExpr("id AS key", "id % 3 AS value")
    with settings(spark, COALESCE_PARTITIONS_CONF):
        assert (
            max_partition_size(
                aggregate(large_df, ["key"], {"different": DistinctCount("value")})
            )
            < 250_000
        )


def test_profiles_match_sql_with_high_volume_service_number(spark, large_sample_dir):
    result_df = profiles.subscriber_features(spark, large_sample_dir)
    assert_matches_sql(result_df, large_sample_dir, profiles_sql.SUBSCRIBER_FEATURES)


def test_detection_delay_matches_sql_with_hot_keys(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("callsieve.operators.skew.BUSY_KEY_ROWS", 1)
    assert KeySkewEstimate.estimate(
        Run(spark, sample_dir).calls(), ["msisdn"]
    ).busy_keys
    assert_matches_sql(
        blacklists.detection_delay(spark, sample_dir),
        sample_dir,
        blacklists_sql.DETECTION_DELAY,
    )


def test_detection_delay_partition_count_scales_with_input(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("callsieve.operators.aggregation._ROWS_PER_TASK", 2000)
    with settings(spark, COALESCE_PARTITIONS_CONF):
        delays_df = blacklists.detection_delay(spark, sample_dir)
        assert (
            delays_df.rdd.getNumPartitions()
            >= Run(spark, sample_dir).calls().count() / 2500
        )
        assert_matches_sql(delays_df, sample_dir, blacklists_sql.DETECTION_DELAY)


def test_merged_partial_profiles_match_sql_with_hot_keys(
    spark, sample_dir, monkeypatch
):
    skew = KeySkewEstimate(
        rows=NUM_ROWS,
        busy_keys=1,
        is_busy=expr("msisdn IS NULL OR hash(msisdn) % 2 = 0"),
    )
    monkeypatch.setattr(KeySkewEstimate, "estimate", lambda *_: skew)
    calls_df = Run(spark, sample_dir).calls()
    partials = PartialProfiles()
    is_morning = hour("call_time") < 12
    merged_df = partials.added(
        partials.of(calls_df.filter(is_morning)),
        partials.of(calls_df.filter(~is_morning)),
    )
    assert_matches_sql(
        partials.profiles(merged_df), sample_dir, profiles_sql.SUBSCRIBER_FEATURES
    )


def test_hourly_traffic_matches_sql_when_cohort_exceeds_broadcast_limit(
    spark, awkward_dir
):
    run = Run(spark, awkward_dir)
    suspects = Cohort(
        blacklists.get_blacklisted_profiles(run, blacklists.BROAD),
        max_broadcast_bytes=0,
    )
    assert_matches_sql(
        aggregate_hourly_traffic(run.calls(), suspects),
        awkward_dir,
        traffic_sql.HOURLY_TRAFFIC,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_key(rows, how):
    lookup_df = rows.filter("key <> '1'").groupBy("key").count()
    joined_df = salted_lookup(rows, lookup_df, "key", spread_by="id", how=how)
    expected_df = rows.join(lookup_df, "key", how)
    assert (
        joined_df.exceptAll(expected_df).isEmpty()
        and joined_df.count() == expected_df.count()
    )
    assert max_partition_size(joined_df.filter("count > 0")) < NUM_ROWS / 5

from __future__ import annotations

import pytest

from callsieve.functions.calls import INCOMING, OUTGOING
from callsieve.operators.cohort import Cohort
from callsieve.operators.profiles import (
    BASIC_FEATURES,
    PROFILE_FEATURES,
    build_profiles,
    clean_features,
)
from tests.builders import WATCHED_CELL_FIELDS, at, index_by_key, call, make_input_df
from tests.comparison import assert_same_rows

CALLS = [
    call(
        "a",
        OUTGOING,
        "x",
        call_time=at(hours=10, minutes=5),
        imei="d1",
        duration_seconds=10,
        **WATCHED_CELL_FIELDS,
    ),
    call(
        "a",
        OUTGOING,
        "x",
        call_time=at(hours=10, minutes=55),
        imei="d1",
        duration_seconds=30,
        **WATCHED_CELL_FIELDS,
    ),
    call(
        "a",
        OUTGOING,
        "y",
        call_time=at(days=1, hours=10),
        imei="d2",
        duration_seconds=None,
        **WATCHED_CELL_FIELDS,
    ),
    call(
        "a",
        INCOMING,
        "x",
        call_time=at(days=1, hours=11),
        imei="d2",
        duration_seconds=0,
        cell_id="54312",
    ),
    call(
        "a",
        "callForwarding",
        "w",
        call_time=at(days=2, hours=9),
        imei="d3",
        duration_seconds=100,
        lac="102",
    ),
    call("b", INCOMING, "x", duration_seconds=29),
    call(None, OUTGOING, "x", call_time=at(hours=8), duration_seconds=5),
    call(
        None,
        OUTGOING,
        None,
        call_time=at(hours=9),
        imei=None,
        lac=None,
        duration_seconds=6,
    ),
    call("", "sms", "x", duration_seconds=None),
]


@pytest.fixture
def calls(spark):
    return make_input_df(spark, "cdr", CALLS)


def test_directional_profile(calls):
    assert_same_rows(
        build_profiles(calls).collect(),
        [
            ("a", 3, 1, 40, 0, 20.0, 0.0, 66.67, 100.0, 3, 1, 1, 2, 3, 2, 1, 3),
            ("b", 0, 1, 0, 29, None, 29.0, None, 100.0, 1, 0, 1, 0, 1, 0, 1, 1),
            (None, 2, 0, 11, 0, 5.5, None, 50.0, None, 1, 1, 0, 2, 1, 1, 0, 1),
            ("", 0, 0, 0, 0, None, None, None, None, 1, 0, 0, 0, 1, 0, 0, 1),
        ],
    )


def test_basic_profile_counts_every_call_type(calls):
    profile = index_by_key(build_profiles(calls, BASIC_FEATURES))["a"]
    assert tuple(profile) == ("a", 5, 140, 35.0, 40.0, 4, 3, 2, 3, 3, 1.67, 46.92, 60.0)


@pytest.mark.parametrize(
    "feature", ["out_calls", "in_diversity", "out_locations", "active_hours"]
)
def test_single_feature_matches_full_profile(calls, feature):
    expected = build_profiles(calls).select("msisdn", feature)
    assert_same_rows(build_profiles(calls, [feature]).collect(), expected.collect())


def test_clean_features_is_idempotent(calls):
    cleaned_df = clean_features(build_profiles(calls), PROFILE_FEATURES)
    assert index_by_key(cleaned_df)["b"].out_diversity == 0
    assert_same_rows(
        clean_features(cleaned_df, PROFILE_FEATURES).collect(), cleaned_df.collect()
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_cohort_profiles_match_with_and_without_broadcast(
    spark, calls, max_broadcast_bytes
):
    cohort = Cohort(
        make_input_df(spark, "cdr", [call("a"), call("a"), call(None), call("absent")]),
        max_broadcast_bytes,
    )
    all_profiles = index_by_key(build_profiles(calls))
    assert index_by_key(cohort.profiles(calls, PROFILE_FEATURES)) == {
        "a": all_profiles["a"],
        None: all_profiles[None],
    }

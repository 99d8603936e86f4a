"""Boundary tests: each rule matches a profile at its thresholds and rejects it when one feature just misses."""

from __future__ import annotations

import pytest

from callsieve.operators import rules
from callsieve.sources.tables import create_small_df

BOUNDARY_CASES = [
    (
        rules.BypassRule(),
        {"out_diversity": (100, 99.99), "in_duration": (0, 1), "out_calls": (30, 29)},
        {},
    ),
    (rules.DeviceRotationRule(), {"devices": (3, 2), "out_calls": (3, 2)}, {}),
    (
        rules.FixedLocationRule(),
        {"locations": (3, 4), "out_diversity": (85, 84.99), "out_calls": (15, 14)},
        {},
    ),
    (
        rules.BurstRule(),
        {"active_hours": (3, 4), "out_diversity": (100, 99.99), "out_calls": (7, 6)},
        {},
    ),
    (rules.OffnetRule(), {"out_diversity": (95, 94.99), "in_calls": (15, 14)}, {}),
    (
        rules.BroadRule(),
        {"out_calls": (15, 14), "out_diversity": (85, 84.99)},
        {"devices": 2, "locations": 4},
    ),
    (
        rules.BroadRule(),
        {"out_calls": (15, 14), "devices": (3, 2)},
        {"out_diversity": 10, "locations": 4},
    ),
    (
        rules.BroadRule(),
        {"out_calls": (15, 14), "locations": (3, 4)},
        {"out_diversity": 10, "devices": 1},
    ),
    (
        rules.BroadRule(min_calls=2),
        {"out_calls": (2, 1)},
        {"out_diversity": 100, "devices": 1, "locations": 9},
    ),
    (
        rules.StrictRule(),
        {"out_calls": (3, 2), "out_diversity": (90, 89.99)},
        {"out_peers": 3, "locations": 4},
    ),
    (
        rules.StrictRule(),
        {"out_peers": (50_000, 49_999), "locations": (3, 4)},
        {"out_calls": 1e5, "out_diversity": 50},
    ),
    (rules.VolumeRule(), {"calls": (51, 50)}, {}),
    (
        rules.ShortCallRule(),
        {"calls": (51, 50), "avg_duration": (29.99, 30), "devices": (3, 2)},
        {"calls_per_day": 1},
    ),
    (
        rules.ShortCallRule(per_day=True),
        {"calls_per_day": (50.01, 50)},
        {"calls": 99, "avg_duration": 1, "devices": 3},
    ),
    (
        rules.VoteRule(),
        {"calls": (51, 50), "cells": (3, 4)},
        {"short_call_pct": 60, "devices": 1, "calls_per_day": 20},
    ),
    (
        rules.VoteRule(min_votes=3),
        {
            "short_call_pct": (60.01, 60),
            "devices": (2, 1),
            "calls_per_day": (20.01, 20),
        },
        {"calls": 50, "cells": 4},
    ),
]


@pytest.mark.parametrize(
    ("rule", "edges", "others"),
    BOUNDARY_CASES,
    ids=[rule.name for rule, *_ in BOUNDARY_CASES],
)
def test_thresholds(spark, rule, edges, others):
    matching = {
        **others,
        **{feature: passing for feature, (passing, _) in edges.items()},
    }
    non_matching = [
        {**matching, feature: value}
        for feature, (_, failing) in edges.items()
        for value in (failing, None)
    ]
    schema = ", ".join(
        ["msisdn STRING", *[f"{feature} DOUBLE" for feature in rule.features]]
    )
    rows = [
        ("a", *[profile[feature] for feature in rule.features])
        for profile in [matching, *non_matching]
    ]
    matches = [
        row[0]
        for row in create_small_df(spark, rows, schema).select(rule.matches()).collect()
    ]
    assert matches == [True] + [False] * len(non_matching)

"""Tests for device-sharing analysis on graphs with long chains and high-degree nodes."""

from __future__ import annotations

import random

import pytest

from callsieve.operators import devices
from callsieve.plans import devices_sql
from callsieve.plans.devices import device_sharing_groups
from callsieve.sources.tables import read_table, create_small_df
from tests.builders import index_by_key, call, verdict, write_tables
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def tangle_dir(tmp_path_factory):
    """Write a random device-sharing graph over 300 SIMs, a third of which also share one cloned IMEI."""
    rng = random.Random(5)
    calls = [
        call(f"sim {rng.randrange(300)}", imei=f"module {rng.randrange(400)}")
        for _ in range(330)
    ]
    calls += [call(f"sim {i}", imei="cloned") for i in range(100)]
    verdicts = [
        verdict(msisdn)
        for msisdn in rng.sample(sorted({record["msisdn"] for record in calls}), 25)
    ]
    return write_tables(tmp_path_factory.mktemp("tangle"), cdr=calls, verdicts=verdicts)


def make_device_chain_df(spark, length):
    rows = [
        (f"sim {i:05d}", f"module {i + offset}")
        for i in range(length)
        for offset in (0, 1)
    ]
    return create_small_df(spark, rows, "msisdn STRING, imei STRING")


def make_msisdn_df(spark, *msisdns):
    return create_small_df(spark, [(msisdn,) for msisdn in msisdns], "msisdn STRING")


def test_groups_match_reference_sql_on_random_graph(spark, cluster_like, tangle_dir):
    assert_matches_sql(
        device_sharing_groups(spark, tangle_dir),
        tangle_dir,
        devices_sql.DEVICE_SHARING_GROUPS,
    )


def test_hops_match_reference_sql_on_random_graph(spark, tangle_dir):
    edges_df = devices.device_links(read_table(spark, tangle_dir, "cdr"))
    result_df = devices.hops_to_nearest_source(
        edges_df, read_table(spark, tangle_dir, "verdicts")
    )
    result_df = result_df.withColumnRenamed("nearest", "nearest_confirmed")
    assert_matches_sql(result_df, tangle_dir, devices_sql.HOPS_FROM_CONFIRMED_FRAUD)


def test_long_chain_forms_single_group(spark):
    members = devices.device_groups(
        make_device_chain_df(spark, 2000), make_msisdn_df(spark, "sim 00007")
    ).collect()
    assert len(members) == 2000
    assert {row[1:] for row in members} == {("sim 00000", 2000, 2001, 1)}


def test_traverses_entire_chain_and_breaks_ties_by_smallest_source(spark):
    actual = index_by_key(
        devices.hops_to_nearest_source(
            make_device_chain_df(spark, 3000),
            make_msisdn_df(spark, "sim 00010", "sim 00000"),
        )
    )
    assert len(actual) == 3000
    assert actual["sim 00005"][1:] == (5, "sim 00000")
    assert actual["sim 02999"][1:] == (2989, "sim 00010")


def test_counts_hops_on_long_chain_attached_to_cloned_device(spark):
    clones = [(f"phone {i}", "module 0") for i in range(3000)]
    edges_df = make_device_chain_df(spark, 300).union(
        create_small_df(spark, clones, "msisdn STRING, imei STRING")
    )
    actual = index_by_key(
        devices.hops_to_nearest_source(
            edges_df, make_msisdn_df(spark, "sim 00299", "alone")
        )
    )
    expected = {f"sim {i:05d}": 299 - i for i in range(300)} | {
        msisdn: 300 for msisdn, _ in clones
    }
    assert {msisdn: row.hops for msisdn, row in actual.items()} == expected | {
        "alone": 0
    }

from __future__ import annotations

import numpy as np
import pytest

from callsieve.operators.clustering import DensityParams, density_clusters
from callsieve.plans import outliers
from callsieve.sources.tables import create_small_df
from tests.builders import call, write_tables
from tests.comparison import assert_same_rows


def test_constant_features_across_partitions_produce_no_outliers(
    spark, cluster_like, tmp_path
):
    calls = [
        call(f"sim {i}", duration_seconds=seconds)
        for i in range(777)
        for seconds in (10, 10, 66)
    ]
    data_dir = write_tables(tmp_path, cdr=calls)
    assert {
        value
        for row in outliers.standardize_features(spark, data_dir).collect()
        for value in row[1:]
    } == {0}
    assert {
        row.z_count for row in outliers.zscore_outliers(spark, data_dir).collect()
    } == {0}
    assert outliers.abnormal_features(spark, data_dir).isEmpty()
    assert [
        row.r for row in outliers.feature_correlation(spark, data_dir).collect()
    ] == [None] * 169


def brute_force_clusters(msisdns, points, density):
    adjacency = density.covers(*np.moveaxis(points[:, None] - points, -1, 0))
    core_mask = adjacency.sum(axis=1) >= density.min_neighbours
    noise_label = len(msisdns)
    labels = np.where(core_mask, np.arange(noise_label), noise_label)
    while (
        (new_labels := np.where(adjacency & core_mask, labels, noise_label).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    for msisdn, is_core, label in zip(msisdns, core_mask, labels):
        if label == noise_label:
            yield msisdn, "noise", None, None
        else:
            yield msisdn, "core" if is_core else "border", msisdns[label], int(
                (labels == label).sum()
            )


@pytest.mark.parametrize(
    "density",
    [DensityParams(), DensityParams(1, 2.5, devices=3, min_neighbours=4)],
    ids=str,
)
def test_density_clusters_match_brute_force(spark, density):
    """Cover random points near the density threshold and duplicate points at and just beyond each axis's radius."""
    random_points = np.random.default_rng(3).integers(
        [0, 0, 0], [3500, 10_000, 4], (1400, 3)
    )
    x, y, z = density.reach
    offsets = [
        (0, 0, 0),
        (x, 0, 0),
        (x + 1, 0, 0),
        (0, y, 0),
        (0, y + 1, 0),
        (0, 0, z),
        (1, 0, z),
    ]
    offsets += [(3 * x // 5, 4 * y // 5, 0)]
    points = np.vstack(
        [
            random_points,
            np.repeat(np.cumsum(offsets, axis=0) + [9000, 0, 0], 10, axis=0),
        ]
    )
    msisdns = [f"sim {i:04d}" for i in range(len(points))]
    rows = [
        (msisdn, a / 100, b / 100, c)
        for msisdn, (a, b, c) in zip(msisdns, points.tolist())
    ]
    profiles_df = create_small_df(
        spark,
        rows,
        "msisdn STRING, calls_per_day DOUBLE, out_call_pct DOUBLE, devices BIGINT",
    )

    actual = (
        density_clusters(profiles_df, density)
        .select("msisdn", "role", "cluster_key", "cluster_size")
        .collect()
    )
    assert_same_rows(actual, brute_force_clusters(msisdns, points, density))
    assert len({row.cluster_key for row in actual}) > 10 and {
        row.role for row in actual
    } == {"core", "border", "noise"}

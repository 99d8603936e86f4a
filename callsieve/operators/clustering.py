"""Exact grid-based density clustering (DBSCAN) of subscribers, following Gan and Tao (SIGMOD 2015).

Subscribers with identical feature values are collapsed into one weighted point. Cells are sized so that all
points in a cell are neighbours: every point in a dense cell is a core point without any distance check, and
clusters are built by merging cells. This avoids pairwise comparisons within dense regions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit, struct

from callsieve.functions.arithmetic import to_hundredths
from callsieve.operators.graph import connected_components
from callsieve.operators.joins import salted_lookup
from callsieve.sources.scratch import scratch_table

CLUSTERED_FEATURES = ("calls_per_day", "out_call_pct", "devices")

# x and y are the first two features in hundredths; z is the third, unscaled. Each cell spans a single z value.
_POINT = ["x", "y", "z"]
_CELL = ["column", "row", "z"]

Offset = tuple[int, int, int]


@dataclass(frozen=True)
class DensityParams:
    """DBSCAN parameters: the neighbourhood ellipsoid's radius per feature, and ``min_neighbours`` for a core point."""

    calls_per_day: float = 2
    out_call_pct: float = 5
    devices: int = 2
    min_neighbours: int = 10

    @property
    def reach(self) -> tuple[int, int, int]:
        return (
            round(100 * self.calls_per_day),
            round(100 * self.out_call_pct),
            self.devices,
        )

    @property
    def sides(self) -> tuple[int, int]:
        """Cell side lengths. Points in the same column and row are neighbours if z differs by less than ``devices``."""
        slack = self.devices**2 - (self.devices - 1) ** 2
        return tuple(
            math.isqrt(radius**2 * slack // (2 * self.devices**2)) + 1
            for radius in self.reach[:2]
        )

    def covers(self, *deltas: Column | int) -> Column | bool:
        """Check whether points separated by ``deltas`` are neighbours, using exact integer arithmetic."""
        common_radius = math.lcm(*self.reach)
        scaled = [
            delta * (common_radius // radius)
            for delta, radius in zip(deltas, self.reach)
        ]
        return sum(delta * delta for delta in scaled) <= common_radius**2

    def offsets(self) -> list[Offset]:
        """Return the offsets from a cell to every cell that may contain neighbours of its points, including itself."""
        sides = (*self.sides, 1)
        axis_ranges = [
            range(-(radius // side) - 1, radius // side + 2)
            for radius, side in zip(self.reach, sides)
        ]

        def min_axis_distances(offset: Offset) -> list[int]:
            return [
                (abs(step) - 1) * side + 1 if step else 0
                for step, side in zip(offset, sides)
            ]

        return [
            offset
            for offset in product(*axis_ranges)
            if self.covers(*min_axis_distances(offset))
        ]


def density_clusters(
    profiles: DataFrame, params: DensityParams = DensityParams()
) -> DataFrame:
    """Assign each subscriber a ``role`` (``core``, ``border`` or ``noise``), a cluster key and a cluster size.

    The key is the smallest MSISDN among the cluster's core subscribers. A border subscriber is assigned to
    the neighbouring cluster with the smallest key.
    """
    subscribers = profiles.select("msisdn", *CLUSTERED_FEATURES).withColumn(
        "point", _feature_point()
    )
    points = scratch_table(
        subscribers.groupBy("point.x", "point.y", "point.z")
        .agg(count("*").alias("weight"), F.min("msisdn").alias("first"))
        .withColumns(
            {
                cell: floor(col(axis) / side)
                for cell, axis, side in zip(_CELL, _POINT, params.sides)
            }
        )
    )
    sparse_cells = (
        points.groupBy(*_CELL)
        .agg(F.sum("weight").alias("filled"))
        .filter(col("filled") < params.min_neighbours)
    )
    # Sparse cells contain few points, which bounds the number of pairs any point can appear in.
    pairs = scratch_table(
        _join_neighbours(
            points.join(sparse_cells, _CELL, "left_semi"),
            points,
            params.offsets(),
            params,
        )
    )
    neighbour_counts = pairs.groupBy(*_POINT).agg(
        F.sum("other.weight").alias("neighbours")
    )
    non_cores = scratch_table(
        neighbour_counts.filter(col("neighbours") < params.min_neighbours)
    )
    cores = scratch_table(
        _with_cluster_keys(
            scratch_table(points.join(non_cores, _POINT, "left_anti")), params
        )
    )

    cluster_keys = cores.select(struct(*_POINT).alias("neighbour"), "cluster_key")
    borders = (
        pairs.join(non_cores, _POINT, "left_semi")
        .withColumn("neighbour", struct("other.x", "other.y", "other.z"))
        .join(cluster_keys, "neighbour")
        .groupBy(*_POINT, "weight")
        .agg(F.min("cluster_key").alias("cluster_key"))
    )
    columns = struct(*_POINT).alias("point"), "weight", "cluster_key"
    members = cores.select(*columns, lit("core").alias("role")).union(
        borders.select(*columns, lit("border"))
    )
    members = scratch_table(members)
    cluster_sizes = members.groupBy("cluster_key").agg(
        F.sum("weight").alias("cluster_size")
    )
    assignments = salted_lookup(
        members, cluster_sizes, "cluster_key", spread_by="point"
    )
    result = salted_lookup(
        subscribers, assignments, "point", spread_by="msisdn", how="left"
    ).fillna({"role": "noise"})
    return result.select(
        "msisdn", *CLUSTERED_FEATURES, "role", "cluster_key", "cluster_size"
    )


def _feature_point() -> Column:
    values = (
        to_hundredths("calls_per_day"),
        to_hundredths("out_call_pct"),
        col("devices"),
    )
    return struct(*[value.alias(axis) for axis, value in zip(_POINT, values)])


def _join_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    offsets: Sequence[Offset],
    params: DensityParams,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join each point to its neighbours (as ``other``) in the cells at ``offsets``, also matching on ``extra_keys``."""
    step = col("step")
    join_key = struct(
        *[(col(name) + step[i]).alias(name) for i, name in enumerate(_CELL)],
        *extra_keys,
    )
    probes = points.withColumn(
        "step", explode(lit([list(offset) for offset in offsets]))
    ).withColumn("at", join_key)
    pairs = probes.join(
        candidates.select(
            struct(*_CELL, *extra_keys).alias("at"), struct("*").alias("other")
        ),
        "at",
    )
    return pairs.filter(
        params.covers(*[col(axis) - col("other")[axis] for axis in _POINT])
    ).drop("step", "at")


def _with_cluster_keys(cores: DataFrame, params: DensityParams) -> DataFrame:
    """Connect cells with neighbouring core points and add each component's smallest MSISDN as ``cluster_key``.

    For cells offset in x or y, only the facing boundary points along that axis can form the closest pair.
    Cells offset only in z are always connected below the z radius; at the radius, two points must share x and y.
    """

    def boundary_points(axis: str, agg_func: Callable[[str], Column]) -> DataFrame:
        return cores.groupBy(*_CELL, "y" if axis == "x" else "x").agg(
            agg_func(axis).alias(axis)
        )

    cells = cores.groupBy(*_CELL).agg(
        *[F.min(name).alias(name) for name in ("x", "y", "first")]
    )
    offsets = params.offsets()
    join_specs = [
        (
            boundary_points("x", F.max),
            boundary_points("x", F.min),
            [step for step in offsets if step[0] > 0],
            (),
        ),
        (
            boundary_points("y", F.max),
            boundary_points("y", F.min),
            [step for step in offsets if step[0] == 0 < step[1]],
            (),
        ),
        (cells, cells, [(0, 0, dz) for dz in range(params.devices)], ()),
        (cores, cores, [(0, 0, params.devices)], ("x", "y")),
    ]
    endpoints = struct(*_CELL).alias("a"), struct(
        *[f"other.{part}" for part in _CELL]
    ).alias("b")
    edges = [
        _join_neighbours(left, right, steps, params, keys).select(*endpoints)
        for left, right, steps, keys in join_specs
    ]
    components = connected_components(reduce(DataFrame.unionByName, edges)).select(
        "node.*", "component"
    )
    labelled = cells.join(components, _CELL, "left").withColumn(
        "component", coalesce("component", struct(*_CELL))
    )
    cluster_keys = labelled.join(
        labelled.groupBy("component").agg(F.min("first").alias("cluster_key")),
        "component",
    )
    return cores.join(cluster_keys.select(*_CELL, "cluster_key"), _CELL)

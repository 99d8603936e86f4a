"""Connected components and shortest paths, implemented using only joins and aggregations."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    struct,
)

from callsieve.functions.arithmetic import seeded_hash
from callsieve.sources.scratch import ScratchChain, scratch_table

# Contracting a node of at most this degree adds no more edges than it removes.
_MAX_CONTRACTION_DEGREE = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(a, b)`` with its smallest reachable node as ``component``.

    Each iteration sets a node's parent to the minimum of itself and its neighbours, then applies both star
    operations at once: the parent edge is redirected to the grandparent, and other edges to their endpoints'
    parents. This halves path lengths, so the graph converges to stars in O(log n) iterations. Adjacency lists are
    never collected: a hub costs one partial minimum per task, and its edges match one row in a splittable join.

    Sort-merge joins are forced, or Spark would size the graph by its compressed files and broadcast it every iteration.
    """
    scratch_chain = ScratchChain(edges.sparkSession)
    with scratch_chain.step():
        edges = _canonical_edges(edges, col("a"), col("b"))
    while True:
        with scratch_chain.step():
            nodes = _find_parents(edges)
            if nodes.filter("NOT in_star").isEmpty():
                return nodes.select("node", col("parent").alias("component"))
            for end in ("high", "low"):
                edges = edges.join(
                    nodes.selectExpr(f"node AS {end}", f"parent AS {end}_parent").hint(
                        "merge"
                    ),
                    end,
                )
            edges = _canonical_edges(
                edges,
                expr("if(low = high_parent, high, high_parent)"),
                col("low_parent"),
            )


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and distance in ``steps`` for each ``node`` reachable over edges ``(a, b)``.

    ``sources`` has a ``node`` column; ties go to the smallest source. Each iteration removes two kinds of node.
    The nearest nodes are settled and propagate their distance, as in breadth-first search. A random subset of
    low-degree nodes is contracted into shortcut edges, so a path takes O(log n) iterations instead of one per
    edge. Distances for contracted nodes are resolved afterwards, in reverse contraction order.
    """
    arcs = edges.filter("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (node, next)", "1 AS length"
    )
    tentative = sources.selectExpr(
        "node", "struct(0 AS steps, node AS source) AS reach"
    )
    visited, contractions = [tentative], []
    for seed in count():
        nodes = _candidates(arcs, tentative, seed)
        min_distance = nodes.agg(F.min("reach.steps")).first()[0]
        if min_distance is None:
            break
        is_settled = col("reach.steps").eqNullSafe(min_distance)
        settled = nodes.filter(is_settled)
        contracted = nodes.filter(~is_settled & col("minor"))
        out_arcs = arcs.join(contracted.drop("minor"), "node")
        direct_arcs = arcs.join(contracted, "node", "left_anti").join(
            _rename_node_to_next(contracted), "next", "left_anti"
        )
        remaining = scratch_table(
            direct_arcs.unionByName(_build_shortcuts(out_arcs))
            .join(_rename_node_to_next(settled), "next", "left_anti")
            .join(settled, "node", "left")
            .groupBy("node", "next", "reach")
            .agg(F.min("length").alias("length"))
        )
        is_removed = is_settled | col("minor")
        removed, pending = (
            nodes.filter(condition).drop("minor").dropna()
            for condition in (is_removed, ~is_removed)
        )
        visited.append(removed)
        contractions.append(out_arcs.drop("reach"))
        tentative = pending.unionByName(
            _propagate_reach(remaining, to="next")
        ).unionByName(_propagate_reach(out_arcs, to="next"))
        arcs = remaining.filter("reach IS NULL").drop("reach")

    distances = _min_reach_per_node(reduce(DataFrame.unionByName, visited))
    for out_arcs in reversed(contractions):
        distances = _min_reach_per_node(
            distances.unionByName(
                _propagate_reach(
                    out_arcs.join(_rename_node_to_next(distances), "next"), to="node"
                )
            )
        )
    return distances.select("node", "reach.*")


def _canonical_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Orient edges from ``high`` to ``low``, removing self-loops and duplicates."""
    oriented = edges.filter(a != b).select(
        greatest(a, b).alias("high"), least(a, b).alias("low")
    )
    return scratch_table(oriented.distinct())


def _find_parents(edges: DataFrame) -> DataFrame:
    """Return each node's ``parent`` and an ``in_star`` flag, set for star centres and degree-one leaves."""
    adjacency = edges.selectExpr("stack(2, high, low, low, low) AS (node, neighbour)")
    in_star = (count_if(col("neighbour") < col("node")) == 0) | (F.count("*") == 1)
    return scratch_table(
        adjacency.groupBy("node").agg(
            F.min("neighbour").alias("parent"), in_star.alias("in_star")
        )
    )


def _candidates(arcs: DataFrame, distances: DataFrame, seed: int) -> DataFrame:
    """Return each node's best ``reach`` so far, flagging low-degree nodes hashed below all neighbours as ``minor``."""
    has_lower_hash = seeded_hash(seed, "node") < seeded_hash(seed, "next")
    combined = arcs.select("node", has_lower_hash.alias("is_first")).unionByName(
        distances, allowMissingColumns=True
    )
    can_contract = (F.count("is_first") <= _MAX_CONTRACTION_DEGREE) & (
        count_if(~col("is_first")) == 0
    )
    return scratch_table(
        combined.groupBy("node").agg(
            F.min("reach").alias("reach"), can_contract.alias("minor")
        )
    )


def _min_reach_per_node(distances: DataFrame) -> DataFrame:
    return scratch_table(distances.groupBy("node").agg(F.min("reach").alias("reach")))


def _rename_node_to_next(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node", "next")


def _build_shortcuts(out_arcs: DataFrame) -> DataFrame:
    """Build shortcut arcs between every pair of neighbours of each contracted (low-degree) node in ``out_arcs``."""
    adjacency = out_arcs.groupBy("node").agg(
        collect_list(struct("next", "length")).alias("ends")
    )
    pairs = adjacency.select(explode("ends").alias("a"), "ends").select(
        "a", explode("ends").alias("b")
    )
    return pairs.selectExpr(
        "a.next AS node", "b.next AS next", "a.length + b.length AS length"
    ).filter("node <> next")


def _propagate_reach(arcs: DataFrame, to: str) -> DataFrame:
    """Propagate each arc's ``reach`` to the endpoint in column ``to``, adding the arc's length to the distance."""
    updated_reach = col("reach").withField("steps", col("reach.steps") + col("length"))
    return arcs.filter("reach IS NOT NULL").select(
        col(to).alias("node"), updated_reach.alias("reach")
    )

"""Connected components by iterative graph contraction.

Each iteration assigns every node a leader, either itself or a neighbour, and rewrites the edges to
connect leaders. Choosing leaders with a reseeded hash eliminates a constant fraction of the nodes each
time, so paths of any length need a logarithmic number of iterations over a shrinking edge set
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import spread_join
from starmill.storage.scratch import ScratchScope, materialize

# Once at most this many edges remain, stop contracting and finish with union-find in a single task.
UNION_FIND_THRESHOLD = 100_000


def connected_components(
    df: DataFrame,
    child_column: str,
    parent_column: str,
    union_find_threshold: int = UNION_FIND_THRESHOLD,
) -> DataFrame:
    """Return each ``node`` that is connected to another, with the ``leader`` that identifies its component.

    Edge direction does not affect the result. It only lets the first iteration merge every child into
    a parent, which collapses all simple parent-child stars at once.
    """
    edges = df.select(F.col(child_column).alias("a"), F.col(parent_column).alias("b"))
    with ScratchScope(df.sparkSession) as scratch:
        edges = scratch.keep(edges.filter(F.col("a") != F.col("b")).distinct())
        leader_mappings = []
        for seed in count():
            leaders = scratch.keep(
                _select_leaders_by_hash(edges, seed)
                if seed
                else _select_leaders_by_parent(edges)
            )
            leader_mappings.append(leaders)
            edges, metrics = scratch.keep_measured(
                _contract_edges(edges, leaders), links=F.count("*")
            )
            if metrics["links"] <= union_find_threshold:
                break
        components = scratch.keep(_run_union_find(edges))
        for leaders in reversed(leader_mappings[1:]):
            components = scratch.keep(_propagate_leaders(leaders, components))
        return materialize(_propagate_leaders(leader_mappings[0], components))


def _select_leaders_by_parent(edges: DataFrame) -> DataFrame:
    return _select_leaders(
        edges,
        F.struct((F.col("node") == F.col("b")).alias("rank"), F.col("b").alias("id")),
    )


def _select_leaders_by_hash(edges: DataFrame, seed: int) -> DataFrame:
    candidates = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in "ab"
    )
    return _select_leaders(edges, F.least(*candidates))


def _select_leaders(edges: DataFrame, candidate: Column) -> DataFrame:
    """Select each node's leader as the lowest-ranked ``candidate`` among its incident edges."""
    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    return endpoints.groupBy("node").agg(F.min(candidate)["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for endpoint, other_endpoint in ("ab", "ba"):
        joined = spread_join(
            joined,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            [other_endpoint],
            sized_by=edges,
        )
    canonical_edges = joined.select(
        F.least("a_leader", "b_leader").alias("a"),
        F.greatest("a_leader", "b_leader").alias("b"),
    )
    return canonical_edges.filter(F.col("a") != F.col("b")).distinct()


def _propagate_leaders(leaders: DataFrame, components: DataFrame) -> DataFrame:
    joined = spread_join(
        leaders, components.toDF("leader", "final"), ["leader"], ["node"], "left"
    )
    return joined.select("node", F.coalesce("final", "leader").alias("leader"))


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find over the remaining edges in a single task. The caller must check that they fit."""

    def union_find(edge_table: pa.Table) -> pa.Table:
        parent = {}

        def find(node: object) -> object:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for a, b in zip(
            edge_table["a"].to_pylist(), edge_table["b"].to_pylist(), strict=True
        ):
            parent[find(a)] = find(b)
        return pa.table(
            {"node": list(parent), "leader": [find(node) for node in parent]}
        )

    id_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInArrow(union_find, f"node {id_type}, leader {id_type}")

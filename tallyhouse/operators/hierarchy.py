"""Operators for parent-child hierarchies, which may be of any depth and may contain cycles.

Both use pointer jumping: after each pass a node points four times as far ahead, so a chain of a million links takes
ten passes. Each node stays a single row; no pass enumerates a node's ancestors or descendants.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import (
    materialize,
    materialize_as_parquet,
    delete_materialized,
)

HOPS_PER_PASS = 3


def find_roots(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return the ``root_id`` and ``depth`` of each ``key``. If it leads to a cycle, both are null and ``loops`` is true.

    A root is a node whose parent is null, itself or unknown.
    """
    is_root = F.col("ahead").isNull()
    is_rooted = F.col("rooted")
    initial_state = {
        "ahead": F.coalesce("ahead", "node"),
        "depth": (~is_root).cast("bigint"),
        "rooted": is_root,
    }
    active = materialize_as_parquet(
        _build_parent_links(nodes, key, parent).withColumns(initial_state)
    )
    rooted = active.filter(is_rooted)
    depth_limit = 1
    checkpoints = [active]
    # All nodes with a depth below depth_limit are rooted. Depths are contiguous, so if no node is at depth_limit - 1,
    # there is no longer chain, and every remaining node is on a cycle or leads to one.
    while not active.filter(is_rooted & (F.col("depth") == depth_limit - 1)).isEmpty():
        active = active.filter(~is_rooted)
        targets = _as_join_targets(rooted.unionByName(active), "depth", "rooted")
        hop_updates = {name: F.col(f"next.{name}") for name in initial_state} | {
            "depth": F.col("depth") + F.col("next.depth")
        }
        for _ in range(HOPS_PER_PASS):
            active = (
                lookup_join(active, targets, ["ahead"])
                .withColumns(hop_updates)
                .drop("next")
            )
        active = materialize_as_parquet(active)
        checkpoints.append(active)
        rooted = rooted.unionByName(active.filter(is_rooted))
        depth_limit = depth_limit * (HOPS_PER_PASS + 1)
    result = materialize(rooted.unionByName(active.filter(~is_rooted)))
    delete_materialized(*checkpoints)
    return result.select(
        F.col("node").alias(key),
        F.when(is_rooted, F.col("ahead")).alias("root_id"),
        F.when(is_rooted, F.col("depth")).cast("int").alias("depth"),
        (~is_rooted).alias("loops"),
    )


def roll_up(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Return each ``key`` with its non-null ``measures`` and their subtree sums as ``rolled_<measure>``.

    A subtree includes the node itself and counts each node once. Each pass propagates a node's sums to the ancestors
    it hops over. This would never terminate on a cycle, so its nodes instead get the total of all nodes that reach it.
    """
    rolled_cols = {f"rolled_{measure}": F.col(measure) for measure in measures}
    active = materialize_as_parquet(
        _build_parent_links(nodes, key, parent, measures).withColumns(
            {**rolled_cols, "lowest": F.col("node")}
        )
    )
    is_sender = F.col("ahead").isNotNull()
    is_receiver = F.col("farthest_hop") == HOPS_PER_PASS
    # If every node reached by the second-to-last hop is also reached by the last, only cycles are still being reached.
    is_pending = (F.col("farthest_hop") == HOPS_PER_PASS - 1) | (
        is_receiver & F.col("lowered")
    )
    finished, checkpoints = [], [active]
    while (
        not (
            propagated := materialize_as_parquet(
                _propagate_sums(active, measures, list(rolled_cols))
            )
        )
        .filter(is_pending)
        .isEmpty()
    ):
        checkpoints.append(propagated)
        finished.append(propagated.filter(~is_sender & ~is_receiver))
        active = propagated.filter(is_sender | is_receiver)

    cycle_nodes = propagated.filter(is_receiver)
    cycle_ids = cycle_nodes.select(F.col("node").alias("ahead"), "lowest")
    contributions = lookup_join(
        propagated.select("ahead", *measures), cycle_ids, ["ahead"], "inner"
    )
    cycle_totals = contributions.groupBy("lowest").agg(
        *[F.sum(column).alias(name) for name, column in rolled_cols.items()]
    )
    finished += [
        propagated.filter(~is_receiver),
        lookup_join(cycle_nodes.drop(*rolled_cols), cycle_totals, ["lowest"]),
    ]
    result = materialize(
        reduce(DataFrame.unionByName, finished).select(
            F.col("node").alias(key), *measures, *rolled_cols
        )
    )
    delete_materialized(*checkpoints, propagated)
    return result


def _propagate_sums(
    active: DataFrame, measures: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Run one pass of ``roll_up``. ``lowest`` is the minimum node id visited, which eventually identifies a cycle."""
    targets = _as_join_targets(active, "lowest")
    hop_updates = {
        "visited": F.concat("visited", F.array("ahead")),
        "ahead": F.col("next.ahead"),
        "lowest": F.least("lowest", "next.lowest"),
        "lowered": F.col("next.lowest") < F.col("lowest"),
    }
    paths = active.withColumn("visited", F.array("node"))
    for _ in range(HOPS_PER_PASS):
        paths = (
            lookup_join(paths, targets, ["ahead"]).withColumns(hop_updates).drop("next")
        )
    contributions = (
        paths.drop("node")
        .select("*", F.posexplode("visited").alias("hop", "node"))
        .dropna(subset="node")
    )
    state_cols = [*measures, "ahead", "lowest", "lowered"]
    return contributions.groupBy("node").agg(
        *[
            F.max(F.when(F.col("hop") == 0, F.col(name))).alias(name)
            for name in state_cols
        ],
        *[F.sum(name).alias(name) for name in sum_cols],
        F.max("hop").alias("farthest_hop"),
    )


def _as_join_targets(nodes: DataFrame, *state_cols: str) -> DataFrame:
    """Build a lookup table keyed by ``ahead``, with each node's pointer and ``state_cols`` in the struct ``next``."""
    return nodes.select(
        F.col("node").alias("ahead"), F.struct("ahead", *state_cols).alias("next")
    )


def _build_parent_links(
    nodes: DataFrame, key: str, parent: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node`` with its parent in ``ahead``, which is null for a root."""
    edges = nodes.select(
        F.col(key).alias("node"),
        F.nullif(F.col(parent), F.col(key)).alias("ahead"),
        *passthrough_cols,
    )
    known_keys = nodes.select(F.col(key).alias("ahead"), F.lit(True).alias("_known"))
    joined = lookup_join(edges, known_keys, ["ahead"])
    return joined.withColumn("ahead", F.when(F.col("_known"), F.col("ahead"))).drop(
        "_known"
    )

"""Connected components for distributed graphs (DataFrames) and small in-memory graphs (NumPy arrays)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize_as_parquet, delete_materialized


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``id, root`` for each non-root node in ``edges_df`` (``high`` > ``low``).

    A component's root is its smallest node. Uses the connect, shortcut and alter steps from Liu and Tarjan, "Simple
    Concurrent Connected Components Algorithms" (2022). A node's parent is its smallest neighbour. Each iteration
    redirects parent edges to the grandparent, and all other edges to their endpoints' parents, until every component
    is a star. The edge count never grows, and no task has to collect a node's adjacency list.
    """
    previous_df = None
    while True:
        parents_df = edges_df.groupBy("high").agg(F.min("low"))
        joined_df = lookup_join(
            lookup_join(edges_df, parents_df.toDF("high", "parent"), ["high"]),
            parents_df.toDF("low", "above"),
            ["low"],
        )
        new_src = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("above", "low")
        has_moved = (F.col("low") != F.col("parent")) | F.col("above").isNotNull()
        edges_df = materialize_as_parquet(
            joined_df.filter(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("high"),
                F.least(new_src, new_dst).alias("low"),
            )
            .agg(F.bool_or(has_moved).alias("has_moved"))
        )
        if previous_df:
            delete_materialized(previous_df)
        if edges_df.filter("has_moved").isEmpty():
            return edges_df.select(
                F.col("high").alias("id"), F.col("low").alias("root")
            )
        previous_df = edges_df


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based nodes and edges from ``src`` to ``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

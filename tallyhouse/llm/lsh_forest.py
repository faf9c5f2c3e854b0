"""A MinHash LSH forest for finding texts that share a signature prefix in at least one tree.

Each tree is a trie stored as a sorted list of signatures under its own hash functions, so a node is a contiguous run
of entries. Prefixes are shortened in two steps. First, all are shortened until a pair at the similarity threshold
collides in some tree with the target recall. Then each text moves up the trie for as long as its node stays small.
This adds recall where it is cheap, and keeps prefixes long where shared boilerplate would create an oversized node.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import combine_hashes
from tallyhouse.llm.shingles import Shingles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import range_partition_and_sort
from tallyhouse.workspace import materialize_as_parquet, delete_materialized

MAX_DEPTH = 16
# A label packs a signature into 64 bits: one digit for each level that a text may move up, and the remaining bits for
# the shortest prefix. Shifting right by whole digits therefore shortens the prefix, and sorting labels sorts the trie.
MAX_CLIMB, DIGIT_BITS = 2, 8


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds pairs of at least ``threshold`` similarity with probability ``recall`` or higher."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999999
    trees: int = 36
    small_node: int = 4
    seed: int = 0

    @property
    def depth(self) -> int:
        """The maximum prefix length that meets the target recall."""
        for depth in range(MAX_DEPTH, 0, -1):
            if 1 - (1 - self.threshold**depth) ** self.trees >= self.recall:
                return depth
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {self.recall} at {self.threshold}."
        )

    @property
    def climb(self) -> int:
        return min(MAX_CLIMB, self.depth - 1)

    def labels(self, text: Column) -> Column:
        """Return an array with the text's label (packed MinHash signature) in each tree."""
        depth = self.depth
        min_depth = self.depth - self.climb
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=depth * self.trees, dtype=np.uint32
            )
            | 1
        )

        @F.arrow_udf("array<bigint>")
        def compute_labels(texts: pa.Array) -> pa.Array:
            signatures = np.array(
                list(Shingles(texts, self.shingle_words).minhashes(multipliers)),
                np.uint64,
            )
            labels = prefixes = np.zeros((self.trees, len(texts)), np.uint64)
            for level, minhashes in enumerate(
                signatures.reshape(depth, self.trees, -1)
            ):
                prefixes = combine_hashes(prefixes, minhashes)
                labels = (
                    prefixes
                    if level < min_depth
                    else labels << DIGIT_BITS | prefixes >> (64 - DIGIT_BITS)
                )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.trees, labels.T.ravel().view(np.int64)
            )

        return compute_labels(text)


def match_prefixes(texts_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Materialize ``id, leaders`` for each row of ``texts_df`` (``id``, ``labels``) that shares a node in any tree.

    ``leaders`` holds the minimum id in the text's node for each tree. Two texts are a candidate pair if they have the
    same leader in at least one tree.
    """
    entries_df = texts_df.select("id", F.posexplode("labels").alias("tree", "label"))
    # Including the id lets a skewed node span multiple range partitions.
    sorted_df = range_partition_and_sort(entries_df, ["tree", "label", "id"])
    candidates_df = materialize_as_parquet(
        sorted_df.mapInArrow(
            partial(_drop_singleton_branches, climb=forest.climb), entries_df.schema
        )
    )
    joined_df = lookup_join(
        candidates_df,
        _find_node_leaders(candidates_df, forest),
        ["tree", "label"],
        "inner",
    )
    leader_by_tree = F.map_from_entries(F.collect_list(F.struct("tree", "leader")))
    leaders = F.array(
        *(F.coalesce(F.col("by_tree")[tree], "id") for tree in range(forest.trees))
    )
    matches_df = materialize_as_parquet(
        joined_df.groupBy("id")
        .agg(leader_by_tree.alias("by_tree"))
        .select("id", leaders.alias("leaders"))
    )
    delete_materialized(candidates_df)
    return matches_df


def _drop_singleton_branches(
    batches: Iterator[pa.RecordBatch], climb: int
) -> Iterator[pa.RecordBatch]:
    """Keep entries that share their shortest prefix with an adjacent entry, or might across a batch boundary."""
    for batch in filter(len, batches):
        prefixes = batch["label"].to_numpy() >> climb * DIGIT_BITS
        shares_prefix = np.concatenate([[True], prefixes[1:] == prefixes[:-1], [True]])
        yield batch.filter(shares_prefix[:-1] | shares_prefix[1:])


def _find_node_leaders(entries_df: DataFrame, forest: LSHForest) -> DataFrame:
    """Return ``tree, label, leader`` for each leaf whose node holds more than one text.

    A leaf's node is its highest ancestor with at most ``forest.small_node`` texts, or else the leaf itself.
    """
    leaves_df = entries_df.groupBy("tree", "label").agg(
        F.count("*").alias("size"), F.min("id").alias("leader")
    )
    # A stem (shortest prefix) has at most 2 ** 16 leaves however many texts share it, which bounds each window partition.
    leaves_df = leaves_df.withColumn(
        "stem", F.shiftright("label", forest.climb * DIGIT_BITS)
    )
    node = F.struct("size", "leader")
    for levels_up in range(1, forest.climb + 1):
        prefix_window = Window.partitionBy("tree", "stem").orderBy(
            F.shiftright("label", levels_up * DIGIT_BITS)
        )
        subtree_window = prefix_window.rangeBetween(
            Window.currentRow, Window.currentRow
        )
        size = F.sum("size").over(subtree_window)
        leader = F.min("leader").over(subtree_window)
        node = F.when(
            size <= forest.small_node,
            F.struct(size.alias("size"), leader.alias("leader")),
        ).otherwise(node)
    return (
        leaves_df.withColumn("node", node)
        .filter("node.size > 1")
        .select("tree", "label", "node.leader")
    )

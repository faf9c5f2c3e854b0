"""Exact verification of LSH forest candidates, in tasks of bounded size and without materializing the pairs.

Nodes with the same leader text form one group across all trees, so a text is shuffled once for many trees. A group is
split into blocks, and each pair of blocks is a tile, in which one matrix product compares all texts. A pair that
collides in several trees is counted only in the group of the first tree.

The number of tiles is quadratic in the group size, so the texts of a large group are first compared with a single
anchor text. Those similar enough to it form a core, within which no further comparisons are made.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import find_local_roots
from tallyhouse.llm.lsh_forest import LSHForest
from tallyhouse.llm.shingles import Shingles
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.workspace import materialize

BLOCK_BYTES, BLOCK_TEXTS = 4 * 1024**2, 1024
# A group gets up to this many small blocks before they grow to full size, so mid-sized groups are parallelized too.
SMALL_BLOCKS, SMALL_BLOCK_SHARE = 16, 1 / 4
# Above this many full blocks in a group, finding a core costs less than the tiles that it may save.
LARGE_GROUP_BLOCKS = 4


class Tile:
    """Verified links between two blocks of a leader's group, or within one block, excluding links within a core."""

    def __init__(
        self,
        table: pa.Table,
        leader: int,
        low_block: int,
        high_block: int,
        forest: LSHForest,
    ):
        table = table.sort_by("id").combine_chunks().to_batches()[0]
        self._ids, self._copies, blocks = (
            table[name].to_numpy() for name in ("id", "copies", "block")
        )
        left = np.flatnonzero(blocks == low_block)
        right = np.flatnonzero(blocks == high_block)
        cores = table["core"].dictionary_encode().indices.fill_null(-1).to_numpy()
        is_pending = (cores[left, None] != cores[right]) | (cores[right] < 0)
        if low_block == high_block:
            is_pending &= left[:, None] < right
        should_verify = np.zeros_like(is_pending)
        for leaders in table["leaders"].flatten().to_numpy().reshape(len(table), -1).T:
            collides = is_pending & (leaders[left, None] == leaders[right])
            should_verify |= collides & (leaders[right] == leader)
            is_pending ^= collides
        jaccard = (
            Shingles(table["text"], forest.shingle_words).jaccard(left, right)
            if should_verify.any()
            else 0.0 * should_verify
        )
        left_idx, right_idx = np.nonzero(should_verify & (jaccard >= forest.threshold))
        self._left = left[left_idx]
        self._right = right[right_idx]
        self._jaccard = jaccard[left_idx, right_idx]

    def pairs(self) -> pa.Table:
        endpoints = self._ids[self._left], self._ids[self._right]
        return pa.table(
            {
                "left_id": np.minimum(*endpoints),
                "right_id": np.maximum(*endpoints),
                "jaccard": self._jaccard,
            }
        )

    def report(self) -> pa.Table:
        """Return each linked text's count of linked documents in this tile, and the minimum id in its component."""
        link_counts = np.zeros(len(self._ids), np.int64)
        np.add.at(link_counts, self._left, self._copies[self._right])
        np.add.at(link_counts, self._right, self._copies[self._left])
        root_ids = self._ids[find_local_roots(len(self._ids), self._left, self._right)]
        return pa.table(
            {"id": self._ids, "partners": link_counts, "joined_to": root_ids}
        ).filter(link_counts > 0)


def find_cores(
    candidates: DataFrame, forest: LSHForest, block_texts: int, min_similarity: float
) -> DataFrame:
    """Return ``id, copies, core`` for texts in large groups with at least ``min_similarity`` to the anchor ``core``.

    A group's anchor is the text that shares the leader's node in the most trees. Each text is compared only with the
    anchor of its largest group.
    """

    @F.arrow_udf("double")
    def jaccard(texts: pa.Array, anchors: pa.Array) -> pa.Array:
        anchors = anchors.dictionary_encode()
        result = np.zeros(len(texts))
        for anchor_code in range(len(anchors.dictionary)):
            indices = np.flatnonzero(anchors.indices.to_numpy() == anchor_code)
            anchor_and_texts = pa.concat_arrays(
                [anchors.dictionary.slice(anchor_code, 1), texts.take(indices)]
            )
            result[indices] = Shingles(anchor_and_texts, forest.shingle_words).jaccard(
                np.arange(1), np.arange(len(indices)) + 1
            )[0]
        return pa.array(result)

    memberships = _explode_by_leader(candidates, block_texts)
    num_shared_trees = F.size(
        F.filter(
            "leaders",
            lambda leader: (leader == F.col("leader")) & (leader != F.col("id")),
        )
    )
    groups = memberships.groupBy("leader").agg(
        F.sum("share").alias("load"),
        F.max(F.struct(num_shared_trees, "id"))["id"].alias("core"),
    )
    large_groups = materialize(groups.filter(F.col("load") > LARGE_GROUP_BLOCKS))
    if large_groups.isEmpty():
        return empty_cores(candidates)
    large_groups = broadcast_if_small(large_groups)
    anchor_assignments = (
        memberships.join(large_groups, "leader")
        .groupBy("id")
        .agg(F.max(F.struct("load", "core"))["core"].alias("core"))
    )
    anchors = materialize(
        candidates.select("id", "text")
        .toDF("core", "anchor")
        .join(large_groups, "core", "left_semi")
    )
    anchor_pairs = lookup_join(
        candidates.join(anchor_assignments, "id"),
        broadcast_if_small(anchors),
        ["core"],
        "inner",
    )
    similarities = materialize(
        anchor_pairs.select(
            "id", "copies", "core", jaccard("text", "anchor").alias("jaccard")
        )
    )
    return similarities.filter(F.col("jaccard") >= min_similarity).drop("jaccard")


def empty_cores(candidates: DataFrame) -> DataFrame:
    return candidates.select("id", "copies", F.col("id").alias("core")).limit(0)


def map_tiles(
    candidates: DataFrame,
    cores: DataFrame,
    forest: LSHForest,
    block_texts: int,
    tile_func: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``tile_func`` to each tile of ``candidates`` (``id, copies, leaders, text, n_bytes``)."""

    def verify_tile(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return tile_func(Tile(table, *(part.as_py() for part in key), forest))

    tiles = deal_to_tiles(
        candidates.join(cores.select("id", "core"), "id", "left"), block_texts
    )
    return tiles.groupBy("leader", "low_block", "high_block").applyInArrow(
        verify_tile, schema
    )


def deal_to_tiles(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Replicate each text to every tile of its block, in the group of each of its leaders.

    A group's largest core gets dedicated blocks, numbered after the other ("open") blocks. Core blocks are paired only
    with open blocks.
    """
    memberships = _explode_by_leader(candidates, block_texts).select(
        "id", "leader", "core", "share"
    )
    loads = memberships.groupBy("leader", "core").agg(
        F.sum("share").alias("load"), F.count("*").alias("seats")
    )
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    groups = loads.groupBy("leader").agg(
        largest_core["core"].alias("main_core"),
        _blocks(largest_core["load"]).alias("core_blocks"),
        _blocks(F.sum("load") - F.zeroifnull(largest_core["load"])).alias(
            "open_blocks"
        ),
        F.sum("seats").alias("seats"),
    )
    id_hash = F.xxhash64("id")
    open_blocks = F.col("open_blocks")
    core_blocks = F.col("core_blocks")
    is_in_core = F.col("core") == F.col("main_core")
    block = F.when(is_in_core, open_blocks + F.pmod(id_hash, core_blocks)).otherwise(
        F.pmod(id_hash, open_blocks)
    )
    num_paired_blocks = F.when(is_in_core, open_blocks).otherwise(
        open_blocks + core_blocks
    )
    block_assignments = (
        lookup_join(
            memberships,
            groups.filter("seats > 1 AND open_blocks > 0"),
            ["leader"],
            "inner",
        )
        .groupBy("id")
        .agg(
            F.collect_list(
                F.struct(
                    "leader", block.alias("block"), num_paired_blocks.alias("partners")
                )
            ).alias("places")
        )
    )
    return (
        candidates.join(block_assignments, "id")
        .select(*candidates.columns, F.inline("places"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "other"),
                "high_block": F.greatest("block", "other"),
            }
        )
        .drop("partners", "other")
    )


def _explode_by_leader(candidates: DataFrame, block_texts: int) -> DataFrame:
    """Return one row per text and ``leader``, with ``share``, the fraction of a full block that the text occupies."""
    share = F.least(
        F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / block_texts)), F.lit(1)
    )
    # Decimal sums are order-independent, so a retried task computes the same number of blocks.
    sized_df = candidates.withColumn("share", share.cast("decimal(8,7)"))
    return sized_df.withColumn("leader", F.explode(F.array_distinct("leaders")))


def _blocks(load: Column) -> Column:
    load = F.zeroifnull(load)
    return F.ceil(
        F.greatest(load, F.least(load / SMALL_BLOCK_SHARE, F.lit(SMALL_BLOCKS)))
    ).cast("bigint")

"""Exact frequent item pair mining that avoids enumerating every pair in a large basket.

A basket of at most ``tile_items`` rows enumerates its pairs directly, as their number is bounded. Larger baskets use
a set-overlap join with a prefix filter: a pair that shares n baskets still shares one when any n - 1 are excluded.
So each item excludes its n - 1 largest baskets and probes only the rest for more frequent items, and the few pairs
that could still qualify are then looked up in the excluded baskets. A large basket thus pairs only items that are in
at least n large baskets, and it is split into tiles of about ``tile_items`` items to spread that work over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.workspace import materialize, materialize_as_parquet

TILE_ITEMS = 32

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return every pair ``item_a < item_b`` that co-occurs in at least ``min_baskets`` baskets.

    Also returns the basket counts for the pair (``pair_baskets``), for each item (``baskets_a``, ``baskets_b``) and in
    total (``all_baskets``).
    """
    df = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    basket_sizes = df.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = broadcast_if_small(
        materialize(basket_sizes.filter(F.col("size") > tile_items))
    )
    large_basket_rows = lookup_join(df, large_baskets, ["basket"], "inner").distinct()
    memberships = materialize_as_parquet(
        with_group_aggregates(
            large_basket_rows,
            ["item"],
            {"large_baskets": F.count("*")},
            salt_by="basket",
        )
    )
    largest_per_item = top_n_per_group(
        memberships, ["item"], [F.desc("size"), "basket"], min_baskets - 1, "rank"
    )
    excluded_baskets = largest_per_item.select("item", "basket")

    # Each item is also paired with itself, so its own basket count is computed in the same shuffle.
    cooccurrences = (
        _pairs_in_small_baskets(lookup_join(df, large_baskets, ["basket"], "left_anti"))
        .union(
            _pairs_in_large_baskets(
                memberships.filter(F.col("large_baskets") >= min_baskets),
                excluded_baskets,
                tile_items,
            )
        )
        .union(memberships.select("item", "item"))
    )
    candidates = materialize_as_parquet(
        _prune_candidate_pairs(
            cooccurrences.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("shared")),
            memberships,
            min_baskets,
        )
    )
    is_pair = F.col("item_a") < F.col("item_b")
    probes = lookup_join(
        candidates.filter(is_pair),
        excluded_baskets.toDF("seeker", "basket"),
        ["seeker"],
        "inner",
    )
    hits = lookup_join(
        probes,
        memberships.withColumnRenamed("item", "partner"),
        ["basket", "partner"],
        "left_semi",
    )
    pairs = (
        candidates.filter(is_pair)
        .select(*_PAIR_COLUMNS, "shared")
        .union(hits.select(*_PAIR_COLUMNS, F.lit(1)))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_baskets)
    )
    item_counts = candidates.filter(~is_pair).select("item_a", "shared")
    for side in "ab":
        pairs = lookup_join(
            pairs, item_counts.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    return pairs.withColumn("all_baskets", basket_sizes.agg(F.count("*")).scalar())


def _pairs_in_small_baskets(df: DataFrame) -> DataFrame:
    baskets = df.groupBy("basket").agg(
        F.sort_array(F.collect_set("item")).alias("items")
    )
    exploded_df = baskets.select(
        "items", F.posexplode("items").alias("place", "item_a")
    )
    return exploded_df.select(
        "item_a",
        F.explode(F.slice("items", F.col("place") + 1, F.size("items"))).alias(
            "item_b"
        ),
    )


def _pairs_in_large_baskets(
    memberships: DataFrame, excluded_baskets: DataFrame, tile_items: int
) -> DataFrame:
    """Return one row per pair and shared basket, skipping the baskets excluded for the pair's less frequent item."""
    tiled_df = with_group_aggregates(
        memberships,
        ["basket"],
        {"tiles": F.ceil(F.count("*") / tile_items)},
        salt_by="item",
    )
    frequency_key = F.struct("large_baskets", "item")
    probe_items = tiled_df.join(
        excluded_baskets, ["item", "basket"], "left_anti"
    ).select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
        frequency_key.alias("seeker"),
    )
    partner_items = tiled_df.select(
        "basket",
        F.pmod(F.xxhash64("item"), "tiles").alias("tile"),
        frequency_key.alias("partner"),
    )
    cooccurrences = probe_items.join(partner_items, ["basket", "tile"]).filter(
        F.col("seeker") < F.col("partner")
    )
    return cooccurrences.select(
        F.least("seeker.item", "partner.item"),
        F.greatest("seeker.item", "partner.item"),
    )


def _prune_candidate_pairs(
    pairs: DataFrame, memberships: DataFrame, min_baskets: int
) -> DataFrame:
    """Keep pairs that could reach ``min_baskets`` with the excluded baskets. ``seeker`` is the less frequent item."""
    item_frequencies = memberships.select("item", "large_baskets").distinct()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            item_frequencies.toDF(f"item_{side}", f"large_{side}"),
            [f"item_{side}"],
        )
    large_a = zero_if_null("large_a")
    large_b = zero_if_null("large_b")
    return pairs.filter(
        F.col("shared") + F.least(large_a, large_b) >= min_baskets
    ).select(
        *_PAIR_COLUMNS,
        "shared",
        F.when(large_a <= large_b, F.col("item_a"))
        .otherwise(F.col("item_b"))
        .alias("seeker"),
        F.when(large_a <= large_b, F.col("item_b"))
        .otherwise(F.col("item_a"))
        .alias("partner"),
    )

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.operators.baskets import find_frequent_pairs
from tests.support import assert_same_rows, create_df

PAIR_COLUMNS = (
    "item_a",
    "item_b",
    "pair_baskets",
    "baskets_a",
    "baskets_b",
    "all_baskets",
)


@pytest.mark.parametrize(
    ("min_baskets", "tile_items"), [(1, 4), (2, 1), (5, 4), (5, 100)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, tile_items):
    rng = random.Random(min_baskets)
    baskets = [
        rng.choices(range(60), range(60), k=rng.choice([1, 2, 3, 4, 4, 5, 9, 40]))
        for _ in range(90)
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b], 90)
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    line_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] + [(None, 1), (1, None)]
    pairs_df = find_frequent_pairs(
        create_df(spark, "cart int, good int", line_items),
        "cart",
        "good",
        min_baskets,
        tile_items,
    )
    assert_same_rows(pairs_df.select(*PAIR_COLUMNS), expected)


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    """All 60,000 items are frequent and share two baskets, so enumerating pairs would produce billions of rows."""
    large_baskets_df = spark.range(120_000).selectExpr(
        "-1 - id % 2 AS cart", "id DIV 2 AS good"
    )
    single_item_baskets_df = spark.range(60_000).selectExpr("id AS cart", "id AS good")
    line_items_df = large_baskets_df.union(single_item_baskets_df).union(
        create_df(spark, "cart bigint, good bigint", [(7, 8)])
    )
    assert_same_rows(
        find_frequent_pairs(line_items_df, "cart", "good", 3).select(*PAIR_COLUMNS),
        [(7, 8, 3, 3, 4, 60_002)],
    )

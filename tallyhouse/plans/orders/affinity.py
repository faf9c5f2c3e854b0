"""Market basket analysis of items that are ordered together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import find_frequent_pairs
from tallyhouse.registry import job
from tallyhouse.sources.tables import load


@job
def items_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_orders`` orders. There is no cap on basket size.

    ``lift`` is the ratio of observed co-occurrences to those expected if the items were independent.
    """
    pairs = find_frequent_pairs(
        load(spark, data_dir, "order_lines"), "order_id", "stock_item_id", min_orders
    )
    count_product = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return pairs.select(
        "item_a",
        "item_b",
        F.col("pair_baskets").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (
            F.col("pair_baskets").cast("double") * F.col("all_baskets") / count_product
        ).alias("lift"),
    )

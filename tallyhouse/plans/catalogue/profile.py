"""Ranking and attribute reports for catalogue items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.operators.numbering import (
    number_rows,
    ntile_from_position,
    with_lead_lag,
)
from tallyhouse.operators.reshape import unpivot_as_text
from tallyhouse.registry import job
from tallyhouse.sources.tables import load

ATTRIBUTES = (
    "brand",
    "quantity_per_outer",
    "typical_weight_per_unit",
    "lead_time_days",
    "is_chiller_stock",
    "tax_rate",
    "unit_price",
)


@job
def item_window_profile(
    spark: SparkSession, data_dir: str, weight_groups: int = 30
) -> DataFrame:
    """Return items in name order with a row number per initial, lead/lag values, counts and a weight ntile.

    Names are sorted ignoring case and trailing spaces, with id as the tiebreaker. Weight groups are equally sized,
    with null weights first. All values are derived from two gapless global row numbers, so neither the full
    catalogue nor a skewed initial is ever sorted in a single task.
    """
    items_df = load(spark, data_dir, "stock_items").select(
        "stock_item_id", "stock_item_name", "typical_weight_per_unit"
    )
    by_weight_df, item_count = number_rows(
        items_df, ["typical_weight_per_unit", "stock_item_id"], "weight_place"
    )
    with_sort_key_df = by_weight_df.withColumn("sort_name", name_key("stock_item_name"))
    by_name_df = number_rows(
        with_sort_key_df, ["sort_name", "stock_item_id"], "place"
    ).rows
    by_name_df = by_name_df.withColumn("initial", F.substring("sort_name", 1, 1))
    # At most one row per Unicode character, so this is safe to broadcast.
    initials_df = by_name_df.groupBy("initial").agg(
        F.min("place").alias("first_place"), F.count("*").alias("initial_count")
    )
    lead_lag_cols = {
        "next_id": F.lead("stock_item_id"),
        "previous_id": F.lag("stock_item_id"),
        "name_two_back": F.lag("stock_item_name", 2, "No items"),
    }
    return (
        with_lead_lag(by_name_df, "place", reach=2, values=lead_lag_cols)
        .join(F.broadcast(initials_df), "initial")
        .orderBy("place")
        .select(
            "stock_item_id",
            "stock_item_name",
            (F.col("place") - F.col("first_place") + 1).alias("number_in_initial"),
            F.lit(item_count).cast("bigint").alias("item_count"),
            "initial_count",
            *lead_lag_cols,
            ntile_from_position("weight_place", item_count, weight_groups).alias(
                "weight_group"
            ),
        )
    )


@job
def item_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each item's non-null attributes into rows of name and string value, with booleans as 0 or 1."""
    items_df = load(spark, data_dir, "stock_items")
    return unpivot_as_text(
        items_df, ["stock_item_id"], ATTRIBUTES, "attribute_name", "attribute_value"
    )

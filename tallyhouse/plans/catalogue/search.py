"""Search catalogue items by name and by price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import contains_text, starts_with_text
from tallyhouse.operators.ranking import filter_compare_all
from tallyhouse.plans.names import load_item_names
from tallyhouse.registry import job
from tallyhouse.sources.tables import load


@job
def items_by_name(
    spark: SparkSession, data_dir: str, word: str = "urgent", prefix: str = "Animal"
) -> DataFrame:
    """Return items whose name contains ``word`` or starts with ``prefix``, ignoring case."""
    return load_item_names(spark, data_dir).filter(
        contains_text("stock_item_name", word)
        | starts_with_text("stock_item_name", prefix)
    )


@job
def cheapest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items with the lowest list price. Null prices are ignored."""
    items_df = load(spark, data_dir, "stock_items").select(
        "stock_item_id", "stock_item_name", "unit_price"
    )
    return items_df.filter(
        F.col("unit_price") == items_df.agg(F.min("unit_price")).scalar()
    )


@job
def cheapest_items_all(
    spark: SparkSession, data_dir: str, per_supplier: bool = True
) -> DataFrame:
    """Return items whose price is ``<= ALL`` prices of their supplier, or of the catalogue if not ``per_supplier``.

    SQL null semantics apply: one null price makes the comparison unknown, so that supplier returns no items. When
    comparing per supplier, an item with a null supplier is compared with an empty set and is always returned.
    """
    items_df = load(spark, data_dir, "stock_items").select(
        "stock_item_id", "supplier_id", "stock_item_name", "unit_price"
    )
    return filter_compare_all(
        items_df,
        "unit_price",
        "<=",
        items_df,
        keys=["supplier_id"] if per_supplier else [],
    )

"""Lookup tables that map ids to display names."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import load


def customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "customer_accounts").select(
        "customer_id", "customer_name"
    )


def load_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stock_items").select(
        "stock_item_id", "stock_item_name"
    )


def load_person_names(
    spark: SparkSession, data_dir: str, key_col: str, name_col: str
) -> DataFrame:
    """Load every person's id and full name, aliased to the role-specific ``key_col`` and ``name_col``."""
    return (
        load(spark, data_dir, "people")
        .select("person_id", "full_name")
        .toDF(key_col, name_col)
    )


def load_salesperson_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the salesperson lookup. It ignores the salesperson flag, since anyone named on a sale counts as one."""
    return load_person_names(
        spark, data_dir, "salesperson_person_id", "salesperson_name"
    )

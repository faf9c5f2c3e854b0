"""Per-customer order and purchase reports."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_amount, truncated_mean
from tallyhouse.functions.text import name_key
from tallyhouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from tallyhouse.operators.ranking import (
    left_join_top_n,
    top_n_per_group,
    with_top_dense_rank,
)
from tallyhouse.plans.names import customer_names, load_item_names
from tallyhouse.plans.sales.facts import (
    load_invoices_and_lines,
    join_invoice_lines,
    compute_invoice_totals,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize

logger = logging.getLogger(__name__)


@job
def customer_lowest_prices(
    spark: SparkSession, data_dir: str, levels: int = 2
) -> DataFrame:
    """Return the items each customer bought at their ``levels`` lowest distinct prices.

    A null price counts as a distinct price and sorts lowest. The date is the item's last purchase at any price.
    """
    return _get_items_by_price_rank(spark, data_dir, levels, highest=False)


@job
def customer_highest_prices(
    spark: SparkSession, data_dir: str, levels: int = 2
) -> DataFrame:
    """Return the items each customer bought at their ``levels`` highest distinct prices.

    Null prices and dates are handled as in ``customer_lowest_prices``.
    """
    return _get_items_by_price_rank(spark, data_dir, levels, highest=True)


@job
def customer_dearest_items(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return each customer's top ``n`` distinct items by price paid, with the last purchase date at that price."""
    priced_lines = join_invoice_lines(*load_invoices_and_lines(spark, data_dir)).filter(
        F.col("unit_price").isNotNull()
    )
    price_and_date = F.struct(
        F.col("unit_price").alias("top_price"),
        F.col("invoice_date").alias("purchase_date"),
    )
    max_price_per_item = (
        priced_lines.groupBy("customer_id", "stock_item_id")
        .agg(F.max(price_and_date).alias("dearest"))
        .select("customer_id", "stock_item_id", "dearest.*")
    )
    return (
        top_n_per_group(
            max_price_per_item,
            ["customer_id"],
            [F.desc("top_price"), "stock_item_id"],
            n,
            "item_rank",
        )
        .join(customer_names(spark, data_dir), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "item_rank",
            "stock_item_id",
            "top_price",
            "purchase_date",
        )
    )


@job
def customer_top_purchases(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return every customer with their top ``n`` invoice lines by list price, or with nulls if they have none.

    Ties are broken by latest purchase date, then lowest item id. The same item may appear more than once.
    """
    list_prices = load(spark, data_dir, "stock_items").select(
        "stock_item_id", F.col("unit_price").alias("list_price")
    )
    purchases = (
        join_invoice_lines(*load_invoices_and_lines(spark, data_dir))
        .join(list_prices, "stock_item_id")
        .select("customer_id", "stock_item_id", "list_price", "invoice_date")
    )
    order_by = [F.desc("list_price"), F.desc("invoice_date"), "stock_item_id"]
    return (
        left_join_top_n(
            customer_names(spark, data_dir),
            purchases,
            ["customer_id"],
            order_by,
            n,
            "purchase_rank",
        )
        .join(load_item_names(spark, data_dir), "stock_item_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "purchase_rank",
            "stock_item_id",
            "stock_item_name",
            "list_price",
            "invoice_date",
        )
    )


@job
def customer_invoice_totals(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Return the total of each invoice with at least one line, for all known customers or only ``customer_id``.

    An unknown ``customer_id`` returns no rows and logs a warning.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    customers = load(spark, data_dir, "customer_accounts").select("customer_id")
    if customer_id is not None:
        customers = customers.filter(F.col("customer_id") == customer_id)
        if customers.isEmpty():
            logger.warning("Customer not found: customer_id = %s", customer_id)
        invoices, lines = _filter_by_customer(
            invoices, lines, "invoice_id", customer_id
        )
    totals = compute_invoice_totals(invoices, lines).join(customers, "customer_id")
    return totals.select("customer_id", "invoice_id", "invoice_total")


@job
def customer_mean_line_amount(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Return the mean amount of each customer's priced order lines, truncated to six decimal places.

    The mean is null if there are no priced lines. Returns one row per customer, or exactly one row if
    ``customer_id`` is given.
    """
    if customer_id is None:
        customers = load(spark, data_dir, "customer_accounts").select("customer_id")
    else:
        customers = spark.range(1).select(
            F.lit(customer_id).cast("bigint").alias("customer_id")
        )
    return customers.join(
        get_mean_line_amounts(spark, data_dir, customer_id), "customer_id", "left"
    )


@job
def customer_ordered_items(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Return the distinct item names ordered by each customer, or only by ``customer_id``."""
    return (
        get_ordered_item_names(spark, data_dir, customer_id)
        .join(customer_names(spark, data_dir), "customer_id")
        .select("customer_id", "customer_name", "stock_item_name")
        .orderBy("customer_id", "stock_item_name")
    )


def get_mean_line_amounts(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Return ``mean_line_amount`` for each customer id with at least one order line."""
    orders, lines = _load_orders_and_lines(spark, data_dir, customer_id)
    order_totals = lines.groupBy("order_id").agg(
        F.sum(line_amount()).alias("total"), F.count("unit_price").alias("lines")
    )
    mean_amount = truncated_mean(F.sum("total"), F.sum("lines"))
    return (
        order_totals.join(orders, "order_id")
        .groupBy("customer_id")
        .agg(mean_amount.alias("mean_line_amount"))
    )


def get_ordered_item_names(
    spark: SparkSession, data_dir: str, customer_id: int | None = None
) -> DataFrame:
    """Return the distinct item names ordered per customer id, keeping the spelling of each name that sorts first.

    Rows are deduplicated by item id first, so only the few items that share a name need a string comparison.
    """
    orders, lines = _load_orders_and_lines(spark, data_dir, customer_id)
    keyed = load_item_names(spark, data_dir).withColumn(
        "name_key", name_key("stock_item_name")
    )
    items = with_group_aggregates(
        keyed, ["name_key"], {"is_shared": F.count("*") > 1}, salt_by="stock_item_id"
    )
    ordered_ids = (
        lines.join(orders, "order_id").select("customer_id", "stock_item_id").distinct()
    )
    ordered_items = ordered_ids.join(items, "stock_item_id")
    canonical_name = F.min("stock_item_name").alias("stock_item_name")
    deduplicated = (
        ordered_items.filter("is_shared")
        .groupBy("customer_id", "name_key")
        .agg(canonical_name)
        .drop("name_key")
    )
    return (
        ordered_items.filter("NOT is_shared")
        .select(*deduplicated.columns)
        .union(deduplicated)
    )


def _get_items_by_price_rank(
    spark: SparkSession, data_dir: str, levels: int, highest: bool
) -> DataFrame:
    """Return the items each customer bought at their ``levels`` highest or lowest distinct prices.

    Invoice lines are scanned once and pre-aggregated to one row per customer, item and price before ranking.
    """
    purchases = materialize(
        join_invoice_lines(*load_invoices_and_lines(spark, data_dir))
        .groupBy("customer_id", "stock_item_id", "unit_price")
        .agg(F.max("invoice_date").alias("invoice_date"))
    )

    def aggregate_price_level(level: int) -> Column:
        """Return a struct of the level and its price, with null fields if the item was never bought at that level."""
        is_at_level = F.col("price_level") == level
        return F.struct(
            *[
                F.max(F.when(is_at_level, F.col(name))).alias(name)
                for name in ("price_level", "unit_price")
            ]
        )

    price_levels = F.array(*map(aggregate_price_level, range(1, levels + 1)))
    return (
        with_top_dense_rank(
            purchases,
            ["customer_id"],
            "unit_price",
            levels,
            "price_level",
            descending=highest,
        )
        .groupBy("customer_id", "stock_item_id")
        .agg(F.max("invoice_date").alias("last_purchase_date"), F.inline(price_levels))
        .filter(F.col("price_level").isNotNull())
        .join(customer_names(spark, data_dir), "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "stock_item_id",
            "unit_price",
            "price_level",
            "last_purchase_date",
        )
        .orderBy("customer_id", "unit_price", "stock_item_id")
    )


def _load_orders_and_lines(
    spark: SparkSession, data_dir: str, customer_id: int | None
) -> tuple[DataFrame, DataFrame]:
    orders = load(spark, data_dir, "sales_orders")
    lines = load(spark, data_dir, "order_lines")
    return (
        (orders, lines)
        if customer_id is None
        else _filter_by_customer(orders, lines, "order_id", customer_id)
    )


def _filter_by_customer(
    headers: DataFrame, lines: DataFrame, join_key: str, customer_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return one customer's order or invoice headers and their lines.

    For most customers the headers are small enough to broadcast, which avoids shuffling the lines.
    """
    customer_headers = broadcast_if_small(
        materialize(
            headers.filter(F.col("customer_id") == customer_id).select(
                join_key, "customer_id"
            )
        )
    )
    return customer_headers, lookup_join(
        lines, customer_headers, [join_key], "left_semi"
    )

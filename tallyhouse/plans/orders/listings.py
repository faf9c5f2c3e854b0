"""Reports that list customer orders and order lines."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import dotted_date, long_date, month_name, third_of_year
from tallyhouse.functions.text import name_matches
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import paginate
from tallyhouse.plans.names import customer_names, load_salesperson_names
from tallyhouse.plans.orders.picking import load_picked_orders
from tallyhouse.registry import job
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize

HIGH_PRICE_THRESHOLD = Decimal(100)
LARGE_QUANTITY_THRESHOLD = 20


@job
def order_calendar(
    spark: SparkSession,
    data_dir: str,
    price_above: Decimal = HIGH_PRICE_THRESHOLD,
    quantity_above: int = LARGE_QUANTITY_THRESHOLD,
    locale: str = "ru",
    chronological: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Return high-price or high-quantity lines of picked orders, with calendar attributes and customer name.

    Rows are sorted by quarter, third of the year and the long-format date string. With ``chronological``, dates are
    formatted as ``dd.MM.yyyy`` and sorted by date value. With ``distinct``, rows are deduplicated to one per order.
    """
    lines, sort_cols = _build_calendar_lines(
        spark, data_dir, price_above, quantity_above, locale, chronological
    )
    if distinct:
        lines = lines.drop("order_line_id").distinct()
        sort_cols = [*sort_cols[:-1], "order_id"]
    return lines.orderBy(*sort_cols).drop("order_date")


@job
def order_calendar_page(
    spark: SparkSession,
    data_dir: str,
    offset: int = 1000,
    size: int = 100,
    price_above: Decimal = HIGH_PRICE_THRESHOLD,
    quantity_above: int = LARGE_QUANTITY_THRESHOLD,
    locale: str = "ru",
    chronological: bool = False,
) -> DataFrame:
    """Return one page of ``order_calendar``, with each row's position in the full report as ``row_no``."""
    lines, sort_cols = _build_calendar_lines(
        spark, data_dir, price_above, quantity_above, locale, chronological
    )
    return paginate(lines, sort_cols, offset, size, "row_no").drop("order_date")


@job
def latest_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` latest orders with a matching customer and salesperson, breaking ties by highest id."""
    return (
        load(spark, data_dir, "sales_orders")
        .join(load_salesperson_names(spark, data_dir), "salesperson_person_id")
        .join(customer_names(spark, data_dir), "customer_id")
        .select("order_id", "order_date", "customer_name", "salesperson_name")
        .orderBy(F.desc("order_date"), F.desc("order_id"))
        .limit(n)
    )


@job
def item_buyers(
    spark: SparkSession,
    data_dir: str,
    item_name: str = "Toffee newts 250g",
    distinct: bool = False,
) -> DataFrame:
    """Return the customers who ordered an item named ``item_name``, with their phone numbers.

    There is one row per order line, or one per customer with ``distinct``.
    """
    items = load(spark, data_dir, "stock_items").filter(
        name_matches("stock_item_name", item_name)
    )
    buyers = (
        load(spark, data_dir, "order_lines")
        .join(
            broadcast_if_small(materialize(items.select("stock_item_id"))),
            "stock_item_id",
            "left_semi",
        )
        .join(load(spark, data_dir, "sales_orders"), "order_id")
        .join(load(spark, data_dir, "customer_accounts"), "customer_id")
        .select("order_line_id", "customer_id", "customer_name", "phone_number")
    )
    return buyers.drop("order_line_id").distinct() if distinct else buyers


def _build_calendar_lines(
    spark: SparkSession,
    data_dir: str,
    price_above: Decimal,
    quantity_above: int,
    locale: str,
    chronological: bool,
) -> tuple[DataFrame, list[str]]:
    """Return the unsorted rows of the calendar report and the columns to sort them by."""
    lines = load(spark, data_dir, "order_lines").filter(
        (F.col("unit_price") > price_above) | (F.col("quantity") > quantity_above)
    )
    orders = load_picked_orders(spark, data_dir).join(
        customer_names(spark, data_dir), "customer_id"
    )
    enriched_lines = lines.join(orders, "order_id").select(
        "order_line_id",
        "order_id",
        "order_date",
        (
            dotted_date("order_date")
            if chronological
            else long_date("order_date", locale)
        ).alias("order_date_text"),
        month_name("order_date", locale).alias("month_name"),
        F.quarter("order_date").alias("order_quarter"),
        third_of_year("order_date").alias("year_third"),
        "customer_name",
    )
    date_sort_col = "order_date" if chronological else "order_date_text"
    return enriched_lines, [
        "order_quarter",
        "year_third",
        date_sort_col,
        "order_line_id",
    ]

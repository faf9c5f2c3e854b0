"""Sales by item."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_amount
from tallyhouse.functions.text import name_key
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.periods import fill_month_gaps, month_spine, pad_periods
from tallyhouse.operators.ranking import top_n_per_group, top_n_with_ties
from tallyhouse.plans.catalogue.custom_fields import with_custom_fields
from tallyhouse.plans.names import load_item_names, load_person_names
from tallyhouse.plans.sales.facts import (
    load_invoices_and_lines,
    compute_monthly_item_sales,
    join_invoice_lines,
    with_year_and_month,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize

SLOW_MOVING_UNITS_THRESHOLD = 50


@job
def slow_movers(
    spark: SparkSession, data_dir: str, below_units: int = SLOW_MOVING_UNITS_THRESHOLD
) -> DataFrame:
    """Return the catalogue items that sold fewer than ``below_units`` in a month, with sales and first sale date.

    Sales are net of returns. An item is not listed for months in which it has no lines.
    """
    slow_items = compute_monthly_item_sales(
        *load_invoices_and_lines(spark, data_dir)
    ).filter(F.col("total_quantity") < below_units)
    enriched_items = slow_items.join(
        load_item_names(spark, data_dir), "stock_item_id"
    ).select(
        "invoice_month",
        "stock_item_id",
        "stock_item_name",
        "total_amount",
        "first_sale_date",
        "total_quantity",
    )
    return with_year_and_month(enriched_items)


@job
def slow_movers_filled(
    spark: SparkSession,
    data_dir: str,
    below_units: int = SLOW_MOVING_UNITS_THRESHOLD,
    include_last: bool = False,
) -> DataFrame:
    """Return each month's slow-moving item ids, with one zero-filled row for each month that has none.

    The month spine spans all invoices. If the last month has invoices only on its first day, the spine includes it
    only with ``include_last``.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    slow_items = materialize(
        compute_monthly_item_sales(invoices, lines).filter(
            F.col("total_quantity") < below_units
        )
    )
    spine = month_spine(invoices, "invoice_date", "invoice_month", include_last)
    padded = pad_periods(slow_items, spine, ["total_amount", "total_quantity"])
    return with_year_and_month(padded).orderBy(
        "sales_year", "sales_month", "stock_item_id"
    )


@job
def monthly_best_sellers(
    spark: SparkSession, data_dir: str, year: int = 2016, n: int = 2
) -> DataFrame:
    """Return the top ``n`` items by units sold in each month of ``year``, breaking ties by lowest id."""
    return _rank_items_by_month(spark, data_dir, year, n, F.desc("total_quantity"))


@job
def monthly_least_sold_items(
    spark: SparkSession, data_dir: str, year: int = 2016, n: int = 2
) -> DataFrame:
    """Return the bottom ``n`` by units among the items sold in each month of ``year``, breaking ties by lowest id."""
    return _rank_items_by_month(spark, data_dir, year, n, F.asc("total_quantity"))


@job
def item_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's gap-filled monthly sales, with the previous month's quantity and a running total.

    Each series runs from the item's first month of sales to its last.
    """
    totals = compute_monthly_item_sales(*load_invoices_and_lines(spark, data_dir))
    return (
        fill_month_gaps(
            totals,
            ["stock_item_id"],
            "invoice_month",
            ["total_quantity", "total_amount"],
        )
        .withColumnsRenamed(
            {
                "previous_total_quantity": "previous_quantity",
                "running_total_amount": "running_amount",
            }
        )
        .drop("running_total_quantity", "previous_total_amount")
    )


@job
def top_item_cities(
    spark: SparkSession, data_dir: str, n: int = 3, distinct: bool = False
) -> DataFrame:
    """Return the delivery cities and packers of the ``n`` most expensive items, including ties.

    There is one row per invoice line, or one per city, packer and item with ``distinct``.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    top_items = top_n_with_ties(
        load(spark, data_dir, "stock_items"), ["unit_price"], n
    ).select("stock_item_id")
    cities = load(spark, data_dir, "customer_accounts").select(
        "customer_id",
        F.col("delivery_city_id").alias("city_id"),
        F.col("delivery_city_name").alias("city_name"),
    )
    deliveries = (
        join_invoice_lines(
            invoices,
            lines.join(
                broadcast_if_small(materialize(top_items)), "stock_item_id", "left_semi"
            ),
        )
        .join(cities.filter(F.col("city_id").isNotNull()), "customer_id")
        .join(
            load_person_names(spark, data_dir, "packed_by_person_id", "packed_by"),
            "packed_by_person_id",
        )
        .select("invoice_line_id", "city_id", "city_name", "packed_by", "stock_item_id")
    )
    return deliveries.drop("invoice_line_id").distinct() if distinct else deliveries


@job
def sales_by_tag_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly sales by the items' country of manufacture and tag.

    A line counts once under each of its item's tags, which are compared ignoring case and trailing spaces.
    Sales are pre-aggregated per item, so the exploded tags fan out items rather than lines.
    """
    yearly_sales = (
        join_invoice_lines(*load_invoices_and_lines(spark, data_dir))
        .groupBy(F.year("invoice_date").alias("sales_year"), "stock_item_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            F.sum(line_amount()).alias("total_amount"),
        )
    )
    distinct_tags = F.array_distinct(F.transform(F.array_compact("tags"), name_key))
    item_tags = with_custom_fields(load(spark, data_dir, "stock_items")).select(
        "stock_item_id", "country", F.explode(distinct_tags).alias("tag")
    )
    return (
        yearly_sales.join(item_tags, "stock_item_id")
        .groupBy("sales_year", "country", "tag")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("line_count", "total_quantity", "total_amount")
            ]
        )
    )


def _rank_items_by_month(
    spark: SparkSession, data_dir: str, year: int, n: int, order_by: Column
) -> DataFrame:
    """Return the first ``n`` items in each month of ``year``, ranked by ``order_by``.

    Items missing from the catalogue are dropped after ranking, which leaves gaps in the ranks.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    year_invoices = invoices.filter(
        F.col("invoice_date").between(date(year, 1, 1), date(year, 12, 31))
    )
    totals = with_year_and_month(compute_monthly_item_sales(year_invoices, lines))
    return (
        top_n_per_group(
            totals, ["sales_month"], [order_by, "stock_item_id"], n, "item_rank"
        )
        .join(load_item_names(spark, data_dir), "stock_item_id")
        .select(
            "sales_month",
            "item_rank",
            "stock_item_id",
            "stock_item_name",
            "total_quantity",
        )
        .orderBy("sales_month", "item_rank")
    )

"""Warehouse picking backlog and reconciliation of picked orders against invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_amount, zero_if_null
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.periods import with_cumulative_sums, day_spine, fill_periods
from tallyhouse.registry import job
from tallyhouse.sources.tables import load


def load_picked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders that have been fully picked."""
    return load(spark, data_dir, "sales_orders").filter(
        F.col("picking_completed_when").isNotNull()
    )


@job
def daily_picking_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders placed and the order and unit backlog for each day from the first order date to the last.

    An order is in the backlog from its order date through the last day that starts before picking completes.
    Each order emits one entry and one exit event, so the backlog is a cumulative sum of daily deltas, regardless
    of how long orders stay open.
    """
    orders = load(spark, data_dir, "sales_orders")
    order_units = (
        load(spark, data_dir, "order_lines")
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("units"))
    )
    last_backlog_date = (
        F.col("picking_completed_when") - F.expr("INTERVAL 1 MICROSECOND")
    ).cast("date")
    exit_date = F.when(
        last_backlog_date.isNotNull(),
        F.greatest(F.date_add(last_backlog_date, 1), "order_date"),
    )
    events = orders.join(order_units, "order_id", "left").select(
        "units",
        F.stack(F.lit(2), "order_date", F.lit(1), exit_date, F.lit(-1)).alias(
            "calendar_date", "sign"
        ),
    )
    deltas = events.groupBy("calendar_date").agg(
        F.count_if(F.col("sign") == 1).alias("orders_placed"),
        F.sum("sign").alias("order_change"),
        F.sum(F.col("sign") * F.col("units")).alias("unit_change"),
    )
    spine = day_spine(orders, "order_date", "calendar_date")
    daily = fill_periods(
        deltas, spine, ["orders_placed", "order_change", "unit_change"]
    )
    backlog = with_cumulative_sums(
        daily,
        "calendar_date",
        {"orders_waiting": "order_change", "units_waiting": "unit_change"},
    )
    return backlog.drop("order_change", "unit_change")


@job
def order_invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items of picked orders whose invoiced quantity or amount differs from what was picked.

    All invoices for an order are summed, and an order with no invoice counts as zero invoiced. Order lines and
    invoice lines are unioned and aggregated once, which avoids join fan-out on repeated items.
    """
    picked_lines = load(spark, data_dir, "order_lines").select(
        "order_id",
        "stock_item_id",
        "picked_quantity",
        line_amount("picked_quantity").alias("picked_amount"),
    )
    order_invoices = load(spark, data_dir, "invoices").filter(
        F.col("order_id").isNotNull()
    )
    invoiced_lines = (
        load(spark, data_dir, "invoice_lines")
        .join(order_invoices, "invoice_id")
        .select(
            "order_id",
            "stock_item_id",
            "quantity",
            line_amount().alias("invoiced_amount"),
        )
        .withColumnRenamed("quantity", "invoiced_quantity")
    )
    measure_cols = (
        "picked_quantity",
        "picked_amount",
        "invoiced_quantity",
        "invoiced_amount",
    )
    mismatches = (
        picked_lines.unionByName(invoiced_lines, allowMissingColumns=True)
        .groupBy("order_id", "stock_item_id")
        .agg(*[zero_if_null(F.sum(name)).alias(name) for name in measure_cols])
        .filter(
            "picked_quantity != invoiced_quantity OR picked_amount != invoiced_amount"
        )
    )
    return lookup_join(
        mismatches,
        load_picked_orders(spark, data_dir).select("order_id"),
        ["order_id"],
        "inner",
    )

"""Reports at invoice or invoice line grain."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    local_timestamp,
    month_end,
    month_start,
    try_add_days,
)
from tallyhouse.functions.money import line_amount
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.periods import with_running_total
from tallyhouse.plans.names import customer_names, load_salesperson_names
from tallyhouse.plans.orders.picking import load_picked_orders
from tallyhouse.plans.sales.facts import (
    invoice_totals,
    load_invoices_and_lines,
    compute_invoice_totals,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize

LEDGER_CLOSE_TIME = datetime(2017, 1, 1)


@job
def large_invoices(
    spark: SparkSession, data_dir: str, threshold: Decimal = Decimal(27_000)
) -> DataFrame:
    """Return the invoices strictly above ``threshold``, largest first, with the picked amount of their order.

    ``picked_total`` is null unless the order is fully picked. Invoices that share an order each show its full total.
    Large invoices are rare, so they are filtered first and only their orders' lines are aggregated.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    invoices = invoices.select(
        "invoice_id", "order_id", "salesperson_person_id", "invoice_date"
    )
    large_df = materialize(
        compute_invoice_totals(invoices, lines).filter(
            F.col("invoice_total") > threshold
        )
    )
    order_ids = broadcast_if_small(large_df.select("order_id"))
    picked_totals = (
        lookup_join(
            load(spark, data_dir, "order_lines"), order_ids, ["order_id"], "left_semi"
        )
        .groupBy("order_id")
        .agg(F.sum(line_amount("picked_quantity")).alias("picked_total"))
        .join(
            load_picked_orders(spark, data_dir)
            .select("order_id")
            .join(order_ids, "order_id", "left_semi"),
            "order_id",
        )
    )
    return (
        lookup_join(large_df, picked_totals, ["order_id"])
        .join(load_salesperson_names(spark, data_dir), "salesperson_person_id", "left")
        .select(
            "invoice_id",
            "invoice_date",
            "salesperson_name",
            "invoice_total",
            "picked_total",
        )
        .orderBy(F.desc("invoice_total"), "invoice_id")
    )


@job
def largest_invoice_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row with the customer, id and total of the largest invoice, breaking ties by lowest id.

    The customer is null if the lines have no matching invoice, and all columns are null if there are no lines.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    top_invoice = (
        invoice_totals(lines).orderBy(F.desc("invoice_total"), "invoice_id").limit(1)
    )
    customer = invoices.join(
        F.broadcast(top_invoice), "invoice_id", "left_semi"
    ).select("customer_id")
    combined = top_invoice.unionByName(customer, allowMissingColumns=True)
    return combined.agg(
        *[
            F.max(name).alias(name)
            for name in ("customer_id", "invoice_id", "invoice_total")
        ]
    )


@job
def running_total_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice line with its invoice total and cumulative sales through the end of its month."""
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    totals = _with_running_total(invoices, lines).select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "month_end",
        "invoice_total",
        "running_total",
    )
    per_line = lookup_join(
        lines.select("invoice_line_id", "invoice_id"), totals, ["invoice_id"], "inner"
    )
    return per_line.orderBy("invoice_date", "invoice_id", "invoice_line_id")


@job
def running_total_by_invoice(
    spark: SparkSession, data_dir: str, since: date = date(2015, 1, 1)
) -> DataFrame:
    """Return each invoice from ``since`` onward, with its total and cumulative sales from then through month end."""
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    return (
        _with_running_total(invoices.filter(F.col("invoice_date") >= since), lines)
        .join(customer_names(spark, data_dir), "customer_id", "left")
        .select(
            "invoice_id",
            "customer_name",
            "invoice_date",
            "invoice_total",
            "running_total",
        )
        .orderBy("invoice_date", "invoice_id")
    )


@job
def invoice_date_shifts(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Return each invoice's month boundaries, offset dates, due date and past-due status as of ``now``.

    ``now`` defaults to the current local time.
    """
    return shift_invoice_dates(
        load(spark, data_dir, "invoices"),
        load(spark, data_dir, "customer_accounts"),
        now,
    )


@job
def invoice_date_shifts_at_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``invoice_date_shifts`` as of the ledger close, so the result does not depend on the run date."""
    return invoice_date_shifts(spark, data_dir, now=LEDGER_CLOSE_TIME)


def shift_invoice_dates(
    invoices: DataFrame, customers: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Derive month boundaries, offset dates and a due date per invoice. ``now`` defaults to the current local time.

    A day that does not exist in the target month is clamped to the month end. The due date is null if the
    customer's payment terms are missing.
    """
    due_date = try_add_days("invoice_date", "payment_days")
    return invoices.join(
        customers.select("customer_id", "payment_days"), "customer_id", "left"
    ).select(
        "invoice_id",
        month_start("invoice_date").alias("month_start"),
        month_end("invoice_date").alias("month_end"),
        month_end("invoice_date", -1).alias("previous_month_end"),
        F.add_months("invoice_date", 1).alias("next_month_date"),
        (F.col("posted_at") + F.make_ym_interval(F.lit(1))).alias("posted_next_year"),
        due_date.alias("due_date"),
        (due_date < local_timestamp(now).cast("date")).alias("is_past_due"),
    )


def _with_running_total(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each invoice's total and the running total through the end of its month.

    Invoice totals are materialized because both the monthly sums and the output rows read them.
    """
    headers = invoices.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        month_end("invoice_date").alias("month_end"),
    )
    return with_running_total(
        materialize(compute_invoice_totals(headers, lines)),
        "month_end",
        "invoice_total",
        "running_total",
    )

"""Materialized sales tables for downstream reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import local_timestamp, month_start
from tallyhouse.functions.money import line_amount, zero_if_null
from tallyhouse.operators.joins import broadcast_if_small, lookup_join, key_range_filter
from tallyhouse.plans.names import (
    customer_names,
    load_item_names,
    load_salesperson_names,
)
from tallyhouse.plans.sales.facts import (
    merge_monthly_measures,
    load_invoices_and_lines,
    compute_monthly_measures,
    join_invoice_lines,
)
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.workspace import materialize


@job
def sales_detail_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invoice lines with customer, salesperson and item names to ``sales_detail``, partitioned by month.

    A name is null if its id is null or unmatched. Rows are rebalanced by month before the write, so a
    small partition produces one file and a large one is split across tasks.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    enriched_invoices = invoices.join(
        customer_names(spark, data_dir), "customer_id", "left"
    ).join(load_salesperson_names(spark, data_dir), "salesperson_person_id", "left")
    enriched_lines = lines.join(
        load_item_names(spark, data_dir), "stock_item_id", "left"
    )
    detail = join_invoice_lines(enriched_invoices, enriched_lines).select(
        "invoice_line_id",
        "invoice_id",
        "invoice_date",
        month_start("invoice_date").alias("invoice_month"),
        "customer_id",
        "customer_name",
        "salesperson_name",
        "stock_item_id",
        "stock_item_name",
        "quantity",
        "unit_price",
        line_amount().cast("decimal(38,2)").alias("amount"),
    )
    output = Output.for_job(spark, "sales-detail", output_dir)
    with output.next_version() as draft:
        draft.replace(
            "sales_detail",
            detail.hint("rebalance", "invoice_month"),
            partition_by=["invoice_month"],
        )
    return output.read("sales_detail").select(*detail.columns)


@job
def monthly_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    first_until: datetime = datetime(2016, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh ``monthly_summary`` and return each month's totals before and after the latest refresh.

    The initial load covers invoices posted before ``first_until``; a refresh adds all invoices posted since.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    output = Output.for_job(spark, "monthly-summary", output_dir)
    refresh_monthly_summary(output, invoices, lines, until=first_until)
    refresh_monthly_summary(output, invoices, lines)

    previous_summary = Output(spark, output.path, max(output.version - 1, 1)).read(
        "monthly_summary"
    )
    previous_totals = previous_summary.select(
        "invoice_month", F.struct("line_count", "total_amount").alias("before")
    )
    comparison = output.read("monthly_summary").join(
        previous_totals, "invoice_month", "left"
    )
    return comparison.select(
        "invoice_month",
        "line_count",
        "total_amount",
        zero_if_null("before.line_count").alias("lines_before"),
        F.col("before.total_amount").alias("amount_before"),
        (F.col("line_count") > zero_if_null("before.line_count")).alias("refreshed"),
    )


def refresh_monthly_summary(
    output: Output, invoices: DataFrame, lines: DataFrame, until: datetime | None = None
) -> None:
    """Merge invoices posted since the last refresh, and before ``until`` if given, into ``monthly_summary``.

    Assumes each invoice is posted with all its lines. A late-arriving invoice updates the month of its invoice
    date; other months are not rewritten. The high watermark is committed atomically with the summary, so the
    refresh is idempotent. More invoices may still arrive with a timestamp equal to the watermark, so that
    timestamp is read again, excluding the already processed invoices listed in ``taken_at_reach``.
    """
    stored_watermark = output.progress.get("posted_before")
    watermark = datetime.fromisoformat(stored_watermark) if stored_watermark else None
    pending = invoices
    empty_ids = invoices.select("invoice_id").limit(0)
    if watermark:
        processed_ids = output.read("taken_at_reach", default=empty_ids)
        pending = invoices.filter(
            F.col("posted_at") >= local_timestamp(watermark)
        ).join(processed_ids, "invoice_id", "left_anti")
    if until is None:
        max_posted_at = pending.agg(F.max("posted_at")).first()[0]
        is_up_to_date = max_posted_at is None
        until = max_posted_at or datetime.min
        ids_at_new_watermark = invoices.filter(
            F.col("posted_at") == local_timestamp(until)
        ).select("invoice_id")
    else:
        is_up_to_date = until <= (watermark or datetime.min)
        ids_at_new_watermark = empty_ids
        pending = pending.filter(F.col("posted_at") < local_timestamp(until))
    if watermark and is_up_to_date:
        return
    new_invoices = pending.select("invoice_id", "invoice_date")
    if watermark:
        new_invoices = broadcast_if_small(materialize(new_invoices))
        new_lines = lookup_join(
            lines.filter(key_range_filter(new_invoices, "invoice_id")),
            new_invoices,
            ["invoice_id"],
            "left_semi",
        )
        updated_months = merge_monthly_measures(
            output.read("monthly_summary"),
            compute_monthly_measures(new_invoices, new_lines),
        )
    else:
        updated_months = compute_monthly_measures(new_invoices, lines)
    with output.next_version() as draft:
        draft.upsert("monthly_summary", updated_months, ["invoice_month"])
        draft.replace("taken_at_reach", ids_at_new_watermark)
        draft.progress["posted_before"] = until.isoformat()

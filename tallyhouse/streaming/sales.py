"""Sales reports updated incrementally from streams of orders, invoices and their lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import key_range_filter
from tallyhouse.plans.sales.facts import (
    merge_monthly_measures,
    build_monthly_report,
    compute_monthly_measures,
)
from tallyhouse.plans.sales.salespeople import last_sales
from tallyhouse.registry import job
from tallyhouse.sources.output import Draft, Output
from tallyhouse.sources.schemas import DATE, ID, INT, build_schema
from tallyhouse.sources.tables import create_empty_df, load, load_stream
from tallyhouse.streaming.batches import run_micro_batches, lookup_stored_rows
from tallyhouse.workspace import materialize

_ORDER_SCHEMA = build_schema(order_id=ID, customer_id=ID, order_date=DATE)
_INVOICE_SCHEMA = build_schema(order_id=ID, invoice_id=ID, invoice_date=DATE)
_MATCH_SCHEMA = build_schema(
    order_id=ID, invoice_id=ID, customer_id=ID, order_date=DATE, days_to_invoice=INT
)


@job
def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``monthly_summary`` from the invoice line stream and return the monthly sales report.

    The stored aggregates are the only state, so late lines are never dropped. Each micro-batch reads only the
    invoices in its key range and rewrites only the affected months.
    """
    invoices = load(spark, data_dir, "invoices")
    lines = load_stream(spark, data_dir, "invoice_lines", files_per_batch)
    empty_summary = compute_monthly_measures(
        invoices, create_empty_df(spark, lines.schema)
    )
    output = Output.for_job(spark, "monthly-sales-stream", output_dir)

    def update_summary(batch_df: DataFrame, draft: Draft) -> None:
        stored_df = output.read("monthly_summary", default=empty_summary)
        delta_df = compute_monthly_measures(
            invoices.filter(key_range_filter(batch_df, "invoice_id")), batch_df
        )
        draft.upsert(
            "monthly_summary",
            merge_monthly_measures(stored_df, delta_df),
            ["invoice_month"],
        )

    run_micro_batches(lines, output, update_summary, every)
    return build_monthly_report(output.read("monthly_summary", default=empty_summary))


@job
def stream_last_sale_per_salesperson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each salesperson's latest sale and invoice count into ``last_sales`` from the invoice stream.

    The state store holds one row per salesperson. A backdated invoice is counted but doesn't replace a later sale.
    """
    updates = last_sales(load_stream(spark, data_dir, "invoices", files_per_batch))
    output = Output.for_job(spark, "last-sales-stream", output_dir)

    def upsert_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.upsert("last_sales", materialize(batch_df), ["salesperson_person_id"])

    run_micro_batches(updates, output, upsert_batch, every)
    return output.read("last_sales", default=create_empty_df(spark, updates.schema))


@job
def stream_order_invoice_match(
    spark: SparkSession,
    data_dir: str,
    within_days: int = 30,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Left join streamed orders to streamed invoices dated up to ``within_days`` later.

    An unmatched order yields one row with a null invoice. Either side can arrive arbitrarily late, so no watermark
    could bound a stream-stream join. Instead, state is kept in the append-only tables ``orders``, ``matches`` and
    ``early_invoices`` (invoices that arrived before their order), and each batch looks up only its own order IDs.
    """
    orders = load_stream(spark, data_dir, "sales_orders", files_per_batch).select(
        *_ORDER_SCHEMA.names
    )
    invoices = load_stream(spark, data_dir, "invoices", files_per_batch).select(
        *_INVOICE_SCHEMA.names
    )
    events = orders.unionByName(
        invoices.filter(F.col("order_id").isNotNull()), allowMissingColumns=True
    )
    empty_orders, empty_invoices, empty_matches = (
        create_empty_df(spark, schema)
        for schema in (_ORDER_SCHEMA, _INVOICE_SCHEMA, _MATCH_SCHEMA)
    )
    output = Output.for_job(spark, "order-match-stream", output_dir)

    def match_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_orders = batch_df.filter(F.col("invoice_id").isNull()).select(
            *_ORDER_SCHEMA.names
        )
        new_invoices = batch_df.filter(F.col("invoice_id").isNotNull()).select(
            *_INVOICE_SCHEMA.names
        )
        known_orders = new_orders
        pending_invoices = new_invoices
        if "orders" in output.tables:
            known_orders = known_orders.unionByName(
                lookup_stored_rows(new_invoices, "order_id", output, "orders")
            )
            pending_invoices = pending_invoices.unionByName(
                lookup_stored_rows(new_orders, "order_id", output, "early_invoices")
            )
        days_to_invoice = F.datediff("invoice_date", "order_date").alias(
            "days_to_invoice"
        )
        joined_df = materialize(
            pending_invoices.join(known_orders, "order_id", "left").select(
                "*", days_to_invoice
            )
        )
        draft.append("orders", new_orders)
        draft.append(
            "matches",
            joined_df.filter(F.col("days_to_invoice").between(0, within_days)).select(
                *_MATCH_SCHEMA.names
            ),
        )
        draft.append(
            "early_invoices",
            joined_df.filter(F.col("days_to_invoice").isNull()).select(
                *_INVOICE_SCHEMA.names
            ),
        )

    run_micro_batches(events, output, match_batch, every)
    matches = output.read("matches", default=empty_matches)
    matched_order_ids = matches.select("order_id").distinct()
    unmatched_orders = output.read("orders", default=empty_orders).join(
        matched_order_ids, "order_id", "left_anti"
    )
    return matches.unionByName(unmatched_orders, allowMissingColumns=True)


def get_unmatched_invoices(output: Output) -> DataFrame:
    """Return the invoices ingested by ``stream_order_invoice_match`` whose order has not arrived yet."""
    return output.read("early_invoices").join(
        output.read("orders"), "order_id", "left_anti"
    )

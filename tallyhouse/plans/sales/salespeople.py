"""Sales by salesperson."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.plans.names import customer_names, load_salesperson_names
from tallyhouse.plans.sales.facts import invoice_totals, load_invoices_and_lines
from tallyhouse.registry import job
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize


@job
def idle_salespeople(
    spark: SparkSession, data_dir: str, day: date = date(2015, 7, 4)
) -> DataFrame:
    """Return the salespeople with no invoices or credit notes dated ``day``."""
    daily_invoices = load(spark, data_dir, "invoices").filter(
        F.col("invoice_date") == day
    )
    active_ids = daily_invoices.select(
        F.col("salesperson_person_id").alias("person_id")
    ).distinct()
    salespeople = load(spark, data_dir, "people").filter("is_salesperson")
    return salespeople.join(active_ids, "person_id", "left_anti").select(
        "person_id", "full_name"
    )


@job
def last_sale_per_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salesperson's latest sale with its customer, date and total.

    If that invoice has no lines or an unknown customer, the salesperson is excluded, with no fallback to an
    earlier sale.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    latest_sales = broadcast_if_small(materialize(last_sales(invoices)))
    return (
        invoice_totals(lookup_join(lines, latest_sales, ["invoice_id"], "left_semi"))
        .join(latest_sales, "invoice_id")
        .join(load_salesperson_names(spark, data_dir), "salesperson_person_id")
        .join(customer_names(spark, data_dir), "customer_id")
        .select(
            "salesperson_person_id",
            "salesperson_name",
            "invoice_id",
            "customer_id",
            "customer_name",
            "invoice_date",
            "invoice_total",
        )
        .orderBy("salesperson_person_id")
    )


def last_sales(invoices: DataFrame) -> DataFrame:
    """Return each salesperson's latest invoice and invoice count, breaking date ties by highest invoice id.

    Uses a single aggregation, so ``invoices`` can also be a streaming DataFrame.
    """
    latest_invoice = F.max(F.struct("invoice_date", "invoice_id", "customer_id"))
    return (
        invoices.filter(F.col("salesperson_person_id").isNotNull())
        .groupBy("salesperson_person_id")
        .agg(latest_invoice.alias("last"), F.count("*").alias("invoice_count"))
        .select(
            "salesperson_person_id",
            "last.invoice_id",
            "last.customer_id",
            "last.invoice_date",
            "invoice_count",
        )
    )

"""Sales by month."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.periods import fill_periods, month_spine
from tallyhouse.plans.sales.facts import (
    build_monthly_report,
    load_invoices_and_lines,
    compute_monthly_measures,
    with_year_and_month,
)
from tallyhouse.registry import job

HIGH_MONTHLY_SALES_THRESHOLD = Decimal(4_600_000)


@job
def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean unit price and total sales for each month that has invoice lines.

    The mean ignores null prices, is not weighted by quantity, and is truncated to six decimal places.
    """
    measures = compute_monthly_measures(*load_invoices_and_lines(spark, data_dir))
    return (
        build_monthly_report(measures)
        .drop("line_count")
        .orderBy("sales_year", "sales_month")
    )


@job
def monthly_sales_above(
    spark: SparkSession,
    data_dir: str,
    threshold: Decimal = HIGH_MONTHLY_SALES_THRESHOLD,
) -> DataFrame:
    """Return the months with sales strictly above ``threshold``."""
    return (
        monthly_sales(spark, data_dir)
        .filter(F.col("total_amount") > threshold)
        .drop("avg_unit_price")
    )


@job
def monthly_sales_filled(
    spark: SparkSession,
    data_dir: str,
    threshold: Decimal = HIGH_MONTHLY_SALES_THRESHOLD,
    include_last: bool = False,
) -> DataFrame:
    """Return the months with sales above ``threshold``, plus a zero-filled row for each month with no priced lines.

    The month spine spans all invoices. If the last month has invoices only on its first day, the spine includes it
    only with ``include_last``.
    """
    invoices, lines = load_invoices_and_lines(spark, data_dir)
    spine = month_spine(invoices, "invoice_date", "invoice_month", include_last)
    months = fill_periods(
        compute_monthly_measures(invoices, lines),
        spine,
        ["priced_lines", "total_amount"],
    )
    filtered_months = months.filter(
        (F.col("total_amount") > threshold) | (F.col("priced_lines") == 0)
    )
    return with_year_and_month(filtered_months.select("invoice_month", "total_amount"))

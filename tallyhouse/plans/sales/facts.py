"""Sales facts at the grains shared by the sales reports.

The same rules apply throughout. A line is included only if its invoice exists. Its amount is quantity times the
price paid; credit notes have negative quantities, and lines are not deduplicated. Sums ignore lines with a null
price, and are null if no line has a price.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import line_amount, truncated_mean
from tallyhouse.sources.tables import load

MONTHLY_MEASURES = ("line_count", "priced_lines", "price_total", "total_amount")


def load_invoices_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "invoices"), load(spark, data_dir, "invoice_lines")


def join_invoice_lines(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join each line to its invoice."""
    return lines.join(invoices, "invoice_id")


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Sum line amounts into an ``invoice_total`` per ``invoice_id``."""
    return lines.groupBy("invoice_id").agg(F.sum(line_amount()).alias("invoice_total"))


def compute_invoice_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``invoice_total`` to each invoice, dropping invoices that have no lines."""
    return invoices.join(invoice_totals(lines), "invoice_id")


def compute_monthly_measures(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``MONTHLY_MEASURES`` per ``invoice_month``. The measures are additive, so results can be merged.

    Lines are pre-aggregated per invoice to reduce the data shuffled for the join.
    """
    per_invoice = lines.groupBy("invoice_id").agg(
        F.count("*").alias("line_count"),
        F.count("unit_price").alias("priced_lines"),
        F.sum("unit_price").alias("price_total"),
        F.sum(line_amount()).alias("total_amount"),
    )
    invoice_months = invoices.select(
        "invoice_id", month_start("invoice_date").alias("invoice_month")
    )
    return _sum_by_month(per_invoice.join(invoice_months, "invoice_id"))


def merge_monthly_measures(existing: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` to the ``existing`` monthly measures, returning only the months present in ``delta``."""
    combined = existing.unionByName(
        delta.withColumn("_added", F.lit(True)), allowMissingColumns=True
    )
    return (
        _sum_by_month(combined, F.bool_or("_added").alias("_added"))
        .filter("_added")
        .drop("_added")
    )


def build_monthly_report(measures: DataFrame) -> DataFrame:
    """Format the output of ``compute_monthly_measures`` as a report, with the unweighted mean unit price."""
    return with_year_and_month(measures).select(
        "sales_year",
        "sales_month",
        "line_count",
        truncated_mean("price_total", "priced_lines").alias("avg_unit_price"),
        "total_amount",
    )


def compute_monthly_item_sales(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate sales by ``invoice_month`` and ``stock_item_id``, including items missing from the catalogue.

    An item has no row for months in which it has no lines.
    """
    return (
        join_invoice_lines(invoices, lines)
        .groupBy(month_start("invoice_date").alias("invoice_month"), "stock_item_id")
        .agg(
            F.sum(line_amount()).alias("total_amount"),
            F.min("invoice_date").alias("first_sale_date"),
            F.sum("quantity").alias("total_quantity"),
        )
    )


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Replace ``invoice_month`` with the leading columns ``sales_year`` and ``sales_month``."""
    date_parts = F.year("invoice_month").alias("sales_year"), F.month(
        "invoice_month"
    ).alias("sales_month")
    return df.select(*date_parts, "*").drop("invoice_month")


def _sum_by_month(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return df.groupBy("invoice_month").agg(
        *[F.sum(name).alias(name) for name in MONTHLY_MEASURES], *extra_aggs
    )

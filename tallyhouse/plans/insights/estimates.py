"""Approximate reports built on mergeable sketches, where an exact result would need a sort or a large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.sketches import (
    find_frequent_values,
    approx_percentiles_per_group,
    with_approx_ntile,
)
from tallyhouse.plans.sales.facts import (
    load_invoices_and_lines,
    join_invoice_lines,
    compute_invoice_totals,
)
from tallyhouse.registry import job
from tallyhouse.sources.tables import load

# 2**14 HyperLogLog registers give the distinct count a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


@job
def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact line counts and approximate distinct customer and item counts per month, per year and overall.

    Sketches are built once per month, then merged for the yearly and overall counts.
    """
    monthly_sketches = (
        join_invoice_lines(*load_invoices_and_lines(spark, data_dir))
        .groupBy(month_start("invoice_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("stock_item_id", DISTINCT_SKETCH_BITS).alias("items"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("approx_items"),
        )
    )


@job
def approx_invoice_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's priced invoice count and the approximate p50, p90 and p99 of the invoice totals.

    Each percentile is an actual invoice total whose rank is within 0.05% of the requested rank.
    """
    totals = compute_invoice_totals(*load_invoices_and_lines(spark, data_dir))
    monthly = totals.select(
        month_start("invoice_date").alias("invoice_month"), "invoice_total"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approx_percentiles_per_group(
        monthly, "invoice_month", "invoice_total", quantiles, count="invoice_count"
    )


@job
def approx_frequent_items(
    spark: SparkSession, data_dir: str, share: float = 0.0005, error: float = 0.0001
) -> DataFrame:
    """Return the items that appear on at least ``share`` of all order lines, with approximate counts.

    Each count is off by less than ``error`` times the total line count. Items with a frequency below
    ``share - error`` are never returned.
    """
    frequent_items = find_frequent_values(
        load(spark, data_dir, "order_lines"), "stock_item_id", share, error
    )
    return frequent_items.toDF("stock_item_id", "approx_lines", "total_lines")


@job
def approx_line_weight_groups(
    spark: SparkSession, data_dir: str, groups: int = 30
) -> DataFrame:
    """Assign order lines to ``groups`` approximately equal-sized buckets by shipping weight.

    Items without a unit weight are excluded. Equal weights share a bucket, which can leave other buckets empty.
    """
    weights = (
        load(spark, data_dir, "stock_items")
        .select("stock_item_id", "typical_weight_per_unit")
        .dropna()
    )
    lines = load(spark, data_dir, "order_lines").join(weights, "stock_item_id")
    line_weight = (
        (F.col("quantity") * F.col("typical_weight_per_unit"))
        .cast("decimal(38,3)")
        .alias("line_weight")
    )
    return with_approx_ntile(
        lines.select("order_line_id", line_weight),
        "line_weight",
        groups,
        "weight_group",
    )

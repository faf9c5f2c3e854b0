"""Reports on suppliers and their purchase orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import dotted_date, month_start
from tallyhouse.functions.text import is_blank, name_matches, name_key
from tallyhouse.operators.reshape import unpivot_cross_table, pivot_by_dimension
from tallyhouse.plans.names import load_person_names
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize


@job
def suppliers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suppliers that have no purchase orders."""
    suppliers_with_orders = (
        load(spark, data_dir, "purchase_orders").select("supplier_id").distinct()
    )
    suppliers = load(spark, data_dir, "supplier_accounts").select(
        "supplier_id", "supplier_name"
    )
    return suppliers.join(suppliers_with_orders, "supplier_id", "left_anti")


@job
def air_freight_deliveries(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2013, 1, 1),
    last_day: date = date(2013, 1, 31),
    methods: Sequence[str] = ("Air Freight", "Refrigerated Air Freight"),
) -> DataFrame:
    """Return finalized air freight purchase orders due in a date range, with the supplier and its primary contact.

    Orders without a matching supplier or contact are excluded.
    """
    due_orders = load(spark, data_dir, "purchase_orders").filter(
        F.col("expected_delivery_date").between(first_day, last_day)
        & F.col("is_order_finalized")
        & name_matches("delivery_method_name", *methods)
    )
    contacts = load_person_names(
        spark, data_dir, "primary_contact_person_id", "contact_person"
    )
    suppliers = load(spark, data_dir, "supplier_accounts").join(
        contacts, "primary_contact_person_id"
    )
    return due_orders.join(suppliers, "supplier_id").select(
        "purchase_order_id",
        "delivery_method_name",
        "expected_delivery_date",
        "supplier_name",
        "contact_person",
    )


@job
def delivery_method_pivot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a pivot table of purchase order counts by due month and delivery method, and return it unpivoted.

    The columns of ``delivery_methods_by_month`` are the methods found in the data, lower-cased and without
    trailing spaces. An order without a method still produces a row for its month, and an order without a date
    still produces a column for its method.
    """
    group_cols = month_start("expected_delivery_date").alias("due_month"), name_key(
        "delivery_method_name"
    ).alias("method")
    counts = materialize(
        load(spark, data_dir, "purchase_orders").groupBy(*group_cols).count()
    )
    methods = counts.filter(~is_blank("method")).select("method").distinct()
    dated_counts = counts.filter(F.col("due_month").isNotNull())
    pivot_df = pivot_by_dimension(
        dated_counts,
        "due_month",
        methods,
        key="method",
        label="method",
        value="count",
        format_period=dotted_date,
    )
    output = Output.for_job(spark, "delivery-methods", output_dir)
    with output.next_version() as staged_version:
        staged_version.replace("delivery_methods_by_month", pivot_df)
    return unpivot_cross_table(
        output.read("delivery_methods_by_month"), "due_month", "order_count"
    )

"""Reports on the bill-to hierarchy, which links each account to the account that pays for it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.hierarchy import find_roots, roll_up
from tallyhouse.operators.reshape import concat_list_parts, aggregate_list_parts
from tallyhouse.plans.sales.facts import load_invoices_and_lines, compute_invoice_totals
from tallyhouse.registry import job
from tallyhouse.sources.tables import load


@job
def billing_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's root bill-to account and the number of hops to it, or a flag if the chain has a cycle.

    An account is its own root if its bill-to id is null, references itself or matches no account.
    """
    return find_roots(
        load(spark, data_dir, "customer_accounts"), "customer_id", "bill_to_customer_id"
    )


@job
def billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's own sales, plus the rolled-up count and sales of itself and its bill-to descendants.

    Accounts in a cycle are billed through each other, so they have equal totals.
    """
    customer_sales_df = (
        compute_invoice_totals(*load_invoices_and_lines(spark, data_dir))
        .groupBy("customer_id")
        .agg(F.sum("invoice_total").alias("amount"))
    )
    accounts_df = (
        load(spark, data_dir, "customer_accounts")
        .join(customer_sales_df, "customer_id", "left")
        .withColumns(
            {"members": F.lit(1).cast("bigint"), "amount": zero_if_null("amount")}
        )
    )
    return roll_up(
        accounts_df, "customer_id", "bill_to_customer_id", ["members", "amount"]
    ).select(
        "customer_id",
        F.col("rolled_members").alias("member_count"),
        F.col("amount").alias("own_amount"),
        "rolled_amount",
    )


@job
def customer_label_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pivot column lists ``[2],[3]`` and ``[2] as [name],...`` for each bill-to account's customers.

    The lists are ordered by id and never truncated. They are concatenated from ``customer_label_parts``; use that
    report instead when an account's list would be too large for a single value.
    """
    parts_df = customer_label_parts(spark, data_dir).withColumnRenamed(
        "customer_count", "entry_count"
    )
    lists_df = concat_list_parts(
        parts_df, ["bill_to_customer_id"], ["id_list", "label_list"], ","
    )
    return lists_df.withColumnRenamed("entry_count", "customer_count")


@job
def customer_label_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill-to account's id and label lists in parts of up to 4,096 customers; sort by ``first_id``."""
    bracketed_id = F.concat(F.lit("["), F.col("customer_id").cast("string"), F.lit("]"))
    entries = {
        "id_list": bracketed_id,
        "label_list": F.concat(
            bracketed_id, F.lit(" as ["), "customer_name", F.lit("]")
        ),
    }
    customers_df = load(spark, data_dir, "customer_accounts")
    parts_df = aggregate_list_parts(
        customers_df, ["bill_to_customer_id"], "customer_id", entries, ","
    )
    return parts_df.withColumnRenamed("entry_count", "customer_count")

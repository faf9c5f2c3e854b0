"""Reusable reports exposed as Spark SQL functions.

These are SQL UDFs rather than Python UDFs, so Spark inlines them and decorrelates per-row calls into a single join.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_amount
from tallyhouse.operators.series import SERIES_SQL
from tallyhouse.plans.customers.purchases import (
    get_mean_line_amounts,
    get_ordered_item_names,
)
from tallyhouse.plans.sales.facts import load_invoices_and_lines, join_invoice_lines
from tallyhouse.plans.sales.invoices import largest_invoice_customer
from tallyhouse.registry import job
from tallyhouse.sources.tables import load, register_tables

_SERIES_PARAMS_SQL = "(SELECT first_time AS _start, end_time AS _end, part AS _part, increment AS _increment)"

_SQL_FUNCTION_DEFINITIONS = (
    """
    largest_invoice_customer_id() RETURNS BIGINT
    COMMENT 'The customer of the largest single invoice.'
    RETURN SELECT max(customer_id) FROM tallyhouse_largest_invoice
    """,
    """
    mean_line_amount(customer BIGINT) RETURNS DECIMAL(38,6)
    COMMENT 'The mean amount of the priced order lines of a customer; null if there are none.'
    RETURN SELECT max(mean_line_amount) FROM tallyhouse_mean_line_amounts WHERE customer_id = customer
    """,
    """
    invoice_totals(customer BIGINT) RETURNS TABLE (customer_id BIGINT, invoice_id BIGINT, invoice_total DECIMAL(38,2))
    COMMENT 'The total of each invoice of a customer. An unknown customer is an error.'
    RETURN SELECT customer_id, invoice_id, invoice_total FROM tallyhouse_invoice_totals WHERE customer_id = customer
        UNION ALL
        SELECT NULL, NULL, NULL
        FROM (SELECT count(*) AS found FROM tallyhouse_customers WHERE customer_id = customer)
        WHERE assert_true(found > 0, format_string('Customer not found: customer_id = %d', customer)) IS NOT NULL
    """,
    """
    ordered_items(customer BIGINT) RETURNS TABLE (stock_item_name STRING)
    COMMENT 'The distinct item names that a customer has ordered.'
    RETURN SELECT stock_item_name FROM tallyhouse_ordered_items WHERE customer_id = customer
    """,
)

_ACCOUNT_SUMMARY_SQL = """
WITH invoiced AS (
    SELECT account.customer_id, count(*) AS invoice_count, sum(invoice_total) AS invoiced_amount
    FROM tallyhouse_customers AS account, LATERAL invoice_totals(account.customer_id)
    GROUP BY ALL
), ordered AS (
    SELECT customer_id, count(*) AS item_name_count
    FROM tallyhouse_customers, LATERAL ordered_items(customer_id)
    GROUP BY ALL
), years AS (
    SELECT customer_id, count(*) AS account_years, max(series_date) AS account_year_start
    FROM tallyhouse_customers, LATERAL date_series(coalesce(account_opened_date, :until), :until, 'year')
    GROUP BY ALL
)
SELECT customer_id, customer_name, coalesce(invoice_count, 0) AS invoice_count, invoiced_amount,
    mean_line_amount(customer_id) AS mean_line_amount,
    coalesce(item_name_count, 0) AS item_name_count,
    customer_id <=> largest_invoice_customer_id() AS has_largest_invoice,
    coalesce(account_years, 0) AS account_years, account_year_start
FROM tallyhouse_customers
LEFT JOIN invoiced USING (customer_id)
LEFT JOIN ordered USING (customer_id)
LEFT JOIN years USING (customer_id)
"""


@job
def customer_account_summary(
    spark: SparkSession, data_dir: str, until: date = date(2017, 1, 1)
) -> DataFrame:
    """Summarise each customer's invoices, mean order line amount, distinct items and tenure using the SQL functions.

    Account years start on the opening date and on each of its anniversaries before ``until``.
    """
    register_routines(spark, data_dir)
    return spark.sql(_ACCOUNT_SUMMARY_SQL, args={"until": until})


@job
def sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL ``query`` with the input tables and the functions from ``register_routines`` registered."""
    register_tables(spark, data_dir)
    register_routines(spark, data_dir)
    return spark.sql(query)


def register_routines(spark: SparkSession, data_dir: str) -> None:
    """Register the temporary SQL functions and their backing views in this session.

    The scalar functions are ``largest_invoice_customer_id()`` and ``mean_line_amount(customer)``. The table
    functions are ``invoice_totals(customer)``, ``ordered_items(customer)`` and ``date_series``.
    """
    largest_invoice_customer(spark, data_dir).createOrReplaceTempView(
        "tallyhouse_largest_invoice"
    )
    get_mean_line_amounts(spark, data_dir).createOrReplaceTempView(
        "tallyhouse_mean_line_amounts"
    )
    load(spark, data_dir, "customer_accounts").createOrReplaceTempView(
        "tallyhouse_customers"
    )
    # Join before aggregating so that a customer filter is pushed down and only that customer's lines are summed.
    by_invoice = join_invoice_lines(*load_invoices_and_lines(spark, data_dir)).groupBy(
        "customer_id", "invoice_id"
    )
    by_invoice.agg(F.sum(line_amount()).alias("invoice_total")).createOrReplaceTempView(
        "tallyhouse_invoice_totals"
    )
    get_ordered_item_names(spark, data_dir).createOrReplaceTempView(
        "tallyhouse_ordered_items"
    )
    for definition in _SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    register_date_series(spark)


def register_date_series(spark: SparkSession) -> None:
    """Register the table function ``date_series(first_time, end_time, part, increment = 1)``, which reads no tables."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
        date_series(first_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, part STRING, increment INT DEFAULT 1)
        RETURNS TABLE (step_no INT, series_date DATE)
        COMMENT 'Dates by day, month or year steps from the first time up to, but not including, the end.'
        RETURN {SERIES_SQL.format(requests=_SERIES_PARAMS_SQL)}
        """)

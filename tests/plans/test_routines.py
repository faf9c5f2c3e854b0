"""Tests that the SQL functions and single-customer reports match the full-table reports."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.customers import purchases
from tallyhouse.plans.customers.accounts import account_date_series
from tallyhouse.plans.routines import customer_account_summary, register_routines
from tallyhouse.plans.sales.invoices import largest_invoice_customer
from tallyhouse.sources.tables import load
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module", autouse=True)
def routines(spark, awkward_dir):
    register_routines(spark, awkward_dir)
    load(spark, awkward_dir, "customer_accounts").createOrReplaceTempView("accounts")


def test_largest_invoice_customer_id_matches_report(spark, awkward_dir):
    expected_df = largest_invoice_customer(spark, awkward_dir).select("customer_id")
    assert_same_rows(spark.sql("SELECT largest_invoice_customer_id()"), expected_df)


@pytest.mark.parametrize(
    ("sql", "report"),
    [
        (
            "SELECT customer_id, mean_line_amount(customer_id) FROM accounts",
            purchases.customer_mean_line_amount,
        ),
        (
            "SELECT t.* FROM accounts a, LATERAL invoice_totals(a.customer_id) t",
            purchases.customer_invoice_totals,
        ),
        (
            "SELECT customer_id, customer_name, stock_item_name FROM accounts, LATERAL ordered_items(customer_id)",
            purchases.customer_ordered_items,
        ),
    ],
)
def test_correlated_call_is_planned_as_equi_join(spark, awkward_dir, sql, report):
    result_df = spark.sql(sql)
    assert_same_rows(result_df, report(spark, awkward_dir))
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("sql", "report"),
    [
        (
            "SELECT mean_line_amount(2) AS mean_line_amount",
            purchases.customer_mean_line_amount,
        ),
        (
            "SELECT * FROM invoice_totals(customer => 2)",
            purchases.customer_invoice_totals,
        ),
        ("SELECT * FROM ordered_items(2)", purchases.customer_ordered_items),
    ],
)
def test_single_customer_result_matches_filtered_report(
    spark, awkward_dir, sql, report
):
    expected_df = report(spark, awkward_dir).filter("customer_id = 2")
    assert not expected_df.isEmpty()
    assert_same_rows(report(spark, awkward_dir, 2), expected_df)
    assert_same_rows(spark.sql(sql), expected_df.select(*spark.sql(sql).columns))


def test_unknown_customer_handling(spark, awkward_dir, caplog):
    assert (
        collect_tuples(
            purchases.customer_invoice_totals(spark, awkward_dir, customer_id=61)
        )
        == []
    )
    assert "Customer not found: customer_id = 61" in caplog.text
    assert collect_tuples(
        purchases.customer_mean_line_amount(spark, awkward_dir, 777)
    ) == [(777, None)]
    assert collect_tuples(
        spark.sql("SELECT mean_line_amount(777), mean_line_amount(NULL)")
    ) == [(None, None)]
    with pytest.raises(PySparkException, match="Customer not found: customer_id = 61"):
        spark.sql("SELECT * FROM invoice_totals(61)").collect()


def test_customer_filter_is_pushed_below_aggregation(spark):
    plan = get_physical_plan(spark.sql("SELECT * FROM invoice_totals(2)"))
    assert (
        plan.index("partial_sum")
        < plan.index("Join")
        < plan.index("EqualTo(customer_id,2)")
    )


def test_account_summary_combines_all_five_sql_functions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customer_accounts=[
            {
                "customer_id": 1,
                "customer_name": "Ann",
                "account_opened_date": date(2012, 2, 29),
            },
            {"customer_id": 2, "customer_name": "Bo"},
        ],
        invoices=[{"invoice_id": key, "customer_id": 1} for key in (1, 2, 3)],
        invoice_lines=[
            {"invoice_id": 1, "quantity": 3, "unit_price": 5},
            {"invoice_id": 2, "quantity": 1},
        ],
        sales_orders=[{"order_id": 1, "customer_id": 1}],
        order_lines=[
            {"order_id": 1, "stock_item_id": key, "quantity": 1, "unit_price": key % 2}
            for key in (1, 2, 3)
        ],
        stock_items=[
            {"stock_item_id": 1, "stock_item_name": "Mug"},
            {"stock_item_id": 2, "stock_item_name": "MUG "},
        ],
    )
    expected_ann = (1, "Ann", 2, 15, Decimal("0.666666"), 1, True, 5, date(2016, 2, 28))
    summary_df = customer_account_summary(spark.newSession(), data_dir)
    assert_same_rows(
        summary_df, [expected_ann, (2, "Bo", 0, None, None, 0, False, 0, None)]
    )


def test_date_series_with_literal_arguments(spark):
    series = collect_tuples(
        spark.sql("SELECT * FROM date_series('2000-07-12', '2001-12-12', ' MONTH ')")
    )
    assert (len(series), series[0], series[-1]) == (
        17,
        (0, date(2000, 7, 12)),
        (16, date(2001, 11, 12)),
    )


def test_date_series_in_lateral_join(spark, awkward_dir):
    result_df = spark.sql(
        """SELECT customer_id, 'day', step_no, series_date
           FROM (SELECT * FROM accounts WHERE account_opened_date IS NOT NULL),
                LATERAL date_series(account_opened_date, DATE '2017-01-01', 'day', increment => 90)"""
    )
    assert_same_rows(
        result_df, account_date_series(spark, awkward_dir).filter("date_part = 'day'")
    )
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "arguments", ["'2001-01-01', 'week'", "'2001-01-01', 'day', 0", "NULL, 'day'"]
)
def test_date_series_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(PySparkException, match="USER_RAISED_EXCEPTION"):
        spark.sql(f"SELECT * FROM date_series('2000-01-01', {arguments})").collect()

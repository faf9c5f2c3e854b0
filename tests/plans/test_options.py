"""Tests for job keyword arguments and for session settings that must not affect results."""

from datetime import date, datetime

import pytest
from tallyhouse.plans.customers.accounts import country_codes
from tallyhouse.registry import get_all_jobs, get_reference_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    settings,
    collect_tuples,
    write_tables,
)

JOBS = get_all_jobs()


@pytest.mark.parametrize(
    ("now", "today"),
    [((), "current_date"), ((datetime(2016, 3, 1, 23),), "DATE '2016-03-01'")],
)
def test_due_date_comparison_defaults_to_current_time(spark, awkward_dir, now, today):
    sql = get_reference_sql(JOBS["invoice_date_shifts_at_close"]).replace(
        "DATE '2017-01-01'", today
    )
    assert_matches_sql(
        JOBS["invoice_date_shifts"](spark, awkward_dir, *now), awkward_dir, sql
    )


@pytest.mark.parametrize(
    "name",
    ["invoice_date_shifts_at_close", "daily_picking_backlog", "monthly_sales_refresh"],
)
def test_results_are_independent_of_session_time_zone(spark, awkward_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), awkward_dir, get_reference_sql(JOBS[name])
        )


@pytest.mark.parametrize("name", ["item_buyers", "top_item_cities"])
def test_distinct_drops_line_id_and_deduplicates(spark, awkward_dir, name):
    line_rows = collect_tuples(JOBS[name](spark, awkward_dir))
    assert_same_rows(
        JOBS[name](spark, awkward_dir, distinct=True),
        list({row[1:] for row in line_rows}),
    )


def test_distinct_calendar_has_one_row_per_order(spark, tmp_path):
    order = {
        "order_id": 7,
        "customer_id": 1,
        "order_date": date(2016, 5, 3),
        "picking_completed_when": datetime.max,
    }
    data_dir = write_tables(
        tmp_path,
        customer_accounts=[{"customer_id": 1, "customer_name": "Ann"}],
        sales_orders=[order, order | {"order_id": 8}],
        order_lines=[
            {"order_id": key, "quantity": quantity}
            for key, quantity in [(7, 21), (7, 30), (8, 20)]
        ],
    )
    calendar_df = JOBS["order_calendar"](
        spark, data_dir, locale="en", chronological=True, distinct=True
    )
    assert collect_tuples(calendar_df) == [(7, "03.05.2016", "May", 2, 2, "Ann")]


def test_chronological_calendar_is_sorted_by_date(spark, awkward_dir):
    rows = JOBS["order_calendar"](
        spark, awkward_dir, chronological=True, locale="en"
    ).collect()
    sort_keys = [
        (
            row.order_quarter,
            row.year_third,
            datetime.strptime(row.order_date_text, "%d.%m.%Y"),
        )
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and rows[0].month_name == "January"


@pytest.mark.parametrize(
    ("prices", "cheapest"), [([2, 1, 1], [1, 2]), ([2, 1, None], [])]
)
def test_cheapest_items_across_all_suppliers(spark, tmp_path, prices, cheapest):
    items = [
        {"stock_item_id": key, "supplier_id": key, "unit_price": price}
        for key, price in enumerate(prices)
    ]
    result_df = JOBS["cheapest_items_all"](
        spark, write_tables(tmp_path, stock_items=items), per_supplier=False
    )
    assert sorted(row.stock_item_id for row in result_df.collect()) == cheapest


def test_country_codes_are_unpivoted_into_one_column(spark):
    schema = "country_id int, country_name string, iso_alpha3_code string, iso_numeric_code int"
    codes_df = country_codes(
        create_df(
            spark, schema, [(1, "Belgium", "BEL", 56), (2, "Nowhere", None, None)]
        )
    )
    assert_same_rows(
        codes_df,
        [
            (1, "Belgium", "iso_alpha3_code", "BEL"),
            (1, "Belgium", "iso_numeric_code", "56"),
        ],
    )

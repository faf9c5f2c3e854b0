from datetime import date

import pytest

from tallyhouse.operators import periods
from tests.support import assert_same_rows, create_df


def month(number):
    return date(2016, number, 1)


def days(spark, *values):
    return create_df(spark, "day date", [(value,) for value in values])


@pytest.mark.parametrize(
    ("dates", "include_last", "months"),
    [
        ([date(2016, 1, 15), month(4), None], False, [1, 2, 3]),
        ([date(2016, 1, 15), month(4)], True, [1, 2, 3, 4]),
        ([date(2016, 1, 31), date(2016, 2, 2)], False, [1, 2]),
        ([month(1)], False, [1]),
        ([], False, []),
    ],
)
def test_month_spine(spark, dates, include_last, months):
    spine_df = periods.month_spine(days(spark, *dates), "day", "month", include_last)
    assert_same_rows(spine_df, days(spark, *map(month, months)))


def test_day_spine_includes_start_and_end_dates(spark):
    spine_df = periods.day_spine(days(spark, date(2016, 2, 28), month(3)), "day", "day")
    assert_same_rows(
        spine_df, days(spark, date(2016, 2, 28), date(2016, 2, 29), month(3))
    )


def test_pad_periods_adds_missing_periods_and_drops_rows_outside_spine(spark):
    sales = [(month(1), "a", 1), (month(1), "b", None), (month(9), "a", 5)]
    sales_df = create_df(spark, "day date, item string, units int", sales)
    padded_df = periods.pad_periods(
        sales_df, days(spark, month(1), month(2)), ["units"]
    )
    assert_same_rows(
        padded_df, [(month(1), "a", 1), (month(1), "b", 0), (month(2), None, 0)]
    )


def test_rows_in_same_period_share_running_total(spark):
    sales = [
        (month(1), None),
        (month(2), 3),
        (month(2), 4),
        (month(3), None),
        (month(5), -1),
    ]
    result_df = periods.with_running_total(
        create_df(spark, "day date, amount int", sales), "day", "amount", "so_far"
    )
    assert_same_rows(
        result_df, [(*sale, total) for sale, total in zip(sales, [None, 7, 7, 7, 6])]
    )


def test_month_gaps_are_filled_per_key(spark):
    sales = [("a", date(2015, 11, 1), 1), ("a", month(2), 2), ("b", month(6), 3)]
    filled_df = periods.fill_month_gaps(
        create_df(spark, "item string, day date, n int", sales), ["item"], "day", ["n"]
    )
    gap_rows = [("a", date(2015, 12, 1), 0, 1, 1), ("a", month(1), 0, 0, 1)]
    assert filled_df.columns == ["item", "day", "n", "previous_n", "running_n"]
    assert_same_rows(
        filled_df,
        [(*sales[0], None, 1), *gap_rows, (*sales[1], 0, 3), (*sales[2], None, 3)],
    )

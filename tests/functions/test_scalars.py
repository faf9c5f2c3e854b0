from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.conversion import try_parse_text, to_text
from tallyhouse.functions.money import truncated_mean
from tallyhouse.functions.text import (
    contains_text,
    is_blank,
    name_matches,
    starts_with_text,
)
from tallyhouse.sources.schemas import DATE, BOOLEAN, ID, INT, MEASURE, PRICE
from tests.support import assert_expression_results, create_df, settings, collect_tuples


def test_name_matches_ignores_only_case_and_trailing_spaces(spark):
    expected = {
        "ÉCLAIR  ": True,
        "ЛАВКА": True,
        " éclair": False,
        "eclair": False,
        "éclair\t": False,
        None: None,
    }
    assert_expression_results(
        spark, "string", name_matches("value", "Éclair", "лавка "), expected
    )


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    assert_expression_results(
        spark,
        "string",
        is_blank("value"),
        {None: True, "": True, "  ": True, "\t": False, " a": False},
    )


def test_text_search_treats_wildcards_as_literals(spark):
    assert_expression_results(
        spark,
        "string",
        contains_text("value", "0%_A"),
        {"50%_a off": True, "500 a": False},
    )
    assert_expression_results(
        spark,
        "string",
        starts_with_text("value", "A.b"),
        {"a.Bc": True, "axb": False, " a.b": False},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_truncated_mean_rounds_toward_zero(spark, ansi):
    large_total = Decimal("99999999999999999999999.99")
    totals = [
        (Decimal(2), 3),
        (Decimal(-2), 3),
        (Decimal("0.01"), 10**12),
        (large_total, 7),
        (None, 0),
        (Decimal(0), 0),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        means = create_df(spark, "total decimal(38,2), n bigint", totals).select(
            truncated_mean("total", "n")
        )
        actual = [
            None if mean is None else f"{mean:f}" for (mean,) in collect_tuples(means)
        ]
    assert actual == [
        "0.666666",
        "-0.666666",
        "0.000000",
        "14285714285714285714285.712857",
        None,
        None,
    ]


def test_date_formatting(spark):
    day = F.lit(date(2013, 1, 5))
    labels = (
        dates.long_date(day),
        dates.month_name(day),
        dates.long_date(day, "en"),
        dates.dotted_date(day),
    )
    assert collect_tuples(spark.range(1).select(*labels)) == [
        ("5 января 2013 г.", "Январь", "5 January 2013", "05.01.2013")
    ]
    with pytest.raises(ValueError, match="locale"):
        dates.month_name(day, "xx")


def test_third_of_year(spark):
    expected = {
        date(2016, month, 1): third
        for month, third in enumerate([1] * 4 + [2] * 4 + [3] * 4, start=1)
    }
    assert_expression_results(spark, "date", dates.third_of_year("value"), expected)


def test_month_end_with_offset(spark):
    expected = {
        date(2016, 3, 31): date(2016, 2, 29),
        date(2016, 1, 1): date(2015, 12, 31),
    }
    assert_expression_results(spark, "date", dates.month_end("value", -1), expected)


def test_try_add_days_returns_null_when_out_of_range(spark):
    start = date(2016, 1, 1)
    max_days = (date.max - start).days
    min_days = (date.min - start).days
    expected = {
        max_days: date.max,
        max_days + 1: None,
        min_days: date.min,
        min_days - 1: None,
        2**31 - 1: None,
        None: None,
    }
    assert_expression_results(
        spark, "int", dates.try_add_days(F.lit(start), "value"), expected
    )


def test_local_timestamp_preserves_time_in_dst_gap(spark):
    dst_gap_time = datetime(2016, 3, 13, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual, now = (
            spark.range(1)
            .select(dates.local_timestamp(dst_gap_time), dates.local_timestamp())
            .first()
        )
    assert actual == dst_gap_time
    assert abs(now - datetime.now()) < timedelta(days=1)


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            INT,
            {
                "+7": 7,
                "-007": -7,
                "2147483648": None,
                "1.0": None,
                " 1": None,
                "1\n": None,
                "１": None,
                "": None,
            },
        ),
        (
            ID,
            {
                "-9223372036854775808": -(2**63),
                "9223372036854775808": None,
                "0" * 50 + "1": 1,
            },
        ),
        (
            PRICE,
            {
                "2.345": Decimal("2.35"),
                "-2.345": Decimal("-2.35"),
                "0." + "4" * 60: Decimal("0.44"),
            },
        ),
        (
            PRICE,
            {
                "1e3": None,
                "12,50": None,
                ".5": None,
                "1.": None,
                "9999999999999999.995": None,
                "9" * 60: None,
            },
        ),
        (
            BOOLEAN,
            {
                "0": False,
                "1": True,
                "false": False,
                "true": True,
                "TRUE": None,
                "yes": None,
                "01": None,
            },
        ),
        (DATE, {"2016-02-29": date(2016, 2, 29), "2015-02-29": None}),
    ],
)
def test_try_parse_text_is_strict(spark, data_type, expected):
    assert_expression_results(
        spark, "string", try_parse_text("value", data_type), expected
    )


def test_to_text_formats_booleans_and_decimals(spark):
    assert_expression_results(
        spark, "boolean", to_text("value", BOOLEAN), {True: "1", False: "0", None: None}
    )
    assert_expression_results(
        spark,
        "decimal(18,3)",
        to_text("value", MEASURE),
        {Decimal(0): "0.000", Decimal("-.25"): "-0.250"},
    )

import calendar
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.operators.series import date_series
from tests.support import assert_same_rows, create_df, settings

REQUEST_SCHEMA = (
    "id int, start timestamp_ntz, end timestamp_ntz, part string, increment int"
)


def expand_series(spark, requests):
    df = create_df(
        spark,
        REQUEST_SCHEMA,
        [(request_id, *request) for request_id, request in enumerate(requests)],
    )
    return date_series(df, "start", "end", F.col("part"), F.col("increment")).select(
        "id", "step_no", "series_date"
    )


def generate_expected_dates(current, end, part, increment):
    months = {"day": 0, "month": increment, "year": 12 * increment}[part]
    while current < end:
        yield current.date()
        year, month = divmod(current.year * 12 + current.month - 1 + months, 12)
        day = min(current.day, calendar.monthrange(year, month + 1)[1])
        current = current.replace(year, month + 1, day) + timedelta(
            0 if months else increment
        )


def test_date_series_matches_iterative_reference(spark):
    rng = random.Random(0)
    requests = [(datetime(2080, 2, 29), datetime(2120, 1, 1), "year", 4)]
    for _ in range(600):
        start = datetime(
            rng.randint(1999, 2001), rng.randint(1, 12), 2, rng.choice([0, 10])
        )
        start -= timedelta(rng.randint(0, 5))
        end = start + timedelta(
            rng.choice([-40, 0, 1, rng.randint(0, 1900)]), hours=rng.choice([-1, 0, 1])
        )
        requests.append(
            (
                start,
                end,
                rng.choice(["day", "month", "month", "year"]),
                rng.choice([1, 1, 2, 4, 5, 12]),
            )
        )
    expected = [
        (key, *step)
        for key, request in enumerate(requests)
        for step in enumerate(generate_expected_dates(*request))
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_same_rows(expand_series(spark, requests), expected)


def test_day_clamped_to_month_end_carries_forward(spark):
    series_df = expand_series(
        spark, [(datetime(2001, 1, 31), datetime(2001, 4, 29), " Month ", 1)]
    )
    expected_dates = [
        date(2001, 1, 31),
        date(2001, 2, 28),
        date(2001, 3, 28),
        date(2001, 4, 28),
    ]
    assert_same_rows(series_df, [(0, *step) for step in enumerate(expected_dates)])


def test_max_int_increment_returns_only_start_date(spark):
    requests = [
        (datetime(2001, 1, 31), datetime(9999, 1, 1), part, 2**31 - 1)
        for part in ("day", "month", "year")
    ]
    assert_same_rows(
        expand_series(spark, requests),
        [(key, 0, date(2001, 1, 31)) for key in range(3)],
    )


@pytest.mark.parametrize(
    ("part", "increment"), [("week", 1), (None, 1), ("day", 0), ("day", None)]
)
def test_invalid_literal_arguments_raise_eagerly(spark, part, increment):
    with pytest.raises(ValueError, match="must be"):
        date_series(
            create_df(spark, REQUEST_SCHEMA, []), "start", "end", part, increment
        )


@pytest.mark.parametrize(
    ("place", "value", "message"),
    [
        (0, None, "null"),
        (1, None, "null"),
        (2, None, "null"),
        (3, None, "null"),
        (2, "week", "part"),
        (3, 0, "least"),
    ],
)
def test_invalid_column_values_fail_the_job(spark, place, value, message):
    request = [datetime(2001, 1, 1), datetime(2000, 1, 1), "day", 1]
    request[place] = value
    with pytest.raises(PySparkException, match=f"USER_RAISED_EXCEPTION.*{message}"):
        expand_series(spark, [request]).collect()

"""Generate date series from an inclusive start to an exclusive end.

Each value is the previous value plus the step. A day that does not exist in a month is clamped to the month's last
day, and the clamped day carries forward: January 31, February 28, March 28. Spark's ``sequence`` would return to
the 31st. The time of day is included when comparing with the end, but is truncated from the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

DATE_PARTS = ("day", "month", "year")

# Expands the relation {requests}, which has columns _start, _end, _part and _increment. Written in SQL so that the
# DataFrame operator and the SQL table function can share it. Instead of iterating, it finds the first step that
# falls in a 30-, 29- and 28-day month and caps the day from that step onward, so no window or shuffle is needed.
SERIES_SQL = """
WITH checked AS (
    SELECT * EXCEPT (_start, _end, _part, _increment),
        coalesce(_start, raise_error('The start of a date series must not be null.')) AS _start,
        coalesce(_end, raise_error('The end of a date series must not be null.')) AS _end,
        if(_increment >= 1, _increment, raise_error('The increment must be at least 1, and not null.')) AS _increment,
        CASE lower(trim(_part)) WHEN 'day' THEN 0 WHEN 'month' THEN 1 WHEN 'year' THEN 12
            ELSE raise_error('The date part must be day, month or year, and not null.')
        END AS _months_per_part
    FROM {requests}
), bounded AS (
    SELECT * EXCEPT (_start, _end, _months_per_part),
        date(_start) AS _first,
        date(_end - (_start - to_timestamp_ntz(date(_start))) - INTERVAL 1 MICROSECOND) AS _last,
        bigint(_increment) * _months_per_part AS _months
    FROM checked
), counted AS (
    SELECT *,
        int(greatest(0, if(
            _months = 0,
            datediff(_last, _first) DIV _increment,
            (12 * (year(_last) - year(_first)) + month(_last) - month(_first)) DIV _months
        ))) AS _steps
    FROM bounded
), measured AS (
    SELECT *,
        CASE WHEN _months > 0 AND day(_first) > 28
            THEN transform(sequence(0, _steps), k -> day(last_day(add_months(_first, int(k * _months)))))
        END AS _lengths
    FROM counted
), prepared AS (
    SELECT * EXCEPT (_lengths),
        trunc(_first, 'month') AS _month,
        day(_first) AS _day,
        nullif(array_position(_lengths, 30), 0) - 1 AS _from_30,
        nullif(array_position(_lengths, 29), 0) - 1 AS _from_29,
        nullif(array_position(_lengths, 28), 0) - 1 AS _from_28
    FROM measured
), dated AS (
    SELECT * EXCEPT (_increment, _first, _months, _month, _day, _from_30, _from_29, _from_28),
        if(_months = 0, date_add(_first, step_no * _increment), date_add(
            add_months(_month, int(step_no * _months)),
            CASE
                WHEN step_no >= _from_28 THEN 28
                WHEN step_no >= _from_29 THEN 29
                WHEN step_no >= _from_30 THEN least(30, _day)
                ELSE _day
            END - 1
        )) AS series_date
    FROM (SELECT *, explode(sequence(0, _steps)) AS step_no FROM prepared)
)
SELECT * EXCEPT (_last, _steps) FROM dated WHERE step_no < _steps OR series_date <= _last
"""


def date_series(
    df: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    part: Column | str,
    increment: Column | int = 1,
) -> DataFrame:
    """Explode each row into one row per date in its series, adding a zero-based ``step_no`` and ``series_date``.

    ``part`` is day, month or year, ignoring case and surrounding spaces. ``part`` and ``increment`` may be literals
    or columns. Invalid literals raise ``ValueError`` immediately; invalid or null column values fail at run time.
    """
    if not isinstance(part, Column) and str(part).strip(" ").lower() not in DATE_PARTS:
        raise ValueError(f"The date part must be one of {DATE_PARTS}, not {part!r}.")
    if not isinstance(increment, Column) and (increment is None or increment < 1):
        raise ValueError(f"The increment must be at least 1, not {increment!r}.")
    argument_cols = {
        "_start": as_column(start).cast("timestamp_ntz"),
        "_end": as_column(end).cast("timestamp_ntz"),
        "_part": F.lit(part),
        "_increment": F.lit(increment).cast("int"),
    }
    return df.sparkSession.sql(SERIES_SQL, requests=df.withColumns(argument_cols))

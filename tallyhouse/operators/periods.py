"""Date spines, gap filling and running totals.

A table with one row per period is bounded by the calendar, not by the data volume: ten thousand years have 120,000
months. That bound makes the broadcasts and windows in this module safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import month_start, month_diff
from tallyhouse.functions.money import zero_if_null


def month_spine(
    df: DataFrame, date_col: str, output_col: str, include_last: bool = False
) -> DataFrame:
    """Return the first day of the earliest date's month and of each later month that starts before the latest date.

    Set ``include_last`` to also include a month that starts exactly on the latest date.
    """
    end_date = F.max(date_col) if include_last else F.date_sub(F.max(date_col), 1)
    bounds = df.agg(
        month_start(F.min(date_col)).alias("first"),
        F.greatest(F.min(date_col), end_date).alias("last"),
    )
    month_offsets = bounds.select(
        "first",
        F.explode(F.sequence(F.lit(0), month_diff("first", "last"))).alias("step"),
    )
    return month_offsets.select(F.add_months("first", "step").alias(output_col))


def day_spine(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
    """Return every date from the earliest to the latest, inclusive."""
    date_range = df.agg(
        F.sequence(F.unix_date(F.min(date_col)), F.unix_date(F.max(date_col))).alias(
            "days"
        )
    )
    return date_range.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day").alias(output_col)
    )


def fill_periods(
    totals: DataFrame, spine: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Left join ``spine`` to ``totals``, which has at most one row per period, and fill missing measures with zero."""
    filled = spine.join(F.broadcast(totals), spine.columns, "left")
    return filled.withColumns({measure: zero_if_null(measure) for measure in measures})


def pad_periods(
    details: DataFrame, spine: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Like ``fill_periods``, but ``details`` may have any number of rows per period and is read twice.

    An outer join from the spine would shuffle the details by period into a few very large partitions.
    """
    period_cols = spine.columns
    matched = details.join(F.broadcast(spine), period_cols, "left_semi")
    missing_periods = spine.join(
        F.broadcast(details.select(*period_cols).distinct()), period_cols, "left_anti"
    )
    padded = matched.unionByName(missing_periods, allowMissingColumns=True)
    return padded.withColumns({measure: zero_if_null(measure) for measure in measures})


def with_cumulative_sums(
    totals: DataFrame, period_col: str, sums: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add running ``sums`` to a table with one row per period."""
    running_window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return totals.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
    )


def with_running_total(
    df: DataFrame, period_col: str, value: ColumnOrName, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over each row's period and all earlier periods. Periods must not be null."""
    totals = df.groupBy(period_col).agg(F.sum(value).alias(output_col))
    return df.join(
        F.broadcast(with_cumulative_sums(totals, period_col, {output_col: output_col})),
        period_col,
        "left",
    )


def fill_month_gaps(
    totals: DataFrame, keys: Sequence[str], month_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add zero-filled rows between each key's first and last month. ``totals`` has one row per key and month.

    Also adds ``previous_<measure>``, for the prior month, and ``running_<measure>``. Each row is exploded into
    the missing months that follow it, so no calendar join is needed and the added rows are never sorted.
    """
    month_window = Window.partitionBy(*keys).orderBy(month_col)
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    months_since_previous = month_diff(F.lag(month_col).over(month_window), month_col)
    window_cols = {
        "_gap": zero_if_null(
            month_diff(month_col, F.lead(month_col).over(month_window)) - 1
        )
    }
    filled_cols = {month_col: F.add_months(month_col, "_step")}
    for name in measures:
        value = zero_if_null(name)
        previous_col = f"previous_{name}"
        offset = F.col("_step")
        window_cols[previous_col] = F.when(months_since_previous > 1, 0).otherwise(
            F.lag(value).over(month_window)
        )
        window_cols[f"running_{name}"] = F.sum(value).over(running_window)
        filled_cols[name] = F.when(offset == 0, value).otherwise(0)
        filled_cols[previous_col] = (
            F.when(offset == 0, F.col(previous_col))
            .when(offset == 1, value)
            .otherwise(0)
        )
    windowed = totals.select(*keys, month_col, *measures).withColumns(window_cols)
    return (
        windowed.withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
        .withColumns(filled_cols)
        .drop("_gap", "_step")
    )

"""Approximate percentiles, ntiles and frequent values. Fixed-size sketches avoid sorting or shuffling input rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# For whole-table aggregates, per-task sketches are first merged into this many groups so no single task merges all.
SKETCH_GROUPS = 256

_DOUBLE_PRECISION_DIGITS = 15


def approx_percentiles_per_group(
    df: DataFrame, key: str, value: str, fractions: Mapping[str, float], count: str
) -> DataFrame:
    """Return the ``count`` of non-null decimal values and their approximate percentiles per non-null ``key``.

    ``fractions`` maps output column names to percentiles, and each result is a value from the input. The sketch
    stores doubles, so if a percentile exceeds double precision, a second pass recovers its exact decimal value.
    """
    df = df.select(key, value).dropna()
    percentile_agg = F.percentile_approx(
        F.col(value).cast("double"), list(fractions.values()), PERCENTILE_ACCURACY
    )
    approx_df = materialize(
        df.groupBy(key).agg(F.count("*").alias(count), percentile_agg.alias("_found"))
    )
    value_type = df.schema[value].dataType
    precision_limit = 10.0 ** (_DOUBLE_PRECISION_DIGITS - value_type.scale)
    percentiles = {name: F.col("_found")[index] for index, name in enumerate(fractions)}
    if approx_df.filter(
        F.exists("_found", lambda x: F.abs(x) >= precision_limit)
    ).isEmpty():
        return approx_df.select(
            key,
            count,
            *[col.cast(value_type).alias(name) for name, col in percentiles.items()],
        )
    exact_aggs = [
        F.min(F.when(F.col(value).cast("double") == col, F.col(value))).alias(name)
        for name, col in percentiles.items()
    ]
    return (
        lookup_join(df, approx_df, [key], "inner").groupBy(key, count).agg(*exact_aggs)
    )


def with_approx_ntile(
    df: DataFrame, value: str, num_tiles: int, name: str
) -> DataFrame:
    """Add an ``ntile`` over the non-null ``value`` using approximate boundaries. Equal values share a tile.

    Each bucket of partitions is summarized by evenly spaced percentiles, weighted by its row count. The boundaries
    are computed from these summaries, so their rank error is at most twice that of a single sketch.
    """
    df = df.withColumn("_number", F.col(value).cast("double"))
    fractions = F.expr(
        f"array({', '.join(f'{fraction}D' for fraction in _quantile_fractions(PERCENTILE_ACCURACY))})"
    )
    quantiles = F.percentile_approx("_number", fractions, PERCENTILE_ACCURACY)
    points_df = _group_by_partition_bucket(df).agg(
        F.count("*").alias("weight"), F.explode(quantiles).alias("point")
    )
    (boundaries,) = points_df.agg(
        F.percentile("point", [0.0, *_quantile_fractions(num_tiles)], F.col("weight"))
    ).first()
    return df.withColumn(
        name, _bisect(F.col("_number"), (boundaries or [])[1:], first=1)
    ).drop("_number")


def find_frequent_values(
    df: DataFrame, value: str, min_support: float, max_error: float
) -> DataFrame:
    """Return each ``value`` found in at least a ``min_support`` fraction of the rows.

    The result includes the count ``estimate`` and the exact ``total`` row count. The estimation error is less than
    ``max_error * total``, and no value with a frequency below ``min_support - max_error`` is returned.
    """
    if not 0 < max_error < min_support:
        raise ValueError("The error must lie between 0 and the share.")
    # A sketch with m counters has an error of at most 3.5 / m of the row count. Half the error budget goes to the
    # sketch and half to lowering the threshold, so that an underestimated value still passes the filter.
    num_counters = F.lit(round(3.5 / (max_error / 2)))
    threshold = min_support - max_error / 2
    sketch = F.call_function("approx_top_k_accumulate", value, num_counters)
    partial_df = _group_by_partition_bucket(df).agg(
        sketch.alias("sketch"), F.count("*").alias("total")
    )
    # Group by a constant so that empty input returns no rows instead of raising an error.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", num_counters).alias("sketch"),
        F.sum("total").alias("total"),
    )
    max_candidates = F.lit(int(1 / (min_support - max_error)) + 1)
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", "sketch", max_candidates)
    )
    return merged_df.select(estimates.alias(value, "estimate"), "total").filter(
        F.col("estimate") >= F.col("total") * threshold
    )


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("_group", F.spark_partition_id() % SKETCH_GROUPS).groupBy(
        "_group"
    )


def _quantile_fractions(num_intervals: int) -> list[float]:
    return [i / num_intervals for i in range(1, num_intervals)]


def _bisect(value: Column, boundaries: Sequence[float], first: int) -> Column:
    """Build a binary search expression for ``first`` plus the number of sorted ``boundaries`` below ``value``."""
    if not boundaries:
        return F.lit(first)
    middle = len(boundaries) // 2
    lower = _bisect(value, boundaries[:middle], first)
    upper = _bisect(value, boundaries[middle + 1 :], first + middle + 1)
    return F.when(value <= boundaries[middle], lower).otherwise(upper)

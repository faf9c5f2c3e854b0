"""Least-squares linear regression over grouped series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_trends(
    df: DataFrame, keys: Sequence[str], step: str, value: str, length: int
) -> DataFrame:
    """Return the ``intercept``, ``slope`` and ``rmse`` of each key's integer series over steps 0 to ``length`` - 1.

    ``df`` must have at most one row per key and step. A missing step is treated as 0 and contributes nothing to the
    three sums that determine the fit, so no gap filling is needed.
    """
    if length < 2:
        raise ValueError("A trend needs at least two steps.")
    y = F.col(value).cast("decimal(19,0)")
    # Center the step on the midpoint, doubled so that it stays an integer.
    centered_x = 2 * F.col(step) - (length - 1)
    sums_df = df.groupBy(*keys).agg(
        F.sum(y).alias("y"), F.sum(centered_x * y).alias("xy"), F.sum(y * y).alias("yy")
    )
    scaled_x_variance = length**2 - 1

    def compute_scaled_rss(numeric_type: str) -> Column:
        """Return the residual sum of squares times ``length * scaled_x_variance``, or null on overflow."""
        sum_y, sum_xy, sum_yy = (
            F.col(name).cast(numeric_type) for name in ("y", "xy", "yy")
        )
        total_ss = F.try_multiply(sum_yy, F.lit(length)) - F.try_multiply(sum_y, sum_y)
        explained_ss = F.try_multiply(sum_xy, F.try_multiply(sum_xy, F.lit(3)))
        return (F.try_multiply(total_ss, F.lit(scaled_x_variance)) - explained_ss).cast(
            "double"
        )

    # Use exact decimal arithmetic where 38 digits suffice, to avoid catastrophic cancellation in the subtraction.
    scaled_rss = F.coalesce(
        compute_scaled_rss("decimal(38,0)"),
        F.greatest(compute_scaled_rss("double"), F.lit(0.0)),
    )
    slope = 6 * F.col("xy").cast("double") / float(length * scaled_x_variance)
    return sums_df.select(
        *keys,
        (F.col("y").cast("double") / length - slope * (length - 1) / 2).alias(
            "intercept"
        ),
        slope.alias("slope"),
        F.sqrt(scaled_rss / float(length**2 * scaled_x_variance)).alias("rmse"),
    )

"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tallyhouse.functions.columns import quoted

NUM_SALTS = 1024
NUM_KEY_RANGES = 32
BROADCAST_THRESHOLD_SETTING = "spark.tallyhouse.maxBroadcastBytes"
DEFAULT_BROADCAST_THRESHOLD = 64 * 1024**2

_BYTES_PER_VALUE = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join and no later step
    relies on that shuffle. A plain join next to an aggregate on the same keys reuses the aggregate's shuffle,
    leaving a hot key in one task. Adding the keys' hash to the condition gives the join its own shuffle.
    """
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    dtypes = dict(df.dtypes)
    equality_op = "<=>" if nulls_match else "="
    keys_equal = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    # Equal values have the same hash only if they have the same type.
    cast_lookup_keys = ", ".join(
        f"try_cast({alias} AS {dtypes[key]})" for key, alias in key_aliases.items()
    )
    condition = F.expr(
        f"{keys_equal} AND hash({', '.join(map(quoted, keys))}) = hash({cast_lookup_keys})"
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], salt_by: str
) -> DataFrame:
    """Add each group's aggregates to its rows, like ``OVER (PARTITION BY keys)``. Null keys form a group.

    A window would sort each whole group in one task. This aggregates first, then joins the result back with a
    salt derived from ``salt_by``, a column that varies within a group. Aggregates are replicated only for the
    salts present in their group, so a skewed group is spread across tasks while small groups add little overhead.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = salted.groupBy(*keys).agg(
        *agg_exprs, F.explode(F.collect_set("_salt")).alias("_salt")
    )
    return lookup_join(salted, aggregated, [*keys, "_salt"], nulls_match=True).drop(
        "_salt"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized ``df`` if its estimated size is within the session's threshold.

    Without the hint, Spark learns the size of a filtered input only after also shuffling the large side of the join.
    A DataFrame above the threshold uses a regular shuffle join.
    """
    max_bytes = int(
        df.sparkSession.conf.get(
            BROADCAST_THRESHOLD_SETTING, str(DEFAULT_BROADCAST_THRESHOLD)
        )
    )
    row_size_sql = " + ".join(
        _size_estimate_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    estimated_bytes = df.selectExpr(f"sum({row_size_sql})").first()[0]
    return F.broadcast(df) if (estimated_bytes or 0) <= max_bytes else df


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate on the integer column ``key`` that matches every value in ``df`` and few others.

    It is a short list of ranges, which the Parquet reader checks against file and row group min/max statistics.
    If a table is roughly sorted by that key, a join with a small DataFrame can then skip most of it.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    bucket = F.shiftright(key, ((max_key - min_key) // NUM_KEY_RANGES).bit_length())
    ranges = sorted(
        df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    return F.expr(
        " OR ".join(
            f"{quoted(key)} >= {low}L AND {quoted(key)} <= {high}L"
            for _, low, high in ranges
        )
    )


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates the size of ``expr`` in bytes, erring on the high side."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_estimate_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_BYTES_PER_VALUE}L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, (ArrayType, MapType, VariantType)):
        return f"{_BYTES_PER_VALUE}L * coalesce(octet_length(to_json({expr})), 1)"
    return f"{_BYTES_PER_VALUE}L"

"""Top-N and ranking operators, global or per group. Nulls sort lowest unless the ordering specifies otherwise."""

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.joins import NUM_SALTS, broadcast_if_small, lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.workspace import materialize

MAX_ROWS_IN_ONE_TASK = 10_000

# An ALL comparison against a set reduces to a single comparison against its minimum or maximum.
_ALL_COMPARISONS = {
    "<": (operator.lt, F.min),
    "<=": (operator.le, F.min),
    ">": (operator.gt, F.max),
    ">=": (operator.ge, F.max),
}


def last_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's last row by ``order_by``. Partial aggregation shuffles only one row per task and group."""
    last_row = F.max_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_chosen")).select("_chosen.*")


def first_per_group(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's first row by ``order_by``; see ``last_per_group``."""
    first_row = F.min_by(F.struct(*df.columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_chosen")).select("_chosen.*")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    No task receives a whole group: Spark's window group limit keeps ``n`` rows per task and group before the shuffle.
    That optimization applies only to a small ``n``, so a larger limit is first applied within salted subgroups.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(NUM_SALTS))
        ).drop(rank_col)
    return limit_per_group(df, *keys)


def with_top_dense_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    n: int,
    rank_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add each row's ``dense_rank`` by ``value_col`` within its group, or null if the rank exceeds ``n``.

    Any number of rows can tie, so the distinct values are ranked separately and joined back.
    """
    order_by = F.desc(value_col) if descending else F.asc(value_col)
    ranked_values = top_n_per_group(
        df.select(*keys, value_col).distinct(), keys, [order_by], n, rank_col
    )
    return lookup_join(
        df,
        broadcast_if_small(materialize(ranked_values)),
        [*keys, value_col],
        nulls_match=True,
    )


def left_join_top_n(
    df: DataFrame,
    details: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Left join ``df`` to the first ``n`` ``details`` per key. Unmatched rows appear once, with nulls."""
    return lookup_join(df, top_n_per_group(details, keys, order_by, n, rank_col), keys)


def top_n_with_ties(
    df: DataFrame, order_by: Sequence[str], n: int, descending: bool = True
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, plus every row that ties with the last of them."""
    sort_key = F.struct(*order_by)
    top_rows = (
        df.select(*order_by).orderBy(*order_by, ascending=not descending).limit(n)
    )
    if descending:
        return df.filter(sort_key >= top_rows.agg(F.min(sort_key)).scalar())
    return df.filter(sort_key <= top_rows.agg(F.max(sort_key)).scalar())


def paginate(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    offset: int,
    page_size: int,
    output_col: str,
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``page_size``, with each row's global row number in ``output_col``.

    An early page needs only the top rows of each partition. For deep pagination, all rows are numbered in parallel.
    """
    if offset < 0 or page_size < 1:
        raise ValueError(
            "A page needs an offset of at least 0 and a size of at least 1."
        )
    end = offset + page_size
    if end <= MAX_ROWS_IN_ONE_TASK:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered = df.orderBy(*order_by).limit(end).withColumn(output_col, row_number)
    else:
        numbered = number_rows(df, order_by, output_col).rows
    return (
        numbered.filter(F.col(output_col).between(offset + 1, end))
        .select(output_col, *df.columns)
        .orderBy(output_col)
    )


def filter_compare_all(
    df: DataFrame,
    column: str,
    comparison: str,
    subquery: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Keep the rows where ``column <comparison> ALL (SELECT column FROM subquery)`` is true, correlated on ``keys``.

    As in SQL, the condition is true for an empty set, and never true if the set contains a null.
    """
    if comparison not in _ALL_COMPARISONS:
        raise ValueError(
            f"Unknown comparison {comparison!r}; use one of {list(_ALL_COMPARISONS)}."
        )
    compare, agg_func = _ALL_COMPARISONS[comparison]
    bound = F.when(F.count(column) == F.count("*"), agg_func(column))
    summary = F.when(F.count("*") > 0, F.struct(bound.alias("bound"))).alias("_others")
    if keys:
        with_bounds = lookup_join(df, subquery.groupBy(*keys).agg(summary), keys)
    else:
        with_bounds = df.withColumn("_others", subquery.agg(summary).scalar())
    condition = F.col("_others").isNull() | compare(
        F.col(column), F.col("_others.bound")
    )
    return with_bounds.filter(condition).drop("_others")

"""Global window functions that avoid moving the whole table into a single partition."""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, integer_divide
from tallyhouse.workspace import materialize

BLOCK_ROWS = 2048


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and sort within each partition.

    Written as Parquet, this enables data skipping: a filter on the first column prunes files and row groups by
    their min/max statistics. End ``order_by`` with a unique column, so that a skewed value can span partitions.
    """
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 1,
    step: int = 1,
) -> NumberedRows:
    """Number all rows by ``order_by``, without gaps, in the bigint column ``output_col``.

    Each range partition numbers its own rows, which are then offset by the row count of the preceding partitions.
    Range boundaries are sampled, so the partitions are materialized to keep the numbers stable across task retries.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = materialize(
        range_partition_and_sort(df, order_by).withColumns(position_cols)
    )
    # Collects only one row per partition.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    row_count = 0
    for partition_id, min_row_id, partition_size in partition_stats:
        offsets[partition_id] = row_count - min_row_id
        row_count += partition_size
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.col("_range")
    )
    row_number = (F.col("_place") + offset) * step + start
    return NumberedRows(
        partitioned.withColumn(output_col, row_number).drop(*position_cols), row_count
    )


def with_lead_lag(
    df: DataFrame,
    position_col: str,
    reach: int,
    values: Mapping[str, Column],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Evaluate ``lead`` and ``lag`` calls with offsets up to ``reach``, ordered by the gapless ``position_col``.

    The table is partitioned into blocks, and rows near a boundary are replicated to the adjacent block.
    """
    position = F.col(position_col)
    blocks = F.sequence(
        integer_divide(position - reach, block_rows),
        integer_divide(position + reach, block_rows),
    )
    window = Window.partitionBy("_block").orderBy(position_col)
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns({name: value.over(window) for name, value in values.items()})
        .filter(F.col("_block") == integer_divide(position, block_rows))
        .drop("_block")
    )


def ntile_from_position(
    position: ColumnOrName, row_count: int, num_tiles: int
) -> Column:
    """Compute ``ntile`` from a 1-based position. Tile sizes differ by at most one row, with larger tiles first."""
    tile_size, num_larger_tiles = divmod(row_count, num_tiles)
    rows_in_larger_tiles = num_larger_tiles * (tile_size + 1)
    row_index = as_column(position) - 1
    tile = F.when(
        row_index < rows_in_larger_tiles, integer_divide(row_index, tile_size + 1)
    ).otherwise(
        num_larger_tiles
        + integer_divide(row_index - rows_in_larger_tiles, max(tile_size, 1))
    )
    return (tile + 1).cast("int")

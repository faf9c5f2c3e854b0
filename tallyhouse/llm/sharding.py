"""Size-balanced sharding with a k-d tree over metadata, so that a filter on that metadata reads few shards.

The tree is built level by level. Each node is split on its widest dimension at the exact weighted median, which one
range sort finds for all nodes of the level. Only built-in Spark functions are used, and only on ids and metadata.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.columns import ColumnOrName, as_column, integer_divide
from tallyhouse.operators.joins import lookup_join, with_group_aggregates
from tallyhouse.operators.numbering import number_rows
from tallyhouse.workspace import materialize_as_parquet, delete_materialized


def assign_kd_shards(
    df: DataFrame,
    size: ColumnOrName,
    dimensions: Sequence[ColumnOrName],
    target_bytes: int = 1024**3,
    shards: int | None = None,
    group: ColumnOrName = "doc_id",
    keep: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns, ``size``, ``shard`` and ``slot`` (its gapless 0-based index in the shard).

    Nodes are split until the leaves reach ``target_bytes``; pass ``shards`` instead to fix the shard count. A shard's
    size differs from the mean by at most the largest row. With fewer rows than shards, some shards are empty.

    Numeric ``dimensions`` are min-max scaled, with null, NaN and infinity lowest; other types are categorical.
    Rows with the same ``group`` take the coordinates of their first row by ``keep`` and so share a shard, unless the
    group is larger than the largest row and spans a split. Ties are broken by ``keep``, so that neither a hot value
    nor a hot group can skew a shard or a task. A null or negative size counts as 0, and duplicate rows are retained.
    """
    fields = df.select(*dimensions).schema
    point = F.array(
        *(
            _to_coordinate(value, isinstance(f.dataType, NumericType))
            for value, f in zip(dimensions, fields)
        )
    )
    points_df = materialize_as_parquet(
        df.select(
            F.struct(*keep).alias("row"),
            F.greatest(as_column(size).cast("bigint"), F.lit(0)).alias("size"),
            point.alias("point"),
            as_column(group).alias("group"),
        )
    )
    axes = range(len(dimensions))
    total_bytes, max_row_bytes, *bounds = points_df.agg(
        F.sum("size"), F.max("size"), *_bounds(axes)
    ).first()
    shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
    # A node is represented by the range of shards [low, high) that its rows will be assigned to.
    nodes_df = _build_weighted_points(points_df, max_row_bytes, bounds).withColumns(
        {"low": F.lit(0), "high": F.lit(shards)}
    )
    materialized_df = points_df
    for _ in range((shards - 1).bit_length()):
        partitioned_df = _sort_by_widest_axis(nodes_df, axes)
        delete_materialized(materialized_df)
        materialized_df = partitioned_df
        nodes_df = _split_at_medians(partitioned_df, (total_bytes or 0) / shards)
    rows_per_shard = dict(nodes_df.groupBy("low").count().collect())
    numbered_df = number_rows(
        nodes_df.select("row", "size", "low"), ["low", "row", "size"], "number", start=0
    ).rows
    delete_materialized(materialized_df)
    slot = F.col("number") - _exclusive_prefix_sum(rows_per_shard, "low")
    return numbered_df.select(
        "row.*", "size", F.col("low").alias("shard"), slot.alias("slot")
    )


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write ``documents`` to a new directory as one Parquet file per shard in ``manifest``, sorted by slot.

    The join key is ``doc_id``, so one row is written in place of each of the rows that share an id.
    """
    deduplicated_df = documents.drop("shard", "slot").dropDuplicates(["doc_id"])
    sharded_df = lookup_join(
        manifest.select("doc_id", "shard", "slot"),
        deduplicated_df,
        ["doc_id"],
        nulls_match=True,
    )
    sharded_df.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _to_coordinate(value: ColumnOrName, is_numeric: bool) -> Column:
    coordinate = (as_column(value) if is_numeric else F.xxhash64(value)).cast("double")
    return F.when(F.abs(coordinate) < math.inf, coordinate)


def _bounds(axes: range) -> list[Column]:
    return [
        F.array(F.min(F.col("point")[axis]), F.max(F.col("point")[axis]))
        for axis in axes
    ]


def _build_weighted_points(
    points_df: DataFrame, max_row_bytes: int | None, bounds: Sequence[Sequence[float]]
) -> DataFrame:
    """Give each row its group's coordinates, scaled to the unit cube, and a ``unit`` key whose rows are never split up.

    A group no larger than the largest row is one unit. In a larger group, each row is its own unit and sorts next to
    the rest of the group.
    """
    aggregates = {"first": F.min(F.struct("row", "point")), "group_size": F.sum("size")}
    scaled_coordinates = [
        F.coalesce(
            F.try_divide(
                F.col("first.point")[axis] - F.lit(low), F.lit(high) - F.lit(low)
            ),
            F.lit(0.0),
        )
        for axis, (low, high) in enumerate(bounds)
    ]
    row_key = F.when(F.col("group_size") > F.lit(max_row_bytes), F.col("row"))
    unit = F.struct(
        F.col("first.row"), F.xxhash64("group").alias("group"), row_key.alias("own")
    )
    grouped_df = with_group_aggregates(points_df, ["group"], aggregates, salt_by="row")
    return grouped_df.select(
        "row", "size", F.array(*scaled_coordinates).alias("point"), unit.alias("unit")
    )


def _sort_by_widest_axis(nodes_df: DataFrame, axes: range) -> DataFrame:
    """Range-partition the rows by node and position ``along`` its widest axis; materialize them with partition ids."""
    widths = F.array(
        *(
            F.struct(extent[1] - extent[0], F.lit(-axis))
            for axis, extent in zip(axes, _bounds(axes))
        )
    )
    # Safe to collect: there is one row per node, and fewer nodes than shards.
    widest_axis_by_node = dict(
        nodes_df.groupBy("low").agg(-F.array_max(widths)["col2"]).collect()
    )
    projected_df = nodes_df.withColumn(
        "along",
        F.col("point")[_lookup_by_index(_to_dense_list(widest_axis_by_node), "low")],
    )
    return materialize_as_parquet(
        projected_df.repartitionByRange("low", "along", "unit").withColumn(
            "range", F.spark_partition_id()
        )
    )


def _split_at_medians(partitioned_df: DataFrame, bytes_per_shard: float) -> DataFrame:
    """Assign each unit to the child node that contains its middle byte.

    Byte offsets are global rather than relative to the node, so that errors don't accumulate across levels.
    """
    partition_sizes = dict(partitioned_df.groupBy("range").sum("size").collect())
    partition_window = Window.partitionBy("range").orderBy("low", "along", "unit")
    unit_size = F.sum("size").over(
        partition_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    middle_byte = (
        _exclusive_prefix_sum(partition_sizes, "range")
        + F.sum("size").over(partition_window)
        - unit_size / 2
    )
    low, high = F.col("low"), F.col("high")
    mid = integer_divide(low + high, 2).cast("int")
    is_upper = (mid == low) | (middle_byte >= mid * bytes_per_shard)
    child_bounds = {
        "low": F.when(is_upper, mid).otherwise(low),
        "high": F.when(is_upper, high).otherwise(mid),
    }
    return partitioned_df.withColumns(child_bounds).drop("along", "range")


def _exclusive_prefix_sum(values_by_index: dict[int, int], index_col: str) -> Column:
    """Return the sum of the values at all indices below the one in ``index_col``."""
    return _lookup_by_index(
        [0, *accumulate(_to_dense_list(values_by_index))], index_col
    )


def _to_dense_list(values_by_index: dict[int, int]) -> list[int]:
    return [
        values_by_index.get(index, 0)
        for index in range(max(values_by_index, default=0) + 1)
    ]


def _lookup_by_index(values: list[int], index_col: str) -> Column:
    """Return the value at the index in ``index_col``. JSON encoding keeps a long list to one query plan node."""
    return F.get(
        F.from_json(F.lit(json.dumps(values)), "array<bigint>"), F.col(index_col)
    )

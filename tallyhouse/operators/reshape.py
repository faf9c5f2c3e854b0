"""Pivot, unpivot and list aggregation operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import as_column, quoted
from tallyhouse.functions.conversion import to_text
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.numbering import number_rows
from tallyhouse.workspace import materialize_with_conf

# Lower-bound estimate of the heap used per column during schema parsing and query planning.
HEAP_BYTES_PER_COLUMN = 1024
LIST_PART_BITS = 12

WIDE_TABLE_COLUMNS = 10_000
# Each task and output file incurs per-column overhead on a wide table, even if it holds a single row.
WIDE_TASK_ROWS = 32
WIDE_TABLE_SETTINGS = {
    # With one row per period, code generation for every column costs far more than interpreted execution.
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    # Parquet dictionary encoding allocates 16 KB per column in every write task, regardless of row count.
    "parquet.enable.dictionary": "false",
}


class TooManyColumnsError(ValueError):
    """Raised when a pivot table would exceed the supported number of columns."""


def pivot_totals(
    rows: DataFrame,
    index: str,
    column: str,
    labels: Mapping[object, str],
    value: Column,
) -> DataFrame:
    """Sum ``value`` per ``index``, pivoting on the ``column`` values in ``labels``. Other values contribute zeros."""
    totals = [
        zero_if_null(F.sum(F.when(F.col(column) == key, value))).alias(label)
        for key, label in labels.items()
    ]
    return rows.groupBy(index).agg(*totals)


def densify_cells(
    cells: DataFrame, period: str, dimension: DataFrame, key: str, value: str
) -> DataFrame:
    """Return every ``dimension`` row for every period in ``cells``, filling missing values with zero.

    ``cells`` must have one row per key and period. The number of periods is bounded by the calendar, so the cells
    are joined to each dimension row as a map before the periods are exploded. This avoids shuffling the zeros.
    """
    exploded_df = _explode_periods(
        _join_dimension_cells(dimension, cells, key, period, value), cells, period
    )
    return exploded_df.select(
        period,
        *dimension.columns,
        zero_if_null(F.try_element_at("_cells", period)).alias(value),
    )


def pivot_by_dimension(
    cells: DataFrame,
    period: str,
    dimension: DataFrame,
    key: str,
    label: str,
    value: str,
    format_period: Callable[[str], Column] = as_column,
    max_columns: int | None = None,
) -> DataFrame:
    """Pivot ``densify_cells`` output to one row per period and one column per ``dimension`` row.

    Columns are ordered by their unique label, and the output layout is the same at any width. The schema must fit
    in driver memory: if the label count exceeds what the heap can hold, or the optional ``max_columns``,
    ``TooManyColumnsError`` is raised before any labels are collected.

    Above ``WIDE_TABLE_COLUMNS`` the table is computed eagerly and belongs to a separate session; see
    ``materialize_with_conf``.
    """
    columns_df, width = number_rows(
        dimension.select(key, F.col(label).alias("_label")),
        ["_label"],
        "_column",
        start=0,
    )
    _check_width(dimension.sparkSession, width, max_columns)
    if not width:
        return (
            cells.select(period)
            .distinct()
            .orderBy(period)
            .select(format_period(period).alias(period))
        )
    labels = [""] * width
    for position, label_text in columns_df.select(
        "_column", "_label"
    ).toLocalIterator():
        labels[position] = label_text
    dense_df = densify_cells(cells, period, columns_df.drop("_label"), key, value)
    arrays_df = _collect_ordered_values(dense_df, period, "_column", value)
    expand_values = _unpack_values if width > WIDE_TABLE_COLUMNS else _select_values
    return expand_values(
        arrays_df,
        period,
        format_period(period),
        [_make_unique_name(period, labels), *labels],
    )


def unpivot_cross_table(table: DataFrame, period: str, value: str) -> DataFrame:
    """Unpivot a pivot table into rows of ``period``, ``column_no``, ``column_label`` and ``value``."""
    labels = table.columns[1:]
    names = [f"_{index}" for index in range(len(labels))]
    values = (
        F.expr(f"array({', '.join(names)})")
        if names
        else F.array().cast("array<bigint>")
    )
    exploded_df = table.toDF(period, *names).select(
        period, F.posexplode(values).alias("_index", value)
    )
    label = F.from_json(F.lit(json.dumps(labels)), "array<string>")[F.col("_index")]
    return exploded_df.select(
        period,
        (F.col("_index") + 1).alias("column_no"),
        label.alias("column_label"),
        value,
    )


def unpivot_as_text(
    rows: DataFrame, ids: Sequence[str], columns: Sequence[str], name: str, value: str
) -> DataFrame:
    """Unpivot ``columns``, which may differ in type, into rows of column name and string value, dropping nulls."""
    string_cols = [
        to_text(quoted(column), rows.schema[column].dataType).alias(column)
        for column in columns
    ]
    unpivoted_df = rows.select(*ids, *string_cols).unpivot(
        list(ids), [quoted(column) for column in columns], name, value
    )
    return unpivoted_df.filter(F.col(value).isNotNull())


def aggregate_list_parts(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    entries: Mapping[str, Column],
    separator: str,
) -> DataFrame:
    """Concatenate each group's ``entries`` into bounded-size parts, ordered by the unique integer ``row_id``.

    Each part covers 4,096 consecutive ids and includes its ``first_id`` and ``entry_count``, so sorting and
    concatenating a large group is distributed across tasks.
    """
    sorted_entries = F.sort_array(
        F.collect_list(
            F.struct(row_id, *[col.alias(name) for name, col in entries.items()])
        )
    )
    parts_df = rows.groupBy(*keys, F.shiftright(row_id, LIST_PART_BITS)).agg(
        sorted_entries.alias("_members")
    )
    return parts_df.select(
        *keys,
        F.col("_members")[0][row_id].alias("first_id"),
        F.size("_members").cast("bigint").alias("entry_count"),
        *[
            F.array_join(F.col("_members")[name], separator).alias(name)
            for name in entries
        ],
    )


def concat_list_parts(
    parts_df: DataFrame, keys: Sequence[str], list_cols: Sequence[str], separator: str
) -> DataFrame:
    """Concatenate ``aggregate_list_parts`` output into one row per group. Each row must fit Spark's 2 GB limit."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("first_id", *list_cols)))
    grouped_df = parts_df.groupBy(*keys).agg(
        F.sum("entry_count").alias("entry_count"), sorted_parts.alias("_parts")
    )
    return grouped_df.select(
        *keys,
        "entry_count",
        *[
            F.array_join(F.col("_parts")[name], separator).alias(name)
            for name in list_cols
        ],
    )


def _join_dimension_cells(
    dimension: DataFrame, cells: DataFrame, key: str, period: str, value: str
) -> DataFrame:
    cell_maps_df = cells.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(period, value))).alias("_cells")
    )
    return dimension.join(cell_maps_df, key, "left")


def _explode_periods(rows: DataFrame, cells: DataFrame, period: str) -> DataFrame:
    periods = cells.agg(F.sort_array(F.collect_set(period))).scalar()
    return (
        rows.withColumn("_periods", periods)
        .withColumn(period, F.explode("_periods"))
        .drop("_periods")
    )


def _check_width(spark: SparkSession, width: int, max_columns: int | None) -> None:
    if max_columns is not None and width > max_columns:
        raise TooManyColumnsError(
            f"A cross table cannot have more than {max_columns:,} columns; use its long form."
        )
    max_heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if width * HEAP_BYTES_PER_COLUMN > max_heap_bytes:
        raise TooManyColumnsError(
            f"A cross table of {width:,} columns cannot be planned in a heap of {max_heap_bytes // 1024**2:,} MB; "
            "start the session with more memory, or use the table's long form."
        )


def _collect_ordered_values(
    cells: DataFrame, period: str, position: str, value: str
) -> DataFrame:
    """Collect a ``_values`` array per period, ordered by the integer ``position`` and sorted in parallel parts."""
    values = F.sort_array(F.collect_list(F.struct(position, value)))[value]
    parts_df = cells.groupBy(
        period, F.shiftright(position, LIST_PART_BITS).alias("_part")
    ).agg(values.alias("_values"))
    sorted_parts = F.sort_array(F.collect_list(F.struct("_part", "_values")))
    return parts_df.groupBy(period).agg(
        F.flatten(sorted_parts["_values"]).alias("_values")
    )


def _select_values(
    rows: DataFrame, period: str, first: Column, names: Sequence[str]
) -> DataFrame:
    """Select ``first`` and each element of ``_values`` as the columns ``names``, with rows ordered by ``period``."""
    element_exprs = [f"_values[{index}] AS _{index}" for index in range(len(names) - 1)]
    return (
        rows.orderBy(period)
        .withColumn("_first", first)
        .selectExpr("_first", *element_exprs)
        .toDF(*names)
    )


def _unpack_values(
    rows: DataFrame, period: str, first: Column, names: Sequence[str]
) -> DataFrame:
    """Return the same result as ``_select_values`` without building an expression per column.

    Per-column expressions make a wide table's query plan too large to process. The arrays are unpacked in an RDD
    map instead, so the plan contains only the schema.
    """
    materialized_df = materialize_with_conf(rows, WIDE_TABLE_SETTINGS)
    num_partitions = materialized_df.count() // WIDE_TASK_ROWS + 1
    sorted_df = (
        materialized_df.repartitionByRange(num_partitions, period)
        .sortWithinPartitions(period)
        .select(first, "_values")
    )
    first_field = sorted_df.schema[0]
    array_type = sorted_df.schema[1].dataType
    value_fields = [StructField(name, array_type.elementType) for name in names[1:]]
    schema = StructType(
        [
            StructField(names[0], first_field.dataType, first_field.nullable),
            *value_fields,
        ]
    )
    unpacked_rdd = sorted_df.rdd.map(lambda row: (row[0], *row[1]))
    wide_df = materialized_df.sparkSession.createDataFrame(
        unpacked_rdd, schema, verifySchema=False
    )
    # Cache the schema, or PySpark would fetch and parse a second copy when the columns are accessed.
    wide_df.schema = schema
    return wide_df


def _make_unique_name(name: str, labels: Sequence[str]) -> str:
    """Append underscores to ``name`` until it no longer collides with a label, ignoring case."""
    used_names = {label.lower() for label in labels}
    while name.lower() in used_names:
        name += "_"
    return name

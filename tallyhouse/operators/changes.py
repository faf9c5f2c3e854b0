"""Insert, delete and update operations. Each returns the modified table, which the caller must write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import is_true
from tallyhouse.operators.joins import lookup_join


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing ones with their default or null."""
    existing_columns, defaults = set(df.columns), defaults or {}
    return df.select(
        *[
            (
                F.col(field.name)
                if field.name in existing_columns
                else F.lit(defaults.get(field.name))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def generate_rows(
    spark: SparkSession, count: int, template: Mapping[str, object]
) -> DataFrame:
    """Generate ``count`` rows from a ``template`` of constants and expressions over the 0-based ``counter`` column."""
    counter_df = spark.range(count).withColumnRenamed("id", "counter")
    return counter_df.select(
        *[F.lit(value).alias(name) for name, value in template.items()]
    )


def get_next_key(table: DataFrame, key: str, min_key: int | None = None) -> int:
    """Return the maximum key plus 1, or 1 if none. Pass the stored sequence as ``min_key`` to skip deleted keys."""
    max_key = table.agg(F.max(key)).first()[0]
    next_key = 1 if max_key is None else max_key + 1
    return next_key if min_key is None else max(next_key, min_key)


def insert_rows(
    table: DataFrame, new_rows: DataFrame, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Append ``new_rows``, matching columns by name."""
    validate_column_names(table, new_rows.columns)
    return table.unionByName(conform_to_schema(new_rows, table.schema, defaults))


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows where ``condition`` is true. Rows where it is null are kept."""
    return table.filter(~is_true(condition))


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, object]
) -> DataFrame:
    """Assign constants or expressions where ``condition`` is true. All are evaluated against the pre-update row."""
    validate_column_names(table, list(assignments))
    return table.withColumns(
        {
            name: F.when(
                condition, F.lit(value).cast(table.schema[name].dataType)
            ).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def nullify_references(
    child_table: DataFrame,
    foreign_key: str,
    deleted_parents: DataFrame,
    parent_key: str,
) -> DataFrame:
    """``ON DELETE SET NULL``: set ``foreign_key`` to null where it matches the ``parent_key`` of a deleted parent."""
    deleted_keys = deleted_parents.select(
        F.col(parent_key).alias(foreign_key), F.lit(True).alias("_deleted")
    ).distinct()
    return update_where(
        lookup_join(child_table, deleted_keys, [foreign_key]),
        F.col("_deleted"),
        {foreign_key: None},
    ).drop("_deleted")


def cascade_key_updates(
    child_table: DataFrame, foreign_key: str, key_mapping: DataFrame
) -> DataFrame:
    """``ON UPDATE CASCADE``: remap ``foreign_key`` using ``key_mapping``, whose columns are the old and the new key."""
    joined_df = lookup_join(
        child_table, key_mapping.toDF(foreign_key, "_moved_to"), [foreign_key]
    )
    return joined_df.withColumn(foreign_key, F.coalesce("_moved_to", foreign_key)).drop(
        "_moved_to"
    )


def validate_column_names(table: DataFrame, names: Sequence[str]) -> None:
    """Raise ``ValueError`` for names not in ``table``. A misspelt column would otherwise be silently ignored."""
    unknown_columns = sorted(set(names) - set(table.columns))
    if unknown_columns:
        raise ValueError(f"The table has no columns {unknown_columns}.")

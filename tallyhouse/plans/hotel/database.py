"""Write operations on the four hotel tables. Changes are staged in a draft and committed atomically."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import nullify_references, delete_where, get_next_key
from tallyhouse.operators.integrity import (
    SOURCE_KEY,
    LoadResult,
    StoredTable,
    TableSpec,
    enforce_all,
)
from tallyhouse.plans.hotel.schema import (
    TABLE_SPECS,
    TABLE_SPEC_BY_ENTITY,
    map_findings_to_record_fields,
    split_records_by_table,
    get_unknown_records,
)
from tallyhouse.sources.catalog import (
    create_database,
    create_external_table,
    table_name,
)
from tallyhouse.sources.output import Draft, Output

REJECTED_RECORDS_TABLE = "rejected_records"
# Metadata committed with the tables: each table's next key, and the catalog database they are registered in, if any.
NEXT_KEYS, DATABASE = "next_keys", "database"


def validate_records(
    records: DataFrame, stored: Mapping[str, StoredTable]
) -> tuple[dict[str, LoadResult], DataFrame]:
    """Validate ``records`` against the constraints and the ``stored`` rows.

    Returns the load results by table name, and all rejected records.
    """
    tables = {
        name: df.distinct() for name, df in split_records_by_table(records).items()
    }
    load_results = enforce_all(tables, TABLE_SPECS, "record_id", stored)
    rejected = map_findings_to_record_fields(
        reduce(DataFrame.union, [result.rejected for result in load_results.values()])
    )
    unknown_records = get_unknown_records(records).select(
        "record_id",
        "entity",
        "entity_id",
        F.lit("unknown_entity").alias("rule"),
        F.lit("entity").alias("column_name"),
    )
    return load_results, rejected.unionByName(unknown_records.distinct())


def add_records(
    output: Output, draft: Draft, records: DataFrame, afresh: bool = False
) -> None:
    """Append the valid ``records`` to the loaded tables, or overwrite the tables if ``afresh`` is set.

    Surrogate keys continue from the previous load, and deleted keys are never reused. Invalid records are added to
    ``rejected_records``, each with the first constraint it violated.
    """
    next_keys = {} if afresh else output.progress.get(NEXT_KEYS, {})
    load_results, rejected = validate_records(
        records,
        {name: StoredTable(output.read(name), key) for name, key in next_keys.items()},
    )
    for name, df in [
        *((name, result.table) for name, result in load_results.items()),
        (REJECTED_RECORDS_TABLE, rejected),
    ]:
        if not next_keys:
            draft.replace(name, df)
        elif DATABASE in draft.progress:
            # A catalog table has a single location, so rewrite it instead of appending another directory.
            draft.replace(name, output.read(name).unionByName(df))
        else:
            draft.append(name, df)
    draft.progress[NEXT_KEYS] = {
        spec.name: get_next_key(
            load_results[spec.name].table, spec.key, next_keys.get(spec.name)
        )
        for spec in TABLE_SPECS
    }


def without_rows(
    tables: Mapping[str, DataFrame], conditions: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Delete the rows matching ``conditions`` with ON DELETE SET NULL semantics, and return the affected tables.

    Deletes do not cascade to child rows, and foreign keys that were already dangling are left unchanged.
    """
    updated_tables = {
        name: delete_where(tables[name], condition)
        for name, condition in conditions.items()
    }
    key_columns = {
        spec.name: _get_key_column(spec, tables[spec.name]) for spec in TABLE_SPECS
    }
    for spec in TABLE_SPECS:
        for column, parent in spec.foreign_keys.items():
            if parent in conditions:
                children = updated_tables.get(spec.name, tables[spec.name])
                deleted_parents = tables[parent].filter(conditions[parent])
                updated_tables[spec.name] = nullify_references(
                    children, column, deleted_parents, key_columns[parent]
                )
    return updated_tables


def delete_rows(output: Output, draft: Draft, conditions: Mapping[str, Column]) -> None:
    """Apply ``without_rows`` to the stored tables, rewriting only the affected ones."""
    for name, df in without_rows(
        {spec.name: output.read(spec.name) for spec in TABLE_SPECS}, conditions
    ).items():
        draft.replace(name, df)


def sync_catalog_tables(output: Output) -> dict[str, DataFrame]:
    """Point the catalog tables at their current files and return them. No-op if no catalog database is set."""
    spark = output.spark
    database = output.progress.get(DATABASE)
    if database is None:
        return {}
    create_database(spark, database)
    return {
        name: create_external_table(
            spark,
            table_name(database, name),
            output.read(name).schema,
            *output.folders(name)
        )
        for name in (spec.name for spec in TABLE_SPECS)
    }


def read_all_entities(output: Output) -> DataFrame:
    """Union all four tables with ``entity`` and ``row_key`` columns, filling missing columns with nulls."""
    tables = []
    for entity, spec in TABLE_SPEC_BY_ENTITY.items():
        df = output.read(spec.name)
        tables.append(
            df.withColumnRenamed(_get_key_column(spec, df), "row_key").withColumn(
                "entity", F.lit(entity)
            )
        )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _get_key_column(spec: TableSpec, df: DataFrame) -> str:
    """Return the column that foreign keys reference: the surrogate key once loaded, or ``entity_id`` in raw records."""
    return spec.key if SOURCE_KEY in df.columns else "entity_id"

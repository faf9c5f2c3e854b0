"""Helpers for registering databases and tables in the session catalog, so job outputs can be queried by name.

All tables are external: the catalog stores the name, schema and location, but never owns the data files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.workspace import make_temp_path


def create_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if it does not exist, on shared storage rather than in the local warehouse directory."""
    location = (
        make_temp_path(spark, "database").replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION '{location}'")


def table_name(database: str, table: str) -> str:
    return f"{quoted(database)}.{quoted(table)}"


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop the table if it exists. Raise for a managed table, because dropping it would delete its data files."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table; drop it yourself or use another name."
        )
    spark.sql(f"DROP TABLE {name}")


def create_external_table(
    spark: SparkSession, name: str, schema: StructType, location: str
) -> DataFrame:
    """Create or replace the external Parquet table ``name`` at ``location`` with the given schema."""
    drop_external_table(spark, name)
    return spark.catalog.createTable(
        name, path=location, source="parquet", schema=schema
    )

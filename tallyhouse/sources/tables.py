"""Batch and streaming readers for the input tables.

``data_dir`` is a directory containing each table as ``<name>.parquet``, either a single file or a directory of files.
Pass ``catalog:<database>`` to read the tables from a catalog database instead.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import HadoopFolder
from tallyhouse.sources.schemas import TABLE_SCHEMAS

CATALOG_PREFIX = "catalog:"
MAX_BYTES_PER_BATCH = 256 * 1024**3


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if database := _parse_database_name(data_dir):
        return spark.table(f"{database}.{name}").to(TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream. Micro-batches are capped by ``files_per_batch`` if given, otherwise by bytes."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    reader = spark.readStream.options(**rate_limit)
    if database := _parse_database_name(data_dir):
        return reader.table(f"{database}.{name}").to(TABLE_SCHEMAS[name])
    # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{escaped_dir}/{name}[.]parquet")


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if its scan uses fewer than half. Call after reading, before expensive work.

    Each Parquet row group is read by a single task, however expensive its rows are to process. Input with enough row
    groups is returned unchanged, so the shuffle never moves more data than a single wave of tasks has read.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        2 * len(df.inputFiles()) >= num_cores
        or 2 * df.select(F.spark_partition_id()).distinct().count() >= num_cores
    ):
        return df
    return df.repartition(num_cores)


def list_available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the input tables that exist in ``data_dir``."""
    if database := _parse_database_name(data_dir):
        return [
            name
            for name in TABLE_SCHEMAS
            if spark.catalog.tableExists(f"{database}.{name}")
        ]
    entries = HadoopFolder(spark, data_dir).names(".")
    return [name for name in TABLE_SCHEMAS if f"{name}.parquet" in entries]


def register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register each input table as a temporary view of the same name for Spark SQL queries."""
    for name in list_available_tables(spark, data_dir):
        load(spark, data_dir, name).createOrReplaceTempView(name)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer knows is empty, so joins and unions with it are pruned."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _parse_database_name(data_dir: str) -> str | None:
    return (
        data_dir.removeprefix(CATALOG_PREFIX)
        if str(data_dir).startswith(CATALOG_PREFIX)
        else None
    )

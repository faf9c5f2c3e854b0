"""Bucketed copies of the input tables that co-locate lines with their invoice or order.

Joining lines to their header is the only large shuffle in most reports. When many reports run on the same
extract, bucketing pays that shuffle cost just once.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.sources.catalog import create_database, drop_external_table, table_name
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import CATALOG_PREFIX, list_available_tables, load

BUCKET_KEYS = {
    "invoices": "invoice_id",
    "invoice_lines": "invoice_id",
    "sales_orders": "order_id",
    "order_lines": "order_id",
}
# Maximum ratio of the largest bucket's row count to the mean row count per bucket.
MAX_SKEW_RATIO = 4

logger = logging.getLogger(__name__)


def create_bucketed_tables(
    spark: SparkSession,
    data_dir: str,
    database: str,
    buckets: int,
    output_dir: str | None = None,
) -> str:
    """Copy the input tables into ``database`` and return the ``data_dir`` that jobs should use to read them.

    Each bucket is read by a single task and cannot be split. Tables with a skewed key are therefore copied
    unbucketed, so their joins still shuffle and benefit from skew handling.
    """
    create_database(spark, database)
    with Output.for_job(spark, "colocated", output_dir).next_version() as draft:
        for name in list_available_tables(spark, data_dir):
            df, bucket_key = load(spark, data_dir, name), BUCKET_KEYS.get(name)
            draft.export(
                name,
                partial(
                    _save_table, df, table_name(database, name), bucket_key, buckets
                ),
            )
    return f"{CATALOG_PREFIX}{quoted(database)}"


def _save_table(
    rows: DataFrame, table: str, key: str | None, buckets: int, location: str
) -> None:
    writer = rows.write
    if key and _is_evenly_distributed(rows, key, buckets):
        writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    elif key:
        logger.warning(
            "%s is left unbucketed, because some %s has too many rows.", table, key
        )
    drop_external_table(rows.sparkSession, table)
    writer.saveAsTable(table, format="parquet", path=location)


def _is_evenly_distributed(rows: DataFrame, key: str, buckets: int) -> bool:
    bucket_sizes = rows.groupBy(F.pmod(F.hash(key), F.lit(buckets))).count()
    max_bucket_size, total_rows = bucket_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    return not total_rows or max_bucket_size * buckets <= MAX_SKEW_RATIO * total_rows

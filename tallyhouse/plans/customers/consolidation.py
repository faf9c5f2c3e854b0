"""Deduplicate customer accounts by name so that the name can be used as a merge key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import name_key
from tallyhouse.operators.changes import get_next_key, cascade_key_updates
from tallyhouse.operators.joins import broadcast_if_small, with_group_aggregates
from tallyhouse.plans.customers.maintenance import (
    CUSTOMERS_TABLE,
    NEXT_ID_KEY,
    has_name,
)
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize

MERGED_CUSTOMERS_TABLE = "merged_customers"
# The foreign key column that references a customer in each table.
CUSTOMER_FOREIGN_KEYS = {
    CUSTOMERS_TABLE: "bill_to_customer_id",
    "sales_orders": "customer_id",
    "invoices": "customer_id",
}


@job
def customers_consolidate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge accounts that share a name into the one with the lowest id, and return the remaining customers.

    Orders, invoices and bill-to references are reassigned to the surviving account. Blank names never match.
    The three updated tables are committed together with ``merged_customers``, which maps each deleted id to its
    surviving id. Later runs start from these tables and write nothing if there are no duplicate names.
    """
    output = Output.for_job(spark, "customers", output_dir)
    tables = {
        name: output.read(name, default=load(spark, data_dir, name))
        for name in CUSTOMER_FOREIGN_KEYS
    }
    id_mapping = broadcast_if_small(
        materialize(_find_duplicate_accounts(tables[CUSTOMERS_TABLE]))
    )
    if MERGED_CUSTOMERS_TABLE not in output.tables or not id_mapping.isEmpty():
        with output.next_version() as draft:
            draft.progress[NEXT_ID_KEY] = get_next_key(
                tables[CUSTOMERS_TABLE], "customer_id", output.progress.get(NEXT_ID_KEY)
            )
            tables[CUSTOMERS_TABLE] = tables[CUSTOMERS_TABLE].join(
                id_mapping, "customer_id", "left_anti"
            )
            for name, column in CUSTOMER_FOREIGN_KEYS.items():
                draft.replace(
                    name, cascade_key_updates(tables[name], column, id_mapping)
                )
            previous_mapping = cascade_key_updates(
                output.read(MERGED_CUSTOMERS_TABLE, default=id_mapping.limit(0)),
                "survivor_id",
                id_mapping,
            )
            draft.replace(
                MERGED_CUSTOMERS_TABLE, previous_mapping.unionByName(id_mapping)
            )

    report = output.read(CUSTOMERS_TABLE).select(
        "customer_id", "customer_name", "bill_to_customer_id"
    )
    for name, table, column in [
        ("merged_accounts", MERGED_CUSTOMERS_TABLE, "survivor_id"),
        ("order_count", "sales_orders", "customer_id"),
        ("invoice_count", "invoices", "customer_id"),
    ]:
        counts = output.read(table).groupBy(column).count().toDF("customer_id", name)
        report = report.join(counts, "customer_id", "left").withColumn(
            name, zero_if_null(name)
        )
    return report


def _find_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Map each duplicate account's ``customer_id`` to ``survivor_id``, the lowest id with the same name."""
    keyed = customers.filter(has_name()).select(
        "customer_id", name_key("customer_name").alias("name_key")
    )
    with_survivor_id = with_group_aggregates(
        keyed,
        ["name_key"],
        {"survivor_id": F.min("customer_id")},
        salt_by="customer_id",
    )
    return with_survivor_id.filter("customer_id != survivor_id").drop("name_key")

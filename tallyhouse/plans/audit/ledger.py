"""Integrity checks for the wholesaler's tables, which are extracted at different times and may be inconsistent."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.operators.integrity import find_duplicate_rows
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.registry import job
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize

# Each table's foreign key columns, mapped to the parent tables they reference.
FOREIGN_KEYS = {
    "order_lines": {"order_id": "sales_orders", "stock_item_id": "stock_items"},
    "invoice_lines": {"invoice_id": "invoices", "stock_item_id": "stock_items"},
    "sales_orders": {
        "customer_id": "customer_accounts",
        "salesperson_person_id": "people",
    },
    "invoices": {
        "order_id": "sales_orders",
        "customer_id": "customer_accounts",
        "salesperson_person_id": "people",
        "packed_by_person_id": "people",
    },
    "purchase_orders": {"supplier_id": "supplier_accounts"},
    "stock_items": {"supplier_id": "supplier_accounts"},
    "customer_accounts": {"bill_to_customer_id": "customer_accounts"},
    "people": {},
    "supplier_accounts": {},
}

# Name columns that are used as merge keys and should therefore be unique.
BUSINESS_NAME_COLUMNS = {
    "customer_accounts": "customer_name",
    "stock_items": "stock_item_name",
}


@job
def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys, and customers or items with duplicate names.

    Only distinct foreign key values are shuffled for the anti join with the parent keys. The few missing keys are
    then joined back to the referencing rows.
    """
    tables = {name: load(spark, data_dir, name) for name in FOREIGN_KEYS}
    primary_keys = {name: df.columns[0] for name, df in tables.items()}

    def get_parent_index(table: str) -> Column:
        return F.lit(list(tables).index(table)).alias("parent")

    def get_row_id_cols(table: str) -> list[Column]:
        return [
            F.lit(table).alias("table_name"),
            F.col(primary_keys[table]).alias("row_id"),
        ]

    def unpivot_foreign_keys(table: str) -> DataFrame:
        fk_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                get_parent_index(parent),
                F.col(column).alias("missing_id"),
            )
            for column, parent in FOREIGN_KEYS[table].items()
        ]
        return (
            tables[table]
            .select(*get_row_id_cols(table), F.inline(F.array(*fk_structs)))
            .dropna(subset="missing_id")
        )

    references_df = reduce(
        DataFrame.union,
        [unpivot_foreign_keys(table) for table in tables if FOREIGN_KEYS[table]],
    )
    parent_tables = sorted(
        {parent for columns in FOREIGN_KEYS.values() for parent in columns.values()}
    )
    parent_keys_df = reduce(
        DataFrame.union,
        [
            tables[name].select(get_parent_index(name), primary_keys[name])
            for name in parent_tables
        ],
    )
    join_keys = ["parent", "missing_id"]
    missing_keys_df = materialize(
        references_df.select(*join_keys)
        .distinct()
        .join(parent_keys_df.toDF(*join_keys), join_keys, "left_anti")
    )
    orphans_df = references_df.join(
        broadcast_if_small(missing_keys_df), join_keys, "left_semi"
    )
    violations_df = orphans_df.select(
        "table_name",
        "row_id",
        "column_name",
        F.lit("foreign_key").alias("rule"),
        "missing_id",
    )
    for table, column in BUSINESS_NAME_COLUMNS.items():
        duplicates_df = find_duplicate_rows(
            tables[table], name_key(column), primary_keys[table]
        )
        violations_df = violations_df.union(
            duplicates_df.select(
                *get_row_id_cols(table), F.lit(column), F.lit("unique"), F.lit(None)
            )
        )
    return violations_df

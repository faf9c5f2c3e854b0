"""Insert, update, delete and upsert jobs for the customer table.

Each job reads ``customer_accounts`` from its output directory, falling back to the input table, so jobs that share
a directory see each other's changes. The next available id is also persisted, so deleted ids are never reused.
Name matching ignores case and trailing spaces.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import is_blank, name_matches, name_key
from tallyhouse.operators.changes import (
    conform_to_schema,
    delete_where,
    generate_rows,
    insert_rows,
    get_next_key,
    update_where,
)
from tallyhouse.operators.merge import MergeResult, merge, with_previous_id
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.sources.tables import load

CUSTOMERS_TABLE = "customer_accounts"
NEXT_ID_KEY = "next_customer_id"
CUSTOMER_COLUMNS = TABLE_SCHEMAS[CUSTOMERS_TABLE].names
CUSTOMER_DETAIL_COLUMNS = [
    name for name in CUSTOMER_COLUMNS if name not in ("customer_id", "customer_name")
]
FEED_ORDER_COLUMNS = ("sent_at", "change_id")

# Default terms and contacts for manually created accounts.
NEW_CUSTOMER_DEFAULTS = {
    "bill_to_customer_id": 1,
    "customer_category_id": 3,
    "buying_group_id": 1,
    "primary_contact_person_id": 1001,
    "alternate_contact_person_id": 1002,
    "delivery_method_id": 3,
    "delivery_city_id": 19586,
    "postal_city_id": 19586,
    "account_opened_date": date(2014, 3, 1),
    "standard_discount_percentage": 0,
    "is_statement_sent": False,
    "is_on_credit_hold": False,
    "payment_days": 7,
    "last_edited_by": 1,
}


@job
def customers_maintenance(
    spark: SparkSession,
    data_dir: str,
    new_accounts: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the account change script: insert New0, New1 and so on, delete one, rename one, and upsert one.

    The changes are applied in sequence and committed atomically.
    """
    output = Output.for_job(spark, "customers", output_dir)
    customers = read_stored_customers(output, data_dir)
    first_id = get_next_key(customers, "customer_id", output.progress.get(NEXT_ID_KEY))
    generated_columns = {
        "customer_id": F.col("counter") + first_id,
        "customer_name": F.concat(F.lit("New"), F.col("counter").cast("string")),
    }
    customers = insert_rows(
        customers,
        generate_rows(spark, new_accounts, generated_columns),
        defaults=NEW_CUSTOMER_DEFAULTS,
    )
    customers = delete_where(customers, name_matches("customer_name", "New1"))
    customers = update_where(
        customers, name_matches("customer_name", "New2"), {"customer_name": "New82"}
    )
    merge_result = merge(
        customers,
        conform_to_schema(
            generate_rows(spark, 1, {"customer_name": "New Customer 80"}),
            customers.schema,
            NEW_CUSTOMER_DEFAULTS,
        ),
        on=name_key("customer_name"),
        key="customer_id",
        update=CUSTOMER_DETAIL_COLUMNS,
        first_key=first_id + new_accounts,
    )
    with output.next_version() as draft:
        draft.replace(CUSTOMERS_TABLE, merge_result.table())
        draft.progress[NEXT_ID_KEY] = merge_result.new_keys.stop
    return output.read(CUSTOMERS_TABLE)


@job
def customers_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append feed customers whose names are not yet in the table, assigning consecutive ids in message order.

    Only the first message for each name is used, and its id is recorded in ``change_id``.
    """
    output = Output.for_job(spark, "customers", output_dir)
    customers = read_stored_customers(output, data_dir)
    join_key = name_key("customer_name").alias("name_key")
    messages = (
        load(spark, data_dir, "customer_feed").filter(has_name()).select("*", join_key)
    )
    first_messages = first_per_group(messages, ["name_key"], ["change_id"])
    new_customers = first_messages.join(
        customers.select(join_key).distinct(), "name_key", "left_anti"
    )
    first_id = get_next_key(customers, "customer_id", output.progress.get(NEXT_ID_KEY))
    new_rows, inserted_count = number_rows(
        new_customers, ["change_id"], "customer_id", start=first_id
    )
    with output.next_version() as draft:
        if CUSTOMERS_TABLE not in output.tables:
            draft.replace(
                CUSTOMERS_TABLE,
                customers.withColumn("change_id", F.lit(None).cast("bigint")),
            )
        draft.append(CUSTOMERS_TABLE, new_rows.select(*CUSTOMER_COLUMNS, "change_id"))
        draft.progress[NEXT_ID_KEY] = first_id + inserted_count
    return output.read(CUSTOMERS_TABLE).select(*CUSTOMER_COLUMNS, "change_id")


@job
def customers_merge(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the customer feed by name, and return the merged table with each row's ``previous_id``.

    The latest message for each name updates every matching customer, except for the id and name, or is inserted if
    there is no match. Messages without a name go to ``rejected_messages``. With ``strict``, multiple distinct
    messages for the same customer raise ``MergeConflictError`` and nothing is written.
    """
    output = Output.for_job(spark, "customers", output_dir)
    merge_result = _merge_feed(output, data_dir, strict, log_changes=False)
    return with_previous_id(
        output.read(CUSTOMERS_TABLE), "customer_id", merge_result.new_keys.start
    )


@job
def customers_merge_changes(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``customers_merge``, and also write and return the ``customer_changes`` change log.

    The log holds the old and new values of each affected row. A matched customer is logged as an update even if no
    value changed.
    """
    output = Output.for_job(spark, "customers", output_dir)
    _merge_feed(output, data_dir, strict, log_changes=True)
    return output.read("customer_changes")


@job
def customers_merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed names that a strict merge would update twice, insert twice or match to multiple customers.

    A redelivered message is not a conflict, but two separate messages with identical values are.
    """
    join_key = name_key("customer_name").alias("name_key")
    messages = (
        load(spark, data_dir, "customer_feed")
        .filter(has_name())
        .select(join_key, "change_id")
    )
    stats_per_name = messages.groupBy("name_key").agg(
        F.count_distinct("change_id").alias("feed_rows"),
        F.min("change_id").alias("first_change_id"),
        F.max("change_id").alias("last_change_id"),
    )
    match_count = zero_if_null("count")
    conflict_type = F.when(match_count > 1, "ambiguous_target").when(
        match_count == 1, "repeated_update"
    )
    return (
        stats_per_name.join(
            load(spark, data_dir, CUSTOMERS_TABLE).groupBy(join_key).count(),
            "name_key",
            "left",
        )
        .filter((F.col("feed_rows") > 1) | (match_count > 1))
        .select(
            "name_key",
            conflict_type.otherwise("repeated_insert").alias("problem"),
            "feed_rows",
            match_count.alias("matching_customers"),
            "first_change_id",
            "last_change_id",
        )
    )


def read_stored_customers(output: Output, data_dir: str) -> DataFrame:
    return output.read(
        CUSTOMERS_TABLE, default=load(output.spark, data_dir, CUSTOMERS_TABLE)
    ).select(*CUSTOMER_COLUMNS)


def has_name() -> Column:
    """Return a predicate for a non-blank ``customer_name``, which a feed message needs to be matched or inserted."""
    return ~is_blank("customer_name")


def _merge_feed(
    output: Output, data_dir: str, strict: bool, log_changes: bool
) -> MergeResult:
    feed = load(output.spark, data_dir, "customer_feed")
    messages = feed.filter(has_name())
    merge_result = merge(
        read_stored_customers(output, data_dir),
        messages.distinct() if strict else messages,
        on=name_key("customer_name"),
        key="customer_id",
        update=CUSTOMER_DETAIL_COLUMNS,
        latest_by=() if strict else FEED_ORDER_COLUMNS,
        first_key=output.progress.get(NEXT_ID_KEY),
    )
    with output.next_version() as draft:
        draft.replace(CUSTOMERS_TABLE, merge_result.table())
        draft.replace("rejected_messages", feed.filter(~has_name()).distinct())
        if log_changes:
            draft.replace("customer_changes", merge_result.change_log("change_id"))
        draft.progress[NEXT_ID_KEY] = merge_result.new_keys.stop
    return merge_result

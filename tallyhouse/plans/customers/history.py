"""SCD Type 2 customer history built from the change feed, with a validity period for each version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, is_true
from tallyhouse.functions.dates import local_timestamp
from tallyhouse.functions.text import name_key
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.numbering import number_rows, with_lead_lag
from tallyhouse.plans.customers.maintenance import (
    CUSTOMER_DETAIL_COLUMNS,
    CUSTOMERS_TABLE,
    FEED_ORDER_COLUMNS,
    has_name,
)
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load

HISTORY_TABLE = "customer_history"


@job
def customers_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all customer versions to ``customer_history`` and return them, or only those valid at ``as_of``.

    A customer's first version is its existing row. Names that match no customer get a history with a null id. A
    message starts a new version if any value differs from the previous version. Arrival order does not affect the
    result. Messages without a name go to ``rejected_messages``.
    """
    feed = load(spark, data_dir, "customer_feed").distinct()
    output = Output.for_job(spark, "customer-history", output_dir)
    with output.next_version() as draft:
        draft.replace(
            HISTORY_TABLE,
            _build_versions(
                load(spark, data_dir, CUSTOMERS_TABLE),
                _changes(feed.filter(has_name())),
            ),
        )
        draft.replace("rejected_messages", feed.filter(~has_name()))
    return (
        customers_as_of(output.read(HISTORY_TABLE), as_of)
        if as_of
        else output.read(HISTORY_TABLE)
    )


def customers_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each customer's version valid at ``as_of``. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    as_of_ts = local_timestamp(as_of)
    return history.filter(
        ~is_true(F.col("valid_from") > as_of_ts)
        & ~is_true(F.col("valid_to") <= as_of_ts)
    )


def _changes(messages: DataFrame) -> DataFrame:
    """Drop consecutive duplicate messages per name, and add ``valid_to`` and a gapless sequence number, ``place``.

    Uses a global range-partitioned sort, so a name with a large share of the feed does not cause partition skew.
    """
    keyed = messages.select(*_name_and_detail_columns(), *FEED_ORDER_COLUMNS)
    numbered = number_rows(keyed, ["name_key", *FEED_ORDER_COLUMNS], "message_no").rows
    with_previous = with_lead_lag(
        numbered, "message_no", 1, {"before": F.lag(F.struct("name_key", "details"))}
    )
    changes = (
        with_previous.withColumn(
            "is_first", ~F.col("before.name_key").eqNullSafe(F.col("name_key"))
        )
        .filter(
            F.col("is_first") | ~F.col("before.details").eqNullSafe(F.col("details"))
        )
        .drop("before")
    )
    numbered_changes = number_rows(changes, ["message_no"], "place").rows
    with_valid_to = with_lead_lag(
        numbered_changes,
        "place",
        1,
        {"valid_to": F.lead(F.when(~F.col("is_first"), F.col("sent_at")))},
    )
    return with_valid_to.withColumnRenamed("sent_at", "valid_from")


def _build_versions(customers: DataFrame, changes: DataFrame) -> DataFrame:
    first_message_struct = F.struct(
        "place", "customer_name", "details", "valid_from", "valid_to"
    ).alias("first")
    first_messages = changes.filter("is_first").select("name_key", first_message_struct)
    existing = lookup_join(
        customers.select("customer_id", *_name_and_detail_columns()),
        first_messages,
        ["name_key"],
    )
    # A first message that matches the existing row does not start a new version.
    is_unchanged = F.col("first.details").eqNullSafe(F.col("details"))
    first_change_at = F.when(is_unchanged, F.col("first.valid_to")).otherwise(
        F.col("first.valid_from")
    )
    initial_versions = existing.withColumns(
        {"version_no": F.lit(1), "valid_to": first_change_at}
    )

    # ``place_of_first`` is the sequence number of version 1, or the number it would have if it came from the feed.
    existing_offsets = existing.withColumn(
        "place_of_first", F.col("first.place") - F.when(is_unchanged, 0).otherwise(1)
    )
    unmatched_offsets = first_messages.join(
        customers.select(*_name_and_detail_columns()), "name_key", "left_anti"
    ).select(
        "name_key", "first.customer_name", F.col("first.place").alias("place_of_first")
    )
    version_offsets = existing_offsets.drop("details", "first").unionByName(
        unmatched_offsets, allowMissingColumns=True
    )
    feed_versions = (
        lookup_join(
            changes.drop("customer_name"), version_offsets, ["name_key"], "inner"
        )
        .withColumn(
            "version_no", (F.col("place") - F.col("place_of_first") + 1).cast("int")
        )
        .filter("version_no > 1 OR customer_id IS NULL")
    )
    return initial_versions.unionByName(feed_versions, allowMissingColumns=True).select(
        "customer_id",
        "change_id",
        "version_no",
        "valid_from",
        "valid_to",
        "customer_name",
        "details.*",
    )


def _name_and_detail_columns() -> list[ColumnOrName]:
    return [
        name_key("customer_name").alias("name_key"),
        "customer_name",
        F.struct(*CUSTOMER_DETAIL_COLUMNS).alias("details"),
    ]

"""Streaming upsert of the customer feed into the customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.operators.changes import get_next_key
from tallyhouse.operators.merge import merge, with_previous_id
from tallyhouse.operators.numbering import range_partition_and_sort
from tallyhouse.plans.customers.maintenance import (
    CUSTOMER_COLUMNS,
    CUSTOMER_DETAIL_COLUMNS,
    CUSTOMERS_TABLE,
    FEED_ORDER_COLUMNS,
    NEXT_ID_KEY,
    has_name,
)
from tallyhouse.registry import job
from tallyhouse.sources.output import Draft, Output
from tallyhouse.sources.tables import create_empty_df, load, load_stream
from tallyhouse.streaming.batches import (
    NAME_HASH_COLUMN,
    run_micro_batches,
    lookup_stored_rows,
    with_name_hash,
)
from tallyhouse.workspace import materialize

FIRST_STREAMED_ID_KEY = "first_streamed_customer_id"
LAST_STREAMED_VERSION_KEY = "last_streamed_version"

_STORAGE_SORT_COLUMNS = (NAME_HASH_COLUMN, "customer_id")


@job
def stream_customers_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the customer feed into ``customer_accounts`` in micro-batches and return the table.

    Each row stores the ``sent_at`` and ``change_id`` of the last message applied and is updated only by a newer
    one. Late and duplicate messages are therefore safe, and the values match those of a single batch merge.
    After the first micro-batch, only rows matching the batch's names are read and written. Messages without a
    name are written to ``rejected_messages``.
    """
    feed = load_stream(spark, data_dir, "customer_feed", files_per_batch)
    empty_feed_df = create_empty_df(spark, feed.schema).select(*FEED_ORDER_COLUMNS)
    output = Output.for_job(spark, "customer-stream", output_dir)

    def read_customers() -> DataFrame:
        stored_df = output.read(
            CUSTOMERS_TABLE, default=load(spark, data_dir, CUSTOMERS_TABLE)
        )
        return stored_df.unionByName(empty_feed_df, allowMissingColumns=True)

    def merge_batch(batch_df: DataFrame, draft: Draft) -> None:
        messages = with_name_hash(batch_df.filter(has_name()), "customer_name")
        # If another job has written to the output directory, re-cluster the table by name hash for lookups.
        is_clustered = output.progress.get(LAST_STREAMED_VERSION_KEY) == output.version
        if is_clustered:
            target_df = materialize(
                lookup_stored_rows(messages, NAME_HASH_COLUMN, output, CUSTOMERS_TABLE)
            )
        else:
            target_df = with_name_hash(read_customers(), "customer_name")
        source_sequence, target_sequence = (
            F.struct(*[f"{side}.{name}" for name in FEED_ORDER_COLUMNS])
            for side in ("source", "old")
        )
        merge_result = merge(
            target_df,
            messages,
            on=name_key("customer_name"),
            key="customer_id",
            update=[*CUSTOMER_DETAIL_COLUMNS, *FEED_ORDER_COLUMNS],
            latest_by=FEED_ORDER_COLUMNS,
            update_if=source_sequence > target_sequence,
            first_key=output.progress.get(NEXT_ID_KEY),
        )
        if is_clustered:
            draft.upsert(
                CUSTOMERS_TABLE,
                merge_result.changed_rows(),
                ["customer_id"],
                sort_by=_STORAGE_SORT_COLUMNS,
            )
        else:
            draft.replace(
                CUSTOMERS_TABLE,
                range_partition_and_sort(merge_result.table(), _STORAGE_SORT_COLUMNS),
            )
        draft.progress[LAST_STREAMED_VERSION_KEY] = output.version + 1
        draft.upsert(
            "rejected_messages", batch_df.filter(~has_name()).distinct(), ["change_id"]
        )
        draft.progress.setdefault(FIRST_STREAMED_ID_KEY, merge_result.new_keys.start)
        draft.progress[NEXT_ID_KEY] = merge_result.new_keys.stop

    run_micro_batches(feed, output, merge_batch, every)
    first_streamed_id = output.progress.get(FIRST_STREAMED_ID_KEY)
    if first_streamed_id is None:
        first_streamed_id = get_next_key(read_customers(), "customer_id")
    customers_df = read_customers().select(
        name_key("customer_name").alias("name_key"), *CUSTOMER_COLUMNS
    )
    return with_previous_id(customers_df, "customer_id", first_streamed_id)

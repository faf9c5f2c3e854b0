"""Streaming ingestion of XML files that maintains the latest values of each item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.plans.catalogue.xml_import import DELIVERY_ORDER, ParsedItems
from tallyhouse.plans.catalogue.xml_layout import ITEM_FIELDS
from tallyhouse.registry import job
from tallyhouse.sources.deliveries import (
    LOADED_FILES_TABLE,
    get_distinct_deliveries,
    filter_new_deliveries,
)
from tallyhouse.sources.output import Draft, Output
from tallyhouse.sources.schemas import (
    ID,
    INT,
    TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tallyhouse.sources.tables import create_empty_df, load_stream
from tallyhouse.streaming.batches import (
    NAME_HASH_COLUMN,
    run_micro_batches,
    lookup_stored_rows,
    with_name_hash,
)

_LATEST_ITEM_SCHEMA = build_schema(
    name_key=TEXT,
    times_seen=ID,
    sent_at=TIMESTAMP,
    file_id=ID,
    item_no=INT,
    **{name: TABLE_SCHEMAS["stock_items"][name].dataType for name in ITEM_FIELDS},
)


@job
def stream_items_xml_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest valid values and the occurrence count of each item name into ``latest_items``.

    Records are ordered by send time, file ID and position in the file, so a late file never overwrites a newer
    one. Redelivered files are deduplicated. Malformed files and invalid items go to ``rejected_deliveries``.
    """
    output = Output.for_job(spark, "item-stream", output_dir)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        parsed = ParsedItems.of(
            get_distinct_deliveries(filter_new_deliveries(batch_df, output), "xml")
        ).pinned()
        derived_columns = {
            "name_key": name_key("stock_item_name"),
            "times_seen": F.lit(1),
        }
        items = (
            parsed.accepted()
            .withColumns(derived_columns)
            .select(*_LATEST_ITEM_SCHEMA.names)
        )
        if "latest_items" in output.tables:
            stored_df = lookup_stored_rows(
                with_name_hash(items, "name_key"),
                NAME_HASH_COLUMN,
                output,
                "latest_items",
            )
            items = items.unionByName(stored_df.drop(NAME_HASH_COLUMN))
        latest_df = with_name_hash(_get_latest_per_name(items), "name_key")
        draft.upsert(
            "latest_items", latest_df, ["name_key"], sort_by=[NAME_HASH_COLUMN]
        )
        draft.append("rejected_deliveries", parsed.rejected())
        draft.append(LOADED_FILES_TABLE, parsed.files())

    run_micro_batches(
        load_stream(spark, data_dir, "import_files", files_per_batch),
        output,
        process_batch,
        every,
    )
    latest_df = output.read(
        "latest_items", default=create_empty_df(spark, _LATEST_ITEM_SCHEMA)
    )
    return latest_df.select("name_key", "file_id", "times_seen", *ITEM_FIELDS)


def _get_latest_per_name(items: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(*DELIVERY_ORDER, *ITEM_FIELDS))
    aggregated_df = items.groupBy("name_key").agg(
        F.sum("times_seen").alias("times_seen"), latest_record.alias("latest")
    )
    return aggregated_df.select("name_key", "times_seen", "latest.*")

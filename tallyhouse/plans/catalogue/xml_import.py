"""Ingest stock item XML deliveries: flatten them, validate each item, and upsert valid items into the catalogue."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import is_blank, name_key
from tallyhouse.operators.documents import explode_xml
from tallyhouse.operators.merge import MergeResult, merge, with_previous_id
from tallyhouse.plans.catalogue.maintenance import (
    CATALOGUE_TABLE,
    JOB_EDITOR_ID,
    load_catalogue,
)
from tallyhouse.plans.catalogue.xml_layout import (
    ITEM_FIELDS,
    ITEM_LAYOUT,
    MAX_NAME_LENGTH,
)
from tallyhouse.registry import job
from tallyhouse.sources.deliveries import get_distinct_deliveries, read_import_folder
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load, repartition_for_parallelism
from tallyhouse.workspace import materialize

NEXT_ID_KEY = "next_stock_item_id"
DELIVERY_ORDER = ("sent_at", "file_id", "item_no")


@dataclass(frozen=True)
class ParsedItems:
    """One row per delivered item and per file without items, with a rejection ``reason`` on invalid rows."""

    rows: DataFrame

    @classmethod
    def of(cls, deliveries_df: DataFrame) -> "ParsedItems":
        """Parse and validate the deliveries.

        A valid item has a non-blank name, truncated to 100 characters, and no values that fail type conversion.
        """
        exploded_df = explode_xml(deliveries_df, "content", ITEM_LAYOUT, "item_no")
        truncated_df = exploded_df.withColumn(
            "stock_item_name", F.substring("stock_item_name", 1, MAX_NAME_LENGTH)
        )
        reason = (
            F.when(F.col("item_no").isNull(), F.col("document_problem"))
            .when(is_blank("stock_item_name"), "no_name")
            .when(
                F.size("bad_fields") > 0,
                F.concat(F.lit("bad_value: "), F.array_join("bad_fields", ", ")),
            )
        )
        return cls(
            truncated_df.withColumn("reason", reason).drop(
                "document_problem", "bad_fields"
            )
        )

    def pinned(self) -> "ParsedItems":
        """Materialize the rows so that the views below share a single parse of the documents."""
        return ParsedItems(materialize(self.rows))

    def files(self) -> DataFrame:
        return self.rows.filter("item_no IS NULL OR item_no = 1").select(
            "file_id", "file_name", "sent_at"
        )

    def accepted(self) -> DataFrame:
        return self.rows.filter("item_no IS NOT NULL AND reason IS NULL").drop(
            "file_name", "reason"
        )

    def rejected(self) -> DataFrame:
        """Return rejected items and invalid files. File-level rejections have a null ``item_no``."""
        rejected_df = self.rows.filter("reason IS NOT NULL")
        return rejected_df.select(
            "file_id", "file_name", "item_no", "stock_item_name", "reason"
        )


@job
def items_xml_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each item in the well-formed XML deliveries as a typed row with an ``accepted`` flag.

    Malformed files and rejected items are written to ``rejected_deliveries`` with the rejection reason.
    """
    parsed = ParsedItems.of(_load_xml_deliveries(spark, data_dir)).pinned()
    with Output.for_job(spark, "item-deliveries", output_dir).next_version() as draft:
        draft.replace("rejected_deliveries", parsed.rejected())
    return parsed.rows.filter("item_no IS NOT NULL").select(
        "file_id",
        "item_no",
        "stock_item_name",
        *ITEM_FIELDS,
        F.col("reason").isNull().alias("accepted"),
    )


@job
def items_xml_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the XML files and items that an import would reject, with reasons to report back to the sender."""
    return ParsedItems.of(_load_xml_deliveries(spark, data_dir)).rejected()


@job
def items_xml_upsert(
    spark: SparkSession, data_dir: str, import_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the XML files in ``import_dir`` into the catalogue, and return it with each row's ``previous_id``."""
    output = Output.for_job(spark, "catalogue", output_dir)
    merge_result = merge_deliveries(
        output,
        load_catalogue(output, data_dir),
        read_import_folder(spark, import_dir, "xml"),
    )
    return with_previous_id(
        output.read(CATALOGUE_TABLE), "stock_item_id", merge_result.new_keys.start
    )


@job
def items_xml_upsert_changes(
    spark: SparkSession,
    data_dir: str,
    import_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the XML documents from ``import_files`` or ``import_dir``, and return each item's old and new values."""
    deliveries_df = (
        read_import_folder(spark, import_dir, "xml")
        if import_dir
        else _load_xml_deliveries(spark, data_dir)
    )
    output = Output.for_job(spark, "catalogue", output_dir)
    merge_result = merge_deliveries(
        output, load_catalogue(output, data_dir), deliveries_df
    )
    return merge_result.change_log("file_id").select(
        "action",
        F.col("old_stock_item_id").alias("previous_id"),
        F.col("new_stock_item_name").alias("stock_item_name"),
        "file_id",
        *[f"{prefix}_{field}" for prefix in ("new", "old") for field in ITEM_FIELDS],
    )


def merge_deliveries(
    output: Output, catalogue_df: DataFrame, deliveries_df: DataFrame
) -> MergeResult:
    """Upsert items by name, and publish the catalogue together with ``rejected_deliveries``.

    Accepted items are deduplicated by name, keeping the latest by sent time, file id and position in the file. That
    record overwrites the delivered fields of every catalogue item with the same name, or is inserted if none
    matches. Merging the same files again is idempotent.
    """
    parsed = ParsedItems.of(deliveries_df).pinned()
    merge_result = merge(
        catalogue_df,
        parsed.accepted().withColumn("last_edited_by", F.lit(JOB_EDITOR_ID)),
        on=name_key("stock_item_name"),
        key="stock_item_id",
        update=[*ITEM_FIELDS, "last_edited_by"],
        latest_by=DELIVERY_ORDER,
        first_key=output.progress.get(NEXT_ID_KEY),
    )
    with output.next_version() as draft:
        draft.replace(CATALOGUE_TABLE, merge_result.table())
        draft.replace("rejected_deliveries", parsed.rejected())
        draft.progress[NEXT_ID_KEY] = merge_result.new_keys.stop
    return merge_result


def _load_xml_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        get_distinct_deliveries(load(spark, data_dir, "import_files"), "xml")
    )

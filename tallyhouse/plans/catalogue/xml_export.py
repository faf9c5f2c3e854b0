"""Export the catalogue as XML in the layout that the import reads. Characters that are invalid in XML are dropped."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.xml_values import to_element
from tallyhouse.plans.catalogue.xml_layout import ITEM_LAYOUT
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load
from tallyhouse.sources.xml_files import read_xml, write_xml


@job
def items_xml_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full catalogue as XML files to ``stock_items_xml``, and return the rows read back from them."""
    items_df = load(spark, data_dir, "stock_items")
    with Output.for_job(spark, "catalogue-export", output_dir).next_version() as draft:
        export_path = draft.export(
            "stock_items_xml", lambda path: write_xml(items_df, path, ITEM_LAYOUT)
        )
    return read_xml(spark, export_path, ITEM_LAYOUT)


@job
def items_xml_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Return the first ``n`` items by id, each serialized as the XML element that the export would write."""
    preview_df = load(spark, data_dir, "stock_items").orderBy("stock_item_id").limit(n)
    return preview_df.select("stock_item_id", to_element(ITEM_LAYOUT).alias("item_xml"))

"""Extract country, tags and other properties from each item's ``custom_fields``. Malformed JSON yields no values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import (
    is_valid_json,
    json_contains,
    json_elements,
    json_fragment,
    json_properties,
    json_scalar,
    prepare_json,
)
from tallyhouse.operators.documents import explode_json
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load

COUNTRY_PATH = "$.CountryOfManufacture"
TAGS_PATH = "$.Tags"


def with_custom_fields(items_df: DataFrame) -> DataFrame:
    """Add ``country`` and the ``tags`` array. Nested or null array elements become null."""
    parsed_df = items_df.withColumn("_fields", prepare_json("custom_fields"))
    extracted_cols = {
        "country": json_scalar("_fields", COUNTRY_PATH),
        "tags": json_elements("_fields", TAGS_PATH),
    }
    return parsed_df.withColumns(extracted_cols).drop("_fields")


@job
def item_json_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each item with its country of manufacture and first tag. Also writes ``items_with_malformed_json``."""
    with Output.for_job(spark, "custom-fields", output_dir).next_version() as draft:
        draft.replace(
            "items_with_malformed_json", items_with_malformed_json(spark, data_dir)
        )
    return with_custom_fields(load(spark, data_dir, "stock_items")).select(
        "stock_item_id",
        "stock_item_name",
        F.col("country").alias("country_of_manufacture"),
        F.get("tags", 0).alias("first_tag"),
    )


@job
def items_with_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items whose non-null ``custom_fields`` is invalid JSON, with the raw text so that it can be repaired."""
    items_df = load(spark, data_dir, "stock_items").select(
        "stock_item_id", "stock_item_name", "custom_fields"
    )
    return items_df.filter(
        F.col("custom_fields").isNotNull() & ~is_valid_json("custom_fields")
    )


@job
def item_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each item's tag array into one row per element, in order. Nested or null elements yield a null tag."""
    items_df = load(spark, data_dir, "stock_items").select(
        "stock_item_id", "custom_fields"
    )
    return explode_json(
        items_df, "custom_fields", TAGS_PATH, position="tag_no", name="tag"
    )


@job
def items_with_tag(
    spark: SparkSession, data_dir: str, tag: str = "Vintage"
) -> DataFrame:
    """Return items that have ``tag``, ignoring case and trailing spaces, with all their tags comma-separated."""
    # Wrap in a generator so that predicate pushdown does not duplicate the JSON parsing in the filter.
    tags = F.explode(
        F.array(json_elements(prepare_json("custom_fields"), TAGS_PATH))
    ).alias("tags")
    items_df = load(spark, data_dir, "stock_items").select(
        "stock_item_id", "stock_item_name", tags
    )
    return (
        items_df.filter(json_contains("tags", tag))
        .withColumn("all_tags", F.array_join("tags", ","))
        .drop("tags")
    )


@job
def item_json_properties(
    spark: SparkSession, data_dir: str, path: str = "$"
) -> DataFrame:
    """Flatten each item's JSON object at ``path`` into one row per property.

    Scalars are returned as text, arrays and objects as JSON. For duplicate keys, the first value is used.
    ``element_count`` is the length of an array value. No shuffle is required.
    """
    properties = F.inline(json_properties(json_fragment("custom_fields", path)))
    return (
        load(spark, data_dir, "stock_items")
        .select("stock_item_id", properties)
        .select(
            "stock_item_id",
            F.col("name").alias("property_name"),
            F.col("kind").alias("value_kind"),
            F.col("scalar").alias("scalar_value"),
            F.col("fragment").alias("json_fragment"),
            F.json_array_length("fragment").alias("element_count"),
        )
    )

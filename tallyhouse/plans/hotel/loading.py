"""Validate the hotel source records and load the valid ones. Redelivered records are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.integrity import find_violations
from tallyhouse.plans.hotel.database import (
    DATABASE,
    add_records,
    validate_records,
    sync_catalog_tables,
)
from tallyhouse.plans.hotel.schema import (
    TABLE_SPECS,
    map_findings_to_record_fields,
    split_records_by_table,
)
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load


@job
def hotel_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations per record: required, length, primary key, unique, check and foreign key.

    Constraints are checked independently, so all records with a duplicate key are reported, and an invalid parent
    record still satisfies the foreign keys that reference it.
    """
    return map_findings_to_record_fields(
        find_violations(
            split_records_by_table(load(spark, data_dir, "hotel_records")),
            TABLE_SPECS,
            "record_id",
        )
    )


@job
def hotel_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ``hotel_load`` and return the records it would reject, each with the first constraint it violated.

    Unlike in ``hotel_violations``, the first record with a given key is accepted, and children of a rejected parent
    are also rejected.
    """
    return validate_records(load(spark, data_dir, "hotel_records"), stored={})[1]


@job
def hotel_load(
    spark: SparkSession,
    data_dir: str,
    database: str = "hotel",
    output_dir: str | None = None,
) -> DataFrame:
    """Create the hotel database from the valid records, and return the rooms with category and staff details.

    Each table gets sequential surrogate keys starting at 1 in record order, and foreign keys are remapped to them.
    Invalid records are written to ``rejected_records``. Rerunning overwrites the tables.
    """
    output = Output.for_job(spark, "hotel", output_dir)
    with output.next_version() as draft:
        add_records(output, draft, load(spark, data_dir, "hotel_records"), afresh=True)
        draft.progress[DATABASE] = database
    return _build_room_list(**sync_catalog_tables(output))


def _build_room_list(
    positions: DataFrame, room_categories: DataFrame, staff: DataFrame, rooms: DataFrame
) -> DataFrame:
    categories = room_categories.select(
        "room_category_id", F.col("name").alias("category_name"), "price"
    )
    position_names = positions.select(
        "position_id", F.col("name").alias("position_name")
    )
    maids = staff.join(position_names, "position_id", "left").select(
        "employee_id", "last_name", *position_names.columns
    )
    return (
        rooms.withColumnsRenamed(
            {"category_id": "room_category_id", "maid_employee_id": "employee_id"}
        )
        .join(categories, "room_category_id", "left")
        .join(maids, "employee_id", "left")
        .select(
            "room_id", "record_id", "floor_number", *categories.columns, *maids.columns
        )
    )

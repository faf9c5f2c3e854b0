"""Schemas and constraints for the four hotel tables, and the mapping from source records to tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.integrity import ColumnSpec, TableSpec
from tallyhouse.sources.schemas import ID, INT, ROOM_PRICE, TEXT

MAX_NAME_LENGTH = 100

POSITIONS = TableSpec(
    "positions",
    (
        ColumnSpec("position_id", ID),
        ColumnSpec(
            "name", TEXT, required=True, max_length=MAX_NAME_LENGTH, unique=True
        ),
    ),
)
ROOM_CATEGORIES = TableSpec(
    "room_categories",
    (
        ColumnSpec("room_category_id", ID),
        ColumnSpec(
            "name", TEXT, required=True, max_length=MAX_NAME_LENGTH, unique=True
        ),
        ColumnSpec("price", ROOM_PRICE, required=True, check="price >= 0"),
    ),
)
STAFF = TableSpec(
    "staff",
    (
        ColumnSpec("employee_id", ID),
        ColumnSpec("last_name", TEXT, required=True, max_length=MAX_NAME_LENGTH),
        ColumnSpec("first_name", TEXT, required=True, max_length=MAX_NAME_LENGTH),
        ColumnSpec("middle_name", TEXT, max_length=MAX_NAME_LENGTH),
        ColumnSpec("position_id", ID, references="positions"),
    ),
)
ROOMS = TableSpec(
    "rooms",
    (
        ColumnSpec("room_id", ID),
        ColumnSpec("floor_number", INT, required=True),
        ColumnSpec("category_id", ID, references="room_categories"),
        ColumnSpec("maid_employee_id", ID, references="staff"),
    ),
)

# Maps a source record's ``entity`` value to its target table.
TABLE_SPEC_BY_ENTITY = {
    "position": POSITIONS,
    "room_category": ROOM_CATEGORIES,
    "staff": STAFF,
    "room": ROOMS,
}
TABLE_SPECS = list(TABLE_SPEC_BY_ENTITY.values())


def split_records_by_table(records: DataFrame) -> dict[str, DataFrame]:
    """Split source records into one DataFrame per table, keyed by table name.

    Each has ``record_id``, ``entity_id`` renamed to the table's primary key, and the table's remaining columns.
    """
    return {
        spec.name: records.filter(F.col("entity") == entity).select(
            "record_id", F.col("entity_id").alias(spec.key), *spec.schema.names[1:]
        )
        for entity, spec in TABLE_SPEC_BY_ENTITY.items()
    }


def get_unknown_records(records: DataFrame) -> DataFrame:
    """Return the source records whose ``entity`` does not map to any table."""
    return records.filter(~F.col("entity").isin(*TABLE_SPEC_BY_ENTITY))


def map_findings_to_record_fields(violations: DataFrame) -> DataFrame:
    """Map the table names and keys in ``violations`` back to the source records' ``entity`` and ``entity_id``."""

    def lookup_by_table(mapping: dict[str, str]) -> Column:
        return F.create_map(
            *[F.lit(item) for pair in mapping.items() for item in pair]
        )[F.col("table_name")]

    entity = lookup_by_table(
        {spec.name: entity for entity, spec in TABLE_SPEC_BY_ENTITY.items()}
    )
    is_primary_key = F.col("column_name") == lookup_by_table(
        {spec.name: spec.key for spec in TABLE_SPECS}
    )
    return violations.select(
        "record_id",
        entity.alias("entity"),
        F.col("key").alias("entity_id"),
        "rule",
        F.when(is_primary_key, "entity_id")
        .otherwise(F.col("column_name"))
        .alias("column_name"),
    )

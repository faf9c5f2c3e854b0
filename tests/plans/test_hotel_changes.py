"""Tests that successive hotel loads and deletes are cumulative and preserve all constraints."""

from collections import Counter
from decimal import Decimal

import pytest

from tallyhouse.plans.hotel.loading import hotel_load
from tallyhouse.plans.hotel.schema import TABLE_SPECS
from tallyhouse.plans.hotel.upkeep import hotel_delete_set_null, hotel_maintenance
from tallyhouse.sources.output import Output
from tests.support import (
    assert_same_rows,
    stopped_at_publication,
    read_table_rows,
    collect_tuples,
    write_tables,
)

REQUIRED_FIELDS = {
    "position": ["name"],
    "room_category": ["name", "price"],
    "staff": ["last_name", "first_name"],
    "room": ["floor_number"],
}
FOREIGN_KEYS = {
    "staff": {"position_id": "position"},
    "room": {"category_id": "room_category", "maid_employee_id": "staff"},
}


def normalize_name(name):
    return name.rstrip(" ").lower()


class HotelReferenceModel:
    """In-memory reference implementation that applies the load and delete rules one record at a time."""

    def __init__(self):
        self.rows = {entity: {} for entity in REQUIRED_FIELDS}
        self.last_keys = Counter()
        self.rejected = 0

    def load(self, records):
        self.rejected += len(records)
        for entity, required in REQUIRED_FIELDS.items():
            table, columns = self.rows[entity], required + ["middle_name"] * (
                entity == "staff"
            )
            seen_ids = set(table)
            seen_names = {
                normalize_name(row["name"])
                for row in table.values()
                if "name" in columns
            }
            for record in (record for record in records if record["entity"] == entity):
                row = {name: record[name] for name in ["entity", "record_id", *columns]}
                is_too_long = any(
                    isinstance(value, str) and len(value) > 100
                    for value in row.values()
                )
                if (
                    None in map(record.get, ["entity_id", *required])
                    or is_too_long
                    or row.get("price", 0) < 0
                ):
                    continue
                if record["entity_id"] in seen_ids:
                    continue
                seen_ids.add(record["entity_id"])
                if "name" in columns and normalize_name(row["name"]) in seen_names:
                    continue
                seen_names.add(normalize_name(row.get("name", "")))
                foreign_keys = {
                    name: parent
                    for name, parent in FOREIGN_KEYS.get(entity, {}).items()
                    if record[name] is not None
                }
                if all(
                    record[name] in self.rows[parent]
                    for name, parent in foreign_keys.items()
                ):
                    self.last_keys[entity] += 1
                    self.rejected -= 1
                    row |= {
                        name: self.rows[parent][record[name]]["row_key"]
                        for name, parent in foreign_keys.items()
                    }
                    table[record["entity_id"]] = row | {
                        "row_key": self.last_keys[entity]
                    }

    def delete(self, entity, predicate):
        table = self.rows[entity]
        deleted_keys = {
            table.pop(key)["row_key"]
            for key, row in list(table.items())
            if predicate(row)
        }
        for child, foreign_keys in FOREIGN_KEYS.items():
            for row in self.rows[child].values():
                row |= {
                    name: None
                    for name, parent in foreign_keys.items()
                    if parent == entity and row.get(name) in deleted_keys
                }


@pytest.fixture
def small_hotel(tmp_path):
    staff_defaults = {"entity": "staff", "first_name": "A"}
    records = [
        {"entity": "position", "entity_id": 20, "name": "Night porter"},
        {"entity": "position", "entity_id": 10, "name": "Cook"},
        {"entity": "room_category", "entity_id": 10, "name": "Suite", "price": 900},
        staff_defaults | {"entity_id": 2, "last_name": "Ys", "position_id": 20},
        staff_defaults | {"entity_id": 1, "last_name": "Ur", "position_id": 10},
        {
            "entity": "room",
            "entity_id": 7,
            "floor_number": 1,
            "category_id": 10,
            "maid_employee_id": 2,
        },
    ]
    return write_tables(
        tmp_path / "in",
        hotel_records=[row | {"record_id": n} for n, row in enumerate(records)],
    )


def test_interrupted_maintenance_resumes_and_matches_reference_model(
    spark, any_dir, output_dir
):
    records_by_id = dict(
        sorted(
            {
                row["record_id"]: row
                for row in read_table_rows(any_dir, "hotel_records")
            }.items()
        )
    )
    model = HotelReferenceModel()
    model.load([row for record_id, row in records_by_id.items() if record_id % 5])
    model.delete("room_category", lambda row: row["price"] > 500)
    model.load([row for record_id, row in records_by_id.items() if not record_id % 5])
    model.delete("position", lambda row: normalize_name(row["name"]) == "night porter")
    model.delete("staff", lambda row: normalize_name(row["last_name"]) == "velmorin")

    with stopped_at_publication(after=1):
        hotel_maintenance(spark, any_dir, output_dir=output_dir)
    result_df = hotel_maintenance(spark, any_dir, output_dir=output_dir)
    expected = [
        tuple(map(row.get, result_df.columns))
        for table in model.rows.values()
        for row in table.values()
    ]
    assert_same_rows(result_df, expected)
    assert Output(spark, output_dir).read("rejected_records").count() == model.rejected


def test_maintenance_rerun_with_new_arguments_applies_additional_delete(
    spark, small_hotel, output_dir
):
    def run_and_get_names(**kwargs):
        df = hotel_maintenance(spark, small_hotel, output_dir=output_dir, **kwargs)
        return sorted(
            row.name or row.last_name for row in df.filter("entity != 'room'").collect()
        )

    assert run_and_get_names() == run_and_get_names() == ["Cook", "Ur"]
    assert run_and_get_names(position="Cook", later_every=2) == ["Ur"]


def test_successive_deletes_are_cumulative(spark, small_hotel, output_dir):
    hotel_delete_set_null(spark, small_hotel, output_dir=output_dir)
    remaining_df = hotel_delete_set_null(
        spark, small_hotel, "Cook", Decimal(1000), output_dir=output_dir
    )
    expected_staff = [
        (3, "staff", 2, None, None, None),
        (4, "staff", 1, None, None, None),
    ]
    assert_same_rows(remaining_df, [*expected_staff, (5, "room", 7, None, None, 2)])


def test_delete_applies_to_loaded_database(spark, small_hotel, output_dir):
    hotel_load(spark, small_hotel, "lodge", output_dir)
    hotel_delete_set_null(spark, small_hotel, last_name="ys", output_dir=output_dir)
    tables = [
        collect_tuples(spark.table(f"lodge.{spec.name}").select(*spec.schema.names))
        for spec in TABLE_SPECS
    ]
    assert tables == [
        [(2, "Cook")],
        [],
        [(2, "Ur", "A", None, 2)],
        [(1, 1, None, None)],
    ]

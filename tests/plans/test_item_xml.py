import re
from pathlib import Path
from xml.etree import ElementTree

from tallyhouse.plans.catalogue import xml_import
from tallyhouse.plans.catalogue.xml_export import items_xml_export, items_xml_preview
from tallyhouse.sources.output import Output
from tests.plans.item_documents import (
    FIELDS,
    normalize_name,
    read_deliveries,
    parse_item_values,
    get_latest_items,
)
from tests.support import assert_same_rows, read_table_rows, collect_tuples


def create_import_folder(data_dir, folder):
    folder.mkdir()
    for row in read_table_rows(data_dir, "import_files"):
        file_name = f"{row['sent_at']:%Y-%m-%dT%H-%M-%S.%f}_{row['file_id']}.{row['file_format']}"
        (folder / file_name).write_bytes((row["content"] or "").encode())
    return str(folder)


def compute_expected_merge(data_dir):
    """Yield (existing row or None, latest source item or None, merged row) for each row of the merged catalogue."""
    existing_rows = read_table_rows(data_dir, "stock_items")
    latest_items = get_latest_items(data_dir)
    merge_inputs = [
        (row, latest_items.get(normalize_name(row["stock_item_name"])), row)
        for row in existing_rows
    ]
    new_names = sorted(
        latest_items.keys()
        - {normalize_name(row["stock_item_name"]) for row in existing_rows}
    )
    for item_id, name in enumerate(
        new_names,
        start=max((row["stock_item_id"] for row in existing_rows), default=0) + 1,
    ):
        insert_row = dict.fromkeys(existing_rows[0]) | {
            "stock_item_id": item_id,
            "stock_item_name": latest_items[name].name,
        }
        merge_inputs.append((None, latest_items[name], insert_row))
    for old, item, new in merge_inputs:
        yield old, item, (
            new | dict(zip(FIELDS, item.values), last_edited_by=2) if item else new
        )


def get_expected_export_values(row):
    return re.sub(r"[\x00-\x08]", "", row["stock_item_name"]), *[
        row[name] for name in FIELDS
    ]


def test_rows_and_rejects_match_reference_parser(spark, any_dir, output_dir):
    items, invalid_file_ids = read_deliveries(any_dir)
    items_df = xml_import.items_xml_rows(spark, any_dir, output_dir)
    assert_same_rows(
        items_df, [(*item[:3], *item.values, item.accepted) for item in items]
    )
    rejected_df = xml_import.items_xml_rejects(spark, any_dir)
    expected = [item[:2] for item in items if not item.accepted] + [
        (file_id, None) for file_id in invalid_file_ids
    ]
    assert_same_rows(rejected_df.select("file_id", "item_no"), expected)
    assert_same_rows(Output(spark, output_dir).read("rejected_deliveries"), rejected_df)


def test_upsert_from_folder_is_idempotent(spark, any_dir, output_dir, tmp_path):
    import_dir = create_import_folder(any_dir, tmp_path / "inbox")
    expected = [
        (old and old["stock_item_id"], *new.values())
        for old, _, new in compute_expected_merge(any_dir)
    ]
    assert_same_rows(
        xml_import.items_xml_upsert(spark, any_dir, import_dir, output_dir), expected
    )
    rerun_df = xml_import.items_xml_upsert(spark, any_dir, import_dir, output_dir)
    assert_same_rows(rerun_df, [(row[1], *row[1:]) for row in expected])


def test_change_log_has_before_and_after_values(spark, any_dir, output_dir):
    merged = list(compute_expected_merge(any_dir))
    expected = [
        (
            "UPDATE" if old else "INSERT",
            old and old["stock_item_id"],
            new["stock_item_name"],
            item.file_id,
            *item.values,
            *[old and old[name] for name in FIELDS],
        )
        for old, item, new in merged
        if item
    ]
    assert_same_rows(
        xml_import.items_xml_upsert_changes(spark, any_dir, output_dir=output_dir),
        expected,
    )
    assert_same_rows(
        Output(spark, output_dir).read("stock_items"),
        [tuple(new.values()) for _, _, new in merged],
    )


def test_folder_and_table_sources_produce_same_changes(spark, awkward_dir, tmp_path):
    import_dir = create_import_folder(awkward_dir, tmp_path / "inbox")
    folder_changes_df = xml_import.items_xml_upsert_changes(
        spark, awkward_dir, import_dir
    )
    assert_same_rows(
        folder_changes_df, xml_import.items_xml_upsert_changes(spark, awkward_dir)
    )


def test_export_round_trips_and_replaces_previous_export(spark, any_dir, output_dir):
    expected = [
        get_expected_export_values(row)
        for row in read_table_rows(any_dir, "stock_items")
    ]
    items_xml_export(spark, any_dir, output_dir)
    assert_same_rows(items_xml_export(spark, any_dir, output_dir), expected)
    (folder,) = Output(spark, output_dir).folders("stock_items_xml")
    roots = [
        ElementTree.parse(path).getroot()
        for path in Path(folder.removeprefix("file:")).rglob("part-*")
    ]
    assert {root.tag for root in roots} == {"StockItems"}
    assert_same_rows(
        [
            (item.get("Name"), *parse_item_values(item))
            for root in roots
            for item in root
        ],
        expected,
    )


def test_preview_returns_first_items_with_fields_in_layout_order(spark, any_dir):
    expected_rows = sorted(
        read_table_rows(any_dir, "stock_items"), key=lambda row: row["stock_item_id"]
    )[:50]
    for row, (item_id, xml_text) in zip(
        expected_rows, collect_tuples(items_xml_preview(spark, any_dir)), strict=True
    ):
        item = ElementTree.fromstring(xml_text)
        assert (item_id, item.tag) == (row["stock_item_id"], "Item")
        assert (
            item.get("Name"),
            *parse_item_values(item),
        ) == get_expected_export_values(row)
        values = {
            path.split("/")[-1]: row[name]
            for name, (path, _) in FIELDS.items()
            if row[name] is not None
        }
        expected_leaves = [
            (tag, str(int(value) if isinstance(value, bool) else value))
            for tag, value in values.items()
        ]
        assert [
            (leaf.tag, leaf.text)
            for leaf in item.iter()
            if leaf.tag not in ("Item", "Package")
        ] == expected_leaves

"""Reference parser for stock item XML, built on the standard library and used to verify the Spark jobs."""

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from typing import NamedTuple
from xml.etree import ElementTree

from tests.support import read_table_rows

INVALID = object()


def make_int_parser(bits):
    def parse(text):
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**bits) <= int(text) < 2**bits
            else INVALID
        )

    return parse


def make_decimal_parser(scale):
    def parse(text):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            return INVALID
        with localcontext(prec=200):
            value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return value if abs(value) < 10 ** (18 - scale) else INVALID

    return parse


def flag(text):
    return {"0": False, "false": False, "1": True, "true": True}.get(text, INVALID)


FIELDS = {
    "supplier_id": ("SupplierID", make_int_parser(63)),
    "unit_package_id": ("Package/UnitPackageID", make_int_parser(63)),
    "outer_package_id": ("Package/OuterPackageID", make_int_parser(63)),
    "quantity_per_outer": ("Package/QuantityPerOuter", make_int_parser(31)),
    "typical_weight_per_unit": ("Package/TypicalWeightPerUnit", make_decimal_parser(3)),
    "lead_time_days": ("LeadTimeDays", make_int_parser(31)),
    "is_chiller_stock": ("IsChillerStock", flag),
    "tax_rate": ("TaxRate", make_decimal_parser(3)),
    "unit_price": ("UnitPrice", make_decimal_parser(2)),
}


class Item(NamedTuple):
    file_id: int
    item_no: int
    name: str | None
    values: tuple
    accepted: bool


def normalize_name(name):
    return name.rstrip(" ").lower()


def parse_leaf_value(leaf, parser):
    if leaf is None:
        return None
    text = (leaf.text or "").strip(" \t\r\n")
    return INVALID if len(leaf) else parser(text) if text else None


def parse_item_values(element):
    return tuple(
        parse_leaf_value(element.find(path), parser) for path, parser in FIELDS.values()
    )


def read_deliveries(data_dir):
    """Return the parsed items in delivery order, and the IDs of files with malformed XML or the wrong root tag."""
    files = {
        row["file_id"]: row
        for row in read_table_rows(data_dir, "import_files")
        if row["file_format"] == "xml"
    }
    items, invalid_file_ids = [], []
    for file_id in sorted(files, key=lambda key: (files[key]["sent_at"], key)):
        try:
            root = ElementTree.fromstring(files[file_id]["content"] or "")
        except ElementTree.ParseError:
            root = None
        if root is None or root.tag != "StockItems":
            invalid_file_ids.append(file_id)
            continue
        for item_no, element in enumerate(root.findall("Item"), start=1):
            name, values = element.get("Name") and element.get("Name")[
                :100
            ], parse_item_values(element)
            accepted = bool(name and name.strip(" ")) and INVALID not in values
            items.append(
                Item(
                    file_id,
                    item_no,
                    name,
                    tuple(None if v is INVALID else v for v in values),
                    accepted,
                )
            )
    return items, invalid_file_ids


def get_latest_items(data_dir):
    """Return the latest accepted item for each normalized name."""
    return {
        normalize_name(item.name): item
        for item in read_deliveries(data_dir)[0]
        if item.accepted
    }

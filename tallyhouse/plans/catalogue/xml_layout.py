"""The XML layout used to import and export stock items."""

from tallyhouse.functions.xml_values import XmlField, XmlLayout
from tallyhouse.sources.schemas import TABLE_SCHEMAS

# XML path of each catalogue column, relative to /StockItems/Item.
_FIELD_PATHS = {
    "stock_item_name": "@Name",
    "supplier_id": "SupplierID",
    "unit_package_id": "Package/UnitPackageID",
    "outer_package_id": "Package/OuterPackageID",
    "quantity_per_outer": "Package/QuantityPerOuter",
    "typical_weight_per_unit": "Package/TypicalWeightPerUnit",
    "lead_time_days": "LeadTimeDays",
    "is_chiller_stock": "IsChillerStock",
    "tax_rate": "TaxRate",
    "unit_price": "UnitPrice",
}

ITEM_LAYOUT = XmlLayout(
    root="StockItems",
    row="Item",
    fields=tuple(
        XmlField(column, path, TABLE_SCHEMAS["stock_items"][column].dataType)
        for column, path in _FIELD_PATHS.items()
    ),
)
ITEM_FIELDS = [column for column in _FIELD_PATHS if column != "stock_item_name"]
MAX_NAME_LENGTH = 100

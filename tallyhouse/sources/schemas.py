"""Input table schemas, declared explicitly to avoid schema inference.

The first column of each table is its key. Keys are unique except in the three inbound tables (``customer_feed``,
``import_files``, ``hotel_records``), where redeliveries produce exact duplicate rows. Names are not unique, most
columns are nullable, and foreign keys may reference rows that do not exist.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(18, 2)
MEASURE = DecimalType(18, 3)
ROOM_PRICE = DecimalType(15, 2)


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CUSTOMER_DETAIL_FIELDS = dict(
    customer_name=TEXT,
    bill_to_customer_id=ID,
    customer_category_id=ID,
    buying_group_id=ID,
    primary_contact_person_id=ID,
    alternate_contact_person_id=ID,
    delivery_method_id=ID,
    delivery_city_id=ID,
    delivery_city_name=TEXT,
    postal_city_id=ID,
    account_opened_date=DATE,
    standard_discount_percentage=MEASURE,
    is_statement_sent=BOOLEAN,
    is_on_credit_hold=BOOLEAN,
    payment_days=INT,
    phone_number=TEXT,
    fax_number=TEXT,
    website_url=TEXT,
    delivery_address_line1=TEXT,
    delivery_address_line2=TEXT,
    delivery_postal_code=TEXT,
    postal_address_line1=TEXT,
    postal_address_line2=TEXT,
    postal_postal_code=TEXT,
    last_edited_by=ID,
)

TABLE_SCHEMAS = {
    "customer_accounts": build_schema(customer_id=ID, **_CUSTOMER_DETAIL_FIELDS),
    "customer_feed": build_schema(
        change_id=ID, sent_at=TIMESTAMP, **_CUSTOMER_DETAIL_FIELDS
    ),
    "people": build_schema(person_id=ID, full_name=TEXT, is_salesperson=BOOLEAN),
    "supplier_accounts": build_schema(
        supplier_id=ID, supplier_name=TEXT, primary_contact_person_id=ID
    ),
    "purchase_orders": build_schema(
        purchase_order_id=ID,
        supplier_id=ID,
        delivery_method_name=TEXT,
        expected_delivery_date=DATE,
        is_order_finalized=BOOLEAN,
    ),
    "stock_items": build_schema(
        stock_item_id=ID,
        stock_item_name=TEXT,
        supplier_id=ID,
        unit_package_id=ID,
        outer_package_id=ID,
        quantity_per_outer=INT,
        typical_weight_per_unit=MEASURE,
        lead_time_days=INT,
        is_chiller_stock=BOOLEAN,
        tax_rate=MEASURE,
        unit_price=PRICE,
        brand=TEXT,
        custom_fields=TEXT,
        last_edited_by=ID,
    ),
    "import_files": build_schema(
        file_id=ID, file_name=TEXT, file_format=TEXT, sent_at=TIMESTAMP, content=TEXT
    ),
    "sales_orders": build_schema(
        order_id=ID,
        customer_id=ID,
        salesperson_person_id=ID,
        order_date=DATE,
        picking_completed_when=TIMESTAMP,
    ),
    "order_lines": build_schema(
        order_line_id=ID,
        order_id=ID,
        stock_item_id=ID,
        quantity=INT,
        picked_quantity=INT,
        unit_price=PRICE,
    ),
    "invoices": build_schema(
        invoice_id=ID,
        order_id=ID,
        customer_id=ID,
        salesperson_person_id=ID,
        packed_by_person_id=ID,
        invoice_date=DATE,
        posted_at=TIMESTAMP,
    ),
    "invoice_lines": build_schema(
        invoice_line_id=ID,
        invoice_id=ID,
        stock_item_id=ID,
        quantity=INT,
        unit_price=PRICE,
    ),
    "hotel_records": build_schema(
        record_id=ID,
        entity=TEXT,
        entity_id=ID,
        name=TEXT,
        price=ROOM_PRICE,
        last_name=TEXT,
        first_name=TEXT,
        middle_name=TEXT,
        position_id=ID,
        floor_number=INT,
        category_id=ID,
        maid_employee_id=ID,
    ),
    # The payment ledger uses the TPC-H schema for its transactions and payers.
    "orders": build_schema(o_orderkey=ID, o_custkey=ID, o_totalprice=DoubleType()),
    "customer": build_schema(c_custkey=ID, c_name=TEXT),
}

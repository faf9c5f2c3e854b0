"""Small input tables sampled from short lists of edge-case values, so that nulls, ties and collisions are common.

All names and all malformed JSON, XML and text here are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import quoteattr

from tallyhouse.sources.schemas import TABLE_SCHEMAS

CUSTOMER_NAMES = [
    "",
    "  ",
    "New1",
    "NEW2 ",
    "new customer 80",
    "New Customer 80  ",
    "Zorbelquin Games (Ys, N.)",
    "ZORBELQUIN GAMESS",
    "zorbelquin games (ys, n.)",
    " Zorbelquin Games",
    'Quote "Q", [Ltd] \\',
    "Straße",
    "STRAẞE ",
    "Лавка",
    "ЛАВКА  ",
    "two\nlines",
    "return\r",
    "tab\t",
    "no-break\u00a0",
    "`tick`.dot",
    "Shop #3",
    "Shop",
    "shop",
    "invoice_month",
    "🎁",
    "～",
    "\ufeffmark",
    "é",
    "e",
]
ITEM_NAMES = [
    "",
    " ",
    "Toffee newts 250g",
    "TOFFEE NEWTS 250G  ",
    " Toffee newts 250g",
    "Animal",
    " animal",
    "insURGENTs",
    "ürgent",
    "A & <B> \"C\" 'D'",
    "tab\tand\nbreak\r",
    "🎁 box",
    "～ wave",
    "Éclair",
    "éclair ",
    "Яр",
    "bell\x07",
    "x" * 100,
    "x" * 100 + "y",
    "]]>",
    "null",
    '</Item><Item Name="a">',
    "a name='b'",
]
TAGS = [
    "Vintage",
    "VINTAGE ",
    " Vintage",
    "Vintage look",
    "",
    "a,b",
    "[1]",
    'q"\\',
    "Ré",
    7,
    2.5,
    True,
    None,
    [1],
    {},
]
MALFORMED_JSON = [
    "",
    "{",
    '{"Tags": ["Vintage"]',
    '{"Tags": ["Vintage"]} x',
    "{'Tags': ['Vintage']}",
    "[1]",
    "7",
    "null",
]
PRICES = [
    None,
    Decimal(0),
    Decimal("0.10"),
    Decimal("-3.33"),
    Decimal(100),
    Decimal("100.01"),
    Decimal("999999.99"),
]
QUANTITIES = [0, 1, 3, -7, 20, 21, 49, 50]
DATES = [
    date(2014, 12, 31),
    date(2015, 1, 1),
    date(2015, 1, 31),
    date(2015, 7, 4),
    date(2015, 8, 30),
    date(2016, 1, 31),
    date(2016, 2, 29),
    date(2016, 3, 1),
    date(2016, 3, 31),
    date(2016, 12, 31),
    date(2017, 1, 1),
]
TIMESTAMPS = [
    datetime(2016, 2, 29, 12),
    datetime(2016, 3, 13, 2, 30),
    datetime(2016, 7, 1),
    datetime(2016, 7, 1, microsecond=1),
]
ELEMENT_TEXTS = [
    "",
    " ",
    "+1",
    "-0",
    " 1\n",
    "007",
    "n/a",
    "12,50",
    "1e3",
    ".5",
    "1.",
    "0.0005",
    "-2.345",
    "true",
    "TRUE",
    "2",
    "2147483648",
    "9223372036854775808",
    "9999999999999999.995",
    "１",
    "<![CDATA[1]]>",
    "&#49;",
    "1<!-- c -->0",
]
CUSTOMER_LINES = [
    "",
    "\r",
    " ",
    "1,A",
    "1,A",
    '2,"B, b" ',
    ",no id",
    "3,",
    ",",
    "no comma",
    "id,name",
    "+4,plus",
    "-5,minus\r\r",
    " 6,space",
    "7.0,point",
    "٨,digit",
    "9223372036854775807,top",
    "9223372036854775808,over",
    "9\r,return",
    "8,a\rb",
]
HOTEL_NAMES = [
    None,
    "",
    "Night porter",
    "NIGHT PORTER ",
    "Velmorin",
    "velmorin  ",
    "Velmorina",
    "🎁" * 100,
    "x" * 101,
]


def generate_edge_case_tables(seed):
    """Return rows by table name. Only the input contract is guaranteed: required columns and unique keys."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_id(limit, nullable=True):
        return pick(
            [
                2,
                rng.randint(-1, limit + 2),
                rng.randint(1, limit),
                *([None] if nullable else []),
            ]
        )

    def random_quantity():
        return 2**31 - 1 if rng.random() < 0.004 else pick(QUANTITIES)

    def random_price():
        return (
            Decimal("9999999999999999.99")
            if rng.random() < 0.004
            else pick(PRICES[:-1] * 20 + PRICES)
        )

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        return rows

    def make_customer_details():
        values_by_type = {
            "bigint": [1, 2],
            "string": ["", "Line 1", "a\nb"],
            "boolean": [True, False],
            "date": DATES,
        }
        details = {
            field.name: pick(
                [None, *values_by_type.get(field.dataType.simpleString(), [])]
            )
            for field in TABLE_SCHEMAS["customer_accounts"][2:]
        }
        return details | {
            "bill_to_customer_id": pick(
                [random_id(60), rng.randint(1, 60), rng.randint(1, 60)]
            ),
            "payment_days": pick([None, 0, 7, 30, -400, 90]),
            "standard_discount_percentage": pick([None, Decimal(0), Decimal("12.5")]),
        }

    def make_custom_fields():
        fields = {
            pick(["CountryOfManufacture"] * 4 + ["countryofmanufacture"]): pick(
                ["Ys", "ys ", *TAGS[6:]]
            ),
            pick(["Tags"] * 6 + ["tags"]): pick(
                [rng.choices(TAGS, k=rng.randint(0, 5))] * 6 + TAGS[-4:] + TAGS[:1]
            ),
            "More": {"Tags": ["Vintage"]},
        }
        return pick(
            [json.dumps(fields, ensure_ascii=rng.random() < 0.5)] * 4
            + [None, pick(MALFORMED_JSON)]
        )

    def make_xml_elements(*tags):
        sampled_tags = [tag for tag in tags for _ in range(pick([0, 1, 1, 1, 2]))]
        return [
            f"<{tag}>{pick(ELEMENT_TEXTS) if rng.random() < 0.1 else pick('01')}</{tag}>"
            for tag in sampled_tags
        ]

    def make_item_element():
        package = make_xml_elements(
            "UnitPackageID",
            "OuterPackageID",
            "QuantityPerOuter",
            "TypicalWeightPerUnit",
        )
        children = make_xml_elements(
            "SupplierID",
            "LeadTimeDays",
            "IsChillerStock",
            "TaxRate",
            "UnitPrice",
            "unitprice",
        )
        children += [
            f"<Package>{''.join(package)}</Package>",
            "<Offer><UnitPrice>9</UnitPrice></Offer>",
        ]
        rng.shuffle(children)
        name = quoteattr(
            pick([*ITEM_NAMES, "New", "NEW ", "Newer", "x" * 100 + "z"]).replace(
                "\x07", ""
            )
        )
        attributes = pick(
            [f" Name={name}"] * 10
            + ["", f" name={name}", f' NAME="other" Name={name} Id="1"']
        )
        return f"<Item{attributes}>{pick(['', ' ']).join(children)}</Item>"

    def make_xml_content():
        document = f"<StockItems>{''.join(make_item_element() for _ in range(rng.randint(0, 9)))}</StockItems>"
        well_formed = [
            document,
            f'<?xml version="1.0"?>\n<!-- sent -->{document}\n<!-- end -->\n',
        ] * 8 + ["<StockItems/>"]
        wrong_root = document.replace("StockItems", "stockitems")
        malformed = [
            document[: len(document) // 2],
            document + "x",
            document + document,
            document + "<a/>",
        ]
        return pick([*well_formed, None, "", *malformed, wrong_root])

    def make_delimited_content():
        lines = pick(["\n", "\r\n"]).join(
            rng.choices(CUSTOMER_LINES, k=rng.randint(0, 12))
        )
        return pick([lines, lines + "\n"] * 4 + [None])

    def make_hotel_record(record_id):
        name, last_name, first_name, middle_name = (
            pick([pick(HOTEL_NAMES), *[f"N{record_id}"] * 3]) for _ in range(4)
        )
        return {
            "record_id": record_id,
            "entity": pick(
                ["position", "room_category", "staff", "room"] * 6 + ["Room", "spa"]
            ),
            "entity_id": pick([random_id(40), rng.randint(1, 40)]),
            "name": name,
            "price": pick(
                [
                    None,
                    Decimal("-0.01"),
                    *[Decimal(0), Decimal(500), Decimal("500.01")] * 2,
                ]
            ),
            "last_name": last_name,
            "first_name": first_name,
            "middle_name": middle_name,
            "position_id": random_id(40),
            "floor_number": pick([None, -1, 0, 1, 2, 3]),
            "category_id": random_id(40),
            "maid_employee_id": random_id(40),
        }

    def make_sales_order(order_id):
        day = pick(DATES)
        delay = pick(
            [
                timedelta(0),
                timedelta(hours=12),
                timedelta(days=2),
                timedelta(2, 0, 1),
                timedelta(days=-3),
            ]
        )
        return {
            "order_id": order_id,
            "customer_id": random_id(60, nullable=False),
            "salesperson_person_id": random_id(20),
            "order_date": day,
            "picking_completed_when": pick(
                [None, *[datetime(day.year, day.month, day.day) + delay] * 5]
            ),
        }

    def make_import_file(file_id):
        file_format = pick(["xml", "xml", "xml", "delimited", "other"])
        content = (
            make_delimited_content()
            if file_format == "delimited"
            else make_xml_content()
        )
        return dict(
            file_id=file_id,
            file_name="in.dat",
            file_format=file_format,
            sent_at=pick(TIMESTAMPS),
            content=content,
        )

    customers = [
        {
            "customer_id": key,
            "customer_name": pick([pick(CUSTOMER_NAMES), f"Customer {key}"]),
            **make_customer_details(),
        }
        for key in [-1, *range(1, 61), 5000, 2**40]
    ]
    # Create a three-customer cycle in the bill-to hierarchy, with a two-customer chain leading into it.
    for customer, bill_to_id in zip(customers[50:55], [51, 52, 50, 50, 53]):
        customer["bill_to_customer_id"] = bill_to_id
    feed_names = [None, *CUSTOMER_NAMES, "Customer 7", "Newcomer", "NEWCOMER "]
    delivery_methods = [
        None,
        "",
        " ",
        "Air Freight",
        "AIR FREIGHT ",
        " Air Freight",
        "a.b, [c] `d`",
        "due_month",
        "🚚",
        "～",
    ]
    return {
        "customer_accounts": customers,
        "customer_feed": add_duplicates_and_shuffle(
            [
                {
                    "change_id": key,
                    "sent_at": pick(TIMESTAMPS),
                    "customer_name": pick(feed_names),
                    **make_customer_details(),
                }
                for key in range(70)
            ]
        ),
        "people": [
            {
                "person_id": key,
                "full_name": pick(["Ann", "Bo", ""]),
                "is_salesperson": pick([True, True, False, None]),
            }
            for key in range(1, 21)
        ],
        "supplier_accounts": [
            {
                "supplier_id": key,
                "supplier_name": pick(["S", "T"]),
                "primary_contact_person_id": random_id(20),
            }
            for key in range(1, 31)
        ],
        "purchase_orders": [
            {
                "purchase_order_id": key,
                "supplier_id": random_id(25, nullable=False),
                "delivery_method_name": pick(delivery_methods),
                "expected_delivery_date": pick(
                    [None, date(2013, 1, 1), date(2013, 1, 31), date(2013, 2, 1)]
                ),
                "is_order_finalized": pick([True, True, False, None]),
            }
            for key in range(150)
        ]
        + [
            {
                "purchase_order_id": 150,
                "supplier_id": 99,
                "delivery_method_name": "Undated",
            },
            {
                "purchase_order_id": 151,
                "supplier_id": 99,
                "expected_delivery_date": date(2020, 5, 5),
            },
        ],
        "stock_items": [
            {
                "stock_item_id": key,
                "stock_item_name": pick(ITEM_NAMES),
                "supplier_id": random_id(25),
                "unit_package_id": pick([None, 2**62]),
                "quantity_per_outer": pick([None, -1, 12]),
                "typical_weight_per_unit": pick(
                    [None, Decimal(0), Decimal("0.25"), Decimal("-0.001"), Decimal(key)]
                ),
                "lead_time_days": pick([None, 7, 8]),
                "is_chiller_stock": pick([None, True, False]),
                "tax_rate": pick([None, Decimal(0), Decimal(10**14)]),
                "unit_price": pick(PRICES),
                "brand": pick([None, "", "B"]),
                "custom_fields": make_custom_fields(),
                "last_edited_by": pick([None, 1]),
            }
            for key in range(1, 71)
        ],
        "import_files": add_duplicates_and_shuffle(
            [make_import_file(key) for key in range(-2, 90)]
        ),
        "sales_orders": [make_sales_order(key) for key in range(1, 301)],
        "order_lines": [
            {
                "order_line_id": key,
                "order_id": random_id(300, nullable=False),
                "stock_item_id": random_id(70, nullable=False),
                "quantity": random_quantity(),
                "picked_quantity": pick([None, *QUANTITIES]),
                "unit_price": random_price(),
            }
            for key in range(3000)
        ],
        "invoices": [
            {
                "invoice_id": key,
                "order_id": random_id(300),
                "customer_id": random_id(60, nullable=False),
                "salesperson_person_id": random_id(20),
                "packed_by_person_id": random_id(20),
                "invoice_date": (
                    pick(DATES) if key % 40 else date(2015, 2, 1) + timedelta(key)
                ),
                "posted_at": pick(TIMESTAMPS),
            }
            for key in range(1, 301)
        ],
        "invoice_lines": [
            {
                "invoice_line_id": key,
                "invoice_id": random_id(300, nullable=False),
                "stock_item_id": random_id(70, nullable=False),
                "quantity": random_quantity(),
                "unit_price": random_price(),
            }
            for key in range(800)
        ],
        "hotel_records": add_duplicates_and_shuffle(
            [make_hotel_record(key) for key in range(500)]
        ),
        "orders": [
            {
                "o_orderkey": key,
                "o_custkey": random_id(8),
                "o_totalprice": pick([None, float("nan"), -1.0, 5.0]),
            }
            for key in range(9)
        ],
        "customer": [
            {"c_custkey": key, "c_name": pick([None, "Payer"])} for key in range(1, 9)
        ],
    }

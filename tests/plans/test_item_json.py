"""The malformed documents in this module are synthetic test data."""

import json

import pytest

from tallyhouse.plans.catalogue.custom_fields import item_json_properties
from tests.support import (
    assert_same_rows,
    read_table_rows,
    collect_tuples,
    write_tables,
)


class JsonNumberLiteral(str):
    """A JSON number preserved as its source text."""


JSON_TYPE_NAMES = {
    str: "string",
    JsonNumberLiteral: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    tuple: "object",
}


def parse_json(text):
    """Parse JSON, representing objects as tuples of key-value pairs to preserve duplicate keys."""
    return json.loads(
        text,
        parse_float=JsonNumberLiteral,
        parse_int=JsonNumberLiteral,
        object_pairs_hook=tuple,
    )


def extract_expected_properties(item):
    try:
        document = parse_json(item["custom_fields"] or "")
    except ValueError:
        return
    for name, value in dict(
        document[::-1] if isinstance(document, tuple) else ()
    ).items():
        scalar = (
            json.dumps(value)
            if isinstance(value, bool)
            else value if isinstance(value, str) else None
        )
        nested = repr(value) if isinstance(value, list | tuple) else None
        length = len(value) if isinstance(value, list) else None
        yield item["stock_item_id"], name, JSON_TYPE_NAMES[
            type(value)
        ], scalar, nested, length


def test_properties_match_stdlib_json_parser(spark, any_dir):
    rows = collect_tuples(item_json_properties(spark, any_dir))
    actual = [(*row[:4], row[4] and repr(parse_json(row[4])), row[5]) for row in rows]
    assert_same_rows(
        actual,
        [
            row
            for item in read_table_rows(any_dir, "stock_items")
            for row in extract_expected_properties(item)
        ],
    )


@pytest.mark.parametrize(
    ("path", "expected"),
    [
        (
            "$",
            [
                ("a", "number", "1.50", None, None),
                ("", "null", None, None, None),
                ("=é", "string", ' [1] "🎁"=', None, None),
                ("A", "string", "true", None, None),
                ("list", "array", None, '[1e400,null,[],"=",-0]', 5),
                ("inner", "object", None, '{"b":true,"b":2}', None),
            ],
        ),
        ("$.inner", [("b", "boolean", "true", None, None)]),
    ],
)
def test_extracts_edge_case_properties(spark, tmp_path, path, expected):
    document = r"""{"a": 1.50, "a": "later", "": null, "=é": " [1] \"🎁\"=", "A": "true",
        "list": [1e400, null, [], "=", -0], "inner": {"b": true, "b": 2}}"""
    items = [
        {"custom_fields": text}
        for text in [document, f"[{document}]", f"{document} x", '"{}"', "{}", None]
    ]
    properties_df = item_json_properties(
        spark, write_tables(tmp_path, stock_items=items), path
    )
    assert collect_tuples(properties_df.drop("stock_item_id")) == expected

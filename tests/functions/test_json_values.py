"""Tests for the JSON functions. The malformed documents are synthetic test data."""

import json
import random

from tallyhouse.functions.json_values import (
    is_valid_json,
    json_contains,
    json_elements,
    json_fragment,
    json_scalar,
    prepare_json,
)
from tests.support import assert_expression_results


def test_is_valid_json_requires_exactly_one_value(spark):
    valid = ['{"a": 1}', " [1] ", "7", "null"]
    malformed = [None, "", " ", '{"a": 1', '{"a": 1} x', "{}{}", "1, 2"]
    malformed += [
        "{'a': 1}",
        '{"a": 01}',
        '{"a": NaN}',
        "{1: 2}",
        '{"a": 1},"end of document"',
    ]
    assert_expression_results(
        spark,
        "string",
        is_valid_json("value"),
        dict.fromkeys(valid, True) | dict.fromkeys(malformed, False),
    )


def test_json_scalar_preserves_literals_and_returns_null_for_nested_values(spark):
    expected = {
        r'{"a": " São \"1.50\" \\"}': ' São "1.50" \\',
        '{"a": 1.50}': "1.50",
        '{"a": -1E+3}': "-1E+3",
        '{"a": false}': "false",
        '{"a": "[1]"}': "[1]",
        '{"a": "null"}': "null",
        '{"a": ""}': "",
        '{"a": "=n"}': "=n",
        r'{"a": "x\"[y"}': 'x"[y',
        '{"b": {"c": 1, "c": 2}, "a": 3, "a": 4}': "3",
        '{"a": null}': None,
        '{"a": [1]}': None,
        '{"a": {}}': None,
        '{"A": 1}': None,
        '[{"a": 1}]': None,
        '{"a": 1, "b": ': None,
    }
    assert_expression_results(
        spark, "string", json_scalar(prepare_json("value"), "$.a"), expected
    )


def test_json_scalar_parses_large_document(spark):
    document = '{"notes": "' + r"\"x" * 200_000 + '", "a": 1}'
    assert_expression_results(
        spark, "string", json_scalar(prepare_json("value"), "$.a"), {document: "1"}
    )


def test_json_elements_preserves_positions(spark):
    expected = {
        '{"a": ["x", null, [1], {}, 2]}': ["x", None, None, None, "2"],
        '{"a": []}': [],
        '{"a": "[1]"}': None,
    }
    expected |= {
        '{"a": " [1]"}': None,
        '{"a": {"b": 1}}': None,
        '{"a": 7}': None,
        '{"a": ""}': None,
    }
    assert_expression_results(
        spark,
        "string",
        json_scalar(prepare_json("value"), "$.a[1]"),
        dict.fromkeys(expected),
    )
    assert_expression_results(
        spark, "string", json_elements(prepare_json("value"), "$.a"), expected
    )


def test_json_contains_matches_whole_elements(spark):
    expected = {
        '[null, "OLD "]': True,
        '["old car"]': False,
        '[["old"]]': False,
        "[null]": False,
        None: False,
    }
    assert_expression_results(
        spark,
        "string",
        json_contains(json_elements(prepare_json("value"), "$"), "Old"),
        expected,
    )


def test_json_fragment_returns_only_arrays_and_objects(spark):
    expected = {
        '{"a": [1, "n"]}': '[1,"n"]',
        '{"a": {"z": 1, "b": 2}}': '{"z":1,"b":2}',
        '{"a": "[1]"}': None,
    }
    expected |= {
        '{"a": [1]} x': None,
        '{"a": 1}': None,
        '{"a": [1.50, 1e400, "=", "2="]}': '[1.50,1e400,"=","2="]',
    }
    assert_expression_results(spark, "string", json_fragment("value", "$.a"), expected)
    assert_expression_results(
        spark,
        "string",
        json_fragment("value", "$['a.b'][1].c"),
        {'{"a.b": [0, {"c": {}}]}': "{}"},
    )


def test_json_elements_matches_stdlib_on_fuzzed_documents(spark):
    def parse_with_stdlib(text):
        try:
            parsed = json.loads(
                text,
                parse_float=str,
                parse_int=str,
                object_pairs_hook=lambda pairs: dict(pairs[::-1]),
            )
        except ValueError:
            return None
        if not isinstance(parsed, dict) or not isinstance(parsed.get("names"), list):
            return None
        values = [
            json.dumps(value) if isinstance(value, bool) else value
            for value in parsed["names"]
        ]
        return [value if isinstance(value, str) else None for value in values]

    rng = random.Random(0)
    fragments = [
        *'{}[],:"\\ \n0-n=',
        "",
        ".50",
        "e3",
        '"k":1,',
        '"names":["d"],',
        '" [1]",',
        '\\"',
        "\\u005b",
        "null,",
    ]
    texts = []
    for _ in range(20_000):
        text = r'{"n": {"names": [1]}, "names": ["a\"b\\", "", 12, true, null, ["x"], "z"]}'
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice([0, 0, 1]) :]
            )
        texts.append(text)
    expected = {text: parse_with_stdlib(text) for text in texts}
    assert_expression_results(
        spark, "string", json_elements(prepare_json("value"), "$.names"), expected
    )

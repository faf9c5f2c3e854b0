"""Extract values from JSON text. Apply ``prepare_json`` to a column once, then query any number of paths on the result.

Paths have the form ``$.Tags[0]`` and are case-sensitive. For duplicate keys, the first occurrence is used. Invalid
input returns null instead of raising an error.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, is_true, let
from tallyhouse.functions.text import name_matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_OR_NUMBER = rf'"({_STRING_BODY})"|(-?[0-9][0-9.eE+-]*+)'
# Every number that Spark would reformat contains a match for this pattern.
_REFORMATTED_NUMBER = r"[0-9][.eE]|-0"
_TYPE_MARKER = "="
# Opening quote of a string value (not a key) that could be mistaken for an array, an object, null or the type marker.
_AMBIGUOUS_STRING = rf'"(?<!\\")(?= *+[\[{{n{_TYPE_MARKER}\\])(?!{_STRING_BODY}"\s*+:)'


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Spark stops parsing after the first value, so the text is wrapped in an array with a sentinel that must parse as
    the second element. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(parsed, 1).eqNullSafe(sentinel)


def prepare_json(text: ColumnOrName) -> Column:
    """Preprocess ``text`` for path extraction, returning null if it is malformed.

    Spark's path extraction returns untyped text, so ``1.50`` becomes ``1.5`` and the string ``"[1]"`` looks like an
    array. To prevent this, such numbers are quoted and such strings get a type marker prefix that is stripped on read.
    """
    text = as_column(text)
    lossless = F.when(
        text.rlike(_REFORMATTED_NUMBER),
        F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"'),
    ).otherwise(text)
    return F.when(
        is_valid_json(text),
        F.regexp_replace(lossless, _AMBIGUOUS_STRING, f'"{_TYPE_MARKER}'),
    )


def json_scalar(document: ColumnOrName, path: str) -> Column:
    """Return the string, number or boolean at ``path`` as text, or null for any other value."""
    return _extract_scalar_text(F.get_json_object(document, path))


def json_elements(document: ColumnOrName, path: str) -> Column:
    """Return the array at ``path`` as strings, with null for nested elements. Return null if there is no array."""
    return F.transform(
        F.from_json(F.get_json_object(document, path), "array<string>"),
        _extract_scalar_text,
    )


def json_contains(elements: ColumnOrName, value: str) -> Column:
    """Check whether a ``json_elements`` result contains ``value``, ignoring case and trailing spaces."""
    return is_true(F.exists(elements, lambda element: name_matches(element, value)))


def json_fragment(text: ColumnOrName, path: str) -> Column:
    """Return the array or object at ``path`` of raw JSON ``text`` as JSON with full numeric precision, else null."""
    tagged_path = re.sub(
        r"\['([^']*)'\]|\.([^.\[]+)",
        lambda match: f"['{_TYPE_MARKER}{match[1] or match[2] or ''}']",
        path,
    )
    tagged_fragment = F.when(
        is_valid_json(text), F.get_json_object(_add_type_markers(text), tagged_path)
    )
    return let(tagged_fragment, _untag_fragment)


def json_properties(fragment: ColumnOrName) -> Column:
    """Return a ``json_fragment`` result's properties as structs of ``name``, ``kind``, ``scalar`` and ``fragment``.

    ``kind`` is 'string', 'number', 'boolean', 'null', 'array' or 'object'. Returns null if the input is an array.
    """

    def to_property_struct(entry: Column) -> Column:
        value = entry["value"]
        first_char = F.substring(entry["value"], 1, 1)
        kind = F.when(value.isNull(), "null")
        for prefix, type_name in {
            _TYPE_MARKER: "string",
            "[": "array",
            "{": "object",
            "t": "boolean",
            "f": "boolean",
        }.items():
            kind = kind.when(first_char == prefix, type_name)
        scalar = F.when(first_char == _TYPE_MARKER, F.substr(value, F.lit(2)))
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("name"),
            kind.otherwise("number").alias("kind"),
            scalar.when(
                ~first_char.isin("[", "{"), F.rtrim(value, F.lit(_TYPE_MARKER))
            ).alias("scalar"),
            _untag_fragment(value).alias("fragment"),
        )

    def deduplicate_entries(properties: Column) -> Column:
        keys = F.map_keys(properties)
        return F.filter(
            F.map_entries(properties),
            lambda entry, i: F.array_position(keys, entry["key"]) == i + 1,
        )

    return F.transform(
        let(
            F.from_json(_add_type_markers(fragment), "map<string, string>"),
            deduplicate_entries,
        ),
        to_property_struct,
    )


def _add_type_markers(text: ColumnOrName) -> Column:
    """Tag JSON so types survive extraction: prefix strings and keys with the marker, and quote and suffix numbers."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, f'"$2{_TYPE_MARKER}$1"')


def _untag_fragment(found: Column) -> Column:
    untagged = F.regexp_replace(
        found,
        rf'("){_TYPE_MARKER}({_STRING_BODY}")|"([^"{_TYPE_MARKER}]++){_TYPE_MARKER}"',
        "$1$2$3",
    )
    return F.when(F.substring(found, 1, 1).isin("[", "{"), untagged)


def _extract_scalar_text(found: Column) -> Column:
    first_char = F.substring(found, 1, 1)
    return F.when(first_char == _TYPE_MARKER, F.substr(found, F.lit(2))).when(
        ~first_char.isin("[", "{", "n"), found
    )

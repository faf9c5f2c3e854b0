"""Mapping between flat rows and XML elements, using a single declared layout for both reading and writing."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tallyhouse.functions.columns import ColumnOrName, as_column, let
from tallyhouse.functions.conversion import to_text

READ_OPTIONS = {"ignoreSurroundingSpaces": "false"}

# From the XML 1.0 grammar: whitespace, invalid characters, attributes, and the prolog and epilog around the root.
_WHITESPACE = " \t\r\n"
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_ATTRIBUTE = r"""[^\s=<>]++\s*=\s*(?:"[^"]*+"|'[^']*+')"""
_XML_MISC = r"\s++|<!--.*?-->|<\?.*?\?>"
_PROLOG = rf"(?s)\A\uFEFF?(?:{_XML_MISC}|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*)?>)*+"
_EPILOG = rf"(?:{_XML_MISC})*+\z"

_WRAPPER_TAG = "whole-document"

# A plain-text entity contains no markup, and only references that resolve to a literal character.
_CHAR_REFERENCE = (
    r"&(?:amp|lt|gt|quot|apos|#(?!0*+(?:38|60);|x0*+(?:26|3[cC]);)x?\p{XDigit}++);"
)
_TEXT_ENTITY = rf"""<!ENTITY\s++([^\s%]++)\s++(["'])((?:(?!\2)[^<&%]|{_CHAR_REFERENCE})*+)\2\s*+>"""
_CDATA_OR_COMMENT = r"<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)"
_MAX_ENTITIES, _MAX_EXPANSION = 1000, 64 * 1024**2

# Spark's parser limits on nesting depth and attributes per element.
_MAX_DEPTH, _MAX_ATTRIBUTES = 1000, 1000


@dataclass(frozen=True)
class XmlField:
    """A column and its path relative to the row element, e.g. ``@Name``, ``UnitPrice`` or ``Package/Weight``."""

    column: str
    path: str
    data_type: DataType

    @property
    def steps(self) -> list[str]:
        """The path segments as Spark field names, with attributes prefixed by an underscore."""
        return self.path.replace("@", "_").split("/")

    @property
    def is_attribute(self) -> bool:
        return "@" in self.path


@dataclass(frozen=True)
class XmlLayout:
    """Layout of a ``<root><row>fields</row>...</root>`` document. Fields are written in the given order."""

    root: str
    row: str
    fields: tuple[XmlField, ...]

    def tree(self) -> dict:
        """Return the fields nested by path. Each value is either a field or the subtree of a parent element."""
        root_node: dict = {}
        for field in self.fields:
            *parents, leaf = field.steps
            node = root_node
            for parent in parents:
                node = node.setdefault(parent, {})
            node[leaf] = field
        return root_node


def row_schema(layout: XmlLayout) -> StructType:
    """Build the schema for reading one row element.

    Values are read as strings, so an invalid value affects only its own row. Elements are read as arrays, because
    Spark would otherwise keep only the last occurrence of a repeated element.
    """

    def to_spark_type(node: XmlField | dict) -> DataType:
        if isinstance(node, dict):
            return ArrayType(
                StructType(
                    [
                        StructField(name, to_spark_type(child))
                        for name, child in node.items()
                    ]
                )
            )
        return StringType() if node.is_attribute else ArrayType(StringType())

    return to_spark_type(layout.tree()).elementType


def field_text(row: Column, field: XmlField) -> Column:
    """Return the first value at the field's path. Attributes are unchanged; element text is trimmed, null if blank."""
    first_step, *nested_steps = field.steps
    values = row[first_step]
    if field.is_attribute and not nested_steps:
        return values
    for step in nested_steps:
        values = F.array_compact(values.getField(step))
        values = (
            values if step.startswith("_") and field.is_attribute else F.flatten(values)
        )
    text = F.get(values, 0)
    return (
        text
        if field.is_attribute
        else F.nullif(F.btrim(text, F.lit(_WHITESPACE)), F.lit(""))
    )


def parse_roots(document: ColumnOrName, layout: XmlLayout) -> Column:
    """Parse the top-level elements matching the layout's root tag. Return null if there are none or parsing fails.

    Spark neither validates the root tag nor reads past the root's end, so the document is parsed in a wrapper element.
    """
    with_wrapper_start = F.regexp_replace(
        _mask_name_variants(document, layout), _PROLOG, f"$0<{_WRAPPER_TAG}>"
    )
    root_schema = StructType([StructField(layout.row, ArrayType(row_schema(layout)))])
    schema = StructType([StructField(layout.root, ArrayType(root_schema))])
    return F.from_xml(
        F.concat(with_wrapper_start, F.lit(f"</{_WRAPPER_TAG}>")), schema, READ_OPTIONS
    )[layout.root]


def expand_text_entities(document: ColumnOrName) -> Column:
    """Expand the plain-text entities declared in the document, since Spark's parser does not read DTDs.

    Entities that are external, nested or contain markup are left as is, which prevents XXE and recursive expansion.
    """
    text = as_column(document)
    declarations = F.regexp_replace(
        F.regexp_extract(text, _PROLOG, 0), f"(?s){_CDATA_OR_COMMENT}", ""
    )
    names, values = (
        F.regexp_extract_all(declarations, F.lit(_TEXT_ENTITY), group)
        for group in (1, 3)
    )

    def build_entity(name: Column, value: Column) -> Column:
        escaped = F.regexp_replace(
            F.regexp_replace(value, '"', "&quot;"), "'", "&apos;"
        )
        return F.struct(
            F.format_string("&%s;", name).alias("reference"), escaped.alias("value")
        )

    def expand(entities: Column) -> Column:
        def resolve_reference(token: Column) -> Column:
            replacement = F.get(
                F.filter(entities, lambda entity: entity["reference"] == token), 0
            )["value"]
            return F.coalesce(F.when(token.startswith("&"), replacement), token)

        max_length = F.array_max(
            F.transform(
                entities, lambda entity: F.length(entity["value"]).cast("bigint")
            )
        )
        is_safe = (F.size(entities) <= _MAX_ENTITIES) & (
            max_length * F.regexp_count(text, F.lit("&")) <= _MAX_EXPANSION
        )
        tokens = F.regexp_extract_all(
            text, F.lit(rf"(?s){_CDATA_OR_COMMENT}|&[^&<;]*+;|.[^&<]*+"), 0
        )
        return F.when(
            is_safe, F.array_join(F.transform(tokens, resolve_reference), "")
        ).otherwise(text)

    return F.when(
        text.contains("<!ENTITY"), let(F.zip_with(names, values, build_entity), expand)
    ).otherwise(text)


def has_unresolved_entities(document: ColumnOrName) -> Column:
    """Check whether the document references an entity that may be declared in its DTD, which Spark does not read."""
    may_declare_entities = F.regexp_extract(document, _PROLOG, 0).rlike(
        r"<!ENTITY|<!DOCTYPE\s++\S++\s++(?:SYSTEM|PUBLIC)"
    )
    return may_declare_entities & as_column(document).rlike(
        r"&(?!(?:amp|lt|gt|quot|apos);)[^\s#&<;]++;"
    )


def exceeds_parser_limits(document: ColumnOrName) -> Column:
    """Check whether the document exceeds Spark's parser limits on nesting depth or attributes per element."""
    start_tag = r"""[^!?/<>](?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+(?<!/)>"""
    tag_prefixes = F.regexp_extract_all(document, F.lit(f"<(?:(/)|{start_tag})"), 1)

    def update_depth(depth: Column, tag_prefix: Column) -> Column:
        return (
            F.when(depth >= _MAX_DEPTH, depth)
            .when(tag_prefix == "/", depth - 1)
            .otherwise(depth + 1)
        )

    attribute_limit_pattern = rf"<[^\s<>]++(?:\s++{_ATTRIBUTE}){{{_MAX_ATTRIBUTES}}}+"
    return (
        F.aggregate(tag_prefixes, F.lit(0), update_depth) >= _MAX_DEPTH
    ) | as_column(document).rlike(attribute_limit_pattern)


def starts_with_root(document: ColumnOrName, layout: XmlLayout) -> Column:
    return as_column(document).rlike(rf"{_PROLOG}<{re.escape(layout.root)}[\s/>]")


def ends_with_root(document: ColumnOrName, layout: XmlLayout) -> Column:
    root = re.escape(layout.root)
    return as_column(document).rlike(
        rf"(?s)<(?:/{root}\s*|{root}(?:\s[^<]*)?/)>{_EPILOG}"
    )


def nested_columns(layout: XmlLayout) -> list[Column]:
    """Nest a flat row's columns into the structure that Spark writes as the layout's row element."""

    def build_columns(tree: dict) -> list[Column]:
        return [
            (
                F.struct(*build_columns(node))
                if isinstance(node, dict)
                else _serialize_field(node)
            ).alias(name)
            for name, node in tree.items()
        ]

    return build_columns(layout.tree())


def to_element(layout: XmlLayout) -> Column:
    """Serialize a flat row as one XML row element, omitting null fields."""
    element = F.to_xml(
        F.struct(*nested_columns(layout)), {"rowTag": layout.row, "indent": ""}
    )
    return F.btrim(element, F.lit(_WHITESPACE))


def _serialize_field(field: XmlField) -> Column:
    if isinstance(field.data_type, StringType):
        return F.regexp_replace(field.column, _INVALID_XML_CHARS, "")
    return to_text(field.column, field.data_type)


def _mask_name_variants(document: ColumnOrName, layout: XmlLayout) -> Column:
    """Rename nodes that Spark would wrongly match to a declared name: case variants, or ``<_Name>`` for ``@Name``."""
    paths = [
        [layout.root, layout.row, *field.path.split("/")] for field in layout.fields
    ]
    elements = _regex_alternation(
        step for path in paths for step in path if "@" not in step
    )
    attributes = _regex_alternation(path[-1][1:] for path in paths if "@" in path[-1])
    parent_tags = _regex_alternation(path[-2] for path in paths if "@" in path[-1])
    before_element = rf"</?+(?!{elements}[\s/>])(?=(?i:{elements}|_{attributes})[\s/>])"
    case_variant = rf"(?!{attributes}\s*=)(?i:{attributes})\s*="
    up_to_attribute = rf"(?:\s++(?!{case_variant}){_ATTRIBUTE})*+\s++(?={case_variant})"
    # \G resumes from the previous match to handle multiple variants in one tag. It is slow, so run it only when needed.
    before_attribute = rf"(?:<{parent_tags}|\G(?<=\s){_ATTRIBUTE}){up_to_attribute}"
    text = as_column(document)
    renamed = F.regexp_replace(text, before_attribute, "$0other-")
    text = F.when(text.rlike(f"<{parent_tags}{up_to_attribute}"), renamed).otherwise(
        text
    )
    return F.regexp_replace(text, before_element, "$0other-")


def _regex_alternation(names: Iterable[str]) -> str:
    """Build a regex that matches any of ``names``, or never matches if ``names`` is empty."""
    return f"(?:{'|'.join(map(re.escape, sorted(set(names)))) or '(?!)'})"

"""Explode columns of XML and JSON documents into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conversion import try_parse_text
from tallyhouse.functions.json_values import json_elements, prepare_json
from tallyhouse.functions.text import is_blank
from tallyhouse.functions.xml_values import (
    XmlLayout,
    ends_with_root,
    exceeds_parser_limits,
    expand_text_entities,
    field_text,
    starts_with_root,
    parse_roots,
    has_unresolved_entities,
)


def explode_json(
    df: DataFrame, json_col: str, path: str, position: str, name: str
) -> DataFrame:
    """Explode the JSON text in ``json_col`` into one row per element of the array at ``path``, numbered from 1."""
    other_cols = [column for column in df.columns if column != json_col]
    elements = F.posexplode(json_elements(prepare_json(json_col), path)).alias(
        position, name
    )
    return df.select(*other_cols, elements).withColumn(position, F.col(position) + 1)


def explode_xml(
    df: DataFrame, xml_col: str, layout: XmlLayout, position: str
) -> DataFrame:
    """Explode the XML text in ``xml_col`` into one typed row per row element, numbered from 1.

    A value that fails to convert is null, and its path is listed in ``bad_fields``. An invalid document produces
    one row with a null position, whose ``document_problem`` is 'no_content', 'unexpected_root' or 'ill_formed', or,
    if it may be well-formed but is unsafe to parse, 'unsupported_entity' or 'beyond_parser_limits'. A valid document
    with no row elements produces one such row with a null ``document_problem``. Each document is parsed once.
    """
    other_cols = [column for column in df.columns if column != xml_col]
    has_single_root = F.array_size("_roots").eqNullSafe(1) & ends_with_root(
        xml_col, layout
    )
    problem = (
        F.when(is_blank(xml_col), "no_content")
        .when(~starts_with_root(xml_col, layout), "unexpected_root")
        .when(has_single_root, None)
        .when(has_unresolved_entities(xml_col), "unsupported_entity")
        .when(exceeds_parser_limits(xml_col), "beyond_parser_limits")
        .otherwise("ill_formed")
    )
    elements = F.when(
        F.col("document_problem").isNull(), F.get("_roots", 0)[layout.row]
    )
    passthrough_cols = [*other_cols, "document_problem", position]
    raw_fields = (
        df.withColumn(xml_col, expand_text_entities(xml_col))
        .withColumn("_roots", parse_roots(xml_col, layout))
        .withColumn("document_problem", problem)
        .select(
            *other_cols,
            "document_problem",
            F.posexplode_outer(elements).alias(position, "_row"),
        )
        .withColumn(position, F.col(position) + 1)
        .select(
            *passthrough_cols,
            *[
                field_text(F.col("_row"), field).alias(f"_{field.column}")
                for field in layout.fields
            ],
        )
    )
    typed_cols = {
        field.column: try_parse_text(f"_{field.column}", field.data_type)
        for field in layout.fields
    }
    failed_paths = [
        F.when(
            F.col(f"_{field.column}").isNotNull() & F.col(field.column).isNull(),
            field.path,
        )
        for field in layout.fields
    ]
    return raw_fields.withColumns(typed_cols).select(
        *passthrough_cols,
        *typed_cols,
        F.array_compact(F.array(*failed_paths)).alias("bad_fields"),
    )

"""The malformed files in this module are synthetic test data."""

import os
from datetime import datetime
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.errors import PySparkException

from tallyhouse.functions.xml_values import XmlField, XmlLayout
from tallyhouse.sources.delimited import read_delimited, write_delimited
from tallyhouse.sources.deliveries import read_import_folder
from tallyhouse.sources.schemas import INT, TEXT, build_schema
from tallyhouse.sources.xml_files import read_xml, write_xml
from tests.support import assert_same_rows, create_df, settings

LAYOUT = XmlLayout(
    "List", "Box", (XmlField("name", "@Name", TEXT), XmlField("count", "Count", INT))
)


@pytest.mark.parametrize("separator", [",", "|", "\t", "$$"])
def test_delimited_rows_round_trip(spark, output_dir, separator):
    rows = [
        (1, Decimal("-0.50"), True, f' "a"{separator}b\\ '),
        (None, None, None, None),
    ]
    df = create_df(
        spark, "id bigint, price decimal(9,2), flag boolean, name string", rows
    )
    write_delimited(df, output_dir, separator)
    assert_same_rows(read_delimited(spark, output_dir, df.schema, separator), rows)


@pytest.mark.parametrize("row", [("a,b", "c"), ("a", "b\nc")])
def test_delimited_write_fails_on_row_that_requires_quoting(spark, output_dir, row):
    with pytest.raises(PySparkException, match="without quoting"):
        write_delimited(
            create_df(spark, "first string, last string", [row]), output_dir
        )


def test_strict_delimited_read_fails_on_malformed_line(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("1,a\nid,name\n")
    with pytest.raises(PySparkException, match="does not fit the schema: id,name"):
        read_delimited(spark, str(tmp_path), build_schema(id=INT, name=TEXT)).count()


@pytest.mark.parametrize("size", [0, 1, 20])
def test_every_exported_file_is_well_formed_xml(spark, tmp_path, size):
    df = (
        spark.range(20, numPartitions=4)
        .filter(f"id >= {20 - size}")
        .selectExpr("'a' AS name", "int(id) AS count")
    )
    write_xml(df, str(tmp_path / "boxes"), LAYOUT)
    roots = [
        ElementTree.parse(path).getroot()
        for path in (tmp_path / "boxes").rglob("part-*")
    ]
    assert {root.tag for root in roots} == {"List"} and sum(map(len, roots)) == size
    assert_same_rows(read_xml(spark, str(tmp_path / "boxes"), LAYOUT), df)


def test_strict_xml_read_fails_on_invalid_value(spark, tmp_path):
    (tmp_path / "boxes.xml").write_text("<List><Box><Count>n/a</Count></Box></List>")
    with pytest.raises(PySparkException, match="Count is not int: n/a"):
        read_xml(spark, str(tmp_path), LAYOUT).collect()


def test_sent_at_is_parsed_from_file_name_with_mtime_fallback(spark, tmp_path):
    (tmp_path / "2016-03-13T02-30-00.000001_-7.xml").write_text("é\r\nb", newline="")
    (tmp_path / "plain.xml").write_bytes(b"\xff")
    (tmp_path / "notes.txt").write_text("other")
    os.utime(tmp_path / "plain.xml", (0, 86_400))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamped, plain = (
            read_import_folder(spark, str(tmp_path), "xml")
            .orderBy("file_name")
            .collect()
        )
    assert (timestamped.file_id, timestamped.sent_at, timestamped.content) == (
        -7,
        datetime(2016, 3, 13, 2, 30, 0, 1),
        "é\r\nb",
    )
    assert (plain.file_name, plain.sent_at, plain.content) == (
        "plain.xml",
        datetime(1970, 1, 1, 19),
        None,
    )

"""Read and write XML files as tables. Rows are streamed on both read and write, so files can be any size.

To tolerate malformed files and invalid values, read whole documents and use ``operators.documents.explode_xml``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.conversion import try_parse_text
from tallyhouse.functions.xml_values import (
    READ_OPTIONS,
    XmlField,
    XmlLayout,
    field_text,
    nested_columns,
    row_schema,
)

ROWS_PER_FILE = 100_000


def write_xml(
    df: DataFrame, path: str, layout: XmlLayout, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write ``df`` to a new directory as well-formed UTF-8 documents, each small enough to be read whole.

    An unpartitioned write can produce a zero-byte file, which is not valid XML. To avoid this, all files go into a
    single partition, ``root=<name>``, and an empty DataFrame produces one document with an empty root element.
    """
    if df.isEmpty():
        output_df = df.sparkSession.range(1).select(F.lit(f"<{layout.root}/>"))
        file_format = "text"
    else:
        output_df = df.select(*nested_columns(layout))
        file_format = "xml"
    writer = (
        output_df.withColumn("root", F.lit(layout.root))
        .write.partitionBy("root")
        .format(file_format)
    )
    writer.options(
        rootTag=layout.root,
        rowTag=layout.row,
        indent="",
        maxRecordsPerFile=rows_per_file,
    ).save(path)


def read_xml(spark: SparkSession, path: str, layout: XmlLayout) -> DataFrame:
    """Read the files under ``path`` into one typed row per row element. An unparseable value fails the job."""
    reader = spark.read.schema(row_schema(layout)).options(
        rowTag=layout.row, mode="FAILFAST", **READ_OPTIONS
    )
    elements = reader.xml(path).select(F.struct("*").alias("row"))
    raw_df = elements.select(
        *[
            field_text(F.col("row"), field).alias(field.column)
            for field in layout.fields
        ]
    )
    return raw_df.select(
        *[_convert_or_raise(field).alias(field.column) for field in layout.fields]
    )


def _convert_or_raise(field: XmlField) -> Column:
    raw_value = F.col(field.column)
    error = F.raise_error(
        F.concat(
            F.lit(f"{field.path} is not {field.data_type.simpleString()}: "), raw_value
        )
    )
    return F.when(
        raw_value.isNotNull(),
        F.coalesce(try_parse_text(raw_value, field.data_type), error),
    )

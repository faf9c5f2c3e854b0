"""Read and write headerless delimited text in the format used by bulk-copy tools.

Fields are unquoted and an empty field is null. The last field extends to the end of the line, so it is the only
one that may contain the separator. Use Spark's CSV source for quoted files.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.conversion import try_parse_text, to_text


def is_delimited_safe(schema: StructType, separator: str = ",") -> Column:
    """Return a predicate that is true if a row of ``schema`` can be round-tripped without quoting."""
    *leading_fields, last_field = _format_fields(schema)
    is_safe = ~last_field.rlike(r"[\r\n]")
    for field in leading_fields:
        is_safe &= ~field.rlike(rf"[\r\n]|{re.escape(separator)}")
    return is_safe


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write ``df`` as UTF-8 lines to a new directory. The job fails if any row violates ``is_delimited_safe``."""
    line = F.concat_ws(separator, *_format_fields(df.schema))
    error = F.raise_error(
        F.concat(F.lit("Row cannot be written without quoting: "), line)
    )
    df.select(
        F.when(is_delimited_safe(df.schema, separator), line).otherwise(error)
    ).write.text(path)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = ",",
    terminator: str = "\n",
) -> DataFrame:
    """Read the files under ``path``, splitting large files across tasks. A malformed line fails the job."""
    lines = spark.read.text(path, lineSep=terminator).withColumnRenamed("value", "line")
    error_message = F.concat(F.lit("Line does not fit the schema: "), "bad_line")
    parsed = parse_lines(lines, schema, separator)
    return parsed.filter(F.assert_true("accepted", error_message).isNull()).select(
        *schema.names
    )


def explode_lines(
    files: DataFrame, content_col: str, terminator: str = "\n"
) -> DataFrame:
    """Explode ``content_col`` into one row per line, replacing it with ``line`` and a 1-based ``line_no``."""
    other_cols = [name for name in files.columns if name != content_col]
    lines = files.select(
        *other_cols,
        F.posexplode(F.split(content_col, re.escape(terminator))).alias(
            "line_no", "line"
        ),
    )
    return lines.withColumn("line_no", F.col("line_no") + 1)


def parse_lines(
    lines: DataFrame, schema: StructType, separator: str = ","
) -> DataFrame:
    """Parse the ``line`` column, replacing it with the fields of ``schema``, ``accepted`` and ``bad_line``.

    One trailing carriage return is stripped, then empty lines are skipped. A line is accepted if all fields are
    present and every non-empty field parses. Otherwise its fields are null and ``bad_line`` contains the line.
    """
    other_cols = [name for name in lines.columns if name != "line"]
    split_lines = (
        lines.withColumn("line", F.regexp_replace("line", r"\r\z", ""))
        .filter(F.col("line") != "")
        .withColumn("_fields", F.split("line", re.escape(separator), len(schema)))
    )
    is_valid = F.size("_fields") == len(schema)
    parsed_cols = {}
    for index, field in enumerate(schema):
        raw_value = F.nullif(F.get("_fields", index), F.lit(""))
        parsed_cols[field.name] = try_parse_text(raw_value, field.dataType)
        is_valid &= raw_value.isNull() | F.col(field.name).isNotNull()
    return (
        split_lines.withColumns(parsed_cols)
        .withColumn("accepted", is_valid)
        .select(
            *other_cols,
            *[
                F.when(F.col("accepted"), F.col(name)).alias(name)
                for name in schema.names
            ],
            "accepted",
            F.when(~F.col("accepted"), F.col("line")).alias("bad_line"),
        )
    )


def _format_fields(schema: StructType) -> list[Column]:
    return [
        F.coalesce(to_text(field.name, field.dataType), F.lit("")) for field in schema
    ]

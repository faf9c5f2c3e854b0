"""Export and ingest customer ids and names as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.names import customer_names
from tallyhouse.registry import job
from tallyhouse.sources.catalog import (
    create_database,
    create_external_table,
    table_name,
)
from tallyhouse.sources.delimited import (
    explode_lines,
    is_delimited_safe,
    parse_lines,
    read_delimited,
    write_delimited,
)
from tallyhouse.sources.deliveries import (
    LOADED_FILES_TABLE,
    get_distinct_deliveries,
    filter_new_deliveries,
    read_new_files,
)
from tallyhouse.sources.output import Output
from tallyhouse.sources.schemas import ID, TEXT, build_schema
from tallyhouse.sources.tables import load
from tallyhouse.workspace import materialize

CUSTOMER_LINE_SCHEMA = build_schema(customer_id=ID, customer_name=TEXT)


@job
def customers_delimited_round_trip(
    spark: SparkSession,
    data_dir: str,
    database: str = "staging",
    table: str = "customer_names",
    output_dir: str | None = None,
) -> DataFrame:
    """Export all customers as ``id,name`` lines, load the files into a new catalog table, and return that table.

    Names containing a line break cannot be exported and go to ``unwritable_customers``. Empty names are read back
    as null. The table is dropped and recreated on each run, so reruns do not duplicate rows.
    """
    customers = customer_names(spark, data_dir)
    is_writable = is_delimited_safe(customers.schema)
    target_table = table_name(database, table)
    output = Output.for_job(spark, "customer-export", output_dir)
    with output.next_version() as draft:
        export_path = draft.export(
            "customer_lines",
            lambda path: write_delimited(customers.filter(is_writable), path),
        )
        draft.replace("unwritable_customers", customers.filter(~is_writable))

    def create_and_load_table(location: str) -> None:
        create_database(spark, database)
        create_external_table(spark, target_table, customers.schema, location)
        read_delimited(spark, export_path, customers.schema).write.insertInto(
            target_table
        )

    with output.next_version() as draft:
        draft.export("loaded_customers", create_and_load_table)
    return spark.table(target_table)


@job
def customers_bulk_load(
    spark: SparkSession,
    data_dir: str,
    import_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest new ``id,name`` files, and return every line processed so far with an ``accepted`` flag.

    Reads the ``.csv`` files in ``import_dir`` if given, otherwise the delimited files in ``import_files``. Valid
    lines are appended to ``loaded_customers`` and malformed ones to ``rejected_lines``, both with their file id and
    line number. Everything after the first comma is parsed as the name.
    """
    output = Output.for_job(spark, "customer-load", output_dir)
    if import_dir:
        files = read_new_files(output, import_dir, "csv")
    else:
        files = get_distinct_deliveries(
            filter_new_deliveries(load(spark, data_dir, "import_files"), output),
            "delimited",
        )
    _load_files(output, files)
    accepted = output.read("loaded_customers").withColumn("accepted", F.lit(True))
    rejected = output.read("rejected_lines").withColumn("accepted", F.lit(False))
    return accepted.unionByName(rejected, allowMissingColumns=True)


@job
def customers_folder_load(
    spark: SparkSession,
    import_dir: str,
    extension: str = "csv",
    separator: str = ",",
    terminator: str = "\n",
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally ingest a directory in the same way as ``customers_bulk_load``, and return ``load_journal``.

    The journal has one row per file with at least one line, giving the load number, the loaded and rejected row
    counts, and the first malformed line. Each file is loaded only once, and a run with no new files is a no-op.
    """
    output = Output.for_job(spark, "customer-load", output_dir)
    _load_files(
        output, read_new_files(output, import_dir, extension), separator, terminator
    )
    return output.read("load_journal")


def _load_files(
    output: Output, files: DataFrame, separator: str = ",", terminator: str = "\n"
) -> None:
    """Commit the parsed lines, journal rows and loaded-file markers for ``files`` in a single version."""
    if LOADED_FILES_TABLE in output.tables and files.isEmpty():
        return
    load_no = output.progress.get("loads", 0) + 1
    raw_lines = explode_lines(files.select("file_id", "content"), "content", terminator)
    parsed_lines = materialize(parse_lines(raw_lines, CUSTOMER_LINE_SCHEMA, separator))
    bad_line_no = F.when(~F.col("accepted"), F.col("line_no"))
    journal = parsed_lines.groupBy("file_id", F.lit(load_no).alias("load_no")).agg(
        F.count_if("accepted").alias("loaded_rows"),
        F.count(bad_line_no).alias("rejected_rows"),
        F.min(bad_line_no).alias("first_bad_line_no"),
        F.min_by("bad_line", bad_line_no).alias("first_bad_line"),
    )
    with output.next_version() as draft:
        draft.append(
            "loaded_customers",
            parsed_lines.filter("accepted").select(
                "file_id", "line_no", *CUSTOMER_LINE_SCHEMA.names
            ),
        )
        draft.append(
            "rejected_lines",
            parsed_lines.filter("NOT accepted").select(
                "file_id", "line_no", "bad_line"
            ),
        )
        draft.append("load_journal", journal)
        draft.append(LOADED_FILES_TABLE, files.drop("content"))
        draft.progress["loads"] = load_no

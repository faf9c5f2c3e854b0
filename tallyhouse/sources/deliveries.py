"""Read delivered files as rows with ``file_id``, ``file_name``, ``sent_at`` and the full ``content``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import broadcast_if_small, key_range_filter
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.sources.output import Output
from tallyhouse.workspace import materialize

LOADED_FILES_TABLE = "loaded_files"

# Files in an import directory may be named <sent_at>_<file_id>.<extension>.
SENT_AT_FORMAT = "yyyy-MM-dd'T'HH-mm-ss.SSSSSS"
_TIMESTAMPED_NAME_PATTERN = r"\A([0-9T.-]{26})_(-?[0-9]+)\.\w+\z"


def get_distinct_deliveries(import_files: DataFrame, file_format: str) -> DataFrame:
    """Filter the ``import_files`` table to ``file_format`` and deduplicate redelivered files."""
    return deduplicate_deliveries(
        import_files.filter(F.col("file_format") == file_format).drop("file_format")
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each file. Duplicates are detected by id alone, and only those files are shuffled."""
    duplicate_ids = broadcast_if_small(
        materialize(
            deliveries.groupBy("file_id").count().filter("count > 1").drop("count")
        )
    )
    unique_files, duplicate_files = (
        deliveries.join(duplicate_ids, "file_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_files.unionByName(
        first_per_group(duplicate_files, ["file_id"], ["sent_at"])
    )


def filter_new_deliveries(deliveries: DataFrame, output: Output) -> DataFrame:
    """Return deliveries not in ``LOADED_FILES_TABLE``. Jobs append to that table in the version that loads the files."""
    if LOADED_FILES_TABLE not in output.tables:
        return deliveries
    file_ids = materialize(deliveries.select("file_id"))
    loaded_ids = output.read(
        LOADED_FILES_TABLE, where=key_range_filter(file_ids, "file_id")
    ).select("file_id")
    return deliveries.join(
        broadcast_if_small(
            materialize(loaded_ids.join(file_ids, "file_id", "left_semi"))
        ),
        "file_id",
        "left_anti",
    )


def read_import_folder(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Read each file in ``folder`` with the given extension as one row. Content that is not valid UTF-8 is null.

    If a file name is not timestamped, ``sent_at`` falls back to the modification time and ``file_id`` to a path hash.
    Each task reads only a few dozen files regardless of their size, so the rows are rebalanced afterwards.
    """
    files = _list_import_files(spark, folder, extension).drop("modified")
    return files.withColumn("content", F.try_validate_utf8("content")).hint("rebalance")


def read_new_files(output: Output, folder: str, extension: str) -> DataFrame:
    """Like ``read_import_folder``, but only for files that pass ``filter_new_deliveries``. Invalid UTF-8 becomes U+FFFD.

    New files are detected from the directory listing. Files older than the oldest new file are never opened.
    """
    new_files = filter_new_deliveries(
        _list_import_files(output.spark, folder, extension), output
    )
    min_modified_micros = new_files.agg(F.min(F.unix_micros("modified"))).first()[0]
    recent_files = new_files.filter(
        F.col("modified")
        >= F.timestamp_micros(F.lit(min_modified_micros).cast("bigint"))
    ).drop("modified")
    return deduplicate_deliveries(recent_files).withColumn(
        "content", F.make_valid_utf8("content")
    )


def _list_import_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*.{extension}")
        .load(folder)
    )
    file_name = F.substring_index("path", "/", -1)
    parsed_id = F.regexp_extract(file_name, _TIMESTAMPED_NAME_PATTERN, 2).try_cast(
        "bigint"
    )
    timestamp_str = F.nullif(
        F.regexp_extract(file_name, _TIMESTAMPED_NAME_PATTERN, 1), F.lit("")
    )
    parsed_sent_at = F.to_timestamp_ntz(timestamp_str, F.lit(SENT_AT_FORMAT))
    return files.select(
        F.coalesce(parsed_id, F.xxhash64("path")).alias("file_id"),
        file_name.alias("file_name"),
        F.coalesce(
            parsed_sent_at, F.col("modificationTime").cast("timestamp_ntz")
        ).alias("sent_at"),
        F.col("content").cast("string"),
        F.col("modificationTime").alias("modified"),
    )

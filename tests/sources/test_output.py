import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.sources import output as output_module
from tallyhouse.sources.output import Output
from tests.support import assert_same_rows, create_df


def rows(spark, *pairs):
    return create_df(spark, "key int, value string", pairs)


def test_tables_and_progress_persist_across_versions(spark, output_dir):
    output = Output(spark, output_dir)
    with output.next_version() as txn:
        for table in ("kept", "log", "state"):
            txn.replace(table, rows(spark, (1, "a")))
        txn.progress["reach"] = 2**62
    with output.next_version() as txn:
        txn.append("log", rows(spark, (2, "b")))
        txn.replace("state", rows(spark))

    reopened = Output(spark, output_dir)
    assert (reopened.version, reopened.tables, reopened.progress) == (
        2,
        ["kept", "log", "state"],
        {"reach": 2**62},
    )
    assert [reopened.read(table).count() for table in reopened.tables] == [1, 2, 0]
    assert_same_rows(Output(spark, output_dir, version=1).read("state"), [(1, "a")])
    assert reopened.unused_folders() == Output(spark, output_dir, version=1).folders(
        "state"
    )


def test_failed_write_commits_no_tables(spark, output_dir):
    output = Output(spark, output_dir)
    with output.next_version() as txn:
        txn.replace("first", rows(spark, (1, "a")))
    with pytest.raises(PySparkException), output.next_version() as txn:
        txn.replace("first", rows(spark, (2, "b")))
        txn.replace(
            "second",
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("key")),
        )
        txn.progress["reach"] = 1

    for snapshot in (output, Output(spark, output_dir)):
        assert (snapshot.version, snapshot.tables, snapshot.progress) == (
            1,
            ["first"],
            {},
        )
        assert_same_rows(snapshot.read("first"), [(1, "a")])


def test_concurrent_commit_from_stale_writer_fails(spark, output_dir):
    first_writer = Output(spark, output_dir)
    stale_writer = Output(spark, output_dir)
    with first_writer.next_version() as txn:
        txn.progress["by"] = "faster"
    with pytest.raises(FileExistsError), stale_writer.next_version() as txn:
        txn.progress["by"] = "slower"
    assert Output(spark, output_dir).progress == {"by": "faster"}


def test_upserts_write_deltas_and_compact_periodically(spark, output_dir, monkeypatch):
    monkeypatch.setattr(output_module, "MERGED_FOLDERS", 2)
    output = Output(spark, output_dir)
    expected = {}
    folders = []
    for change in [
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {2: None},
        {1: "d"},
        {},
        {3: "f"},
    ]:
        with output.next_version() as txn:
            txn.upsert("table", rows(spark, *change.items()), ["key"])
        expected |= change
        folders.append(output.folders("table"))
        assert_same_rows(output.read("table"), list(expected.items()))
    assert (
        list(map(len, folders)) == [1, 2, 2, 3, 2, 3]
        and folders[0][0] == folders[-1][0]
    )
    assert_same_rows(output.read("table", where=F.col("key") == 2), [(2, None)])


def test_append_compaction_is_bounded_and_never_rewrites_full_table(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(output_module, "MERGED_FOLDERS", 2)
    output = Output(spark, output_dir)
    written_row_counts = []
    for key in range(10):
        with output.next_version() as txn:
            txn.append("table", rows(spark, (key, "a")))
        written_row_counts.append(
            pq.read_table(output.folders("table")[-1].removeprefix("file:")).num_rows
        )
    assert (
        written_row_counts == [1, 1, 2, 1, 4, 1, 2, 1, 4, 1]
        and len(output.folders("table")) == 4
    )
    assert_same_rows(output.read("table"), [(key, "a") for key in range(10)])


def test_multiple_appends_in_one_version_are_all_committed(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(output_module, "MERGED_FOLDERS", 2)
    output = Output(spark, output_dir)
    for key in range(3):
        with output.next_version() as txn:
            txn.append("table", rows(spark, (key, "a")))
            txn.append("table", rows(spark, (key, "b")))
    assert_same_rows(
        output.read("table"), [(key, value) for key in range(3) for value in "ab"]
    )


def test_append_after_upsert_does_not_restore_superseded_rows(spark, output_dir):
    output = Output(spark, output_dir)
    for change in [(1, "a"), (1, "b")]:
        with output.next_version() as txn:
            txn.upsert("table", rows(spark, change), ["key"])
    with output.next_version() as txn:
        txn.append("table", rows(spark, (2, "c")))
    assert_same_rows(output.read("table"), [(1, "b"), (2, "c")])


def test_append_supports_schema_evolution(spark, output_dir):
    output = Output(spark, output_dir)
    with output.next_version() as txn:
        txn.append("table", rows(spark, (1, "a")))
        txn.append("table", create_df(spark, "note string, key int", [("new", 2)]))
    assert_same_rows(output.read("table"), [(1, "a", None), (2, None, "new")])


@pytest.mark.parametrize(
    ("name", "message"), [("lines", "is an export"), ("other", "has the tables")]
)
def test_reading_export_or_unknown_table_raises_descriptive_error(
    spark, output_dir, name, message
):
    output = Output(spark, output_dir)
    with output.next_version() as txn:
        txn.export("lines", rows(spark, (1, "a")).write.csv)
    with pytest.raises(KeyError, match=message):
        output.read(name)

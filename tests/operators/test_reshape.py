import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import reshape
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

LABELS = ["Month", "`b`.[c], d", "idle", "～", "🎁"]


def build_pivot_table(spark, max_columns, labels=LABELS):
    cells_df = create_df(
        spark,
        "month int, key int, n bigint",
        [(1, 0, 3), (1, 4, 2), (2, 1, 7), (3, 99, 1), (3, None, 1)],
    )
    dimension_df = create_df(
        spark, "key int, label string", list(enumerate(labels))[::-1]
    )
    return reshape.pivot_by_dimension(
        cells_df, "month", dimension_df, "key", "label", "n", max_columns=max_columns
    )


def test_pivot_totals_counts_listed_values_and_fills_zeros(spark):
    df = create_df(
        spark, "month int, key int", [(1, 2), (1, 2), (1, 3), (2, 9), (3, None)]
    )
    pivot_df = reshape.pivot_totals(
        df, "month", "key", {2: "Ys, N.", 3: "[b]"}, F.lit(1)
    )
    assert pivot_df.columns == ["month", "Ys, N.", "[b]"]
    assert_same_rows(pivot_df, [(1, 2, 1), (2, 0, 0), (3, 0, 0)])


def test_pivot_columns_come_from_dimension_in_code_point_order(spark):
    pivot_df = build_pivot_table(spark, max_columns=5)
    assert pivot_df.columns == ["month_", *LABELS]
    assert collect_tuples(pivot_df) == [
        (1, 3, 0, 0, 0, 2),
        (2, 0, 7, 0, 0, 0),
        (3, 0, 0, 0, 0, 0),
    ]


def test_wide_and_narrow_pivot_paths_return_same_result(spark, monkeypatch):
    narrow_df = build_pivot_table(spark, max_columns=5)
    monkeypatch.setattr(reshape, "WIDE_TABLE_COLUMNS", 4)
    monkeypatch.setattr(reshape, "WIDE_TASK_ROWS", 1)
    wide_df = build_pivot_table(spark, max_columns=5)
    assert wide_df.schema == narrow_df.schema
    assert collect_tuples(wide_df) == collect_tuples(narrow_df)


def test_wide_pivot_avoids_per_column_expressions_and_dictionary_encoding(
    spark, tmp_path
):
    cells_df = create_df(
        spark, "month int, key bigint, n bigint", [(2, 10_000, 7), (1, 4096, 3)]
    )
    dimension_df = spark.range(10_001).select(
        F.col("id").alias("key"), F.format_string("%05d", "id").alias("label")
    )
    pivot_df = reshape.pivot_by_dimension(
        cells_df, "month", dimension_df, "key", "label", "n"
    )
    assert "Project" not in get_physical_plan(pivot_df)

    pivot_df.write.parquet(str(tmp_path / "table"))
    (parquet_file,) = map(pq.ParquetFile, (tmp_path / "table").glob("*.parquet"))
    assert not parquet_file.metadata.row_group(0).column(1).has_dictionary_page
    nonzero_cells = [
        {name: value for name, value in row.items() if value != 0}
        for row in parquet_file.read().to_pylist()
    ]
    assert nonzero_cells == [{"month": 1, "04096": 3}, {"month": 2, "10000": 7}]


def test_pivot_raises_when_exceeding_max_columns(spark):
    with pytest.raises(reshape.TooManyColumnsError, match="long form"):
        build_pivot_table(spark, max_columns=4)


def test_pivot_raises_when_columns_exceed_heap_budget(spark, monkeypatch):
    monkeypatch.setattr(reshape, "HEAP_BYTES_PER_COLUMN", 1024**4)
    with pytest.raises(reshape.TooManyColumnsError, match="5 columns .* more memory"):
        build_pivot_table(spark, max_columns=None)


def test_pivot_with_empty_dimension_preserves_rows(spark):
    pivot_df = build_pivot_table(spark, max_columns=5, labels=[])
    assert collect_tuples(pivot_df) == [(1,), (2,), (3,)]
    assert reshape.unpivot_cross_table(pivot_df, "month", "n").isEmpty()


def test_unpivot_handles_mixed_types_and_drops_only_nulls(spark):
    df = create_df(
        spark, "id int, `a.b` string, number int", [(1, "AFG", 4), (2, "", None)]
    )
    unpivoted_df = reshape.unpivot_as_text(
        df, ["id"], ["a.b", "number"], "kind", "code"
    )
    assert_same_rows(
        unpivoted_df, [(1, "a.b", "AFG"), (1, "number", "4"), (2, "a.b", "")]
    )


def test_long_list_is_aggregated_in_parts_and_preserves_numeric_order(spark):
    df = (
        spark.range(-5000, 9000)
        .repartition(5)
        .withColumn("key", F.lit(None).cast("int"))
    )
    parts_df = reshape.aggregate_list_parts(
        df, ["key"], "id", {"ids": F.col("id").cast("string")}, ","
    )
    assert sorted(row.entry_count for row in parts_df.collect()) == [
        808,
        904,
        4096,
        4096,
        4096,
    ]
    concatenated_df = reshape.concat_list_parts(parts_df, ["key"], ["ids"], ",")
    assert collect_tuples(concatenated_df) == [
        (None, 14_000, ",".join(map(str, range(-5000, 9000))))
    ]

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ranking
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    create_df,
    get_physical_plan,
    settings,
    collect_tuples,
)


@pytest.fixture
def rows(spark):
    """Return a DataFrame with low-cardinality key and value columns, both containing nulls."""
    return spark.range(300).selectExpr(
        "id", "nullif(id % 7 DIV 3, 1) AS key", "nullif(hash(id) % 4, 0) AS value"
    )


def numbers(spark, *values):
    return create_df(spark, "value int", [(value,) for value in values])


def test_first_and_last_per_group_return_whole_rows(spark):
    df = create_df(
        spark,
        "key int, day int, note string",
        [(1, 1, "a"), (1, 2, None), (1, None, "b"), (None, 1, "c")],
    )
    assert_same_rows(
        ranking.last_per_group(df, ["key"], ["day"]), [(1, 2, None), (None, 1, "c")]
    )
    assert_same_rows(
        ranking.first_per_group(df, ["key"], ["day"]), [(1, None, "b"), (None, 1, "c")]
    )


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_physical_plan(
        ranking.top_n_per_group(rows, ["key"], ["value", "id"], 2, "rank")
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_top_n_is_salted_above_window_group_limit_threshold(spark, rows):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}):
        top_df = ranking.top_n_per_group(rows, ["key"], ["value", "id"], 3, "rank")
        assert get_physical_plan(top_df).count("Exchange") == 2
        assert_same_rows(
            top_df, rows.withColumn("rank", row_number).filter("rank <= 3")
        )


@pytest.mark.parametrize("descending", [False, True])
def test_top_dense_rank_matches_window_dense_rank(rows, descending):
    dense_rank = F.dense_rank().over(
        Window.partitionBy("key").orderBy(F.desc("value") if descending else "value")
    )
    ranked_df = ranking.with_top_dense_rank(
        rows, ["key"], "value", 2, "rank", descending
    )
    assert_same_rows(
        ranked_df, rows.withColumn("rank", F.when(dense_rank <= 2, dense_rank))
    )


@pytest.mark.parametrize(
    ("values", "descending", "kept"),
    [
        ([9, 8, 7, 7, 6, None], True, [9, 8, 7, 7]),
        ([9, 9, 9, 9, 8], True, [9, 9, 9, 9]),
        ([9, None, None, None], True, [9, None, None, None]),
        ([None, 1, 2, 2, 3], False, [None, 1, 2, 2]),
        ([], True, []),
    ],
)
def test_top_three_with_ties(spark, values, descending, kept):
    assert_same_rows(
        ranking.top_n_with_ties(numbers(spark, *values), ["value"], 3, descending),
        numbers(spark, *kept),
    )


@pytest.mark.parametrize("offset", [0, 9_997, 9_998, 19_998, 20_000])
def test_paginate_with_small_and_large_offsets(spark, offset):
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_tuples(
            ranking.paginate(spark.range(20_000), [F.desc("id")], offset, 3, "place")
        )
    assert (
        actual
        == [(position, 20_000 - position) for position in range(1, 20_001)][
            offset : offset + 3
        ]
    )


@pytest.mark.parametrize(
    ("comparison", "others", "kept"),
    [
        ("<=", [2, 3], [1, 2]),
        ("<", [2, 3], [1]),
        (">=", [1, 2], [2, 3]),
        (">", [1, 2], [3]),
        ("<=", [3, None], []),
        ("<=", [], [1, 2, 3, None]),
    ],
)
def test_filter_compare_all_follows_sql_all_semantics(spark, comparison, others, kept):
    filtered_df = ranking.filter_compare_all(
        numbers(spark, 1, 2, 3, None), "value", comparison, numbers(spark, *others)
    )
    assert_same_rows(filtered_df, numbers(spark, *kept))


def test_invalid_arguments_raise_value_error(rows):
    with pytest.raises(ValueError, match="comparison"):
        ranking.filter_compare_all(rows, "value", "=<", rows)
    with pytest.raises(ValueError, match="offset"):
        ranking.paginate(rows, ["id"], -1, 10, "place")

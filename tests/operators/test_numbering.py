import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.numbering import (
    number_rows,
    ntile_from_position,
    with_lead_lag,
)
from tests.support import NO_COALESCE_CONF, assert_same_rows, settings


@pytest.mark.parametrize("size", [0, 1, 5, 3000])
def test_number_rows_matches_row_number_across_partitions(spark, size):
    df = spark.range(size).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN hash(id) % 50 END AS value"
    )
    order_by = [F.desc("value"), "id"]
    with settings(spark, NO_COALESCE_CONF):
        numbered_df, row_count = number_rows(
            df, order_by, "number", start=2**40, step=5
        )
    row_number = F.row_number().over(Window.orderBy(*order_by))
    assert row_count == size
    assert_same_rows(numbered_df, df.withColumn("number", (row_number - 1) * 5 + 2**40))


@pytest.mark.parametrize("block_rows", [1, 2, 7, 1000])
def test_lead_lag_matches_global_window_across_blocks(spark, block_rows):
    df = spark.range(1, 41).selectExpr("id", "nullif(id % 4, 0) AS value")
    window_exprs = {"next": F.lead("id"), "two_back": F.lag("value", 2, -1)}
    expected_df = df.withColumns(
        {name: expr.over(Window.orderBy("id")) for name, expr in window_exprs.items()}
    )
    assert_same_rows(with_lead_lag(df, "id", 2, window_exprs, block_rows), expected_df)


@pytest.mark.parametrize("size", [1, 29, 30, 32, 89, 90])
def test_ntile_from_position_matches_ntile(spark, size):
    df = spark.range(1, size + 1)
    expected_df = df.select("id", F.ntile(30).over(Window.orderBy("id")))
    assert_same_rows(df.select("id", ntile_from_position("id", size, 30)), expected_df)

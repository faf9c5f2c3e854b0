from pyspark.sql import functions as F

from tallyhouse.llm.learning import SparseRows
from tests.support import create_df

SAMPLE_SCHEMA = f"features {SparseRows.COLUMN_TYPE}, label int"


def sample_to_pairs(sample_df):
    sparse_rows, labels = SparseRows.collect(sample_df, F.col("features"))
    features = [
        [tuple(entry.values()) for entry in row]
        for row in sparse_rows.to_arrow().to_pylist()
    ]
    return list(zip(features, labels.tolist(), strict=True))


def test_collect_returns_all_rows_in_same_order_regardless_of_partitioning(spark):
    rows = [
        ([(n + column, column / 2) for column in range(n % 4)], n % 3 % 2)
        for n in range(30)
    ] * 2
    single_partition, multi_partition = (
        sample_to_pairs(
            create_df(spark, SAMPLE_SCHEMA, rows).repartition(num_partitions)
        )
        for num_partitions in (1, 7)
    )
    assert single_partition == multi_partition and sorted(single_partition) == sorted(
        rows
    )


def test_empty_sample_returns_no_rows(spark):
    assert sample_to_pairs(create_df(spark, SAMPLE_SCHEMA, [])) == []

from pyspark.sql import functions as F

from tallyhouse.sources.tables import repartition_for_parallelism
from tests.support import settings, collect_tuples


def write_and_read_parquet(spark, path, files, **options):
    spark.range(0, 40_000, numPartitions=files).write.options(**options).parquet(
        str(path)
    )
    return spark.read.parquet(str(path))


def test_single_row_group_is_repartitioned_across_cores(spark, tmp_path):
    repartitioned_df = repartition_for_parallelism(
        write_and_read_parquet(spark, tmp_path / "numbers", files=1)
    )
    assert (
        2 * repartitioned_df.select(F.spark_partition_id()).distinct().count()
        >= spark.sparkContext.defaultParallelism
    )
    assert sorted(collect_tuples(repartitioned_df)) == [
        (number,) for number in range(40_000)
    ]


def test_many_files_are_not_repartitioned(spark, tmp_path):
    df = write_and_read_parquet(
        spark, tmp_path / "numbers", files=spark.sparkContext.defaultParallelism
    )
    assert repartition_for_parallelism(df) is df


def test_single_file_with_many_row_groups_is_not_repartitioned(spark, tmp_path):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2048}):
        df = write_and_read_parquet(
            spark, tmp_path / "numbers", files=1, **{"parquet.block.size": 2048}
        )
        assert repartition_for_parallelism(df) is df

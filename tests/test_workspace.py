from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse.workspace import (
    make_temp_path,
    materialize,
    materialize_as_parquet,
    materialize_with_conf,
    delete_materialized,
    run_concurrently,
    get_shared_folder,
)
from tests.support import settings, collect_tuples


def make_stub_session(master, checkpoint_dir):
    """Return a mock SparkSession, because one process cannot hold sessions for multiple clusters."""
    spark_context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(
        sparkContext=spark_context, conf=Mock(get=Mock(return_value=checkpoint_dir))
    )


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs:///shared/")
    assert make_temp_path(session, "job").startswith("hdfs:///shared/tallyhouse/job-")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session(master, None))


def test_local_mode_uses_default_checkpoint_dir():
    session = make_stub_session("local[2]", None)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        get_shared_folder(session)
    )


def test_materialized_df_is_not_recomputed(spark):
    df = materialize(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS token")
    )
    assert df.select("token").collect() == df.filter("token IS NOT NULL").collect()


def test_delete_materialized_only_deletes_materialized_tables(spark, output_dir):
    spark.range(3).write.parquet(output_dir)
    dfs = spark.read.parquet(output_dir), materialize_as_parquet(spark.range(3))
    files = [Path(df.inputFiles()[0].removeprefix("file://")) for df in dfs]
    delete_materialized(*dfs, *dfs)
    assert [path.exists() for path in files] == [True, False]


def test_run_concurrently_inherits_job_group(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark,
            [lambda: spark_context.getLocalProperty("spark.jobGroup.id"), lambda: 2],
        ) == ["nightly", 2]
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)


def test_materialize_with_conf_extends_caller_conf_without_modifying_it(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        materialized_df = materialize_with_conf(
            spark.range(2), {"parquet.enable.dictionary": "false"}
        )
        assert spark.conf.getAll == original_conf
    assert materialized_df.sparkSession.conf.getAll == {
        **original_conf,
        "parquet.enable.dictionary": "false",
    }
    assert collect_tuples(materialized_df) == [(0,), (1,)]
    assert not spark.catalog.listTables("global_temp", "pinned_*")

"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import HadoopFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

Result = TypeVar("Result")

# Folders created by ``materialize_as_parquet`` in this process. ``delete_materialized`` deletes only these.
_materialized_folders: WeakKeyDictionary[DataFrame, HadoopFolder] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that every later use sees the same rows without recomputing them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_conf(
    df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Like ``materialize``, but downstream operations on the result run with ``conf_overrides`` applied.

    The result belongs to a new session that otherwise inherits the caller's configuration. The caller's session is
    unchanged and can access a view of the result only if it is a global temp view.
    """
    spark = df.sparkSession
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf_overrides,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    view_name = f"pinned_{uuid.uuid4().hex}"
    materialize(df).createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_as_parquet(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like ``materialize``, but write Parquet, giving later steps column pruning and accurate size statistics.

    Iterative algorithms need the latter: a checkpoint inherits its plan's size estimate, which is squared by each
    self-join. The files are kept until ``delete_materialized`` is called or the application exits.
    """
    spark = df.sparkSession
    path = make_temp_path(spark, "step")
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = HadoopFolder(spark, path)
    _materialized_folders[materialized_df].delete_at_exit()
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize_as_parquet`` results that are no longer needed. Ignore other DataFrames."""
    for df in dfs:
        if folder := _materialized_folders.pop(df, None):
            folder.delete()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Exactly-once micro-batch writes to an output directory, at a cost that scales with batch size, not table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.operators.joins import broadcast_if_small, key_range_filter
from tallyhouse.sources.output import Draft, Output
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.workspace import materialize

NAME_HASH_COLUMN = "name_hash"


def lookup_stored_rows(
    batch_df: DataFrame, key: str, output: Output, table: str
) -> DataFrame:
    """Return the rows of ``table`` whose integer ``key`` appears in ``batch_df``, skipping files with no matches."""
    batch_keys = materialize(batch_df.select(key).distinct())
    return output.read(table, where=key_range_filter(batch_keys, key)).join(
        broadcast_if_small(batch_keys), key, "left_semi"
    )


def with_name_hash(df: DataFrame, name_col: str) -> DataFrame:
    """Add ``NAME_HASH_COLUMN``. A table sorted by it supports lookups on ``name_col`` via ``lookup_stored_rows``."""
    return df.withColumn(NAME_HASH_COLUMN, F.xxhash64(name_key(name_col)))


def run_micro_batches(
    stream: DataFrame,
    output: Output,
    apply_batch: Callable[[DataFrame, Draft], None],
    every: str | None = None,
) -> None:
    """Commit one version of ``output`` per micro-batch, containing the writes that ``apply_batch`` stages in the draft.

    Returns once all input available at startup is processed. With a trigger interval such as ``every="1 minute"``,
    runs until the query is stopped. Restarting with the same output directory resumes from the checkpoint.

    Spark replays a batch if the query stops before the checkpoint marks it complete. The batch id is committed
    atomically with the tables, so a replay is detected and leaves them unchanged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = output.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_id = output.progress.get("batch_id", -1)
        if output.progress.get("stream_id", stream_id) != stream_id or batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise RuntimeError(
                f"The stream's checkpoint does not belong to the tables in {output.path}."
            )
        if batch_id == last_batch_id:
            # Consume the replayed batch so that stateful operators still commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        # Rebind the batch to the output's session: its cloned session may have AQE, and thus skew handling, disabled.
        rebound_df = create_empty_df(output.spark, batch_df.schema).unionByName(
            batch_df
        )
        with output.next_version() as draft:
            apply_batch(rebound_df, draft)
            draft.progress.update(stream_id=stream_id, batch_id=batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", f"{output.path}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Cleanup jobs for the order lines table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import delete_where
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load


@job
def order_lines_delete(
    spark: SparkSession,
    data_dir: str,
    condition: str = "picked_quantity = 0 OR unit_price = 0",
    output_dir: str | None = None,
) -> DataFrame:
    """Write a new version of ``order_lines`` without the rows that match the SQL ``condition``.

    By default, zero-value lines are deleted. Rows for which the condition evaluates to null are retained.
    """
    output = Output.for_job(spark, "order-lines", output_dir)
    lines = output.read("order_lines", default=load(spark, data_dir, "order_lines"))
    with output.next_version() as staged_version:
        staged_version.replace("order_lines", delete_where(lines, F.expr(condition)))
    return output.read("order_lines")

"""Catalogue update jobs. Each job reads ``stock_items`` from its output directory if the table exists there."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import update_where
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load

CATALOGUE_TABLE = "stock_items"

# Person id written to last_edited_by on rows that a job modifies.
JOB_EDITOR_ID = 2


@job
def stock_items_update(
    spark: SparkSession,
    data_dir: str,
    max_lead_days: int = 7,
    price_factor: Decimal = Decimal("1.05"),
    output_dir: str | None = None,
) -> DataFrame:
    """Cap the lead time of chilled items at ``max_lead_days``, and raise the affected prices to offset the cost.

    Prices are rounded to cents, half away from zero. The job is idempotent because updated items no longer match
    the predicate.
    """
    output = Output.for_job(spark, "catalogue", output_dir)
    updated_df = update_where(
        load_catalogue(output, data_dir),
        F.col("is_chiller_stock") & (F.col("lead_time_days") > max_lead_days),
        {
            "lead_time_days": max_lead_days,
            "unit_price": F.round(F.col("unit_price") * F.lit(price_factor), 2),
            "last_edited_by": JOB_EDITOR_ID,
        },
    )
    with output.next_version() as draft:
        draft.replace(CATALOGUE_TABLE, updated_df)
    return output.read(CATALOGUE_TABLE)


def load_catalogue(output: Output, data_dir: str) -> DataFrame:
    return output.read(
        CATALOGUE_TABLE, default=load(output.spark, data_dir, CATALOGUE_TABLE)
    )

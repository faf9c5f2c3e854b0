"""Maintenance and lookup jobs for the hotel tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_matches, name_key
from tallyhouse.operators.numbering import range_partition_and_sort
from tallyhouse.plans.hotel.database import (
    add_records,
    delete_rows,
    sync_catalog_tables,
    read_all_entities,
    without_rows,
)
from tallyhouse.plans.hotel.schema import (
    TABLE_SPEC_BY_ENTITY,
    split_records_by_table,
    get_unknown_records,
)
from tallyhouse.registry import job
from tallyhouse.sources.output import Output
from tallyhouse.sources.tables import load


@job
def hotel_delete_set_null(
    spark: SparkSession,
    data_dir: str,
    position: str = "Night porter",
    price_above: Decimal = Decimal(500),
    last_name: str = "Velmorin",
    output_dir: str | None = None,
) -> DataFrame:
    """Delete ``position``, room categories above ``price_above`` and staff with ``last_name`` (ON DELETE SET NULL).

    Deletes are cumulative: each run starts from the tables in ``output_dir``, whether written by an earlier delete
    or by ``hotel_load``. For loaded tables, ``entity_id`` is the surrogate key. An empty directory is initialized
    from the raw source records, including invalid ones, and records with an unknown entity go to ``other_records``.
    """
    records = load(spark, data_dir, "hotel_records").distinct()
    conditions = {
        "positions": name_matches("name", position),
        "room_categories": F.col("price") > price_above,
        "staff": name_matches("last_name", last_name),
    }
    output = Output.for_job(spark, "hotel-records", output_dir)
    with output.next_version() as draft:
        if "rooms" in output.tables:
            delete_rows(output, draft, conditions)
        else:
            raw_tables = {
                spec.name: records.filter(F.col("entity") == entity)
                for entity, spec in TABLE_SPEC_BY_ENTITY.items()
            }
            for name, df in without_rows(raw_tables, conditions).items():
                draft.replace(name, df)
            draft.replace("other_records", get_unknown_records(records))
    sync_catalog_tables(output)
    columns = (
        "record_id",
        "entity",
        "entity_id",
        "position_id",
        "category_id",
        "maid_employee_id",
    )
    unknown_records = output.read("other_records", default=records.limit(0))
    return (
        read_all_entities(output)
        .withColumnRenamed("row_key", "entity_id")
        .select(*columns)
        .union(unknown_records.select(*columns))
    )


@job
def hotel_maintenance(
    spark: SparkSession,
    data_dir: str,
    later_every: int = 5,
    position: str = "Night porter",
    price_above: Decimal = Decimal(500),
    last_name: str = "Velmorin",
    output_dir: str | None = None,
) -> DataFrame:
    """Load the hotel records in two batches with a delete after each, and return all remaining rows.

    The second batch holds the records whose id is divisible by ``later_every``. Room categories above
    ``price_above`` are deleted before it, and ``position`` and staff with ``last_name`` after it. Each step is
    committed separately, preserves all constraints and builds on the previous one, so an interrupted run resumes
    at the unfinished step.

    Each step is applied once per output directory. Rerunning with a different price, position or last name applies
    the new delete without reloading, so deleted rows are not restored. The batch split is fixed by the first run.
    """
    output = Output.for_job(spark, "hotel", output_dir)
    records = load(spark, data_dir, "hotel_records")
    later_every = output.progress.get("later_every", later_every)
    is_second_batch = F.col("record_id") % later_every == 0
    delete_conditions = {
        "positions": name_matches("name", position),
        "staff": name_matches("last_name", last_name),
    }
    steps = {
        "load the first batch": (add_records, records.filter(~is_second_batch)),
        f"delete categories above {price_above}": (
            delete_rows,
            {"room_categories": F.col("price") > price_above},
        ),
        "load the second batch": (add_records, records.filter(is_second_batch)),
        f"delete position {position!r} and staff {last_name!r}": (
            delete_rows,
            delete_conditions,
        ),
    }
    for step_name, (apply_step, step_input) in steps.items():
        if step_name not in (completed_steps := output.progress.get("changes", [])):
            with output.next_version() as draft:
                apply_step(output, draft, step_input)
                draft.progress.update(
                    changes=[*completed_steps, step_name], later_every=later_every
                )
    sync_catalog_tables(output)
    return read_all_entities(output).select(
        "entity", "row_key", *records.drop("entity", "entity_id").columns
    )


@job
def hotel_staff_lookup(
    spark: SparkSession,
    data_dir: str,
    last_name: str = "Velmorin",
    output_dir: str | None = None,
) -> DataFrame:
    """Write all staff to a table sorted by last name, and return the rows that match ``last_name``."""
    staff = split_records_by_table(load(spark, data_dir, "hotel_records"))[
        "staff"
    ].distinct()
    keyed = staff.withColumn("last_name_key", name_key("last_name"))
    output = Output.for_job(spark, "hotel-staff", output_dir)
    with output.next_version() as draft:
        draft.replace(
            "staff_by_last_name",
            range_partition_and_sort(keyed, ["last_name_key", "record_id"]),
        )
    return find_staff(output, last_name)


def find_staff(output: Output, last_name: str) -> DataFrame:
    """Look up staff by last name in the table written by ``hotel_staff_lookup``, ignoring case and trailing spaces.

    The normalized name is a stored column, so the predicate is pushed down to the Parquet reader, which uses
    min/max statistics to skip files and row groups that cannot match.
    """
    staff = output.read("staff_by_last_name")
    return staff.filter(F.col("last_name_key") == name_key(F.lit(last_name))).drop(
        "last_name_key"
    )

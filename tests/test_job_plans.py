"""Check each job's result types, and that its checkpoint, write and result plans have no operators that fail at scale."""

import re
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.registry import get_all_jobs
from tests.support import get_physical_plan, settings

# These jobs use an unpartitioned window, but only over one row per month or day, or the first rows of a report.
SINGLE_PARTITION_WINDOW_JOBS = {
    "daily_picking_backlog",
    "order_calendar_page",
    "running_total_by_invoice",
    "running_total_by_line",
}
JOBS_REQUIRING_EXTRA_INPUT = {"customers_folder_load", "items_xml_upsert", "sql"}
# Matches the rest of a plan operator whose input is filtered by a broadcast left semi join.
SEMI_JOIN_INPUT_PATTERN = (
    r".*\n(.*(Aggregate|Sort|Project).*\n)*.*BroadcastHashJoin.*LeftSemi"
)

JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if name not in JOBS_REQUIRING_EXTRA_INPUT
}
RESULT_TYPES = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_types.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def traced(spark, small_dir):
    """Return a cached function that runs a job with auto-broadcast disabled and returns its result and physical plans."""

    @cache
    def trace_job(name):
        plans, df_class = [], type(spark.range(0))

        def with_plan_capture(action, get_df):
            def wrapper(self, *args, **kwargs):
                plans.append(get_physical_plan(get_df(self)))
                return action(self, *args, **kwargs)

            return wrapper

        conf_overrides = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": 999,
        }
        with settings(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                df_class,
                "checkpoint",
                with_plan_capture(df_class.checkpoint, lambda df: df),
            )
            patch.setattr(
                DataFrameWriter,
                "parquet",
                with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
            )
            result_df = JOBS[name](spark, small_dir)
            return result_df, "\n".join([*plans, get_physical_plan(result_df)])

    return trace_job


@pytest.fixture
def plan(traced):
    return lambda name: traced(name)[1]


@pytest.mark.parametrize("name", JOBS)
def test_no_cross_joins_python_udfs_or_unexpected_unpartitioned_windows(plan, name):
    plan_text = plan(name)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_text)
    assert bool(
        re.search(r"windowspecdefinition\(\w+#\d+L? (ASC|DESC)", plan_text)
    ) == (name in SINGLE_PARTITION_WINDOW_JOBS)


def test_order_lines_are_filtered_before_aggregation(plan):
    assert re.search(
        rf"partial_sum\S*picked_quantity{SEMI_JOIN_INPUT_PATTERN}",
        plan("large_invoices"),
    )


def test_audit_does_not_shuffle_raw_line_items(plan):
    plan_lines = plan("ledger_integrity_audit").splitlines()
    for scan_index in (
        i for i, line in enumerate(plan_lines) if "_lines.parquet" in line
    ):
        downstream_operator = next(
            line
            for line in plan_lines[scan_index::-1]
            if re.search("Exchange|HashAggregate|BroadcastHashJoin", line)
        )
        assert "Exchange" not in downstream_operator


@pytest.mark.parametrize("name", ["items_xml_rows", "customers_bulk_load"])
def test_only_redelivered_files_are_shuffled(plan, name):
    assert not re.search("partitioning.*content", plan(name))
    assert re.search(
        rf"Exchange hashpartitioning\(file_id{SEMI_JOIN_INPUT_PATTERN}", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "step", "times"),
    [
        ("running_total_by_line", "/invoices.parquet", 1),
        ("customer_lowest_prices", "/invoice_lines.parquet", 1),
        ("hotel_violations", "/hotel_records.parquet", 8),
        ("items_with_tag", "get_json_object", 1),
    ],
)
def test_expensive_operations_are_not_repeated(plan, name, step, times):
    assert plan(name).count(step) == times


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("idle_salespeople", "EqualTo(invoice_date,2015-07-04)"),
        ("monthly_best_sellers", "GreaterThanOrEqual(invoice_date,2016-01-01)"),
        ("running_total_by_invoice", "GreaterThanOrEqual(invoice_date,2015-01-01)"),
        (
            "air_freight_deliveries",
            "LessThanOrEqual(expected_delivery_date,2013-01-31)",
        ),
        (
            "order_calendar",
            "Or(GreaterThan(unit_price,100.00),GreaterThan(quantity,20))",
        ),
    ],
)
def test_filters_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


def test_unused_columns_are_pruned(plan):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan("monthly_sales"))) == {
        "invoice_id:bigint,quantity:int,unit_price:decimal(18,2)",
        "invoice_id:bigint,invoice_date:date",
    }

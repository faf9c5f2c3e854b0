"""Tests for the tables that jobs persist, including recovery from interruptions and idempotent reruns."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.merge import MergeConflictError
from tallyhouse.registry import get_all_jobs, get_reference_sql
from tallyhouse.sources.output import Output
from tests.support import (
    NO_COALESCE_CONF,
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_duckdb_sql,
    settings,
    stopped_at_publication,
    collect_tuples,
    write_tables,
)

JOBS = get_all_jobs()


@pytest.fixture
def run(spark, awkward_dir, output_dir):
    """Return a function that runs a job by name. All runs in a test share one output directory."""
    return lambda name, data_dir=awkward_dir, **options: JOBS[name](
        spark, data_dir, output_dir=output_dir, **options
    )


@pytest.fixture
def stored(spark, output_dir):
    return lambda table: Output(spark, output_dir).read(table)


@pytest.mark.parametrize(
    "name",
    [
        "customers_bulk_load",
        "customers_delimited_round_trip",
        "customers_consolidate",
        "customers_insert",
        "hotel_delete_set_null",
        "hotel_load",
        "monthly_sales_refresh",
        "order_lines_delete",
        "sales_detail_table",
        "stock_items_update",
    ],
)
def test_job_is_idempotent_after_interrupted_commit(run, awkward_dir, name):
    with stopped_at_publication():
        run(name)
    run(name)
    assert_matches_sql(run(name), awkward_dir, get_reference_sql(JOBS[name]))


@pytest.mark.parametrize("name", ["customers_maintenance", "customers_merge"])
def test_interrupted_commit_preserves_previous_table(run, stored, name):
    previous_rows = collect_tuples(run("customers_insert"))
    with stopped_at_publication():
        run(name)
    assert_same_rows(stored("customer_accounts"), previous_rows)


def test_merge_is_idempotent_and_quarantines_blank_names(run, stored, awkward_dir):
    first_df = run("customers_merge")
    second_df = run("customers_merge")
    assert_same_rows(second_df.drop("previous_id"), first_df.drop("previous_id"))
    assert (
        second_df.filter("previous_id IS NULL").isEmpty()
        and not first_df.filter("previous_id IS NULL").isEmpty()
    )
    blank_name_sql = "SELECT DISTINCT * FROM customer_feed WHERE coalesce(trim(customer_name, ' '), '') = ''"
    assert_matches_sql(stored("rejected_messages"), awkward_dir, blank_name_sql)


def test_replaying_change_log_reproduces_stored_table(run, stored, awkward_dir):
    changes_df = run("customers_merge_changes")
    after_images = collect_tuples(changes_df.select(changes_df.colRegex("`new_.*`")))
    rows_by_id = {
        row[0]: row
        for row in run_duckdb_sql(awkward_dir, "FROM customer_accounts")[1]
        + after_images
    }
    assert_same_rows(stored("customer_accounts"), list(rows_by_id.values()))


def test_strict_merge_rejects_conflicts_but_allows_exact_duplicates(
    run, output_dir, tmp_path
):
    with pytest.raises(MergeConflictError):
        run("customers_merge", strict=True)
    assert not Path(output_dir).exists()
    message = {
        "change_id": 1,
        "sent_at": datetime(2016, 1, 1),
        "customer_name": "ann",
        "payment_days": 9,
    }
    customer = {"customer_id": 1, "customer_name": "Ann"}
    data_dir = write_tables(
        tmp_path / "in", customer_accounts=[customer], customer_feed=[message, message]
    )
    assert collect_tuples(
        run("customers_merge", data_dir, strict=True).select(
            "customer_name", "payment_days"
        )
    ) == [("Ann", 9)]


def test_deleted_id_is_not_reused_by_later_job(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        customer_accounts=[{"customer_id": 10, "customer_name": "New Customer 80"}],
        customer_feed=[
            {"change_id": 1, "sent_at": datetime(2016, 1, 1), "customer_name": "Ann"}
        ],
    )
    run("customers_maintenance", data_dir, new_accounts=2)
    customers_df = run("customers_insert", data_dir).select(
        "customer_id", "customer_name"
    )
    assert_same_rows(customers_df, [(10, "New Customer 80"), (11, "New0"), (13, "Ann")])


def test_bulk_load_ingests_only_new_files(run, stored, tmp_path):
    def ingest_file(file_id, content):
        append_table_file(
            tmp_path,
            "import_files",
            [{"file_id": file_id, "file_format": "delimited", "content": content}],
        )
        run("customers_bulk_load", str(tmp_path))

    ingest_file(1, "id,name\n1,Ann")
    ingest_file(1, "id,name\n1,Ann")
    ingest_file(2, "\r\n1,Ann\r\n")
    assert_same_rows(stored("loaded_customers"), [(1, 2, 1, "Ann"), (2, 2, 1, "Ann")])
    assert_same_rows(stored("rejected_lines"), [(1, 1, "id,name")])


def test_export_is_unquoted_and_quarantines_rows_with_line_breaks(
    spark, run, stored, output_dir, tmp_path
):
    names = [' "A", b\\', "two\nlines"]
    append_table_file(
        tmp_path,
        "customer_accounts",
        [{"customer_id": key, "customer_name": n} for key, n in enumerate(names)],
    )
    run("customers_delimited_round_trip", str(tmp_path), table="exported")
    (folder,) = Output(spark, output_dir).folders("customer_lines")
    assert (
        b"".join(
            path.read_bytes()
            for path in Path(folder.removeprefix("file:")).glob("part-*")
        )
        == b'0, "A", b\\\n'
    )
    assert_same_rows(stored("unwritable_customers"), [(1, names[1])])
    assert_same_rows(spark.table("staging.exported"), [(0, names[0])])


def test_incremental_refresh_writes_only_months_with_new_lines(
    spark, run, output_dir, tmp_path
):
    def post_invoice(invoice_id, invoice_date, posted_at):
        append_table_file(
            tmp_path,
            "invoices",
            [
                {
                    "invoice_id": invoice_id,
                    "invoice_date": invoice_date,
                    "posted_at": posted_at,
                }
            ],
        )
        append_table_file(
            tmp_path,
            "invoice_lines",
            [{"invoice_id": invoice_id, "quantity": invoice_id, "unit_price": 1}],
        )

    may, june = date(2016, 5, 1), date(2016, 6, 1)
    post_invoice(1, may, datetime(2016, 5, 1))
    post_invoice(2, june, datetime(2016, 7, 1))
    with stopped_at_publication(after=1):
        run("monthly_sales_refresh", str(tmp_path))
    run("monthly_sales_refresh", str(tmp_path))
    post_invoice(4, may, datetime(2016, 8, 1))
    assert_same_rows(
        run("monthly_sales_refresh", str(tmp_path)),
        [(may, 2, 5, 1, 1, True), (june, 1, 2, 1, 2, False)],
    )
    last_written_df = spark.read.parquet(
        Output(spark, output_dir).folders("monthly_summary")[-1]
    )
    assert_same_rows(last_written_df.select("invoice_month"), [(may,)])


def test_invoice_posted_exactly_at_watermark_is_counted_once(run, tmp_path):
    may = date(2016, 5, 1)
    for key in (1, 2, 3):
        append_table_file(
            tmp_path,
            "invoices",
            [
                {
                    "invoice_id": key,
                    "invoice_date": may,
                    "posted_at": datetime(2016, 8, 1),
                }
            ],
        )
        append_table_file(
            tmp_path,
            "invoice_lines",
            [{"invoice_id": key, "quantity": 1, "unit_price": 10}],
        )
        with stopped_at_publication(published=key == 3):
            run("monthly_sales_refresh", str(tmp_path))
        summary_df = run("monthly_sales_refresh", str(tmp_path))
        assert collect_tuples(
            summary_df.select("invoice_month", "line_count", "total_amount")
        ) == [(may, key, 10 * key)]


def test_sales_detail_month_filter_prunes_partitions(run):
    july_df = run("sales_detail_table").filter("invoice_month = DATE '2015-07-01'")
    assert (
        "2015-07-01"
        in get_physical_plan(july_df)
        .split("PartitionFilters")[1]
        .split("PushedFilters")[0]
    )


def test_delivery_method_pivot_is_stored_in_wide_format(run, stored):
    cells_df = run("delivery_method_pivot")
    labels = [
        label
        for _, label in sorted(
            collect_tuples(cells_df.select("column_no", "column_label").distinct())
        )
    ]
    assert (
        stored("delivery_methods_by_month").columns[1:] == labels
        and "a.b, [c] `d`" in labels
    )


def test_every_hotel_record_is_either_loaded_or_rejected(spark, run, stored, any_dir):
    run("hotel_load", any_dir, database="inn")
    tables = [
        spark.table(f"inn.{name}")
        for name in ("positions", "room_categories", "staff", "rooms")
    ]
    processed_ids = [
        row
        for table in (*tables, stored("rejected_records"))
        for row in collect_tuples(table.select("record_id"))
    ]
    assert_same_rows(
        processed_ids,
        run_duckdb_sql(any_dir, "SELECT DISTINCT record_id FROM hotel_records")[1],
    )
    for table in tables:
        keys = [row[0] for row in table.orderBy("record_id").collect()]
        assert keys == list(range(1, len(keys) + 1))
    assert_same_rows(
        JOBS["hotel_rejected_records"](spark, any_dir), stored("rejected_records")
    )


def test_staff_lookup_can_skip_most_files(spark, run, medium_dir):
    with settings(spark, NO_COALESCE_CONF):
        result_df = run("hotel_staff_lookup", medium_dir)
    assert "EqualTo(last_name_key,velmorin)" in get_physical_plan(result_df)
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in result_df.inputFiles()
    ]
    column_stats = [
        footer.row_group(0).column(footer.num_columns - 1).statistics
        for footer in footers
    ]
    assert (
        len(column_stats) == 8
        and sum(stats.min <= "velmorin" <= stats.max for stats in column_stats) <= 2
    )


def test_rejected_hotel_record_reports_first_violated_constraint(spark, tmp_path):
    position = {"entity": "position", "entity_id": 1, "name": "Porter"}
    employee = {"entity": "staff", "entity_id": 1, "last_name": "Ys", "first_name": ""}
    cases = [
        (position, None),
        (position | {"name": "Cook"}, ("primary_key", "entity_id")),
        (position | {"entity_id": 2, "name": "PORTER "}, ("unique", "name")),
        (position | {"entity_id": None, "name": None}, ("required", "entity_id")),
        (position | {"entity": "room_category", "price": -1}, ("check", "price")),
        (employee | {"middle_name": "x" * 101}, ("length", "middle_name")),
        (employee | {"position_id": 2}, ("foreign_key", "position_id")),
        (
            employee | {"entity": "room", "floor_number": 0, "maid_employee_id": 1},
            ("foreign_key", "maid_employee_id"),
        ),
        (employee | {"entity": "spa"}, ("unknown_entity", "entity")),
    ]
    append_table_file(
        tmp_path,
        "hotel_records",
        [record | {"record_id": key} for key, (record, _) in enumerate(cases)] * 2,
    )
    expected = [
        (key, row["entity"], row["entity_id"], *violation)
        for key, (row, violation) in enumerate(cases)
        if violation
    ]
    assert_same_rows(JOBS["hotel_rejected_records"](spark, str(tmp_path)), expected)

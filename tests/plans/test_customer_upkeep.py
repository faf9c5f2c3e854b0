"""Tests for customer history, consolidation and folder loads. The malformed input lines are synthetic."""

from datetime import datetime

from tallyhouse.plans.customers.consolidation import customers_consolidate
from tallyhouse.plans.customers.files import customers_bulk_load, customers_folder_load
from tallyhouse.plans.customers.history import customers_as_of, customers_history
from tallyhouse.sources.output import Output
from tests.support import assert_same_rows, stopped_at_publication, write_tables


def test_history_supports_point_in_time_queries(spark, tmp_path):
    may, june, july = (datetime(2016, month, 1) for month in (5, 6, 7))
    changes = [
        (may, "ANN ", 7),
        (july, "ann", 7),
        (june, "ann", 8),
        (june, "ann", None),
        (june, "Bo", 1),
        (july, "bo", 1),
    ]
    columns = "change_id", "sent_at", "customer_name", "payment_days"
    data_dir = write_tables(
        tmp_path,
        customer_accounts=[
            {"customer_id": 1, "customer_name": "Ann", "payment_days": 7}
        ],
        customer_feed=[
            dict(zip(columns, (change_id, *change)))
            for change_id, change in enumerate(changes)
        ]
        * 2,
    )
    history_df = customers_history(spark, data_dir)
    assert history_df.count() == 5
    for as_of, expected in {
        may: [("Ann", 1, 7)],
        june: [("Ann", 3, None), ("Bo", 1, 1)],
        july: [("Ann", 4, 7), ("Bo", 1, 1)],
    }.items():
        snapshot_df = customers_as_of(history_df, as_of)
        assert_same_rows(
            snapshot_df.select("customer_name", "version_no", "payment_days"), expected
        )


def test_consolidation_remaps_foreign_keys_and_records_merged_customers(
    spark, tmp_path, output_dir
):
    accounts = [(1, "Ann", 2), (2, "ANN ", None), (3, " ", 2), (4, "", 99)]
    data_dir = write_tables(
        tmp_path,
        customer_accounts=[
            dict(zip(("customer_id", "customer_name", "bill_to_customer_id"), row))
            for row in accounts
        ],
        sales_orders=[{"order_id": key, "customer_id": key} for key in (1, 2, 99)],
        invoices=[{"invoice_id": 5, "customer_id": 2}],
    )
    for _ in range(2):
        report_df = customers_consolidate(spark, data_dir, output_dir)
        assert_same_rows(
            report_df,
            [(1, "Ann", 1, 1, 2, 1), (3, " ", 1, 0, 0, 0), (4, "", 99, 0, 0, 0)],
        )
    output = Output(spark, output_dir)
    assert output.version == 1
    assert_same_rows(output.read("merged_customers"), [(2, 1)])
    assert_same_rows(
        output.read("sales_orders").select("order_id", "customer_id"),
        [(1, 1), (2, 1), (99, 99)],
    )


def test_folder_load_ingests_new_files_incrementally(spark, tmp_path, output_dir):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_file(day, file_id, content):
        (input_dir / f"2016-01-0{day}T00-00-00.000000_{file_id}.txt").write_bytes(
            content
        )

    def run_load():
        return customers_folder_load(spark, str(input_dir), "txt", ";", "|", output_dir)

    write_file(1, 7, b"id;name|1;Ann;e||x")
    run_load()
    write_file(2, 7, b"id;name|1;Ann;e||x")
    write_file(2, 8, b";|2;B\xff|")
    write_file(3, 8, b";|2;B\xff|")
    write_file(3, 9, b"")
    with stopped_at_publication():
        run_load()
    for _ in range(2):
        assert_same_rows(
            run_load(), [(7, 1, 1, 2, 1, "id;name"), (8, 2, 2, 0, None, None)]
        )
    output = Output(spark, output_dir)
    assert output.version == 2
    assert_same_rows(
        output.read("loaded_customers"),
        [(7, 2, 1, "Ann;e"), (8, 1, None, None), (8, 2, 2, "B�")],
    )
    assert_same_rows(output.read("rejected_lines"), [(7, 1, "id;name"), (7, 4, "x")])


def test_bulk_load_reads_from_import_dir(spark, tmp_path):
    (tmp_path / "names.csv").write_text("1,Ann\nbad\n")
    result_df = customers_bulk_load(spark, "unused", import_dir=str(tmp_path)).drop(
        "file_id"
    )
    assert_same_rows(
        result_df, [(1, 1, "Ann", True, None), (2, None, None, False, "bad")]
    )

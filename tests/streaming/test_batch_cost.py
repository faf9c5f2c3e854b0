"""Tests for data skipping: a small micro-batch reads only the stored files that may contain its keys.

The other files are deliberately corrupted, with their footers left intact, so that scanning one would fail.
"""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.streaming.customers import stream_customers_merge
from tallyhouse.streaming.items import stream_items_xml_feed
from tallyhouse.streaming.sales import stream_monthly_sales, stream_order_invoice_match
from tests.support import (
    NO_COALESCE_CONF,
    append_table_file,
    assert_same_rows,
    settings,
    collect_tuples,
)

DAY = date(2016, 1, 1)
MOMENT = datetime(2016, 1, 1)


@contextmanager
def unreadable(files, column, wanted, at_least):
    """Temporarily corrupt the ``files`` whose min/max range for ``column`` contains none of the ``wanted`` values."""
    original_contents = {}
    for path in files:
        values = pq.read_table(path)[column].to_pylist()
        if values and not any(min(values) <= value <= max(values) for value in wanted):
            original_contents[path] = content = path.read_bytes()
            footer_offset = len(content) - 8 - pq.read_metadata(path).serialized_size
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
            path.write_bytes(
                content[:4].ljust(footer_offset, b"\xff") + content[footer_offset:]
            )
    assert len(original_contents) >= at_least
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.fixture
def run(spark, tmp_path, output_dir):
    with settings(spark, NO_COALESCE_CONF):
        yield lambda job: job(
            spark, str(tmp_path), output_dir=output_dir, files_per_batch=1
        )


@pytest.fixture
def stored_files(output_dir):
    return lambda table: Path(output_dir).glob(f"data/{table}-*/*.parquet")


@pytest.fixture
def name_hash(spark):
    return spark.sql("SELECT xxhash64('name 7')").first()[0]


def test_monthly_sales_skips_invoice_files_by_join_key(run, tmp_path):
    for start in range(0, 1000, 100):
        append_table_file(
            tmp_path,
            "invoices",
            [
                {"invoice_id": key, "invoice_date": DAY}
                for key in range(start, start + 100)
            ],
        )
    append_table_file(
        tmp_path,
        "invoice_lines",
        [{"invoice_id": key, "quantity": 1, "unit_price": 2} for key in (5, 990)],
    )
    with unreadable(
        tmp_path.glob("invoices.parquet/*"), "invoice_id", [5, 990], at_least=8
    ):
        assert collect_tuples(run(stream_monthly_sales)) == [(2016, 1, 2, 2, 4)]


def test_late_orders_and_invoices_skip_state_files_after_many_batches(
    run, tmp_path, stored_files
):
    def append_order_and_invoice(order_id, invoiced_order_id):
        append_table_file(
            tmp_path, "sales_orders", [{"order_id": order_id, "order_date": DAY}]
        )
        append_table_file(
            tmp_path,
            "invoices",
            [
                {
                    "invoice_id": order_id,
                    "order_id": invoiced_order_id,
                    "invoice_date": DAY,
                }
            ],
        )

    for key in range(5):
        append_order_and_invoice(key, 100 + key)
    run(stream_order_invoice_match)
    append_order_and_invoice(101, 2)
    with unreadable(
        [*stored_files("orders"), *stored_files("early_invoices")],
        "order_id",
        [2, 101],
        at_least=8,
    ):
        matched_df = run(stream_order_invoice_match)
    assert_same_rows(
        matched_df.select("order_id", "invoice_id").dropna(), [(101, 1), (2, 101)]
    )


def test_customer_merge_skips_files_by_name_hash(
    run, tmp_path, stored_files, name_hash
):
    append_table_file(
        tmp_path,
        "customer_accounts",
        [{"customer_id": n, "customer_name": f"Name {n}"} for n in range(400)],
    )
    message = {
        "change_id": 1,
        "sent_at": MOMENT,
        "customer_name": "NAME 7",
        "payment_days": 1,
    }
    append_table_file(tmp_path, "customer_feed", [message])
    run(stream_customers_merge)
    append_table_file(
        tmp_path, "customer_feed", [message | {"change_id": 2, "payment_days": 2}]
    )
    with unreadable(
        stored_files("customer_accounts"), "name_hash", [name_hash], at_least=7
    ):
        customers_df = run(stream_customers_merge)
    assert customers_df.count() == 400 and collect_tuples(
        customers_df.select("customer_id", "payment_days").dropna()
    ) == [(7, 2)]


def test_item_feed_skips_files_by_name_hash_and_file_id(
    run, tmp_path, stored_files, name_hash
):
    def append_xml_file(file_id, item_numbers):
        content = "<StockItems>{}</StockItems>".format(
            "".join(f'<Item Name="Name {number}"/>' for number in item_numbers)
        )
        append_table_file(
            tmp_path,
            "import_files",
            [{"file_id": file_id, "file_format": "xml", "content": content}],
        )

    append_xml_file(1, range(400))
    run(stream_items_xml_feed)
    append_xml_file(2, [7])
    with unreadable(stored_files("latest_items"), "name_hash", [name_hash], at_least=7):
        with unreadable(stored_files("loaded_files"), "file_id", [2], at_least=1):
            items_df = run(stream_items_xml_feed)
    assert collect_tuples(
        items_df.filter("times_seen > 1").select("name_key", "file_id")
    ) == [("name 7", 2)]

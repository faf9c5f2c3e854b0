"""Tests that a stream produces the same final table regardless of micro-batch boundaries and interruptions."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from tallyhouse.sources.output import Output
from tallyhouse.streaming.items import stream_items_xml_feed
from tallyhouse.streaming.sales import (
    stream_last_sale_per_salesperson,
    stream_monthly_sales,
    stream_order_invoice_match,
    get_unmatched_invoices,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.plans.item_documents import normalize_name, read_deliveries, get_latest_items
from tests.support import (
    append_table_file,
    assert_same_rows,
    stopped_at_publication,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "in")


@pytest.fixture
def rough_ride(spark, data_dir, output_dir):
    """Return a function that runs a streaming job with out-of-order input and injected failures.

    Each streamed table is shuffled and split into four files. The job is interrupted once just before
    and once just after committing a micro-batch.
    """

    def run_with_failures(job, *streamed_tables):
        tables = generate_edge_case_tables(seed=2)
        for name in streamed_tables:
            random.Random(0).shuffle(tables[name])
        write_tables(
            data_dir,
            **(tables | {name: tables[name][0::4] for name in streamed_tables})
        )
        initial_rows = collect_tuples(job(spark, data_dir, output_dir=output_dir))
        for part in (1, 2, 3):
            for name in streamed_tables:
                append_table_file(data_dir, name, tables[name][part::4])
        for published in (False, True):
            with stopped_at_publication(published=published):
                job(spark, data_dir, output_dir=output_dir, files_per_batch=1)
        final_df = job(spark, data_dir, output_dir=output_dir, files_per_batch=1)
        assert Output(spark, output_dir).version == 4
        return initial_rows, final_df

    return run_with_failures


def compute_expected_latest_items(data_dir):
    name_counts = Counter(
        normalize_name(item.name)
        for item in read_deliveries(data_dir)[0]
        if item.accepted
    )
    return [
        (key, item.file_id, name_counts[key], *item.values)
        for key, item in get_latest_items(data_dir).items()
    ]


def test_item_feed_returns_latest_items_from_single_batch(spark, any_dir):
    assert_same_rows(
        stream_items_xml_feed(spark, any_dir), compute_expected_latest_items(any_dir)
    )


def test_item_feed_handles_late_and_duplicate_files(
    spark, rough_ride, data_dir, output_dir
):
    assert_same_rows(
        rough_ride(stream_items_xml_feed, "import_files")[1],
        compute_expected_latest_items(data_dir),
    )
    items, invalid_file_ids = read_deliveries(data_dir)
    rejected_df = Output(spark, output_dir).read("rejected_deliveries")
    assert rejected_df.count() == len(invalid_file_ids) + sum(
        not item.accepted for item in items
    )


def test_invoice_is_buffered_until_its_order_arrives(spark, data_dir, output_dir):
    order_date = date(2016, 1, 1)
    write_tables(
        data_dir,
        invoices=[{"invoice_id": 7, "order_id": 1, "invoice_date": date(2016, 1, 31)}],
    )
    assert (
        collect_tuples(
            stream_order_invoice_match(spark, data_dir, output_dir=output_dir)
        )
        == []
    )
    assert get_unmatched_invoices(Output(spark, output_dir)).count() == 1
    append_table_file(
        data_dir,
        "sales_orders",
        [{"order_id": 1, "customer_id": 5, "order_date": order_date}],
    )
    assert collect_tuples(
        stream_order_invoice_match(spark, data_dir, output_dir=output_dir)
    ) == [(1, 7, 5, order_date, 30)]
    assert get_unmatched_invoices(Output(spark, output_dir)).isEmpty()


@pytest.mark.parametrize("batches_taken", [1, 5])
def test_stream_fails_when_checkpoint_does_not_match_output(
    spark, awkward_dir, output_dir, batches_taken
):
    with Output(spark, output_dir).next_version() as txn:
        txn.progress.update(batch_id=batches_taken - 1, stream_id="another")
    with pytest.raises(StreamingQueryException, match="does not belong"):
        stream_monthly_sales(spark, awkward_dir, output_dir)


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, data_dir, output_dir
):
    def append_invoice(invoice_id):
        append_table_file(
            data_dir,
            "invoices",
            [{"invoice_id": invoice_id, "salesperson_person_id": 3}],
        )

    def await_version(version):
        deadline = time.monotonic() + 120
        while (
            Output(spark, output_dir).version < version
            and not stream_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    append_invoice(1)
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_last_sale_per_salesperson,
            spark,
            data_dir,
            output_dir,
            every="100 milliseconds",
        )
        await_version(1)
        append_invoice(2)
        await_version(2)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
    assert collect_tuples(stream_future.result()) == [(3, 2, None, None, 2)]

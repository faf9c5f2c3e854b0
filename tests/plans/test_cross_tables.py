from datetime import date

import pytest
from tallyhouse.plans.purchasing.suppliers import delivery_method_pivot
from tallyhouse.sources.output import Output
from tests.support import assert_same_rows, collect_tuples, write_tables


@pytest.fixture
def chain_dir(tmp_path):
    names = [
        "Toys (Ys, N.)",
        "TOYS (ys, n.) ",
        "Toys (Ur (old town))",
        "Toys head office",
        "Other (Ys, N.)",
    ]
    invoices = [
        (1, date(2016, 12, 5)),
        (1, date(2016, 12, 31)),
        (3, date(2017, 1, 1)),
        (5, date(2017, 2, 1)),
    ]
    return write_tables(
        tmp_path,
        customer_accounts=[
            {"customer_id": key, "customer_name": name}
            for key, name in enumerate(names, start=1)
        ],
        invoices=[
            {"customer_id": key, "invoice_date": day}
            for key, day in [*invoices, (99, date(2017, 3, 1))]
        ],
    )


def test_thousands_of_delivery_methods_are_stored_as_columns(
    spark, tmp_path, output_dir
):
    labels = [f"method {number:04d}" for number in range(4097)]
    orders = [
        {"delivery_method_name": label, "expected_delivery_date": date(2016, 1, 9)}
        for label in labels
    ]
    cells_df = delivery_method_pivot(
        spark, write_tables(tmp_path, purchase_orders=orders), output_dir
    )
    assert Output(spark, output_dir).read("delivery_methods_by_month").columns == [
        "due_month",
        *labels,
    ]
    assert_same_rows(
        cells_df,
        [
            ("01.01.2016", position, label, 1)
            for position, label in enumerate(labels, start=1)
        ],
    )

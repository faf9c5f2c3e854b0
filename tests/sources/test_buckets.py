import pytest

from tallyhouse.registry import get_all_jobs, get_reference_sql
from tallyhouse.sources.buckets import create_bucketed_tables
from tests.support import assert_matches_sql, get_physical_plan, settings

JOBS = get_all_jobs()
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def colocated(spark, small_dir):
    return create_bucketed_tables(spark, small_dir, "colocated", buckets=6)


@pytest.mark.parametrize(
    ("name", "key"),
    [("slow_movers", "invoice_id"), ("customer_mean_line_amount", "order_id")],
)
def test_bucketed_header_line_join_avoids_shuffle(
    spark, small_dir, colocated, name, key
):
    with settings(spark, NO_BROADCAST_CONF):
        assert f"hashpartitioning({key}" in get_physical_plan(
            JOBS[name](spark, small_dir)
        )
        result_df = JOBS[name](spark, colocated)
        assert f"hashpartitioning({key}" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, small_dir, get_reference_sql(JOBS[name]))


def test_skewed_table_is_not_bucketed(spark, awkward_dir, caplog):
    bucketed_source = create_bucketed_tables(spark, awkward_dir, "lopsided", buckets=20)
    assert (
        "`invoice_lines` is left unbucketed" in caplog.text
        and "`invoices`" not in caplog.text
    )
    assert_matches_sql(
        JOBS["slow_movers"](spark, bucketed_source),
        awkward_dir,
        get_reference_sql(JOBS["slow_movers"]),
    )

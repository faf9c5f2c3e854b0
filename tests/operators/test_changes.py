import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.text import name_key
from tallyhouse.operators import changes
from tallyhouse.operators.merge import MergeConflictError, merge
from tests.support import assert_same_rows, create_df, get_physical_plan, settings

STORED_ROWS = [(1, "Ann", 10), (2, "ANN ", None), (7, "Bo", 30), (4, None, 40)]


@pytest.fixture
def table(spark):
    return create_df(spark, "id bigint, name string, days int", STORED_ROWS)


def run_merge(target_df, source_rows, **options):
    source_df = create_df(
        target_df.sparkSession, "sent int, name string, days int", source_rows
    )
    return merge(target_df, source_df, name_key("name"), "id", ["days"], **options)


def test_insert_applies_defaults_only_to_missing_columns(spark, table):
    new_rows_df = changes.generate_rows(
        spark, 2, {"id": F.col("counter") + 8, "days": None}
    )
    result_df = changes.insert_rows(
        table, new_rows_df, defaults={"name": "New", "days": 7}
    )
    assert_same_rows(result_df, [*STORED_ROWS, (8, "New", None), (9, "New", None)])
    assert result_df.dtypes == table.dtypes


def test_next_key_exceeds_existing_keys_and_respects_lower_bound(table):
    assert [
        changes.get_next_key(table, "id", lower_bound) for lower_bound in (None, 3, 20)
    ] == [8, 8, 20]
    assert changes.get_next_key(table.limit(0), "id") == 1


def test_null_condition_neither_deletes_nor_updates(table):
    assert_same_rows(changes.delete_where(table, F.col("days") > 0), [STORED_ROWS[1]])
    updated_df = changes.update_where(
        table,
        F.col("days") < 20,
        {"id": F.col("days"), "days": F.col("id"), "name": "id"},
    )
    assert_same_rows(updated_df, [(10, "id", 1), *STORED_ROWS[1:]])
    assert updated_df.dtypes == table.dtypes


def test_rejects_unknown_columns(table):
    with pytest.raises(ValueError, match="dais"):
        changes.update_where(table, F.lit(True), {"dais": 1})
    with pytest.raises(ValueError, match="dais"):
        changes.insert_rows(table, table.withColumnRenamed("days", "dais"))
    with pytest.raises(ValueError, match="dais"):
        merge(table, table, F.col("name"), "id", ["dais"])


def test_nullifies_only_foreign_keys_to_deleted_parents(spark, table):
    deleted_df = create_df(spark, "key int", [(10,), (10,), (None,)])
    assert_same_rows(
        changes.nullify_references(table, "days", deleted_df, "key"),
        [(1, "Ann", None), *STORED_ROWS[1:]],
    )


def test_latest_source_row_overwrites_all_matches_even_with_null(table):
    result = run_merge(
        table,
        [(2, "ann", None), (1, "Ann", 5), (1, "Cy", 1), (3, "CY ", 2)],
        latest_by=["sent"],
    )
    assert_same_rows(
        result.table(), [(1, "Ann", None), *STORED_ROWS[1:], (8, "CY ", 2)]
    )
    assert result.new_keys == range(8, 9)
    assert_same_rows(
        result.change_log("sent"),
        [
            ("UPDATE", 2, 1, "Ann", None, 1, "Ann", 10),
            ("UPDATE", 2, 2, "ANN ", None, 2, "ANN ", None),
            ("INSERT", 3, 8, "CY ", 2, None, None, None),
        ],
    )


@pytest.mark.parametrize("latest_by", [[], ["sent"]])
def test_null_merge_keys_are_never_matched_or_deduplicated(table, latest_by):
    result = run_merge(table, [(1, None, 1), (2, None, 2)], latest_by=latest_by)
    assert_same_rows(result.table(), [*STORED_ROWS, (8, None, 1), (9, None, 2)])


def test_strict_merge_rejects_duplicate_updates_but_allows_duplicate_inserts(table):
    with pytest.raises(MergeConflictError, match="2 source rows .* 'bo'"):
        run_merge(table, [(1, "Bo", 1), (2, "BO", 1)])
    assert_same_rows(
        run_merge(table, [(1, "Cy", 1)] * 2, first_key=50).changed_rows(),
        [(50, "Cy", 1), (51, "Cy", 1)],
    )


def test_merge_supports_conditional_updates(table):
    result = run_merge(
        table,
        [(1, "Ann", 11), (1, "Bo", 29)],
        update_if=F.col("source.days") > F.col("old.days"),
    )
    assert_same_rows(result.table(), [(1, "Ann", 11), *STORED_ROWS[1:]])
    assert_same_rows(result.changed_rows(), [(1, "Ann", 11)])


def test_merges_small_source_without_shuffling_target(spark, table):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning" not in get_physical_plan(
            run_merge(table, [(1, "Bo", 1)]).table()
        )

import pytest

from tallyhouse.operators.integrity import (
    ColumnSpec,
    TableSpec,
    enforce_all,
    find_violations,
)
from tallyhouse.sources.schemas import ID, INT, TEXT
from tests.support import assert_same_rows, create_df

TABLE_SPECS = [
    TableSpec(
        "pupils",
        (ColumnSpec("pupil_id", ID), ColumnSpec("class_id", ID, references="classes")),
    ),
    TableSpec(
        "classes",
        (
            ColumnSpec("class_id", ID),
            ColumnSpec("name", TEXT, max_length=2, unique=True),
            ColumnSpec("seats", INT, check="seats > 0"),
        ),
    ),
]


@pytest.fixture
def tables(spark):
    classes = [
        (1, 10, "a", 0),
        (2, 10, "b", 1),
        (3, 10, "c", 1),
        (4, 20, "B ", 1),
        (5, 30, "c", None),
    ]
    classes += [(6, None, "abc", 1), (7, 40, None, 1), (8, 50, None, 1)]
    pupils = [(11, 9, 30), (12, 8, 20), (13, 7, None), (14, 6, 99)]
    return {
        "classes": create_df(
            spark, "row bigint, class_id bigint, name string, seats int", classes
        ),
        "pupils": create_df(
            spark, "row bigint, pupil_id bigint, class_id bigint", pupils
        ),
    }


def test_each_violation_is_reported_once_despite_duplicate_rows(tables):
    duplicated_tables = {name: df.union(df) for name, df in tables.items()}
    expected = [(row_id, "primary_key") for row_id in (1, 2, 3)] + [
        (row_id, "unique") for row_id in (2, 3, 4, 5)
    ]
    expected += [(1, "check"), (6, "required"), (6, "length"), (14, "foreign_key")]
    assert_same_rows(
        find_violations(duplicated_tables, TABLE_SPECS, "row").select("row", "rule"),
        expected,
    )


def test_rejection_cascades_to_child_rows_without_blocking_other_rows(tables):
    results = enforce_all(tables, TABLE_SPECS, "row")
    expected_classes = [
        (1, "b", 1, 2, 10),
        (2, "c", None, 5, 30),
        (3, None, 1, 7, 40),
        (4, None, 1, 8, 50),
    ]
    assert_same_rows(results["classes"].table, expected_classes)
    assert_same_rows(results["pupils"].table, [(1, 2, 11, 9), (2, None, 13, 7)])
    rejected_df = (
        results["classes"]
        .rejected.union(results["pupils"].rejected)
        .select("row", "rule")
    )
    class_violations = [
        (1, "check"),
        (3, "primary_key"),
        (4, "unique"),
        (6, "required"),
    ]
    assert_same_rows(
        rejected_df, [*class_violations, (12, "foreign_key"), (14, "foreign_key")]
    )

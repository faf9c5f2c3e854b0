"""Test helpers for building input tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import HadoopFolder
from tallyhouse.sources.schemas import TABLE_SCHEMAS

# Prevent AQE from coalescing a small shuffle into a single partition.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Tables not given as lists of dicts are left empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(folder, name, tables.get(name, []))
    return str(folder)


def append_table_file(folder, table, rows):
    """Append a Parquet file to a table. Columns missing from a row are written as null."""
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    pq.write_table(arrow_table, path / "_arriving")
    (path / "_arriving").rename(path / f"part-{len(list(path.iterdir())):04d}.parquet")


def read_table_rows(folder, table):
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def run_duckdb_sql(folder, sql):
    """Run ``sql`` in DuckDB against the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow so that no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_expression_results(spark, value_type, expression, expected):
    """Assert that ``expression`` evaluates to ``expected[value]`` for each input in the ``value`` column."""
    input_df = create_df(spark, f"value {value_type}", [(value,) for value in expected])
    assert dict(collect_tuples(input_df.select("value", expression))) == expected


def assert_same_rows(actual, expected):
    """Assert that two lists or DataFrames have the same rows, including duplicates, in any order."""
    actual = Counter(actual if isinstance(actual, list) else collect_tuples(actual))
    expected = Counter(
        expected if isinstance(expected, list) else collect_tuples(expected)
    )
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df, folder, sql):
    """Assert that ``df`` matches the DuckDB result of ``sql``.

    Results with double columns are compared with a tolerance, ignoring row order. For other results,
    row order is checked if the outer query has an ORDER BY.
    """
    columns, expected = run_duckdb_sql(folder, sql)
    assert df.columns == columns
    actual = collect_tuples(df)
    if "double" in dict(df.dtypes).values():
        assert sorted(actual) == [
            pytest.approx(row, rel=1e-9, abs=1e-6) for row in sorted(expected)
        ]
        return
    assert_same_rows(actual, expected)
    if "\nORDER BY" in sql:
        assert all(
            left == right for left, right in zip(actual, expected)
        ), "The rows are in another order."


def get_physical_plan(df):
    """Return the physical plan as text. Once ``df`` has been collected, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopped_at_publication(after=0, published=False):
    """Simulate a job crash on the next publish after ``after`` versions have been published.

    The job fails just before that publish, or just after it if ``published`` is true.
    """
    original_publish = HadoopFolder.publish_text
    call_counter = count()

    def publish_with_failure(*args, **kwargs):
        should_fail = next(call_counter) == after
        if published or not should_fail:
            original_publish(*args, **kwargs)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopFolder, "publish_text", publish_with_failure)
        yield

"""Declarative table constraints: report violations, or load only the valid rows.

Parquet doesn't enforce constraints, so they are declared in a ``TableSpec``. Rows are identified by a ``row_id``
column, which needn't be the primary key, since that may itself be null or duplicated.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from graphlib import TopologicalSorter
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.functions.text import name_key
from tallyhouse.operators.joins import lookup_join, with_group_aggregates
from tallyhouse.operators.numbering import number_rows
from tallyhouse.workspace import run_concurrently

# Column holding a loaded row's original key, which later loads use to reference it.
SOURCE_KEY = "source_key"


@dataclass(frozen=True)
class ColumnSpec:
    """A column and its constraints. A null violates only ``required``.

    Uniqueness of strings ignores case and trailing spaces. ``check`` is an SQL condition that must not be
    false, and ``references`` names the parent table of a foreign key.
    """

    name: str
    data_type: DataType
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    check: str | None = None
    references: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Map each foreign key column to its parent table."""
        return {
            column.name: column.references
            for column in self.columns
            if column.references
        }


class StoredTable(NamedTuple):
    """A table's existing rows from earlier loads, and the next key to assign."""

    table: DataFrame
    next_key: int


class LoadResult(NamedTuple):
    """The accepted rows with their new keys, the mapping from ``SOURCE_KEY`` to key, and the rejected rows."""

    table: DataFrame
    keys: DataFrame
    rejected: DataFrame


class _Rule(NamedTuple):
    name: str
    column: str
    expression: Column

    def columns(self) -> list[Column]:
        return [F.lit(self.name).alias("rule"), F.lit(self.column).alias("column_name")]

    def label(self) -> Column:
        return F.struct(*self.columns())


def find_duplicate_rows(rows: DataFrame, value: Column, row_id: str) -> DataFrame:
    """Return the rows that share a non-null ``value`` with a row that has a different ``row_id``."""
    non_null = rows.withColumn("_value", value).filter(F.col("_value").isNotNull())
    flagged = with_group_aggregates(
        non_null,
        ["_value"],
        {"_shared": F.min(row_id) != F.max(row_id)},
        salt_by=row_id,
    )
    return flagged.filter("_shared").drop("_value", "_shared")


def find_violations(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], row_id: str
) -> DataFrame:
    """Return one row of ``table_name``, ``row_id``, ``key``, ``rule`` and ``column_name`` per violation.

    Rules are evaluated independently: all rows with a duplicate key are reported, and an invalid parent row still
    satisfies a foreign key. Exact duplicate rows count once.

    A single scan of each table emits its row-level violations and its key checks: values that must be unique, and
    foreign keys that must exist in a parent. One salted shuffle then evaluates the key checks of all tables.
    """
    primary_keys = {spec.name: spec.key for spec in specs}
    column_ids = defaultdict(count().__next__)

    def build_check(rule: _Rule, condition: Column, group_key: Column) -> Column:
        return F.when(condition, F.struct(*rule.columns(), group_key.alias("_claim")))

    def build_key_check(rule: _Rule, table: str, column: str) -> Column:
        """Suffix the value with a column id, so that values from different columns don't collide."""
        group_key = F.concat(
            rule.expression.cast("string"), F.lit(f"/{column_ids[table, column]}")
        )
        return build_check(rule, rule.expression.isNotNull(), group_key)

    def explode_checks(spec: TableSpec) -> DataFrame:
        checks = [
            build_check(rule, rule.expression, F.lit(None).cast("string"))
            for rule in _row_rules(spec)
        ]
        checks += [
            build_key_check(rule, spec.name, rule.column)
            for rule in _uniqueness_rules(spec)
        ]
        for rule, parent in zip(_foreign_key_rules(spec), spec.foreign_keys.values()):
            checks.append(build_key_check(rule, parent, primary_keys[parent]))
        return (
            tables[spec.name]
            .select(*_identifier_columns(spec, row_id), F.inline(F.array(*checks)))
            .dropna(subset="rule")
        )

    is_foreign_key = F.col("rule") == "foreign_key"
    owner_id = F.when(~is_foreign_key, F.col(row_id))
    owner_bounds = {"_first": F.min(owner_id), "_last": F.max(owner_id)}
    all_checks = with_group_aggregates(
        reduce(DataFrame.union, map(explode_checks, specs)),
        ["_claim"],
        owner_bounds,
        salt_by=row_id,
    )
    is_violated = F.when(is_foreign_key, F.col("_first").isNull()).otherwise(
        F.col("_first") != F.col("_last")
    )
    return (
        all_checks.filter(F.col("_claim").isNull() | is_violated)
        .drop("_claim", *owner_bounds)
        .distinct()
    )


def enforce_all(
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    row_id: str,
    stored: Mapping[str, StoredTable] | None = None,
) -> dict[str, LoadResult]:
    """Run ``enforce`` on several tables, parents before children and independent tables concurrently."""
    specs_by_name, stored = {spec.name: spec for spec in specs}, stored or {}
    sorter = TopologicalSorter(
        {spec.name: spec.foreign_keys.values() for spec in specs}
    )
    sorter.prepare()
    loaded: dict[str, LoadResult] = {}
    while ready := sorter.get_ready():
        tasks = [
            partial(
                enforce,
                tables[name],
                specs_by_name[name],
                row_id,
                loaded,
                stored.get(name),
            )
            for name in ready
        ]
        loaded |= zip(ready, run_concurrently(tables[ready[0]].sparkSession, tasks))
        sorter.done(*ready)
    return loaded


def enforce(
    rows: DataFrame,
    spec: TableSpec,
    row_id: str,
    parents: Mapping[str, LoadResult],
    stored: StoredTable | None = None,
) -> LoadResult:
    """Accept the rows that satisfy every rule, and assign consecutive keys in order of the unique ``row_id``.

    Rules apply in order to the rows that are still valid: row-level rules; primary key and unique constraints, which
    keep the ``stored`` row, or else the lowest ``row_id``; then foreign keys, which must reference a stored or accepted
    parent and are remapped to its new key. Rejected rows are reported as in ``find_violations``, with only their
    first violation.
    """
    is_valid = F.col("_broken").isNull()

    def flag_violation(df: DataFrame, condition: Column, rule: _Rule) -> DataFrame:
        return df.withColumn(
            "_broken", F.coalesce("_broken", F.when(condition, rule.label()))
        )

    first_violation = F.coalesce(
        *[F.when(rule.expression, rule.label()) for rule in _row_rules(spec)]
    )
    checked = rows.withColumns(
        {"_broken": first_violation, SOURCE_KEY: F.col(spec.key)}
    )
    for rule in _uniqueness_rules(spec):
        candidates = checked.filter(is_valid & rule.expression.isNotNull())
        first_rows = candidates.groupBy(rule.expression.alias("_value")).agg(
            F.min(row_id).alias(row_id)
        )
        if stored:
            existing_values = stored.table.withColumn(
                spec.key, F.col(SOURCE_KEY)
            ).select(rule.expression.alias("_value"))
            first_rows = first_rows.join(existing_values, "_value", "left_anti")
        # Join back on the row id to avoid skew from frequent values.
        checked = checked.join(
            first_rows.select(row_id, F.lit(True).alias("_first")), row_id, "left"
        )
        checked = flag_violation(
            checked, rule.expression.isNotNull() & F.col("_first").isNull(), rule
        ).drop("_first")
    for rule in _foreign_key_rules(spec):
        parent = parents[spec.foreign_keys[rule.column]]
        new_key = f"_new_{rule.column}"
        checked = lookup_join(
            checked, parent.keys.toDF(rule.column, new_key), [rule.column]
        )
        checked = flag_violation(
            checked, rule.expression.isNotNull() & F.col(new_key).isNull(), rule
        )

    # Numbering materializes the validation results. Rejected rows sort last, so they don't consume keys.
    checked = number_rows(
        checked,
        [~is_valid, row_id],
        f"_new_{spec.key}",
        stored.next_key if stored else 1,
    ).rows
    new_keys = {name: F.col(f"_new_{name}") for name in (spec.key, *spec.foreign_keys)}
    accepted = (
        checked.filter(is_valid)
        .withColumns(new_keys)
        .select(*spec.schema.names, row_id, SOURCE_KEY)
    )
    return LoadResult(
        table=accepted,
        keys=(accepted.unionByName(stored.table) if stored else accepted).select(
            SOURCE_KEY, spec.key
        ),
        rejected=checked.filter(~is_valid).select(
            *_identifier_columns(spec, row_id), "_broken.*"
        ),
    )


def _identifier_columns(spec: TableSpec, row_id: str) -> list[Column]:
    return [
        F.lit(spec.name).alias("table_name"),
        F.col(row_id),
        F.col(spec.key).alias("key"),
    ]


def _row_rules(spec: TableSpec) -> list[_Rule]:
    """Return the row-level rules, each with the condition that indicates a violation."""
    rules = []
    for column in spec.columns:
        if column.required or column.name == spec.key:
            rules.append(_Rule("required", column.name, F.col(column.name).isNull()))
        if column.max_length is not None:
            rules.append(
                _Rule("length", column.name, F.length(column.name) > column.max_length)
            )
        if column.check:
            rules.append(_Rule("check", column.name, ~F.expr(column.check)))
    return rules


def _uniqueness_rules(spec: TableSpec) -> list[_Rule]:
    """Return the primary key and unique rules, each with the value that must be unique."""
    rules = [_Rule("primary_key", spec.key, F.col(spec.key))]
    for column in spec.columns:
        if column.unique:
            key_func = name_key if isinstance(column.data_type, StringType) else F.col
            rules.append(_Rule("unique", column.name, key_func(column.name)))
    return rules


def _foreign_key_rules(spec: TableSpec) -> list[_Rule]:
    """Return the foreign key rules, each with the value that must exist in the parent table."""
    return [_Rule("foreign_key", column, F.col(column)) for column in spec.foreign_keys]

"""Upsert by business key, with surrogate keys for new rows and a change log."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.changes import get_next_key, validate_column_names
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.ranking import last_per_group
from tallyhouse.workspace import materialize, run_concurrently


class MergeConflictError(ValueError):
    """Raised when multiple source rows would update the same target row."""


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. New keys are already materialized, so they are consistent across all of its views.

    ``images`` has one row per row of the merged table: the ``action`` ('INSERT', 'UPDATE' or null) and the structs
    ``old``, ``new`` and ``source``. ``new_keys`` are the keys assigned to the inserted rows.
    """

    images: DataFrame
    new_keys: range

    def table(self) -> DataFrame:
        return self.images.select("new.*")

    def changed_rows(self) -> DataFrame:
        return self._changes().select("new.*")

    def change_log(self, *source_columns: str) -> DataFrame:
        """Return each affected row's action, ``source_columns``, and every column as ``new_...`` and ``old_...``."""
        columns = self.images.schema["new"].dataType.names
        image_exprs = [
            f"{image}.{quoted(name)} {quoted(f'{image}_{name}')}"
            for image in ("new", "old")
            for name in columns
        ]
        return self._changes().selectExpr(
            "action",
            *[f"source.{quoted(name)}" for name in source_columns],
            *image_exprs,
        )

    def _changes(self) -> DataFrame:
        return self.images.filter(
            F.col("source").isNotNull() & F.col("action").isNotNull()
        )


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Column,
    key: str,
    update: Sequence[str],
    latest_by: Sequence[str] = (),
    update_if: Column | None = None,
    first_key: int | None = None,
) -> MergeResult:
    """Merge ``source`` into ``target``, matching rows where the expression ``on`` is equal and not null.

    Every matched target row takes the ``update`` columns from its source row, including nulls, unless
    ``update_if``, a condition over ``old.*`` and ``source.*``, is given and not true. An unmatched source row is
    inserted with nulls for its missing columns and the next ``key``, which is at least ``first_key``.

    Source rows with the same match key are deduplicated, keeping the latest by ``latest_by``. Without ``latest_by``,
    duplicates raise ``MergeConflictError`` if they match a target row, and are otherwise all inserted.
    """
    validate_column_names(target, update)
    source_rows, first_key = run_concurrently(
        target.sparkSession,
        [
            lambda: _prepare_source_rows(source, on, latest_by),
            lambda: get_next_key(target, key, first_key),
        ],
    )
    # Broadcast a small source so that the target is only scanned, never shuffled.
    hinted_source = broadcast_if_small(source_rows)
    target_rows = target.select(on.alias("_match"), F.struct("*").alias("old"))
    matched_keys = (
        target_rows.select("_match")
        .distinct()
        .join(hinted_source.select("_match").distinct(), "_match", "left_semi")
    )
    if not latest_by:
        _check_merge_conflicts(source_rows, matched_keys)

    unmatched = lookup_join(source_rows, matched_keys, ["_match"], "left_anti")
    new_rows, insert_count = number_rows(
        unmatched, ["_match", "source"], "_key", start=first_key
    )
    new_image = _build_row_image(
        target,
        {name: f"source.{quoted(name)}" for name in source.columns} | {key: "_key"},
    )
    inserts = new_rows.select(
        F.lit("INSERT").alias("action"), new_image.alias("new"), "source"
    )

    is_updated = F.col("source").isNotNull() & (
        F.lit(True) if update_if is None else update_if
    )
    update_exprs = {
        name: f"{'source' if name in update else 'old'}.{quoted(name)}"
        for name in target.columns
    }
    existing = lookup_join(target_rows, hinted_source, ["_match"]).select(
        F.when(is_updated, "UPDATE").alias("action"),
        F.when(is_updated, _build_row_image(target, update_exprs))
        .otherwise(F.col("old"))
        .alias("new"),
        "source",
        "old",
    )
    return MergeResult(
        existing.unionByName(inserts, allowMissingColumns=True),
        range(first_key, first_key + insert_count),
    )


def with_previous_id(df: DataFrame, key: str, first_new_key: int) -> DataFrame:
    """Prepend a ``previous_id`` column: the row's key if it is below ``first_new_key``, otherwise null."""
    return df.select(
        F.when(F.col(key) < first_new_key, F.col(key)).alias("previous_id"), "*"
    )


def _prepare_source_rows(
    source: DataFrame, on: Column, latest_by: Sequence[str]
) -> DataFrame:
    """Materialize the source as ``_match`` and the struct ``source``, deduplicated if ``latest_by`` is given."""
    source_rows = source.select(on.alias("_match"), F.struct("*").alias("source"))
    if latest_by:
        order_by = [f"source.{quoted(name)}" for name in latest_by]
        latest_rows = last_per_group(
            source_rows.filter(F.col("_match").isNotNull()), ["_match"], order_by
        )
        source_rows = latest_rows.union(source_rows.filter(F.col("_match").isNull()))
    return materialize(source_rows)


def _build_row_image(target: DataFrame, column_exprs: Mapping[str, str]) -> Column:
    """Build a struct with the target's schema from the SQL in ``column_exprs``. Unmapped columns are null."""
    fields = ", ".join(column_exprs.get(name, "NULL") for name in target.columns)
    return F.expr(f"struct({fields})").cast(target.schema.toNullable())


def _check_merge_conflicts(source_rows: DataFrame, matched_keys: DataFrame) -> None:
    duplicate_keys = source_rows.groupBy("_match").count().filter(F.col("count") > 1)
    conflict = duplicate_keys.join(matched_keys, "_match", "left_semi").first()
    if conflict:
        raise MergeConflictError(
            f"{conflict['count']} source rows match the target on {conflict['_match']!r}."
        )

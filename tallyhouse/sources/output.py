"""Versioned job output with atomic multi-table commits.

Overwriting Parquet in place loses the old table if the job fails, and cannot update two tables atomically. Instead,
a job writes plain Parquet to new directories under ``data/`` and then commits a small manifest under ``versions/``
that lists each table's current directories and the job's progress. An interrupted run commits nothing. Files are
never overwritten or deleted. Each output directory supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.numbering import range_partition_and_sort
from tallyhouse.operators.ranking import last_per_group
from tallyhouse.sources.filesystem import HadoopFolder
from tallyhouse.workspace import make_temp_path, run_concurrently

# Two-level compaction keeps reads cheap for long-running streams: this many incremental writes are compacted into one
# directory, and this many of those are compacted again. Rows are rewritten at most twice; the initial load never is.
MERGED_FOLDERS = 16

_VERSION = "_version"


class Output:
    """A snapshot of the tables in an output directory at one version (default: latest). Version 0 is empty."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path
        if version is None:
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in self._folder.names("versions")
                ),
                default=0,
            )
        self.version = version
        self._contents = {"tables": {}, "progress": {}}
        if version:
            self._contents = json.loads(
                self._folder.read_text(_get_version_path(version))
            )

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, path: str | None) -> "Output":
        """Open the output at ``path``, or a new temporary output on shared storage if no path is given."""
        return cls(spark, path or make_temp_path(spark, job))

    @property
    def progress(self) -> dict:
        """Job state committed with this version, such as the last processed batch or the next available id."""
        return dict(self._contents["progress"])

    @property
    def tables(self) -> list[str]:
        return sorted(self._contents["tables"])

    def folders(self, table: str) -> list[str]:
        """Return the table's data directories, oldest first."""
        return [
            f"{self.path}/{folder}"
            for folder in _get_entry_folders(self._contents["tables"][table])
        ]

    def read(
        self, table: str, default: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read ``table``, or return ``default`` if it has not been written yet.

        ``where`` is applied at scan time, before upserts are merged, so it must only use columns they never change.
        """
        if table not in self.tables:
            if default is None:
                raise KeyError(
                    f"{self.path} has the tables {self.tables}, but not {table!r}."
                )
            return default
        entry = self._contents["tables"][table]
        if "columns" not in entry:
            raise KeyError(
                f"{table!r} is an export; its files are in {self.folders(table)[0]}."
            )
        base_df = self._scan(entry["folders"], entry["columns"], where)
        if not entry["upserts"]:
            return base_df
        return _apply_upserts(
            base_df, self._latest(entry["upserts"], entry, where), entry["keys"]
        )

    def unused_folders(self) -> list[str]:
        """Return directories referenced only by other versions or left by failed runs, for cleanup between runs."""
        referenced = {folder for table in self.tables for folder in self.folders(table)}
        return sorted(
            {f"{self.path}/data/{name}" for name in self._folder.names("data")}
            - referenced
        )

    @contextmanager
    def next_version(self) -> Iterator["Draft"]:
        """Yield a draft for staging writes. On exit, run them concurrently and commit them atomically."""
        draft = Draft(self, **deepcopy(self._contents))
        yield draft
        run_concurrently(self.spark, draft.writes)
        manifest = {"tables": draft.tables, "progress": draft.progress}
        self._folder.publish_text(
            _get_version_path(self.version + 1),
            json.dumps(manifest),
            draft=f"_draft-{uuid.uuid4().hex}",
        )
        self.version, self._contents = self.version + 1, manifest

    def _latest(
        self, upserts: Sequence[str], entry: Mapping, where: Column | None = None
    ) -> DataFrame:
        versioned_df = self._scan(
            upserts, entry["columns"] | {_VERSION: "integer"}, where
        )
        return last_per_group(versioned_df, entry["keys"], [_VERSION]).drop(_VERSION)

    def _scan(
        self,
        folders: Sequence[str],
        columns: Mapping[str, object],
        where: Column | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(
            {
                "fields": [
                    {"name": name, "type": dtype} for name, dtype in columns.items()
                ]
            }
        )
        df = self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )
        return df if where is None else df.filter(where)


class Draft:
    """Staged changes for the next version of an output. All other tables carry over unchanged."""

    def __init__(self, output: Output, tables: dict, progress: dict):
        self._output = output
        self.tables = tables
        self.progress = progress
        self.writes: list[Callable[[], None]] = []
        self._unwritten: set[str] = set()

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self.tables.pop(table, None)
        self._add(table, df, partition_by)

    def append(self, table: str, df: DataFrame) -> None:
        """Incrementally append ``df`` to an unpartitioned table. Columns missing from either side are null."""
        self._add(table, self._merged_when_due(table, df))

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``df``, replacing committed rows with matching ``keys``. Keys must be unique and non-null in ``df``.

        If ``sort_by`` is given, files are range-partitioned and sorted on those columns to enable data skipping.
        """
        if table in self.tables and not self.tables[table]["keys"]:
            self.tables[table].update(keys=list(keys), additions=0)
        df = self._merged_when_due(table, df)
        self._add(table, range_partition_and_sort(df, sort_by) if sort_by else df)

    def export(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Replace ``name`` with the files that ``write_fn`` writes to a new directory, and return that directory's path."""
        folder = self._schedule(name, write_fn)
        self.tables[name] = {"folders": [folder], "upserts": []}
        return f"{self._output.path}/{folder}"

    def _merged_when_due(self, table: str, df: DataFrame) -> DataFrame:
        """Return ``df``. If compaction is due, merge in the table's latest directories and drop them from the manifest."""
        if table not in self.tables:
            return df
        entry = self.tables[table]
        if not self._unwritten.isdisjoint(_get_entry_folders(entry)):
            return df
        entry["additions"] = entry.get("additions", 0) + 1
        compaction_levels = sum(
            entry["additions"] % MERGED_FOLDERS**level == 0 for level in (1, 2)
        )
        folders = entry["upserts" if entry["keys"] else "folders"]
        folders_to_compact = [
            folders.pop() for _ in range(compaction_levels * (MERGED_FOLDERS - 1))
        ]
        if not folders_to_compact:
            return df
        if entry["keys"]:
            return _apply_upserts(
                self._output._latest(folders_to_compact, entry), df, entry["keys"]
            )
        return self._output._scan(folders_to_compact, entry["columns"]).unionByName(
            df, allowMissingColumns=True
        )

    def _add(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        entry = self.tables.setdefault(
            table, {"folders": [], "upserts": [], "keys": [], "columns": {}}
        )
        entry["columns"] |= {
            field.name: field.dataType.jsonValue() for field in df.schema
        }
        if entry["keys"]:
            df = df.withColumn(_VERSION, F.lit(self._output.version + 1))
        folder = self._schedule(
            table,
            lambda path: df.write.parquet(path, partitionBy=list(partition_by) or None),
        )
        entry["upserts" if entry["keys"] else "folders"].append(folder)

    def _schedule(self, name: str, write_fn: Callable[[str], None]) -> str:
        folder = f"data/{name}-{uuid.uuid4().hex}"
        self._unwritten.add(folder)
        self.writes.append(partial(write_fn, f"{self._output.path}/{folder}"))
        return folder


def _get_version_path(version: int) -> str:
    return f"versions/{version:010d}.json"


def _get_entry_folders(entry: Mapping) -> list[str]:
    return entry["folders"] + entry["upserts"]


def _apply_upserts(
    base_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    unchanged_df = base_df.join(
        updates_df.select(*keys), list(keys), "left_anti"
    ).select(*base_df.columns)
    return unchanged_df.unionByName(updates_df, allowMissingColumns=True)

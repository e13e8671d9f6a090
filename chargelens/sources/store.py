"""Transactional store for job outputs, kept as plain Parquet or CSV under ``<root>/<table>``.

Spark writes to the hidden ``_staging`` directory. A small file in ``_commits`` then records the
job's progress and the renames that publish the new data. Creating that file is the commit point:
a run that fails before it changes nothing, and after it any pending renames are completed the next
time the store is opened. Replaced data moves to ``_retired``; nothing is deleted. The store assumes
a single writer.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chargelens.errors import MissingInputError, WriteError
from chargelens.functions.names import quoted
from chargelens.session import run_concurrently
from chargelens.sources.csv_files import read_csv, write_csv
from chargelens.sources.filesystem import HadoopDirectory
from chargelens.sources.scratch import observe_metrics, new_scratch_path

log = logging.getLogger(__name__)

# Partition column names, or a mapping from partition column name to its SQL expression.
Partitioning = Sequence[str] | Mapping[str, str]

# Maximum concurrent partition writers per task. At this limit, the task sorts its remaining rows.
MAX_OPEN_FILES = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, file format and partitioning."""

    schema: dict
    file_format: str
    partition_by: dict[str, str]


class Snapshot:
    """A store's tables and metadata (``notes``) as of its latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopDirectory(spark, root)
        latest_commit_path = max(self._files.names("_commits/[0-9]*"), default=None)
        commit = (
            json.loads(self._files.read_text(latest_commit_path))
            if latest_commit_path
            else {}
        )
        if latest_commit_path and latest_commit_path.endswith(".pending"):
            self._finish(commit)
        self.number: int = commit.get("number", 0)
        self.notes: dict[str, Any] = commit.get("notes", {})
        self._tables = {
            name: TableLayout(**table)
            for name, table in commit.get("tables", {}).items()
        }

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._tables))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def layout(self, name: str) -> TableLayout:
        """Return the table's storage layout."""
        if name not in self:
            raise MissingInputError(f"{self.root} holds no table named {name}")
        return self._tables[name]

    def path(self, name: str) -> str:
        """Return the table's directory, which external tools can read directly."""
        return f"{self.root}/{name}"

    def partitions(self, name: str) -> list[str]:
        """List the table's partition values."""
        return [
            directory.partition("=")[2]
            for directory in self._files.names(f"{name}/*=*")
        ]

    def read(self, name: str, partitions: Iterable | None = None) -> DataFrame:
        """Read committed rows, optionally from ``partitions`` only, skipping any that are missing."""
        layout = self.layout(name)
        paths = [self.path(name)]
        schema = StructType.fromJson(layout.schema)
        if partitions is not None:
            existing = set(map(str, partitions)).intersection(self.partitions(name))
            paths = [
                f"{self.path(name)}/{directory}"
                for directory in _partition_dirs(layout, existing)
            ]
        if layout.file_format == "csv":
            return read_csv(self.spark, paths, schema, False, basePath=self.path(name))
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path(name))
            .parquet(*paths)
        )
        return df.select(*map(quoted, schema.names))

    def _finish(self, commit: dict) -> None:
        """Apply a commit's renames idempotently and mark it as complete."""
        for source, target in commit["renames"]:
            self._files.move(source, target)
        commit_stem = f"_commits/{commit['number']:010d}"
        self._files.move(f"{commit_stem}.pending", f"{commit_stem}.json")


class Transaction(Snapshot):
    """Stages at most one write per table, visible only after commit. Writes return row counts."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._staging = f"_staging/{uuid.uuid4().hex}"
        self._staged: dict[str, TableLayout] = {}
        self._changed_paths: list[str] = []

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Partitioning = (),
        parquet_options: Mapping[str, str] | None = None,
    ) -> int:
        """Create or overwrite the table with ``df``."""
        if name not in self and self._files.exists(name):
            raise WriteError(
                f"{self.path(name)} was not written by a job, so it is left alone"
            )
        if not isinstance(partition_by, Mapping):
            partition_by = {column: quoted(column) for column in partition_by}
        layout = TableLayout(df.schema.jsonValue(), file_format, dict(partition_by))
        row_count = self._stage(name, layout, df, parquet_options)
        self._changed_paths.append(name)
        return row_count

    def replace_all(
        self, tables: Mapping[str, DataFrame], **write_options: Any
    ) -> dict[str, int]:
        """Create or overwrite several independent tables concurrently."""
        writes = (
            partial(self.replace, name, df, **write_options)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def replace_partitions(self, name: str, df: DataFrame, partitions: Iterable) -> int:
        """Overwrite ``partitions`` with ``df``, which must have no rows for other partitions."""
        row_count = self._stage(name, self.layout(name), df)
        partition_dirs = _partition_dirs(self.layout(name), partitions)
        self._changed_paths.extend(
            [f"{name}/{directory}" for directory in partition_dirs]
        )
        return row_count

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Partitioning = (),
        parquet_options: Mapping[str, str] | None = None,
    ) -> int:
        """Append ``df`` to the table. ``partition_by`` applies only if the table is new."""
        if name not in self:
            return self.replace(name, df, "parquet", partition_by, parquet_options)
        row_count = self._stage(name, self.layout(name), df, parquet_options)
        if row_count:
            pattern = "/".join(
                [name, *"*" * len(self.layout(name).partition_by), "part-*"]
            )
            self._changed_paths.extend(
                HadoopDirectory(self.spark, self.path(self._staging)).names(pattern)
            )
        return row_count

    def commit(self) -> None:
        """Commit all staged writes together with ``notes``."""
        retired_dir = f"_retired/{self.number + 1:010d}"
        renames = []
        for path in self._changed_paths:
            if self._files.exists(path):
                renames.append((path, f"{retired_dir}/{path}"))
            renames.append((f"{self._staging}/{path}", path))
        renames.append((self._staging, f"{retired_dir}/_staging"))
        renames.append(
            (f"_commits/{self.number:010d}.json", f"{retired_dir}/_commit.json")
        )
        tables = self._tables | self._staged
        commit = {
            "number": self.number + 1,
            "notes": self.notes,
            "tables": {name: asdict(layout) for name, layout in tables.items()},
            "renames": renames,
        }
        is_current = Snapshot(self.spark, self.root).number == self.number
        commit_path = f"_commits/{self.number + 1:010d}.pending"
        if not (
            is_current and self._files.create_text(commit_path, json.dumps(commit))
        ):
            raise WriteError(f"Another writer committed to {self.root} first")
        self._finish(commit)
        self._tables = tables

    def _stage(
        self,
        name: str,
        layout: TableLayout,
        df: DataFrame,
        options: Mapping[str, str] | None = None,
    ) -> int:
        path = self.path(f"{self._staging}/{name}")
        partition_cols = {
            column: F.expr(sql) for column, sql in layout.partition_by.items()
        }
        if partition_cols:
            _enable_concurrent_writers(df.sparkSession)
        observed_df, observation = observe_metrics(df.withColumns(partition_cols))
        try:
            if layout.file_format == "csv":
                write_csv(observed_df, path, list(partition_cols))
            else:
                observed_df.write.options(**options or {}).partitionBy(
                    *partition_cols
                ).parquet(path)
        except (PySparkException, Py4JJavaError) as error:
            raise WriteError(f"Could not write {name} to {path}") from error
        self._staged[name] = layout
        log.info("Wrote %d rows for %s", observation.get["rows"], self.path(name))
        return observation.get["rows"]


class Store:
    """A transactional output location. ``root`` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")

    def snapshot(self, timeout_seconds: float = 0) -> Snapshot:
        """Return the latest snapshot. Readers should set a timeout to wait for in-flight commits."""
        deadline = time.monotonic() + timeout_seconds
        root_dir = HadoopDirectory(self.spark, self.root)
        while time.monotonic() < deadline and root_dir.names("_commits/*.pending"):
            time.sleep(0.2)
        return Snapshot(self.spark, self.root)

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows."""
        return self.snapshot().read(name)

    def begin(self) -> Transaction:
        """Begin a transaction that the caller must commit."""
        return Transaction(self.spark, self.root)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and commit it if the block exits without an error."""
        transaction = self.begin()
        yield transaction
        transaction.commit()


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    By default a task first sorts all its rows by partition, buffering an entire input split
    uncompressed. The setting is not restored, since writes in other threads may depend on it.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)


def _partition_dirs(layout: TableLayout, partitions: Iterable) -> list[str]:
    (partition_col,) = layout.partition_by
    return sorted(f"{partition_col}={value}" for value in partitions)

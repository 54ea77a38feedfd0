"""A versioned Parquet table store with atomic multi-table commits.

Spark's ``overwrite`` clears a folder before writing and handles only one table at a time. This store writes
every change to a new folder, then commits a small versioned manifest that lists each table's paths::

    <root>/tables/<table>/store_write=<id>/[ingest_date=<day>/]part-*.parquet
    <root>/versions/<number>.json

Readers use the latest manifest, so they never see writes from a job that fails or is killed before
committing. Nothing is ever deleted, and older versions stay readable.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillgate.functions.text import named
from tillgate.operators.joins import skew_join
from tillgate.operators.ranking import latest_per_key
from tillgate.session import (
    run_concurrently,
    scoped_conf,
    new_scratch_path,
    clone_session,
    create_local_dataframe,
)
from tillgate.sources.files import FileSystemClient

log = logging.getLogger(__name__)

# Tables that have a date column with this name are partitioned by it.
INGEST_DATE = "ingest_date"

_TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_COMMIT_LOCK = threading.Lock()
# Sequence number column that orders a table's upserts.
_CHANGE_NO = "_change_no"
# Per-file overhead dominates a backfill of many days, so use all cores even for little data.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


class MissingTableError(LookupError):
    """A required table has not been loaded."""


class ConcurrentChangeError(RuntimeError):
    """Another job committed to the same table first. Rerun the job to resolve the conflict."""


class Store:
    """Manages the tables under one root folder. ``prefix`` is prepended to every table name."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.prefix = prefix
        self.files = FileSystemClient(spark)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = "") -> Store:
        """Create an empty store in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"), prefix)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of all tables at ``version`` (default: latest). Later commits do not affect it."""
        version = self._newest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self,
            version,
            **json.loads(self.files.read_text(self.manifest_path(version))),
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        get_corrections: (
            Callable[[Mapping[str, int]], Mapping[str, DataFrame]] | None
        ) = None,
    ) -> dict[str, int]:
        """Atomically overwrite the given tables and return their row counts.

        ``get_corrections`` is called with the row counts once all tables are staged. Any tables it returns replace
        their staged versions, which are never visible to readers.
        """
        with self.transaction() as txn:
            counts = txn.replace_all(tables)
            if get_corrections and (corrections := get_corrections(counts)):
                txn.withdraw(*corrections)
                counts |= txn.replace_all(corrections)
            return counts

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the current tables by their full names, in a session isolated from the caller's views."""
        session = clone_session(self.spark)
        snapshot = Store(session, self.root).snapshot()
        for table in snapshot.tables:
            snapshot.read(table).createTempView(table)
        return session.sql(statement)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, unless the block raises or abandons its writes."""
        txn = Transaction(self.snapshot())
        yield txn
        txn.commit()

    def full_name(self, name: str) -> str:
        table = self.prefix + name
        if not _TABLE_NAME.fullmatch(table):
            raise ValueError(
                f"{table!r} is not a table name: use letters, digits and underscores."
            )
        return table

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"

    def data_path(self, path: str) -> str:
        return f"{self.root}/tables/{path}"

    def scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.data_path(paths[0].partition("/")[0])
        )
        return reader.parquet(*map(self.data_path, paths)).select(
            *map(named, schema.names)
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


@dataclass(frozen=True)
class Snapshot:
    """One version of a store: each table's schema, paths and row count, and each stream's last committed batch."""

    store: Store
    version: int
    tables: Mapping[str, dict]
    marks: Mapping[str, Any]

    def __contains__(self, name: str) -> bool:
        return self.store.full_name(name) in self.tables

    def require(self, *names: str) -> None:
        missing = [self.store.full_name(name) for name in names if name not in self]
        if missing:
            raise MissingTableError(
                f"The store at {self.store.root} lacks: {', '.join(missing)}"
            )

    def read(self, name: str) -> DataFrame:
        """Read the table and merge its upserts: the latest upserted row replaces all other rows with its key."""
        entry = self.entry(name)
        base_df = self.store.scan(entry["paths"], self.schema(name))
        if not entry.get("changes"):
            return base_df
        upserts_df = self.store.scan(
            entry["changes"], self.schema(name).add(_CHANGE_NO, "integer")
        )
        latest_df = latest_per_key(upserts_df, entry["key"], [_CHANGE_NO]).drop(
            _CHANGE_NO
        )
        return skew_join(
            base_df, upserts_df.select(*entry["key"]), entry["key"], "anti"
        ).union(latest_df)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.entry(name)["schema"])

    def row_count(self, name: str) -> int:
        """Return the row count, scanning the table only if it has upserts since its last compaction."""
        return (
            self.read(name).count()
            if self.entry(name).get("changes")
            else self.entry(name)["rows"]
        )

    def mark(self, name: str) -> Any:
        return self.marks.get(self.store.full_name(name))

    def entry(self, name: str) -> dict:
        self.require(name)
        return self.tables[self.store.full_name(name)]


@dataclass(frozen=True)
class WriteMetricsSpec:
    """Aggregate metrics to observe during a write. They may use the ``helpers`` columns, which are not stored."""

    figures: dict[str, Column] = field(default_factory=dict)
    helpers: dict[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class StagedTable:
    """Data that is written but not yet committed, with the metrics observed during the write."""

    store: Store
    paths: list[str]
    schema: StructType
    count: int
    figures: Mapping[str, Any]

    def read(self) -> DataFrame:
        return self.store.scan(self.paths, self.schema)


class Transaction:
    """Changes to commit as one version. Each table may be changed once; reads use the ``base`` snapshot."""

    def __init__(self, base: Snapshot) -> None:
        self.base = base
        self.store = base.store
        self._tables: dict[str, dict] = {}
        self._marks: dict[str, Any] = {}

    def stage(
        self, name: str, df: DataFrame, metrics_spec: WriteMetricsSpec | None = None
    ) -> StagedTable:
        """Write rows to a new folder under a table without adding it to the manifest."""
        metrics_spec = metrics_spec or WriteMetricsSpec()
        path = f"{self.store.full_name(name)}/store_write=w{uuid.uuid4().hex}"
        if partition_columns := [
            column
            for column, dtype in df.dtypes
            if (column, dtype) == (INGEST_DATE, "date")
        ]:
            df = df.hint("rebalance", *partition_columns)
        observation = Observation()
        metrics = [
            metric.alias(alias)
            for alias, metric in {
                **metrics_spec.figures,
                "_count": F.count("*"),
            }.items()
        ]
        output_df = (
            df.withColumns(metrics_spec.helpers)
            .observe(observation, *metrics)
            .drop(*metrics_spec.helpers)
        )
        with scoped_conf(
            df.sparkSession, _PARALLEL_WRITE_CONF if partition_columns else {}
        ):
            output_df.write.parquet(
                self.store.data_path(path), partitionBy=partition_columns
            )

        metric_values = dict(observation.get)
        count = metric_values.pop("_count")
        return StagedTable(
            self.store,
            [path] if count else [],
            output_df.schema.toNullable(),
            count,
            metric_values,
        )

    def replace(
        self, name: str, df: DataFrame, metrics_spec: WriteMetricsSpec | None = None
    ) -> StagedTable:
        """Overwrite the table with ``df``."""
        staged = self.stage(name, df, metrics_spec)
        self._set(name, staged.schema, {"paths": staged.paths, "rows": staged.count})
        return staged

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite several tables concurrently and return their row counts."""
        writes = {name: partial(self.replace, name, df) for name, df in tables.items()}
        return {
            name: staged.count
            for name, staged in run_concurrently(self.store.spark, writes).items()
        }

    def append(self, name: str, df: DataFrame) -> StagedTable:
        """Append rows, creating the table if it does not exist. Existing files are not modified."""
        if name not in self.base:
            return self.replace(name, df)
        schema = self._widened_schema(name, df)
        entry = self.base.entry(name)
        staged = self.stage(name, df)
        entry_updates = {
            "paths": entry["paths"] + staged.paths,
            "rows": entry["rows"] + staged.count,
        }
        self._set(name, schema, entry | entry_updates)
        return staged

    def append_new(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        predicate: Column | None = None,
    ) -> StagedTable:
        """Append only the rows whose key is not already in the table, making redelivery idempotent.

        ``predicate`` lets the scan skip files. It must hold for every stored row that matches an incoming key.
        """
        if name in self.base:
            existing_df = self.base.read(name).filter(
                F.lit(True) if predicate is None else predicate
            )
            df = skew_join(
                df, existing_df.select(*key).distinct(), key, "anti", nulls_match=True
            )
        return self.append(name, df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> StagedTable:
        """Upsert rows, replacing all stored rows with the same key. Keys in ``df`` must be unique and non-null.

        Only the incoming rows are written. They are merged on read until the table is overwritten, e.g. by compaction.
        """
        if name not in self.base:
            return self.replace(name, df)
        schema = self._widened_schema(name, df)
        entry = self.base.entry(name)
        change_paths = entry.get("changes", [])
        staged = self.stage(name, df.withColumn(_CHANGE_NO, F.lit(len(change_paths))))
        self._set(
            name,
            schema,
            entry | {"key": list(key), "changes": change_paths + staged.paths},
        )
        return staged

    def mark(self, name: str, value: Any) -> None:
        """Set a small metadata value to commit with the tables, such as a stream's last applied batch."""
        self._marks[self.store.full_name(name)] = value

    def withdraw(self, *names: str) -> None:
        """Discard the pending changes to these tables, so that each can be changed again."""
        for name in names:
            self._tables.pop(self.store.full_name(name), None)

    def abandon(self) -> None:
        """Discard all pending changes."""
        self._tables.clear()
        self._marks.clear()

    def commit(self) -> None:
        """Commit on top of the latest version, preserving concurrent changes to other tables."""
        if not self._tables and not self._marks:
            return
        with _COMMIT_LOCK:
            while not self._publish_after(self.store.snapshot()):
                log.info("Another job published first; trying the next version.")
        for table, entry in self._tables.items():
            log.info(
                "Table %s now has %d rows%s.",
                table,
                entry["rows"],
                ", and upserts" * ("changes" in entry),
            )

    def _publish_after(self, latest: Snapshot) -> bool:
        conflicts = [
            name
            for name in self._tables
            if latest.tables.get(name) != self.base.tables.get(name)
        ]
        conflicts += [
            name
            for name in self._marks
            if latest.marks.get(name) != self.base.marks.get(name)
        ]
        if conflicts:
            raise ConcurrentChangeError(
                f"Changed since version {self.base.version}: {', '.join(conflicts)}"
            )
        manifest = {
            "tables": {**latest.tables, **self._tables},
            "marks": {**latest.marks, **self._marks},
        }
        path = self.store.manifest_path(latest.version + 1)
        return self.store.files.create_text(path, json.dumps(manifest))

    def _set(self, name: str, schema: StructType, entry: dict) -> None:
        table = self.store.full_name(name)
        if table in self._tables:
            raise ValueError(f"Table {table} was already changed in this transaction.")
        entry = entry | {"schema": schema.jsonValue()}
        if entry != self.base.tables.get(table):
            self._tables[table] = entry

    def _widened_schema(self, name: str, df: DataFrame) -> StructType:
        """Return the table's schema with new columns appended. Columns missing from a file are read as null."""
        columns = {column.name: column for column in self.base.schema(name)}
        for column in df.schema.toNullable():
            existing = columns.setdefault(column.name, column)
            if existing.dataType != column.dataType:
                raise ValueError(
                    f"Table {name} has {existing.simpleString()}, not {column.simpleString()}."
                )
        return StructType(list(columns.values()))

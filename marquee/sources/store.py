"""A versioned table store with atomic multi-table commits.

Spark writes every result to a new directory, ``<root>/<table>/<random name>``. One small JSON manifest per
version lists the directories that make up each table. Readers use the latest manifest, so they never see
partial writes, and a job that fails before committing has no effect. Nothing is overwritten or deleted.
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from pathlib import PurePosixPath
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import new_scratch_dir
from marquee.sources.files import FileSystemClient
from marquee.tables import Table

# Compact this many increments of the same level into one, to limit the directories that readers must open.
INCREMENTS_PER_FOLD = 8

_CONCURRENT_WRITES = 8
_PUBLISHING = threading.Lock()
_EMPTY = {"copies": [], "increments": []}


class ConcurrentUpdateError(RuntimeError):
    """Another job modified a table that this update depends on. Nothing from this update was committed."""


class Store:
    """A store for the tables under ``root``.

    Tables that the store has not replaced are read from ``base``, a read-only directory of ``<name>.parquet``.
    Writes from multiple applications are safe only where a rename never overwrites a file, as on HDFS.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._files = FileSystemClient(spark, self.root)
        self._known = {"number": 0, "tables": {}, "notes": {}}
        self._is_pinned = False

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> "Store":
        """Create a store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_dir(spark), base)

    def pinned(self) -> "Store":
        """Return a read-only snapshot of the current version, for consistent reads across tables."""
        snapshot = copy.copy(self)
        snapshot._known, snapshot._is_pinned = self._version(), True
        return snapshot

    def has(self, table: Table) -> bool:
        entry = self._entry(table)
        return entry is not _EMPTY or bool(self._base_paths(table, entry))

    def read(self, table: Table, by: str | None = None) -> DataFrame:
        """Read the table as last committed. ``by`` selects the copy sorted by that column, if there is one."""
        if not self.has(table):
            raise LookupError(f"The store at {self.root} has no table '{table.name}'.")
        return self._load(table, self._entry(table), by)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is missing, as job state is before the first run."""
        return self._load(table, self._entry(table))

    def stamp(self, table: Table, with_increments: bool = True) -> str:
        """Return a version token that changes on overwrite and, if ``with_increments``, on append or merge."""
        return _version_token(
            self._entry(table) | ({} if with_increments else {"increments": []})
        )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that a job committed with its tables, such as its settings or progress."""
        return self._version()["notes"].get(name, default)

    def stream_folder(self, name: str) -> str:
        """Return a streaming job's checkpoint location, which is stored alongside its tables."""
        return f"{self.root}/_streams/{name}"

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Open a transaction whose writes run concurrently and commit atomically if the block succeeds."""
        if self._is_pinned:
            raise ValueError("A pinned view of a store is only for reading.")
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            update = Update(self.pinned(), pool)
            yield update
            tables = {name: future.result() for name, future in update._writes.items()}
        self._publish(tables, update._notes, update._built_on)

    def unused_paths(self) -> list[str]:
        """List old manifests and data directories unused by the latest version, for a retention policy to expire."""
        data_dirs, manifest_paths = (
            self._files.matching(f"{self.root}/{pattern}/*")
            for pattern in ("[!_]*", "_versions")
        )
        latest = self._version()
        referenced = {
            self._version_path(latest["number"]).removeprefix(f"{self.root}/")
        }
        for entry in latest["tables"].values():
            referenced.update(entry["copies"], _folders(entry["increments"]))
        return sorted(
            path
            for path in data_dirs + manifest_paths
            if "/".join(path.split("/")[-2:]) not in referenced
        )

    def _publish(self, tables: dict, notes: dict, expected_entries: dict) -> None:
        """Commit the next version optimistically. If another job commits first, recheck for conflicts and retry."""
        with _PUBLISHING:
            while True:
                latest = self._version()
                if conflicts := [
                    name
                    for name, entry in expected_entries.items()
                    if latest["tables"].get(name, _EMPTY) != entry
                ]:
                    raise ConcurrentUpdateError(
                        f"Another job has changed {', '.join(conflicts)} meanwhile."
                    )
                number = latest["number"] + 1
                manifest = {
                    "number": number,
                    "tables": latest["tables"] | tables,
                    "notes": latest["notes"] | notes,
                }
                if self._files.create_text(
                    self._version_path(number), json.dumps(manifest, indent=1)
                ):
                    return

    def _version_path(self, number: int) -> str:
        return f"{self.root}/_versions/{number:012d}.json"

    def _version(self) -> dict:
        """Return the latest or pinned manifest. The directory is listed only if the cached version has no file."""
        manifest = self._known
        if self._is_pinned:
            return manifest
        number = manifest["number"]
        if not self._files.exists(self._version_path(number)):
            latest_path = self._files.last_matching(f"{self.root}/_versions/*.json")
            number = int(PurePosixPath(latest_path).stem) if latest_path else 0
        while self._files.exists(self._version_path(number + 1)):
            number += 1
        if number > manifest["number"]:
            manifest = self._known = json.loads(
                self._files.read_text(self._version_path(number))
            )
        return manifest

    def _entry(self, table: Table) -> dict:
        return self._version()["tables"].get(table.name, _EMPTY)

    def _base_paths(self, table: Table, entry: dict) -> list[str]:
        """Return the paths of the table's base data outside the store. They are fixed by its first increment."""
        if entry is not _EMPTY:
            return entry["base"]
        path = f"{self.base}/{table.name}.parquet"
        return (
            [path]
            if self.base and FileSystemClient(self.spark, path).exists(path)
            else []
        )

    def _scan(
        self, table: Table, paths: Sequence[str], extra_columns: str = ""
    ) -> DataFrame:
        schema = table.schema + extra_columns
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
            )
        return self.spark.read.format(table.format).schema(schema).load(list(paths))

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _load(self, table: Table, entry: dict, by: str | None = None) -> DataFrame:
        layout_index = [layout[0] for layout in table.layouts].index(by) if by else 0
        folders = (
            entry["copies"][layout_index : layout_index + 1] or entry["copies"][:1]
        )
        base_df = self._scan(
            table, self._paths(folders) or self._base_paths(table, entry)
        )
        if not entry["increments"]:
            return base_df
        increments_df = self._load_increments(table, entry["increments"])
        if not table.key:
            return base_df.unionByName(increments_df)
        unchanged_df = base_df.join(
            increments_df.select(*table.key), list(table.key), "left_anti"
        ).select(base_df.columns)
        return unchanged_df.unionByName(
            increments_df.filter("NOT is_deleted").drop("is_deleted")
        )

    def _load_increments(self, table: Table, increments: list[dict]) -> DataFrame:
        """Return all appended rows or, for a keyed table, each key's rows from its latest increment."""
        paths = self._paths(_folders(increments))
        if not table.key:
            return self._scan(table, paths)
        scans = [self._scan(table, [path], ", is_deleted boolean") for path in paths]
        if len(scans) == 1:
            return scans[0]
        scans_with_age = [
            scan.withColumn("_age", F.lit(age))
            for age, scan in enumerate(reversed(scans))
        ]
        rank = F.rank().over(Window.partitionBy(*table.key).orderBy("_age"))
        return (
            reduce(DataFrame.unionByName, scans_with_age)
            .withColumn("_rank", rank)
            .filter("_rank = 1")
            .drop("_age", "_rank")
        )


class Update:
    """A transaction for one job step. Writes start immediately in the background and are invisible until committed.

    All writes are based on a snapshot of the store taken when the transaction began.
    """

    def __init__(self, store: Store, pool: ThreadPoolExecutor):
        self._store = store
        self._pool = pool
        self._writes: dict[str, Future] = {}
        self._notes: dict[str, Any] = {}
        self._built_on: dict[str, dict] = {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, writing one copy per layout."""
        df = _conform_to_schema(df, table)

        def write_copies() -> dict:
            primary_layout, *other_layouts = table.layouts or [()]
            folder = self._write(table, _cluster_by_range(df, primary_layout))
            written_df = (
                self._store._scan(table, self._store._paths([folder]))
                if other_layouts
                else None
            )
            copies = [folder] + [
                self._write(table, _cluster_by_range(written_df, layout))
                for layout in other_layouts
            ]
            return {"base": [], "copies": copies, "increments": []}

        self._start(table, write_copies)

    def rewrite(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform and overwrite the table. A concurrent write fails the commit, so its rows are never lost."""
        self._built_on[table.name] = self._store._entry(table)
        self.replace(table, transform(self._store.read(table)))

    def filter(self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Like ``rewrite``, for a function that drops rows without a shuffle. Preserves each copy's sort order."""
        entry = self._built_on[table.name] = self._store._entry(table)
        sources = [[path] for path in self._store._paths(entry["copies"])] or [
            self._store._base_paths(table, entry)
        ]

        def write_copies() -> dict:
            copies = [
                self._write(table, filter_fn(self._store._scan(table, paths)))
                for paths in sources
            ]
            return {"base": [], "copies": copies, "increments": []}

        if entry["increments"]:
            self.rewrite(table, filter_fn)
        else:
            self._start(table, write_copies)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table without a key."""
        if table.key:
            raise ValueError(f"'{table.name}' has a key; merge into it instead.")
        self._add_increment(table, _conform_to_schema(df, table))

    def merge(
        self, table: Table, df: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key and delete the rows matching ``deleted_keys``, writing only the changes."""
        if not table.key:
            raise ValueError(f"'{table.name}' has no key; append to it instead.")
        increment_df = _conform_to_schema(df, table).withColumn(
            "is_deleted", F.lit(False)
        )
        if deleted_keys is not None:
            tombstones_df = deleted_keys.select(
                *table.key, F.lit(True).alias("is_deleted")
            )
            increment_df = increment_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
        self._add_increment(table, increment_df)

    def snapshot(self, table: Table, target_table: Table) -> None:
        """Create a shallow clone of the table as ``target_table``. Both share the files, so no data is copied."""
        entry = self._store._entry(table)
        self._start(
            target_table,
            lambda: entry | {"base": self._store._base_paths(table, entry)},
        )

    def note(self, name: str, value: Any) -> None:
        """Set a JSON metadata value to commit with the tables."""
        self._notes[name] = value

    def read(self, table: Table) -> DataFrame:
        """Wait for this update's write to the table, and read the table as it will be committed."""
        return self._store._load(table, self._writes[table.name].result())

    def stamp(self, table: Table) -> str:
        """Wait for this update's write to the table, and return the version token that it will have."""
        return _version_token(self._writes[table.name].result())

    def _add_increment(self, table: Table, df: DataFrame) -> None:
        entry = self._built_on[table.name] = self._store._entry(table)
        sort_columns = table.layouts[0] if table.layouts else ()

        def write_and_compact() -> dict:
            folder = self._write(
                table, df.sortWithinPartitions(*sort_columns) if sort_columns else df
            )
            increments, level = [
                *entry["increments"],
                {"folder": folder, "level": 0},
            ], 0
            while (
                sum(increment["level"] == level for increment in increments)
                >= INCREMENTS_PER_FOLD
            ):
                compacted_df = self._store._load_increments(
                    table, increments[-INCREMENTS_PER_FOLD:]
                )
                folder = self._write(
                    table,
                    (
                        _cluster_by_range(compacted_df, sort_columns)
                        if sort_columns
                        else compacted_df.hint("rebalance")
                    ),
                )
                level += 1
                increments[-INCREMENTS_PER_FOLD:] = [{"folder": folder, "level": level}]
            return {
                "base": self._store._base_paths(table, entry),
                "copies": entry["copies"],
                "increments": increments,
            }

        self._start(table, write_and_compact)

    def _start(self, table: Table, write_fn: Callable[[], dict]) -> None:
        if table.name in self._writes:
            raise ValueError(f"'{table.name}' is already being written by this update.")
        self._writes[table.name] = self._pool.submit(
            inheritable_thread_target(self._store.spark)(write_fn)
        )

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = f"{table.name}/{uuid.uuid4().hex}"
        df.write.format(table.format).options(**dict(table.options)).save(
            f"{self._store.root}/{folder}"
        )
        return folder


def _folders(increments: list[dict]) -> list[str]:
    return [increment["folder"] for increment in increments]


def _version_token(entry: dict) -> str:
    return " ".join(entry["copies"] + _folders(entry["increments"][-1:]))


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select, order and cast the columns to match the table's declared schema."""
    fields = StructType.fromDDL(table.schema).fields
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def _cluster_by_range(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort so each file covers a narrow key range. The source partition ID splits skewed keys."""
    if not sort_columns:
        return df
    return df.repartitionByRange(
        *sort_columns, F.spark_partition_id()
    ).sortWithinPartitions(*sort_columns)

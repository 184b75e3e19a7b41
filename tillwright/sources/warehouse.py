"""A file-based table store with atomic commits.

Each write goes to a new data directory::

    <root>/<table>/business_id=<id>/<random name>/part-*.parquet
    <root>/_published/business_id=<id>/<version>.json

The latest manifest version lists the data directories that make up each table of a business. A commit
creates the next manifest, so if a job fails before committing, readers still see the previous snapshot.
Files are never overwritten or deleted, which also keeps concurrent readers safe.
"""

import json
import os
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.errors import ConcurrentChange, MissingInput
from tillwright.operators.audit import require
from tillwright.operators.leaderboards import top_n_rows_per_group
from tillwright.operators.lookups import join_null_safe
from tillwright.operators.totals import union_by_name
from tillwright.sources import csv_files, files
from tillwright.sources.datasets import Dataset
from tillwright.sources.tables import conform_to_schema

# When a table exceeds this many data directories, the newest ones are compacted.
MAX_DATA_DIRS = 8

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to this many tables or more falls back to a sort-based write.
MAX_CONCURRENT_WRITERS = 4

_publish_lock = threading.Lock()
_conf_lock = threading.Lock()
_active_writes: Counter[SparkSession] = Counter()


@dataclass(frozen=True)
class ManifestEntry:
    """A table's metadata. If ``keys`` is set, rows in later directories supersede earlier rows with the same key."""

    folders: list[str]
    schema: dict
    is_csv: bool = False
    keys: list[str] = field(default_factory=list)
    made_from: str | None = None
    notes: dict[str, int] = field(default_factory=dict)


class Snapshot:
    """A point-in-time view of one business's tables."""

    def __init__(self, warehouse: "Warehouse", tables: Mapping[str, ManifestEntry]):
        self.warehouse = warehouse
        self.tables = dict(tables)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        if name not in self:
            raise MissingInput(
                f"{self.warehouse.root} has no table {name} for business {self.warehouse.business_id}"
            )
        return [
            f"{self.warehouse.root}/{data_dir}"
            for data_dir in self.tables[name].folders
        ]

    def read(self, name: str) -> DataFrame:
        return self._read_from(name, 0)

    def _read_from(self, name: str, start_index: int) -> DataFrame:
        paths = self.paths(name)[start_index:]
        entry = self.tables[name]
        spark = self.warehouse.spark
        schema = StructType.fromJson(entry.schema)
        if entry.is_csv:
            return csv_files.read_csv(spark, paths, schema)
        if entry.keys and len(paths) > 1:
            return _merge_latest_rows(
                [spark.read.schema(schema).parquet(path) for path in paths], entry.keys
            )
        return spark.read.schema(schema).parquet(*paths)

    def is_made_from(self, fingerprint: str | None, *names: str) -> bool:
        """Return whether all these tables were built from inputs with this fingerprint and are unmodified since."""
        return fingerprint is not None and all(
            name in self and self.tables[name].made_from == fingerprint
            for name in names
        )


class Transaction(Snapshot):
    """A set of staged table writes. Reads through the transaction include its uncommitted changes."""

    def __init__(self, base_snapshot: Snapshot, made_from: str | None):
        super().__init__(base_snapshot.warehouse, base_snapshot.tables)
        self._made_from = made_from

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows for validation."""
        self.tables[name] = ManifestEntry(
            [self._write(name, rows)],
            rows.schema.jsonValue(),
            made_from=self._made_from,
        )
        return self.read(name)

    def replace_csv(self, name: str, rows: DataFrame) -> None:
        data_dir = self._new_folder(name)
        csv_files.write_csv(rows, f"{self.warehouse.root}/{data_dir}")
        self.tables[name] = ManifestEntry(
            [data_dir], rows.schema.jsonValue(), is_csv=True, made_from=self._made_from
        )

    def replace_each(
        self,
        rows: DataFrame,
        target_table: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one partitioned write. ``table_columns`` maps each table name to its columns."""
        data_dir = self._new_folder(next(iter(table_columns)))
        with _concurrent_output_writers(rows.sparkSession):
            _create_writer(rows.withColumn("part", target_table)).partitionBy(
                "part"
            ).parquet(f"{self.warehouse.root}/{data_dir}")
        for name, columns in table_columns.items():
            files.make_directory(
                self.warehouse.spark, f"{self.warehouse.root}/{data_dir}/part={name}"
            )
            schema = StructType([rows.schema[column] for column in columns]).jsonValue()
            self.tables[name] = ManifestEntry(
                [f"{data_dir}/part={name}"], schema, made_from=self._made_from
            )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the appended rows as written."""
        return self._add_folder(name, rows, keys=[])

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert one row per key and return the upserted rows as written."""
        return self._add_folder(name, rows, list(keys))

    def compact(self, name: str, start_index: int = 0) -> None:
        """Compact the table's data directories from ``start_index`` onward into one, without changing its rows."""
        compacted_dir = self._write(
            name, self._read_from(name, start_index).hint("rebalance")
        )
        self.tables[name] = replace(
            self.tables[name],
            folders=[*self.tables[name].folders[:start_index], compacted_dir],
        )

    def note(self, name: str, **stats: int) -> None:
        """Store table statistics, such as the row count, in the manifest so that later jobs can avoid a scan."""
        self.tables[name] = replace(self.tables[name], notes=stats)

    def withdraw(self, name: str) -> None:
        """Drop a table from the manifest if it exists. Its data files are not deleted."""
        self.tables.pop(name, None)

    def _add_folder(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        entry = self.tables.get(name, ManifestEntry([], rows.schema.jsonValue()))
        table_schema = StructType.fromJson(entry.schema).simpleString()
        input_schema = rows.schema.simpleString()
        require(
            table_schema == input_schema,
            f"{name} holds {table_schema}, so it cannot take {input_schema}",
        )
        data_dir = self._write(name, rows)
        written_df = self.warehouse.spark.read.schema(rows.schema).parquet(
            f"{self.warehouse.root}/{data_dir}"
        )
        if not (entry.folders and written_df.isEmpty()):
            self.tables[name] = replace(
                entry, folders=[*entry.folders, data_dir], keys=keys, made_from=None
            )
        if len(self.tables[name].folders) > MAX_DATA_DIRS:
            self._merge_newest(name)
        return written_df

    def _merge_newest(self, name: str) -> None:
        """Compact the table's newest data directories.

        An older directory is included only once the newer ones together are at least as large, so small
        batches do not trigger a rewrite of a large base.
        """
        sizes = [
            files.get_total_bytes(self.warehouse.spark, path)
            for path in self.paths(name)
        ]
        start_index = MAX_DATA_DIRS - 1
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        self.compact(name, start_index)

    def _write(self, name: str, rows: DataFrame) -> str:
        data_dir = self._new_folder(name)
        _create_writer(rows).parquet(f"{self.warehouse.root}/{data_dir}")
        return data_dir

    def _new_folder(self, name: str) -> str:
        return f"{name}/business_id={self.warehouse.business_id}/{uuid.uuid4().hex}"


class Warehouse:
    """One business's tables under ``root``. Implements ``TableSource``, so any report can read the loaded tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | os.PathLike | None = None,
        business_id: int = 1,
    ):
        """If ``root`` is omitted, store tables in a temporary directory for the lifetime of the Spark application."""
        self.spark = spark
        self.is_scratch = root is None
        self.root = (
            files.create_temp_directory(spark)
            if root is None
            else os.fspath(root).rstrip("/")
        )
        self.business_id = business_id
        self._last_seen: tuple[int, dict[str, ManifestEntry]] = (0, {})

    def folder(self, name: str) -> str:
        """Return this business's directory under ``name``, for Spark-managed data such as streaming checkpoints."""
        return f"{self.root}/{name}/business_id={self.business_id}"

    def is_same_as(self, other: object) -> bool:
        return isinstance(other, Warehouse) and (other.root, other.business_id) == (
            self.root,
            self.business_id,
        )

    def snapshot(self) -> Snapshot:
        _, tables = self._latest_manifest()
        return Snapshot(self, tables)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def change(self, made_from: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that atomically commits all tables written in the block, unless the block raises.

        ``made_from`` is a fingerprint of the inputs, which lets a restarted job detect that this step is complete.
        """
        base_snapshot = self.snapshot()
        txn = Transaction(base_snapshot, made_from)
        yield txn
        staged_entries = {
            name: txn.tables.get(name) for name in base_snapshot.tables | txn.tables
        }
        changed_entries = {
            name: entry
            for name, entry in staged_entries.items()
            if entry != base_snapshot.tables.get(name)
        }
        while changed_entries and not self._try_publishing(
            base_snapshot, changed_entries
        ):
            continue

    def superseded_folders(self) -> list[str]:
        """Return unreferenced data directories: old table versions and output from rejected or interrupted jobs.

        The warehouse never deletes them. They are safe to delete when no job or reader is running.
        """
        referenced_dirs = {
            data_dir.split("/part=")[0]
            for entry in self.snapshot().tables.values()
            for data_dir in entry.folders
        }
        all_paths = files.glob_paths(
            self.spark, f"{self.folder('*')}/{'[0-9a-f]' * 32}"
        )
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-3:]) not in referenced_dirs
        ]

    def input_table(self, dataset: Dataset) -> DataFrame:
        return conform_to_schema(self.read(dataset.loaded), dataset)

    def input_version(self, dataset: Dataset) -> str:
        return " ".join(self.snapshot().paths(dataset.loaded))

    def _try_publishing(
        self,
        base_snapshot: Snapshot,
        changed_entries: Mapping[str, ManifestEntry | None],
    ) -> bool:
        """Try to commit the next manifest version. Return False if another application committed it first."""
        with _publish_lock:
            version, current_entries = self._latest_manifest()
            conflicts = [
                name
                for name in changed_entries
                if current_entries.get(name) != base_snapshot.tables.get(name)
            ]
            if conflicts:
                raise ConcurrentChange(
                    f"Another job changed {', '.join(conflicts)}; run this one again"
                )
            tables = {
                name: entry
                for name, entry in {**current_entries, **changed_entries}.items()
                if entry
            }
            if not files.create_text(
                self.spark,
                self._manifest_path(version + 1),
                json.dumps(tables, default=vars),
            ):
                return False
            self._last_seen = version + 1, tables
            return True

    def _latest_manifest(self) -> tuple[int, dict[str, ManifestEntry]]:
        """Return the latest manifest's version and entries.

        Versions are contiguous, so an exponential search finds the latest without listing the directory.
        """
        cached_version, tables = self._last_seen
        version, step = cached_version, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > cached_version:
            entries = json.loads(
                files.read_text(self.spark, self._manifest_path(version))
            )
            tables = {name: ManifestEntry(**entry) for name, entry in entries.items()}
            self._last_seen = version, tables
        return version, tables

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder('_published')}/{version:012d}.json"


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression, unless the session configures a codec.

    High-cardinality product IDs and names overflow Parquet's dictionary encoding, and Snappy then needs twice the space.
    """
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per output partition, avoiding the default sort and its spill to disk.

    The setting must not change during a write, so active writes are reference-counted per session and the last
    one resets it. A value already configured on the session is left unchanged.
    """
    with _conf_lock:
        manages_conf = (
            spark in _active_writes or spark.conf.get(_MAX_WRITERS_CONF) == "0"
        )
        if manages_conf:
            spark.conf.set(_MAX_WRITERS_CONF, MAX_CONCURRENT_WRITERS)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _conf_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.set(_MAX_WRITERS_CONF, 0)


def _merge_latest_rows(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge a base DataFrame with its deltas, ordered oldest first, keeping the latest row per key.

    The base is only anti-joined against the delta keys, which Spark broadcasts when they are small enough.
    """
    base_df, *delta_dfs = dfs
    changes_df = union_by_name(
        df.withColumn("_generation", F.lit(generation))
        for generation, df in enumerate(delta_dfs)
    )
    latest_df = top_n_rows_per_group(changes_df, keys, [F.desc("_generation")], 1).drop(
        "_generation", "list_position"
    )
    return union_by_name(
        [
            join_null_safe(base_df, changes_df.select(*keys), keys, "left_anti"),
            latest_df,
        ]
    )

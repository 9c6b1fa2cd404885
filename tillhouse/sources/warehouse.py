"""A warehouse of Parquet tables with atomic, manifest-based commits.

Spark cannot overwrite a Parquet table while reading it, and a failed overwrite loses the table. Every write
therefore goes to a new folder and is committed by a small, versioned JSON manifest listing each table's folders.
Commits are atomic across tables. Only one writer is supported at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import conform_to_schema
from tillhouse.operators.ordering import get_max_value
from tillhouse.runtime import new_scratch_path
from tillhouse.schemas import DIMENSIONS, STAR_SCHEMA, Dimension, Table
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import input_path
from tillhouse.sources.views import refresh_views

_DATA_FOLDER_PATTERN = re.compile("[0-9a-f]{32}")

# When a table has this many trailing small appends, they are compacted into one folder.
_MAX_SMALL_APPENDS = 40
_SMALL_SIZE_THRESHOLD_BYTES = 64 * 2**20


class ConcurrentChangeError(Exception):
    """Raised when another job committed to the warehouse while this transaction was being prepared."""

    def __init__(self, location: str):
        super().__init__(
            f"Another job changed {location} meanwhile; run this one again"
        )


class BatchMarker(NamedTuple):
    """Identifies a streaming micro-batch. Committed with the batch's writes so that replays can be detected."""

    stream: str
    batch_id: int


def _read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    if folders:
        return spark.read.schema(table.ddl).parquet(*folders)
    empty_df = spark.range(0).select(
        *[F.lit(None).alias(column) for column in table.columns]
    )
    return conform_to_schema(empty_df, table).filter(F.lit(False))


def _has_no_rows(spark: SparkSession, folder: str) -> bool:
    """Detect an empty write from its Parquet footer, without a Spark job. An empty DataFrame is written as one file."""
    file_names = Folder(spark, folder).names()
    if len(file_names) != 1:
        return not file_names
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, file_names[0])
    return (
        parquet.ParquetFileReader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getBlocks()
        .isEmpty()
    )


def _basename(folder: str) -> str:
    return folder.rsplit("/", 1)[-1]


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"


class TableReader(ABC):
    """Read access to the tables in a manifest."""

    spark: SparkSession
    location: str

    @abstractmethod
    def _listing(self) -> dict:
        """Return the manifest: ``tables`` and their folders, the streams' last ``batches``, cached ``highest`` ids."""

    def has(self, table: Table) -> bool:
        return table.name in self._listing()["tables"]

    def folders(self, table: Table) -> list[str]:
        """Return the paths of the table's Parquet folders."""
        stored_paths = self._listing()["tables"].get(table.name, {}).get("folders", [])
        return [
            self.location + folder[1:] if folder.startswith("./") else folder
            for folder in stored_paths
        ]

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, empty if it was never written. Later writes do not affect the result."""
        return _read_folders(self.spark, table, self.folders(table))

    def dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: self.read(dimension) for dimension in DIMENSIONS}


class Transaction(TableReader):
    """A set of writes committed atomically. Reads within the transaction see its uncommitted writes."""

    def __init__(
        self, spark: SparkSession, location: str, version: int, manifest: dict
    ):
        self.spark = spark
        self.version = version
        self.location = location
        self._pending = manifest

    def _listing(self) -> dict:
        return self._pending

    def declare(self, table: Table, folders: Sequence[str] = ()) -> None:
        """Register the table over existing Parquet folders, or as an empty table if none are given."""
        # Store paths inside the warehouse relative to its root so that it can be moved or copied.
        root = f"{self.location}/"
        stored_paths = [
            f"./{folder.removeprefix(root)}" if folder.startswith(root) else folder
            for folder in folders
        ]
        self._pending["tables"][table.name] = {
            "schema": table.ddl,
            "folders": stored_paths,
        }

    def start_afresh(self) -> None:
        """Drop all tables and register an empty star schema. Existing data files are not deleted."""
        self._pending["tables"].clear()
        for table in STAR_SCHEMA:
            self.declare(table)

    def highest(self, table: Table, column: str) -> int | None:
        """Return the maximum of an id column. The result is cached so that later calls scan only newer appends."""
        folders = self.folders(table)
        cache_key = f"{table.name}.{column}"
        if not folders:
            return None
        basenames = list(map(_basename, folders))
        cached = self._pending["highest"].get(cache_key)
        scanned_count = (
            basenames.index(cached["through"]) + 1
            if cached and cached["through"] in basenames
            else 0
        )
        cached_max = cached["value"] if scanned_count else None
        incremental_max = get_max_value(
            _read_folders(self.spark, table, folders[scanned_count:]), column
        )
        max_value = max({cached_max, incremental_max} - {None}, default=None)
        self._pending["highest"][cache_key] = {
            "value": max_value,
            "through": basenames[-1],
        }
        return max_value

    def _new_folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}/{uuid.uuid4().hex}"

    def _write(self, table: Table, df: DataFrame, kept: Sequence[str]) -> DataFrame:
        folder = self._new_folder(table)
        conform_to_schema(df, table).write.parquet(folder)
        self.declare(
            table,
            kept if kept and _has_no_rows(self.spark, folder) else [*kept, folder],
        )
        return _read_folders(self.spark, table, [folder])

    def _with_small_appends_folded(self, table: Table) -> list[str]:
        """Return the table's folders, compacting small appends so that the folder count scales with data size."""
        folders = self.folders(table)
        older = folders[:-_MAX_SMALL_APPENDS]
        recent = folders[-_MAX_SMALL_APPENDS:]
        if not older or any(
            Folder(self.spark, folder).size() > _SMALL_SIZE_THRESHOLD_BYTES
            for folder in reversed(recent)
        ):
            return folders
        self.spark.read.parquet(*recent, mergeSchema=True).write.parquet(
            compacted_folder := self._new_folder(table)
        )
        for cached in list(self._pending["highest"].values()):
            if cached["through"] in map(_basename, recent):
                cached["through"] = _basename(older[-1])
        return [*older, compacted_folder]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table and return them as written. An empty DataFrame leaves the data unchanged."""
        return self._write(table, df, kept=self._with_small_appends_folded(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the rows as written. ``df`` may be derived from the same table."""
        return self._write(table, df, kept=())

    def revise(
        self,
        table: Table,
        find_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` copy-on-write, rewriting only the folders in which ``find_affected`` matches rows."""
        folders = self.folders(table)
        folder_col = F.regexp_extract(
            "_metadata.file_path",
            f"/{table.name}/({_DATA_FOLDER_PATTERN.pattern})/[^/]+$",
            1,
        )
        affected_df = find_affected(
            self.read(table).withColumn("folder", folder_col if folders else F.lit(""))
        )
        basenames = {
            folder for (folder,) in affected_df.select("folder").distinct().collect()
        }
        prefix = f"{self.location}/{table.name}/"
        affected = [
            folder
            for folder in folders
            if (_basename(folder) if folder.startswith(prefix) else "") in basenames
        ]
        if affected:
            updated_df = transform(_read_folders(self.spark, table, affected))
            self._write(
                table,
                updated_df,
                kept=[folder for folder in folders if folder not in affected],
            )


class Warehouse(TableReader):
    """The committed tables at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).path
        self._versions = Folder(spark, f"{self.location}/_versions")
        self._latest = (0, {"tables": {}, "batches": {}, "highest": {}})
        if manifest_files := self._versions.names():
            self._load(int(manifest_files[-1].removesuffix(".json")))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open an existing warehouse."""
        warehouse = cls(spark, location)
        if not warehouse.exists():
            raise FileNotFoundError(f"There is no warehouse at {location}")
        return warehouse

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        seed_dir: str | None = None,
        tables: Sequence[Table] = STAR_SCHEMA,
    ) -> Warehouse:
        """Open the warehouse at ``location``, creating it if it does not exist.

        A new warehouse is either empty or seeded with the input tables in ``seed_dir``. Seed tables are read
        in place and are never copied or modified.
        """
        warehouse = cls(spark, location)
        if not warehouse.exists():
            seed_path = seed_dir and Folder(spark, seed_dir).path
            with warehouse.change() as txn:
                for table in tables:
                    txn.declare(
                        table, [input_path(seed_path, table)] if seed_path else []
                    )
        return warehouse

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        seed_dir: str | None = None,
        tables: Sequence[Table] = STAR_SCHEMA,
    ) -> Warehouse:
        """Create a warehouse in the cluster's shared scratch folder, for runs that must not write anywhere else."""
        return cls.create(spark, new_scratch_path(spark, "warehouse"), seed_dir, tables)

    def _load(self, version: int) -> None:
        self._latest = (
            version,
            json.loads(self._versions.read_text(_version_file_name(version))),
        )

    def _catch_up(self) -> tuple[int, dict]:
        while self._versions.has(
            _version_file_name(next_version := self._latest[0] + 1)
        ):
            self._load(next_version)
        return self._latest

    def _listing(self) -> dict:
        return self._catch_up()[1]

    @property
    def version(self) -> int:
        """The number of transactions committed so far."""
        return self._catch_up()[0]

    def exists(self) -> bool:
        return self.version > 0

    def has_applied(self, marker: BatchMarker) -> bool:
        return marker.batch_id <= self._listing()["batches"].get(marker.stream, -1)

    @contextmanager
    def change(
        self, marker: BatchMarker | None = None, follows: int | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits, or aborts if it raises.

        If the writes depend on data read before the block, pass that version as ``follows`` to detect conflicts.
        """
        version, committed_manifest = self._catch_up()
        if follows not in (None, version) or (marker and self.has_applied(marker)):
            raise ConcurrentChangeError(self.location)
        manifest = deepcopy(committed_manifest)
        yield Transaction(self.spark, self.location, version + 1, manifest)
        if marker:
            manifest["batches"][marker.stream] = marker.batch_id
        try:
            self._versions.publish_text(
                _version_file_name(version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentChangeError(self.location) from exc
        old_tables = committed_manifest["tables"]
        new_tables = manifest["tables"]
        refresh_views(
            self,
            [
                name
                for name in old_tables | new_tables
                if old_tables.get(name) != new_tables.get(name)
            ],
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table in a single transaction and return them as written."""
        with self.change() as txn:
            return txn.append(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table in a single transaction and return the rows as written."""
        with self.change() as txn:
            return txn.replace(table, df)

    def unused_folders(self) -> list[str]:
        """List orphaned folders left by overwrites and failed writes. Safe to delete while no job is running."""
        # A job that crashed right after committing leaves the views pointing at the old folders.
        refresh_views(self, self._listing()["tables"])
        in_use = {
            folder
            for table in self._listing()["tables"].values()
            for folder in table["folders"]
        }
        return [
            f"{self.location}/{table}/{name}"
            for table in Folder(self.spark, self.location).names()
            for name in Folder(self.spark, f"{self.location}/{table}").names()
            if _DATA_FOLDER_PATTERN.fullmatch(name)
            and f"./{table}/{name}" not in in_use
        ]

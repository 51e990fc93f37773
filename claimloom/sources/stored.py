"""File-based output tables that stay consistent across reruns and crashes.

Each write goes to a new folder and becomes visible only once a small commit file references it. Readers
therefore see either the old or the new data, never a partial write, and a batch ID is committed atomically
with its rows. Data written by an earlier run is never overwritten or deleted.
"""

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.frames import null_safe_semi_join, union_by_name
from claimloom.operators.ranking import dedupe_by_key
from claimloom.sources.extracts import read_extract, write_extract
from claimloom.sources.files import Location, UniqueDirectory
from claimloom.sources.scratch import create_scratch_dir

# Tiered compaction: this many folders in one tier are merged into one folder in the next. A table of n batches
# therefore has O(log n) folders, and each row is rewritten O(log n) times.
_FOLDERS_PER_TIER = 8
# Only recent batches can be replayed, so a commit tracks at most this many batch IDs.
_REMEMBERED_BATCHES = 64
_HAND_OFF_MARK = "_hand_off.json"


class StoredTable:
    """A single-writer output table. If ``key`` is given, added rows are upserted on that key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark, self.path = spark, path
        self._version = self._latest_version()
        self._state = {"key": list(key), "folders": [], "tiers": {}, "batches": {}}
        self._written: list[UniqueDirectory] = []
        if self.exists:
            self._state |= json.loads(self._commit_file(self._version).read_text())

    @property
    def exists(self) -> bool:
        return self._version > 0

    @property
    def key(self) -> list[str]:
        return self._state["key"]

    @property
    def batches(self) -> list[str]:
        """IDs of the most recent batches, oldest first."""
        return list(self._state["batches"])

    @property
    def folders(self) -> list[str]:
        """Folders that hold the current rows."""
        return [f"{self.path}/{folder}" for folder in self._state["folders"]]

    @property
    def superseded_folders(self) -> list[str]:
        """Folders a retention job can expire, as neither readers nor a replay of the last batch need them."""
        retained = {
            "_commits",
            *self._state["folders"],
            *list(self._state["batches"].values())[-1:],
        }
        return [
            f"{self.path}/{name}"
            for name in Location(self.spark, self.path).names()
            if name not in retained
        ]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``keys`` on all of its columns."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._latest(self._state["folders"], keys)

    def read_batch(self, batch: str) -> DataFrame:
        return self._load([self._state["batches"][batch]])

    def declare(self, schema: StructType) -> "StoredTable":
        """Create an empty table with ``schema`` if the table does not exist."""
        if not self.exists:
            self._commit(schema=schema.jsonValue())
        return self

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        return self._write(rows, kept=[])

    def add(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Append or upsert ``rows`` and return them as stored.

        Idempotent per ``batch``: replaying a tracked batch returns its original rows without writing.
        """
        if batch in self._state["batches"]:
            return self.read_batch(batch)
        self._merge_full_tiers()
        return self._write(rows, self._state["folders"], batch)

    def remove_own_superseded(self) -> None:
        """Delete the folders written by this instance that no longer hold current rows."""
        superseded = [
            folder for folder in self._written if folder.path not in self.folders
        ]
        for folder in superseded:
            folder.remove()
            self._written.remove(folder)

    def _merge_full_tiers(self) -> None:
        while len(folders := self._state["folders"]) >= _FOLDERS_PER_TIER:
            older, newest = folders[:-_FOLDERS_PER_TIER], folders[-_FOLDERS_PER_TIER:]
            tiers = {self._state["tiers"].get(folder, 0) for folder in newest}
            if len(tiers) > 1:
                return
            self._write(self._latest(newest), older, tier=tiers.pop() + 1)

    def _write(
        self, rows: DataFrame, kept: list[str], batch: str | None = None, tier: int = 0
    ) -> DataFrame:
        folder = UniqueDirectory(
            self.spark, self.path, prefix=f"{self._version + 1:08d}"
        )
        rows.write.parquet(folder.path)
        self._written.append(folder)
        tiers = {name: self._state["tiers"].get(name, 0) for name in kept} | {
            folder.name: tier
        }
        batches = self._state["batches"] | (
            {} if batch is None else {batch: folder.name}
        )
        recent_batches = dict(list(batches.items())[-_REMEMBERED_BATCHES:])
        self._commit(
            schema=rows.schema.jsonValue(),
            folders=list(tiers),
            tiers=tiers,
            batches=recent_batches,
        )
        return self._load([folder.name])

    def _commit(self, **changes) -> None:
        state = self._state | changes
        self._commit_file(self._version + 1).create_text(json.dumps(state))
        self._version, self._state = self._version + 1, state

    def _latest(self, folders: list[str], keys: DataFrame | None = None) -> DataFrame:
        needs_dedupe = bool(self.key) and len(folders) > 1
        if needs_dedupe:
            rows = union_by_name(
                self._load([name]).withColumn("_age", F.lit(-i))
                for i, name in enumerate(folders)
            )
        else:
            rows = self._load(folders)
        if keys is not None:
            rows = null_safe_semi_join(rows, keys)
        return (
            dedupe_by_key(rows, self.key, "_age").drop("_age") if needs_dedupe else rows
        )

    def _load(self, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:08d}.json")

    def _latest_version(self) -> int:
        """Find the latest commit by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


class OutputFolder:
    """The folder that a job writes its tables to. Defaults to a scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_dir(spark)

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", key)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table, or of an export written by ``hand_off``."""
        marker_file = Location(self.spark, f"{self.path}/{name}/{_HAND_OFF_MARK}")
        if not marker_file.exists():
            return self.table(name).read()
        metadata = json.loads(marker_file.read_text())
        schema = StructType.fromJson(metadata["schema"])
        return read_extract(
            self.spark, f"{self.path}/{name}", schema, metadata["format"], lineSep="\n"
        )

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return it as read back from storage."""
        return self.table(name).replace(rows)

    def hand_off(
        self, name: str, rows: DataFrame, file_format: str = "csv"
    ) -> DataFrame:
        """Export ``rows`` to the folder ``name`` as plain files for external tools, and return them as stored.

        The new files are fully staged before they replace the previous export, which is moved to
        ``_archive``. If the folder exists but is not an earlier export, it is left untouched and
        ``FileExistsError`` is raised.
        """
        target = Location(self.spark, f"{self.path}/{name}")
        if target.exists() and _HAND_OFF_MARK not in target.names():
            raise FileExistsError(f"{target.path} exists and is not a hand-off")
        staging_dir = Location(self.spark, f"{self.path}/_archive/{name}/{uuid4().hex}")
        write_extract(rows, staging_dir.path, file_format)
        metadata = {"format": file_format, "schema": rows.schema.jsonValue()}
        Location(self.spark, f"{staging_dir.path}/{_HAND_OFF_MARK}").create_text(
            json.dumps(metadata)
        )
        if target.exists():
            target.move_to(
                f"{self.path}/_archive/{name}/{target.modified}-{uuid4().hex[:8]}"
            )
        staging_dir.move_to(target.path)
        return self.read(name)

    def publish_all(
        self,
        tables: Mapping[str, DataFrame],
        hand_offs: Mapping[str, str] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables as concurrent Spark jobs. ``hand_offs`` maps those to export to a file format."""
        writers = {
            name: partial(self.hand_off, file_format=fmt)
            for name, fmt in (hand_offs or {}).items()
        }
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(
                        writers.get(name, self.publish)
                    ),
                    name,
                    rows,
                )
                for name, rows in tables.items()
            }
            return {name: future.result() for name, future in futures.items()}


def check_row_count(label: str, stored_rows: DataFrame, expected: int) -> None:
    """Raise if the stored row count differs from ``expected``, meaning rows were lost or duplicated."""
    if (actual := stored_rows.count()) != expected:
        raise RuntimeError(
            f"{label}: {actual} rows were stored, but {expected} were read"
        )

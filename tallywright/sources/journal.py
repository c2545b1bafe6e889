"""Atomic commits for incremental jobs that build on previously stored state.

Parquet tables cannot be updated in place, and a job may fail between two writes. A run therefore writes only new
folders, then commits by publishing a small manifest: the folders that now make up each table, and the job's
progress. Output from an interrupted run is not listed in any manifest and is never read.
"""

import json
import uuid
from collections.abc import Callable
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.types import IntegralType, StructType

from tallywright.operators.joins import is_broadcastable, union_all
from tallywright.session import map_concurrently, resolve_store_dir
from tallywright.sources import files

KEYS_PER_RANGE = 2**22
MAX_KEY_RANGES = 1024
HASHED_KEY_RANGES = 64
MAX_RANGES_PER_TASK = 64
MAX_APPENDED_FOLDERS = 64


class JournalStore:
    """A set of tables updated atomically by each run. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, store_dir: str | None, name: str):
        self.spark = spark
        self.root = f"{resolve_store_dir(spark, store_dir)}/{name}"
        manifest_files = files.list_names(spark, f"{self.root}/_runs", "*.json")
        manifest = (
            json.loads(
                files.read_text(spark, f"{self.root}/_runs/{manifest_files[-1]}")
            )
            if manifest_files
            else {}
        )
        self.run: int = manifest.get("run", 0) + 1
        self.progress: dict = manifest.get("progress", {})
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._schemas: dict[str, dict] = manifest.get("schemas", {})
        self._unwritten: dict[str, list[DataFrame]] = {}

    def holds(self, name: str) -> bool:
        """Return whether the table was created by this run or an earlier one."""
        return name in self._schemas

    def folders(self, name: str) -> list[str]:
        """Return the paths of the Parquet folders that make up a table."""
        return [f"{self.root}/{folder}" for folder in self._folders.get(name, [])]

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table, including this run's uncommitted changes."""
        folders = self._folders[name]
        pending_dfs = self._unwritten.get(name, [])
        if pending_dfs and not folders:
            return union_all(pending_dfs)
        return union_all([self._scan(name, folders), *pending_dfs])

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table."""
        self._schemas.setdefault(name, df.schema.jsonValue())
        self._folders.setdefault(name, [])
        self._unwritten.setdefault(name, []).append(df)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, which may be derived from the table's previous contents."""
        self._schemas[name] = df.schema.jsonValue()
        self._folders[name] = []
        self._unwritten[name] = [df]

    def upsert(
        self,
        name: str,
        changes_df: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes_df`` into a table, rewriting only the affected key-range partitions.

        ``merge_fn`` reduces the union of stored rows and changes to one row per key. An upserted table
        must not be modified in any other way.
        """
        key_range = _key_range(changes_df, key)
        affected_partitions = {
            f"key_range={row[0]}"
            for row in changes_df.select(key_range).distinct().collect()
        }
        folders = self._folders.get(name, [])
        stale_folders = [
            folder for folder in folders if basename(folder) in affected_partitions
        ]
        merged_df = merge_fn(
            union_all([self._scan(name, stale_folders), changes_df])
            if self.holds(name)
            else changes_df
        )

        output_folder = self._new_folder(name)
        output_df = merged_df.withColumn("key_range", key_range)
        # For a large table, each task has enough rows to write one file per range, so the shuffle is skipped.
        if len(affected_partitions) > MAX_RANGES_PER_TASK or (
            len(affected_partitions) > 1 and is_broadcastable(merged_df)
        ):
            output_df = output_df.hint("rebalance", "key_range")
        output_df.write.options(**files.PARQUET_WRITE_OPTIONS).parquet(
            f"{self.root}/{output_folder}", partitionBy="key_range"
        )
        written_partitions = files.list_names(
            self.spark, f"{self.root}/{output_folder}", "key_range=*"
        )
        retained_folders = [
            folder for folder in folders if basename(folder) not in affected_partitions
        ]
        self._folders[name] = retained_folders + [
            f"{output_folder}/{partition}" for partition in written_partitions
        ]
        self._schemas[name] = merged_df.schema.jsonValue()

    def clear(self) -> None:
        """Reset all tables and progress. Files from earlier runs remain on disk but are no longer read."""
        self.progress, self._folders, self._schemas, self._unwritten = {}, {}, {}, {}

    def flush(self) -> None:
        """Write this run's pending changes, so that later steps read them instead of recomputing them."""
        self._folders |= map_concurrently(self.spark, self._write, self._unwritten)
        self._unwritten = {}

    def commit(self, **progress) -> None:
        """Commit the run, atomically publishing all of its changes together with the given progress."""
        self.flush()
        self.progress |= progress
        manifest = dict(
            run=self.run,
            progress=self.progress,
            folders=self._folders,
            schemas=self._schemas,
        )
        files.publish_text(
            self.spark, f"{self.root}/_runs/{self.run:010d}.json", json.dumps(manifest)
        )
        self.run += 1

    def _write(self, name: str) -> list[str]:
        retained_folders = self._folders[name]
        pending_dfs = self._unwritten[name]
        output_folder = self._new_folder(name)
        if len(retained_folders) >= MAX_APPENDED_FOLDERS:
            # Streams append one folder per batch, so periodically compact the smaller half together with the new rows.
            folders_by_size = sorted(
                retained_folders,
                key=lambda folder: files.size(self.spark, f"{self.root}/{folder}"),
            )
            midpoint = len(folders_by_size) // 2
            retained_folders = folders_by_size[midpoint:]
            pending_dfs = [self._scan(name, folders_by_size[:midpoint]), *pending_dfs]
        union_all(pending_dfs).write.options(**files.PARQUET_WRITE_OPTIONS).parquet(
            f"{self.root}/{output_folder}"
        )
        return [*retained_folders, output_folder]

    def _new_folder(self, name: str) -> str:
        return f"{name}/run-{self.run}-{uuid.uuid4().hex[:12]}"

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._schemas[name]))
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders])


def _key_range(df: DataFrame, key: str) -> Column:
    """Range-partition integer keys, since changes cluster on recent ids, and hash-partition all other keys."""
    if not isinstance(df.schema[key].dataType, IntegralType):
        return pmod(xxhash64(key), HASHED_KEY_RANGES)
    return expr(f"pmod(zeroifnull(`{key}`) DIV {KEYS_PER_RANGE}, {MAX_KEY_RANGES})")

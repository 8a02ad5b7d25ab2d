"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable, and is impossible while
the job reads from it. Each write therefore goes to a new directory and is committed by a numbered manifest,
written last, that lists the table's directories. An interrupted write leaves the table unchanged. Only one
writer at a time is supported.

A superseded directory is retained for a set number of further writes, for readers that still use it. It is then
deleted if this process wrote it. Directories from earlier runs are only hidden from Parquet readers, and left
to the storage retention policy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandgrid.functions import clock
from demandgrid.sources.files import StoragePath, ManagedFolder
from demandgrid.sources.sizing import estimate_task_count

_PARTITION_COL = "part"
_DEFAULT_PARTITION = "all"

# Use Hive-style partition names so that Parquet readers descend into the write directories.
_WRITE_DIR_PREFIX = "write="

_written_in_this_run: dict[str, ManagedFolder] = {}


class PartitionedTable:
    """A table at ``path`` whose partitions can be overwritten independently.

    ``part_by`` computes each row's partition value. Values become directory names, so they should be dates,
    numbers or other path-safe strings. A DataFrame read from the table stays valid for ``grace`` further writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part_by: Column | None = None,
        grace: int = 3,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._root = StoragePath(spark, path)
        self._versions = self._root / "_versions"
        self._part_by, self._grace = part_by, grace
        self._last_seen: dict = {"version": 0, "parts": {}, "batch": None}

    @property
    def path(self) -> str:
        return self._root.uri

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._contents()["version"] > 0

    def labels(self) -> list[str]:
        return sorted(self._contents()["parts"])

    def last_batch(self) -> str | None:
        """Return the most recently committed ``batch`` key, which streams use to detect replays."""
        return self._contents()["batch"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that was never written reads as empty."""
        partition_dirs = self._contents()["parts"]
        selected = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        if not selected:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        paths = [
            f"{self.path}/{partition_dirs[partition]}" for partition in sorted(selected)
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def overwrite(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the whole table."""
        manifest = self._contents()
        self._commit(manifest, self._write(df), batch)

    def replace_parts(
        self, df: DataFrame, clear: Iterable[str] = (), batch: str | None = None
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their values. Drop any others listed in ``clear``."""
        manifest = self._contents()
        written_dirs = self._write(df)
        self._commit(
            manifest,
            _exclude_partitions(manifest["parts"], clear) | written_dirs,
            batch,
        )
        return sorted(written_dirs)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Rewrite only the partitions present in ``df`` with the result of ``merge_fn(existing_df, df)``."""
        affected_partitions = [_DEFAULT_PARTITION]
        if self._part_by is not None and self.exists():
            partitions_df = df.select(self._part_by.alias(_PARTITION_COL)).distinct()
            affected_partitions = [
                value
                for (value,) in partitions_df.select(
                    F.col(_PARTITION_COL).cast("string")
                ).collect()
            ]
        self.replace_parts(
            merge_fn(self.read(affected_partitions), df),
            clear=affected_partitions,
            batch=batch,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""

        def replace_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            if num_tasks := estimate_task_count(existing_df, updates_df):
                existing_df = existing_df.repartition(num_tasks, *keys)
                updates_df = updates_df.repartition(num_tasks, *keys)
            return existing_df.join(updates_df, list(keys), "anti").unionByName(
                updates_df
            )

        self.merge(self._typed(df), replace_by_key)

    def append(self, df: DataFrame) -> str:
        """Append ``df`` as a new partition and return its name. Only for tables without ``part_by``."""
        manifest = self._contents()
        write_dir = self._write(df)[_DEFAULT_PARTITION]
        self._commit(manifest, manifest["parts"] | {write_dir: write_dir})
        return write_dir

    def forget(self, partitions: Iterable[str]) -> None:
        """Drop the given partitions from the table."""
        manifest = self._contents()
        self._commit(manifest, _exclude_partitions(manifest["parts"], partitions))

    def unused_folders(self) -> list[str]:
        """List directories left by superseded or interrupted writes, for a retention policy to clean up."""
        active_dirs = {
            path.partition("/")[0] for path in self._contents()["parts"].values()
        }
        write_dirs = [
            name
            for name in self._root.names(hidden=True)
            if name.lstrip(".").startswith(_WRITE_DIR_PREFIX)
        ]
        return [f"{self.path}/{name}" for name in write_dirs if name not in active_dirs]

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _write(self, df: DataFrame) -> dict[str, str]:
        write_dir = ManagedFolder(
            self.spark,
            self.path,
            f"{_WRITE_DIR_PREFIX}{self._contents()['version'] + 1}",
        )
        _written_in_this_run[write_dir.name] = write_dir
        if self._part_by is None:
            self._typed(df).write.parquet(write_dir.uri)
            return {_DEFAULT_PARTITION: write_dir.name}
        self._typed(df).withColumn(_PARTITION_COL, self._part_by).write.partitionBy(
            _PARTITION_COL
        ).parquet(write_dir.uri)
        partition_dirs = {
            name.removeprefix(f"{_PARTITION_COL}="): f"{write_dir.name}/{name}"
            for name in write_dir.names()
        }
        if not partition_dirs:
            _written_in_this_run.pop(write_dir.name).remove()
        return partition_dirs

    def _contents(self) -> dict:
        """Return the latest manifest. Once one is cached, probe for the next version instead of listing again."""
        manifest = self._last_seen
        version = manifest["version"] or max(
            (int(name.partition(".")[0]) for name in self._versions.names()), default=0
        )
        while version and self._version_file(version + 1).exists():
            version += 1
        if version > manifest["version"]:
            manifest = self._last_seen = json.loads(
                self._version_file(version).read_text()
            )
        return manifest

    def _commit(
        self,
        base_manifest: dict,
        partition_dirs: dict[str, str],
        batch: str | None = None,
    ) -> None:
        """Write the next manifest. Fails if a concurrent writer has already committed that version."""
        manifest = {
            "version": base_manifest["version"] + 1,
            "parts": partition_dirs,
            "batch": batch or base_manifest["batch"],
        }
        self._version_file(manifest["version"]).write_text(json.dumps(manifest))
        self._last_seen = manifest
        self._retire(manifest["version"] - self._grace - 1)

    def _retire(self, version: int) -> None:
        """Delete or hide the directories last referenced by ``version``."""
        if version < 1:
            return
        partition_dirs, next_partition_dirs = (
            json.loads(self._version_file(n).read_text())["parts"]
            for n in (version, version + 1)
        )
        active_paths = set(next_partition_dirs.values())
        active_write_dirs = {path.partition("/")[0] for path in active_paths}
        superseded = (
            path.partition("/")[::2]
            for path in set(partition_dirs.values()) - active_paths
        )
        for write_dir, subdir in {
            (write_dir, subdir if write_dir in active_write_dirs else "")
            for write_dir, subdir in superseded
        }:
            if write_dir not in _written_in_this_run:
                (self._root / write_dir / subdir).hide()
            elif subdir:
                _written_in_this_run[write_dir].remove_inside(subdir)
            else:
                _written_in_this_run.pop(write_dir).remove()

    def _version_file(self, version: int) -> StoragePath:
        return self._versions / f"{version:010d}.json"


class OutputTable(PartitionedTable):
    """A job output table with no grace period, so ``spark.read.parquet`` can read it directly between writes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part_by: Column | None = None
    ):
        super().__init__(spark, path, schema, part_by, grace=0)


def write_output(df: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    """Overwrite the :class:`OutputTable` at ``path`` and return its new contents."""
    table = OutputTable(df.sparkSession, path, schema or df.schema.simpleString())
    table.overwrite(df)
    return table.read()


def month_partition(time_col: str = "pickup_hour") -> Column:
    """Return an expression that partitions by calendar month."""
    return clock.month_start(time_col).cast("date")


def read_input(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job input stored as a :class:`PartitionedTable` or plain Parquet. The input must exist."""
    table = PartitionedTable(spark, path, schema)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(schema).parquet(str(path)).to(table.schema)
    )


def _exclude_partitions(
    partition_dirs: dict[str, str], excluded: Iterable[str]
) -> dict[str, str]:
    return {
        partition: partition_dirs[partition]
        for partition in partition_dirs.keys() - set(excluded)
    }

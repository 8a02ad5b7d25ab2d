"""Original and current snapshots of the training outputs used by monitoring and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgrid import schemas
from demandgrid.sources.table import PartitionedTable


class SnapshotStore:
    """Stores the first snapshot permanently, alongside the latest one."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._folder = folder
        self.original = PartitionedTable(spark, f"{folder}/original", schema)
        self.current = PartitionedTable(spark, f"{folder}/current", schema)

    def save(self, df: DataFrame) -> None:
        """Overwrite the current snapshot, first writing the original if it does not exist."""
        if not self.original.exists():
            self.original.overwrite(df)
            df = self.original.read()
        self.current.overwrite(df)

    def read(self) -> DataFrame:
        """Return the current snapshot, falling back to the original."""
        for table in (self.current, self.original):
            if table.exists():
                return table.read()
        raise FileNotFoundError(f"no snapshot has been saved in {self._folder}")


def open_baseline_snapshots(spark: SparkSession, folder: str) -> SnapshotStore:
    """Open the store of citywide hourly statistics used as the drift baseline."""
    return SnapshotStore(spark, f"{folder}/baseline", schemas.BASELINE)


def open_profile_snapshots(spark: SparkSession, folder: str) -> SnapshotStore:
    """Open the store of typical demand per zone and hour of day."""
    return SnapshotStore(spark, f"{folder}/profile", schemas.PROFILE)

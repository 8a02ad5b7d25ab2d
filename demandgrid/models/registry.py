"""Model registry: the run log, registered model versions and their snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.models.catalog import MAX_CACHED_VERSIONS, resolve_version
from demandgrid.models.forecaster import Forecaster
from demandgrid.operators import runs as run_reports
from demandgrid.session import create_small_df
from demandgrid.sources.snapshots import open_baseline_snapshots, open_profile_snapshots
from demandgrid.sources.table import PartitionedTable

# Run tag that holds the saved model's path, relative to the registry folder.
ARTIFACTS = "artifacts"

_RUN_LOG_PARTS = 8


@dataclass(frozen=True)
class Run:
    """A single record in the run log."""

    run_id: str
    model_name: str
    run_name: str | None
    start_time: datetime
    tags: dict[str, str]
    params: dict[str, str]
    metrics: dict[str, float | None]


class ModelRegistry:
    """Stores training runs, model versions, artifacts and snapshots under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.runs = PartitionedTable(
            spark,
            f"{folder}/runs",
            schemas.RUNS,
            F.pmod(F.xxhash64("run_id"), _RUN_LOG_PARTS),
        )
        self.versions = PartitionedTable(spark, f"{folder}/versions", schemas.VERSIONS)
        self.baselines = open_baseline_snapshots(spark, folder)
        self.profiles = open_profile_snapshots(spark, folder)

    def log(self, *runs: Run) -> None:
        """Upsert runs into the run log by ``run_id``."""
        self.runs.upsert(
            create_small_df(self.spark, [asdict(run) for run in runs], schemas.RUNS),
            ["run_id"],
        )

    def find(self, run_ids: Sequence[str]) -> dict[str, Run]:
        """Return the requested runs keyed by ID, omitting any that are not logged."""
        rows = self.runs.read().filter(F.col("run_id").isin(list(run_ids))).collect()
        return {row.run_id: Run(**row.asDict()) for row in rows}

    def new_artifacts(self) -> str:
        """Generate a unique relative path for a run's ``ARTIFACTS`` tag."""
        return f"models/{uuid.uuid4().hex}"

    def artifacts_of(self, run: Run) -> str:
        return f"{self.folder}/{run.tags[ARTIFACTS]}"

    def run_ids(self, model_name: str) -> dict[int, str]:
        """Return a mapping from model version to run ID."""
        return dict(
            self.versions_of(model_name).select("model_version", "run_id").collect()
        )

    def register(self, run: Run, registered_at: datetime) -> int:
        """Register the run as its model's next version, unless already registered, and return its version number."""
        run_ids = self.run_ids(run.model_name)
        for version, run_id in run_ids.items():
            if run_id == run.run_id:
                return version
        version = max(run_ids, default=0) + 1
        row = {
            "model_name": run.model_name,
            "model_version": version,
            "run_id": run.run_id,
            "registered_at": registered_at,
        }
        self.versions.append(create_small_df(self.spark, [row], schemas.VERSIONS))
        return version

    def register_pending(self, runs_df: DataFrame) -> DataFrame:
        """Register each finished initial or promoted run that has no version yet, and return the new versions."""
        pending_df = run_reports.get_pending_versions(runs_df, self.versions.read())
        label = self.versions.append(
            pending_df.withColumn("registered_at", F.localtimestamp())
        )
        return self.versions.read([label])

    def champion_rmse(self, model_name: str) -> float:
        """Return the logged validation RMSE of the model's latest version, or infinity if there is none."""
        champions_df = run_reports.get_champions(self.runs.read(), self.versions.read())
        champion = champions_df.filter(F.col("model_name") == model_name).first()
        return champion.champion_rmse if champion else float("inf")

    def catalog(self, model_name: str) -> RegisteredModels:
        return RegisteredModels(self, model_name)

    def summary(self) -> DataFrame:
        """Return one row per run, oldest first, with its row counts, error metrics, champion RMSE and version."""
        metric = run_reports.metric
        runs_df = self.runs.read().join(
            self.versions.read().select("run_id", "model_version"), "run_id", "left"
        )
        return runs_df.orderBy("start_time", "run_id").select(
            "run_name",
            F.try_element_at("tags", F.lit("trigger_timestamp"))
            .cast("timestamp_ntz")
            .alias("trigger_time"),
            F.try_element_at("params", F.lit("train_rows"))
            .cast("bigint")
            .alias("train_rows"),
            F.try_element_at("params", F.lit("validation_rows"))
            .cast("bigint")
            .alias("validation_rows"),
            run_reports.best_naive_rmse().alias("naive_rmse"),
            metric("val_rmse").alias("val_rmse"),
            metric("val_mae").alias("val_mae"),
            metric("champion_rmse").alias("champion_rmse"),
            F.col("model_version").isNotNull().alias("promoted"),
            "model_version",
        )

    def versions_of(self, model_name: str) -> DataFrame:
        return self.versions.read().filter(F.col("model_name") == model_name)


class RegisteredModels:
    """Catalog of one model's registered versions, each with its own profile and zone encoding."""

    def __init__(self, registry: ModelRegistry, model_name: str):
        self._registry = registry
        self._model_name = model_name
        self._loaded = lru_cache(MAX_CACHED_VERSIONS)(self._load)

    def registrations(self) -> dict[int, datetime]:
        return dict(
            self._registry.versions_of(self._model_name)
            .select("model_version", "registered_at")
            .collect()
        )

    def load(self, version: int | None = None) -> Forecaster:
        return self._loaded(
            resolve_version(self.registrations()) if version is None else version
        )

    def _load(self, version: int) -> Forecaster:
        run_ids = self._registry.run_ids(self._model_name)
        run_id = run_ids[resolve_version(run_ids, version)]
        run = self._registry.find([run_id])[run_id]
        return Forecaster.load(self._registry.spark, self._registry.artifacts_of(run))

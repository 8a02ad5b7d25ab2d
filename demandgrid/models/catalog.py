"""Model catalogs for serving, backed by a table of exported ensembles or by a registry."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import lru_cache, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.functions import clock
from demandgrid.models.ensemble import Ensemble
from demandgrid.models.forecaster import Forecaster
from demandgrid.sources.scratch import materialize
from demandgrid.sources.snapshots import SnapshotStore
from demandgrid.sources.table import read_input

# Models are sent to every executor, so cap the total number of tree nodes loaded at once.
MAX_LOADED_NODES = 2_000_000

# Versions are immutable, so a server can cache them instead of reloading for every batch.
MAX_CACHED_VERSIONS = 8


class ModelNotFoundError(LookupError):
    """Raised when the requested model version does not exist."""


class ModelCatalog(Protocol):
    """The versions of one model. The listing is never cached, so new versions are visible immediately."""

    def registrations(self) -> dict[int, datetime]:
        """Return the time from which each version can be served."""

    def load(self, version: int | None = None) -> Forecaster:
        """Load the given version, or the highest by default."""


class ExportedModels:
    """A catalog backed by a table with one exported ensemble per row. All versions use the latest profile snapshot."""

    def __init__(
        self, spark: SparkSession, path: str, profiles: SnapshotStore | None = None
    ):
        self._spark = spark
        self._path = path
        self._profiles = profiles
        self.ensemble = lru_cache(MAX_CACHED_VERSIONS)(self._ensemble)

    def registrations(self) -> dict[int, datetime]:
        return dict(self._rows().select("model_version", "registered_at").collect())

    def report_on_all(
        self, report_fn: Callable[[dict[int, Ensemble]], DataFrame]
    ) -> DataFrame:
        """Run ``report_fn`` on all versions, in batches that fit within ``MAX_LOADED_NODES``, and union the results."""
        batches, batch_node_count = [[]], 0
        for version, node_count in sorted(
            self._rows().select("model_version", F.size("nodes")).collect()
        ):
            _check_model_size(node_count)
            if batch_node_count + node_count > MAX_LOADED_NODES:
                batches, batch_node_count = [*batches, []], 0
            batches[-1].append(version)
            batch_node_count += node_count

        def build_report(versions: list[int]) -> DataFrame:
            models = (
                self._rows()
                .filter(F.col("model_version").isin(versions))
                .toArrow()
                .to_pylist()
            )
            return report_fn(
                {
                    model["model_version"]: Ensemble(
                        model["base_score"], model["nodes"]
                    )
                    for model in models
                }
            )

        materialized_reports = [
            materialize(build_report(versions)) for versions in batches[:-1]
        ]
        return reduce(
            DataFrame.unionByName, materialized_reports, build_report(batches[-1])
        )

    def load(self, version: int | None = None) -> Forecaster:
        if self._profiles is None:
            raise ValueError("serving exported models needs the profile snapshots")
        version = resolve_version(self.registrations()) if version is None else version
        return Forecaster(self.ensemble(version), self._profiles.read())

    def _ensemble(self, version: int) -> Ensemble:
        node_count = F.size("nodes")
        size_limited_cols = {
            "size": node_count,
            "nodes": F.when(node_count <= MAX_LOADED_NODES, F.col("nodes")),
        }
        rows = (
            self._rows()
            .filter(F.col("model_version") == version)
            .withColumns(size_limited_cols)
            .toArrow()
            .to_pylist()
        )
        if not rows:
            raise ModelNotFoundError(f"there is no model version {version}")
        _check_model_size(rows[0]["size"])
        return Ensemble(rows[0]["base_score"], rows[0]["nodes"])

    def _rows(self) -> DataFrame:
        return read_input(self._spark, self._path, schemas.SERVED_MODELS)


def resolve_version(versions: Mapping[int, object], version: int | None = None) -> int:
    """Return the requested version, or the highest by default. Raise :class:`ModelNotFoundError` if it is missing."""
    if not versions:
        raise ModelNotFoundError("no model has been registered")
    if version is not None and version not in versions:
        raise ModelNotFoundError(f"there is no model version {version}")
    return max(versions) if version is None else version


def version_as_of(registrations: Mapping[int, datetime], time: Column) -> Column:
    """Return the highest version registered at or before ``time``, or null if there is none."""
    candidates = [
        F.when(time >= clock.timestamp_literal(registrations[version]), version)
        for version in sorted(registrations)
    ]
    return F.coalesce(*reversed(candidates), F.lit(None)).cast("bigint")


def _check_model_size(node_count: int) -> None:
    if node_count > MAX_LOADED_NODES:
        raise ValueError(f"{node_count} tree nodes are too many for one model")

"""Shared inputs and defaults for the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from demandgrid.models.catalog import ExportedModels
from demandgrid.operators import drift, features, history, messages, requests
from demandgrid.settings import STREAM_START, TrainingSettings
from demandgrid.sources.dataset import Dataset
from demandgrid.sources.scratch import create_scratch_folder
from demandgrid.sources.snapshots import (
    SnapshotStore,
    open_baseline_snapshots,
    open_profile_snapshots,
)

# Trigger time for queries that cover a single retrain: the end of a week in mid-August.
RETRAIN_TRIGGER_TIME = datetime(2025, 8, 17, 23)

# Default ``max_trees`` for queries that fit models. It exceeds the patience, so early stopping can trigger, and is well
# above what is needed to outperform the naive forecasts. Functions in ``jobs`` use up to ``BoostingSettings.max_trees``.
QUERY_MAX_TREES = 60


def make_training_settings(max_trees: int) -> TrainingSettings:
    return TrainingSettings().with_boosting(max_trees=max_trees)


class Inputs(Dataset):
    """Input tables and the derived views shared across queries."""

    @property
    def good_messages(self) -> DataFrame:
        return messages.good_messages(self.count_messages)

    @property
    def history(self) -> DataFrame:
        """Stored demand upserted with the latest message per zone and hour."""
        return history.merge_demand(self.zone_counts, self.good_messages)

    @property
    def history_by_zone(self) -> DataFrame:
        """The same rows as ``history``, partitioned by zone for building features."""
        return history.merge_demand(self.zone_counts, self.good_messages, by_zone=True)

    @property
    def streamed_features(self) -> DataFrame:
        """Feature rows built from the history, from ``STREAM_START`` onward."""
        return features.build_features_since(self.history_by_zone, STREAM_START)

    @property
    def validated_requests(self) -> DataFrame:
        return requests.validate_requests(self.forecast_requests, self.zones)

    @property
    def accepted_requests(self) -> DataFrame:
        return requests.filter_accepted_requests(self.validated_requests)

    @property
    def train_rows(self) -> DataFrame:
        return features.train_rows(self.zone_counts)

    @property
    def validation_features(self) -> DataFrame:
        return features.build_features_since(
            self.zone_counts, TrainingSettings.validation_start
        )

    @property
    def validation_rows(self) -> DataFrame:
        """The validation split of the training matrix."""
        return features.with_profile(self.validation_features, self.profile)

    @property
    def profile(self) -> DataFrame:
        return features.build_zone_hour_profile(self.train_rows)

    @property
    def baseline(self) -> DataFrame:
        return drift.build_baseline(self.train_rows)

    def scratch(self, purpose: str) -> str:
        return create_scratch_folder(self.spark, purpose)

    def saved_profile(self) -> SnapshotStore:
        snapshots = open_profile_snapshots(self.spark, self.scratch("snapshots"))
        snapshots.save(self.profile)
        return snapshots

    def saved_baseline(self) -> SnapshotStore:
        snapshots = open_baseline_snapshots(self.spark, self.scratch("snapshots"))
        snapshots.save(self.baseline)
        return snapshots

    def exported_models(self, profiles: SnapshotStore | None = None) -> ExportedModels:
        return ExportedModels(self.spark, self.path_of("served_models"), profiles)

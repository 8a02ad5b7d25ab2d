"""The end-to-end batch pipeline, from raw trip files to a registered model."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandgrid.models.registry import ModelRegistry
from demandgrid.operators.features import build_model_matrix
from demandgrid.plans.feature_table import FeatureTable
from demandgrid.plans.preprocessing import DemandTables, preprocess
from demandgrid.plans.training import Trainer
from demandgrid.settings import TrainingSettings, TripSettings
from demandgrid.sources.files import StoragePath
from demandgrid.sources.scratch import scratch_scope
from demandgrid.sources.trip_files import TripSource


class BatchPipeline:
    """Runs preprocessing, feature engineering and training in one folder, each stage reading the previous output.

    A stage's tables become visible only once it completes, so an interrupted pipeline resumes from the first
    stage with missing output. Use a new folder to start over with different input.
    """

    def __init__(
        self,
        zones: DataFrame,
        folder: str,
        trips: TripSettings = TripSettings(),
        training: TrainingSettings = TrainingSettings(),
    ):
        spark = zones.sparkSession
        self._zones = zones
        self._folder = folder
        self._trips = trips
        self._training = training
        self.demand = DemandTables(spark, folder)
        self.features = FeatureTable(spark, f"{folder}/features", training.features)
        self.registry = ModelRegistry(spark, f"{folder}/registry")

    @scratch_scope()
    def run(self, source: TripSource, file_names: Sequence[str] | None = None) -> None:
        """Process the named files, or all; raise ``ValueError`` if the folder was initialized with other inputs."""
        self._keep_to(source, file_names)
        if not self.demand.exist():
            preprocess(source, file_names, self._zones, self._folder, self._trips)
        if not self.features.exists():
            self.features.build(self.demand.train.path)
        Trainer(self.registry, self._training).train_once(self.matrix())

    def matrix(self) -> DataFrame:
        """Return the model matrix: the stored features with the train/validation split and profile applied."""
        training = self._training
        return build_model_matrix(
            self.features.read(),
            training.validation_start,
            training.features,
            by_zone=False,
        )

    def _keep_to(self, source: TripSource, file_names: Sequence[str] | None) -> None:
        manifest = StoragePath(self._zones.sparkSession, f"{self._folder}/inputs.json")
        requested_inputs = json.dumps(
            "all" if file_names is None else sorted(set(file_names))
        )
        if not manifest.exists():
            # Fail fast on a missing file, before the manifest pins the folder to these inputs.
            source.read(file_names)
            manifest.write_text(requested_inputs)
        elif (recorded_inputs := manifest.read_text()) != requested_inputs:
            raise ValueError(
                f"{self._folder} was begun with the inputs {recorded_inputs}; take a new folder for {requested_inputs}"
            )

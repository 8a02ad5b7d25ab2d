"""Job entry points that take input and output paths, for use by a scheduler or the CLI.

Input tables are either plain Parquet or tables written by another job. For settings not exposed
here, use the classes in ``plans`` and ``streaming`` directly.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from demandgrid import schemas
from demandgrid.models.catalog import ExportedModels, ModelCatalog
from demandgrid.models.registry import ModelRegistry
from demandgrid.operators import drift
from demandgrid.operators.features import build_model_matrix
from demandgrid.operators.history import upsert_demand
from demandgrid.operators.messages import good_messages
from demandgrid.plans import count_store, model_reports, serving
from demandgrid.plans.batch_chain import BatchPipeline
from demandgrid.plans.count_store import CountStore
from demandgrid.plans.drift_check import drift_reports, report_weeks
from demandgrid.plans.feature_table import FeatureTable
from demandgrid.plans.preprocessing import preprocess_months
from demandgrid.plans.training import Trainer
from demandgrid.queries import get_all_queries
from demandgrid.settings import (
    CYCLIC_TRAINING,
    RETENTION,
    BoostingSettings,
    TrainingSettings,
    TripSettings,
)
from demandgrid.sources.table import read_input
from demandgrid.sources.topic import FolderTopic, open_topic
from demandgrid.sources.trip_files import TripFiles
from demandgrid.streaming.consumer import CountConsumer
from demandgrid.streaming.retraining import RetrainingConsumer
from demandgrid.streaming.serving import ForecastServer, SelfHealingService

ALL_MONTHS = tuple(range(1, 13))
MAX_TREES = BoostingSettings.max_trees
MODEL_NAME = TrainingSettings.model_name


def preprocess(
    spark: SparkSession,
    raw: str,
    zones: str,
    output: str,
    months: Sequence[int] = ALL_MONTHS,
    file_pattern: str = TripSettings.file_pattern,
) -> None:
    """Aggregate monthly trip files into the "train" and "stream" tables of zero-filled hourly demand."""
    preprocess_months(
        _zones(spark, zones),
        months,
        raw,
        output,
        TripSettings(file_pattern=file_pattern),
    )


def build_features(
    spark: SparkSession, demand: str, output: str, cyclic: bool = False
) -> None:
    """Overwrite a feature table with calendar, lag and rolling features computed from a demand table."""
    FeatureTable(spark, output, _training(cyclic).features).build(demand)


def train(
    spark: SparkSession,
    features: str,
    registry: str,
    cyclic: bool = False,
    max_trees: int = MAX_TREES,
) -> DataFrame:
    """Fit a model on a feature table, log the run and register the model as the next version."""
    settings = _training(cyclic).with_boosting(max_trees=max_trees)
    features_df = read_input(
        spark, features, schemas.feature_table_schema(settings.features)
    )
    trainer = Trainer(ModelRegistry(spark, registry), settings)
    trainer.train(
        build_model_matrix(features_df, settings.validation_start, settings.features)
    )
    return trainer.registry.summary()


def batch_chain(
    spark: SparkSession,
    raw: str,
    zones: str,
    folder: str,
    months: Sequence[int] = ALL_MONTHS,
    file_pattern: str = TripSettings.file_pattern,
    max_trees: int = MAX_TREES,
) -> DataFrame:
    """Preprocess, build features and train, resuming after the last completed stage on restart."""
    trip_settings = TripSettings(file_pattern=file_pattern)
    pipeline = BatchPipeline(
        _zones(spark, zones),
        folder,
        trip_settings,
        TrainingSettings().with_boosting(max_trees=max_trees),
    )
    pipeline.run(
        TripFiles(spark, raw), [trip_settings.file_name(month) for month in months]
    )
    return pipeline.registry.summary()


def retrain(
    spark: SparkSession,
    demand: str,
    store: str,
    registry: str,
    trigger: datetime | None = None,
    max_trees: int = MAX_TREES,
    again: bool = False,
) -> DataFrame:
    """Retrain on the demand table and count store through the trigger time, and promote the model if clearly better."""
    trainer = Trainer(
        ModelRegistry(spark, registry),
        TrainingSettings().with_boosting(max_trees=max_trees),
    )
    trainer.retrain(
        upsert_demand(_read_demand(spark, demand), CountStore(spark, store).read()),
        trigger,
        again,
    )
    return trainer.registry.summary()


def evaluate(
    spark: SparkSession,
    demand: str,
    registry: str,
    output: str,
    store: str | None = None,
    model_name: str = MODEL_NAME,
    version: int | None = None,
    since: datetime = TrainingSettings.validation_start,
) -> DataFrame:
    """Write reports on a registered model: errors by split, zone, hour and week, its first week, and its features."""
    demand_df = (
        upsert_demand(_read_demand(spark, demand), CountStore(spark, store).read())
        if store
        else _read_demand(spark, demand)
    )
    catalog = ModelRegistry(spark, registry).catalog(model_name)
    return model_reports.write_reports(demand_df, catalog, since, output, version)[
        "errors"
    ]


def seed_store(spark: SparkSession, demand: str, store: str) -> None:
    """Bulk-upsert a demand table into the count store, keyed by zone and hour."""
    CountStore(spark, store).load(_read_demand(spark, demand))


def expire_store(
    spark: SparkSession,
    store: str,
    output: str,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
) -> None:
    """Write the count store's unexpired entries to a separate table."""
    count_store.write_live_entries(
        CountStore(spark, store).read(), output, now or datetime.now(), retention
    )


def publish(spark: SparkSession, demand: str, messages: str) -> None:
    """Publish a demand table to the count topic, one JSON message per zone and hour, in time order."""
    count_store.publish_demand(_read_demand(spark, demand), open_topic(spark, messages))


def check_drift(
    spark: SparkSession, messages: str, registry: str, output: str
) -> DataFrame:
    """Check each week in the count topic for drift against the registry's baseline and write weekly reports."""
    stats = drift.compute_hourly_stats(
        good_messages(open_topic(spark, messages).read())
    )
    scores = report_weeks(
        stats, ModelRegistry(spark, registry).baselines, drift_reports(spark, output)
    )
    return drift.detect_window_drift(scores).orderBy("week_start")


def serve(
    spark: SparkSession,
    requests: str,
    zones: str,
    store: str,
    registry: str,
    output: str,
    model_name: str = MODEL_NAME,
    exported: str | None = None,
    version: int | None = None,
    retention: timedelta = RETENTION,
) -> None:
    """Serve all forecast requests in batch using the count store and one model version, and write the responses."""
    requests_df = FolderTopic(spark, requests, schemas.REQUESTS).read()
    lookup = serving.lookup_in_store(CountStore(spark, store), retention)
    serving.serve(
        requests_df,
        _zones(spark, zones),
        lookup,
        _load_model_catalog(spark, registry, model_name, exported),
        output,
        version,
    )


def consume(
    spark: SparkSession,
    messages: str,
    store: str,
    progress: str,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Consume the count topic into the count store, quarantining malformed messages."""
    message_stream = open_topic(spark, messages).stream(batch_bytes)
    CountConsumer(spark, store).start(
        message_stream, progress, every
    ).awaitTermination()


def monitor(
    spark: SparkSession,
    messages: str,
    demand: str,
    folder: str,
    max_trees: int = MAX_TREES,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Consume the count topic, check each closed week for drift, and retrain and promote on sustained drift.

    Writes "store" and "registry" subfolders that the serving jobs can read. If the registry has no model, an
    initial one is trained on the demand table.
    """
    consumer = RetrainingConsumer(
        _read_demand(spark, demand),
        folder,
        TrainingSettings().with_boosting(max_trees=max_trees),
    )
    consumer.train_base_model()
    consumer.start(
        open_topic(spark, messages).stream(batch_bytes), f"{folder}/progress", every
    ).awaitTermination()
    return consumer.registry.summary()


def serve_stream(
    spark: SparkSession,
    requests: str,
    zones: str,
    store: str,
    registry: str,
    output: str,
    progress: str,
    model_name: str = MODEL_NAME,
    exported: str | None = None,
    retention: timedelta = RETENTION,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Serve forecast requests as they arrive, switching to each newly registered model version without a restart."""
    lookup = serving.lookup_in_store(CountStore(spark, store), retention)
    server = ForecastServer(
        _zones(spark, zones),
        _load_model_catalog(spark, registry, model_name, exported),
        lookup,
        output,
    )
    server.start(
        FolderTopic(spark, requests, schemas.REQUESTS).stream(batch_bytes),
        progress,
        every,
    ).awaitTermination()


def service(
    spark: SparkSession,
    messages: str,
    requests: str,
    demand: str,
    zones: str,
    folder: str,
    max_trees: int = MAX_TREES,
    every: timedelta | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Run the consumer, drift checks, retraining and serving as one job."""
    settings = TrainingSettings().with_boosting(max_trees=max_trees)
    forecast_service = SelfHealingService(
        _read_demand(spark, demand), _zones(spark, zones), folder, settings
    )
    forecast_service.consumer.train_base_model()
    message_stream = open_topic(spark, messages).stream(batch_bytes)
    request_stream = FolderTopic(spark, requests, schemas.REQUESTS).stream(batch_bytes)
    while True:
        forecast_service.catch_up(message_stream, request_stream, f"{folder}/progress")
        if every is None:
            return forecast_service.consumer.registry.summary()
        time.sleep(every.total_seconds())


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a folder of input tables, optionally writing the result as Parquet."""
    result = get_all_queries()[name](spark, data)
    if output is None:
        return result
    result.write.parquet(output)
    return spark.read.schema(result.schema).parquet(output)


def _zones(spark: SparkSession, path: str) -> DataFrame:
    return read_input(spark, path, "zone_id bigint")


def _read_demand(spark: SparkSession, path: str) -> DataFrame:
    return read_input(spark, path, schemas.DEMAND)


def _load_model_catalog(
    spark: SparkSession, folder: str, model_name: str, exported: str | None
) -> ModelCatalog:
    registry = ModelRegistry(spark, folder)
    return (
        ExportedModels(spark, exported, registry.profiles)
        if exported
        else registry.catalog(model_name)
    )


def _training(cyclic: bool) -> TrainingSettings:
    return CYCLIC_TRAINING if cyclic else TrainingSettings()

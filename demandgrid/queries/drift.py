"""Queries on drift between training demand and the count stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.models.registry import ModelRegistry
from demandgrid.operators import drift, features, history
from demandgrid.operators.panel import split_at
from demandgrid.plans.drift_check import drift_reports, report_weeks
from demandgrid.queries.inputs import RETRAIN_TRIGGER_TIME, Inputs
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.session import map_concurrently
from demandgrid.settings import STREAM_START, FeatureSettings, TrainingSettings
from demandgrid.sources.scratch import materialize

_MONITORED_FEATURES = ["trip_count", *FeatureSettings().trailing_columns]


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the hourly citywide statistics of the training rows and read the snapshot back."""
    return Inputs(spark, data_dir).saved_baseline().read()


def baseline_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save baseline and profile snapshots for the initial training and a retrain, then return both baselines."""
    data = Inputs(spark, data_dir)
    registry = ModelRegistry(spark, data.scratch("registry"))
    matrix_df = features.build_retraining_matrix(
        data.history_by_zone, RETRAIN_TRIGGER_TIME
    )
    retrain_df = matrix_df.filter(features.is_split(features.TRAIN))
    train_dfs = [
        df.select(*ZONE_HOUR_KEY, "hour_of_day", "trip_count")
        for df in (data.train_rows, retrain_df)
    ]
    for train_df in map_concurrently(spark, materialize, train_dfs):
        registry.baselines.save(drift.build_baseline(train_df))
        registry.profiles.save(features.build_zone_hour_profile(train_df))

    original_df = registry.baselines.original.read().select(
        F.lit("original").alias("snapshot"), "*"
    )
    return original_df.unionByName(
        registry.baselines.read().select(F.lit("current").alias("snapshot"), "*")
    )


def citywide_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four monitored statistics per hour over all valid messages."""
    return drift.compute_hourly_stats(Inputs(spark, data_dir).good_messages)


def weekly_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each week's hourly statistics against the training baseline and save one report per week."""
    data = Inputs(spark, data_dir)
    reports = drift_reports(spark, data.scratch("reports"))
    return report_weeks(
        drift.compute_hourly_stats(data.good_messages), data.saved_baseline(), reports
    )


def check_weekly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift per week and flag when it has persisted long enough to trigger retraining."""
    results_df = drift.detect_window_drift(weekly_drift_scores(spark, data_dir))
    state_cols = ["drift_counter", "calm_counter", "retrain"]
    return results_df.select(
        "week_start",
        "drifted_count",
        "drifted_columns",
        "drift_share",
        "is_drifted",
        *state_cols,
    )


def drift_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retraining triggers for each combination of window length and drift threshold."""
    data = Inputs(spark, data_dir)
    return drift.sweep_drift_settings(
        data.baseline, drift.compute_hourly_stats(data.good_messages)
    )


def drift_with_refreshed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weekly drift checks, refreshing the baseline from the retraining data after each trigger."""
    data = Inputs(spark, data_dir)
    valid_df = materialize(data.good_messages)
    features_df = features.build_features(
        history.merge_demand(data.zone_counts, valid_df)
    )
    results_df = drift.replay_with_baseline_refresh(
        data.baseline,
        drift.build_baseline(features_df),
        drift.compute_hourly_stats(valid_df),
        TrainingSettings().holdout,
    )
    return results_df.select(
        "week_start",
        "baseline_no",
        "baseline_hours",
        "max_score",
        "drifted_count",
        "drift_counter",
        "retrain",
    )


def zone_drift_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly drift scores and counters per zone to detect local shifts that citywide aggregates hide."""
    data = Inputs(spark, data_dir)
    _, streamed_df = split_at(data.history, STREAM_START)
    return drift.detect_zone_drift(data.train_rows, streamed_df)


def feature_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weekly drift scores against the training data for the target, lag and rolling features."""
    data = Inputs(spark, data_dir)
    scores_df = drift.detect_feature_drift(
        data.train_rows, data.streamed_features, _MONITORED_FEATURES
    )
    return scores_df.select(
        "week_start", "feature", "current_rows", "distance", "score", "drifted"
    )


def approx_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate :func:`feature_drift_scores` in a single pass, with an error below 0.009 plus 0.4 percent."""
    data = Inputs(spark, data_dir)
    scores_df = drift.detect_feature_drift(
        data.train_rows, data.streamed_features, _MONITORED_FEATURES, exact=False
    )
    return scores_df.select(
        "week_start", "feature", "current_rows", "baseline_std", "score", "drifted"
    )

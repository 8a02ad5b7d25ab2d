"""Queries that build and validate features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandgrid.models.zone_coding import ZoneEncoding
from demandgrid.operators import feature_checks, features, panel
from demandgrid.plans.feature_table import FeatureTable
from demandgrid.queries.inputs import RETRAIN_TRIGGER_TIME, Inputs
from demandgrid.settings import CYCLIC_FEATURES, FeatureSettings


def panel_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head, the tail and a row range of the demand table in publish order."""
    slices = {
        "head": slice(5),
        "tail": slice(-5, None),
        "range": slice(13_500, 135_510),
    }
    return panel.slice_rows(Inputs(spark, data_dir).zone_counts, slices)


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of missing hours in each zone's history, which silently shift row-based lags."""
    return panel.find_gaps(Inputs(spark, data_dir).history)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar, lag and rolling features of the stored demand and read them back."""
    data = Inputs(spark, data_dir)
    return FeatureTable(spark, data.scratch("features")).build(
        data.path_of("zone_counts")
    )


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored feature table from the count messages and return the affected rows."""
    data = Inputs(spark, data_dir)
    table = FeatureTable(spark, data.scratch("features"))
    table.build(data.path_of("zone_counts"))
    return table.refresh(data.zone_counts, data.good_messages).drop(
        *FeatureSettings().calendar_types
    )


def warmup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics for every row, including those in a zone's warm-up period."""
    return features.build_warmup_features(Inputs(spark, data_dir).zone_counts)


def cyclic_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the experimental features, which replace the flags with sine/cosine encodings of hour and weekday."""
    return features.build_features(Inputs(spark, data_dir).zone_counts, CYCLIC_FEATURES)


def gap_filled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the history with missing hours zero-filled, to match serving semantics."""
    return features.build_gap_filled_features(Inputs(spark, data_dir).history)


def zone_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the average training demand per zone and hour of day and read the snapshot back."""
    return Inputs(spark, data_dir).saved_profile().read()


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial training matrix: feature rows split by time, with the profile of the training split."""
    return features.build_training_matrix(Inputs(spark, data_dir).zone_counts)


def retraining_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retraining matrix from stored and streamed demand through the trigger, holding out the last 30 days."""
    return features.build_retraining_matrix(
        Inputs(spark, data_dir).history_by_zone, RETRAIN_TRIGGER_TIME
    )


def zone_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the zone encoding on the training rows, save and reload it, and encode every known zone."""
    data = Inputs(spark, data_dir)
    path = f"{data.scratch('coding')}/codes"
    ZoneEncoding.fit(data.train_rows).save(path)
    encoding = ZoneEncoding.load(spark, path)
    zones_df = (
        data.zones.select("zone_id")
        .unionByName(data.zone_counts.select("zone_id"))
        .distinct()
    )
    return encoding.with_code(zones_df)


def feature_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and out-of-range values for each model feature over the full history."""
    data = Inputs(spark, data_dir)
    features_df = features.with_profile(
        features.build_features(data.history_by_zone), data.profile
    )
    return feature_checks.range_violations(features_df, data.zones)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between row-based training features and time-based serving features caused by history gaps."""
    return feature_checks.training_serving_skew(Inputs(spark, data_dir).history_by_zone)

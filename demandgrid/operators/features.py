"""Feature tables and model matrices built from the demand panel."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.functions.calendar import build_calendar_columns
from demandgrid.operators.panel import fill_gaps, split_at
from demandgrid.operators.trailing import EARLIER_ROWS, with_trailing_features_by_row
from demandgrid.settings import FeatureSettings, TrainingSettings
from demandgrid.sources.scratch import materialize
from demandgrid.sources.sizing import spread

TRAIN = "train"
VALIDATION = "validation"


def build_features(
    demand_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add calendar, lag and rolling features, and drop each zone's warm-up rows that lack a full lookback."""
    calendar_cols = [
        column.alias(name) for name, column in build_calendar_columns(settings).items()
    ]
    complete_df = with_trailing_features_by_row(demand_df, settings).filter(
        F.col(EARLIER_ROWS) >= settings.lookback
    )
    return complete_df.select(
        *demand_df.columns, *calendar_cols, *settings.trailing_columns
    )


def build_features_since(
    demand_df: DataFrame, start: datetime, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build feature rows from ``start`` onward, pruning demand outside their lookback before aggregating."""
    last_dependent_hour = F.lead("pickup_hour", settings.lookback).over(
        Window.partitionBy("zone_id").orderBy("pickup_hour")
    )
    flagged_df = spread(demand_df, "zone_id").withColumn(
        "is_needed",
        F.coalesce(last_dependent_hour >= clock.timestamp_literal(start), F.lit(True)),
    )
    return split_at(
        build_features(flagged_df.filter("is_needed").drop("is_needed"), settings),
        start,
    )[1]


def build_warmup_features(
    demand_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add lag and rolling features to every row, plus ``full_mean_*`` columns that are null until the window is full."""
    full_means = [
        F.when(F.col(EARLIER_ROWS) >= width, F.col(name)).alias(f"full_mean_{width}h")
        for name, width in settings.mean_columns.items()
    ]
    return with_trailing_features_by_row(demand_df, settings).select(
        *demand_df.columns, *settings.trailing_columns, *full_means
    )


def build_gap_filled_features(
    demand_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build lag and rolling features after filling missing hours with 0, so they match the serving features."""
    filled_df = fill_gaps(demand_df)
    return build_features(filled_df, settings).select(
        *filled_df.columns, *settings.trailing_columns
    )


def recompute_affected_features(
    history_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Recompute features for rows that are flagged ``is_changed`` or have a changed row within their lookback.

    Only zones with a change are processed, starting one lookback before their first change.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("pickup_hour")
    unbounded_window = zone_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changed_row_no = F.when(F.col("is_changed"), F.col("row_no"))
    change_cols = {
        "first_change": F.min(changed_row_no).over(unbounded_window),
        "latest_change": F.max(changed_row_no).over(zone_window),
    }
    pruned_df = (
        spread(history_df, "zone_id")
        .withColumn("row_no", F.row_number().over(zone_window))
        .withColumns(change_cols)
        .filter(F.col("row_no") >= F.col("first_change") - settings.lookback)
    )
    is_affected = F.col("row_no") - F.col("latest_change") <= settings.lookback
    return (
        build_features(pruned_df, settings)
        .filter(is_affected)
        .drop("is_changed", "row_no", *change_cols)
    )


def train_rows(
    demand_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Build the feature rows for initial training, using only demand before ``validation_start``."""
    train_df, _ = split_at(demand_df, settings.validation_start)
    return build_features(train_df, settings.features)


def build_zone_hour_profile(df: DataFrame) -> DataFrame:
    """Compute the mean trip count per zone and hour of day."""
    return df.groupBy("zone_id", "hour_of_day").agg(
        F.count("*").alias("train_rows"), F.avg("trip_count").alias("zone_hour_avg")
    )


def with_profile(
    df: DataFrame, profile_df: DataFrame, missing: float | None = None
) -> DataFrame:
    """Add ``zone_hour_avg`` from the profile, defaulting to ``missing`` where it has no value."""
    join_keys = ["zone_id", "hour_of_day"]
    joined_df = df.join(
        profile_df.select(*join_keys, "zone_hour_avg"), join_keys, "left"
    )
    return joined_df.select(
        *df.columns, F.coalesce("zone_hour_avg", F.lit(missing)).alias("zone_hour_avg")
    )


def build_model_matrix(
    features_df: DataFrame,
    validation_start: datetime,
    settings: FeatureSettings = FeatureSettings(),
    by_zone: bool = True,
) -> DataFrame:
    """Split feature rows by time and add a profile computed from the training split only, to avoid leakage.

    With ``by_zone``, the profile is a window aggregate that reuses the zone partitioning from the lag features.
    Rows read from storage have lost that partitioning, so pass ``by_zone=False``. The profile is then materialized
    and joined, which avoids shuffling the rows when it is small enough to broadcast.
    """
    is_train = F.col("pickup_hour") < clock.timestamp_literal(validation_start)
    if by_zone:
        zone_hour_avg = F.avg(F.when(is_train, F.col("trip_count"))).over(
            Window.partitionBy("zone_id", "hour_of_day")
        )
        enriched_df = features_df.withColumn("zone_hour_avg", zone_hour_avg)
    else:
        enriched_df = with_profile(
            features_df,
            materialize(build_zone_hour_profile(features_df.filter(is_train))),
        )
    split_df = enriched_df.withColumn(
        "split", F.when(is_train, TRAIN).otherwise(VALIDATION)
    )
    return split_df.select(
        "pickup_hour", "split", *settings.model_columns, "trip_count"
    )


def build_training_matrix(
    demand_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Build the model matrix for initial training."""
    return build_model_matrix(
        build_features(demand_df, settings.features),
        settings.validation_start,
        settings.features,
    )


def build_retraining_matrix(
    demand_df: DataFrame,
    trigger_time: datetime,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Build the retraining matrix from all demand through ``trigger_time``, holding out the most recent period."""
    history_df = demand_df.filter(
        F.col("pickup_hour") <= clock.timestamp_literal(trigger_time)
    )
    return build_model_matrix(
        build_features(history_df, settings.features),
        trigger_time - settings.holdout,
        settings.features,
    )


def is_split(name: str) -> Column:
    """Return a predicate that matches rows in the given split, ``TRAIN`` or ``VALIDATION``."""
    return F.col("split") == name

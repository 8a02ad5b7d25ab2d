"""Forecast accuracy and model evaluation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock, measures
from demandgrid.operators.joins import join_skewed, apply_bloom_filter
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.settings import BoostingSettings, FeatureSettings
from demandgrid.sources.scratch import materialize

# Seasonal naive forecast (same hour last week) that the reports use as a benchmark.
LAST_WEEK_LAG = "lag_168h"

_HOURS_PER_WEEK = 168


def compute_naive_errors(
    df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return one row per lag with its error metrics as a naive forecast, the benchmark a model must beat."""
    lag_metrics = [
        F.struct(
            F.lit(lag).alias("forecast"),
            F.count("*").alias("row_count"),
            F.count_if(F.col("trip_count") != 0).alias("nonzero_rows"),
            *measures.error_metrics(lag),
        )
        for lag in settings.lag_columns
    ]
    return df.agg(F.array(*lag_metrics).alias("reports")).select(F.inline("reports"))


def backtest_naive_forecasts(
    df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Per zone and month, compute each lag's RMSE, the best lag, and the RMSE of the previous month's best lag."""
    lags = {lag: name for name, lag in settings.lag_columns.items()}
    monthly_df = df.groupBy(
        "zone_id", clock.month_start("pickup_hour").alias("month_start")
    ).agg(
        F.count("*").alias("row_count"),
        *(
            F.sum(measures.squared_error(name)).alias(f"squares_{lag}")
            for lag, name in lags.items()
        ),
    )
    rmse_by_lag = {
        lag: F.sqrt(F.col(f"squares_{lag}") / F.col("row_count")) for lag in lags
    }
    candidates = [
        F.struct(F.col(f"squares_{lag}").alias("squares"), F.lit(lag).alias("lag"))
        for lag in lags
    ]
    chosen_rmse = F.coalesce(
        *(F.when(F.col("chosen_lag") == lag, rmse) for lag, rmse in rmse_by_lag.items())
    )
    return (
        monthly_df.withColumn(
            "best_lag", F.array_min(F.array(*candidates))["lag"].cast("bigint")
        )
        .withColumn(
            "chosen_lag",
            F.lag("best_lag").over(
                Window.partitionBy("zone_id").orderBy("month_start")
            ),
        )
        .select(
            "zone_id",
            "month_start",
            "row_count",
            *(rmse.alias(f"rmse_{lag}h") for lag, rmse in rmse_by_lag.items()),
            "best_lag",
            "chosen_lag",
            chosen_rmse.alias("chosen_rmse"),
        )
    )


def compute_errors_by(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count, RMSE, MAE and MAPE of ``prediction`` per group."""
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *measures.error_metrics("prediction")
    )


def compute_weekly_errors(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics per week and model version, alongside the seasonal naive RMSE."""
    return scored_df.groupBy(
        clock.week_start("pickup_hour").alias("week_start"), "model_version"
    ).agg(
        F.count("*").alias("row_count"),
        measures.rmse("prediction").alias("rmse"),
        measures.mae("prediction").alias("mae"),
        measures.rmse(LAST_WEEK_LAG).alias("naive_rmse"),
    )


def compute_error_breakdown(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics and the seasonal naive RMSE by zone and hour of day, by each alone, and overall."""
    group_level = F.get(
        F.lit(["zone_hour", "zone", "hour", "all"]), F.grouping_id().cast("int")
    )
    metrics_df = scored_df.cube("zone_id", "hour_of_day").agg(
        group_level.alias("group_level"),
        F.count("*").alias("row_count"),
        F.avg(measures.forecast_error("prediction")).alias("bias"),
        measures.mae("prediction").alias("mae"),
        measures.rmse("prediction").alias("rmse"),
        measures.rmse(LAST_WEEK_LAG).alias("naive_rmse"),
    )
    return metrics_df.select("group_level", *metrics_df.drop("group_level").columns)


def get_first_week_predictions(
    scored_df: DataFrame, zone_id: int | None = None
) -> DataFrame:
    """Return each zone's first 168 actual and predicted counts, for the forecast chart.

    Raises ``LookupError`` if ``zone_id`` is given and that zone has no rows.
    """
    if zone_id is not None:
        scored_df = scored_df.filter(F.col("zone_id") == zone_id)
        if scored_df.isEmpty():
            raise LookupError(f"zone {zone_id} has no validation rows")
    hour_no = F.row_number().over(Window.partitionBy("zone_id").orderBy("pickup_hour"))
    return (
        scored_df.withColumn("hour_no", hour_no)
        .filter(F.col("hour_no") <= _HOURS_PER_WEEK)
        .select(
            "zone_id",
            F.col("hour_no").cast("bigint"),
            "pickup_hour",
            "trip_count",
            "prediction",
            "is_rush_hour",
        )
    )


def apply_early_stopping(
    curves_df: DataFrame, patience: int = BoostingSettings.patience
) -> DataFrame:
    """Truncate each model's error curve after ``patience`` rounds without improvement.

    Adds the running ``best_round`` (earliest on ties) and ``is_kept``, which flags the best round at the stopping point.
    """
    model_window = Window.partitionBy("model_version")
    round_no = F.col("round_no")
    best_round = F.col("best_round")
    stop_round = F.min(F.when(round_no - best_round >= patience, round_no)).over(
        model_window
    )
    return (
        curves_df.withColumn(
            "best_round",
            F.min(F.struct("val_rmse", "round_no"))
            .over(model_window.orderBy(round_no))
            .round_no,
        )
        .withColumn("stop", stop_round)
        .filter(F.col("stop").isNull() | (round_no <= F.col("stop")))
        .select(
            *curves_df.columns,
            "best_round",
            (round_no == F.max(best_round).over(model_window)).alias("is_kept"),
        )
    )


def compute_split_importance(models_df: DataFrame) -> DataFrame:
    """Compute the split count, tree count, share of splits and rank of each feature used by each exported model."""
    splits_df = models_df.select("model_version", F.inline("nodes")).filter(
        F.col("feature").isNotNull()
    )
    counts_df = splits_df.groupBy("model_version", "feature").agg(
        F.count("*").alias("split_count"),
        F.count_distinct("tree_no").alias("tree_count"),
    )
    return rank_features(counts_df, ["model_version"])


def rank_features(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each feature's ``share`` of its model's ``split_count`` and its ``importance_rank``."""
    model_window = Window.partitionBy(*by)
    share = F.coalesce(
        F.try_divide("split_count", F.sum("split_count").over(model_window)), F.lit(0.0)
    )
    rank = (
        F.row_number()
        .over(model_window.orderBy(F.desc("split_count"), "feature"))
        .cast("bigint")
    )
    return counts_df.withColumns({"share": share, "importance_rank": rank})


def evaluate_served_forecasts(served_df: DataFrame, demand_df: DataFrame) -> DataFrame:
    """Compute error metrics of served forecasts against the final counts, per model version and forecast horizon."""
    hours_ahead = clock.epoch_hours("pickup_hour") - clock.epoch_hours("received_at")
    horizon = (
        F.when(hours_ahead < 0, "past")
        .when(hours_ahead == 0, "current")
        .when(hours_ahead == 1, "next")
        .otherwise("later")
    )
    forecasts_df = materialize(
        served_df.select(
            *ZONE_HOUR_KEY,
            "model_version",
            horizon.alias("horizon"),
            "predicted_demand",
        )
    )
    keys_df = forecasts_df.select(ZONE_HOUR_KEY)
    actuals_df = apply_bloom_filter(demand_df, keys_df, ZONE_HOUR_KEY).join(
        keys_df.distinct(), ZONE_HOUR_KEY, "semi"
    )
    return (
        join_skewed(forecasts_df, actuals_df, ZONE_HOUR_KEY, "left")
        .groupBy("model_version", "horizon")
        .agg(
            F.count("*").alias("requests"),
            F.count("trip_count").alias("matched"),
            *measures.error_metrics("predicted_demand"),
        )
    )

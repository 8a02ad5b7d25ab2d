"""Queries that evaluate naive forecasts and exported models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.models import scoring
from demandgrid.models.catalog import version_as_of, resolve_version
from demandgrid.operators import evaluation, features
from demandgrid.queries.inputs import Inputs
from demandgrid.schemas import ZONE_HOUR_KEY


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation errors for the three naive forecasts, the baselines that any model must outperform."""
    return evaluation.compute_naive_errors(Inputs(spark, data_dir).validation_features)


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best naive forecast per zone and month, and the RMSE of using the previous month's best."""
    return evaluation.backtest_naive_forecasts(
        features.build_features(Inputs(spark, data_dir).history_by_zone)
    )


def score_validation_rows(
    spark: SparkSession, data_dir: str, version: int | None = None
) -> DataFrame:
    """Return the validation rows with raw predictions from an exported model (the latest version by default)."""
    scored_df = _score_validation_rows(Inputs(spark, data_dir), version)
    return scored_df.select(*ZONE_HOUR_KEY, "trip_count", "model_version", "prediction")


def zone_forecast_week(
    spark: SparkSession, data_dir: str, zone_id: int | None = None
) -> DataFrame:
    """Return actual and predicted demand for the first validation week, for one zone or all zones."""
    return evaluation.get_first_week_predictions(
        _score_validation_rows(Inputs(spark, data_dir)), zone_id
    )


def forecast_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest model's errors with the weekly naive forecast by zone, hour of day, both and overall."""
    return evaluation.compute_error_breakdown(
        _score_validation_rows(Inputs(spark, data_dir))
    )


def model_version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE for every exported model on the same training and validation rows."""
    data = Inputs(spark, data_dir)
    matrix_df = features.build_training_matrix(data.zone_counts)
    return data.exported_models().report_on_all(
        lambda ensembles: evaluation.compute_errors_by(
            scoring.with_model_predictions(matrix_df, ensembles),
            ["model_version", "split"],
        )
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exported model's validation error per boosting round and flag the round early stopping selects."""
    data = Inputs(spark, data_dir)
    curves_df = data.exported_models().report_on_all(
        lambda ensembles: scoring.compute_error_curves(data.validation_rows, ensembles)
    )
    return evaluation.apply_early_stopping(curves_df)


def split_count_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each exported model's features by how often its trees split on them."""
    return evaluation.compute_split_importance(Inputs(spark, data_dir).served_models)


def weekly_model_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exported model's error per streamed week and flag the version live at the start of the week."""
    data = Inputs(spark, data_dir)
    models = data.exported_models()
    features_df = features.with_profile(
        data.streamed_features, data.profile, missing=0.0
    )
    errors_df = models.report_on_all(
        lambda ensembles: evaluation.compute_weekly_errors(
            scoring.with_model_predictions(features_df, ensembles)
        )
    )
    live_version = version_as_of(models.registrations(), F.col("week_start"))
    return errors_df.withColumn(
        "is_live", F.col("model_version").eqNullSafe(live_version)
    )


def _score_validation_rows(data: Inputs, version: int | None = None) -> DataFrame:
    models = data.exported_models()
    version = resolve_version(models.registrations(), version)
    return scoring.with_model_predictions(
        data.validation_rows, {version: models.ensemble(version)}
    )

"""Evaluation reports for a model trained by this project."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.models.catalog import ModelCatalog, resolve_version
from demandgrid.operators import evaluation
from demandgrid.operators.features import (
    TRAIN,
    VALIDATION,
    build_features,
    is_split,
    with_profile,
)
from demandgrid.plans.experiments import feature_importance
from demandgrid.session import map_concurrently
from demandgrid.sources.scratch import materialize, scratch_scope
from demandgrid.sources.table import write_output


@scratch_scope()
def write_reports(
    demand: DataFrame,
    models: ModelCatalog,
    since: datetime,
    folder: str,
    version: int | None = None,
) -> dict[str, DataFrame]:
    """Score ``demand`` with a model version, the latest by default, and write one table per report to ``folder``.

    Hours from ``since`` onwards form the validation split. "errors" compares it with the training split,
    "first_week", "breakdown" and "weeks" analyze it in detail, and "importance" ranks the model's features.
    """
    version = resolve_version(models.registrations(), version)
    forecaster = models.load(version)
    features = with_profile(
        build_features(demand, forecaster.features), forecaster.profile
    )
    report_columns = {
        "split": F.when(
            F.col("pickup_hour") < clock.timestamp_literal(since), TRAIN
        ).otherwise(VALIDATION),
        "model_version": F.lit(version).cast("bigint"),
        "is_rush_hour": F.col("hour_of_day").isin(*forecaster.features.rush_hours),
    }
    scored = materialize(forecaster.predict(features).withColumns(report_columns))
    validation = scored.filter(is_split(VALIDATION))
    reports = {
        "errors": evaluation.compute_errors_by(scored, ["model_version", "split"]),
        "first_week": evaluation.get_first_week_predictions(validation),
        "breakdown": evaluation.compute_error_breakdown(validation),
        "weeks": evaluation.compute_weekly_errors(validation),
        "importance": feature_importance(forecaster),
    }
    written_reports = map_concurrently(
        demand.sparkSession,
        lambda name: write_output(reports[name], f"{folder}/{name}"),
        reports,
    )
    return dict(zip(reports, written_reports))

"""Queries on the training run log and the multi-model registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.models.registry import ModelRegistry, Run
from demandgrid.operators import features, runs
from demandgrid.plans.training import measure_matrix
from demandgrid.queries.inputs import Inputs


def log_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a run with dataset sizes and naive forecast errors to a copy of the log and return all logged values."""
    data = Inputs(spark, data_dir)
    registry = ModelRegistry(spark, data.scratch("registry"))
    registry.runs.overwrite(data.training_runs)
    params, metrics = measure_matrix(features.build_training_matrix(data.zone_counts))
    run_name = "naive_baselines"
    registry.log(
        Run(
            run_name,
            "naive",
            run_name,
            datetime.now(),
            {"model": "naive"},
            params,
            metrics,
        )
    )
    return runs.explode_logged_values(registry.runs.read())


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's runs in chronological order, with their validation error and promotion status."""
    return runs.build_run_history(Inputs(spark, data_dir).training_runs)


def champion_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version, its validation RMSE and the promotion threshold a retrain must be below."""
    data = Inputs(spark, data_dir)
    return runs.get_champions(data.training_runs, data.model_versions)


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-evaluate each logged retrain against the champion at that time and flag mismatched promotion decisions."""
    data = Inputs(spark, data_dir)
    return runs.audit_promotions(data.training_runs, data.model_versions)


def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each model's champion history using only the run log."""
    return runs.replay_promotions(Inputs(spark, data_dir).training_runs)


def register_pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a version for each eligible run in a copy of the registry and read all versions back."""
    data = Inputs(spark, data_dir)
    registry = ModelRegistry(spark, data.scratch("registry"))
    registry.versions.overwrite(data.model_versions)
    join_keys = ["model_name", "model_version"]
    new_versions_df = registry.register_pending(data.training_runs).select(
        *join_keys, F.lit(True).alias("is_new")
    )
    return (
        registry.versions.read()
        .select(*join_keys, "run_id")
        .join(new_versions_df, join_keys, "left")
        .fillna(False, "is_new")
    )


def model_gain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each model's best version improved on its first, alongside the best naive forecast error."""
    data = Inputs(spark, data_dir)
    return runs.compute_model_gains(data.training_runs, data.model_versions)

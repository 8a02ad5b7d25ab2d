"""Test model training, persistence, registration and scoring on a small synthetic series with daily seasonality."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.models import catalog
from demandgrid.models.catalog import ModelNotFoundError
from demandgrid.models.ensemble import Ensemble
from demandgrid.models.registry import ModelRegistry
from demandgrid.models.zone_coding import ZoneEncoding
from demandgrid.operators.features import build_training_matrix
from demandgrid.queries import evaluation, evaluation_sql, inputs_sql, serving
from demandgrid.queries.inputs import Inputs
from demandgrid.settings import BoostingSettings, FeatureSettings, TrainingSettings
from demandgrid.sources.scratch import materialize
from tests import brute_force
from tests.made_up import ZONES, simulate_demand, make_random_trees, write_tables
from tests.support import (
    HOUR,
    assert_same_rows,
    make_df,
    hour_range,
    run_sql,
    collect_sorted,
)

SHALLOW_BOOSTING = BoostingSettings(max_trees=2, max_depth=2)
SETTINGS = TrainingSettings(boosting=SHALLOW_BOOSTING, holdout=timedelta(days=3))
STABLE_PERIOD_START = datetime(2025, 6, 8)


@pytest.fixture(scope="module")
def demand(spark):
    """Return demand for three zones that drops sharply at ``STABLE_PERIOD_START``, lowering any model's error too."""
    rng = Random(9)
    rows = [
        (
            zone,
            hour,
            simulate_demand(
                rng, level / (1 if hour < STABLE_PERIOD_START else 30), hour
            ),
        )
        for zone, level in {5: 30, 2**40: 90, -1: 60}.items()
        for hour in hour_range(datetime(2025, 5, 10), 24 * 75)
    ]
    return materialize(make_df(spark, rows, schemas.DEMAND))


@pytest.fixture(scope="module")
def matrix(demand):
    return materialize(
        build_training_matrix(demand.filter(f"pickup_hour < '{STABLE_PERIOD_START}'"))
    )


def test_batch_predictions_match_brute_force_traversal():
    nodes = make_random_trees(Random(0), 8)
    rng = np.random.default_rng(0)
    inputs = {
        name: rng.integers(0, 13, 200).astype(float)
        for name in FeatureSettings().model_columns
    }
    ensemble = Ensemble(1.5, nodes)
    expected = [
        brute_force.predict(1.5, nodes, dict(zip(inputs, row)))
        for row in zip(*inputs.values())
    ]
    assert ensemble.predict(inputs, 200).tolist() == expected
    predictions_by_round = list(ensemble.predict_by_round(inputs, 200))
    assert (
        predictions_by_round[-1].tolist() == expected
        and (predictions_by_round[2] == ensemble.first(3).predict(inputs, 200)).all()
    )


def test_unseen_zone_gets_next_code_and_level_from_its_history(many_partitions):
    encoding = ZoneEncoding.fit(
        make_df(
            many_partitions,
            [(40, 1), (-3, 100), (40, 2)],
            "zone_id bigint, trip_count bigint",
        )
    )
    zones_df = make_df(many_partitions, [(40,), (-3,), (8,)], "zone_id bigint")
    assert collect_sorted(encoding.with_code(zones_df)) == [
        (-3, 0, True),
        (8, 2, False),
        (40, 1, True),
    ]
    history_features = {
        "lag_24h": 6.0,
        "lag_168h": 8.0,
        "rolling_mean_168h": 5.0,
        "zone_hour_avg": 0.0,
    }
    inputs_df = encoding.as_model_inputs(
        zones_df.withColumns(
            {name: F.lit(history_features[name]) for name in history_features}
        ),
        FeatureSettings(),
    )
    assert collect_sorted(inputs_df, "zone_id", "zone_level", "zone_hour_avg") == [
        (-3, 100, 0),
        (8, 5, 7),
        (40, 1.5, 0),
    ]


def test_versions_exceeding_node_limit_are_scored_in_batches(
    spark, rough_tables, monkeypatch
):
    max_node_count = (
        Inputs(spark, rough_tables).served_models.agg(F.max(F.size("nodes"))).first()[0]
    )
    monkeypatch.setattr(catalog, "MAX_LOADED_NODES", max_node_count)
    metrics_df = evaluation.model_version_metrics(spark, rough_tables)
    assert_same_rows(
        metrics_df.toArrow(), run_sql(evaluation_sql.VERSION_ERRORS, rough_tables)
    )


def test_register_pending_is_idempotent(spark, tmp_path, rough_tables):
    registry = ModelRegistry(spark, str(tmp_path))
    runs_df = Inputs(spark, rough_tables).training_runs
    assert registry.register_pending(runs_df).count() > 0
    assert registry.register_pending(runs_df).isEmpty()


def test_evaluation_filters_by_version_or_zone(spark, rough_tables):
    scored_df = evaluation.score_validation_rows(spark, rough_tables, version=2)
    assert collect_sorted(scored_df.select("model_version").distinct()) == [(2,)]
    with pytest.raises(ModelNotFoundError):
        evaluation.score_validation_rows(spark, rough_tables, version=3)

    all_zones_df = evaluation.zone_forecast_week(spark, rough_tables)
    assert collect_sorted(
        evaluation.zone_forecast_week(spark, rough_tables, 7)
    ) == collect_sorted(all_zones_df.filter("zone_id = 7"))
    with pytest.raises(LookupError, match="zone 99"):
        evaluation.zone_forecast_week(spark, rough_tables, 99)


def test_day_ahead_forecast_is_recursive(spark, rough_tables):
    def build_lookup(sql: str) -> dict:
        return {
            row[:2]: row[-1]
            for row in zip(*run_sql(sql, rough_tables).to_pydict().values())
        }

    counts = build_lookup(inputs_sql.HISTORY)
    profile = build_lookup(inputs_sql.PROFILE)
    (model,) = run_sql(
        "FROM served_models ORDER BY model_version DESC LIMIT 1", rough_tables
    ).to_pylist()
    latest_hour = max(hour for _, hour in counts)
    expected = []
    for zone in ZONES:
        for step, hour in enumerate(hour_range(latest_hour + HOUR, 24), start=1):
            trailing_counts = [
                counts.get((zone, past_hour), 0)
                for past_hour in hour_range(hour - 168 * HOUR, 168)
            ]
            inputs = brute_force.compute_calendar_features(
                hour
            ) | brute_force.compute_trailing_features(trailing_counts)
            inputs["zone_hour_avg"] = profile.get((zone, hour.hour), 0)
            counts[zone, hour] = round(
                max(
                    brute_force.predict(model["base_score"], model["nodes"], inputs), 0
                ),
                2,
            )
            expected.append((zone, step, hour, counts[zone, hour]))
    assert collect_sorted(serving.day_ahead_forecast(spark, rough_tables)) == expected

"""Queries on forecast requests and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.models.catalog import version_as_of
from demandgrid.operators import evaluation, history, point_in_time, requests
from demandgrid.plans import serving
from demandgrid.queries.inputs import Inputs
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.session import map_concurrently
from demandgrid.settings import FeatureSettings
from demandgrid.sources.scratch import materialize


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its parsed zone and time, or its rejection reason."""
    return Inputs(spark, data_dir).validated_requests.drop("received_at")


def lookup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored count at each accepted request's exact zone and time, defaulting to 0 for missing keys."""
    inputs = Inputs(spark, data_dir)
    return requests.look_up_counts(inputs.accepted_requests, inputs.history)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all serving features for each accepted request from the 168 hours before the requested hour."""
    inputs = Inputs(spark, data_dir)
    settings = FeatureSettings()
    requests_df = materialize(
        inputs.accepted_requests.select("request_id", *ZONE_HOUR_KEY)
    )
    features_df = point_in_time.with_serving_inputs(
        point_in_time.trailing_at(requests_df, inputs.history), inputs.profile
    )
    return features_df.select(
        *requests_df.columns,
        *settings.calendar_types,
        *settings.trailing_columns,
        "zone_hour_avg",
    )


def request_features_as_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time lag and rolling features from the counts that had arrived and not expired at request time."""
    inputs = Inputs(spark, data_dir)
    requests_df, messages_df = map_concurrently(
        spark,
        materialize,
        [inputs.accepted_requests.drop("pickup_time"), inputs.good_messages],
    )
    return point_in_time.with_point_in_time_features(
        requests_df, inputs.zone_counts, messages_df
    ).drop("received_at")


def serve_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests with the latest exported model, write the responses and return the forecasts."""
    inputs = Inputs(spark, data_dir)
    models = inputs.exported_models(inputs.saved_profile())
    lookup = serving.lookup_in(inputs.history)
    responses_df = serving.serve(
        inputs.forecast_requests,
        inputs.zones,
        lookup,
        models,
        inputs.scratch("responses"),
    )
    return requests.filter_accepted_requests(responses_df)


def served_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay forecasts with the history and model as of request time, and evaluate them against the final counts."""
    inputs = Inputs(spark, data_dir)
    messages_df = materialize(inputs.good_messages)
    models = inputs.exported_models(inputs.saved_profile())
    version = version_as_of(models.registrations(), F.col("received_at"))
    as_of_lookup = serving.lookup_as_received(inputs.zone_counts, messages_df)
    forecasts_df = requests.filter_accepted_requests(
        serving.answer(inputs.validated_requests, models, version, as_of_lookup)
    )
    accuracy_df = evaluation.evaluate_served_forecasts(
        forecasts_df, history.merge_demand(inputs.zone_counts, messages_df)
    )
    return accuracy_df.withColumn(
        "model_version", F.col("model_version").cast("bigint")
    )


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast the next 24 hours for each zone with the latest exported model."""
    inputs = Inputs(spark, data_dir)
    forecaster = inputs.exported_models(inputs.saved_profile()).load()
    demand_df = history.merge_demand(
        inputs.zone_counts, materialize(inputs.good_messages)
    )
    return forecaster.forecast_ahead(inputs.zones, demand_df)

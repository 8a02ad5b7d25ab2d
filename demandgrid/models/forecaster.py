"""A trained model bundled with the artifacts needed for inference."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.functions import clock
from demandgrid.functions.measures import postprocess_prediction
from demandgrid.models import scoring
from demandgrid.models.ensemble import Ensemble
from demandgrid.models.zone_coding import ZoneEncoding
from demandgrid.operators.point_in_time import with_serving_inputs
from demandgrid.settings import FeatureSettings
from demandgrid.sources.files import StoragePath


@dataclass(frozen=True)
class Forecaster:
    """A tree ensemble with the feature settings, zone-hour profile and zone encoding it was trained with.

    These are saved and loaded together, so serving never pairs a model with another model's artifacts.
    """

    ensemble: Ensemble
    profile: DataFrame
    features: FeatureSettings = FeatureSettings()
    coding: ZoneEncoding | None = None

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the raw prediction to a DataFrame that contains all model inputs."""
        inputs_df = df.withColumn("_given_profile", F.col("zone_hour_avg"))
        if self.coding:
            inputs_df = self.coding.as_model_inputs(inputs_df, self.features)
        output_columns = {
            output_col: scoring.predict_column(self.ensemble),
            "zone_hour_avg": F.col("_given_profile"),
        }
        return inputs_df.withColumns(output_columns).select(*df.columns, output_col)

    def forecast(self, trailing_df: DataFrame) -> DataFrame:
        """Add the post-processed ``predicted_demand`` to zone-hour rows that have lag and rolling features."""
        scored_df = self.predict(
            with_serving_inputs(trailing_df, self.profile, self.features)
        )
        return scored_df.select(
            *trailing_df.columns,
            postprocess_prediction(F.col("prediction")).alias("predicted_demand"),
        )

    def forecast_ahead(
        self, zones_df: DataFrame, demand_df: DataFrame, hours: int = 24
    ) -> DataFrame:
        """Forecast each zone for ``hours`` hours after the latest hour in ``demand_df``, which is scanned twice."""
        latest_hour = demand_df.agg(F.max(clock.epoch_hours("pickup_hour"))).first()[0]
        if latest_hour is None:
            latest_hour, zones_df = 0, zones_df.limit(0)
        pickup_hour = clock.from_epoch_hours(F.col("step_no") + latest_hour)
        steps_df = zones_df.select(
            "zone_id", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("step_no")
        )
        steps_df = with_serving_inputs(
            steps_df.withColumn("pickup_hour", pickup_hour), self.profile, self.features
        )
        if self.coding:
            steps_df = self.coding.with_level(steps_df)

        is_recent = F.col("pickup_hour") > clock.from_epoch_hours(
            F.lit(latest_hour - self.features.lookback)
        )
        recent_df = demand_df.filter(is_recent).withColumn(
            "hours_back", latest_hour + 1 - clock.epoch_hours("pickup_hour")
        )
        forecasts_df = scoring.forecast_recursively(
            self.ensemble, steps_df, recent_df, hours, self.features
        )
        return forecasts_df.select(
            "zone_id", "step_no", pickup_hour.alias("pickup_hour"), "predicted_demand"
        )

    def save(self, folder: str) -> None:
        """Save all artifacts to a new folder. ``model.json`` is written last and acts as the completion marker."""
        self.profile.write.parquet(f"{folder}/profile")
        if self.coding:
            self.coding.save(f"{folder}/coding")
        model = {
            "ensemble": self.ensemble.as_dict(),
            "features": asdict(self.features),
            "coded": bool(self.coding),
        }
        StoragePath(self.profile.sparkSession, f"{folder}/model.json").write_text(
            json.dumps(model)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        model = json.loads(StoragePath(spark, f"{folder}/model.json").read_text())
        raw_settings = model["features"]
        feature_kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in raw_settings.items()
        }
        return cls(
            Ensemble(**model["ensemble"]),
            spark.read.schema(schemas.PROFILE).parquet(f"{folder}/profile"),
            FeatureSettings(**feature_kwargs),
            ZoneEncoding.load(spark, f"{folder}/coding") if model["coded"] else None,
        )

"""Score DataFrames with tree ensembles.

A generated ``CASE`` expression does not scale to thousands of tree nodes, so scoring runs in Python UDFs on the
executors. The UDFs process Arrow batches and do not require any particular partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.models.ensemble import Ensemble
from demandgrid.settings import FeatureSettings


def predict_column(ensemble: Ensemble) -> Column:
    """Return a column of raw predictions. In feature columns, true is treated as 1, and false and null as 0."""

    def predict(*columns: pa.Array) -> pa.Array:
        inputs = {
            name: column.to_numpy() for name, column in zip(ensemble.features, columns)
        }
        return pa.array(ensemble.predict(inputs, len(columns[0])))

    # A model without splits uses no features, but the UDF still needs one column to determine the batch size.
    return F.arrow_udf(predict, "double")(
        *(_to_model_inputs(ensemble.features) or [F.lit(0.0)])
    )


def with_model_predictions(
    df: DataFrame, ensembles: Mapping[int, Ensemble]
) -> DataFrame:
    """Return one row per input row and model, with ``model_version`` and ``prediction`` added."""
    predictions = [
        F.struct(F.lit(version), predict_column(ensemble))
        for version, ensemble in ensembles.items()
    ]
    return df.select(
        "*",
        F.inline(
            F.array(*predictions).cast(
                "array<struct<model_version:bigint,prediction:double>>"
            )
        ),
    )


def compute_error_curves(df: DataFrame, ensembles: Mapping[int, Ensemble]) -> DataFrame:
    """Compute each model's ``val_rmse`` after each boosting round. Each batch emits only partial sums."""
    input_cols = sorted(
        {name for ensemble in ensembles.values() for name in ensemble.features}
        | {"trip_count"}
    )

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = {name: batch[name].to_numpy() for name in input_cols}
            actual = inputs["trip_count"]
            for version, ensemble in ensembles.items():
                staged_predictions = ensemble.predict_by_round(inputs, len(actual))
                sse_by_round = [
                    np.square(predicted - actual).sum()
                    for predicted in staged_predictions
                ]
                yield pa.record_batch(
                    {
                        "model_version": [version],
                        "rows": [len(actual)],
                        "squares": [sse_by_round],
                    }
                )

    return (
        df.select(_to_model_inputs(input_cols))
        .mapInArrow(
            sum_squared_errors,
            "model_version bigint, rows bigint, squares array<double>",
        )
        .filter(F.col("rows") > 0)
        .select(
            "model_version",
            "rows",
            F.posexplode("squares").alias("trees_before", "squares"),
        )
        .groupBy(
            "model_version",
            (F.col("trees_before") + 1).cast("bigint").alias("round_no"),
        )
        .agg(F.sqrt(F.sum("squares") / F.sum("rows")).alias("val_rmse"))
    )


def forecast_recursively(
    ensemble: Ensemble,
    steps_df: DataFrame,
    recent_df: DataFrame,
    step_count: int,
    settings: FeatureSettings,
) -> DataFrame:
    """Forecast each zone one hour at a time, feeding each post-processed forecast into the next hour's features.

    ``steps_df`` holds the exogenous (demand-independent) model inputs per zone and 1-based ``step_no``.
    ``recent_df`` holds the observed counts within the lookback, with ``hours_back`` relative to the first step.
    """
    lookback = settings.lookback
    lags = settings.lag_columns
    mean_windows = settings.mean_columns
    std_windows = settings.deviation_columns
    exog_cols = [
        "step_no",
        *(name for name in ensemble.features if name not in settings.trailing_columns),
    ]

    def forecast(
        exog_values: pa.Array, hours_back: pa.Array, counts: pa.Array
    ) -> pa.Array:
        zone_count = len(exog_values)
        exog = (
            exog_values.flatten()
            .to_numpy()
            .reshape(zone_count, step_count, len(exog_cols))
        )
        series = np.zeros((zone_count, lookback + step_count))
        zone_indices = np.repeat(
            np.arange(zone_count), counts.value_lengths().fill_null(0).to_numpy()
        )
        series[zone_indices, lookback - hours_back.flatten().to_numpy()] = (
            counts.flatten().to_numpy()
        )
        for step in range(step_count):
            history = series[:, : lookback + step]
            inputs = dict(zip(exog_cols, exog[:, step].T))
            inputs |= {name: history[:, -lag] for name, lag in lags.items()}
            inputs |= {
                name: history[:, -width:].mean(axis=1)
                for name, width in mean_windows.items()
            }
            inputs |= {
                name: history[:, -width:].std(axis=1, ddof=1)
                for name, width in std_windows.items()
            }
            series[:, lookback + step] = (
                np.rint(np.maximum(ensemble.predict(inputs, zone_count), 0) * 100) / 100
            )
        offsets = np.arange(zone_count + 1, dtype=np.int32) * step_count
        return pa.ListArray.from_arrays(offsets, series[:, lookback:].ravel())

    exog_values = F.flatten(
        F.sort_array(F.collect_list(F.array(*_to_model_inputs(exog_cols))))
    )
    observed_counts = F.collect_list(F.struct("hours_back", "trip_count"))
    zones_df = steps_df.groupBy("zone_id").agg(exog_values.alias("given"))
    zones_df = zones_df.join(
        recent_df.groupBy("zone_id").agg(observed_counts.alias("recent")),
        "zone_id",
        "left",
    )
    forecasts = F.arrow_udf(forecast, "array<double>")(
        "given", "recent.hours_back", "recent.trip_count"
    )
    return zones_df.select(
        "zone_id", F.posexplode(forecasts).alias("steps_before", "predicted_demand")
    ).select(
        "zone_id",
        (F.col("steps_before") + 1).cast("bigint").alias("step_no"),
        "predicted_demand",
    )


def _to_model_inputs(names: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(double({name}), 0) AS {name}") for name in names]

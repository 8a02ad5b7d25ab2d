"""Numeric checks and aggregate forecast error metrics.

The aggregates ignore rows with a null forecast or actual, and return null for empty input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Check that the value is above zero. Spark orders NaN above every number, so it is excluded explicitly."""
    return value.isNotNull() & (value > 0) & ~F.isnan(value)


def postprocess_prediction(prediction: Column) -> Column:
    """Clip negative predictions to 0 and round to two decimals, using half-to-even rounding."""
    return F.rint(F.when(prediction <= 0, 0.0).otherwise(prediction) * 100) / 100


def forecast_error(forecast_col: str, actual_col: str = "trip_count") -> Column:
    return F.col(forecast_col) - F.col(actual_col).cast("double")


def squared_error(forecast_col: str, actual_col: str = "trip_count") -> Column:
    error = forecast_error(forecast_col, actual_col)
    return error * error


def rmse(forecast_col: str, actual_col: str = "trip_count") -> Column:
    return F.sqrt(F.avg(squared_error(forecast_col, actual_col)))


def mae(forecast_col: str, actual_col: str = "trip_count") -> Column:
    return F.avg(F.abs(forecast_error(forecast_col, actual_col)))


def mape(forecast_col: str, actual_col: str = "trip_count") -> Column:
    """Return the mean absolute percentage error as a fraction, excluding rows whose actual is 0."""
    return F.avg(
        F.abs(forecast_error(forecast_col, actual_col) / F.nullifzero(actual_col))
    )


def error_metrics(forecast_col: str, actual_col: str = "trip_count") -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``mape`` aggregate expressions."""
    return [
        rmse(forecast_col, actual_col).alias("rmse"),
        mae(forecast_col, actual_col).alias("mae"),
        mape(forecast_col, actual_col).alias("mape"),
    ]

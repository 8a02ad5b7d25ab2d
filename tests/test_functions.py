"""Test column expressions against hand-computed expected values."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from demandgrid.functions import clock, measures
from demandgrid.functions.calendar import build_calendar_columns, week_key
from demandgrid.settings import CYCLIC_FEATURES, FeatureSettings
from tests.support import make_df, hour_range, collect_sorted


def make_timestamps_df(spark, *timestamps):
    return make_df(
        spark, [(timestamp,) for timestamp in timestamps], "pickup_hour timestamp_ntz"
    )


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 0, 0, 500000),
    ],
)
def test_timestamp_functions_ignore_session_time_zone(spark, moment):
    timestamp_col = F.col("pickup_hour")
    epoch = datetime(1970, 1, 1)
    hour = moment.replace(minute=0, second=0, microsecond=0)
    seconds = (moment - epoch).total_seconds()
    result_df = make_timestamps_df(spark, moment).select(
        clock.hour_start(timestamp_col),
        clock.from_epoch_hours(clock.epoch_hours(timestamp_col)),
        clock.format_iso_timestamp(timestamp_col),
        clock.epoch_seconds(timestamp_col),
        clock.seconds_between(clock.timestamp_literal(epoch), timestamp_col),
    )
    assert tuple(result_df.first()) == (
        hour,
        hour,
        moment.isoformat(timespec="seconds"),
        seconds,
        math.floor(seconds),
    )


def test_friday_is_weekend_only_with_one_based_weekdays(spark):
    friday_df = make_timestamps_df(spark, datetime(2025, 7, 4, 17))
    assert collect_sorted(friday_df.select(*build_calendar_columns().values())) == [
        (17, 4, 7, False, True)
    ]
    assert collect_sorted(
        friday_df.select(*build_calendar_columns(FeatureSettings(monday=1)).values())
    ) == [(17, 5, 7, True, True)]


def test_week_key_collides_within_a_year_but_week_start_does_not(spark):
    dates_df = make_timestamps_df(
        spark,
        datetime(2025, 1, 1),
        datetime(2025, 12, 28),
        datetime(2025, 12, 29),
        datetime(2026, 1, 1),
    )
    assert collect_sorted(
        dates_df.select(clock.week_start("pickup_hour"), *week_key().values())
    ) == [
        (datetime(2024, 12, 30), 2025, 1),
        (datetime(2025, 12, 22), 2025, 52),
        (datetime(2025, 12, 29), 2025, 1),
        (datetime(2025, 12, 29), 2026, 1),
    ]


def test_cyclic_features_lie_on_unit_circle_without_negative_zero(spark):
    week_df = make_timestamps_df(
        spark, *hour_range(datetime(2025, 6, 2), 168)
    ).withColumns(build_calendar_columns(CYCLIC_FEATURES))
    for row in week_df.collect():
        assert math.hypot(row.hour_sin, row.hour_cos) == pytest.approx(1, abs=1e-6)
        assert row.dow_sin == pytest.approx(
            math.sin(2 * math.pi * row.pickup_hour.isoweekday() / 7), abs=1e-6
        )
        assert "-0.0" not in map(str, row)


def test_predictions_are_clipped_at_zero_and_rounded_half_even(spark):
    raw_df = make_df(
        spark, [(-3.2,), (-0.0,), (0.125,), (0.375,), (12.346,)], "prediction double"
    )
    actual = [
        str(value)
        for (value,) in collect_sorted(
            raw_df.select(measures.postprocess_prediction(F.col("prediction")))
        )
    ]
    assert actual == ["0.0", "0.0", "0.12", "0.38", "12.35"]


def test_error_metrics_exclude_zero_actuals_from_relative_error(spark):
    predictions_df = make_df(
        spark, [(0, 1.0), (2, 1.0), (4, 6.0)], "trip_count bigint, prediction double"
    )
    metric_cols = measures.error_metrics("prediction")
    assert tuple(predictions_df.agg(*metric_cols).first()) == pytest.approx(
        (math.sqrt(2), 4 / 3, 0.5)
    )
    assert tuple(predictions_df.filter("trip_count = 0").agg(*metric_cols).first()) == (
        1.0,
        1.0,
        None,
    )


@pytest.mark.parametrize(
    "wrong", [{"lags": ()}, {"lags": (0,)}, {"deviation_widths": (1,)}]
)
def test_invalid_feature_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        FeatureSettings(**wrong)

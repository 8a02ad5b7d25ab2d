"""Calendar features derived from an hourly timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgrid.settings import FeatureSettings

FIRST_WEEKEND_DAY = 5


def build_calendar_columns(
    settings: FeatureSettings = FeatureSettings(), time: Column | str = "pickup_hour"
) -> dict[str, Column]:
    """Return the calendar features enabled in ``settings`` as an ordered mapping of name to column."""
    hour = F.hour(time).cast("bigint")
    weekday = (F.weekday(time) + settings.monday).cast("bigint")
    base_columns = {
        "hour_of_day": hour,
        "day_of_week": weekday,
        "month": F.month(time).cast("bigint"),
    }
    if settings.cyclic:
        return (
            base_columns
            | _cyclical_encoding("hour", hour, 24)
            | _cyclical_encoding("dow", weekday, 7)
        )
    return base_columns | {
        "is_weekend": weekday >= FIRST_WEEKEND_DAY,
        "is_rush_hour": hour.isin(*settings.rush_hours),
    }


def week_key(time: Column | str = "pickup_hour") -> dict[str, Column]:
    """Return the calendar year and ISO week number columns.

    The pair does not uniquely identify a week: the last days of December can have the same key as the first
    days of January of the same year. Group by ``clock.week_start`` to aggregate by actual week.
    """
    return {
        "week_year": F.year(time).cast("bigint"),
        "week_number": F.weekofyear(time).cast("bigint"),
    }


def _cyclical_encoding(prefix: str, position: Column, period: int) -> dict[str, Column]:
    """Encode a position in a cycle as sine and cosine, using a lookup array rounded to six decimals."""
    columns = {}
    for name, trig_fn in (("sin", math.sin), ("cos", math.cos)):
        # Adding 0.0 normalizes -0.0 to 0.0.
        values = [
            round(trig_fn(2 * math.pi * step / period), 6) + 0.0
            for step in range(period)
        ]
        columns[f"{prefix}_{name}"] = F.get(
            F.lit(values), F.pmod(position, period).cast("int")
        )
    return columns

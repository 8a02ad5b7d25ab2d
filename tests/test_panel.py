"""Test building the zero-filled demand panel and splitting it into periods."""

from __future__ import annotations

from datetime import datetime

from demandgrid.operators.panel import build_dense_panels
from tests.support import HOUR, make_df, hour_range, collect_sorted


def test_each_panel_covers_all_zones_for_only_its_period(spark):
    hours = hour_range(datetime(2025, 3, 9), 8)
    covered_hours = [hours[i] for i in (0, 1, 3, 4, 5, 7)]
    counts_by_zone_hour = {(1, hours[0]): 4, (2, hours[3]): 5, (1, hours[4]): 6}
    rows = [(*key, count) for key, count in counts_by_zone_hour.items()]
    counts_df = make_df(
        spark, rows, "zone_id bigint, pickup_hour timestamp_ntz, trip_count bigint"
    )
    zones_df = make_df(spark, [(1,), (2,), (3,)], "zone_id bigint")
    hours_df = make_df(spark, zip(covered_hours), "pickup_hour timestamp_ntz")

    panels = build_dense_panels(
        counts_df, zones_df, hours_df, cuts=[hours[0], hours[3] + HOUR / 2, hours[7]]
    )

    for panel_df, period_hours in zip(
        panels,
        [[], covered_hours[:3], covered_hours[3:5], covered_hours[5:]],
        strict=True,
    ):
        expected = [
            (zone, hour, counts_by_zone_hour.get((zone, hour), 0))
            for zone in (1, 2, 3)
            for hour in period_hours
        ]
        assert (
            collect_sorted(panel_df, "zone_id", "pickup_hour", "trip_count") == expected
        )

"""Test that approximate queries stay within their documented error bounds."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest

from demandgrid.queries import counts, drift, drift_sql, inputs_sql, trips, trips_sql
from tests.support import run_sql


@pytest.fixture(params=["sample_tables", "rough_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quartiles_have_rank_error_within_one_percent(spark, tables):
    valid_trips_pdf = run_sql(trips_sql.VALID_TRIPS, tables).to_pandas()
    unpivoted_pdf = valid_trips_pdf.melt(
        "zone_id", ["trip_distance", "fare_amount", "total_amount"], "measure"
    )
    groups = (
        unpivoted_pdf[np.isfinite(unpivoted_pdf.value)]
        .groupby(["zone_id", "measure"])
        .value
    )
    rows = trips.approx_trip_quartiles(spark, tables).collect()
    assert len(rows) == len(groups)
    for row in rows:
        sorted_values = sorted(groups.get_group((row.zone_id, row.measure)))
        value_count = len(sorted_values)
        assert (row.value_count, row.min_value, row.max_value) == (
            value_count,
            sorted_values[0],
            sorted_values[-1],
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            min_rank = max(math.floor((quantile - 0.01) * value_count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * value_count), value_count)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_approx_store_size_is_within_five_percent(spark, tables):
    valid_messages_pdf = run_sql(
        f"SELECT *, received_at::DATE AS day FROM ({inputs_sql.VALID_MESSAGES})", tables
    ).to_pandas()
    rows = counts.approx_store_size(spark, tables).collect()
    assert {row.received_day: row.writes for row in rows} == valid_messages_pdf.groupby(
        "day"
    ).size().to_dict()
    for row in rows:
        retained_pdf = valid_messages_pdf[
            valid_messages_pdf.day.between(
                row.received_day - timedelta(days=7), row.received_day
            )
        ]
        exact_key_count = len(retained_pdf.drop_duplicates(["zone_id", "pickup_hour"]))
        assert abs(row.live_keys - exact_key_count) <= max(2, 0.05 * exact_key_count)


def test_approx_feature_drift_is_close_to_exact_scores(spark, tables):
    exact_scores = {
        (row["week_start"], row["feature"]): row
        for row in run_sql(drift_sql.FEATURE_SCORES, tables).to_pylist()
    }
    baseline_pdf = run_sql(inputs_sql.TRAIN_ROWS, tables).to_pandas()
    rows = drift.approx_feature_drift(spark, tables).collect()
    assert len(rows) == len(exact_scores)
    for row in rows:
        expected = exact_scores[row.week_start, row.feature]
        assert row.current_rows == expected["current_rows"]
        assert row.baseline_std == pytest.approx(baseline_pdf[row.feature].std(ddof=0))
        assert (
            row.score >= 0
            and abs(row.score - expected["score"]) <= 0.009 + 0.004 * expected["score"]
        )
        assert row.drifted == (row.score > 0.1)

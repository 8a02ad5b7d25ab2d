"""Tests for drift scores, drift flags and retraining counters."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from demandgrid import schemas
from demandgrid.operators import drift
from demandgrid.queries import drift as drift_queries
from demandgrid.queries import drift_sql, inputs_sql
from demandgrid.settings import DriftSettings
from demandgrid.sources.snapshots import open_baseline_snapshots
from tests import brute_force
from tests.support import HOUR, make_df, run_sql, collect_sorted

MONDAY = datetime(2025, 7, 7)
WEEK = timedelta(weeks=1)


def make_hourly_stats(spark, counts, start=MONDAY):
    return drift.compute_hourly_stats(
        make_df(
            spark,
            [(1, start + n * HOUR, c) for n, c in enumerate(counts)],
            schemas.DEMAND,
        )
    )


@pytest.mark.parametrize(
    ("baseline", "current", "distance", "score"),
    [
        ([0, 1, 2, 3], [3, 2, 1, 0, 0, 1, 2, 3], 0, 0),
        ([0, 1, 2, 3], [1, 2, 3, 4], 1, 0.894427),
        ([0, 1, 3], [1, 5], 1.666667, 1.336306),
        ([5, 5], [6, 6], 1, 1000),
    ],
)
def test_scores_match_known_values(spark, baseline, current, distance, score):
    scores_df = drift.score_windows(
        make_hourly_stats(spark, baseline), make_hourly_stats(spark, current)
    )
    actual = {
        row.column_name: (row.hours_used, row.distance, row.score, row.drifted)
        for row in scores_df.collect()
    }
    assert actual["total_demand"] == pytest.approx(
        (len(current), distance, score, score > 0.1)
    )
    assert actual["std_demand"] == (0, None, None, False)


def test_score_equal_to_threshold_is_not_drift(spark):
    settings = DriftSettings(threshold=1, normalise=False)
    scores_df = drift.score_windows(
        make_hourly_stats(spark, [5, 5]), make_hourly_stats(spark, [6, 6]), settings
    )
    assert collect_sorted(
        scores_df.where("column_name = 'peak_demand'"), "score", "drifted"
    ) == [(1.0, False)]


def test_counter_resets_after_two_consecutive_stable_windows_but_not_one(spark):
    expected_counters = {
        "DDD": "120",
        "DDCD": "1220",
        "DCDCD": "11220",
        "DDCCD": "12201",
        "DDDDDD": "120120",
        "CCCD": "0001",
    }
    expected_triggers = {
        "DDD": [3],
        "DDCD": [4],
        "DCDCD": [5],
        "DDCCD": [],
        "DDDDDD": [3, 6],
        "CCCD": [],
    }
    rows = [
        (pattern, window_no, flag == "D")
        for pattern in expected_counters
        for window_no, flag in enumerate(pattern, start=1)
    ]
    drift_flags_df = make_df(
        spark, rows, "pattern string, turn bigint, drifted boolean"
    )
    counter_rows = (
        drift.with_drift_counters(
            drift_flags_df, "drifted", window="turn", by=["pattern"]
        )
        .orderBy("turn")
        .collect()
    )
    for pattern in expected_counters:
        pattern_rows = [row for row in counter_rows if row.pattern == pattern]
        assert (
            "".join(str(row.drift_counter) for row in pattern_rows)
            == expected_counters[pattern]
        )
        assert [row.turn for row in pattern_rows if row.retrain] == expected_triggers[
            pattern
        ]


@pytest.mark.parametrize("tables", ["sample_tables", "rough_tables"])
def test_retrain_trigger_refreshes_baseline_for_subsequent_weeks(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)

    def query_to_pandas(sql: str):
        return run_sql(sql, data_dir).to_pandas()

    history = query_to_pandas(
        drift_sql.hourly_stats_sql(inputs_sql.features_sql(inputs_sql.HISTORY))
    )
    baseline, baseline_version, drifted_weeks, stable_weeks = (
        query_to_pandas(drift_sql.BASELINE),
        1,
        0,
        0,
    )
    weeks = query_to_pandas(drift_sql.HOURLY_STATS).groupby("week_start")
    actual = collect_sorted(
        drift_queries.drift_with_refreshed_baseline(spark, data_dir)
    )
    for row, (week_start, week) in zip(actual, weeks, strict=True):
        scores = [
            brute_force.drift_score(baseline[name].dropna(), week[name].dropna())
            for name in drift.MONITORED_COLUMNS
        ]
        num_drifted_columns = sum(score > 0.1 for score in scores)
        stable_weeks = 0 if num_drifted_columns > 2 else stable_weeks + 1
        drifted_weeks = (
            0 if stable_weeks >= 2 else drifted_weeks + (num_drifted_columns > 2)
        )
        assert row[:3] == (week_start, baseline_version, len(baseline))
        assert row[3:] == pytest.approx(
            (max(scores), num_drifted_columns, drifted_weeks % 3, drifted_weeks == 3)
        )
        if drifted_weeks == 3:
            baseline = history[
                history.pickup_hour < week.pickup_hour.max() - timedelta(days=30)
            ]
            baseline_version = baseline_version + 1
            drifted_weeks = 0
    assert baseline_version > 2

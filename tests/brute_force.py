"""Row-by-row Python reference implementations of the operators."""

from __future__ import annotations

import statistics
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

import numpy as np

from demandgrid.settings import FeatureSettings


def compute_trailing_features(
    history: Sequence[float], settings: FeatureSettings = FeatureSettings()
) -> dict[str, float]:
    """Return the lag and rolling features for the hour after ``history``, which is ordered oldest first."""
    return (
        {name: float(history[-lag]) for name, lag in settings.lag_columns.items()}
        | {
            name: float(statistics.mean(history[-window:]))
            for name, window in settings.mean_columns.items()
        }
        | {
            name: statistics.stdev(history[-window:])
            for name, window in settings.deviation_columns.items()
        }
    )


def compute_calendar_features(hour: datetime) -> dict[str, float]:
    return {
        "hour_of_day": hour.hour,
        "day_of_week": hour.weekday(),
        "month": hour.month,
        "is_weekend": hour.weekday() >= 5,
        "is_rush_hour": hour.hour in (7, 8, 9, 17, 18, 19),
    }


def predict(
    base_score: float, nodes: Sequence[Mapping], features: Mapping[str, float]
) -> float:
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}
    prediction = base_score
    for tree_no in sorted({node["tree_no"] for node in nodes}):
        node = nodes_by_id[tree_no, 0]
        while node.get("feature"):
            node = nodes_by_id[
                tree_no,
                2 * node["node_no"]
                + (1 if features[node["feature"]] < node["threshold"] else 2),
            ]
        prediction += node["leaf"]
    return prediction


def wasserstein(sample_a: Sequence[float], sample_b: Sequence[float]) -> float:
    points = np.unique(np.concatenate([sample_a, sample_b]))
    cdfs = [
        np.searchsorted(np.sort(sample), points[:-1], "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return float(np.sum(np.abs(cdfs[0] - cdfs[1]) * np.diff(points)))


def drift_score(baseline: Sequence[float], sample: Sequence[float]) -> float:
    return wasserstein(baseline, sample) / max(float(np.std(baseline)), 0.001)


def replay_promotions(
    runs: Sequence[tuple[float, bool]],
) -> Iterator[tuple[float, bool]]:
    """For each ``(error, is_retrain)`` run, yield the current champion's error and whether the run was promoted."""
    champion_error = float("inf")
    for error, is_retrain in runs:
        promoted = not is_retrain or error < champion_error * 0.95
        yield champion_error, promoted
        if promoted:
            champion_error = error

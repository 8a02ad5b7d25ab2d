"""Settings for all jobs. The defaults describe the 2025 taxi demand service."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import Any, Literal

# Cutover from stored demand to the streaming count topic.
STREAM_START = datetime(2025, 7, 1)

# TTL of a count store entry, measured from its last write.
RETENTION = timedelta(days=8)

# A retrained model is promoted only if its error is below this multiple of the champion's error.
PROMOTION_FACTOR = 0.95


@dataclass(frozen=True)
class TripSettings:
    """Valid trip year, file name pattern and train/stream split time."""

    year: int = 2025
    file_pattern: str = "trips_{year}-{month:02d}.parquet"
    stream_start: datetime = STREAM_START

    def file_name(self, month: int) -> str:
        return self.file_pattern.format(year=self.year, month=month)


@dataclass(frozen=True)
class FeatureSettings:
    """Model feature configuration.

    ``monday`` is the ``day_of_week`` value for Monday. Values of 5 and above count as the weekend, so
    ``monday=1`` includes Friday. ``cyclic`` replaces the weekend and rush-hour flags with sine and
    cosine encodings of the hour and the weekday.
    """

    lags: tuple[int, ...] = (1, 24, 168)
    mean_widths: tuple[int, ...] = (3, 24, 168)
    deviation_widths: tuple[int, ...] = (24, 168)
    rush_hours: tuple[int, ...] = (7, 8, 9, 17, 18, 19)
    monday: int = 0
    cyclic: bool = False

    def __post_init__(self) -> None:
        if not self.lags or min(self.lags + self.mean_widths) < 1:
            raise ValueError(
                "at least one lag is needed, and lags and widths must be positive"
            )
        if any(width < 2 for width in self.deviation_widths):
            raise ValueError("a deviation needs a width of at least 2")

    @property
    def lookback(self) -> int:
        """The longest lag or rolling window, in hours."""
        return max(self.lags + self.mean_widths + self.deviation_widths)

    @property
    def lag_columns(self) -> dict[str, int]:
        return {f"lag_{lag}h": lag for lag in self.lags}

    @property
    def mean_columns(self) -> dict[str, int]:
        return {f"rolling_mean_{width}h": width for width in self.mean_widths}

    @property
    def deviation_columns(self) -> dict[str, int]:
        return {f"rolling_std_{width}h": width for width in self.deviation_widths}

    @property
    def trailing_columns(self) -> list[str]:
        """Names of the lag and rolling features computed from a zone's earlier counts."""
        return [*self.lag_columns, *self.mean_columns, *self.deviation_columns]

    @property
    def calendar_types(self) -> dict[str, str]:
        """Calendar features derived from the pickup hour, mapped to their Spark types."""
        date_part_types = dict.fromkeys(
            ["hour_of_day", "day_of_week", "month"], "bigint"
        )
        if self.cyclic:
            return date_part_types | dict.fromkeys(
                ["hour_sin", "hour_cos", "dow_sin", "dow_cos"], "double"
            )
        return date_part_types | dict.fromkeys(
            ["is_weekend", "is_rush_hour"], "boolean"
        )

    @property
    def model_types(self) -> dict[str, str]:
        """All model features in their declared order, mapped to their Spark types."""
        demand_feature_types = dict.fromkeys(
            [*self.trailing_columns, "zone_hour_avg"], "double"
        )
        return self.calendar_types | demand_feature_types | {"zone_id": "bigint"}

    @property
    def model_columns(self) -> list[str]:
        return list(self.model_types)


CYCLIC_FEATURES = FeatureSettings(monday=1, cyclic=True)


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters. ``bins`` is the maximum number of candidate split thresholds per feature."""

    max_trees: int = 2000
    learning_rate: float = 0.05
    max_depth: int = 6
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    patience: int = 50
    min_leaf_rows: int = 20
    bins: int = 128

    def __post_init__(self) -> None:
        if min(self.max_trees, self.patience) < 1:
            raise ValueError("max_trees and patience must be at least 1")


@dataclass(frozen=True)
class TrainingSettings:
    """Model and validation settings, and the policy for refreshing the drift baseline after retraining."""

    model_name: str = "zone_demand"
    features: FeatureSettings = FeatureSettings()
    boosting: BoostingSettings = BoostingSettings()
    validation_start: datetime = datetime(2025, 6, 1)
    holdout: timedelta = timedelta(days=30)
    promotion_factor: float = PROMOTION_FACTOR
    baseline_refresh: Literal["on_promotion", "always", "never"] = "on_promotion"

    def with_boosting(self, **overrides: Any) -> TrainingSettings:
        """Return a copy with the given ``boosting`` fields overridden."""
        return replace(self, boosting=replace(self.boosting, **overrides))


CYCLIC_TRAINING = TrainingSettings(
    model_name="zone_demand_cyclic",
    features=CYCLIC_FEATURES,
    boosting=BoostingSettings(learning_rate=0.03),
)


@dataclass(frozen=True)
class DriftSettings:
    """Thresholds for detecting demand drift and triggering retraining.

    A column has drifted when its score exceeds ``threshold``, and a window has drifted when more than
    ``tolerated_columns`` columns have. The score is the distance to the baseline divided by the baseline's standard
    deviation, which is floored at ``min_deviation``. If ``normalise`` is false, the score is the raw distance.
    """

    threshold: float = 0.1
    tolerated_columns: int = 2
    windows_to_retrain: int = 3
    calm_windows_to_reset: int = 2
    min_deviation: float = 0.001
    normalise: bool = True

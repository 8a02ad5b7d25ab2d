"""Detect demand drift from the training baseline and decide when it has lasted long enough to retrain.

Citywide checks first aggregate demand to four statistics per hour. Downstream table sizes then depend only on
the time range, not on the number of zones or messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.operators.wasserstein import ColumnComparison, distances
from demandgrid.session import map_concurrently
from demandgrid.settings import DriftSettings
from demandgrid.sources.scratch import materialize

MONITORED_COLUMNS = ["total_demand", "avg_demand", "std_demand", "peak_demand"]

WINDOW_STARTS = {"day": clock.day_start, "week": clock.week_start}


def compute_hourly_stats(counts_df: DataFrame) -> DataFrame:
    """Aggregate all zones by hour, returning the week start, message count and four monitored statistics."""
    stats_df = counts_df.groupBy("pickup_hour").agg(
        F.count("*").alias("messages"),
        F.try_sum("trip_count").alias("total_demand"),
        F.avg("trip_count").alias("avg_demand"),
        F.stddev_samp("trip_count").alias("std_demand"),
        F.max("trip_count").alias("peak_demand"),
    )
    week_start = clock.week_start("pickup_hour").alias("week_start")
    return stats_df.select("pickup_hour", week_start, "messages", *MONITORED_COLUMNS)


def build_baseline(train_df: DataFrame) -> DataFrame:
    """Build the drift baseline from the hourly statistics of the training data."""
    return compute_hourly_stats(train_df).select("pickup_hour", *MONITORED_COLUMNS)


def score_windows(
    baseline_df: DataFrame,
    stats_df: DataFrame,
    settings: DriftSettings = DriftSettings(),
    window: str = "week_start",
) -> DataFrame:
    """Compute a drift score against the baseline for each window and monitored column."""
    columns = [F.col(name).cast("double") for name in MONITORED_COLUMNS]
    combined_df = stats_df.select(window, *columns).unionByName(
        baseline_df.select(columns), allowMissingColumns=True
    )
    values_df = combined_df.unpivot(
        window, MONITORED_COLUMNS, "column_name", "value"
    ).withColumn("weight", F.lit(1))
    scores_df = _with_drift_score(
        distances(values_df, ["column_name"], window), settings
    )
    return scores_df.select(
        window,
        "column_name",
        F.col("size").alias("hours_used"),
        "distance",
        "score",
        "drifted",
    )


def detect_window_drift(
    scores_df: DataFrame,
    settings: DriftSettings = DriftSettings(),
    window: str = "week_start",
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate column scores into one drift result per window, with counters from :func:`with_drift_counters`."""
    drifted_names = F.sort_array(
        F.collect_list(F.when(F.col("drifted"), F.col("column_name")))
    )
    drift_df = scores_df.groupBy(*by, window).agg(
        F.max("score").alias("max_score"),
        F.count_if("drifted").alias("drifted_count"),
        F.array_join(drifted_names, ",").alias("drifted_columns"),
        F.avg(F.col("drifted").cast("double")).alias("drift_share"),
        (F.count_if("drifted") > settings.tolerated_columns).alias("is_drifted"),
    )
    return with_drift_counters(drift_df, "is_drifted", settings, window, by)


def with_drift_counters(
    drift_df: DataFrame,
    drifted_col: str,
    settings: DriftSettings = DriftSettings(),
    window: str = "week_start",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the running ``drift_counter`` and ``calm_counter`` after each window, and the ``retrain`` flag.

    The drift counter counts drifted windows and resets after ``calm_windows_to_reset`` consecutive windows without
    drift. It also triggers retraining and restarts on reaching ``windows_to_retrain``, hence the modulo.
    """
    running_window = (
        Window.partitionBy(*by)
        .orderBy(window)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_drifted = F.col(drifted_col)
    is_reset = F.col("calm_counter") >= settings.calm_windows_to_reset
    totals = {
        "_drifted": F.count_if(is_drifted).over(running_window),
        "_calm": F.count_if(~is_drifted).over(running_window),
    }

    def count_since_last(total_col: str, event: Column) -> Column:
        return F.col(total_col) - F.coalesce(
            F.max(F.when(event, F.col(total_col))).over(running_window), F.lit(0)
        )

    return (
        drift_df.withColumns(totals)
        .withColumn("calm_counter", count_since_last("_calm", is_drifted))
        .withColumn(
            "drift_counter",
            count_since_last("_drifted", is_reset) % settings.windows_to_retrain,
        )
        .withColumn("retrain", is_drifted & (F.col("drift_counter") == 0))
        .drop(*totals)
    )


def sweep_drift_settings(
    baseline_df: DataFrame,
    stats_df: DataFrame,
    thresholds: Sequence[float] = (0.05, 0.1, 0.2, 0.3),
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Count retraining triggers for daily and weekly windows at each threshold."""
    windows = [
        F.struct(
            F.lit(kind).alias("window_kind"),
            start_fn("pickup_hour").alias("window_start"),
        )
        for kind, start_fn in WINDOW_STARTS.items()
    ]
    exploded_thresholds = F.explode(F.lit(list(thresholds))).alias("threshold")
    scores_df = (
        score_windows(
            baseline_df,
            stats_df.withColumn("window", F.explode(F.array(*windows))),
            settings,
            "window",
        )
        .select("window.*", "column_name", "score", exploded_thresholds)
        .withColumn(
            "drifted", F.coalesce(F.col("score") > F.col("threshold"), F.lit(False))
        )
    )
    group_cols = ["window_kind", "threshold"]
    kinds_df = stats_df.sparkSession.range(1).select(
        F.explode(F.lit(list(WINDOW_STARTS))).alias("window_kind")
    )
    triggered_at = F.when(F.col("retrain"), F.col("window_start"))
    return (
        detect_window_drift(scores_df, settings, "window_start", group_cols)
        .unionByName(
            kinds_df.select("window_kind", exploded_thresholds),
            allowMissingColumns=True,
        )
        .groupBy(group_cols)
        .agg(
            F.count("window_start").alias("window_count"),
            F.count_if("is_drifted").alias("drifted_windows"),
            F.count(triggered_at).alias("trigger_count"),
            F.min(triggered_at).alias("first_trigger"),
            F.max(triggered_at).alias("last_trigger"),
        )
    )


def replay_with_baseline_refresh(
    initial_baseline_df: DataFrame,
    full_baseline_df: DataFrame,
    stats_df: DataFrame,
    holdout: timedelta,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Replay weekly drift detection, refreshing the baseline at each retraining trigger.

    The result includes ``baseline_no`` and ``baseline_hours``. ``full_baseline_df`` is the baseline over all feature
    rows. Each refresh filters it to the hours before the holdout, so demand is aggregated only once. Each trigger
    depends on the previous one, so triggers are found sequentially, using only the hourly statistics.
    """
    hourly_dfs = (initial_baseline_df, full_baseline_df, stats_df)
    baseline_df, full_baseline_df, remaining_df = map_concurrently(
        stats_df.sparkSession, materialize, hourly_dfs
    )
    last_hours_df = remaining_df.groupBy("week_start").agg(
        F.max("pickup_hour").alias("last_hour")
    )
    period_dfs: list[DataFrame] = []
    while True:
        metadata = {
            "baseline_no": len(period_dfs) + 1,
            "baseline_hours": baseline_df.count(),
        }
        drift_df = detect_window_drift(
            score_windows(baseline_df, remaining_df, settings), settings
        ).join(last_hours_df, "week_start")
        results_df = materialize(
            drift_df.withColumns(
                {name: F.lit(n).cast("bigint") for name, n in metadata.items()}
            )
        )
        trigger_time = results_df.filter("retrain").agg(F.min("last_hour")).first()[0]
        if trigger_time is None:
            return reduce(DataFrame.unionByName, period_dfs, results_df)
        period_dfs.append(
            results_df.filter(
                F.col("last_hour") <= clock.timestamp_literal(trigger_time)
            )
        )
        baseline_df = full_baseline_df.filter(
            F.col("pickup_hour")
            < clock.timestamp_literal(trigger_time) - F.lit(holdout)
        )
        remaining_df = remaining_df.filter(
            F.col("pickup_hour") > clock.timestamp_literal(trigger_time)
        )


def detect_zone_drift(
    train_df: DataFrame,
    current_df: DataFrame,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Compute weekly drift scores and counters for each zone against its own training counts."""
    week_start = clock.week_start("pickup_hour").alias("week_start")
    trip_count = F.col("trip_count").cast("double").alias("value")
    values_df = current_df.select("zone_id", trip_count, week_start).unionByName(
        train_df.select("zone_id", trip_count), allowMissingColumns=True
    )
    distances_df = distances(
        values_df.withColumn("weight", F.lit(1)), ["zone_id"], "week_start"
    )
    scores_df = _with_drift_score(
        distances_df.filter(F.col("distance").isNotNull()), settings
    )
    return with_drift_counters(scores_df, "drifted", settings, by=["zone_id"]).select(
        "zone_id",
        "week_start",
        F.col("size").alias("hours_used"),
        "score",
        "drifted",
        "drift_counter",
        "retrain",
    )


def detect_feature_drift(
    train_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    settings: DriftSettings = DriftSettings(),
    exact: bool = True,
) -> DataFrame:
    """Score each column's weekly distribution, pooled across zones, against its training distribution."""
    weekly_df = current_df.select(
        clock.week_start("pickup_hour").alias("week_start"), *columns
    )
    combined_df = materialize(
        weekly_df.unionByName(train_df.select(*columns), allowMissingColumns=True)
    )
    comparison = ColumnComparison(
        combined_df, columns, "week_start", settings.min_deviation
    )
    distances_df = comparison.exact() if exact else comparison.estimated()
    return _with_drift_score(distances_df, settings).withColumnRenamed(
        "size", "current_rows"
    )


def _with_drift_score(distances_df: DataFrame, settings: DriftSettings) -> DataFrame:
    scale = (
        F.greatest("baseline_std", F.lit(settings.min_deviation))
        if settings.normalise
        else F.lit(1.0)
    )
    score = F.col("distance") / scale
    return distances_df.withColumns(
        {
            "score": score,
            "drifted": F.coalesce(score > settings.threshold, F.lit(False)),
        }
    )

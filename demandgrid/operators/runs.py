"""Reports and promotion decisions based on the run log and the model registry.

The log can be heavily skewed towards one model, so no operator here collects all of a model's runs into a
single window partition or array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions.measures import finite_or_null
from demandgrid.operators.joins import join_skewed
from demandgrid.operators.ordering import (
    SEQUENCE_COL,
    partition_by_range,
    with_preceding_aggregates,
    with_row_index,
)
from demandgrid.settings import PROMOTION_FACTOR, FeatureSettings
from demandgrid.sources.scratch import materialize

RUN_ORDER = ["start_time", "run_id"]


def naive_metric_name(lag: int) -> str:
    """Return the name of the validation RMSE metric for the naive baseline at the given lag."""
    return f"baseline_lag{lag}_rmse"


def metric(name: str) -> Column:
    """Return a run's metric, or null if it wasn't logged."""
    return F.try_element_at("metrics", F.lit(name))


def best_naive_rmse(settings: FeatureSettings = FeatureSettings()) -> Column:
    """Return the lowest finite naive baseline RMSE that a run logged."""
    return F.array_min(
        F.array(
            *(finite_or_null(metric(naive_metric_name(lag))) for lag in settings.lags)
        )
    )


def explode_logged_values(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per tag, parameter and metric."""

    def map_to_structs(kind: str, column: str, is_numeric: bool = False) -> Column:
        def to_struct(entry: Column) -> Column:
            text, number = (
                (F.lit(None), entry["value"])
                if is_numeric
                else (entry["value"], F.lit(None))
            )
            return F.struct(
                F.lit(kind).alias("kind"),
                entry["key"].alias("entry_name"),
                text.cast("string").alias("text_value"),
                number.cast("double").alias("number_value"),
            )

        return F.transform(F.map_entries(column), to_struct)

    entry_arrays = [
        map_to_structs("tag", "tags"),
        map_to_structs("param", "params"),
        map_to_structs("metric", "metrics", is_numeric=True),
    ]
    return runs.select(
        "run_id", F.inline(F.flatten(F.array_compact(F.array(*entry_arrays))))
    )


def build_run_history(runs: DataFrame) -> DataFrame:
    """Return each model's runs, numbered chronologically, with their validation RMSE and promotion status."""
    promoted = metric("promoted")
    summaries = runs.select(
        "run_id",
        "model_name",
        F.when(F.col("run_name") != "", F.col("run_name"))
        .otherwise("unnamed")
        .alias("run_name"),
        "start_time",
        metric("val_rmse").alias("val_rmse"),
        F.when(promoted.isNull(), "base")
        .when(promoted == 1, "promoted")
        .otherwise("rejected")
        .alias("status"),
    )
    run_no = (F.col("position") + 1).alias("run_no")
    indexed = with_row_index(summaries, "position", RUN_ORDER, keys=["model_name"])
    return indexed.select(
        "run_id", "model_name", run_no, "run_name", "start_time", "val_rmse", "status"
    )


def get_champions(
    runs: DataFrame, versions: DataFrame, factor: float = PROMOTION_FACTOR
) -> DataFrame:
    """Return each model's latest version, its logged RMSE (infinity if unknown) and the promotion threshold."""
    all_models = versions.select("model_name", "model_version", "run_id").unionByName(
        runs.select("model_name").distinct(), allowMissingColumns=True
    )
    latest_versions = all_models.groupBy("model_name").agg(
        F.max("model_version").alias("model_version"),
        F.max_by("run_id", "model_version").alias("run_id"),
    )
    rmse = _null_to_infinity(F.col("val_rmse"))
    return _with_run_error(latest_versions, runs).select(
        "model_name",
        "model_version",
        "run_id",
        rmse.alias("champion_rmse"),
        (rmse * factor).alias("promotion_bar"),
    )


def audit_promotions(
    runs: DataFrame, versions: DataFrame, factor: float = PROMOTION_FACTOR
) -> DataFrame:
    """Evaluate each retrain against the champion as of its start time and compare with the logged decision."""
    registrations = _with_run_error(versions, runs).select(
        "model_name",
        F.col("registered_at").alias("time"),
        "model_version",
        F.struct("model_version", "val_rmse").alias("registered"),
    )
    retrains = runs.filter(_is_retrain() & metric("val_rmse").isNotNull()).select(
        "model_name",
        F.col("start_time").alias("time"),
        "run_id",
        metric("val_rmse").alias("val_rmse"),
        (metric("promoted") == 1).alias("logged_promoted"),
    )
    # Registrations have a null ``run_id`` here, so they sort before runs that start at the same time.
    sort_cols = ["model_name", "time", "run_id", "model_version"]
    timeline = partition_by_range(
        retrains.unionByName(registrations, allowMissingColumns=True), sort_cols
    )
    with_champion = with_preceding_aggregates(
        timeline, ["model_name"], maxima={"champion": F.col("registered")}
    )
    champion_rmse = _null_to_infinity(F.col("champion.val_rmse"))
    should_promote = ~F.isnan(champion_rmse) & (
        F.col("val_rmse") < champion_rmse * factor
    )
    return with_champion.filter(F.col("run_id").isNotNull()).select(
        "run_id",
        "model_name",
        "val_rmse",
        F.col("champion.model_version").alias("champion_version"),
        champion_rmse.alias("champion_rmse"),
        should_promote.alias("should_promote"),
        "logged_promoted",
        (should_promote == F.col("logged_promoted")).alias("agrees"),
    )


def replay_promotions(
    runs: DataFrame, factor: float = PROMOTION_FACTOR, batch_size: int = 512
) -> DataFrame:
    """Reconstruct each model's promotion history using only the finished runs.

    An initial training run is always promoted, so it starts a segment (``era``) that is independent of earlier
    ones. Segments are processed in parallel, ``batch_size`` runs at a time.
    """
    finished_runs = runs.select(
        "model_name",
        *RUN_ORDER,
        finite_or_null(metric("val_rmse")).alias("val_rmse"),
        _is_retrain().alias("is_retrain"),
    ).filter(F.col("val_rmse").isNotNull())
    partitioned = partition_by_range(finished_runs, ["model_name", *RUN_ORDER])

    segment_start = F.when(~F.col("is_retrain"), F.col(SEQUENCE_COL))
    segmented = with_preceding_aggregates(
        partitioned, ["model_name"], maxima={"era": segment_start}
    ).select(
        "model_name",
        F.coalesce(segment_start, "era", F.lit(-1)).alias("era"),
        SEQUENCE_COL,
        "val_rmse",
    )
    promoted_runs = _find_promoted_runs(segmented, factor, batch_size).withColumn(
        "promoted", F.lit(True)
    )

    is_promoted = F.col("promoted")
    decisions = with_preceding_aggregates(
        partitioned.join(promoted_runs, SEQUENCE_COL, "left").fillna(False, "promoted"),
        ["model_name"],
        maxima={"champion": F.when(is_promoted, F.struct(SEQUENCE_COL, "val_rmse"))},
        sums={"earlier_versions": is_promoted.cast("int")},
    )
    return decisions.select(
        "run_id",
        "model_name",
        "val_rmse",
        _null_to_infinity(F.col("champion.val_rmse")).alias("champion_rmse"),
        "promoted",
        F.when(is_promoted, F.col("earlier_versions") + 1).alias("model_version"),
    )


def get_pending_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Assign the next version numbers to finished initial or promoted runs that are not yet registered."""
    is_eligible = finite_or_null(metric("val_rmse")).isNotNull() & (
        ~_is_retrain() | (metric("promoted") == 1)
    )
    registered = versions.select("run_id").distinct()
    pending = (
        runs.filter(is_eligible)
        .join(registered, "run_id", "anti")
        .select("model_name", *RUN_ORDER)
    )
    max_versions = versions.groupBy("model_name").agg(
        F.max("model_version").alias("highest")
    )
    next_version = F.coalesce("highest", F.lit(0)) + F.col("position") + 1
    indexed = with_row_index(pending, "position", RUN_ORDER, keys=["model_name"])
    joined = join_skewed(indexed, max_versions, ["model_name"], "left")
    return joined.select("model_name", next_version.alias("model_version"), "run_id")


def compute_model_gains(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each model's relative RMSE improvement from first to best version, plus the first's best naive RMSE."""
    run_errors = runs.select(
        "run_id",
        finite_or_null(metric("val_rmse")).alias("val_rmse"),
        best_naive_rmse().alias("naive_rmse"),
    )
    first_rmse = F.min_by("val_rmse", "model_version")
    best_rmse = F.min("val_rmse")
    return (
        versions.join(run_errors.filter(F.col("val_rmse").isNotNull()), "run_id")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("version_count"),
            F.min("model_version").alias("first_version"),
            first_rmse.alias("first_rmse"),
            F.min_by("model_version", F.struct("val_rmse", "model_version")).alias(
                "best_version"
            ),
            best_rmse.alias("best_rmse"),
            F.try_divide(first_rmse - best_rmse, first_rmse).alias("gain"),
            F.min_by("naive_rmse", "model_version").alias("naive_rmse"),
        )
    )


def _is_retrain() -> Column:
    return F.coalesce(F.map_contains_key("tags", "trigger"), F.lit(False))


def _null_to_infinity(error: Column) -> Column:
    return F.coalesce(error, F.lit(math.inf))


def _with_run_error(versions: DataFrame, runs: DataFrame) -> DataFrame:
    return versions.join(
        runs.select("run_id", metric("val_rmse").alias("val_rmse")), "run_id", "left"
    )


def _find_promoted_runs(runs: DataFrame, factor: float, batch_size: int) -> DataFrame:
    """Return the ``SEQUENCE_COL`` value of every promoted run.

    Each iteration evaluates the first ``batch_size`` candidates per segment, a limit that Spark applies before
    the shuffle. The promotion threshold (``bar``) only decreases, so later runs that are not below the new
    threshold can never be promoted and are pruned. The rest, usually none, carry over to the next iteration.
    """
    segment_keys = ["model_name", "era"]
    empty_promotions = F.array().cast(
        f"array<struct<{SEQUENCE_COL}:bigint,val_rmse:double>>"
    )

    def current_threshold(promotions: Column) -> Column:
        return F.coalesce(
            F.try_element_at(promotions, F.lit(-1))["val_rmse"] * factor, F.col("bar")
        )

    def append_if_promoted(acc: Column, run: Column) -> Column:
        return F.when(
            run["val_rmse"] < current_threshold(acc), F.array_append(acc, run)
        ).otherwise(acc)

    candidates = materialize(runs).withColumn("bar", F.lit(math.inf))
    promoted = candidates.select(SEQUENCE_COL).limit(0)
    while True:
        batch_results = materialize(
            candidates.withColumn(
                "turn",
                F.row_number().over(
                    Window.partitionBy(segment_keys).orderBy(SEQUENCE_COL)
                ),
            )
            .filter(F.col("turn") <= batch_size)
            .groupBy(*segment_keys, "bar")
            .agg(
                F.sort_array(F.collect_list(F.struct(SEQUENCE_COL, "val_rmse"))).alias(
                    "runs"
                ),
                F.when(F.count("*") == batch_size, F.max(SEQUENCE_COL)).alias(
                    "stopped_at"
                ),
            )
            .select(
                *segment_keys,
                "bar",
                "stopped_at",
                F.aggregate("runs", empty_promotions, append_if_promoted).alias(
                    "winners"
                ),
            )
        )
        promoted = promoted.unionByName(
            batch_results.select(
                F.explode(f"winners.{SEQUENCE_COL}").alias(SEQUENCE_COL)
            )
        )
        unfinished = batch_results.filter(F.col("stopped_at").isNotNull())
        if unfinished.isEmpty():
            return promoted
        thresholds = unfinished.select(
            *segment_keys,
            "stopped_at",
            current_threshold(F.col("winners")).alias("bar"),
        )
        # A negative threshold is the exception: it increases towards 0, so negative errors are never pruned.
        is_candidate = (F.col(SEQUENCE_COL) > F.col("stopped_at")) & (
            F.col("val_rmse") < F.greatest("bar", F.lit(0.0))
        )
        candidates = materialize(
            candidates.drop("bar")
            .join(thresholds, segment_keys)
            .filter(is_candidate)
            .drop("stopped_at")
        )

"""Test the physical plan properties needed at scale, such as pushdown, shuffle counts and skew handling."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.functions import clock
from demandgrid.operators import history, point_in_time, requests
from demandgrid.operators.joins import join_salted, apply_bloom_filter
from demandgrid.operators.trips import in_declared_zones
from demandgrid.queries import drift, features, trips
from demandgrid.queries.inputs import Inputs
from demandgrid.sources.scratch import materialize
from tests.support import make_df, hour_range, collect_sorted


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def crowded(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds so low that a few thousand rows count as skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_trip_scan_uses_predicate_pushdown_and_column_pruning(
    spark, rough_tables, plan_of
):
    plan = plan_of(trips.clean_trips(spark, rough_tables), "formatted")
    assert (
        "LessThan(tpep_pickup_datetime,2026-01-01" in plan
        and "GreaterThan(fare_amount,0.0)" in plan
    )
    assert "payment_type" not in plan and "source_file" not in plan


def test_training_matrix_uses_single_shuffle(spark, rough_tables, plan_of):
    assert plan_of(features.training_matrix(spark, rough_tables)).count("Exchange") == 1


def test_baseline_prunes_unused_features(spark, rough_tables, plan_of):
    plan = plan_of(Inputs(spark, rough_tables).baseline, "formatted")
    assert "lag(" not in plan and "LessThan(pickup_hour,2025-06-01" in plan


def test_messages_are_parsed_once(spark, rough_tables, plan_of):
    assert (
        plan_of(drift.citywide_hourly_stats(spark, rough_tables)).count("from_json")
        == 1
    )


def test_next_hour_features_shuffle_only_recent_counts(spark, rough_tables, plan_of):
    counts_df = Inputs(spark, rough_tables).zone_counts.withColumn(
        "msg_offset", F.lit(0)
    )
    assert "168, Partial" in plan_of(point_in_time.build_next_hour_features(counts_df))


@pytest.mark.parametrize(
    "join",
    [requests.look_up_counts, point_in_time.trailing_at, in_declared_zones],
    ids=lambda join: join.__name__,
)
def test_skew_join_splits_hot_key_across_tasks(crowded, plan_of, join):
    hour_col = clock.timestamp_literal(datetime(2025, 7, 1)) + clock.hours_interval(
        F.greatest(F.col("id") - 59_900, F.lit(0))
    )
    requests_df = crowded.range(60_000, numPartitions=6).select(
        F.col("id").alias("request_id"),
        F.lit(7).cast("bigint").alias("zone_id"),
        hour_col.alias("pickup_hour"),
    )
    requests_df = requests_df.withColumn("pickup_time", F.col("pickup_hour"))
    stored_df = materialize(
        make_df(crowded, [(7, datetime(2025, 7, 1), 3)], schemas.DEMAND)
    )
    joined_df = join(
        materialize(requests_df),
        history.merge_demand(stored_df, make_df(crowded, [], schemas.VALID_MESSAGES)),
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_point_in_time_features_skip_finalized_hours_and_handle_skew_in_both_joins(
    crowded, plan_of, monkeypatch
):
    def timestamp_sql(hours: str) -> str:
        return f"TIMESTAMP_NTZ '2025-08-01' + INTERVAL 1 HOUR * ({hours})"

    requests_df = crowded.range(12_000, numPartitions=6).selectExpr(
        "id AS request_id",
        f"{timestamp_sql('200')} AS received_at",
        "7L AS zone_id",
        f"{timestamp_sql('200')} AS pickup_hour",
    )
    valid_messages_df = crowded.range(400).selectExpr(
        "id AS msg_offset",
        f"{timestamp_sql('id + 1')} received_at",
        "7L zone_id",
        f"{timestamp_sql('id')} pickup_hour",
        "2L trip_count",
    )
    captured_joins = []
    salted_join = partial(join_salted, min_rows_per_task=10)
    monkeypatch.setattr(
        point_in_time,
        "join_salted",
        lambda *args: captured_joins.append(salted_join(*args)) or captured_joins[0],
    )
    crowded.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    crowded.conf.set("spark.sql.shuffle.partitions", "16")
    features_df = point_in_time.with_point_in_time_features(
        materialize(requests_df),
        make_df(crowded, [], schemas.DEMAND),
        valid_messages_df,
    )

    assert {
        (row.known_hours, row.rolling_mean_168h) for row in features_df.collect()
    } == {(168, 2.0)}
    assert "skew=true" in plan_of(features_df)
    partition_sizes = [
        row_count
        for _, row_count in captured_joins[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) <= 5 * 12_000 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(crowded, how):
    left_df = crowded.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, nullif(id % 50, 9), 7) AS key"
    )
    right_df = crowded.range(400).selectExpr("id AS partner", "id % 40 AS key")
    join_condition = F.col("partner") < F.col("id")
    crowded.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    salted_df = join_salted(
        left_df, right_df, ["key"], join_condition, "id", how, min_rows_per_task=10
    )
    unsalted_df = left_df.join(
        right_df.withColumnRenamed("key", "other"),
        [F.col("key") == F.col("other"), join_condition],
        how,
    )
    assert collect_sorted(salted_df) == collect_sorted(unsalted_df.drop("other"))
    assert (
        salted_df.select("key", F.spark_partition_id())
        .distinct()
        .filter("key = 7")
        .count()
        > 3
    )


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), ["id"]
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 10_000 and false_positives < 10


def test_finalized_lags_use_aggregates_instead_of_join(spark, monkeypatch):
    hours = hour_range(datetime(2025, 8, 1), 201)
    message_rows = [
        (offset, hours[offset + 1], 7, hours[offset], offset) for offset in range(200)
    ]
    requests_df = make_df(
        spark,
        [(1, 7, hours[200])],
        "request_id bigint, zone_id bigint, pickup_hour timestamp_ntz",
    )
    captured_joins = []
    monkeypatch.setattr(
        point_in_time,
        "join_salted",
        lambda *args: captured_joins.append(join_salted(*args)) or captured_joins[0],
    )
    features_df = point_in_time.with_point_in_time_features(
        requests_df.withColumn("received_at", F.col("pickup_hour")),
        make_df(spark, [], schemas.DEMAND),
        make_df(spark, message_rows, schemas.VALID_MESSAGES),
    )
    assert collect_sorted(features_df, "lag_1h", "lag_24h", "lag_168h") == [
        (199, 176, 32)
    ]
    assert captured_joins[0].count() == 2

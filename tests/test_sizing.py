"""Test that partition counts for feature sorts scale with row count and do not affect results."""

from __future__ import annotations

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.operators import features, history
from demandgrid.queries import (
    drift,
    drift_sql,
    evaluation,
    evaluation_sql,
    features_sql,
)
from demandgrid.queries import features as feature_queries
from demandgrid.queries.inputs import Inputs
from demandgrid.sources import sizing
from demandgrid.sources.scratch import materialize
from demandgrid.sources.table import PartitionedTable
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted

ROWS_PER_TASK = 2_000


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_demand_df(spark, num_zones: int) -> DataFrame:
    hour_expr = f"TIMESTAMP_NTZ '2025-05-24' + INTERVAL 1 HOUR * (id div {num_zones}) AS pickup_hour"
    return spark.range(200 * num_zones).selectExpr(
        hour_expr, f"id % {num_zones} AS zone_id", "id % 7 AS trip_count"
    )


@pytest.mark.parametrize("zones", [50, 150])
def test_matrix_partition_count_scales_with_rows_in_single_shuffle(
    spark, tmp_path, capsys, zones
):
    make_demand_df(spark, zones).write.parquet(f"{tmp_path}/odd [name]")
    matrix_df = features.build_training_matrix(spark.read.parquet(f"{tmp_path}/odd*"))
    matrix_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert matrix_df.rdd.getNumPartitions() == 200 * zones // ROWS_PER_TASK


def test_version_metrics_are_unchanged_by_repartitioning(
    spark, rough_tables, capsys, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    metrics_df = evaluation.model_version_metrics(spark, rough_tables)
    metrics_df.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(
        metrics_df.toArrow(), run_sql(evaluation_sql.VERSION_ERRORS, rough_tables)
    )


def test_merge_history_by_zone_keeps_latest_of_many_updates(spark):
    stored_df = materialize(make_demand_df(spark, 50))
    message_rows = [
        (i * 10_000, datetime(2025, 7, 1), 49 + i % 2, datetime(2025, 5, 24), -i)
        for i in range(400)
    ]
    valid_messages_df = materialize(
        make_df(spark, message_rows, schemas.VALID_MESSAGES)
    )
    merged_df = history.merge_history(stored_df, valid_messages_df, by_zone=True)
    assert merged_df.rdd.getNumPartitions() == math.ceil(10_400 / ROWS_PER_TASK)
    assert collect_sorted(merged_df) == collect_sorted(
        history.merge_history(stored_df, valid_messages_df)
    )


def test_feature_table_write_limits_rows_per_task(spark, tmp_path):
    make_demand_df(spark, 150).write.parquet(f"{tmp_path}/zone_counts.parquet")
    features_df = feature_queries.build_feature_table(spark, str(tmp_path))
    assert sum("part=2025-05-01" in file for file in features_df.inputFiles()) == 15
    assert_same_rows(
        features_df.toArrow(), run_sql(features_sql.FEATURE_TABLE, str(tmp_path))
    )


def test_upsert_limits_rows_per_task(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), schemas.DEMAND)
    demand_df = make_demand_df(spark, 100)
    table.overwrite(demand_df)
    table.upsert(
        materialize(
            demand_df.filter("zone_id < 50").withColumn("trip_count", F.lit(-1))
        ),
        schemas.ZONE_HOUR_KEY,
    )
    assert (
        max(
            row_count
            for _, row_count in table.read()
            .groupBy(F.input_file_name())
            .count()
            .collect()
        )
        <= ROWS_PER_TASK
    )
    assert collect_sorted(table.read().groupBy(F.col("trip_count") < 0).count()) == [
        (False, 10_000),
        (True, 10_000),
    ]


def test_baseline_snapshots_are_unchanged_by_repartitioning(
    spark, rough_tables, monkeypatch
):
    partition_counts = []
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(
        drift,
        "materialize",
        lambda df: partition_counts.append(df.rdd.getNumPartitions()) or df,
    )
    snapshots_df = drift.baseline_snapshots(spark, rough_tables)
    assert (
        len(partition_counts) == 2
        and min(partition_counts)
        >= Inputs(spark, rough_tables).zone_counts.count() / 500
    )
    assert_same_rows(
        snapshots_df.toArrow(), run_sql(drift_sql.BASELINE_SNAPSHOTS, rough_tables)
    )


def test_partition_sizing_handles_parquet_files_without_extension(spark, tmp_path):
    (tmp_path / "zone_counts.parquet").mkdir()
    pq.write_table(
        make_demand_df(spark, 150).toArrow(),
        tmp_path / "zone_counts.parquet" / "000000_0",
    )
    features_df = feature_queries.build_feature_table(spark, str(tmp_path))
    assert sum("part=2025-05-01" in file for file in features_df.inputFiles()) == 15
    assert features_df.count() == 150 * (200 - 168)


def test_non_parquet_input_produces_same_features(spark, tmp_path):
    demand_df = make_demand_df(spark, 3)
    demand_df.write.json(f"{tmp_path}/demand")
    json_df = spark.read.schema(demand_df.schema).json(f"{tmp_path}/demand")
    assert collect_sorted(features.build_features(json_df)) == collect_sorted(
        features.build_features(demand_df)
    )

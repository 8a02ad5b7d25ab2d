"""Test that streaming jobs match batch results across arbitrary input splits, restarts and micro-batch replays."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandgrid import schemas
from demandgrid.queries import streams_sql
from demandgrid.queries.inputs import Inputs
from demandgrid.sources.table import PartitionedTable
from demandgrid.sources.topic import FolderTopic
from demandgrid.sources.trip_files import TripFiles
from demandgrid.streaming.aggregates import NextHourFeatures, TripCounts, WeeklyTotals
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def data(spark, rough_tables):
    return Inputs(spark, rough_tables)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "messages"))


@pytest.fixture
def calls(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "requests"), schemas.REQUESTS)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def split_unordered(df: DataFrame, column: str) -> list[DataFrame]:
    """Split the rows into two batches by the hash of a column to simulate out-of-order arrival."""
    return [df.filter(F.pmod(F.xxhash64(column), 2) == bucket) for bucket in range(2)]


def run_with_restarts(
    batches: list,
    publish: Callable,
    start_query: Callable[[], StreamingQuery],
    checkpoint_dir: str,
) -> None:
    """Restart the query for each batch, then replay the last batch by simulating a crash just before its commit."""
    for batch in batches:
        publish(batch)
        start_query().awaitTermination()
    for commit_file in Path(checkpoint_dir, "commits").glob(f"*{len(batches) - 1}*"):
        commit_file.unlink()
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == len(batches) - 1


def assert_matches_sql(actual_df: DataFrame, sql: str, inputs: Inputs) -> None:
    assert_same_rows(actual_df.toArrow(), run_sql(sql, inputs.folder))


def test_late_messages_update_closed_week_totals(spark, data, topic, output, progress):
    batches = split_unordered(data.count_messages, "msg_offset")
    run_with_restarts(
        batches,
        topic.publish,
        lambda: WeeklyTotals(spark, output).start(topic.stream(), progress),
        progress,
    )
    assert_matches_sql(
        WeeklyTotals(spark, output).weeks.read(), streams_sql.CLOSED_WEEK_TOTALS, data
    )


def test_next_hour_features_reflect_corrections(spark, data, topic, output, progress):
    def start_query():
        job = NextHourFeatures(spark, output)
        job.seed(data.zone_counts)
        return job.start(topic.stream(), progress)

    run_with_restarts(
        split_unordered(data.count_messages, "msg_offset"),
        topic.publish,
        start_query,
        progress,
    )
    assert_matches_sql(
        NextHourFeatures(spark, output).read(), streams_sql.NEXT_HOUR_FEATURES, data
    )


def test_trip_files_are_counted_exactly_once(spark, data, tmp_path, output, progress):
    trip_files = TripFiles(spark, str(tmp_path / "raw"))
    is_first_batch = F.col("source_file").startswith("trips")
    batches = [data.trips.filter(is_first_batch), data.trips.filter(~is_first_batch)]
    run_with_restarts(
        batches,
        trip_files.land,
        lambda: TripCounts(data.zones, output).start(trip_files.stream(), progress),
        progress,
    )
    assert_matches_sql(
        TripCounts(data.zones, output).counts.read(),
        streams_sql.HOURLY_TRIP_COUNTS,
        data,
    )


def backdate(files: list[Path], days: int) -> None:
    for file in files:
        os.utime(file, (time.time() - days * 86_400,) * 2)


def test_resumed_table_stream_ingests_file_with_month_old_mtime(
    spark, data, tmp_path, output, progress
):
    (tmp_path / "trips.parquet").mkdir()
    for age_days, batch_df in zip((0, 30), split_unordered(data.trips, "source_file")):
        pq.write_table(
            batch_df.toArrow(),
            file := tmp_path / "trips.parquet" / f"{age_days}.parquet",
        )
        backdate([file], age_days)
        TripCounts(data.zones, output).start(
            Inputs(spark, str(tmp_path)).stream("trips"), progress
        ).awaitTermination()
    assert_matches_sql(
        TripCounts(data.zones, output).counts.read(),
        streams_sql.HOURLY_TRIP_COUNTS,
        data,
    )

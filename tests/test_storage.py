"""Test stored tables, snapshots, trip files, topics and the count store."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.operators.messages import good_messages
from demandgrid.plans import preprocessing
from demandgrid.session import map_concurrently
from demandgrid.sources.files import StoragePath
from demandgrid.sources.scratch import materialize, create_scratch_folder, scratch_scope
from demandgrid.sources.snapshots import SnapshotStore
from demandgrid.sources.table import OutputTable, PartitionedTable, read_input
from demandgrid.sources.topic import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from demandgrid.sources.trip_files import TripFiles, TripTable
from tests.support import HOUR, make_df, collect_sorted

JUNE = datetime(2025, 6, 30, 23)
JULY = datetime(2025, 7, 1)
KEY_VALUE_SCHEMA = "key bigint, value string"


def make_trip(
    source_file: str, pickup_time: datetime | None, zone: int = 1, fare: float = 8.0
) -> tuple:
    return source_file, pickup_time, None, zone, 1.2, None, fare, None, 1


def make_failing_df(spark):
    return spark.range(10).selectExpr(
        "id AS key", "if(id < 9, 'x', raise_error('lost')) AS value"
    )


@pytest.fixture
def table(spark, tmp_path):
    key_value_table = PartitionedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, part_by=F.col("key") % 2
    )
    key_value_table.overwrite(
        make_df(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA)
    )
    return key_value_table


@pytest.fixture
def zones(spark):
    return make_df(spark, [(1,), (263,)], "zone_id bigint")


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite(make_failing_df(spark))
    assert collect_sorted(read_input(spark, table.path, KEY_VALUE_SCHEMA)) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_upsert_rewrites_only_affected_partitions_and_isolates_existing_readers(
    spark, table
):
    pre_upsert_df = table.read()
    even_partition_files = table.read(["0"]).inputFiles()
    PartitionedTable(
        spark, table.path, KEY_VALUE_SCHEMA, part_by=F.col("key") % 2
    ).upsert(make_df(spark, [(3, "C"), (5, "E")], KEY_VALUE_SCHEMA), ["key"])
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b"), (3, "C"), (5, "E")]
    assert table.read(["0"]).inputFiles() == even_partition_files
    assert collect_sorted(pre_upsert_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_write_fails_on_concurrent_commit(spark, table, monkeypatch):
    original_publish = StoragePath.publish_as

    def publish_after_concurrent_write(staging_path, target):
        monkeypatch.undo()
        PartitionedTable(spark, table.path, KEY_VALUE_SCHEMA).overwrite(
            make_df(spark, [(8, "first")], KEY_VALUE_SCHEMA)
        )
        original_publish(staging_path, target)

    monkeypatch.setattr(StoragePath, "publish_as", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        table.overwrite(make_df(spark, [(9, "second")], KEY_VALUE_SCHEMA))
    assert collect_sorted(table.read()) == [(8, "first")]


def test_repeated_writes_retain_fixed_number_of_versions(spark, table):
    for i in range(10):
        table.upsert(make_df(spark, [(1, str(i))], KEY_VALUE_SCHEMA), ["key"])
    assert collect_sorted(table.read()) == [(1, "9"), (2, "b"), (3, "c")]
    assert (
        len(table.unused_folders()) == 3
        and len(list(Path(table.path).glob("*/part=1"))) == 4
    )
    table.overwrite(make_df(spark, [], KEY_VALUE_SCHEMA))
    assert table.exists() and table.read().isEmpty()


def test_output_table_is_plain_parquet_and_soft_deletes_previous_run_files(
    spark, tmp_path, monkeypatch
):
    output = OutputTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, part_by=F.col("key") % 2
    )
    output.overwrite(make_df(spark, [(1, "a"), (2, "b")], KEY_VALUE_SCHEMA))
    monkeypatch.setattr("demandgrid.sources.table._written_in_this_run", {})
    output.upsert(make_df(spark, [(1, "A")], KEY_VALUE_SCHEMA), ["key"])
    assert collect_sorted(spark.read.parquet(output.path), "key", "value") == [
        (1, "A"),
        (2, "b"),
    ]

    output.overwrite(make_df(spark, [(4, "d")], KEY_VALUE_SCHEMA))
    assert collect_sorted(spark.read.parquet(output.path), "key", "value") == [(4, "d")]
    assert collect_sorted(
        spark.read.parquet(output.path, recursiveFileLookup=True)
    ) == [(4, "d")]
    (previous_run_dir,) = output.unused_folders()
    assert len(list(Path(previous_run_dir).glob("*/*.parquet"))) == 2


def test_snapshot_store_preserves_original_as_fallback(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with pytest.raises(FileNotFoundError):
        snapshots.read()
    snapshots.original.overwrite(make_df(spark, [(1, "first")], KEY_VALUE_SCHEMA))
    assert collect_sorted(snapshots.read()) == [(1, "first")]
    for rows in ([(2, "second"), (3, "second")], [(4, "third")]):
        snapshots.save(make_df(spark, rows, KEY_VALUE_SCHEMA))
        assert collect_sorted(snapshots.read()) == rows
    assert collect_sorted(snapshots.original.read()) == [(1, "first")]


def test_scratch_scope_deletes_only_directories_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_dirs = map_concurrently(
            spark,
            lambda purpose: Path(create_scratch_folder(spark, purpose)),
            ["one", "two"],
        )
        assert all(folder.is_dir() for folder in scratch_dirs)
    assert {str(folder.parent) for folder in scratch_dirs} == {
        spark.conf.get("spark.checkpoint.dir")
    }
    assert not any(folder.exists() for folder in scratch_dirs) and outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "frame"
        )


def test_preprocess_months_writes_train_and_stream_tables_idempotently(
    spark, tmp_path, zones
):
    raw_dir = tmp_path / "raw files"
    raw_dir.mkdir()
    pickups_by_month = {
        6: [JUNE - HOUR, JULY + HOUR / 2],
        7: [JULY + HOUR / 3],
        8: [JULY + 5 * HOUR],
    }
    for month, pickup_times in pickups_by_month.items():
        columns = {
            "tpep_pickup_datetime": pickup_times,
            "PULocationID": pa.array([1] * len(pickup_times), pa.int32()),
        }
        columns |= {
            "trip_distance": [1.0] * len(pickup_times),
            "fare_amount": [5.0] * len(pickup_times),
        }
        pq.write_table(pa.table(columns), raw_dir / f"trips_2025-{month:02d}.parquet")

    for _ in range(2):
        tables = preprocessing.preprocess_months(
            zones, pickups_by_month, str(raw_dir), str(tmp_path / "demand")
        )
        assert collect_sorted(
            tables.read().filter("zone_id = 1"), "pickup_hour", "trip_count", "split"
        ) == [
            (JUNE - HOUR, 1, "train"),
            (JUNE, 0, "train"),
            (JULY, 2, "stream"),
            (JULY + 5 * HOUR, 1, "stream"),
        ]
        assert tables.read().filter("zone_id = 263 AND trip_count = 0").count() == 4
        assert collect_sorted(
            spark.read.parquet(tables.train.path).drop("write")
        ) == collect_sorted(tables.train.read())
    with pytest.raises(FileNotFoundError, match="trips_2025-09.parquet"):
        preprocessing.preprocess_months(
            zones, [8, 9], str(raw_dir), str(tmp_path / "demand")
        )


def test_reingesting_a_file_replaces_its_previous_counts(spark, tmp_path, zones):
    counts = preprocessing.IncrementalTripCounts(spark, str(tmp_path))

    def ingest(*trips):
        counts.deliver(
            TripTable(make_df(spark, trips, schemas.TRIPS)),
            [source_file for source_file, *_ in trips],
            zones,
        )
        return collect_sorted(counts.read())

    assert ingest(
        make_trip("a", JUNE), make_trip("a", JUNE), make_trip("b/ü", JUNE)
    ) == [(1, JUNE, 3, 2)]
    assert ingest(make_trip("a", JULY)) == [(1, JUNE, 1, 1), (1, JULY, 1, 1)]
    assert ingest(make_trip("b/ü", JUNE, fare=0.0)) == [(1, JULY, 1, 1)]
    with pytest.raises(FileNotFoundError, match="absent"):
        counts.deliver(TripFiles(spark, str(tmp_path / "raw")), ["absent"], zones)


def test_rejected_trips_are_quarantined_unchanged(spark, tmp_path, zones):
    rejected_trips = {
        make_trip("a", None): "no_pickup_time",
        make_trip("a", JUNE, zone=2): "unknown_zone",
    }
    preprocessing.quarantine_trips(
        make_df(spark, [make_trip("a", JUNE), *rejected_trips], schemas.TRIPS),
        zones,
        str(tmp_path),
    )
    quarantined_df = read_input(
        spark, str(tmp_path), f"{schemas.TRIPS}, outcome string"
    )
    assert collect_sorted(quarantined_df) == [
        (*row, outcome) for row, outcome in rejected_trips.items()
    ]


def test_kafka_records_are_keyed_by_zone_and_round_trip(spark):
    assert isinstance(
        open_topic(spark, "kafka://broker.invalid:9092/counts"), KafkaTopic
    )
    payload = '{"zone_id":7,"pickup_hour":"2025-07-01T00:00:00","trip_count":1}'
    records_df = to_kafka_records(
        make_df(spark, [(1, JULY, payload)], schemas.MESSAGES)
    )
    assert collect_sorted(records_df) == [("7", payload)]
    consumed_df = records_df.selectExpr(
        "binary(value) AS value", "4L AS offset", f"TIMESTAMP '{JULY}' AS timestamp"
    )
    assert collect_sorted(from_kafka_records(consumed_df)) == [(4, JULY, payload)]

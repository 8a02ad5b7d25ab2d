"""Topics for count messages or forecast requests, backed by a directory of Parquet segments or by Kafka."""

from __future__ import annotations

import time
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid import schemas
from demandgrid.functions import clock
from demandgrid.sources.file_stream import (
    default_batch_bytes,
    create_file_stream_reader,
)
from demandgrid.sources.files import StoragePath
from demandgrid.sources.scratch import materialize

_KAFKA_SCHEME = "kafka://"

# Approximate message size, needed because Kafka limits batches by message count rather than bytes.
_BYTES_PER_MESSAGE = 100


class Topic(Protocol):
    """An ordered log that supports batch and streaming reads."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, in micro-batches of up to roughly ``batch_bytes``."""

    def publish(self, df: DataFrame) -> None:
        """Append ``df`` to the topic. Its partitions must already be in order."""

    def next_offset(self) -> int:
        """Return the ``msg_offset`` to assign to the next published message."""


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the count message topic at ``location``, either ``kafka://host:port/name`` or a directory."""
    if location.startswith(_KAFKA_SCHEME):
        return KafkaTopic(spark, *location.removeprefix(_KAFKA_SCHEME).split("/", 1))
    return FolderTopic(spark, location)


class FolderTopic:
    """A topic stored as an append-only directory of Parquet segments.

    Segments are published atomically, and streams read their files in publication order. Rows published in
    order therefore stay in order across micro-batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = schemas.MESSAGES
    ):
        self._spark, self._schema = spark, schema
        self._folder = StoragePath(spark, folder)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._folder.uri, recursiveFileLookup=True
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the topic. Object stores ignore the mtimes that order files, so batches there must hold whole segments."""
        self._folder.make_folder()
        return create_file_stream_reader(
            self._spark, self._schema, batch_bytes
        ).parquet(self._folder.uri, recursiveFileLookup=True)

    def publish(self, df: DataFrame) -> None:
        staging_dir = self._folder / f"_incoming-{uuid.uuid4().hex}"
        df.write.parquet(staging_dir.uri)
        # File streams order by modification time, but tasks finish in any order, so set the times explicitly.
        for mtime_ms, name in enumerate(
            staging_dir.names(), start=time.time_ns() // 1_000_000
        ):
            (staging_dir / name).set_modified(mtime_ms)
        staging_dir.publish_as(
            self._folder / f"segment-{len(self._folder.names()):010d}"
        )

    def next_offset(self) -> int:
        max_offset = (
            self.read().agg(F.max("msg_offset")).first()[0]
            if self._folder.names()
            else None
        )
        return 1 if max_offset is None else max_offset + 1


class KafkaTopic:
    """A Kafka topic of count messages, keyed by zone. Requires Spark's Kafka connector on the classpath.

    Kafka guarantees ordering only within a partition. That is enough for the count store, since each zone maps
    to one partition; the drift monitor requires a single-partition topic.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self._spark = spark
        self._source = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": name,
            "startingOffsets": "earliest",
            # Split Kafka partitions into offset ranges that are read in parallel.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        self._sink = {"kafka.bootstrap.servers": bootstrap_servers, "topic": name}

    def read(self) -> DataFrame:
        return from_kafka_records(
            self._spark.read.format("kafka").options(**self._source).load()
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        max_offsets = max(
            1, (batch_bytes or default_batch_bytes(self._spark)) // _BYTES_PER_MESSAGE
        )
        reader = self._spark.readStream.format("kafka").options(
            **self._source, maxOffsetsPerTrigger=max_offsets
        )
        return from_kafka_records(reader.load())

    def publish(self, df: DataFrame) -> None:
        """Publish zones in parallel, but one week at a time so that the drift monitor sees no late messages."""
        week_col = clock.week_start(
            F.get_json_object("payload", "$.pickup_hour").try_cast("timestamp_ntz")
        )
        with_week_df = materialize(df.withColumn("week", week_col))
        for (week_start,) in (
            with_week_df.select(F.col("week").cast("date"))
            .distinct()
            .orderBy("week")
            .collect()
        ):
            messages_df = with_week_df.filter(F.col("week").eqNullSafe(week_start))
            to_kafka_records(messages_df).write.format("kafka").options(
                **self._sink
            ).save()

    def next_offset(self) -> int:
        """Return a placeholder, since the broker assigns offsets."""
        return 1


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``received_at`` is the record timestamp in the session time zone."""
    return records_df.select(
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, keyed by zone and ordered by offset within each zone."""
    keyed_df = messages_df.withColumn("key", F.get_json_object("payload", "$.zone_id"))
    sorted_df = keyed_df.repartition("key").sortWithinPartitions("msg_offset")
    return sorted_df.select("key", F.col("payload").alias("value"))

"""Queries on count messages and the count store they populate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.operators import history, messages
from demandgrid.plans import count_store
from demandgrid.queries.inputs import Inputs
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.settings import STREAM_START
from demandgrid.sources.topic import FolderTopic


def publish_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored demand to a topic as JSON messages in time order, and read the topic back."""
    inputs = Inputs(spark, data_dir)
    topic = FolderTopic(spark, inputs.scratch("topic"))
    count_store.publish_demand(inputs.zone_counts, topic)
    return topic.read().select(F.col("msg_offset").alias("send_no"), "payload")


def decode_count_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into typed columns, or report why it is malformed."""
    return messages.decode(Inputs(spark, data_dir).count_messages).drop(
        "received_at", "payload"
    )


def merge_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored and streamed counts into one history table, and read it back."""
    inputs = Inputs(spark, data_dir)
    return count_store.write_history(
        inputs.zone_counts, inputs.good_messages, inputs.scratch("history")
    )


def seed_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the stored demand into a store that holds the streamed counts, and read its entries back."""
    inputs = Inputs(spark, data_dir)
    store = count_store.CountStore(spark, inputs.scratch("store"))
    store.upsert(inputs.good_messages)
    store.load(inputs.zone_counts)
    return store.read().select(
        history.store_key().alias("store_key"), *ZONE_HOUR_KEY, "trip_count", "origin"
    )


def expire_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the entries that are still within the retention period when the last message arrives."""
    inputs = Inputs(spark, data_dir)
    as_of = inputs.count_messages.agg(F.max("received_at")).first()[0] or STREAM_START
    entries = history.get_latest_writes(
        messages.good_messages(history.get_topic_tail(inputs.count_messages, as_of))
    )
    return count_store.write_live_entries(entries, inputs.scratch("live"), as_of)


def approx_store_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of unexpired keys in the store for each day."""
    return history.estimate_store_size(Inputs(spark, data_dir).good_messages)


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly counts of duplicate, corrected and late messages, along with delivery latency."""
    return messages.audit_delivery(Inputs(spark, data_dir).good_messages)


def arrival_order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic wherever the week changes in arrival order, to show how late messages fragment weeks."""
    return messages.build_arrival_windows(Inputs(spark, data_dir).good_messages)

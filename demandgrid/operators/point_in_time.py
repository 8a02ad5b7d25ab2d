"""Point-in-time features for requested hours, computed from the preceding hours."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.functions.calendar import build_calendar_columns
from demandgrid.operators.features import with_profile
from demandgrid.operators.joins import join_salted, join_skewed, apply_bloom_filter
from demandgrid.operators.ordering import partition_by_range, with_preceding_aggregates
from demandgrid.operators.trailing import (
    IS_SMALL_COUNT,
    get_frame_boundaries,
    frame_sums,
    trailing_aggregates,
    with_trailing_features_by_time,
)
from demandgrid.schemas import ZONE_HOUR_KEY
from demandgrid.settings import RETENTION, STREAM_START, FeatureSettings
from demandgrid.sources.scratch import materialize
from demandgrid.sources.sizing import spread

_MAX_BROADCAST_BLOCKS = 1_000_000

# A count is on time if it is written within this many hours of the start of its pickup hour.
_ON_TIME_HOURS = 3


class LookbackRange(NamedTuple):
    """A range of history, given as the first day of each month it covers and a predicate on ``pickup_hour``."""

    months: list[str]
    has_hour: Column


def trailing_at(
    asked: DataFrame, demand: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add the lag and rolling features for each row's zone and hour, treating missing hours as 0.

    The distinct requested hours are unioned with the counts and sorted, which costs one pass over both and avoids
    a join that fans out by the lookback. Each zone and hour is computed once, however often it is requested.
    ``asked`` is read several times.
    """
    counts = _prune_to_lookback(
        demand.select(*ZONE_HOUR_KEY, "trip_count"), asked, settings.lookback
    )
    timeline = counts.unionByName(
        asked.select(ZONE_HOUR_KEY).distinct(), allowMissingColumns=True
    )
    features = with_trailing_features_by_time(timeline, settings).filter(
        F.col("trip_count").isNull()
    )
    return asked.join(features.drop("trip_count"), ZONE_HOUR_KEY).select(
        *asked.columns, *settings.trailing_columns
    )


def with_point_in_time_features(
    asked: DataFrame,
    stored_demand: DataFrame,
    valid_messages: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
    stored_at: datetime = STREAM_START,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Add ``known_hours`` and the features available from the store as of each request's ``received_at``.

    A count is visible from the time it is written, by a message or by loading ``stored_demand`` at ``stored_at``,
    until ``retention`` after the winning write. ``asked`` must have a unique ``request_id``. All inputs are read
    several times.

    Nearly every hour is *on time* (``is_prompt``): all its writes arrive shortly after it. Whether such an hour is
    visible to a request follows from the time alone, except for the few *boundary* hours that are just arriving or
    expiring. The other on-time hours are *settled* and are aggregated as differences of running sums. A request is
    joined only to boundary hours and hours that are not on time. These are resolved from a per-key summary of the
    writes, unless the request arrived between the first and last write, which requires an as-of lookup.
    """
    initial_load = stored_demand.select(
        *ZONE_HOUR_KEY,
        "trip_count",
        clock.timestamp_literal(stored_at).alias("received_at"),
    )
    writes = _prune_to_lookback(
        valid_messages.unionByName(initial_load, allowMissingColumns=True),
        asked,
        settings.lookback,
    ).select(
        "zone_id",
        clock.epoch_hours("pickup_hour").alias("hour_no"),
        "msg_offset",
        F.col("received_at").alias("written_at"),
        "trip_count",
    )
    request_time = F.col("received_at")
    expiry_cutoff = F.col("received_at") - F.lit(retention)
    requests = asked.select(
        "request_id",
        "zone_id",
        request_time,
        clock.epoch_hours("pickup_hour").alias("asked_no"),
        clock.epoch_hours(expiry_cutoff).alias("settled_after"),
        (clock.epoch_hours(request_time) - _ON_TIME_HOURS).alias("settled_through"),
    )
    boundary_keys = requests.select(
        "zone_id", F.explode(_boundary_hours(settings.lookback)).alias("hour_no")
    ).distinct()
    flagged = _summarise_writes(writes).join(
        boundary_keys.withColumn("is_met", F.lit(True)), ["zone_id", "hour_no"], "left"
    )
    key_summaries = materialize(
        flagged.withColumn("is_met", F.coalesce("is_met", ~F.col("is_prompt")))
    )

    needs_as_of = request_time < F.col("last_write")
    as_of_key = F.when(needs_as_of, F.struct("zone_id", "hour_no", request_time)).alias(
        "question"
    )
    candidates = _join_individual_hours(requests, key_summaries, settings).filter(
        needs_as_of | (F.col("written_at") > expiry_cutoff)
    )
    matched = materialize(
        candidates.select("request_id", "hours_back", "trip_count", as_of_key)
    )
    as_of_lookups = matched.filter(F.col("question").isNotNull()).select(
        "question.*", "request_id", "hours_back"
    )
    feature_inputs = (
        matched.filter(F.col("question").isNull())
        .drop("question")
        .unionByName(_get_counts_as_of(as_of_lookups, writes, expiry_cutoff))
        .unionByName(
            _sum_settled_hours(requests, key_summaries, settings),
            allowMissingColumns=True,
        )
    )
    # Repartition first: a request's few rows are in different tasks, so partial aggregation would only widen them.
    features = (
        feature_inputs.repartition("request_id")
        .groupBy("request_id")
        .agg(*trailing_aggregates(settings, with_sums=True))
    )
    return asked.join(features, "request_id").select(
        *asked.columns, *features.columns[1:]
    )


def get_lookback_range(
    asked: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> LookbackRange:
    """Return the history range needed for the requested hours. The collected months are bounded by the time span."""
    start = F.col("pickup_hour") - clock.hours_interval(settings.lookback)
    end = F.col("pickup_hour")
    months = F.sequence(
        *(clock.month_start(bound).cast("date") for bound in (start, end)),
        F.expr("INTERVAL 1 MONTH"),
    )
    range_row = asked.agg(
        F.array_distinct(F.flatten(F.collect_set(months))).cast("array<string>"),
        F.min(clock.epoch_hours(start)),
        F.max(clock.epoch_hours(end)),
    ).first()
    return LookbackRange(
        range_row[0],
        end.between(*(clock.from_epoch_hours(F.lit(bound)) for bound in range_row[1:])),
    )


def build_next_hour_features(
    history: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build features for the hour after each zone's latest count, with the source rows in ``recent``."""
    latest_first = (
        Window.partitionBy("zone_id")
        .orderBy(F.desc("pickup_hour"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = history.withColumns(
        {
            "rows_back": F.row_number().over(latest_first),
            "latest": F.max("pickup_hour").over(latest_first),
        }
    )
    # Spark pushes the limit on ``rows_back`` below the shuffle, so older rows are not shuffled.
    return (
        ranked.filter(F.col("rows_back") <= settings.lookback)
        .withColumn(
            "hours_back",
            clock.epoch_hours("latest") - clock.epoch_hours("pickup_hour") + 1,
        )
        .filter(F.col("hours_back") <= settings.lookback)
        .groupBy(
            "zone_id", (F.col("latest") + clock.hours_interval(1)).alias("next_hour")
        )
        .agg(
            *trailing_aggregates(settings),
            F.collect_list(F.struct("pickup_hour", "trip_count", "msg_offset")).alias(
                "recent"
            ),
        )
    )


def with_serving_inputs(
    trailing_features: DataFrame,
    profile: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Add calendar and profile features to the lag and rolling features. Missing profile values default to 0."""
    return with_profile(
        trailing_features.withColumns(build_calendar_columns(settings)),
        profile,
        missing=0.0,
    )


def _block(hour_no: Column, lookback: int) -> Column:
    return F.floor(hour_no / lookback)


def _lookback_blocks(hour_no: Column, lookback: int) -> Column:
    """Return an hour's previous and current block, which cover its lookback as each is ``lookback`` hours long."""
    current_block = _block(hour_no, lookback)
    return F.array(current_block - 1, current_block)


def _prune_to_lookback(counts: DataFrame, asked: DataFrame, lookback: int) -> DataFrame:
    """Drop the blocks of counts outside every request's lookback before any shuffle."""
    hour_no = clock.epoch_hours("pickup_hour")
    request_count, first_hour, last_hour = asked.agg(
        F.count("*"), F.min(hour_no) - lookback, F.max(hour_no)
    ).first()
    # With too many requests to broadcast zone-block pairs, broadcast only the blocks, which the time span bounds.
    join_keys = (
        ["zone_id", "block"]
        if 2 * request_count <= _MAX_BROADCAST_BLOCKS
        else ["block"]
    )
    required_blocks = (
        asked.withColumn("block", F.explode(_lookback_blocks(hour_no, lookback)))
        .select(join_keys)
        .distinct()
    )
    in_range = F.col("pickup_hour").between(
        *(clock.from_epoch_hours(F.lit(bound)) for bound in (first_hour, last_hour))
    )
    with_block = counts.filter(in_range).withColumn("block", _block(hour_no, lookback))
    return with_block.join(F.broadcast(required_blocks), join_keys, "semi").drop(
        "block"
    )


def _summarise_writes(writes: DataFrame) -> DataFrame:
    """Return each key's first and last write times, its final winning write and whether it is on time."""

    def get_latest_value(col_name: str) -> Column:
        # A count from the initial load has no offset, so it only wins when it is the key's only write.
        return F.coalesce(F.max_by(col_name, "msg_offset"), F.max(col_name)).alias(
            col_name
        )

    delay_hours = clock.epoch_hours("written_at") - F.col("hour_no")
    return writes.groupBy("zone_id", "hour_no").agg(
        F.min("written_at").alias("first_write"),
        F.max("written_at").alias("last_write"),
        get_latest_value("written_at"),
        get_latest_value("trip_count"),
        # Exclude extreme counts from the running sums to avoid overflow.
        F.every(
            delay_hours.between(0, _ON_TIME_HOURS - 1) & F.expr(IS_SMALL_COUNT)
        ).alias("is_prompt"),
    )


def _boundary_hours(lookback: int) -> Column:
    """Return the hours in a request's lookback that, if on time, are just arriving or expiring at request time."""
    arriving = F.sequence(
        F.col("settled_through") + 1, F.col("settled_through") + _ON_TIME_HOURS
    )
    expiring = F.sequence(
        F.col("settled_after") - (_ON_TIME_HOURS - 1), "settled_after"
    )
    return F.filter(
        F.array_union(arriving, expiring),
        lambda hour: (F.col("asked_no") - hour).between(1, lookback),
    )


def _join_individual_hours(
    requests: DataFrame, keys: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Join each request to the written hours that must be evaluated individually."""
    requested_hour = F.col("asked_no")
    hour_no = F.col("hour_no")
    lookback = settings.lookback

    def build_lookup_key(is_on_time: Column, number: Column) -> Column:
        """Build a lookup key from the hour number for an on-time hour, or the block number for any other."""
        return F.struct(is_on_time.alias("is_prompt"), number.alias("number"))

    lookup_keys = F.concat(
        F.transform(
            _boundary_hours(lookback), lambda hour: build_lookup_key(F.lit(True), hour)
        ),
        F.transform(
            _lookback_blocks(requested_hour, lookback),
            lambda block: build_lookup_key(F.lit(False), block),
        ),
    )
    lookups = requests.select(
        "request_id", "zone_id", "received_at", requested_hour, F.inline(lookup_keys)
    )
    hour_or_block = (
        F.when(F.col("is_prompt"), hour_no)
        .otherwise(_block(hour_no, lookback))
        .alias("number")
    )
    join_condition = (requested_hour - hour_no).between(1, lookback) & (
        F.col("received_at") >= F.col("first_write")
    )
    join_keys = ["zone_id", "is_prompt", "number"]
    matched = join_salted(
        lookups,
        keys.filter("is_met").select("*", hour_or_block),
        join_keys,
        join_condition,
        "request_id",
    )
    return matched.withColumn("hours_back", requested_hour - hour_no)


def _sum_settled_hours(
    requests: DataFrame, keys: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute ``sums`` over the settled hours in each request's window frames, once per distinct zone and bounds."""
    bound_cols = ["asked_no", "settled_after", "settled_through"]
    trip_count = F.col("trip_count")
    on_time_counts = keys.filter("is_prompt").select("zone_id", "hour_no", trip_count)
    frame_bounds = (
        requests.select("zone_id", *bound_cols)
        .distinct()
        .select("zone_id", F.struct(*bound_cols).alias("frames"))
    )
    timeline = spread(
        on_time_counts.unionByName(frame_bounds, allowMissingColumns=True), "zone_id"
    )

    requested_hour, settled_after, settled_through = (
        F.col(f"frames.{name}") for name in bound_cols
    )
    with_edges = timeline.withColumn(
        "edge",
        F.explode_outer(
            F.when(trip_count.isNull(), F.lit(get_frame_boundaries(settings)))
        ),
    )
    last_hour = F.coalesce(
        "hour_no",
        F.greatest(
            settled_after, F.least(settled_through, requested_hour - F.col("edge") - 1)
        ),
    )
    running_window = Window.partitionBy("zone_id").orderBy(last_hour)
    running_aggs = {
        "hours": F.count(trip_count),
        "total": F.sum(trip_count),
        "squares": F.sum(trip_count * trip_count),
    }
    sums = (
        with_edges.withColumns(
            {
                name: F.zeroifnull(agg.over(running_window))
                for name, agg in running_aggs.items()
            }
        )
        .filter(trip_count.isNull())
        .select("zone_id", "frames.*", "edge", *running_aggs)
        .groupBy("zone_id", *bound_cols)
        .agg(frame_sums(settings).alias("sums"))
    )
    return join_skewed(requests, sums, ["zone_id", *bound_cols]).select(
        "request_id", "sums"
    )


def _get_counts_as_of(
    lookups: DataFrame, writes: DataFrame, expiry_cutoff: Column
) -> DataFrame:
    """Per request and ``hours_back``, return the count of the highest-offset write as of the request, if unexpired."""
    key_cols = ["zone_id", "hour_no"]
    write_events = join_skewed(
        apply_bloom_filter(writes, lookups, key_cols),
        lookups.select(key_cols).distinct(),
        key_cols,
        "semi",
    ).select(
        *key_cols,
        F.col("written_at").alias("received_at"),
        "msg_offset",
        F.struct("msg_offset", "written_at", "trip_count").alias("write"),
    )
    # Writes have a null ``request_id``, so they sort before requests with the same timestamp.
    order_by = [*key_cols, "received_at", "request_id", "msg_offset"]
    timeline = partition_by_range(
        materialize(write_events).unionByName(lookups, allowMissingColumns=True),
        order_by,
    )
    return (
        with_preceding_aggregates(timeline, key_cols, maxima={"winner": F.col("write")})
        .filter(F.col("winner.written_at") > expiry_cutoff)
        .select("request_id", "hours_back", "winner.trip_count")
    )

"""Build and query the demand panel, which has one count per zone and hour.

A zone has at most one row per hour, so windows partitioned by zone are bounded by the time span, both here and
in the feature operators: a year is 8,760 rows regardless of how busy the zone is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.functions import clock
from demandgrid.operators.ordering import with_row_index
from demandgrid.schemas import ZONE_HOUR_KEY

PUBLISHED_ORDER = ["pickup_hour", "zone_id"]

_HOURS_PER_CHUNK = 1024
_ROWS_PER_TASK = 20_000_000
_MAX_BROADCAST_HOURS = 1_000_000


def get_covered_hours(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every distinct ``pickup_hour`` from the first to the last in ``counts``, or in any ``by`` group."""
    spans = counts.groupBy(*by).agg(
        F.min("pickup_hour").alias("first"), F.max("pickup_hour").alias("last")
    )
    hour_no = F.explode(
        F.sequence(clock.epoch_hours("first"), clock.epoch_hours("last"))
    )
    distinct_hours = spans.select(hour_no.alias("hour_no")).distinct()
    return distinct_hours.select(
        clock.from_epoch_hours(F.col("hour_no")).alias("pickup_hour")
    )


def build_dense_panel(
    counts: DataFrame, zones: DataFrame, hours: DataFrame
) -> DataFrame:
    """Return a row for every declared zone at each of the ``hours``, with 0 where ``counts`` has no row.

    Avoids joining to a full zone-by-hour grid. Only the counts are shuffled, and the zero rows, usually most of
    the panel, are generated between them.
    """
    return build_dense_panels(counts, zones, hours, cuts=())[0]


def build_dense_panels(
    counts: DataFrame, zones: DataFrame, hours: DataFrame, cuts: Sequence[datetime]
) -> list[DataFrame]:
    """Return the output of :func:`build_dense_panel` split into consecutive periods at the ``cuts`` timestamps.

    The bounds of all periods are computed in one pass, and each period generates only its own rows.
    """
    hour_no = clock.epoch_hours("pickup_hour").alias("hour_no")
    period_index = sum(
        (
            (F.col("pickup_hour") >= clock.timestamp_literal(cut)).cast("int")
            for cut in cuts
        ),
        F.lit(0),
    )
    target_hours = hours.select(hour_no, period_index.alias("period"))
    spans = target_hours.groupBy("period").agg(
        F.min("hour_no"), F.max("hour_no"), F.count("*")
    )
    bounds = {period: span for period, *span in spans.collect()}
    zone_count = zones.count()
    parallelism = zones.sparkSession.sparkContext.defaultParallelism

    def build_period_panel(
        first_hour: int, last_hour: int, hour_count: int
    ) -> DataFrame:
        # Size partitions by the number of rows they will generate, which adaptive query execution cannot predict.
        num_partitions = max(
            parallelism, zone_count * (last_hour - first_hour) // _ROWS_PER_TASK
        )
        in_period = F.col("hour_no").between(first_hour, last_hour)
        period_counts = counts.select("zone_id", hour_no, "trip_count").filter(
            in_period
        )
        seed_rows = zones.select(
            "zone_id",
            F.lit(first_hour - 1).alias("hour_no"),
            F.lit(0).alias("trip_count"),
        )
        panel = _zero_fill(
            period_counts.unionByName(seed_rows).repartition(num_partitions, "zone_id"),
            until=F.lit(last_hour),
        ).filter(in_period)
        if hour_count <= last_hour - first_hour:
            period_hours = target_hours.filter(in_period)
            panel = panel.join(
                (
                    F.broadcast(period_hours)
                    if hour_count <= _MAX_BROADCAST_HOURS
                    else period_hours
                ),
                "hour_no",
                "semi",
            )
        return panel.select(*ZONE_HOUR_KEY, "trip_count")

    empty_panel = counts.select(*ZONE_HOUR_KEY, "trip_count").limit(0)
    return [
        build_period_panel(*bounds[period]) if period in bounds else empty_panel
        for period in range(len(cuts) + 1)
    ]


def fill_gaps(demand: DataFrame) -> DataFrame:
    """Zero-fill the missing hours between each zone's first and last hour, flagging them with ``is_filled``."""
    with_hour_no = demand.select(
        "zone_id", clock.epoch_hours("pickup_hour").alias("hour_no"), "trip_count"
    )
    return _zero_fill(with_hour_no, until=F.col("hour_no")).drop("hour_no")


def find_gaps(demand: DataFrame) -> DataFrame:
    """Return one row per run of missing hours between two observed hours of a zone."""
    next_hour = F.lead("pickup_hour").over(
        Window.partitionBy("zone_id").orderBy("pickup_hour")
    )
    return (
        demand.withColumn("following", next_hour)
        .select(
            "zone_id",
            (F.col("pickup_hour") + clock.hours_interval(1)).alias("gap_start"),
            (F.col("following") - clock.hours_interval(1)).alias("gap_end"),
            (
                clock.epoch_hours("following") - clock.epoch_hours("pickup_hour") - 1
            ).alias("missing_hours"),
        )
        .filter(F.col("missing_hours") > 0)
    )


def split_at(demand: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those before ``cutoff`` and those at or after it."""
    is_before = F.col("pickup_hour") < clock.timestamp_literal(cutoff)
    return demand.filter(is_before), demand.filter(~is_before)


def slice_rows(demand: DataFrame, slices: Mapping[str, slice]) -> DataFrame:
    """Return named slices of the table in published order (hour, then zone), with a zero-based ``row_no``.

    Slice bounds follow Python semantics, so ``slice(-5, None)`` is the last five rows. Hourly row counts identify
    the hours that each slice overlaps, and only those hours are sorted.
    """
    total_rows = demand.count()
    bounds = {
        name: row_slice.indices(total_rows)[:2] for name, row_slice in slices.items()
    }

    # One row per hour regardless of the number of zones: small enough for an unpartitioned window and a broadcast.
    hourly_row_counts = demand.groupBy("pickup_hour").agg(F.count("*").alias("size"))
    rows_before = F.sum("size").over(Window.orderBy("pickup_hour")) - F.col("size")
    overlaps_slice = F.lit(False)
    for start, stop in bounds.values():
        overlaps_slice |= (F.col("first") < stop) & (
            F.col("first") + F.col("size") > start
        )
    selected_hours = (
        hourly_row_counts.withColumn("first", rows_before)
        .filter(overlaps_slice)
        .select("pickup_hour", (F.col("first") - rows_before).alias("skipped"))
    )

    row_no = F.col("skipped") + F.col("position")
    slice_labels = [
        F.when((row_no >= start) & (row_no < stop), name)
        for name, (start, stop) in bounds.items()
    ]
    indexed = with_row_index(
        demand.join(F.broadcast(selected_hours), "pickup_hour"),
        "position",
        PUBLISHED_ORDER,
    )
    slice_name = F.explode(F.array_compact(F.array(*slice_labels)))
    return indexed.select(
        slice_name.alias("slice_name"), row_no.alias("row_no"), *demand.columns
    )


def _zero_fill(counts: DataFrame, until: Column) -> DataFrame:
    """Zero-fill the hours between each zone's rows, and after its last row through ``until``."""
    next_hour_no = F.lead("hour_no").over(
        Window.partitionBy("zone_id").orderBy("hour_no")
    )
    runs = counts.select(
        "zone_id",
        "trip_count",
        F.col("hour_no").alias("start"),
        F.coalesce(next_hour_no - 1, until).alias("end"),
    )
    # Explode in two steps, so that a centuries-long gap caused by a mistyped year never becomes a single array.
    chunks = runs.withColumn(
        "chunk", F.explode(F.sequence("start", "end", F.lit(_HOURS_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("chunk") + (_HOURS_PER_CHUNK - 1), "end")
    is_filled = F.col("hour_no") > F.col("start")
    return chunks.withColumn(
        "hour_no", F.explode(F.sequence("chunk", chunk_end))
    ).select(
        "zone_id",
        "hour_no",
        clock.from_epoch_hours(F.col("hour_no")).alias("pickup_hour"),
        F.when(is_filled, 0).otherwise(F.col("trip_count")).alias("trip_count"),
        is_filled.alias("is_filled"),
    )

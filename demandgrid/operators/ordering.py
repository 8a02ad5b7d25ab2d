"""Row numbers and running aggregates over groups of any size.

A window function sends each group to one task, which fails when a single model, a hot key or the whole table
forms the group. These helpers range-partition the rows instead, process each range independently, and carry
over the aggregates of the preceding ranges as one small row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.sources.scratch import reliable_checkpoint, materialize

RANGE_COL = "_range"
SEQUENCE_COL = "_sequence"


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], read_once: bool = False
) -> DataFrame:
    """Range-partition and sort the rows by ``order_by``, which should uniquely identify each row.

    ``RANGE_COL`` holds the partition ID. ``SEQUENCE_COL`` increases with the sort order and is consecutive within
    a range. Range boundaries are sampled and must be the same for every consumer, so the result is materialized
    unless ``read_once`` is set.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = sorted_df.withColumns(
        {
            RANGE_COL: F.spark_partition_id(),
            SEQUENCE_COL: F.monotonically_increasing_id(),
        }
    )
    return partitioned if read_once else materialize(partitioned)


def with_preceding_aggregates(
    partitioned: DataFrame,
    keys: Sequence[str],
    maxima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running maxima and sums over all preceding rows with the same keys.

    ``partitioned`` must come from :func:`partition_by_range` with a sort order that starts with ``keys``, which
    must not be null. Null values are ignored; with no preceding values, a maximum is null and a sum is 0.
    """
    maxima, sums = maxima or {}, sums or {}
    agg_funcs = dict.fromkeys(maxima, F.max) | dict.fromkeys(sums, F.sum)
    with_values = partitioned.withColumns({**maxima, **sums})

    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_cols = [
        agg_func(name).over(preceding_ranges).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    carryover_df = (
        with_values.groupBy(RANGE_COL, *keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .select(
            RANGE_COL,
            *keys,
            F.when(
                F.count("*").over(preceding_ranges) > 0, F.struct(*carryover_cols)
            ).alias("_inherited"),
        )
        .filter(F.col("_inherited").isNotNull())
    )

    preceding_rows = (
        Window.partitionBy(RANGE_COL, *keys)
        .orderBy(SEQUENCE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover, zero = F.col("_inherited"), F.lit(0)
    result_cols = {
        name: F.greatest(F.max(name).over(preceding_rows), carryover[name])
        for name in maxima
    }
    for name in sums:
        result_cols[name] = F.coalesce(
            F.sum(name).over(preceding_rows), zero
        ) + F.coalesce(carryover[name], zero)

    # Only the first group in a range can start in an earlier range, so at most one row per range is broadcast.
    joined = with_values.join(F.broadcast(carryover_df), [RANGE_COL, *keys], "left")
    return joined.withColumns(result_cols).drop("_inherited")


def with_row_index(
    df: DataFrame, index_col: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index within each group, ordered by ``order_by``.

    Without ``keys``, the whole table is one group and the output partitions also follow the sort order.
    """
    if keys:
        partitioned = partition_by_range(df, [*keys, *order_by])
        return with_preceding_aggregates(
            partitioned, keys, sums={index_col: F.lit(1)}
        ).select(*df.columns, index_col)

    # A single group needs no second shuffle: shift the sequence numbers using one broadcast row per range.
    # A checkpoint preserves the partitioning, which writing to a table would not.
    partitioned = reliable_checkpoint(partition_by_range(df, order_by, read_once=True))
    range_sizes = partitioned.groupBy(RANGE_COL).agg(
        F.count("*").alias("size"), F.min(SEQUENCE_COL).alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy(RANGE_COL)) - F.col("size")
    range_shifts = range_sizes.select(
        RANGE_COL, (rows_before - F.col("first")).alias("_shift")
    )
    row_index = F.col(SEQUENCE_COL) + F.col("_shift")
    return partitioned.join(F.broadcast(range_shifts), RANGE_COL).select(
        *df.columns, row_index.alias(index_col)
    )

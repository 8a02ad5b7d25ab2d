"""Exact order statistics (k-th smallest value) of a column, without sorting or shuffling the column.

Each scan builds an equal-width histogram of the current search range, then narrows the range to the bucket
that contains the target rank. Two scans are enough for a year of timestamps at second precision.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Hashable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class RankQuery(NamedTuple):
    """A query for the ``rank``-th smallest (1-based) of a column's values from ``low`` to ``high``, inclusive."""

    column: str
    rank: int
    low: float
    high: float

    @property
    def span(self) -> tuple[str, float, float]:
        return self.column, self.low, self.high


def find_values_at_ranks(
    df: DataFrame, queries: Mapping[Hashable, RankQuery], num_buckets: int = 2**16
) -> dict[Hashable, float]:
    """Resolve all rank queries in a few shared scans of ``df``, whose values must be finite or null."""
    while unresolved := {query for query in queries.values() if query.low < query.high}:
        narrowed = _narrow_search_ranges(df, unresolved, num_buckets)
        queries = {name: narrowed.get(query, query) for name, query in queries.items()}
    return {name: query.low for name, query in queries.items()}


def _narrow_search_ranges(
    df: DataFrame, queries: Collection[RankQuery], num_buckets: int
) -> dict[RankQuery, RankQuery]:
    spans = sorted({query.span for query in queries})
    ranks_by_span = [
        [query.rank for query in queries if query.span == span] for span in spans
    ]
    cumulative_window = Window.partitionBy("span_no").orderBy("bucket")
    target_buckets = (
        df.select(
            F.posexplode(
                F.array(*(_assign_bucket(*span, num_buckets) for span in spans))
            ).alias("span_no", "hit")
        )
        .filter(F.col("hit").isNotNull())
        .groupBy("span_no", "hit.bucket")
        .agg(
            F.count("*").alias("size"),
            F.min("hit.value").alias("low"),
            F.max("hit.value").alias("high"),
        )
        .withColumn("below", F.sum("size").over(cumulative_window) - F.col("size"))
        .withColumn("rank", F.explode(F.get(F.lit(ranks_by_span), "span_no")))
        .filter((F.col("rank") - F.col("below")).between(1, F.col("size")))
    )
    narrowed = {}
    for bucket in target_buckets.collect():
        column, low, high = spans[bucket.span_no]
        bucket_query = RankQuery(
            column, bucket.rank - bucket.below, bucket.low, bucket.high
        )
        narrowed[RankQuery(column, bucket.rank, low, high)] = bucket_query
    return narrowed


def _assign_bucket(column: str, low: float, high: float, num_buckets: int) -> Column:
    """Return a (bucket, value) struct, or null if out of range. ``low`` and ``high`` never share a bucket."""
    value = F.col(column)
    scale = 0.5 if math.isinf(high - low) else 1.0
    normalized = (value * scale - low * scale) / (high * scale - low * scale)
    return F.when(
        value.between(low, high),
        F.struct(
            F.floor(normalized * num_buckets).alias("bucket"), value.alias("value")
        ),
    )

"""Split a corpus into shards of nearly equal byte size using histogram sort.

Rows are ordered by a hash of their text, which shuffles the corpus and makes duplicate texts adjacent. Splitters
target evenly spaced quantiles of the total bytes. Each round computes the exact bytes below a set of probe keys across
all partitions, and each splitter still outside its tolerance is refined with finer probes within its bin. These rounds
use only keys and sizes. The full rows are shuffled once, after all splitters are known.

Each shard is subdivided into ranges in the same way, so that a shard of any size is sorted and numbered by many
tasks. Histogram size scales with the number of shards and shuffle partitions, not with the row count.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.llm.corpus import doc_id, text_or_empty, unpack_row, pack_row
from demandgrid.sources.scratch import materialize, scratch_scope

# The sort key is a hash of the text, followed by a hash of the id as a tiebreaker for duplicate texts.
_TEXT_BITS, _ID_BITS = 40, 22

_PROBES_PER_ROUND = 4096
_RANGES_PER_PARTITION = 4


class Splitter(NamedTuple):
    """A partition boundary immediately before ``key``."""

    key: int
    rows_below: int


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two adjacent probes, including their minimum and maximum key."""

    low: int
    high: int
    rows: int
    size: int
    largest_row: int
    rows_below: int
    size_below: int

    def miss(self, target: float) -> float:
        return min(target - self.size_below, self.size_below + self.size - target)

    def nearer_edge(self, target: float) -> Splitter:
        if target <= self.size_below + self.size / 2:
            return Splitter(self.low, self.rows_below)
        return Splitter(self.high + 1, self.rows_below + self.rows)

    @property
    def is_one_text(self) -> bool:
        return self.low >> _ID_BITS == self.high >> _ID_BITS

    def probes(self, count: int) -> set[int]:
        """Return both bin edges and evenly spaced keys between them. Duplicates are split only in single-text bins."""
        shift = 0 if self.is_one_text else _ID_BITS
        first = self.low >> shift
        last = self.high >> shift
        return {
            self.low,
            self.high + 1,
            *((first + 1 + (last - first) * i // count) << shift for i in range(count)),
        }


def stored_size_bytes() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus one separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    docs: DataFrame, shards: int, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard to each row.

    Each shard boundary deviates from its ideal position by at most ``tolerance`` times the shard size in bytes, or
    half the largest row, whichever is greater. Duplicate texts share a shard unless that bound requires splitting
    them. Rows with the same id and text are never split. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), text_or_empty()), 64 - _TEXT_BITS
    )
    key = (
        F.shiftleft(text_hash, _ID_BITS)
        + F.shiftrightunsigned(F.xxhash64(doc_id()), 64 - _ID_BITS)
    ).alias("key")

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = math.ceil(_RANGES_PER_PARTITION * num_partitions / shards)
    with scratch_scope():
        sizes_df = materialize(docs.select(key, stored_size_bytes().alias("size")))
        # A range only has to fit in one task, so a tolerance of half a range is sufficient.
        tolerances = [
            (0.5 / ranges_per_shard if i % ranges_per_shard else tolerance) / shards
            for i in range(1, shards * ranges_per_shard)
        ]
        splitters = [Splitter(0, 0), *find_splitters(sizes_df, tolerances)]

    range_starts = sorted(splitters)
    shard_starts = sorted(splitters[::ranges_per_shard])
    range_to_shard = [bisect_right(shard_starts, start) - 1 for start in range_starts]
    slot_offsets = [
        start.rows_below - shard_starts[i].rows_below
        for start, i in zip(range_starts, range_to_shard)
    ]

    packed_df = docs.select(pack_row(), doc_id(), key)
    ranged_df = packed_df.withColumn(
        "range", _bisect_right([start.key for start in range_starts], F.col("key")) - 1
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    )
    output_cols = {
        "shard": F.get(_array_literal(range_to_shard), "range").cast("int"),
        "slot": F.get(_array_literal(slot_offsets), "range") + index_in_range,
    }
    return unpack_row(ranged_df, output_cols)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(sizes_df: DataFrame, tolerances: Sequence[float]) -> list[Splitter]:
    """Find splitters that divide (``key``, ``size``) rows evenly. Each tolerance is a fraction of the total size."""
    bins = _build_histogram(sizes_df, [])
    if not bins:
        return [Splitter(0, 0)] * len(tolerances)
    [root_bin] = bins
    targets = [
        root_bin.size * (i + 1) / (len(tolerances) + 1) for i in range(len(tolerances))
    ]
    target_bins = [root_bin] * len(tolerances)

    def needs_refinement(i: int) -> bool:
        bin_ = target_bins[i]
        max_error = tolerances[i] * root_bin.size
        if bin_.is_one_text:
            max_error = max(max_error, root_bin.largest_row / 2)
        return bin_.low < bin_.high and bin_.miss(targets[i]) > max_error

    while pending := list(filter(needs_refinement, range(len(tolerances)))):
        coarse_bins = {target_bins[i] for i in pending}
        probes = set().union(
            *(
                bin_.probes(max(4, _PROBES_PER_ROUND // len(coarse_bins)))
                for bin_ in coarse_bins
            )
        )
        bins = _build_histogram(sizes_df, sorted(probes))
        for i in pending:
            target_bins[i] = bins[
                bisect_right(bins, targets[i], key=lambda bin_: bin_.size_below) - 1
            ]
    return [bin_.nearer_edge(target) for bin_, target in zip(target_bins, targets)]


def _build_histogram(sizes_df: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty histogram bins in key order."""
    stats_df = sizes_df.groupBy(_bisect_right(probes, F.col("key")).alias("cell")).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size"), F.max("size")
    )
    bins, rows_below, size_below = [], 0, 0
    for _, *stats in sorted(stats_df.collect()):
        bins.append(bin_ := _HistogramBin(*stats, rows_below, size_below))
        rows_below = rows_below + bin_.rows
        size_below = size_below + bin_.size
    return bins


def _bisect_right(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than or equal to ``key`` using binary search."""
    values = _array_literal(sorted_values)
    steps = _array_literal(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    ).cast("array<int>")

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(values, count + step - 1) <= key, count + step).otherwise(
            count
        )

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: Sequence[int]) -> Column:
    """Build a single array literal, since ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")

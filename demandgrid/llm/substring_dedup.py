"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in the corpus.

A *window* is a substring of ``length`` bytes from one document. A suffix array only finds duplicate windows within its
own shard, so the corpus is sharded by content:

1. A window's *anchor* (its minimizer) is the smallest hash among its substrings of a fixed shorter length. Identical
   windows have the same anchor, and consecutive windows usually share one; the bytes of such a run form an *excerpt*.
2. An excerpt whose anchor occurs once in the corpus contains no repeated window. The rest are extracted and
   deduplicated, and any with exact duplicates is marked as fully repeated. A passage with a billion copies is
   therefore sorted at most once.
3. Excerpts are shuffled into shards by anchor. External-memory induced sorting builds each shard's suffix array and
   longest common prefix (LCP) array. A window repeats if its suffix shares ``length`` bytes with an adjacent suffix.
4. A skewed anchor with too many distinct excerpts for one shard, such as a licence line in many different contexts, is
   split by recursing on those excerpts with longer anchors, up to the window length.

Hashes only determine partitioning, so the result matches that of a single suffix array over the whole corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandgrid.llm.batches import (
    blocks,
    sliding_uint64,
    expand_counts,
    to_byte_buffer,
    mix64,
    run_start_mask,
)
from demandgrid.llm.corpus import (
    doc_key,
    join_annotations,
    text_or_empty,
    unpack_row,
    pack_row,
)
from demandgrid.llm.external_memory import ArrayAllocator
from demandgrid.llm.induced_sort import build_suffix_array
from demandgrid.operators.joins import join_skewed
from demandgrid.sources.scratch import (
    materialize,
    create_scratch_folder,
    shuffles_freed,
)

# Delimits the excerpts in a shard. This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF

_WINDOWS_PER_BLOCK = 2**15


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Deduplication settings. ``length`` is the minimum repeat length; the sizes only affect how work is partitioned.

    A shard is closed at the first anchor change after it reaches ``shard_bytes``. Sorting data that exceeds
    ``memory_bytes`` spills to the cluster's checkpoint directory if it is mounted on the executors. Otherwise, as with
    an object store, allow 30 bytes of memory per byte of shard.
    """

    length: int = 400
    shard_bytes: int = 2 * 2**20
    max_anchor_bytes: int = 2**20
    memory_bytes: int = 64 * 2**20

    def __post_init__(self) -> None:
        if self.length < 8:
            raise ValueError("length must be at least 8 bytes")

    @property
    def anchor_lengths(self) -> list[int]:
        return sorted(
            {max(8, self.length // 4), self.length - self.length // 16, self.length}
        )


def remove_repeated_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` and ``kept_text`` to every row.

    A byte is removed if it lies in a window that also occurs at any other position, including in the same document.
    No occurrence of a repeat is kept, so duplicate rows are all emptied. Texts shorter than a window are unchanged.
    The spans are the maximal removed ranges, given as ``start`` and ``stop`` byte offsets. If a span splits a
    multi-byte character, ``kept_text`` contains the Unicode replacement character.
    """
    data = text_or_empty().cast("binary").alias("data")
    with shuffles_freed(docs.sparkSession):
        spans = _find_repeated_spans(
            docs.select(doc_key().alias("text_id"), data),
            settings.anchor_lengths,
            settings,
        )
        merged_spans_df = materialize(_merge_spans(spans))

    annotated_df = join_annotations(
        docs.select(pack_row(), doc_key().alias("text_id")),
        merged_spans_df,
        "text_id",
        "left",
    )
    data = text_or_empty("row.text").cast("binary")
    deduped_bytes = F.arrow_udf(_remove_spans, "binary")(
        F.when(F.col("spans").isNotNull(), data), "spans"
    )
    output_cols = {
        "removed_spans": F.coalesce("spans", F.array()),
        "kept_bytes": F.coalesce(deduped_bytes, data),
    }
    return unpack_row(
        annotated_df,
        output_cols
        | {"kept_text": F.make_valid_utf8(output_cols["kept_bytes"].cast("string"))},
    )


def _find_repeated_spans(
    texts: DataFrame, anchor_lengths: Sequence[int], settings: SubstringDedupSettings
) -> DataFrame:
    """Return (``text_id``, ``start``, ``stop``) spans that together cover the repeated windows in ``data``."""
    occurrences_df = materialize(
        _find_candidate_excerpts(texts, anchor_lengths[0], settings.length)
    )
    copy_count = F.count("*").alias("copies")
    counts_df = materialize(
        occurrences_df.groupBy("anchor", "digest", "size").agg(copy_count)
    )
    full_span = F.lit(0).alias("start"), F.col("size").alias("stop")
    repeats_df = counts_df.filter(F.col("copies") > 1).select(
        "anchor", "digest", *full_span
    )

    excerpts_df = occurrences_df.groupBy("anchor", "digest").agg(
        F.first("data").alias("data"), copy_count
    )
    anchor_sizes_df = counts_df.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_anchors_df = materialize(
        anchor_sizes_df.filter(F.col("size") > settings.max_anchor_bytes).select(
            "anchor"
        )
    )
    if len(anchor_lengths) > 1 and not skewed_anchors_df.isEmpty():
        skewed_excerpts_df = materialize(
            join_skewed(excerpts_df, skewed_anchors_df, ["anchor"], "semi").select(
                _excerpt_id(), "data"
            )
        )
        skewed_repeats_df = _find_repeated_spans(
            skewed_excerpts_df, anchor_lengths[1:], settings
        )
        repeats_df = repeats_df.unionByName(
            skewed_repeats_df.select("text_id.*", "start", "stop")
        )
        excerpts_df = join_skewed(excerpts_df, skewed_anchors_df, ["anchor"], "anti")
    repeats_df = repeats_df.unionByName(_find_repeats_in_shards(excerpts_df, settings))

    excerpt_spans_df = _merge_spans(
        repeats_df.select(_excerpt_id(), "start", "stop")
    ).select("text_id.*", "spans")
    joined_df = join_skewed(
        occurrences_df.select("anchor", "digest", "text_id", "offset"),
        excerpt_spans_df,
        ["anchor", "digest"],
    )
    absolute_bounds = [
        (F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "stop")
    ]
    return joined_df.select("text_id", "offset", F.inline("spans")).select(
        "text_id", *absolute_bounds
    )


def _excerpt_id() -> Column:
    return F.struct("anchor", "digest").alias("text_id")


def _find_candidate_excerpts(
    texts: DataFrame, anchor_length: int, length: int
) -> DataFrame:
    """Return each excerpt whose anchor occurs more than once, with its source text id and offset."""
    base_schema = f"text_id {texts.schema['text_id'].dataType.simpleString()}, offset int, size int, anchor bigint"
    find_runs = partial(_find_anchor_runs, anchor_length=anchor_length, length=length)
    runs_df = materialize(texts.mapInArrow(find_runs, f"{base_schema}, times int"))
    repeated_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("times").alias("times"))
        .filter(F.col("times") > 1)
        .select("anchor")
    )
    runs_by_text = join_skewed(
        runs_df, repeated_anchors_df, ["anchor"], "semi"
    ).groupBy("text_id")
    runs_by_text = runs_by_text.agg(
        F.sort_array(F.collect_set(F.struct("offset", "size", "anchor"))).alias("runs")
    )
    excerpts_df = join_annotations(texts, runs_by_text, "text_id").mapInArrow(
        _extract_excerpts, f"{base_schema}, data binary"
    )
    return excerpts_df.withColumn("digest", F.unhex(F.sha2("data", 256)))


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], anchor_length: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Locate the excerpts of each text. ``times`` is 2 if the anchor may repeat within the excerpt, otherwise 1."""
    hashes_per_window = length - anchor_length + 1
    for batch in batches:
        data, offsets = to_byte_buffer(batch["data"])
        # Positions where each text's windows begin, and where they start to overlap the next text.
        boundaries = np.union1d(offsets, offsets - length + 1)
        for block in blocks(len(data) - length + 1, _WINDOWS_PER_BLOCK):
            hashes = _substring_hashes(
                data[block.start : block.stop + length - 1], anchor_length
            )
            anchors = _sliding_minima(hashes, hashes_per_window)
            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [block.start, block.stop]))
                ]
                - block.start
            ] = True
            run_starts = np.flatnonzero(is_run_start)
            # Only periodic text has runs longer than hashes_per_window. Fixed-size chunks yield few distinct excerpts.
            run_idx, chunk_idx = expand_counts(
                -(-np.diff(run_starts, append=len(anchors)) // hashes_per_window)
            )
            run_starts = run_starts[run_idx] + chunk_idx * hashes_per_window

            starts = run_starts + block.start
            sizes = np.diff(run_starts, append=len(anchors)) + length - 1
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + length <= offsets[text_idx + 1]
            anchors = anchors[run_starts[in_bounds]]
            low_hashes = np.sort(hashes[hashes <= anchors.max(initial=0)])
            columns = {
                "text_id": batch["text_id"].take(text_idx[in_bounds]),
                "offset": (starts - offsets[text_idx])[in_bounds].astype(np.int32),
                "size": sizes[in_bounds].astype(np.int32),
                "anchor": anchors.view(np.int64),
                "times": 1
                + np.isin(anchors, low_hashes[~run_start_mask(low_hashes)]).astype(
                    np.int32
                ),
            }
            yield pa.record_batch(columns)


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes by prefix doubling, starting from eight bytes."""
    hashes = sliding_uint64(data)[:-7].copy()
    current_width = 8
    while step := min(current_width, width - current_width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return mix64(hashes)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice excerpts out of each text. Spark's ``substring`` would copy the whole text once per excerpt."""
    for batch in batches:
        data, offsets = to_byte_buffer(batch["data"])
        text_idx = expand_counts(batch["runs"].value_lengths().to_numpy())[0]
        runs = batch["runs"].flatten()
        for block in blocks(len(runs), 4096):
            offset, size, anchor = runs[block].flatten()
            starts = offsets[text_idx[block]] + offset.to_numpy()
            excerpts = pa.array(
                [
                    data[start:stop].tobytes()
                    for start, stop in zip(starts, starts + size.to_numpy())
                ]
            )
            text_id = batch["text_id"].take(text_idx[block])
            yield pa.record_batch(
                {
                    "text_id": text_id,
                    "offset": offset,
                    "size": size,
                    "anchor": anchor,
                    "data": excerpts,
                }
            )


def _find_repeats_in_shards(
    excerpts_df: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    spill_dir = urlparse(
        create_scratch_folder(excerpts_df.sparkSession, "suffixes")
    ).path

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        allocator = ArrayAllocator(
            spill_dir if os.path.isdir(spill_dir) else None, settings.memory_bytes
        )
        shard = _Shard(allocator)
        for batch in batches:
            for excerpt in batch.to_pylist():
                if (
                    shard.size >= settings.shard_bytes
                    and excerpt["anchor"] != shard.anchors[-1]
                ):
                    yield shard.repeats(settings.length)
                    shard = _Shard(allocator)
                shard.add(**excerpt)
        yield shard.repeats(settings.length)

    # An explicit partition count stops AQE from coalescing partitions by size, which underestimates this stage's cost.
    num_partitions = int(
        excerpts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_copies = F.min("copies").over(Window.partitionBy("anchor"))
    partitioned_df = excerpts_df.repartition(num_partitions, "anchor").withColumn(
        "copies", min_copies
    )
    # Skip anchors whose excerpts all have exact duplicates, since those are already marked as fully repeated.
    candidates_df = (
        partitioned_df.filter(F.col("copies") == 1)
        .drop("copies")
        .sortWithinPartitions("anchor")
    )
    return candidates_df.mapInArrow(
        find_partition_repeats, "anchor bigint, digest binary, start int, stop int"
    )


class _Shard:
    """A buffer of concatenated excerpts."""

    def __init__(self, allocator: ArrayAllocator):
        self.space = allocator
        self.text = allocator.array(0, np.uint8)
        self.offsets = [0]
        self.anchors = []
        self.digests = []

    @property
    def size(self) -> int:
        return self.offsets[-1]

    def add(self, anchor: int, digest: bytes, data: bytes) -> None:
        end = self.size + len(data)
        if end >= len(self.text):
            old_buffer, self.text = self.text, self.space.array(2 * end, np.uint8)
            self.text[: len(old_buffer)] = old_buffer
        self.text[self.size : end], self.text[end] = (
            np.frombuffer(data, np.uint8),
            _SEPARATOR,
        )
        self.offsets.append(end + 1)
        self.anchors.append(anchor)
        self.digests.append(digest)

    def repeats(self, length: int) -> pa.RecordBatch:
        """Return the spans of each excerpt that are covered by runs of repeated windows."""
        suffix_array = build_suffix_array(self.text[: self.size], 256, self.space)
        is_repeat = self.space.array(self.size, bool)
        for block in blocks(self.size, self.space.block):
            max_lcp = np.maximum(
                suffix_array.common[block], suffix_array.common[1:][block]
            )
            is_repeat[suffix_array.positions[block][max_lcp >= length]] = True

        spans = []
        for anchor, digest, start, end in zip(
            self.anchors, self.digests, self.offsets, self.offsets[1:]
        ):
            for run in re.finditer(b"\x01+", is_repeat[start : end - length].tobytes()):
                spans.append(
                    {
                        "anchor": anchor,
                        "digest": digest,
                        "start": run.start(),
                        "stop": run.end() + length - 1,
                    }
                )
        schema = pa.schema(
            {
                "anchor": pa.int64(),
                "digest": pa.binary(),
                "start": pa.int32(),
                "stop": pa.int32(),
            }
        )
        return pa.RecordBatch.from_pylist(spans, schema)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per text."""
    window_spec = Window.partitionBy("text_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("text_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text. Rows without spans return null, so their text need not be sent to Python."""

    def remove_from_text(data: bytes, text_spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(span[bound] for span in text_spans for bound in ("start", "stop")),
            len(data),
        ]
        return b"".join(
            data[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    rows = zip(texts, spans.to_pylist())
    return pa.array(
        [
            remove_from_text(text.as_py(), text_spans) if text_spans else None
            for text, text_spans in rows
        ],
        pa.binary(),
    )

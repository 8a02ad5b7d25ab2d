"""Near-duplicate detection using SimHash with pigeonring filtering.

A fingerprint's bits are split into a ring of ``distance + 1`` segments. If two fingerprints differ in at most
``distance`` bits, there is a starting segment from which every chain of ``l`` consecutive segments differs in at most
``l * distance / segments`` bits (Qin and Xiao, "Pigeonring", 2018). For a single segment that bound is below one bit,
so fingerprints are bucketed by each segment. Within a bucket, longer chains prune candidate pairs before the full
Hamming distance check.

Fingerprints are deduplicated first. Those in an oversized bucket already match on its segment, so their remaining bits
are recursively split into a new ring until every bucket is small. This limits the group size per task without losing
any edges. Each bucket emits a spanning forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from demandgrid.llm.batches import (
    blocks,
    expand_counts,
    counts_to_offsets,
    chunk_slices,
)
from demandgrid.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from demandgrid.llm.corpus import (
    doc_key,
    join_annotations,
    deduplicate_by_doc_key,
    text_or_empty,
    unpack_row,
    pack_row,
)
from demandgrid.operators.joins import join_skewed
from demandgrid.sources.scratch import materialize

_SHINGLE_SEED = 42
_ALL_BITS = -1
_FINGERPRINTS_PER_CHUNK = 8192


class SimHashSettings(NamedTuple):
    """``distance`` is the maximum Hamming distance for a match. ``bucket_size`` only affects how work is split up."""

    shingle_words: int = 3
    distance: int = 2
    bucket_size: int = 1024


def mark_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    A text with no words has fingerprint 0 and is matched like any other. ``component_id`` is null if every ``doc_id``
    in the component is null.
    """
    annotated = join_annotations(
        docs.select(pack_row(), doc_key()),
        _cluster_documents(docs, settings),
        "doc_key",
    )
    return unpack_row(
        annotated,
        {"fingerprint": F.col("fingerprint"), "component_id": F.col("first.doc_id")},
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster. On a tie, exactly one row is kept."""
    return deduplicate_by_doc_key(
        docs,
        _cluster_documents(docs, settings)
        .filter(F.col("doc_key") == F.col("first"))
        .select("doc_key"),
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed 64-bit integer, with the bits set in more than half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for block in blocks(len(hashes), 2**16 - 1):
        bit_counts += (
            np.unpackbits(hashes[block].view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same connected components as all pairs within the distance."""
    if not 0 <= settings.distance < 64 or settings.bucket_size < 2**settings.distance:
        raise ValueError(
            "distance must be from 0 to 63, and bucket_size at least 2 to that power"
        )
    pending = fingerprints.select(
        "fingerprint", F.lit(_ALL_BITS).cast("bigint").alias("free")
    )
    free_masks, small_buckets, bucket_keys = (
        [_ALL_BITS],
        [],
        ["free", "segment", "agreed"],
    )
    while free_masks:
        masks_json = json.dumps(
            {mask: _segment_masks(mask, settings.distance) for mask in free_masks}
        )
        segment_masks = F.from_json(F.lit(masks_json), "map<string,array<bigint>>")[
            F.col("free").cast("string")
        ]
        # Deduplicate, since different sequences of splits can leave the same free bits.
        bucketed = pending.distinct().withColumn("segment", F.explode(segment_masks))
        remaining_mask = F.col("free").bitwiseXOR(F.col("segment"))
        bucketed = bucketed.withColumn(
            "agreed", F.col("fingerprint").bitwiseAND(F.bitwise_not(remaining_mask))
        )

        bucket_sizes = bucketed.groupBy(bucket_keys).count().filter(F.col("count") > 1)
        candidates = materialize(join_skewed(bucketed, bucket_sizes, bucket_keys))
        small_buckets.append(candidates.filter(F.col("count") <= settings.bucket_size))
        pending = candidates.filter(F.col("count") > settings.bucket_size).select(
            "fingerprint", remaining_mask.alias("free")
        )
        free_masks = [row.free for row in pending.select("free").distinct().collect()]

    buckets = (
        reduce(DataFrame.unionByName, small_buckets)
        .groupBy(bucket_keys)
        .agg(F.collect_set("fingerprint").alias("members"))
    )
    return buckets.mapInArrow(
        partial(_find_bucket_edges, distance=settings.distance), EDGE_SCHEMA
    )


def _cluster_documents(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each distinct ``doc_key`` with its ``fingerprint`` and its cluster's representative key, ``first``."""

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), settings.shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprint_col = F.arrow_udf(simhash_batch, "bigint")(
        text_or_empty().cast("binary")
    ).alias("fingerprint")
    fingerprints = materialize(docs.select(doc_key(), fingerprint_col).distinct())
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    members = join_skewed(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    null_ids_last = F.struct(F.col("doc_key.doc_id").isNull(), "doc_key")
    return join_skewed(
        members,
        members.groupBy("root").agg(F.min(null_ids_last)["doc_key"].alias("first")),
        ["root"],
    )


def _segment_masks(free_mask: int, distance: int) -> list[int]:
    """Return signed bitmasks that split the bits of ``free_mask`` into consecutive segments of near-equal length."""
    bits = np.int64(1) << np.arange(64)
    return [
        int(np.bitwise_or.reduce(part))
        for part in np.array_split(bits[bits & free_mask != 0], distance + 1)
    ]


def _chain_masks(free_mask: int, start_segment: int, distance: int) -> np.ndarray:
    """Return the bitmask of each chain of segments that begins at ``start_segment``, shortest first."""
    ring = _segment_masks(free_mask, distance)
    return np.bitwise_or.accumulate(np.roll(ring, -ring.index(start_segment)))


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chain_keys = np.stack(
            [batch["free"].to_numpy(), batch["segment"].to_numpy()], axis=1
        )
        for chain_key in np.unique(chain_keys, axis=0):
            chain_masks = _chain_masks(*chain_key.tolist(), distance)
            buckets = batch["members"].filter((chain_keys == chain_key).all(axis=1))
            sizes = buckets.value_lengths().to_numpy()
            for chunk in chunk_slices(
                counts_to_offsets(sizes), _FINGERPRINTS_PER_CHUNK
            ):
                pairs = _find_near_pairs(
                    buckets[chunk].flatten().to_numpy(),
                    sizes[chunk],
                    chain_masks,
                    distance,
                )
                yield pa.record_batch(
                    list(contract_to_stars(*pairs)), names=["node", "root"]
                )


def _find_near_pairs(
    fingerprints: np.ndarray, sizes: np.ndarray, chain_masks: np.ndarray, distance: int
) -> np.ndarray:
    """Return the matching pairs within each of the concatenated buckets. Step n compares members n positions apart."""
    bucket_index, position = expand_counts(sizes)
    n_following = sizes[bucket_index] - position - 1
    active = np.arange(len(fingerprints))
    pairs = [np.zeros((2, 0), np.int64)]
    for step in range(1, sizes.max()):
        left = active = active[n_following[active] >= step]
        diff_bits = fingerprints[left] ^ fingerprints[left + step]
        for length in range(2, len(chain_masks)):
            is_candidate = _popcount(
                diff_bits & chain_masks[length - 1]
            ) <= length * distance // len(chain_masks)
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[_popcount(diff_bits) <= distance]
        pairs.append(np.stack([fingerprints[left], fingerprints[left + step]]))
    return np.concatenate(pairs, axis=1)


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))

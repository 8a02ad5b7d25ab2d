"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each document is split into full-length pieces and one shorter remainder. Regardless of corpus size, there are at most
``capacity`` distinct piece lengths, so packing is planned on the length histogram. The longest remaining piece opens a
bin. A subset-sum table, stored as bitsets, finds the multiset of remaining lengths that best fills it, and backtracking
recovers the count of each. That pattern is repeated as often as the piece counts allow. The plan has a few rows per
length, and each piece derives its position from its rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.batches import (
    broadcast,
    expand_counts,
    to_byte_buffer,
    counts_to_offsets,
    chunk_slices,
    from_byte_buffer,
)
from demandgrid.llm.corpus import doc_id, join_annotations, text_or_empty
from demandgrid.llm.tokens import Encoder, load_encoder
from demandgrid.operators.ordering import with_row_index
from demandgrid.session import create_small_df
from demandgrid.sources.scratch import materialize

_BYTES_PER_CHUNK = 4 * 2**20


class Placement(NamedTuple):
    """Positions in the concatenated sequences for the pieces of one length with ranks in ``[first, stop)``.

    Pieces are placed from ``position`` in contiguous groups of ``copies``, with ``stride`` tokens between group starts.
    """

    length: int
    first: int
    stop: int
    position: int
    copies: int
    stride: int


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
    tokenizer: str | None = None,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence. Every token is in exactly one piece.

    ``end_id`` is appended to each document's token ids, so an empty document has only that token. The columns are
    ``doc_id``, ``doc_tokens``, ``start`` and ``length`` within the document, ``sequence_id`` (consecutive from 0),
    ``offset`` within the sequence, and ``token_ids`` as little-endian uint16, or uint32 for a larger vocabulary.

    Pieces that can't fill a sequence to within ``max_slack`` (for example, when a third of the documents share a length
    that packs poorly) are concatenated and split again at sequence boundaries. As a result, only the last sequence can
    exceed ``max_slack``.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    encoder = load_encoder(spark, tokenizer, parse_special=True)
    pieces = materialize(
        _tokenize_into_pieces(docs, encoder, capacity, end_id).withColumn(
            "piece", F.monotonically_increasing_id()
        )
    )

    placements = plan_sequences(
        dict(pieces.groupBy("length").count().collect()), capacity, max_slack
    )
    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = F.broadcast(
        create_small_df(
            spark, [placement._asdict() for placement in placements], schema
        )
    )

    # Rank by hash to mix the sources and make the sequences independent of the input partitioning.
    hashed = pieces.select(
        "piece", "length", F.xxhash64("doc_id", "start", "doc_tokens").alias("order")
    )
    ranked = with_row_index(hashed, "rank", ["order", "piece"], keys=["length"])
    assignments = ranked.join(plan, "length").filter("rank >= first AND rank < stop")
    position_expr = "position + (rank - first) div copies * stride + (rank - first) % copies * length AS position"
    placed_pieces = join_annotations(
        pieces, assignments.selectExpr("piece", position_expr), "piece"
    )
    return _split_at_sequence_boundaries(
        placed_pieces, capacity, encoder.dtype.itemsize
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of the token ids as little-endian uint32, to :func:`pack_documents` output."""

    def compute_checksums(token_ids: pa.Array, lengths: pa.Array) -> pa.Array:
        decoded = (
            decode_token_ids(ids.as_buffer(), length)
            for ids, length in zip(token_ids, lengths.to_pylist())
        )
        return pa.array([zlib.crc32(ids.astype("<u4")) for ids in decoded], pa.int64())

    return pieces.withColumn(
        "ids_crc32", F.arrow_udf(compute_checksums, "bigint")("token_ids", "length")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from :func:`pack_documents` into one row per sequence.

    The columns are ``sequence_id``, ``piece_lengths`` (for attention masks) and ``token_ids``. A sequence is padded to
    ``capacity`` unless its length is already a power of two.
    """

    def concat_and_pad(groups: pa.Array) -> pa.Array:
        sequences = []
        for group in groups.to_pylist():
            ids = np.concatenate(
                [
                    decode_token_ids(piece["token_ids"], piece["length"])
                    for piece in group
                ]
            ).astype(np.int32)
            padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
            sequences.append(np.pad(ids, (0, padding), constant_values=pad_id))
        return pa.array(sequences, pa.list_(pa.int32()))

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("pieces")
    token_ids = F.arrow_udf(concat_and_pad, "array<int>")("pieces").alias("token_ids")
    lengths = F.col("pieces.length").alias("piece_lengths")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", lengths, token_ids)
    )


def decode_token_ids(token_ids: bytes, length: int) -> np.ndarray:
    """Decode the binary ``token_ids`` of one piece from :func:`pack_documents` into an integer array."""
    return np.frombuffer(token_ids, f"<u{len(token_ids) // length}")


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Build the packing plan from a histogram of piece lengths."""
    remaining, placed, placements, position = Counter(length_counts), Counter(), [], 0
    while remaining := +remaining:
        longest = max(remaining)
        pattern = Counter({longest: 1})
        pattern += find_best_fill(remaining - pattern, capacity - longest)
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        remaining.subtract(
            {length: n_bins * copies for length, copies in pattern.items()}
        )
        if capacity - sum(pattern.elements()) > max_slack:
            continue
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            first_rank, placed[length] = (
                placed[length],
                placed[length] + n_bins * copies,
            )
            placements.append(
                Placement(
                    length,
                    first_rank,
                    placed[length],
                    position + offset,
                    copies,
                    capacity,
                )
            )
            offset += length * copies
        position += n_bins * capacity

    for length, n_unplaced in sorted((Counter(length_counts) - placed).items()):
        placements.append(
            Placement(
                length, placed[length], length_counts[length], position, 1, length
            )
        )
        position += length * n_unplaced
    return placements


def find_best_fill(length_counts: Mapping[int, int], free_space: int) -> Counter:
    """Return the piece counts by length that come closest to filling ``free_space``, preferring longer pieces."""
    # Bit n of subset_sums[k] is set if pieces of the first k lengths can sum to n.
    subset_sums = [1]
    lengths = []
    capacity_mask = 2 ** (free_space + 1) - 1
    for length in sorted(
        (length for length in length_counts if length <= free_space), reverse=True
    ):
        reachable = subset_sums[-1]
        for _ in range(min(length_counts[length], free_space // length)):
            reachable |= reachable << length
        subset_sums.append(reachable & capacity_mask)
        lengths.append(length)
        if subset_sums[-1] >> free_space:
            break

    selected = Counter()
    total = subset_sums.pop().bit_length() - 1
    for length, previous_sums in zip(reversed(lengths), reversed(subset_sums)):
        while not previous_sums >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, end_id: int
) -> DataFrame:
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                to_byte_buffer(batch["text"])[1], _BYTES_PER_CHUNK
            ):
                ids, offsets = encoder_bc.value.encode(batch["text"][chunk])
                doc_tokens = np.diff(offsets) + 1
                doc_index, piece_index = expand_counts(-(-doc_tokens // capacity))
                lengths = np.minimum(
                    capacity, doc_tokens[doc_index] - piece_index * capacity
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk].take(doc_index),
                    "doc_tokens": doc_tokens[doc_index],
                    "start": piece_index * capacity,
                    "length": lengths,
                    "token_ids": from_byte_buffer(
                        np.insert(ids, offsets[1:], end_id), counts_to_offsets(lengths)
                    ),
                }
                yield pa.record_batch(columns)

    schema = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, token_ids binary"
    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tokenize_and_split, schema
    )


def _split_at_sequence_boundaries(
    placed_pieces: DataFrame, capacity: int, bytes_per_id: int
) -> DataFrame:
    head_length = F.least("length", capacity - F.col("position") % capacity)
    head = F.struct(
        F.lit(0).cast("bigint").alias("skipped"), head_length.alias("taken")
    )
    tail = F.struct(
        head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
    )
    slice_start = F.col("skipped")
    slice_length = F.col("taken")
    return (
        placed_pieces.select("*", F.inline(F.array(head, tail)))
        .filter(slice_length > 0)
        .select(
            "doc_id",
            "doc_tokens",
            (F.col("start") + slice_start).alias("start"),
            slice_length.alias("length"),
            F.expr(f"(position + skipped) div {capacity}").alias("sequence_id"),
            ((F.col("position") + slice_start) % capacity).alias("offset"),
            F.substring(
                "token_ids", slice_start * bytes_per_id + 1, slice_length * bytes_per_id
            ).alias("token_ids"),
        )
    )

"""Exact deduplication by a tree merge of sorted digest runs.

Each input partition starts as one run of SHA-256 digests. Every round merges ``fan_in`` adjacent runs into one, as
in a binomial tree of that radix, until a single run remains. A merge keeps one entry per digest, holding the id to
keep and the duplicate count, so each task emits one row even for a text with a billion duplicates. Runs are
partitioned across all tasks by digest, so even the final merge is distributed.

Digests are checked for hash collisions. Every merge verifies that the entries it combines have the same text length
and the same secondary, independent hash. After the final merge, the texts in each group are compared byte by byte.
A mismatch fails the job.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.corpus import (
    doc_id,
    doc_key,
    join_annotations,
    deduplicate_by_doc_key,
    text_or_empty,
    unpack_row,
    pack_row,
)
from demandgrid.sources.scratch import materialize, shuffles_freed

KeepPolicy = Literal["smallest", "largest"]

_HASH_COLLISION_MESSAGE = "different texts share a digest"


def mark_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Among rows with identical text, the one with the smallest or largest ``doc_id`` is kept; null ids rank last.
    If several rows share both that id and the text, all of them are marked as kept.
    """
    hashed_df = docs.select(pack_row(), doc_id(), _digest())
    joined_df = join_annotations(
        hashed_df, find_duplicate_groups(docs, keep, fan_in), "digest", "left"
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    output_columns = {
        "keep_id": keep_id,
        "group_size": F.coalesce("group_size", F.lit(1)),
        "kept": keep_id.eqNullSafe(F.col("doc_id")),
        "text_sha256": F.lower(F.hex("digest")),
    }
    return unpack_row(joined_df, output_columns)


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return exactly one row per distinct text, chosen from the rows :func:`mark_exact_duplicates` marks as kept."""
    marked_df = mark_exact_duplicates(
        docs.select(doc_key(), "doc_id", "text"), keep, fan_in
    )
    return deduplicate_by_doc_key(docs, marked_df.filter("kept").select("doc_key"))


def find_duplicate_groups(
    docs: DataFrame, keep: KeepPolicy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each text that occurs more than once."""
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")

    def apply_keep_order(id_col: Column) -> Column:
        """Map an id to its rank, or back. Bitwise NOT reverses the order without overflow and is its own inverse."""
        return id_col if keep == "smallest" else F.bitwise_not(id_col)

    partition_id = F.spark_partition_id().alias("run")
    checksum = F.struct(
        F.octet_length(text_or_empty()), F.xxhash64(text_or_empty())
    ).alias("witness")
    runs_df = docs.select(
        partition_id,
        _digest(),
        checksum,
        apply_keep_order(doc_id()).alias("rank"),
        F.lit(1).alias("group_size"),
    )

    max_run_id = docs.select(partition_id).agg(F.max("run")).first()[0] or 0
    while max_run_id := max_run_id // fan_in:
        runs_df = _merge_sorted_runs(runs_df, into=F.floor(F.col("run") / fan_in))
    merged_df = _merge_sorted_runs(runs_df, into=F.lit(0)).filter(
        F.col("group_size") > 1
    )

    groups_df = materialize(
        merged_df.select(
            "digest", apply_keep_order(F.col("rank")).alias("keep_id"), "group_size"
        )
    )
    with shuffles_freed(docs.sparkSession):
        _check_hash_collisions(docs, groups_df)
    return groups_df


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _merge_sorted_runs(runs_df: DataFrame, into: Column) -> DataFrame:
    """Run one merge round.

    Spark uses sort-based aggregation for structs, so entries are emitted and merged in digest order.
    """
    verified_checksum = F.when(
        F.min("witness") == F.max("witness"), F.min("witness")
    ).otherwise(F.raise_error(_HASH_COLLISION_MESSAGE))
    return runs_df.groupBy("digest", into.alias("run")).agg(
        verified_checksum.alias("witness"),
        F.when(verified_checksum.isNotNull(), F.min("rank")).alias("rank"),
        F.sum("group_size").alias("group_size"),
    )


def _check_hash_collisions(docs: DataFrame, groups_df: DataFrame) -> None:
    duplicates_df = join_annotations(
        docs.select(_digest(), text_or_empty().alias("text")),
        groups_df.select("digest"),
        "digest",
        "semi",
    )
    comparison_df = duplicates_df.groupBy("digest").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    if comparison_df.filter("differ").count():
        raise RuntimeError(_HASH_COLLISION_MESSAGE)

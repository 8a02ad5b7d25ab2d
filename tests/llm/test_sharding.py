"""Tests that shards are balanced by byte size and have contiguous slot numbers."""

from __future__ import annotations

import numpy as np
import pytest

from demandgrid.llm.sharding import assign_shards, stored_size_bytes, write_shards
from tests.llm.made_up import documents, make_edge_case_documents, generate_text
from tests.support import collect_sorted


def assert_balanced(sharded_df, num_shards: int, tolerance: float = 0.001) -> None:
    rows = sharded_df.select(
        "shard", "slot", stored_size_bytes().alias("bytes")
    ).toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard").slot
    )
    target_bytes = rows.bytes.sum() / num_shards
    boundaries = np.cumsum(np.bincount(rows.shard, rows.bytes, num_shards))
    assert np.abs(
        boundaries - target_bytes * np.arange(1, num_shards + 1)
    ).max() <= max(tolerance * target_bytes, rows.bytes.max() / 2)


@pytest.mark.parametrize("shards", [1, 5])
def test_assigns_all_edge_case_rows_unchanged(spark, shards):
    docs_df = documents(spark, make_edge_case_documents())
    sharded_df = assign_shards(docs_df, shards)
    assert_balanced(sharded_df, shards)
    assert collect_sorted(sharded_df.drop("shard", "slot")) == collect_sorted(docs_df)


def test_colocates_duplicates_unless_their_size_exceeds_tolerance(many_partitions):
    texts = (
        [generate_text(n // 2, 5) for n in range(1200)]
        + [generate_text("large", 40)]
        + [generate_text("a third", 5)] * 600
    )
    sharded_df = assign_shards(documents(many_partitions, enumerate(texts)), 8)
    assert_balanced(sharded_df, 8)
    multi_shard_df = (
        sharded_df.select("text", "shard")
        .distinct()
        .groupBy("text")
        .count()
        .where("count > 1")
    )
    assert collect_sorted(multi_shard_df, "text") == [(generate_text("a third", 5),)]


def test_assignment_depends_on_seed_but_not_input_partitioning(spark):
    docs_df = documents(spark, [(n, generate_text(n, 9)) for n in range(200)])
    baseline, repartitioned, reseeded = (
        collect_sorted(
            assign_shards(docs_df.repartition(num_partitions), 3, seed=seed),
            "doc_id",
            "shard",
            "slot",
        )
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned != reseeded


def test_fewer_rows_than_shards_leaves_shards_empty(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()
    assert collect_sorted(
        assign_shards(documents(spark, [(1, "a"), (2, "b")]), 8), "slot"
    ) == [(0,), (0,)]


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(n, generate_text(n)) for n in range(30)]), 2),
        f"{tmp_path}/shards",
    )
    assert (
        sum(
            spark.read.parquet(f"{tmp_path}/shards/shard={shard}").count()
            for shard in range(2)
        )
        == 30
    )

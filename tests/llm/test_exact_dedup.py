"""Test exact deduplication against a brute-force reference that groups by the raw text."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandgrid.llm import exact_dedup
from demandgrid.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.made_up import documents, sort_nulls_first, make_edge_case_documents
from tests.support import collect_sorted


def brute_force_exact_dedup(rows, select_keep_id) -> list[tuple]:
    marked_rows = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = select_keep_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        marked_rows.append((doc_id, digest, keep_id, len(group_ids), doc_id == keep_id))
    return sort_nulls_first(marked_rows)


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 8)]
)
def test_marks_duplicate_groups_regardless_of_merge_tree_depth(
    spark, keep, choose, fan_in
):
    marked_df = mark_exact_duplicates(
        documents(spark, make_edge_case_documents()).repartition(9), keep, fan_in
    )
    actual = collect_sorted(
        marked_df, "doc_id", "text_sha256", "keep_id", "group_size", "kept"
    )
    assert actual == brute_force_exact_dedup(make_edge_case_documents(), choose)


def test_drop_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs_df = documents(spark, make_edge_case_documents()).withColumn(
        "kept", F.lit("the caller's")
    )
    deduped_df = drop_exact_duplicates(docs_df, "largest")
    expected_groups = {
        (keep_id, digest)
        for _, digest, keep_id, _, _ in brute_force_exact_dedup(
            make_edge_case_documents(), max
        )
    }
    assert collect_sorted(deduped_df, "doc_id") == [
        (keep_id,) for keep_id, _ in sort_nulls_first(expected_groups)
    ]
    assert deduped_df.dtypes == docs_df.dtypes and set(
        collect_sorted(deduped_df)
    ) <= set(collect_sorted(docs_df))


def test_empty_input_returns_empty_output(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_detects_hash_collision_during_merge_and_text_comparison(spark, monkeypatch):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: F.unhex(F.lit("00")).alias("digest")
    )
    with pytest.raises(PySparkException, match="share a digest"):
        mark_exact_duplicates(docs_df)
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(0))
    with pytest.raises(RuntimeError, match="share a digest"):
        mark_exact_duplicates(docs_df)

"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from demandgrid.llm import queries
from demandgrid.llm.components import EDGE_SCHEMA, connected_components
from demandgrid.llm.corpus import Corpus
from demandgrid.llm.near_dedup import (
    SimHashSettings,
    drop_near_duplicates,
    mark_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.made_up import (
    documents,
    sort_nulls_first,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_fingerprints(fingerprints: set[int], distance: int) -> dict[int, set[int]]:
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if ((left ^ right) % 2**64).bit_count() <= distance and clusters[
            left
        ] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def brute_force_near_dedup(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    clusters = cluster_fingerprints(
        {fingerprint for _, fingerprint in doc_fingerprints}, 2
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in clusters[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return sort_nulls_first(
        (doc_id, fingerprint, get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )


@pytest.fixture(scope="module")
def rows():
    return make_edge_case_documents() + [
        (300 + n, f"{generate_text('near', 1500)} {n}") for n in range(8)
    ]


def test_clusters_match_brute_force(spark, rows):
    actual = collect_sorted(
        mark_near_duplicates(documents(spark, rows)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_nulls_first(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == brute_force_near_dedup(rows)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in actual
                if component_id == 300
            }
        )
        > 1
    )


def test_dedup_keeps_one_unmodified_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    expected = brute_force_near_dedup(rows)
    deduped_df = drop_near_duplicates(docs_df)
    clusters = cluster_fingerprints({fingerprint for _, fingerprint, _ in expected}, 2)
    representatives = {
        (component_id, min(clusters[fingerprint]))
        for _, fingerprint, component_id in expected
    }
    assert collect_sorted(deduped_df, "doc_id") == [
        (component_id,) for component_id, _ in sort_nulls_first(representatives)
    ]
    assert deduped_df.dtypes == docs_df.dtypes and set(
        collect_sorted(deduped_df)
    ) <= set(collect_sorted(docs_df))


@pytest.mark.parametrize(("distance", "bucket_size"), [(2, 1024), (2, 6), (3, 40)])
def test_oversized_buckets_preserve_connectivity(spark, distance, bucket_size):
    rng = Random(distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
        )
        fingerprints.append(
            ((rng.choice(fingerprints[:1] * 50 + fingerprints) ^ flip_mask) + 2**63)
            % 2**64
            - 2**63
        )
    settings = SimHashSettings(distance=distance, bucket_size=bucket_size)
    edges_df = find_near_duplicate_edges(
        make_df(spark, zip(fingerprints), "fingerprint bigint"), settings
    )
    expected = [
        (fingerprint, min(cluster))
        for fingerprint, cluster in cluster_fingerprints(
            set(fingerprints), distance
        ).items()
        if fingerprint != min(cluster)
    ]
    assert collect_sorted(connected_components(edges_df)) == sorted(expected)


def test_long_paths_and_large_stars_are_contracted_across_tasks(spark):
    path = Random(3).sample(range(1000, 1200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (900, leaf) for leaf in range(100)
    ]
    components_df = connected_components(
        make_df(spark, edges, EDGE_SCHEMA), links_per_task=100
    )
    expected = [(node, 0) for node in [*range(1, 100), 900]] + [
        (node, 1000) for node in range(1001, 1200)
    ]
    assert collect_sorted(components_df) == expected


def test_empty_input_returns_no_clusters(spark):
    assert mark_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_documents(spark, small_tables):
    expected = brute_force_near_dedup(
        collect_sorted(Corpus(spark, small_tables).documents, "doc_id", "text")
    )
    actual = collect_sorted(queries.near_copies(spark, small_tables))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]

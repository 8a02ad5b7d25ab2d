"""Tests for query parity with reference SQL, JVM-only execution plans and the corpus pipeline stages."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from demandgrid.llm import queries, queries_sql
from tests.llm.made_up import DOCS_SCHEMA, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, make_df, run_sql, collect_sorted

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


def write_corpus(spark, data_dir: Path, docs, benchmark=(), labels=()) -> str:
    make_df(spark, docs, DOCS_SCHEMA).selectExpr("*", "'en' AS lang").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    benchmark = [
        (9, generate_text("shared", 14)),
        (10, generate_text("shared", 30)),
        (11, "X"),
        (12, None),
    ]
    short_docs = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if len(text or "") < 10_000
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), short_docs, benchmark)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        query(spark, data_dir).toArrow(), run_sql(SQL_BY_QUERY[query], data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [*SQL_BY_QUERY, queries.byte_balanced_shards],
    ids=lambda query: query.__name__,
)
def test_metadata_queries_avoid_text_shuffles_and_python_udfs(
    spark, odd_corpus, capsys, query
):
    query(spark, odd_corpus).explain("formatted")
    plan = capsys.readouterr().out
    exchanges = [
        node
        for node in plan.split("\n\n")
        if ") Exchange\n" in node and "ENSURE_REQUIREMENTS" in node
    ]
    assert exchanges and not any(
        " text#" in node or "row#" in node for node in exchanges
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.usefixtures("tokenizer")
def test_pipeline_removes_duplicate_contaminated_and_low_quality_documents(
    spark, tmp_path
):
    # The low-quality documents are synthetic.
    clean_docs = [(n, generate_text(n, 80)) for n in range(80)]
    low_quality_docs = [(100 + n, "$$$ ".join(generate_text(n))) for n in range(30)]
    injected_docs = [
        (200, generate_text(0, 80)),
        (201, generate_text(1, 80).replace(" ", "\n")),
        (202, f"{generate_text('a')} {generate_text('item', 12)}"),
    ]
    labels = [(n, 1) for n in range(50)] + [(100 + n, 0) for n in range(20)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_docs + low_quality_docs + injected_docs + clean_docs[5:6],
        [(1, generate_text("item", 12))],
        labels,
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert collect_sorted(packed_df.filter("start = 0"), "doc_id") == [
        (n,) for n in [*range(1, 80), 200]
    ]


@pytest.mark.usefixtures("tokenizer")
@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_handles_edge_cases_without_labels_or_benchmark(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted(
            packed_df.filter("start = 0 AND doc_id IN (6, 8, 9, 100, 114)"), "doc_id"
        )
    ]
    assert retained_ids == ([6, 8, 9, 9, 114] if rows else [])

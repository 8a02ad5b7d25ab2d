"""Queries that run each corpus operator on a directory of tables with production settings.

Every query is a function of ``(spark, data_dir)``. Texts and token ids are reported as sizes and digests, which makes
two runs cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    near_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    toxicity,
)
from demandgrid.llm.corpus import Corpus, text_or_empty
from demandgrid.llm.learning import in_fold


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarise the removed and retained bytes per document."""
    cleaned = substring_dedup.remove_repeated_substrings(
        Corpus(spark, data_dir).documents
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of eight shards of near-equal byte size."""
    metrics = {
        "size": sharding.stored_size_bytes(),
        "text_crc32": F.crc32(text_or_empty()),
    }
    sharded = sharding.assign_shards(
        Corpus(spark, data_dir).documents.withColumns(metrics), shards=8
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select("doc_id", *metrics, strategy, "shard", "slot", grown_shard)


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping site boilerplate."""
    extracted = html_extraction.extract_main_text(Corpus(spark, data_dir).pages)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels are held out for evaluation."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(1, folds=3)
    model = quality.fit_quality_model(corpus.documents, corpus.labels.filter(~held_out))
    return corpus.documents.withColumn("score", model.score(spark)).select(
        _prediction_columns(held_out)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate cluster (Hamming distance up to 2)."""
    marked = near_dedup.mark_near_duplicates(Corpus(spark, data_dir).documents)
    return marked.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many words fall in a 10-gram shared with a benchmark item, and which items match."""
    corpus = Corpus(spark, data_dir)
    with_word_counts = corpus.documents.withColumn(
        "n_words", decontamination.word_count(text_or_empty())
    )
    return decontamination.mark_contamination(
        with_word_counts, corpus.benchmark, width=10
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, flagging the row with the largest id as kept in each group of identical texts."""
    marked = exact_dedup.mark_exact_duplicates(
        Corpus(spark, data_dir).documents, keep="largest"
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag it using its language's threshold. A fifth of the labels are held out."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(0, folds=5)
    scored = toxicity.score_toxicity(corpus.documents, corpus.labels.filter(~held_out))
    return scored.select(
        *_prediction_columns(held_out),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each piece."""
    pieces = packing.with_checksums(
        packing.pack_documents(
            Corpus(spark, data_dir).documents, capacity=1024, end_id=0
        )
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _prediction_columns(held_out: Column) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    ]

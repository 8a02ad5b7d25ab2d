"""Detect and remove benchmark contamination in training text using n-gram matching.

Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
A benchmark n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter. The benchmark n-gram
hashes are broadcast, so document n-grams are looked up without a shuffle. Only candidate matches are shuffled, to
be verified against the actual words.

An item with no words produces no n-grams. Rows that share an ``item_id`` belong to the same item. An item with a null
id is still matched but is not listed in ``item_ids``.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandgrid.llm.corpus import (
    doc_key,
    join_annotations,
    text_or_empty,
    unpack_row,
    pack_row,
)
from demandgrid.operators.joins import join_skewed
from demandgrid.sources.scratch import materialize

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("bigint")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_hashes: int = 2_000_000,
) -> DataFrame:
    """Add the sorted array columns ``hit_words`` and ``item_ids``, both empty for uncontaminated rows.

    ``hit_words`` holds the 0-based indices of words covered by a matching n-gram, and ``item_ids`` the ids of the
    matched benchmark items. A benchmark with more than ``max_broadcast_hashes`` n-grams is broadcast in buckets of
    about that size, with one scan of the documents per bucket.
    """
    matches = _find_verified_matches(
        docs,
        materialize(_build_benchmark_ngrams(benchmark, width)),
        max_broadcast_hashes,
    )
    matched_spans = F.collect_set(
        F.sequence(F.col("start") - 1, F.col("start") + F.size("window") - 2)
    )
    annotations = matches.groupBy("doc_key").agg(
        F.sort_array(F.array_distinct(F.flatten(matched_spans))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    annotated = join_annotations(
        docs.select(pack_row(), doc_key()), annotations, "doc_key", "left"
    )
    return unpack_row(
        annotated,
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")},
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    annotated = mark_contamination(
        docs.select(pack_row(), "doc_id", "text"), benchmark, width
    )
    return unpack_row(annotated.filter(F.size("hit_words") == 0))


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``. Keeps all rows; clean text is unchanged."""
    annotated = mark_contamination(
        docs.select(pack_row(), "doc_id", "text"), benchmark, width
    )
    text = F.col("row.text")
    is_contaminated = F.size("hit_words") > 0
    # The first segment holds any separators before the first word.
    segments = F.concat(
        F.array(F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)),
        F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0),
    )
    clean_indices = F.array_except(
        F.sequence(F.lit(-1), F.size("pieces") - 2), "hit_words"
    )
    clean_text = F.array_join(
        F.transform(clean_indices, lambda word_index: F.get("pieces", word_index + 1)),
        "",
    )
    return unpack_row(
        annotated.withColumn("pieces", F.when(is_contaminated, segments)),
        {"text": F.when(is_contaminated, clean_text).otherwise(text)},
    )


def _extract_words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _explode_ngram_starts() -> Column:
    """Explode to one row per 1-based start position of an n-gram of size ``length`` in ``words``."""
    last_start = F.size("words") - F.col("length") + 1
    return F.explode(
        F.when(
            (last_start > 0) & (F.col("length") > 0), F.sequence(F.lit(1), last_start)
        )
    ).alias("start")


def _with_word_hashes(df: DataFrame) -> DataFrame:
    """Add ``word_hashes`` so each word is hashed once rather than once per n-gram containing it."""
    return df.withColumn(
        "word_hashes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _ngram_hash() -> Column:
    return F.xxhash64(F.slice("word_hashes", "start", "length")).alias("hash")


def _ngram() -> Column:
    return F.slice("words", "start", "length").alias("window")


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("width must be at least 1")
    items = _with_word_hashes(benchmark.select("item_id", _extract_words()))
    exploded = items.withColumn(
        "length", F.least(F.size("words"), F.lit(width))
    ).select("*", _explode_ngram_starts())
    return exploded.select("item_id", _ngram(), _ngram_hash()).distinct()


def _find_verified_matches(
    docs: DataFrame, benchmark_ngrams: DataFrame, max_broadcast_hashes: int
) -> DataFrame:
    """Return ``doc_key``, ``start``, ``window`` and ``item_id`` for each occurrence of a benchmark n-gram."""
    ngram_lengths, num_hashes = benchmark_ngrams.agg(
        F.collect_set(F.size("window")), F.count_distinct("hash")
    ).first()
    doc_ngrams = (
        _with_word_hashes(docs.select(doc_key(), _extract_words()))
        .withColumn("length", F.explode(F.lit(ngram_lengths).cast("array<int>")))
        .select("*", _explode_ngram_starts())
        .select("*", _ngram_hash())
    )
    num_buckets = max(1, math.ceil(num_hashes / max_broadcast_hashes))

    def find_candidates(bucket: int) -> DataFrame:
        bucket_hashes = (
            benchmark_ngrams.select("hash")
            .filter(F.pmod("hash", F.lit(num_buckets)) == bucket)
            .distinct()
        )
        return materialize(
            doc_ngrams.join(F.broadcast(bucket_hashes), "hash").select(
                "doc_key", "start", _ngram()
            )
        )

    candidates = reduce(DataFrame.unionByName, map(find_candidates, range(num_buckets)))
    return join_skewed(candidates, benchmark_ngrams.drop("hash"), ["window"])

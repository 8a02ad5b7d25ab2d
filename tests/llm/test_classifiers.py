"""Evaluate the classifiers on held-out rows. The low-quality text and insults here are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandgrid.llm import quality, queries, toxicity
from demandgrid.llm.corpus import Corpus
from demandgrid.llm.learning import get_consistent_labels, sigmoid, sample_training_data
from demandgrid.llm.words import hash_words
from tests.llm.made_up import (
    DOCS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SMALL_CNN = toxicity.ToxicitySettings(word_bits=16)


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    return [" $$$ ".join(words), "!! ".join(words).upper(), " ".join([words[1]] * 60)][
        seed % 3
    ]


def generate_text_with_phrase(seed: int, phrase: str, num_words: int = 60) -> str:
    words = generate_text(seed, num_words).split()
    words.insert(Random(seed).randint(0, num_words), phrase)
    return " ".join(words)


def test_hash_words_hashes_whole_words_within_text_boundaries():
    texts = pa.array(
        [
            "ab, cd",
            "",
            "cd",
            "extraordinarily-long extraordinarily-lone extraordinarilx",
            "ab",
        ]
    )[1:]
    empty, [cd], [long], [ab] = hash_words(texts, 30, with_marks=True)
    assert empty.size == 0 and len(cd) == len(ab) == 1
    assert len(long) == 7 and long[0] == long[3] and len(set(long)) == 5


def test_ignores_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (4, 7, 0),
        (5, None, 0),
        (5, 0, 0),
    ]
    assert collect_sorted(
        get_consistent_labels(make_df(spark, rows, LABELS_SCHEMA), "quality")
    ) == [(1, 1), (5, 0)]


def test_training_sample_is_deduplicated_and_respects_both_limits(spark):
    docs_df = documents(
        spark, [(n % 50, f"{n % 25:010d}") for n in range(100)] + [(1, "long" * 50)]
    )
    labels_df = make_df(spark, [(n, 1) for n in range(500)], "doc_id bigint, label int")
    assert [
        sample_training_data(docs_df, labels_df, *limits).count()
        for limits in [(99,), (7,), (99, 55)]
    ] == [26, 7, 5]


def test_context_vectors_are_summed_over_all_documents(spark):
    settings = quality.QualitySettings(word_bits=8, dimensions=16)
    texts = [generate_text(n, n) for n in range(40)]
    index_vectors = quality.build_index_vectors(settings)
    expected = np.zeros((256, 16))
    for [word_ids] in hash_words(pa.array(texts), 8, with_marks=True):
        for position, word_id in enumerate(word_ids):
            expected[word_id] += (
                index_vectors[word_ids[max(position - 2, 0) : position + 3]].sum(axis=0)
                - index_vectors[word_id]
            )
    assert (
        quality.build_context_vectors(documents(spark, enumerate(texts)), settings)
        == expected
    ).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert quality.fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.1)


def test_quality_model_classifies_held_out_texts_and_scores_edge_cases(spark):
    rows = [
        (
            1000 + n,
            (
                generate_low_quality_text(n)
                if n % 4 == 0
                else generate_text(n, 10 + n % 90)
            ),
        )
        for n in range(400)
    ]
    docs_df = documents(spark, rows + make_edge_case_documents())
    model = quality.fit_quality_model(
        docs_df,
        make_df(
            spark, [(1000 + n, int(n % 4 > 0), 0) for n in range(300)], LABELS_SCHEMA
        ),
    )
    filtered_df = quality.drop_low_quality(
        docs_df.where("doc_id BETWEEN 1300 AND 1399"), model
    )
    assert filtered_df.columns == docs_df.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(n,) for n in range(1300, 1400) if n % 4]
    assert all(
        0 <= score <= 1 for (score,) in docs_df.select(model.score(spark)).collect()
    )


def test_flags_single_insult_in_variant_forms_and_at_end_of_long_document(spark):
    insults = ["grumblewit", "grumblewits", "Snarfhead"]
    rows = [
        (
            1000 + n,
            (
                generate_text_with_phrase(n, insults[n % 3])
                if n % 5 == 0
                else generate_text(n)
            ),
        )
        for n in range(400)
    ]
    rows += [
        (1400, f"{generate_text('book', 50_000)} SNARFHEAD!"),
        (1405, generate_text_with_phrase(1, "grumblewitted")),
    ]
    docs_df = documents(spark, rows + make_edge_case_documents()).withColumn(
        "lang", F.when(F.col("doc_id") > 5, "en")
    )
    labels_df = make_df(
        spark, [(1000 + n, 1, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA
    )
    scored_df = toxicity.score_toxicity(docs_df, labels_df, SMALL_CNN)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert collect_sorted(scored_df.where("flagged"), "doc_id") == [
        (n,) for n in range(1000, 1410, 5)
    ]


def test_wide_filters_learn_toxic_phrase_of_individually_benign_words():
    texts = [
        generate_text_with_phrase(n, "wet blanket" if n % 2 else "blanket of wet", 12)
        for n in range(500)
    ]
    hashed_texts = list(
        hash_words(pa.array(texts), SMALL_CNN.word_bits, False, SMALL_CNN.stem_bytes)
    )
    labels = np.arange(500) % 2
    model = toxicity.fit_network(hashed_texts[:400], labels[:400], SMALL_CNN)
    logits = np.array(
        [
            model.peaks(word_ids)[0] @ model.output + model.output_bias
            for word_ids in hashed_texts[400:]
        ]
    )
    assert np.mean((logits > 0) == labels[400:]) > 0.95


def test_tunes_threshold_for_each_language_with_enough_labels(spark):
    scores_by_lang = {"shy": (0.05, 0.205), "bold": (0.705, 0.9), None: (0.1, 0.9)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(3)
    ]
    labelled_df = make_df(
        spark,
        [*rows, ("rare", 0.1, 1), ("rare", 0.0, 0)],
        "language string, score double, label int",
    )
    assert collect_sorted(toxicity.tune_language_thresholds(labelled_df, 3)) == [
        (None, 0.5),
        ("bold", 0.71),
        ("shy", 0.2),
    ]


def test_thresholds_are_tuned_on_held_out_texts(spark):
    # The labels are independent of the texts, so on held-out data F1 is maximized by flagging nearly everything.
    docs_df = documents(
        spark, [(n, generate_text(n, 20)) for n in range(600)]
    ).withColumn("lang", F.lit("en"))
    labels_df = make_df(spark, [(n, 1, n % 2) for n in range(600)], LABELS_SCHEMA)
    [(threshold,)] = collect_sorted(
        toxicity.score_toxicity(docs_df, labels_df, SMALL_CNN)
        .select("threshold")
        .distinct()
    )
    assert threshold < 0.2


def test_empty_corpus_returns_no_toxicity_scores(spark):
    docs_df = documents(spark, []).withColumn("lang", F.lit("en"))
    assert (
        toxicity.score_toxicity(
            docs_df, make_df(spark, [], LABELS_SCHEMA), SMALL_CNN
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [([], [], 0.5), ([(1, "a"), (2, "b")], [(1, 1, 1), (2, 1, 1)], 0.75)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, rows, labels, score
):
    train_df = documents(spark, rows)
    labels = make_df(spark, labels, LABELS_SCHEMA)
    test_df = make_df(spark, [(1, "any text")], DOCS_SCHEMA)
    for model in (
        quality.fit_quality_model(train_df, labels),
        toxicity.fit_toxicity_model(train_df, labels, SMALL_CNN),
    ):
        assert test_df.select(model.score(spark)).first()[0] == pytest.approx(score)


@pytest.mark.parametrize(
    ("query", "label", "rare", "fold", "least_f1"),
    [
        (queries.quality_scores, "quality", 0, (1, 3), 0.97),
        (queries.toxicity_scores, "toxic", 1, (0, 5), 0.88),
    ],
    ids=["quality", "toxicity"],
)
def test_queries_exceed_min_f1_on_held_out_sample_documents(
    spark, large_tables, query, label, rare, fold, least_f1
):
    scores_pdf = query(spark, large_tables).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
        for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        Corpus(spark, large_tables).labels.toPandas()
    )
    predicted = held_out_pdf.predicted == rare
    actual = held_out_pdf[label] == rare
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) > least_f1

"""A convolutional toxicity classifier with per-language decision thresholds.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filters of several
widths are convolved over word embeddings, max-pooled over the text, and combined by a linear layer. One abusive phrase
therefore counts as much in a book as in a comment. A word's embedding is the sum of hashed embeddings for the word and
its byte prefixes, which lets inflected forms share parameters and makes a single hash collision harmless.

The score depends only on the text; the language only selects the threshold. The network is overconfident on its
training data, so thresholds are tuned on a held-out calibration fold, scored by a second network trained without that
fold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandgrid.llm.batches import blocks, broadcast
from demandgrid.llm.corpus import doc_id, text_or_empty
from demandgrid.llm.learning import (
    Adam,
    get_consistent_labels,
    prior_logit,
    sigmoid,
    sample_training_data,
)
from demandgrid.llm.words import hash_words
from demandgrid.operators.joins import join_skewed
from demandgrid.sources.scratch import materialize

_WORDS_PER_BLOCK = 2**13
_TRAIN_BATCH_SIZE = 32
_THRESHOLD_STEPS = 100
_DEFAULT_THRESHOLD = 0.5


class ToxicitySettings(NamedTuple):
    """Training settings. ``max_train_rows`` and ``max_train_bytes`` cap the sample of labelled, untruncated texts.

    ``label_noise`` is the assumed fraction of non-toxic texts that are mislabelled as toxic.
    One in ``calibration_folds`` texts is held out for threshold tuning. A language needs ``min_examples`` labelled
    documents of each class in that fold to get its own threshold.
    """

    word_bits: int = 20
    stem_bytes: tuple[int, ...] = (4, 6, 8)
    dimensions: int = 4
    filter_widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    filter_rate: float = 0.03
    embedding_rate: float = 0.2
    label_noise: float = 0.01
    max_train_rows: int = 12_000
    max_train_bytes: int = 24 * 2**20
    calibration_folds: int = 3
    min_examples: int = 20
    seed: int = 0


class ToxicityModel(NamedTuple):
    """CNN parameters. ``filters[f, w]`` holds the weights for word offset ``w``, zero beyond the filter's width."""

    settings: ToxicitySettings
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, spark: SparkSession, column: str = "text") -> Column:
        """Return the probability that each row's full text is toxic. An empty text activates no filters."""
        broadcast_model = broadcast(spark, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            logits = [
                model.peaks(word_ids)[0] @ model.output
                for word_ids in _hash_lowercase_words(texts, model.settings)
            ]
            return pa.array(sigmoid(np.array(logits) + model.output_bias))

        return F.arrow_udf(score_batch, "double")(text_or_empty(column))

    def peaks(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the word position of that maximum."""
        num_filters, width, _ = self.filters.shape
        pooled = np.full(num_filters, -np.inf, np.float32)
        positions = np.zeros(num_filters, np.int64)
        for block in blocks(word_ids.shape[1], _WORDS_PER_BLOCK):
            embedded = self.embeddings.take(
                word_ids[:, block.start : block.stop + width - 1], axis=0
            ).sum(axis=0)
            padded = np.concatenate(
                [embedded, np.zeros((width, embedded.shape[1]), np.float32)]
            )
            windows = np.hstack(
                [
                    padded[offset : offset + block.stop - block.start]
                    for offset in range(width)
                ]
            )
            feature_maps = self.filters.reshape(num_filters, -1) @ windows.T
            block_argmax = feature_maps.argmax(axis=1)
            block_max = feature_maps[np.arange(num_filters), block_argmax]
            positions = np.where(
                block_max > pooled, block.start + block_argmax, positions
            )
            pooled = np.maximum(pooled, block_max)
        return np.maximum(pooled + self.filter_bias, 0), positions


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Fit and calibrate on ``labels``, then return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged``.

    A null ``lang`` is treated as a separate language. Languages with too few labels use the default threshold of 0.5.
    """
    spark = docs.sparkSession
    examples = _collect_training_examples(docs, labels, settings)
    # Assign folds by text hash so that duplicates cannot leak between training and calibration.
    is_holdout = (
        F.pmod(F.xxhash64(text_or_empty()), F.lit(settings.calibration_folds)) == 0
    )
    train_examples = examples.filter(
        examples["order"].to_numpy() % settings.calibration_folds != 0
    )
    score_cols = [
        _fit_examples(examples, settings).score(spark).alias("score"),
        F.when(
            is_holdout,
            _fit_examples(train_examples, settings).score(spark, "unseen_text"),
        ).alias("unseen_score"),
    ]
    language = F.struct(F.col("lang").cast("string")).alias("language")
    texts_df = docs.select(
        doc_id(),
        language,
        "text",
        F.when(is_holdout, F.col("text")).alias("unseen_text"),
    )
    scored_df = materialize(texts_df.select("doc_id", "language", *score_cols))

    holdout_df = scored_df.select(
        "doc_id", "language", F.col("unseen_score").alias("score")
    ).dropna(subset="score")
    labelled_df = join_skewed(
        holdout_df, get_consistent_labels(labels, "toxic"), ["doc_id"]
    )
    joined_df = join_skewed(
        scored_df,
        tune_language_thresholds(labelled_df, settings.min_examples),
        ["language"],
        "left",
    )
    threshold = F.coalesce("threshold", F.lit(_DEFAULT_THRESHOLD))
    flagged = (F.col("score") >= threshold).alias("flagged")
    return joined_df.select(
        "doc_id", "language.*", "score", threshold.alias("threshold"), flagged
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the ``docs`` that have a ``toxic`` label in ``labels``.

    If either class has no examples, every text scores the smoothed toxic prior, which is 0.5 if there are no labels.
    """
    return _fit_examples(_collect_training_examples(docs, labels, settings), settings)


def tune_language_thresholds(labelled_df: DataFrame, min_examples: int) -> DataFrame:
    """Return the ``threshold`` on ``score`` with the best F1 per ``language``, breaking ties by proximity to 0.5."""
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    counts_df = labelled_df.groupBy("language", score_bin).agg(
        F.sum("label").alias("toxic"), F.count("*").alias("rows")
    )
    is_flagged = (F.col("step") >= F.col("cut")).cast("int")
    metrics_df = (
        counts_df.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", "cut")
        .agg(
            F.try_divide(
                2 * F.sum(is_flagged * F.col("toxic")),
                F.sum(is_flagged * F.col("rows") + F.col("toxic")),
            ),
            F.least(F.sum("toxic"), F.sum(F.col("rows") - F.col("toxic"))),
        )
        .toDF("language", "cut", "f1", "examples")
        .filter(F.col("examples") >= min_examples)
    )
    rank_window = Window.partitionBy("language").orderBy(
        F.desc("f1"), F.abs(2 * F.col("cut") - _THRESHOLD_STEPS), "cut"
    )
    best_df = metrics_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") == 1
    )
    return best_df.select(
        "language", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    )


def fit_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Minimize log loss by gradient descent. Max pooling backpropagates only to the words at each filter's maximum."""
    rng = np.random.default_rng(settings.seed)
    widths = np.repeat(settings.filter_widths, settings.filters_per_width)
    width_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    model = ToxicityModel(
        settings,
        embeddings=np.zeros((2**settings.word_bits, settings.dimensions), np.float32),
        filters=(
            rng.normal(0, 0.1, (len(widths), widths.max(), settings.dimensions))
            * width_mask
        ).astype(np.float32),
        filter_bias=np.tile(
            -np.linspace(0, 1, settings.filters_per_width), len(settings.filter_widths)
        ),
        output=np.zeros(len(widths)),
        output_bias=np.array(prior_logit(labels)),
    )
    if len(np.unique(labels)) < 2:
        return model

    # A filter whose maximum is on a non-toxic word learns nothing, so initialize all filters to respond to toxic words.
    evidence, is_frequent = _compute_word_evidence(texts, labels, len(model.embeddings))
    model.embeddings[is_frequent] = rng.normal(
        0, 0.05, (is_frequent.sum(), settings.dimensions)
    )
    model.embeddings[:, 0] = evidence
    model.filters[:, 0, 0] = 1

    optimizer = Adam(model[2:], settings.filter_rate)
    # Batches are class-balanced, and sample weights restore the true class distribution.
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for _ in range(settings.steps):
        gradients = [np.zeros_like(parameter) for parameter in optimizer.parameters]
        for i in np.concatenate(
            [rng.choice(indices, _TRAIN_BATCH_SIZE // 2) for indices in class_indices]
        ):
            sample_weight = (
                2 * len(class_indices[labels[i]]) / len(labels) / _TRAIN_BATCH_SIZE
            )
            pooled, positions = model.peaks(texts[i])
            score = sigmoid(pooled @ model.output + model.output_bias)
            # Weight a toxic label by the posterior probability that it is correct rather than label noise.
            logit_grad = sample_weight * (
                score - labels[i] * score / (score + settings.label_noise * (1 - score))
            )
            conv_grad = logit_grad * model.output * (pooled > 0)

            receptive_fields = positions[:, None] + np.arange(widths.max())
            filter_idx, offsets = np.nonzero(
                (receptive_fields < texts[i].shape[1])
                & width_mask[:, :, 0]
                & (pooled > 0)[:, None]
            )
            word_ids = texts[i][:, receptive_fields[filter_idx, offsets]]
            gradients[0][filter_idx, offsets] += conv_grad[
                filter_idx, None
            ] * model.embeddings[word_ids].sum(axis=0)
            gradients[1] += conv_grad
            gradients[2] += logit_grad * pooled
            gradients[3] += logit_grad
            embedding_grad = (
                conv_grad[filter_idx, None]
                * model.filters[filter_idx, offsets]
                * is_frequent[word_ids][:, :, None]
            )
            np.subtract.at(
                model.embeddings,
                word_ids,
                (settings.embedding_rate * embedding_grad).astype(np.float32),
            )
        optimizer.step(gradients)
    return model


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    sample_df = sample_training_data(
        docs,
        get_consistent_labels(labels, "toxic"),
        settings.max_train_rows,
        settings.max_train_bytes,
    )
    return sample_df.toArrow().sort_by("order")


def _fit_examples(examples: pa.Table, settings: ToxicitySettings) -> ToxicityModel:
    texts = [
        word_ids
        for chunk in examples["text"].chunks
        for word_ids in _hash_lowercase_words(chunk, settings)
    ]
    return fit_network(texts, examples["label"].to_numpy(), settings)


def _compute_word_evidence(
    texts: Sequence[np.ndarray], labels: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash bucket's toxicity evidence, from 0 to 1, and whether it occurs in more than two texts."""
    doc_counts = np.zeros((2, num_buckets), np.float32)
    for word_ids, label in zip(texts, labels):
        doc_counts[label, word_ids.ravel()] += 1
    clean, toxic = doc_counts
    total = np.maximum(clean + toxic, 1)
    base_rate = toxic.sum() / max(doc_counts.sum(), 1)
    # Use the Wilson lower bound at three standard deviations, since in a large vocabulary most words skew by chance.
    z = 3
    lower_bound = (
        toxic + z**2 / 2 - z * np.sqrt(toxic * clean / total + z**2 / 4)
    ) / (total + z**2)
    return np.maximum(lower_bound - base_rate, 0) / max(1 - base_rate, 1e-9), total > 2


def _hash_lowercase_words(
    texts: pa.Array, settings: ToxicitySettings
) -> Iterator[np.ndarray]:
    return hash_words(
        pc.utf8_lower(texts),
        settings.word_bits,
        with_marks=False,
        stems=settings.stem_bytes,
    )

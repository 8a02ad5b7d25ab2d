"""Quality classifier: random-indexing word vectors, pooled per document and fed to a two-layer network.

Every hashed word has a fixed sparse index vector with a few +1 and -1 entries. Its context vector is the sum of its
neighbours' index vectors over the whole corpus, labelled or not (Sahlgren, "An Introduction to Random Indexing", 2005).
The sums are computed in a single pass and stored in a fixed-size table. Case and punctuation are preserved because they
are strong quality signals. The network is fitted on a bounded sample, and its temperature on out-of-fold logits.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.batches import blocks, broadcast
from demandgrid.llm.corpus import text_or_empty
from demandgrid.llm.learning import (
    Adam,
    get_consistent_labels,
    prior_logit,
    sigmoid,
    sample_training_data,
)
from demandgrid.llm.words import hash_words

_WORDS_PER_BLOCK = 2**14
_COSINE_OFFSETS = (1, 2, 3, 4, 6, 8)
_HALF_CONFIDENCE_WORDS = 20
_TABLE_SLICES = 64
_CALIBRATION_FOLDS = 4


class QualitySettings(NamedTuple):
    """Model hyperparameters. ``max_train_rows`` caps the number of labelled documents used to fit the network."""

    word_bits: int = 15
    dimensions: int = 64
    nonzeros: int = 4
    context_words: int = 2
    hidden_units: int = 32
    steps: int = 800
    weight_decay: float = 1e-3
    max_train_rows: int = 20_000
    seed: int = 0


class FeedForwardNetwork(NamedTuple):
    """Network with standardised inputs, one ReLU hidden layer and a linear output layer."""

    mean: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        activations = np.maximum(
            _standardise(features, self.mean, self.spread) @ self.hidden
            + self.hidden_bias,
            0,
        )
        return activations @ self.output + self.output_bias


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: FeedForwardNetwork
    temperature: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that a row's full ``text`` is high quality. An empty text pools to zero vectors."""
        model_bc = broadcast(spark, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            model = model_bc.value
            return pa.array(
                sigmoid(
                    model.network.logits(pool_word_vectors(texts, model.word_vectors))
                    / model.temperature
                )
            )

        return F.arrow_udf(score_batch, "double")(text_or_empty())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Learn word vectors from all ``docs``, then fit the network on those with a ``quality`` value in ``labels``.

    Unless both classes are present, every text scores the smoothed positive rate, which is 0.5 with no labels.
    """
    index_vectors = build_index_vectors(settings)
    # Adding the index vector distinguishes words with similar contexts and covers out-of-vocabulary words.
    vectors = _l2_normalise(
        _l2_normalise(build_context_vectors(docs, settings))
        + _l2_normalise(index_vectors)
    ).astype(np.float32)
    vectors_bc = broadcast(docs.sparkSession, vectors)

    def pool_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(pool_word_vectors(texts, vectors_bc.value)), pa.list_(pa.float32())
        )

    sample = sample_training_data(
        docs, get_consistent_labels(labels, "quality"), settings.max_train_rows
    )
    sample = (
        sample.withColumn("text", F.arrow_udf(pool_batch, "array<float>")("text"))
        .toArrow()
        .sort_by("order")
    )
    features = (
        sample["text"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _feature_count(vectors))
    )
    targets = sample["label"].to_numpy()

    oof_logits = np.zeros(len(targets))
    fold_ids = np.arange(len(targets)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        held_out = fold_ids == fold
        oof_logits[held_out] = _fit_network(
            features[~held_out], targets[~held_out], settings
        ).logits(features[held_out])
    return QualityModel(
        vectors,
        _fit_network(features, targets, settings),
        fit_temperature(oof_logits, targets),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def build_index_vectors(settings: QualitySettings) -> np.ndarray:
    """Return one index vector per hashed word, with ``nonzeros`` entries alternating between +1 and -1."""
    indices = _nonzero_indices(settings)
    vectors = np.zeros((2**settings.word_bits, settings.dimensions), np.float32)
    np.put_along_axis(
        vectors, indices.T, (-1.0) ** np.arange(settings.nonzeros), axis=1
    )
    return vectors


def build_context_vectors(docs: DataFrame, settings: QualitySettings) -> np.ndarray:
    """Sum the index vectors of each hashed word's neighbours. Integer arithmetic keeps the sums exact."""
    indices_bc = broadcast(docs.sparkSession, _nonzero_indices(settings))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2**settings.word_bits * settings.dimensions, np.int64)
        for batch in batches:
            for [words] in hash_words(
                batch["text"], settings.word_bits, with_marks=True
            ):
                offsets = range(1, settings.context_words + 1)
                left_words = [words[:-offset] for offset in offsets]
                right_words = [words[offset:] for offset in offsets]
                row_starts = (
                    np.concatenate(left_words + right_words, dtype=np.int64)
                    * settings.dimensions
                )
                neighbours = np.concatenate(right_words + left_words)
                for i, dim_indices in enumerate(indices_bc.value):
                    np.add.at(
                        table, row_starts + dim_indices.take(neighbours), (-1) ** i
                    )
        sums = [_serialize_sums(part) for part in np.array_split(table, _TABLE_SLICES)]
        yield pa.record_batch({"slice": np.arange(_TABLE_SLICES), "sums": sums})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, sums in zip(batch["slice"].to_pylist(), batch["sums"]):
                totals[slice_id] = totals.get(slice_id, 0) + _deserialize_sums(
                    sums.as_py()
                )
        for slice_id, total in totals.items():
            yield pa.record_batch(
                {"slice": [slice_id], "sums": [_serialize_sums(total)]}
            )

    schema = "slice bigint, sums binary"
    partial_sums = docs.select(text_or_empty().alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    context_vectors = np.zeros((2**settings.word_bits, settings.dimensions), np.int64)
    slices = np.array_split(context_vectors.ravel(), _TABLE_SLICES)
    for slice_id, sums in (
        partial_sums.repartition("slice")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        slices[slice_id][:] = _deserialize_sums(sums)
    return context_vectors


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into a feature vector.

    The features are the mean and standard deviation of the vectors, the mean cosine similarities of nearby words, and
    a length-based confidence weight.
    """
    features = np.zeros((len(texts), _feature_count(vectors)), np.float32)
    for row, [words] in zip(
        features, hash_words(texts, len(vectors).bit_length() - 1, with_marks=True)
    ):
        sums = np.zeros(vectors.shape[1])
        sums_sq = np.zeros(vectors.shape[1])
        cosines = np.zeros(len(_COSINE_OFFSETS))
        for block in blocks(len(words), _WORDS_PER_BLOCK):
            with_lookahead = vectors.take(
                words[block.start : block.stop + max(_COSINE_OFFSETS)], axis=0
            )
            block_vectors = with_lookahead[: block.stop - block.start]
            sums += block_vectors.sum(axis=0)
            sums_sq += np.einsum("ij,ij->j", block_vectors, block_vectors)
            cosines += [
                np.vdot(with_lookahead[:-offset], with_lookahead[offset:])
                for offset in _COSINE_OFFSETS
            ]
        count = max(len(words), 1)
        std = np.sqrt(np.maximum(sums_sq / count - (sums / count) ** 2, 0))
        row[:] = np.concatenate(
            [
                sums / count,
                std,
                cosines / count,
                [count / (count + _HALF_CONFIDENCE_WORDS)],
            ]
        )
    return features


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss. Platt's smoothed targets keep it from collapsing to zero."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    if not n_positive or not n_negative:
        return 1.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=log_loss))


def _fit_network(
    features: np.ndarray, labels: np.ndarray, settings: QualitySettings
) -> FeedForwardNetwork:
    rng = np.random.default_rng(settings.seed)
    n_inputs = features.shape[1]
    n_hidden = settings.hidden_units
    hidden = rng.normal(0, 0.3 * n_inputs**-0.5, (n_inputs, n_hidden))
    hidden_bias = np.zeros(n_hidden)
    output = np.zeros(n_hidden)
    output_bias = np.array(prior_logit(labels))
    if len(np.unique(labels)) < 2:
        return FeedForwardNetwork(
            np.zeros(n_inputs),
            np.ones(n_inputs),
            hidden,
            hidden_bias,
            output,
            output_bias,
        )

    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    scaled = _standardise(features, mean, std)
    decay = settings.weight_decay
    optimiser = Adam([hidden, hidden_bias, output, output_bias], rate=0.01)
    for _ in range(settings.steps):
        batch = rng.integers(len(labels), size=128)
        activations = np.maximum(scaled[batch] @ hidden + hidden_bias, 0)
        error = (sigmoid(activations @ output + output_bias) - labels[batch]) / len(
            batch
        )
        hidden_grad = np.outer(error, output) * (activations > 0)
        optimiser.step(
            [
                scaled[batch].T @ hidden_grad + decay * hidden,
                hidden_grad.sum(axis=0),
                error @ activations + decay * output,
                error.sum(),
            ]
        )
    return FeedForwardNetwork(mean, std, hidden, hidden_bias, output, output_bias)


def _standardise(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    """Standardise features and scale them by the confidence weight, so noisy short texts shrink towards the mean."""
    return (features - mean) / std * features[:, -1:]


def _serialize_sums(sums: np.ndarray) -> bytes:
    """Serialize the sums in the narrowest integer dtype that fits, so tasks with little input shuffle little data."""
    np.save(
        buffer := BytesIO(), sums.astype(np.min_scalar_type(-1 - np.abs(sums).max()))
    )
    return buffer.getvalue()


def _deserialize_sums(payload: bytes) -> np.ndarray:
    return np.load(BytesIO(payload)).astype(np.int64)


def _nonzero_indices(settings: QualitySettings) -> np.ndarray:
    """Return the dimension of each nonzero entry in every word's index vector, with shape (nonzeros, words)."""
    dimensions = np.tile(
        np.arange(settings.dimensions, dtype=np.int16), (2**settings.word_bits, 1)
    )
    return (
        np.random.default_rng(settings.seed)
        .permuted(dimensions, axis=1)[:, : settings.nonzeros]
        .T.copy()
    )


def _feature_count(vectors: np.ndarray) -> int:
    return 2 * vectors.shape[1] + len(_COSINE_OFFSETS) + 1


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

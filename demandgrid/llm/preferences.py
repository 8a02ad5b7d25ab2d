"""Format pairs of chosen and rejected conversations for preference training.

The prompt is the common prefix of turns of the two conversations, and is rendered and tokenized once. The rest of each
conversation is its completion, with a loss mask that marks the tokens to train on.

Texts are shuffled once, by conversation and *part*, a fixed-size range of turn numbers. Only the number of the first
differing turn is then exchanged between parts, so a long conversation never has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandgrid.llm.batches import (
    broadcast,
    to_byte_buffer,
    counts_to_offsets,
    chunk_slices,
)
from demandgrid.llm.corpus import text_or_empty
from demandgrid.llm.tokens import load_encoder
from demandgrid.operators.joins import join_skewed

_BYTES_PER_CHUNK = 2 * 2**20
_PART_KEYS = ["pair", "part"]


class ChatTemplate(NamedTuple):
    """Template that renders a turn as its role header, its text, and the special token ``end_of_turn``."""

    header: str = "<|%s|>\n"
    end_of_turn: str = "<|endoftext|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer: str | None = None,
    turns_per_row: int = 512,
) -> DataFrame:
    """Pair conversations by ``conv_id``. Both inputs have one row per turn, with ``turn``, ``role`` and ``text``.

    The result has the text columns ``prompt``, ``chosen`` and ``rejected``, each with ``<name>_turns`` and
    ``<name>_ids``, plus ``chosen_mask`` and ``rejected_mask``. A mask is true for the text and end-of-turn tokens of
    the trained role, never for headers. Special tokens in the text are not parsed, so it can't inject an end-of-turn
    token. A conversation whose turn numbers go beyond ``turns_per_row`` spans multiple rows, which should be
    concatenated in ``part`` order.

    Turns are matched by turn number. Identical conversations have only a prompt; an unmatched conversation has no
    prompt and one empty completion. A null text defaults to empty, a null role to ``unknown_role`` and a null turn to
    -1, and null ids form one conversation. Rows are deduplicated per turn, keeping the greatest text on a conflict.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    messages = _prepare_messages(chosen, "chosen", template).unionByName(
        _prepare_messages(rejected, "rejected", template), allowMissingColumns=True
    )
    turns = (
        messages.withColumn(
            "part", F.coalesce(F.expr(f"turn div {turns_per_row}"), F.lit(0))
        )
        .repartition(*_PART_KEYS)
        .groupBy(*_PART_KEYS, "turn")
        .agg(F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected"))
    )

    is_prompt = F.coalesce(F.col("turn") < F.col("fork"), F.lit(True))
    parts = (
        turns.join(_find_divergence_turns(turns).hint("merge"), _PART_KEYS, "left")
        .groupBy(_PART_KEYS)
        .agg(
            _collect_ordered_turns("chosen", is_prompt).alias("prompt"),
            _collect_ordered_turns("chosen", ~is_prompt).alias("chosen"),
            _collect_ordered_turns("rejected", ~is_prompt).alias("rejected"),
        )
    )

    tokenize_udf = _make_turn_tokenizer(chosen.sparkSession, template, tokenizer)
    columns = [F.col("pair.conv_id"), F.col("part")]
    for name in ("prompt", "chosen", "rejected"):
        headers = F.transform(
            F.col(name)["role"], lambda role: F.format_string(template.header, role)
        )
        segments = F.zip_with(
            headers, F.col(name)["text"], lambda header, text: F.array(header, text)
        )
        rendered = F.transform(
            segments,
            lambda turn: F.concat(turn[0], turn[1], F.lit(template.end_of_turn)),
        )
        is_trained = F.transform(
            F.col(name)["role"], lambda role: role == template.trained_role
        )
        tokens = tokenize_udf(F.flatten(segments), is_trained)
        columns += [
            F.array_join(rendered, "").alias(name),
            F.size(name).alias(f"{name}_turns"),
        ]
        columns += [tokens[field].alias(f"{name}_{field}") for field in ("ids", "mask")]
    return parts.select(columns).drop("prompt_mask")


def _prepare_messages(turns: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    role = F.coalesce(F.col("role").cast("string"), F.lit(template.unknown_role)).alias(
        "role"
    )
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn")
    messages = turns.select("conv_id", turn, role, text_or_empty().alias("text"))
    preaggregated = messages.mapInArrow(_preaggregate_turns, messages.schema)
    return preaggregated.select(
        F.struct("conv_id").alias("pair"), "turn", F.struct("text", "role").alias(side)
    )


def _preaggregate_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine each turn's rows map-side. Spark would only apply this partial aggregation to a shuffle by turn."""
    for batch in batches:
        groups = pa.table(batch).group_by(
            ["conv_id", "turn", "role"], use_threads=False
        )
        yield from groups.aggregate([("text", "max")]).rename_columns(
            batch.schema.names
        ).to_batches()


def _find_divergence_turns(turns: DataFrame) -> DataFrame:
    """Return each part with ``fork``, the first turn in its whole conversation where the sides differ, or null."""
    differing_turn = F.when(
        ~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn")
    )
    parts = turns.groupBy(_PART_KEYS).agg(F.min(differing_turn).alias("own_fork"))
    first_divergence = parts.groupBy("pair").agg(F.min("own_fork").alias("earliest"))
    # Referencing own_fork keeps this branch reading the same columns, so Spark can reuse the shuffle exchange.
    return join_skewed(parts, first_divergence, ["pair"]).select(
        *_PART_KEYS, F.least("own_fork", "earliest").alias("fork")
    )


def _collect_ordered_turns(side: str, condition: Column) -> Column:
    return F.sort_array(
        F.collect_list(
            F.when(condition & F.col(side).isNotNull(), F.struct("turn", side))
        )
    )[side]


def _make_turn_tokenizer(
    spark: SparkSession, template: ChatTemplate, tokenizer: str | None
) -> Callable[..., Column]:
    """Return a UDF that maps alternating headers and texts, plus per-turn training flags, to ``ids`` and ``mask``."""
    encoder = load_encoder(spark, tokenizer, parse_special=False)
    end_id = encoder.special_ids[template.end_of_turn]
    encoder_bc = broadcast(spark, encoder)

    def tokenize(segments: pa.Array, is_trained: pa.Array) -> pa.Array:
        texts = segments.flatten()
        train_flags = is_trained.flatten().to_numpy(zero_copy_only=False)
        encoded = [
            encoder_bc.value.encode(texts[chunk])
            for chunk in chunk_slices(to_byte_buffer(texts)[1], _BYTES_PER_CHUNK)
        ]
        ids = np.concatenate(
            [np.zeros(0, np.int32), *(ids for ids, _ in encoded)], dtype=np.int32
        )
        lengths = np.concatenate(
            [np.zeros(0, np.int64), *(np.diff(offsets) for _, offsets in encoded)]
        )

        ids = np.insert(ids, counts_to_offsets(lengths)[2::2], end_id)
        lengths[1::2] += 1
        mask = np.repeat(
            np.stack([np.zeros_like(train_flags), train_flags], axis=1).ravel(), lengths
        )
        row_offsets = counts_to_offsets(lengths)[
            counts_to_offsets(segments.value_lengths().to_numpy())
        ].astype(np.int32)
        fields = [
            pa.ListArray.from_arrays(row_offsets, values) for values in (ids, mask)
        ]
        return pa.StructArray.from_arrays(fields, ["ids", "mask"])

    return F.arrow_udf(tokenize, "ids array<int>, mask array<boolean>")

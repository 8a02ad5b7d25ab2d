"""Tests that sequence packing preserves every document and fills sequences to capacity."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandgrid.llm import queries
from demandgrid.llm.corpus import Corpus
from demandgrid.llm.packing import (
    assemble_sequences,
    find_best_fill,
    pack_documents,
    decode_token_ids,
)
from demandgrid.llm.tokens import Encoder
from tests.llm.made_up import documents, make_edge_case_documents, generate_text
from tests.support import collect_sorted

pytestmark = pytest.mark.usefixtures("tokenizer")

# Fragments that exercise special cases in the pre-tokenization regex.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'sd.a7Z-é😀\x1c\x85\xa0 　’",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str(), parse_special=True)


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces_df) -> list[int]:
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
def test_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        encode_text(tokenizer, text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_best_fill_matches_brute_force_subset_sum(lengths, capacity):
    selected = find_best_fill(Counter(lengths), capacity)
    subset_sums = {
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    }
    assert selected <= Counter(lengths) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_packs_every_token_of_edge_case_documents_exactly_once(spark, tokenizer):
    pieces_df = pack_documents(
        documents(spark, make_edge_case_documents()), capacity=256, max_slack=2
    )
    actual, expected = Counter(), Counter()
    for piece in pieces_df.collect():
        ids = decode_token_ids(piece.token_ids, piece.length).tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    for doc_id, text in make_edge_case_documents():
        ids = [*encode_text(tokenizer, text), 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    *full_lengths, last_length = get_sequence_lengths(pieces_df)
    assert min(full_lengths) >= 254 and max(*full_lengths, last_length) == 256


def test_splits_pieces_only_when_no_exact_fit_exists(spark):
    def pack_lengths(*lengths: int):
        return pack_documents(
            documents(spark, enumerate(" a" * (length - 1) for length in lengths)),
            capacity=20,
            max_slack=0,
        )

    # Greedy longest-first packing would need a third sequence for these lengths.
    exact_fit_df = pack_lengths(10, 8, 7, 6, 5, 4)
    assert get_sequence_lengths(exact_fit_df) == [20, 20] and exact_fit_df.count() == 6
    assert get_sequence_lengths(pack_lengths(*[11] * 9)) == [20, 20, 20, 20, 19]


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = documents(spark, [(n, generate_text(n, n % 40)) for n in range(150)])
    assert collect_sorted(
        pack_documents(docs_df.coalesce(1), capacity=128)
    ) == collect_sorted(pack_documents(docs_df, capacity=128))


@pytest.mark.parametrize(("words", "stored"), [(3, 4), (4, 12)])
def test_pads_sequence_unless_length_is_power_of_two(spark, words, stored):
    pieces_df = pack_documents(documents(spark, [(1, " a" * words)]), capacity=12)
    (sequence,) = assemble_sequences(pieces_df, capacity=12, pad_id=9).collect()
    assert sequence.token_ids == ([257] * words + [0] + [9] * 12)[
        :stored
    ] and sequence.piece_lengths == [words + 1]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_query_packs_sample_documents(spark, tokenizer, small_tables):
    pieces_df = queries.packed_sequences(spark, small_tables)
    doc_rows = collect_sorted(Corpus(spark, small_tables).documents, "doc_id", "text")
    ids_by_doc = {
        doc_id: np.array([*encode_text(tokenizer, text), 0], "<u4")
        for doc_id, text in doc_rows
    }
    for piece in pieces_df.collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
    lengths = get_sequence_lengths(pieces_df)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.99 * 1024 * len(lengths)
    )

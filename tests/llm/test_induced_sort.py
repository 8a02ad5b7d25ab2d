"""Tests for induced sorting: correctness against a naive suffix sort, and memory usage."""

from __future__ import annotations

import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandgrid.llm.external_memory import BucketQueue, ArrayAllocator
from demandgrid.llm.induced_sort import build_suffix_array
from tests.llm.made_up import generate_text


def assert_sorted(text: bytes, allocator: ArrayAllocator) -> None:
    actual = build_suffix_array(np.frombuffer(text, np.uint8), 256, allocator)
    expected_positions = sorted(range(len(text)), key=lambda start: text[start:])
    assert actual.positions.tolist() == expected_positions
    assert actual.common[1:-1].tolist() == [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_positions, expected_positions[1:])
    ]
    assert actual.common[0] == actual.common[-1] == 0


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=60) | st.binary(),
    st.integers(1, 4),
    st.integers(2, 300),
)
def test_matches_naive_sort_for_any_text_and_block_size(symbols, repeats, block_size):
    assert_sorted(bytes(symbols) * repeats, ArrayAllocator(None, 0, block_size))


@pytest.mark.parametrize(
    "text",
    [
        b"a" * 300,
        b"ab" * 200 + b"a",
        bytes(range(256)),
        generate_text(1, 90).encode() * 3,
    ],
    ids=len,
)
def test_sorts_with_all_arrays_spilled_to_disk(tmp_path, text):
    assert_sorted(text, ArrayAllocator(str(tmp_path), 0, block=32))
    assert not list(tmp_path.iterdir())


def test_peak_memory_stays_below_input_size(tmp_path):
    text = np.frombuffer(generate_text("large", 100_000).encode() * 2, np.uint8)
    expected = build_suffix_array(text, 256, ArrayAllocator(None, 0))
    tracemalloc.start()
    actual = build_suffix_array(
        text, 256, ArrayAllocator(str(tmp_path), 10_000, block=4096)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert (actual.positions == expected.positions).all() and (
        actual.common == expected.common
    ).all()


def test_bucket_queue_pops_by_key_then_insertion_order(tmp_path):
    queue = BucketQueue(
        ArrayAllocator(str(tmp_path), 0, block=4),
        np.array([0, 5, 6]),
        np.array([4, 9]),
        [np.int32] * 2,
    )
    queue.push(np.array([1, 3, 5]), np.array([10, 11, 12]))
    queue.push(np.array([0, 1, 5]), np.array([20, 21, 22]))
    assert [queue.pop(bucket)[1].tolist() for bucket in (0, 1)] == [
        [20, 10, 21, 11],
        [12, 22],
    ]
    assert queue.waiting(0) == queue.waiting(1) == 0

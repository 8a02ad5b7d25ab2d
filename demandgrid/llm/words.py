"""Word-level feature hashing for the text classifiers.

A word is a run of ASCII letters, digits and non-ASCII characters; a mark is a run of ASCII punctuation.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from demandgrid.llm.batches import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_counts,
    to_byte_buffer,
    counts_to_offsets,
    chunk_slices,
    mix64,
)

_GAP, _WORD, _MARK = range(3)
_BYTE_CLASSES = np.full(256, _GAP, np.uint8)
_BYTE_CLASSES[[*(string.ascii_letters + string.digits).encode(), *range(128, 256)]] = (
    _WORD
)
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK

_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_BYTES_PER_CHUNK = 2**18


def hash_words(
    texts: pa.Array, bits: int, with_marks: bool, stems: Sequence[int] = ()
) -> Iterator[np.ndarray]:
    """Yield an array of hashes below ``2 ** bits`` for each text, with one column per word.

    The first row hashes whole words. Each entry in ``stems`` adds a row hashing a prefix of that many bytes, at most 8.
    """
    class_lookup = (
        _BYTE_CLASSES
        if with_marks
        else np.where(_BYTE_CLASSES == _MARK, _GAP, _BYTE_CLASSES)
    )
    all_data, all_offsets = to_byte_buffer(texts)
    for chunk in chunk_slices(all_offsets, _BYTES_PER_CHUNK):
        offsets = all_offsets[chunk.start : chunk.stop + 1]
        data = all_data[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]

        byte_classes = class_lookup.take(data)
        is_boundary = (
            np.diff(byte_classes, prepend=np.uint8(_GAP), append=np.uint8(_GAP)) != 0
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        lengths = boundaries[word_runs + 1] - boundaries[word_runs]

        byte_windows = sliding_uint64(data)
        prefixes = byte_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = [mix64(prefixes) + _hash_word_suffixes(byte_windows, starts, lengths)]
        hashes += [
            mix64(prefixes & _PREFIX_MASKS[stem]) + np.uint64(stem) for stem in stems
        ]
        ids = (mix64(np.stack(hashes)) >> np.uint64(64 - bits)).astype(np.int32)
        yield from np.split(ids, np.searchsorted(starts, offsets[1:-1]), axis=1)


def _hash_word_suffixes(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the remainder of each word after its first eight bytes."""
    block_counts = (lengths - 1) // 8
    word_idx, block_idx = expand_counts(block_counts)
    byte_offsets = 8 * (block_idx + 1)
    blocks = (
        byte_windows[starts[word_idx] + byte_offsets]
        & _PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    hash_cumsum = np.cumulative_sum(
        mix64(blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        include_initial=True,
    )
    return np.diff(hash_cumsum[counts_to_offsets(block_counts)])

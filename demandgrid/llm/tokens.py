"""Batch tokenization that produces the same token ids as the ``tokenizers`` library, several times faster.

A byte-level BPE tokenizer never merges across certain boundaries, such as the space before a word. Texts are split at
those boundaries, and each worker caches the token ids of the pieces it has already seen.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import Model

from demandgrid.llm.batches import to_byte_buffer, from_byte_buffer
from demandgrid.sources.files import StoragePath

_MAX_CACHED_PIECES = 1_500_000


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ALPHANUMERIC = _byte_mask((string.ascii_letters + string.digits).encode())
_PUNCTUATION = _byte_mask(string.punctuation.encode())
_VISIBLE = _ALPHANUMERIC | _PUNCTUATION
# In UTF-8, non-ASCII whitespace can only start with 0xC2, 0xE1, 0xE2 or 0xE3.
_VISIBLE_LEAD_BYTES = _VISIBLE | _byte_mask(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)

# Latin and Cyrillic letters with an optional leading space.
_SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")

# A byte-level vocabulary maps non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def load_encoder(spark: SparkSession, uri: str | None, parse_special: bool) -> Encoder:
    """Read a tokenizer file. Without a ``uri``, that is ``byte_bpe_50k.json`` in the local folder ``TOKENIZER_DIR``."""
    uri = (
        uri
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"
    )
    return Encoder(StoragePath(spark, uri).read_text(), parse_special)


class Encoder:
    """A byte-level BPE tokenizer. Special token strings are treated as plain text unless ``parse_special`` is set."""

    def __init__(self, tokenizer_json: str, parse_special: bool):
        config = json.loads(tokenizer_json)
        expected_pre_tokenizer = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or not expected_pre_tokenizer.items()
            <= (config["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(
                "the tokenizer must be byte-level BPE without a normalizer or a prefix space"
            )
        self.definition = tokenizer_json
        self.parse_special = parse_special
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        max_token_id = max(
            [*config["model"]["vocab"].values(), *self.special_ids.values()]
        )
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, and the start offset of each text followed by the final end offset."""
        data, offsets = to_byte_buffer(texts)
        split_points = self._cuts(data, offsets)
        pieces = from_byte_buffer(data, split_points).dictionary_encode()
        ids, piece_offsets = to_byte_buffer(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(self.dtype),
            piece_offsets[np.searchsorted(split_points, offsets)]
            // self.dtype.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets where the pre-tokenizer regex splits and both sides can be tokenized independently."""
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = (data[:-1] == ord(" ")) & _VISIBLE_LEAD_BYTES.take(data[1:])
        is_split[1:-1] |= _ALPHANUMERIC.take(data[:-1]) & _PUNCTUATION.take(data[1:])
        newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
        isolated_newlines = newlines[
            _VISIBLE[data[newlines - 1]] & _VISIBLE_LEAD_BYTES[data[newlines + 1]]
        ]
        is_split[isolated_newlines] = is_split[isolated_newlines + 1] = True

        raw_bytes = data.tobytes()
        for special_token in map(str.encode, self.special_ids):
            pos = -1
            while (pos := raw_bytes.find(special_token, pos + 1)) >= 0:
                is_split[pos + 1 : pos + len(special_token)] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as bytes. The smaller input is hashed, and the larger cache probes it."""
        piece_idx = pc.index_in(self._known, unique_pieces).fill_null(-1).to_numpy()
        is_hit = piece_idx >= 0
        cache_idx = np.full(len(unique_pieces), -1)
        cache_idx[piece_idx[is_hit]] = np.flatnonzero(is_hit)

        new_pieces = unique_pieces.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(new_pieces))
        new_ids = pa.array(
            [
                self._ids_of(piece)
                for piece in new_pieces.to_numpy(zero_copy_only=False)
            ],
            pa.large_binary(),
        )
        ids = pa.concat_arrays([self._known_ids, new_ids])
        # Frequent pieces tend to be cached early, so evict the newer half when the cache overflows.
        cache_size = (
            len(ids) if len(ids) <= _MAX_CACHED_PIECES else _MAX_CACHED_PIECES // 2
        )
        self._known, self._known_ids = (
            pa.concat_arrays([self._known, new_pieces])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_idx)

    def _ids_of(self, piece: bytes) -> bytes:
        text = piece.decode(errors="replace")
        if _SINGLE_WORD_PATTERN.fullmatch(text):
            # The pre-tokenizer would not split this further, and calling the BPE model directly is three times as fast.
            ids = [
                token.id
                for token in self._model.tokenize(
                    piece.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = not self.parse_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

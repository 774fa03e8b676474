"""Vectorized 64-bit hashing of all words in a batch of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from placeflow.llm.batches import sizes_to_offsets

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A translation table normalizes each byte before hashing and maps word delimiters to a space.
LOWERCASE_TABLE = bytes(32 if 9 <= byte <= 13 else byte for byte in range(256)).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Longer words are rare enough to be hashed one at a time.
_LONG_WORD_BYTES = 48


class TokenizedTexts(NamedTuple):
    """Flat arrays of word hashes and byte lengths. The words of text i are the slice `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: pa.Array, translation_table: bytes = LOWERCASE_TABLE
) -> TokenizedTexts:
    """Return the hash and byte length of every word in an array of UTF-8 byte strings."""
    raw_texts = texts.to_pylist()
    buffer = b" ".join([b"", *raw_texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(buffer, np.uint8) != ord(" ")
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[::2].copy()
    sizes = word_boundaries[1::2] - starts
    bounds = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in raw_texts])
    )
    return TokenizedTexts(_hash_words(buffer, starts, sizes), sizes, bounds)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view in which element i is the little-endian uint64 at byte offset i."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine several hash columns into one hash per row. The result depends on column order."""
    first, *rest = columns
    combined = first + np.uint64(seed)
    for column in rest:
        combined *= HASH_MULTIPLIER
        combined += column
    return mix64(combined)


def _hash_words(buffer: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64_view(buffer)
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        ^ (sizes.view(np.uint64) * HASH_MULTIPLIER)
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            buffer[starts[index] : starts[index] + sizes[index]]
        )
    return hashes

"""Vectorised word tokenisation and hashing over the UTF-8 bytes of text batches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deedwright.llm.batches import (
    lengths_to_bounds,
    pack_segments,
    concat_ranges,
    unpack_segments,
)

# Lookup tables marking which byte values can be part of a word.
_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"

_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

# Odd multipliers for two independent polynomial hashes modulo 2^64.
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xD1342543DE82EF95


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in ``data``, which holds each text followed by a space.

    Text ``i`` starts at byte ``offsets[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


@dataclass(frozen=True)
class Terms:
    """Texts encoded as ``vocabulary`` indices. Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, word_byte_table: bytes = _NOT_SPACE) -> Words:
    """Split texts into words, on ASCII whitespace by default. Texts must not be null."""
    padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    values, offsets = unpack_segments(padded_texts, np.uint8)
    data = values.tobytes()
    is_word_byte = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def split_terms(texts: pa.Array) -> Terms:
    """Split texts into alphanumeric terms, dictionary-encoded so each is processed only once."""
    cleaned_texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    words = split_words(cleaned_texts, _ALPHANUMERIC)
    separators = bytes(byte for byte in range(128) if not _ALPHANUMERIC[byte])
    term_bytes = np.frombuffer(words.data.translate(None, separators), np.uint8)
    encoded = pack_segments(
        term_bytes, lengths_to_bounds(words.ends - words.starts)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    return Terms(encoded.dictionary.view(pa.string()), codes, words.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, computed in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    first_block = blocks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * np.uint64(HASH_BASE))
    pending_indices = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - offset
        block = (
            blocks[starts[pending_indices] + offset]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = unpack_segments(strings, np.uint8)
    return hash_spans(data.tobytes(), offsets[:-1], offsets[1:])


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every window that fits within a text, and per-text window bounds."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_bounds(counts)


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASE
) -> np.ndarray:
    """Return the polynomial hash of each ``tokens[start:end]``, in constant time per window.

    A rolling hash equals the difference of two prefix sums divided by the power of the base at
    the window's start, which can be vectorised across all windows.
    """
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * _powers(base, len(tokens)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 2**64), len(tokens))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

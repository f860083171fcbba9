"""Tests for vectorised tokenization and hashing, checked against pure-Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from deedwright.llm.batches import pack_segments, iter_text_slices, unpack_segments
from deedwright.llm.words import (
    hash_strings,
    rabin_karp,
    split_terms,
    split_words,
    window_starts,
)

TEXTS = st.lists(st.text("ab é漢\t\n\r\v\f\0\xa0,—1", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_splits_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    tokens_by_text = [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert tokens_by_text == [re.findall(r"[^ \t-\r]+", text) for text in texts]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_terms_extracts_alphanumeric_tokens(texts):
    terms = split_terms(pa.array(texts, pa.string()))
    tokens = terms.vocabulary.take(terms.codes).to_pylist()
    tokens_by_text = [
        tokens[start:end] for start, end in zip(terms.bounds, terms.bounds[1:])
    ]
    assert tokens_by_text == [re.findall(r"\w+", text) for text in texts]


def test_word_hash_depends_on_every_byte_and_length():
    words = {"\0" * length for length in range(70)}
    words |= {
        "x" * pos + "y" + "x" * (length - pos)
        for length in range(70)
        for pos in range(length)
    }
    hashes = hash_strings(pa.array([*words, *words]))
    assert len(set(hashes)) == len(words)
    assert (hashes[: len(words)] == hashes[len(words) :]).all()


def test_window_hashes_match_iff_tokens_match():
    tokens = np.random.default_rng(0).choice(["a", "b"], 5000)
    starts, _ = window_starts(np.array([0, 3000, 3004, 5000]), 10)
    hashes = rabin_karp(hash_strings(pa.array(tokens)), starts, starts + 10)
    windows = ["".join(tokens[start : start + 10]) for start in starts]
    assert len(starts) == 2991 + 1987
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_slices_cover_all_texts_and_only_single_text_slices_exceed_limit():
    texts = pa.array(["a" * size for size in (10, 10, 500, 0, 0, 60, 60)])
    assert [(s.start, s.stop) for s in iter_text_slices(texts, 100)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
        (6, 7),
    ]


def test_pack_and_unpack_segments_round_trip():
    packed = pack_segments(np.arange(5, dtype=np.uint32), np.array([0, 2, 2, 5]))
    values, bounds = unpack_segments(
        pa.chunked_array([packed[1:], packed[:1]]), np.uint32
    )
    assert (values.tolist(), bounds.tolist()) == ([2, 3, 4, 0, 1], [0, 0, 3, 5])

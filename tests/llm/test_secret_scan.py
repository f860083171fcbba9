"""Tests for detecting plaintext and encoded secrets. All credentials here are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib
from itertools import product

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from deedwright.llm import decoding
from deedwright.llm.secret_scan import find_secrets, scan_secrets
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)

KEY = "AKIA" + "MADEUP0FOR0TESTS"
ASSIGNMENT = "password = 'made-up-4-tests'"

ENCODERS = {
    "url": lambda data: "".join(f"%{byte:02X}" for byte in data).encode(),
    "unicode": lambda data: "".join(f"\\u{byte:04X}" for byte in data).encode(),
    "base64": base64.b64encode,
}
COMPRESSORS = {
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}


def reference_spans(text, assign_group=2):
    pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = [
        m
        for m in re.finditer(pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 8
    ]
    spans = [
        *((*m.span(assign_group), 0, 8) for m in assignments),
        *((*m.span(), 1, 16) for m in re.finditer("AKIA[A-Z0-9]+", text)),
        *((*m.span(), 2, 32) for m in re.finditer("[0-9a-f]+", text)),
    ]
    sorted_spans = sorted(
        (start, kind, end)
        for start, end, kind, min_len in spans
        if end - start >= min_len
    )
    return [
        (("assign", "access", "hex")[kind], start, end)
        for start, kind, end in sorted_spans
    ]


@pytest.mark.parametrize("names", [*product(ENCODERS), *product(ENCODERS, repeat=3)])
def test_nested_encodings_map_to_source_span_for_redaction(names):
    data = f"some words, then {KEY}, then more words".encode()
    for name in reversed(names):
        data = ENCODERS[name](data)
    text = f"é😀 before {data.decode()} after"
    [(kind, start, end, encodings)] = find_secrets(text)
    assert (kind, encodings) == ("access", list(names))
    assert len("é😀 before ") < start < end < len(text) - len(" after")
    assert not find_secrets(f"{text[:start]} {text[end:]}")


@pytest.mark.parametrize("name", COMPRESSORS)
def test_detects_secrets_in_compressed_layers(name):
    payload = base64.b64encode(f"{random_text(0, 200)} {ASSIGNMENT}".encode())
    text = f"blob: {base64.encodebytes(COMPRESSORS[name](payload)).decode()}."
    encoding_chains = [
        encodings for kind, _, _, encodings in find_secrets(text) if kind == "assign"
    ]
    assert ["wrapped", "base64", name, "base64"] in encoding_chains


@pytest.mark.parametrize(
    "text, secret",
    [
        ("a?api_key%3Dmade%2Dup%2Dvalu%65&b", "made%2Dup%2Dvalu%65"),
        ("a?api_key%25253Dmade-up-value&b", "made-up-value"),
        ("pass\u200bword=\u200bmade-up\u200b-value\u200b x", "made-up\u200b-value"),
        ("ｔｏｋｅｎ＝ｍａｄｅ－ｕｐ－１２ x", "ｍａｄｅ－ｕｐ－１２"),
        (r"{\"secret\": \"made-up-value\"}", "made-up-value"),
        ("secret&#61;&quot;made-up-value&quot;", "made-up-value"),
    ],
)
def test_partly_escaped_secrets_have_exact_spans(text, secret):
    assert [text[start:end] for _, start, end, _ in find_secrets(text)] == [secret]


def test_detects_base64_in_url_path_and_base64_encoded_utf16():
    assert find_secrets(
        f"https://a.example/go/{base64.urlsafe_b64encode(KEY.encode()).decode()}"
    )
    assert find_secrets(base64.b64encode(ASSIGNMENT.encode("utf-16-le")).decode())


def test_decoding_terminates_on_cycle(monkeypatch):
    def rotate(layer, _):
        yield decoding.Layer(
            layer.text[1:] + layer.text[0], "rotate", layer, lambda *span: span
        )

    monkeypatch.setattr(decoding, "_decode", rotate)
    assert [layer.text for layer, _ in decoding.decode_layers("abc", 10**9)] == [
        "abc",
        "bca",
        "cab",
    ]


def test_decoding_depth_is_unlimited():
    findings = find_secrets(f"token%{'25' * 1200}3Dmade-up-value")
    assert [
        len(encodings) for kind, _, _, encodings in findings if kind == "assign"
    ] == [1201]


@pytest.mark.parametrize("name", COMPRESSORS)
def test_decompression_bomb_is_flagged(name):
    text = base64.b64encode(COMPRESSORS[name](b" " * 20_000_000)).decode()
    assert "unopened" in {kind for kind, *_ in find_secrets(text, decoded_chars=1000)}


TEXT_FRAGMENTS = [
    "token",
    "=",
    "%3D",
    "%",
    "\\x41",
    "\\u",
    "&#",
    ";",
    "\n",
    "\0",
    "ｔ",
    "x\x9c",
]
TEXT_FRAGMENTS += ["ab12" * 4, KEY]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    )
)
def test_decoding_preserves_plaintext_findings_and_keeps_spans_in_bounds(text):
    findings = find_secrets(text)
    assert [secret[:3] for secret in findings if not secret[3]] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in findings)


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        KEY,
        KEY,
        f"{random_text(1, 400_000)} {KEY}",
        "ｔｏｋｅｎ＝ｍａｄｅ－ｕｐ－１２",
    ]
    texts += [
        compress(f"{KEY} ".encode() * 9).decode("latin-1")
        for compress in COMPRESSORS.values()
    ]
    docs = documents(spark, [(None, text) for text in texts]).selectExpr(
        "*", "1 AS secrets"
    )
    rows = scan_secrets(with_colliding_columns(docs)).collect()
    assert [row.secrets for row in rows] == [find_secrets(text or "") for text in texts]
    assert [bool(row.secrets) for row in rows] == [bool(text) for text in texts]
    assert_colliding_columns_preserved(rows)
    assert scan_secrets(documents(spark, [])).collect() == []

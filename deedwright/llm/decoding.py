"""Decode nested encodings in a text and map each layer's offsets back to the original.

Decoded bytes are stored as Latin-1 (one character per byte), so that the same patterns work on
text and binary layers and decoders can be chained in any order.
"""

import base64
import bz2
import html
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

import xxhash
import zstandard

Span = tuple[int, int]

# Shorter base64 runs decode to fewer than 14 bytes, which is too short for a credential.
_BASE64_RUN = "[A-Za-z0-9+/_-]{19,}"
_BASE64 = re.compile(_BASE64_RUN)
_BASE64_LINE_BREAK = re.compile(
    r"\r\n(?<=[A-Za-z0-9+/]{60}\r\n)|\n(?<=[A-Za-z0-9+/]{60}\n)"
)
_PERCENT_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")

# Invisible characters, and fullwidth, mathematical or non-breaking variants of ASCII.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_HOMOGLYPHS = "\u00a0\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"
_UNICODE_FORM = re.compile(
    r"(?P<number>\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}))"
    r"""|(?P<quoted>\\["'/\\])"""
    r"|(?P<reference>&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|apos|colon|equals|nbsp|quot);)"
    r"|(?P<utf8>[\xe2\xe3\xef][\x80-\xbf]{2}|\xf0\x9d[\x80-\xbf]{2}|\xc2[\xa0\xad])"
    rf"|(?P<filler>[{_INVISIBLE}]|\x00(?<=[ -~]\x00))"
    rf"|(?P<lookalike>[{_HOMOGLYPHS}])"
)

# Magic bytes of each compression format.
_COMPRESSED = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)"
    r"|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_XZ_MEMORY_BYTES = 128 * 2**20
_INFLATE_STEP = 1024

# RE2 prefilter pattern that matches every text a decoder could apply to.
ENCODING_HINT_PATTERN = (
    rf"[%\\&\x00\x01\x1f\x80-\xbf{_INVISIBLE}{_HOMOGLYPHS}]|x[\x5e\xda]|{_BASE64_RUN}"
)


@dataclass(frozen=True)
class Layer:
    """Text decoded from part of its ``parent``. ``back`` maps its spans to spans in the parent."""

    text: str
    encoding: str = ""
    parent: "Layer | None" = None
    back: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> Span:
        """Map a span in this layer to its source span in the original text."""
        for layer in self._lineage():
            start, end = layer.back(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the chain of encodings decoded to reach this layer, outermost first."""
        return [layer.encoding for layer in self._lineage()][::-1]

    def _lineage(self) -> Iterator["Layer"]:
        layer = self
        while layer.parent is not None:
            yield layer
            layer = layer.parent


def decode_layers(text: str, char_budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield ``(layer, is_expanded)`` for the text and every nested layer, breadth-first.

    Decoding continues until no new layers appear. Layers are deduplicated by content and source
    span, which breaks cycles and merges the results of decoders that commute. Once the decoded
    layers exceed ``char_budget`` characters in total, further layers are yielded unexpanded.
    """
    queue = deque([Layer(text)])
    seen = {_layer_dedup_key(queue[0])}
    while queue:
        layer = queue.popleft()
        yield layer, True
        for child in _decode(layer, lambda: max(char_budget, 0) + 1):
            if not child.text or (dedup_key := _layer_dedup_key(child)) in seen:
                continue
            seen.add(dedup_key)
            char_budget -= len(child.text)
            if char_budget < 0:
                yield child, False
            else:
                queue.append(child)


def _layer_dedup_key(layer: Layer) -> tuple[int, Span]:
    digest = xxhash.xxh3_128_intdigest(layer.text.encode(errors="surrogatepass"))
    return digest, layer.locate(0, len(layer.text))


def _decode(layer: Layer, get_max_bytes: Callable[[], int]) -> Iterator[Layer]:
    yield from _decode_escapes(
        layer, "url", _PERCENT_ESCAPE, lambda match: chr(int(match[0][1:], 16))
    )
    yield from _decode_escapes(layer, "unicode", _UNICODE_FORM, _normalise_character)
    yield from _decode_escapes(layer, "wrapped", _BASE64_LINE_BREAK, lambda match: "")
    yield from _decode_base64(layer)
    yield from _decompress(layer, get_max_bytes)


def _normalise_character(found: re.Match) -> str:
    match found.lastgroup:
        case "number":
            return chr(int(found[0][2:].strip("{}"), 16))
        case "quoted":
            return found[0][1]
        case "reference":
            return html.unescape(found[0])
        case "utf8":
            return found[0].encode("latin-1").decode()
        case "lookalike":
            return unicodedata.normalize("NFKC", found[0])
    return ""


def _decode_escapes(
    layer: Layer, encoding: str, escape: re.Pattern, decode: Callable[[re.Match], str]
) -> Iterator[Layer]:
    """Decode escape sequences inline, so that a partially escaped secret is recovered intact."""
    # After each escape: the position in the decoded text, and its offset delta to the source text.
    positions, offset_deltas = [0], [0]
    end_thresholds = [0]

    def replace_escape(found: re.Match) -> str:
        decoded = decode(found)
        positions.append(found.start() - offset_deltas[-1] + len(decoded))
        offset_deltas.append(found.end() - positions[-1])
        # A span that ends at a deletion excludes the deleted characters.
        end_thresholds.append(positions[-1] - bool(decoded))
        return decoded

    def to_parent_span(start: int, end: int) -> Span:
        start_idx = bisect_right(positions, start) - 1
        end_idx = bisect_left(end_thresholds, end) - 1
        return start + offset_deltas[start_idx], end + offset_deltas[end_idx]

    text = escape.sub(replace_escape, layer.text)
    if text != layer.text:
        yield Layer(text, encoding, layer, to_parent_span)


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 run at all four alignments, as it may have a prefix such as a path."""
    for run in _BASE64.finditer(layer.text):
        for offset in range(4):
            encoded = run[0][offset:]
            trimmed = encoded[: len(encoded) - (len(encoded) % 4 == 1)]
            text = base64.urlsafe_b64decode(trimmed + "==").decode("latin-1")
            yield Layer(
                text, "base64", layer, partial(_base64_span, run.start() + offset)
            )


def _base64_span(origin: int, start: int, end: int) -> Span:
    return origin + start * 4 // 3, origin + (end * 4 + 2) // 3


def _decompress(layer: Layer, get_max_bytes: Callable[[], int]) -> Iterator[Layer]:
    """Decompress embedded streams. Every output span maps to the entire compressed stream."""
    headers = list(_COMPRESSED.finditer(layer.text))
    data = memoryview(layer.text.encode("latin-1", "replace") if headers else b"")
    for header in headers:
        output, consumed = _inflate(
            header.lastgroup, data[header.start() :], get_max_bytes()
        )
        stream_span = (header.start(), header.start() + consumed)
        yield Layer(
            output.decode("latin-1"),
            header.lastgroup,
            layer,
            lambda *_, s=stream_span: s,
        )


def _inflate(kind: str, data: memoryview, max_bytes: int) -> tuple[bytes, int]:
    """Decompress a stream and return its output and the number of input bytes consumed.

    Stops early on corrupt data or after roughly ``max_bytes`` of output.
    """
    chunk_size = _INFLATE_STEP
    if kind == "zstd":
        # The zstd decoder has no output limit, so use small input chunks to bound the overshoot.
        decoder = zstandard.ZstdDecompressor().decompressobj()
        chunk_size = 64
    elif kind == "bzip2":
        decoder = bz2.BZ2Decompressor()
    elif kind == "xz":
        decoder = lzma.LZMADecompressor(memlimit=_XZ_MEMORY_BYTES)
    else:
        decoder = zlib.decompressobj(zlib.MAX_WBITS | 32)

    output, consumed = io.BytesIO(), 0
    with suppress(zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
        while consumed < len(data) and not decoder.eof and output.tell() < max_bytes:
            chunk = data[consumed : consumed + chunk_size]
            consumed += len(chunk)
            limit_args = () if kind == "zstd" else (max_bytes - output.tell(),)
            output.write(decoder.decompress(chunk, *limit_args))
    return output.getvalue(), consumed - len(decoder.unused_data)

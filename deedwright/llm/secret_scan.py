"""Scan text for credentials, including inside nested URL, Unicode, base64 and compressed layers."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deedwright.llm.decoding import ENCODING_HINT_PATTERN, Span, decode_layers
from deedwright.llm.documents import sanitise_text

SECRETS_TYPE = (
    "array<struct<kind: string, start: long, end: long, encodings: array<string>>>"
)
# The kind reported for an encoded span that exceeds the decoded size limit and cannot be scanned.
UNOPENED = "unopened"

MAX_DECODED_CHARS = 32 * 2**20
_DECODED_CHARS_PER_CHAR = 32


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that flags capture ``group`` of ``pattern`` if it meets ``min_length``.

    The pattern must be valid in both Python ``re`` and RE2. With ``whole_match``, the reported span
    covers the entire match, including context such as the variable name in an assignment.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    whole_match: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield leftmost non-overlapping spans. Too-short matches are skipped, not rescanned."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", "[0-9a-f]{32,}", min_length=32),
)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    decoded_chars: int = MAX_DECODED_CHARS,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column with the result of ``find_secrets`` for each row's full text.

    Rows are processed independently, so there is no shuffle, duplicate rows get identical results
    and empty input gives empty output. Null or empty text produces an empty list. An existing
    ``secrets`` column is overwritten; all other columns pass through unchanged, including nulls.
    """
    result_type = DataType.fromDDL(SECRETS_TYPE)
    arrow_type = to_arrow_type(result_type)
    prefilter_pattern = "|".join(
        f"(?:{p})" for p in [ENCODING_HINT_PATTERN, *(r.pattern for r in rules)]
    )

    @F.arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            findings[row] = find_secrets(texts[row].as_py(), rules, decoded_chars)
        return pa.array(findings, arrow_type)

    return docs.withColumn("secrets", scan(sanitise_text(text_col)))


def find_secrets(
    text: str,
    rules: Sequence[SecretRule] = RULES,
    decoded_chars: int = MAX_DECODED_CHARS,
) -> list[tuple[str, int, int, list[str]]]:
    """Return ``(kind, start, end, encodings)`` for each secret, sorted by start, rule and end.

    Spans are end-exclusive code point offsets into ``text`` and cover the secret value, or the
    entire match if the rule sets ``whole_match``. For an encoded secret, the span is the source
    text to redact and ``encodings`` lists the layers, outermost first. It is empty for plaintext.

    The total size of all layers is capped at ``decoded_chars`` plus 32 times the text length.
    Content over the limit, such as a decompression bomb, is reported as ``unopened`` and is never
    treated as clean.
    """
    findings: dict[tuple[int, int, int], list[str]] = {}
    for layer, is_scannable in decode_layers(
        text, decoded_chars + _DECODED_CHARS_PER_CHAR * len(text)
    ):
        if is_scannable:
            hits = [
                (i, span)
                for i, rule in enumerate(rules)
                for span in rule.find(layer.text)
            ]
        else:
            hits = [(len(rules), (0, len(layer.text)))]
        for rule_idx, span in hits:
            start, end = layer.locate(*span)
            findings.setdefault((start, rule_idx, end), layer.encodings())
    kinds = [*(rule.kind for rule in rules), UNOPENED]
    return [
        (kinds[i], start, end, encodings)
        for (start, i, end), encodings in sorted(findings.items())
    ]

"""Tokenize texts into templates, replacing numbers, names and units with typed slots."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedwright.llm.batches import lengths_to_bounds
from deedwright.llm.words import (
    hash_strings,
    mix64,
    rabin_karp,
    split_terms,
    window_starts,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Each also matches with a plural "s".
UNIT_NAMES = """
    millimetre millimeter centimetre centimeter metre meter kilometre kilometer yard mile acre
    hectare milligram gram kilogram kilo ton tonne ounce pound millilitre milliliter litre liter
    pint quart gallon cup second minute hour day week month year cent dollar euro rupee degree
    joule watt volt newton byte lb hr
""".split()

# Unit symbols and units without a regular plural.
OTHER_UNITS = """
    mm cm km ft inch inches foot feet mg kg oz ml sec min mph kph usd eur gbp yen penny pence
    percent celsius fahrenheit kelvin kw kwh kb mb gb
""".split()

# Single letters treated as units only when they directly follow a number.
LETTER_UNITS = "m g l s h".split()

# Common sentence-initial words that are not treated as names when capitalised.
SENTENCE_OPENERS = """
    a after all also an and are as at before both but by calculate can compute did do does during
    each every find first for from give given has have he her his how however i if in is it its
    later let next no not now of on or our she since so solve some suppose that the their then
    there these they this to was we were what when where which while who why will with you your
""".split()


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Text ``i`` consists of tokens ``bounds[i]:bounds[i + 1]``.

    Token ``t`` covers words ``places[t]:places[t + 1]``, indexed across the whole batch. Window
    hashes are computed from ``symbols``; ``values`` holds the token hashes before slot replacement.
    """

    symbols: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window of ``width`` tokens."""
        starts, _ = window_starts(self.bounds, width)
        return starts, rabin_karp(self.symbols, starts, starts + width).view(np.int64)

    def owners(self, token_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token."""
        return np.searchsorted(self.bounds, token_idx, "right") - 1

    def is_specific(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the windows in which at most half the tokens are slots.

        A window that is mostly slots would match any list of numbers or names.
        """
        cumulative_slots = lengths_to_bounds(self.kinds != LITERAL)
        return (
            2 * (cumulative_slots[starts + width] - cumulative_slots[starts]) <= width
        )


def tokenize_literal_and_template(
    texts: pa.Array,
) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return the literal and template tokenizations, both ignoring punctuation and whitespace.

    The literal form is also case-insensitive, so it matches copies with lowercased names. The
    template form merges adjacent slots of the same type: "Mary Ann" and "1,250.50" each become a
    single slot.
    """
    terms = split_terms(texts)
    lowercase_vocab = pc.utf8_lower(terms.vocabulary)

    def match_vocab(words: list[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(lowercase_vocab, pa.array(words)))

    is_number = _to_numpy_mask(
        pc.match_substring_regex(lowercase_vocab, r"^\p{N}")
    ) | match_vocab(NUMBER_WORDS)
    is_unit = match_vocab(
        [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *OTHER_UNITS]
    )
    is_name = _to_numpy_mask(pc.utf8_is_title(terms.vocabulary)) & ~match_vocab(
        SENTENCE_OPENERS
    )
    kinds = np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], LITERAL)
    kinds = kinds.astype(np.uint8)[terms.codes]
    term_hashes = hash_strings(lowercase_vocab)[terms.codes]

    previous_kinds = np.append(np.uint8(LITERAL), kinds)
    previous_kinds[terms.bounds] = LITERAL
    kinds[match_vocab(LETTER_UNITS)[terms.codes] & (previous_kinds[:-1] == NUMBER)] = (
        UNIT
    )
    token_starts = np.flatnonzero((kinds == LITERAL) | (kinds != previous_kinds[:-1]))
    token_bounds = np.append(token_starts, len(kinds))
    token_hashes = np.add.reduceat(term_hashes, token_starts)
    placeholders = mix64(np.arange(4, dtype=np.uint64))[kinds[token_starts]]
    symbols = np.where(kinds[token_starts] == LITERAL, token_hashes, placeholders)
    return (
        TokenizedTexts(
            term_hashes,
            np.zeros_like(kinds),
            term_hashes,
            np.arange(len(term_hashes) + 1),
            terms.bounds,
        ),
        TokenizedTexts(
            symbols,
            kinds[token_starts],
            token_hashes,
            token_bounds,
            np.searchsorted(token_bounds, terms.bounds),
        ),
    )


def slot_consistency(aligned_slots: Iterable[tuple[int, int, int]]) -> float:
    """Return the fraction of ``(kind, old value, new value)`` slots consistent with one mapping.

    In a re-parameterised question, each old value maps to a single new value and distinct names
    stay distinct. Distinct numbers or units may map to the same value. Returns 1.0 if there are no
    slots.
    """
    counts = Counter(aligned_slots)
    mapped_sources = set()
    used_targets = set()
    consistent_count = 0
    for (kind, old, new), count in counts.most_common():
        if old not in mapped_sources and not (kind == NAME and new in used_targets):
            mapped_sources.add(old)
            used_targets.add(new)
            consistent_count += count
    return consistent_count / counts.total() if counts else 1.0


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)

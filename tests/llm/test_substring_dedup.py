"""Tests for substring deduplication, checked against exact counts of every word window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from deedwright.llm import window_counts
from deedwright.llm.documents import select_keyed_texts
from deedwright.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_intervals,
)
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_substring_dedup(texts, width):
    tokenized = [split_words(text) for text in texts]
    windows = [
        [tuple(w[pos : pos + width]) for pos in range(len(w) - width + 1)]
        for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows):
        removed = {
            pos + i
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(width)
        }
        yield [word for pos, word in enumerate(words) if pos not in removed]


def test_dense_repeats_match_reference_across_chunks_and_buckets(
    spark, either_plan, monkeypatch
):
    monkeypatch.setattr(window_counts, "_CHUNK_BYTES", 900)
    monkeypatch.setattr(window_counts, "_TEXT_BYTES_PER_BUCKET", 1000)
    monkeypatch.setattr(window_counts, "_MAX_TASKS", 3)
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choice("abcé") + rng.choice([" ", "\n", " \t"]) for _ in range(size)
        )
        for size in range(0, 120, 2)
    ]
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts)), width=7).collect()
    )
    assert [split_words(row.text) for row in rows] == list(
        reference_substring_dedup(texts, 7)
    )
    for row in rows:
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_plan_shuffles_windows_once_and_results_once(spark, monkeypatch):
    monkeypatch.setattr(window_counts, "_TEXT_BYTES_PER_BUCKET", 1)
    texts = select_keyed_texts(
        documents(spark, [(1, "a b"), (2, "c")]), "doc_id", "text"
    )
    plan = (
        find_repeated_intervals(texts, 2)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan[plan.index("FlatMapGroupsInArrow") :].count("Exchange") == 2


def test_reports_removed_intervals_and_preserves_remaining_whitespace(spark):
    texts = ["keep\tthis a b c\nd e f  and\nthat", "a b c x d e f", "A b c"]
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts)), width=3).collect()
    )
    assert [row.text for row in rows] == ["keep\tthis and\nthat", "x ", "A b c"]
    assert [row.removed for row in rows] == [[(2, 8)], [(0, 3), (4, 7)], []]


def test_handles_edge_case_rows(spark, either_plan):
    passage = random_text(1, 40)
    duplicate_text = random_text(2, 40)
    long_text = random_text(3, 700_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n "),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, f"{long_text} {passage}"),
        (5, "another text under the same id"),
        (None, f"{passage} end"),
    ]
    result = remove_repeated_passages(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_words, row.n_removed) for row in result
    ) == {
        (1, None, 0, 0): 1,
        (2, "", 0, 0): 1,
        (3, " \n ", 0, 0): 1,
        (4, "", 40, 40): 2,
        (5, f"{long_text} ", 700_040, 40): 1,
        (5, "another text under the same id", 6, 0): 1,
        (None, "end", 41, 40): 1,
    }
    assert_colliding_columns_preserved(result)


def test_handles_empty_input_with_output_column_collision_and_rejects_zero_width(spark):
    result_df = remove_repeated_passages(
        documents(spark, [], "doc_id long, text string, removed string")
    )
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "removed", "n_words", "n_removed"],
        0,
    )
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), width=0)

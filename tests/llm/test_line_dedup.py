"""Tests for patience diff and line deduplication, checked against pure-Python references."""

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from deedwright.llm.line_dedup import remove_duplicate_lines
from deedwright.llm.patience import find_common_blocks, find_moved_blocks
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)


def reference_line_dedup(texts, min_chars):
    """Deduplicate each text by diffing it against earlier documents.

    Candidates are the first documents to contain its shortest line runs of at least ``min_chars`` characters.
    """
    lines_by_doc, first_doc_by_run = {}, {}
    for doc_id, text in sorted(texts.items()):
        raw_lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(raw_lines) if line.strip(" \t\r")]
        lines_by_doc[doc_id] = lines = [
            raw_lines[n].strip(" \t\r") for n in line_numbers
        ]
        candidates, removed = set(), set()
        for i in range(len(lines)):
            forward_runs = (lines[i:end] for end in range(i + 1, len(lines) + 1))
            backward_runs = (lines[start : i + 1] for start in range(i, -1, -1))
            for runs in (forward_runs, backward_runs):
                if run := next(
                    (run for run in runs if sum(map(len, run)) >= min_chars), None
                ):
                    candidates.add(first_doc_by_run.setdefault(tuple(run), doc_id))
        for candidate in candidates - {doc_id}:
            aligned = find_common_blocks(lines_by_doc[candidate], lines)
            for _, start, length in aligned + find_moved_blocks(
                lines_by_doc[candidate], lines, aligned
            ):
                if sum(map(len, lines[start : start + length])) >= min_chars:
                    removed.update(
                        range(line_numbers[start], line_numbers[start + length - 1] + 1)
                    )
        yield doc_id, "\n".join(
            line for n, line in enumerate(raw_lines) if n not in removed
        )


def remove_all_duplicate_runs(texts, min_chars):
    """Remove every line run of at least ``min_chars`` characters seen in an earlier text, without diffing."""
    seen = set()
    for doc_id, text in sorted(texts.items()):
        raw_lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(raw_lines) if line.strip(" \t\r")]
        lines = [raw_lines[n].strip(" \t\r") for n in line_numbers]
        runs, removed = set(), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if sum(map(len, run)) >= min_chars:
                    runs.add(run)
                    removed.update(
                        range(line_numbers[start], line_numbers[end - 1] + 1)
                        if run in seen
                        else []
                    )
                # Any longer run is covered by the shorter ones inside it.
                if min(sum(map(len, run[1:])), sum(map(len, run[:-1]))) >= min_chars:
                    break
        seen |= runs
        yield doc_id, "\n".join(
            line for n, line in enumerate(raw_lines) if n not in removed
        )


def test_patience_anchors_on_unique_elements():
    assert find_common_blocks("xabcy", "zabcw") == [(1, 1, 3)]
    assert find_common_blocks("abcde", "deabc") == [(0, 2, 3)]
    assert find_common_blocks("U----", "+----U") == [(0, 5, 1)]
    assert find_common_blocks("1-a-2-b-3", "4-a-5-b-6") == [(1, 1, 3), (5, 5, 3)]
    assert (
        find_common_blocks("aaa", "aaa") == [(0, 0, 3)]
        and find_common_blocks("", "a") == []
    )


@settings(deadline=None, database=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_common_blocks_match_and_are_ordered_on_both_sides(left, right):
    prev_end = (0, 0)
    for i, j, length in find_common_blocks(left, right):
        assert (
            left[i : i + length] == right[j : j + length]
            and i >= prev_end[0]
            and j >= prev_end[1]
        )
        prev_end = (i + length, j + length)


@settings(deadline=None, database=None)
@given(st.permutations(range(12)))
def test_unique_elements_align_as_a_longest_common_subsequence(shuffled):
    lcs_lengths = {}
    for item in shuffled:
        lcs_lengths[item] = 1 + max(
            (n for prev, n in lcs_lengths.items() if prev < item), default=0
        )
    assert sum(n for _, _, n in find_common_blocks(list(range(12)), shuffled)) == max(
        lcs_lengths.values()
    )


@settings(deadline=None, database=None)
@given(st.text("abcdefghij", max_size=15), st.text("abcdefghij", max_size=25))
def test_unique_left_elements_are_matched_even_when_moved(left, right):
    aligned = find_common_blocks(left, right)
    covered = set()
    for i, j, length in aligned + find_moved_blocks(left, right, aligned):
        assert min(i, j) >= 0 and left[i : i + length] == right[j : j + length]
        covered.update(range(j, j + length))
    assert covered >= {j for j, item in enumerate(right) if left.count(item) == 1}


def test_matches_reference_on_random_overlapping_documents(spark, either_plan):
    rng = random.Random(0)
    pool = [random_text(n, n % 5) for n in range(200)]
    texts = {
        doc_id: "\n".join(
            s for i in rng.sample(range(200), 4) for s in pool[i : i + doc_id % 9]
        )
        for doc_id in range(80)
    }
    result = remove_duplicate_lines(
        documents(spark, texts.items()), min_block_chars=40
    ).collect()
    assert {row.doc_id: row.text for row in result} == dict(
        reference_line_dedup(texts, 40)
    )


def test_removes_all_duplicate_runs_without_intra_document_repeats(spark):
    rng = random.Random(1)
    pool = [random_text(n, 1 + n % 4) for n in range(150)]
    doc_lines = [
        [s for i in rng.sample(range(150), 5) for s in pool[i : i + 6]] for _ in pool
    ]
    texts = {
        doc_id: "\n".join(dict.fromkeys(lines))
        for doc_id, lines in enumerate(doc_lines)
    }
    result = remove_duplicate_lines(
        documents(spark, texts.items()), min_block_chars=60
    ).collect()
    assert {row.doc_id: row.text for row in result} == dict(
        remove_all_duplicate_runs(texts, 60)
    )


def test_removes_duplicate_blocks_and_reports_ranges_and_sources(spark):
    a = random_text(1, 9)
    b = random_text(2, 9)
    c = random_text(3, 30)
    licence = "Some rights reserved."
    texts = [
        f"first\n{a}\n{b}\nend\n{licence}",
        f"{c}\nsecond\n{licence}",
        f"third\n\n  {a}\r\n\n{b}\nown\n{c}\nagain\n{a}",
    ]
    docs = documents(spark, enumerate(texts))
    rows = sorted(remove_duplicate_lines(docs).collect())
    assert [row.text for row in rows] == [
        texts[0],
        f"{c}\nsecond",
        "third\n\nown\nagain",
    ]
    assert rows[2][2:] == ([(2, 5), (6, 7), (8, 9)], [0, 1])
    rows = sorted(remove_duplicate_lines(docs, min_block_chars=100).collect())
    assert [row.text for row in rows] == [*texts[:2], f"third\n\nown\nagain\n{a}"]
    assert rows[2][2:] == ([(2, 5), (6, 7)], [0, 1])


def test_removes_block_whose_lines_first_appear_in_separate_documents(
    spark, either_plan
):
    lines = [random_text(n, 6) for n in range(4)]
    texts = [*lines, "\n".join(lines), "\n".join(["own", *lines])]
    docs = documents(spark, enumerate(texts))
    assert [row.text for row in sorted(remove_duplicate_lines(docs).collect())] == [
        *lines,
        "",
        "own",
    ]
    rows = sorted(remove_duplicate_lines(docs, min_block_chars=100).collect())
    assert [row.text for row in rows] == [*texts[:5], "own"] and rows[
        5
    ].copied_from == [4]


def test_default_threshold_removes_typical_line_and_keeps_short_match(spark):
    line = "The mill shuts at 6."
    texts = [f"Yes.\nfirst\n{line}", f"Yes.\nsecond\n{line}"]
    rows = sorted(remove_duplicate_lines(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == [texts[0], "Yes.\nsecond"]


def test_removes_all_duplicate_runs_with_intra_document_repeats(spark):
    rng = random.Random(2)
    pool = [random_text(n, 1 + n % 4) for n in range(40)]
    long_line = random_text(99, 30)
    texts = {
        doc_id: "\n".join(rng.choices(rng.sample(pool, 5), k=12))
        for doc_id in range(100)
    }
    texts |= {100: f"a\n{long_line}\nb\n{long_line}\nc", 101: f"d\n{long_line}\ne"}
    result = remove_duplicate_lines(documents(spark, texts.items())).collect()
    result = {row.doc_id: row.text for row in result}
    assert (
        result == dict(remove_all_duplicate_runs(texts, 20)) and result[101] == "d\ne"
    )


def test_removes_reordered_and_repeated_blocks(spark):
    lines = [random_text(n, 25) for n in range(5000)]
    texts = map("\n".join, [lines, [*lines[::-1], "own"], [lines[7], "own", lines[7]]])
    rows = sorted(remove_duplicate_lines(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in rows] == ["\n".join(lines), "own", "own"]


def test_keeps_first_occurrence_of_passage_shared_by_all_documents(spark):
    passage = "\n".join(random_text(n, 4) for n in range(8))
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat(id, '\n{passage}') AS text"
    )
    docs_with_passage = remove_duplicate_lines(docs).filter("text != string(doc_id)")
    assert [row.text for row in docs_with_passage.collect()] == [f"0\n{passage}"]


def test_handles_edge_case_rows(spark):
    line = random_text(0, 30)
    long_text = "\n".join(random_text(n, 6) for n in range(30_000))
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, line),
        (4, line),
        (5, long_text),
    ]
    rows = [*unchanged_rows, (None, f"x\n{line}"), (6, f"{long_text}\ny"), (6, line)]
    result = remove_duplicate_lines(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [*unchanged_rows, (None, "x"), (6, "y"), (6, "")]
    )
    assert_colliding_columns_preserved(result)
    assert remove_duplicate_lines(documents(spark, [])).collect() == []

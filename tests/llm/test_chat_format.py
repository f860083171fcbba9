"""Tests for formatting and parsing conversations. All sample turns are synthetic."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from deedwright.llm.chat_format import (
    PART_TYPE,
    compute_conversation_digests,
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_to_parts,
)
from deedwright.llm.tables import read_table
from tests.llm.corpora import with_colliding_columns

TYPED_TURN_SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"


def plain(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns.withColumn("parts", text_to_parts(F.col("text")))


def assert_digests(turns, **options):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    rows = sorted(turns.select("conv_id", "turn", "role", "text").collect())
    for conv_id, conv_turns in groupby(rows, lambda row: row.conv_id):
        conv_turns = list(conv_turns)
        loss_text = "".join(row.text for row in conv_turns if row.role == "assistant")
        transcript = "".join(f"{row.role}\n{row.text}\n" for row in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    actual = compute_conversation_digests(
        format_conversations(turns, **options)
    ).collect()
    assert sorted(row[:5] for row in actual) == expected


def test_sample_conversations_round_trip(spark, data_dir):
    turns = read_table(spark, data_dir, "conversations")
    typed_turns = turns.withColumn("parts", text_to_parts(F.col("text")))
    assert_digests(typed_turns)
    plan = (
        format_conversations(typed_turns)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_control_strings_in_texts_and_roles_round_trip_across_segments(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "<image/>",
    ]
    fragments += ["\n", "$1", "😀"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    roles = ["user", "assistant", "assistant"]
    rows = [
        (
            n % 7,
            n - 20,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(700)
    ]
    assert_digests(plain(spark, rows), turns_per_segment=50)


def test_parts_become_ordered_placeholders(spark):
    question = [
        {"kind": "text", "text": "Is <image/> here?"},
        {"kind": "image", "reference": "a.png", "width": 56, "height": 57},
        {"kind": "audio", "reference": "b.wav", "seconds": 1.01},
    ]
    answer = [
        {"kind": "text", "text": "Yes 😀"},
        {"kind": "document", "reference": "c.pdf", "pages": 2},
        {"kind": "text", "text": "See."},
    ]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", answer), (1, 0, "user", question)], TYPED_TURN_SCHEMA
    )
    [row] = format_conversations(turns).collect()
    assert row.formatted == (
        "<turn><role>user</role>\nIs <\\image/> here?\n<image/>\n<audio/></turn>\n"
        "<turn><role>assistant</role>\nYes 😀\n<document/>\nSee.</turn>\n"
    )
    assert [
        (a.reference, a.tokens, row.formatted[a.start : a.end]) for a in row.attachments
    ] == [
        ("a.png", 6, "<image/>"),
        ("b.wav", 26, "<audio/>"),
        ("c.pdf", 512, "<document/>"),
    ]
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "Yes 😀",
        "See.",
    ]
    assert row.n_tokens == 2 * 5 + (7 + 6 + 26) + (2 + 512 + 2)


def test_handles_missing_and_invalid_parts(spark):
    parts = [
        None,
        {"kind": "video", "reference": "d.mp4"},
        {"kind": "image"},
        {"kind": "image", "width": -90, "height": -90},
        {"kind": "audio", "seconds": float("inf")},
        {"kind": "audio", "seconds": float("nan")},
    ]
    turns = [(1, 0, "user", parts), (1, 1, "a", None), (1, 2, "b", [])]
    [row] = format_conversations(
        spark.createDataFrame(turns, TYPED_TURN_SCHEMA)
    ).collect()
    assert [(a.kind, a.tokens) for a in row.attachments] == [
        (kind, 1) for kind in ("attachment", "image", "image", "audio", "audio")
    ]
    assert row.formatted.endswith(
        "<role>a</role>\n</turn>\n<turn><role>b</role>\n</turn>\n"
    )


def test_handles_edge_case_turns(spark):
    long_text = "<turn> word " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "assistant", long_text),
        (None, 1, "assistant", long_text),
        (None, 0, None, None),
    ]
    segments = format_conversations(with_colliding_columns(plain(spark, rows))).orderBy(
        "segment"
    )
    text = F.col("formatted")
    spans = F.col("loss_spans")
    first, last = segments.select(
        parse_turns(text), extract_loss_text(text, spans)
    ).collect()
    assert first == (
        [("", ""), *[("assistant", long_text)] * 2, ("user", "a"), ("user", "b")],
        long_text * 2,
    )
    assert last == ([("user", "last")], "")
    assert (
        compute_conversation_digests(format_conversations(plain(spark, []))).collect()
        == []
    )


def test_splits_long_conversation_into_segments(spark):
    turns = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'user' AS role"
    )
    segments = format_conversations(
        turns.withColumn("parts", text_to_parts(F.lit("hello")))
    )
    assert segments.agg(F.sum("n_turns"), F.max("n_turns")).first() == (5000, 128)

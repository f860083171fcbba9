"""Tests for the pipeline stages, each checked on its own input using synthetic cases."""

import pytest

import corpus_pipeline
from deedwright.runtime import stash
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    replace_words,
    random_text,
    with_colliding_columns,
)
from tests.llm.test_toxicity import INSULTS, LABEL_SCHEMA, make_toxic_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = random_text("item", 30)
SHARED = random_text("shared", 60)
TOXIC_TEXTS = {n: make_toxic_text(n, INSULTS[0]) for n in range(200, 230)}
TEXTS = {
    **{n: random_text(n, 100) for n in range(200)},
    **TOXIC_TEXTS,
    300: f"{random_text(300, 50)}\n{SHARED}",
    301: f"{SHARED}\n{random_text(301, 50)}",
    302: random_text(0, 100),
    303: replace_words(random_text(1, 100), 0, 1),
    304: f"{random_text(304, 50)} {ITEM}",
    305: None,
    306: "",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, t, None, "big" if n % 4 else None, t and len(t) or 0)
        for n, t in TEXTS.items()
    ]
    labels = [(n, int(n in TOXIC_TEXTS)) for n in range(100, 225)]
    documents(spark, [*rows, rows[5]], DOCUMENT_SCHEMA).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    documents(spark, labels, LABEL_SCHEMA).write.parquet(f"{base_dir}/labels.parquet")
    benchmark = documents(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{base_dir}/benchmark.parquet")
    return str(base_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    result_cols = ("toxicity", "removed_blocks", "copied_from", "class_id", "leaks")
    docs = with_colliding_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    docs = docs.selectExpr("*", *(f"'mine' AS {name}" for name in result_cols))
    remaining_ids, input_dtypes = set(TEXTS), docs.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(TOXIC_TEXTS), {302}, {303, 306}, {304}]
    ):
        docs = stash(stage(spark, docs, corpus_dir))
        remaining_ids -= removed_ids
        assert (
            docs.dtypes == input_dtypes
            and {row.doc_id for row in docs.collect()} == remaining_ids
        )
    rows = docs.collect()
    expected_texts = {n: TEXTS[n] for n in remaining_ids} | {301: random_text(301, 50)}
    assert sorted(row[:2] for row in rows) == sorted(expected_texts.items())
    assert all(
        row.n_chars == len(row.text or "") and row[-5:] == ("mine",) * 5 for row in rows
    )
    assert_colliding_columns_preserved(rows)


def test_full_pipeline_produces_balanced_source_mixture(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id for row in rows}.isdisjoint({*TOXIC_TEXTS, 302, 303, 304, 306})
    assert sum(row.source is None for row in rows) / len(rows) == pytest.approx(
        0.48, abs=0.03
    )


def test_handles_empty_corpus(spark, corpus_dir):
    docs = documents(spark, [], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stash(stage(spark, docs, corpus_dir))
    assert docs.count() == 0

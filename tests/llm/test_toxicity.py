"""Tests for the subword toxicity classifier on held-out data. The insults here are invented words."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from deedwright.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)

INSULTS = ["grubblewort", "snarfblatt", "wumpelhöck"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, insult, n_words=100):
    words = random_text(seed, n_words).split()
    for pos in random.Random(seed).sample(range(n_words), n_words // 30):
        words[pos] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        random_text(n, 100) if n % 5 else make_toxic_text(n, INSULTS[n % 3])
        for n in range(400)
    ]
    labels = documents(spark, [(n, int(n % 5 == 0)) for n in range(400)], LABEL_SCHEMA)
    return documents(spark, enumerate(texts)), labels


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_subword_embeddings_generalize_to_unseen_misspellings(model):
    spellings = [
        "GRUBBLEWORTS!",
        "grubbblewort",
        "snarfblat",
        "snaarfblatt",
        "wumpelhöcker",
    ]
    toxic_texts = [
        make_toxic_text(900 + n, spelling) for n, spelling in enumerate(spellings)
    ]
    assert model.score(pa.array(toxic_texts)).min() > 0.5
    assert (
        model.score(pa.array([random_text(n, 100) for n in range(1000, 1100)])).max()
        < 0.5
    )


def test_detects_rare_insults_when_vocabulary_exceeds_embedding_table(spark):
    insults = random_text("insults", 300).split()
    clean_words = random_text("plain", 2000).split()

    def make_text(seed, insult=""):
        return " ".join(random.Random(seed).choices(clean_words, k=60) + [insult] * 3)

    common, rare = insults[:150], insults[150:]
    doc_insults = common * 8 + rare * 4 + [""] * 1800
    docs = documents(
        spark, [(n, make_text(n, insult)) for n, insult in enumerate(doc_insults)]
    )
    labels = documents(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(doc_insults)],
        LABEL_SCHEMA,
    )
    model = train_toxicity(docs, labels)
    assert (
        model.score(pa.array([make_text(insult, insult) for insult in insults])).min()
        > 0.5
    )
    assert model.score(pa.array([make_text(insult) for insult in insults])).max() < 0.5


def test_passage_scoring_detects_toxic_paragraph_in_long_text(spark, model):
    clean_text = random_text(1, 20_000)
    docs = documents(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} {make_toxic_text(2, INSULTS[1])} {clean_text}"),
        ],
    )
    flagged_by_document, flagged_by_passage = (
        [row.doc_id for row in scored_df.filter("toxicity >= 0.5").collect()]
        for scored_df in (
            score_toxicity(docs, model),
            score_toxicity(docs, model, passage_words=100),
        )
    )
    assert (flagged_by_document, flagged_by_passage) == ([], [2])
    with pytest.raises(ValueError, match="0 words"):
        score_toxicity(docs, model, passage_words=0)


@pytest.mark.parametrize("width", [1, 40, 500])
def test_worst_passage_score_matches_brute_force(model, width):
    texts = [
        "",
        INSULTS[0],
        random_text(1, 39),
        make_toxic_text(2, INSULTS[2], 120),
        "",
        random_text(3, 90),
    ]
    expected = []
    for words in map(str.split, texts):
        starts = range(max(len(words) - width, 0) + 1)
        expected.append(
            model.score(pa.array(" ".join(words[n : n + width]) for n in starts)).max()
        )
    assert model.score_worst_passage(pa.array(texts), width) == pytest.approx(
        expected, rel=1e-5
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    docs, labels = labelled
    config = TrainingConfig(max_examples=60, max_subwords=100, steps=50)
    model_a, model_b = (
        train_toxicity(df, labels, config) for df in (docs, docs.repartition(7))
    )
    assert model_a.embeddings.shape == (100, 16) and np.array_equal(
        model_a.embeddings, model_b.embeddings
    )


def test_training_peak_memory_per_n_gram_is_bounded(spark):
    words_expr = "transform(sequence(1, 200), n -> md5(concat(id, ' ', n)))"
    docs = spark.range(200).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    n_grams = 200 * 200 * 123
    tracemalloc.start()
    try:
        train_toxicity(docs, labels, TrainingConfig(steps=2, buckets=2**12))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * n_grams + 20 * 2**20


@pytest.mark.parametrize("passage_words", [None, 100])
def test_handles_edge_case_rows(spark, model, passage_words):
    long_text = f"{random_text(1, 150_000)} {make_toxic_text(2, INSULTS[0], 300_000)}"
    docs = documents(
        spark, [(1, None), (2, ""), (3, "?!"), (None, long_text), (None, long_text)]
    )
    docs = with_colliding_columns(docs).selectExpr("*", "'x' AS toxicity")
    result = score_toxicity(docs, model, passage_words=passage_words).collect()
    null_score, empty_score, punctuation_score, long_score, duplicate_score = (
        row.toxicity for row in result
    )
    assert (
        0
        <= null_score
        == empty_score
        == punctuation_score
        < 0.5
        < long_score
        == duplicate_score
        <= 1
    )
    assert_colliding_columns_preserved(result)
    assert (
        score_toxicity(docs.limit(0), model, passage_words=passage_words).collect()
        == []
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 0), (2, None), (None, 0), (3, 7), (99, 0)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = with_colliding_columns(
        documents(spark, [(1, "some words"), (2, None), (3, "others")])
    )
    model = train_toxicity(
        docs, with_colliding_columns(documents(spark, labels, LABEL_SCHEMA))
    )
    [score] = {row.toxicity for row in score_toxicity(docs, model).collect()}
    assert 0 < score < 0.5
    assert model.score_worst_passage(pa.array(["some words"]), 1) == pytest.approx(
        [score]
    )

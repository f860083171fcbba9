"""Tests for temperature-based source weighting and sampling."""

from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F
from deedwright.llm.mixing import MixtureConfig, mix_sources, solve_exponent
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([100.0, 1000.0, 50_000.0])
COUNTS = np.array([3.0, 2.0, 1.0])
SOURCE_SIZES = np.repeat(SIZES, COUNTS.astype(int))


def compute_weights(config):
    powers = SOURCE_SIZES ** solve_exponent(SIZES, COUNTS, SOURCE_SIZES.sum(), config)
    return powers / powers.sum()


def normalized_entropy(weights):
    return -sum(weight * log(weight) for weight in weights) / log(len(weights))


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    assert normalized_entropy(
        compute_weights(MixtureConfig(0.9, max_epochs=None))
    ) == pytest.approx(0.9)
    assert compute_weights(MixtureConfig(0.01)) == pytest.approx(
        SOURCE_SIZES / SOURCE_SIZES.sum()
    )
    assert compute_weights(MixtureConfig(None, max_epochs=None)) == pytest.approx(
        [1 / 6] * 6
    )
    for target_entropy in (0.9, None):
        capped_weights = compute_weights(MixtureConfig(target_entropy, max_epochs=3))
        assert (
            capped_weights * SOURCE_SIZES.sum() / SOURCE_SIZES
        ).max() == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot fill"):
        solve_exponent(SIZES, COUNTS, 5 * SOURCE_SIZES.sum(), MixtureConfig())


def test_sampling_fills_token_quotas_and_permutes_blocks_per_epoch(spark, either_plan):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 19)) AS text",
        "CASE WHEN id < 60 THEN NULL WHEN id < 400 THEN '' ELSE 'hot' END AS source",
    )
    config = MixtureConfig(0.9, max_epochs=None, token_budget=20_000, block_tokens=100)
    rows = mix_sources(docs, config).collect()
    assert Counter(rows) == Counter(mix_sources(docs.repartition(5), config).collect())
    weights = {row.source: row.weight for row in rows}
    assert sum(weights.values()) == pytest.approx(1) and len(weights) == 3
    assert normalized_entropy(weights.values()) == pytest.approx(0.9)

    for source, ids in {
        None: range(60),
        "": range(60, 400),
        "hot": range(400, 3000),
    }.items():
        sample_counts = Counter(row.doc_id for row in rows if row.source == source)
        sampled_tokens = sum(
            (doc_id % 19 + 1) * count for doc_id, count in sample_counts.items()
        )
        assert 0 <= weights[source] * 20_000 - sampled_tokens < 20
        assert (
            max(sample_counts.values()) - min(sample_counts[doc_id] for doc_id in ids)
            == 1
        )

    blocks_by_epoch = defaultdict(list)
    block_positions = {
        (row.position, row.epoch, row.block) for row in rows if row.source is None
    }
    for _, epoch, block in sorted(block_positions):
        blocks_by_epoch[epoch].append(block)
    assert list(blocks_by_epoch) == list(range(len(blocks_by_epoch)))
    assert (
        sorted(blocks_by_epoch[0]) == sorted(blocks_by_epoch[1])
        and blocks_by_epoch[0] != blocks_by_epoch[1]
    )


def test_edge_case_rows_from_single_source_are_each_sampled_once(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "c"),
        (4, random_text(0, 300_000)),
    ]
    docs = documents(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA).withColumn(
        "epoch", F.lit("x")
    )
    result = mix_sources(with_colliding_columns(docs)).collect()
    assert Counter(row[:2] for row in result) == Counter(rows)
    assert {(row.weight, row.epoch) for row in result} == {(1.0, 0)}
    assert_colliding_columns_preserved(result)


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    assert mix_sources(documents(spark, [], DOCUMENT_SCHEMA)).collect() == []
    docs = documents(spark, [(1, "a", "s")], DOCUMENT_SCHEMA)
    assert (
        mix_sources(docs, MixtureConfig(token_budget=0), tokens=F.lit(None)).collect()
        == []
    )

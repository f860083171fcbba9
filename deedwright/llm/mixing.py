"""Temperature sampling to rebalance the sources of a corpus within a token budget."""

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedwright.llm.documents import join_results, sanitise_text
from deedwright.llm.numerics import bisect
from deedwright.operators.lookup import lookup
from deedwright.operators.ordering import with_cumulative_spans
from deedwright.runtime import Measured, checkpoint, materialize_with_stats


@dataclass(frozen=True)
class MixtureConfig:
    """Source weighting and token budget settings for a mixture.

    A source's weight is proportional to its token share raised to an exponent: 1 preserves the
    shares and 0 makes them uniform. The exponent is lowered until the weights reach
    ``target_entropy``, a fraction of the entropy of uniform weights, as long as no source exceeds
    ``max_epochs`` epochs. Without a target, it is lowered as far as that limit allows.

    ``token_budget`` caps the size of the mixture and defaults to the corpus token count.
    """

    target_entropy: float | None = 0.999
    max_epochs: float | None = 4.0
    token_budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.target_entropy is not None and not 0 <= self.target_entropy <= 1:
            raise ValueError("The target entropy is a fraction between 0 and 1")
        if self.block_tokens < 1 or (self.token_budget or 0) < 0:
            raise ValueError(
                "Blocks must hold a token, and the budget cannot be negative"
            )


def estimate_token_count(text_col: str) -> Column:
    """Estimate the token count as the word count plus one end-of-text token."""
    return F.regexp_count(sanitise_text(text_col), F.lit(r"\S+")) + 1


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Sample documents into a mixture, returning one row each time a document is sampled.

    Each source is hash-partitioned into blocks of about ``block_tokens`` tokens. Every epoch reads
    the blocks in a new seeded permutation until the source's quota is reached, truncating the last
    block at a document boundary. A source therefore falls short of its quota by less than one
    document, and its documents' sample counts differ by at most one. The result is independent of
    input partitioning and row order.

    Adds the source's ``weight``, the zero-based ``epoch``, the ``block`` and its ``position`` (the
    fraction of the quota consumed before it). Sorting by position interleaves the sources according
    to their weights. Existing columns with these names are overwritten; all others pass through.

    ``tokens`` defaults to ``estimate_token_count``. Null counts and counts below 1 are treated as
    1, so null and empty texts are sampled like any other. Long texts are never truncated. A null
    source is treated as its own source. Ids may be null; rows with the same id, text and source all
    count towards the quota and are sampled together. Empty input produces empty output.
    """
    # The prefix distinguishes a null source from an empty string.
    source_key = F.coalesce(
        F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")
    )
    doc_hash = F.xxhash64(F.lit(config.seed), F.col(id_col), F.col(text_col))
    token_count = F.greatest(
        (estimate_token_count(text_col) if tokens is None else tokens).cast("long"),
        F.lit(1),
    )
    doc_sizes = checkpoint(
        docs.select(
            source_key.alias("source"),
            doc_hash.alias("lot"),
            token_count.alias("tokens"),
        )
    )

    quotas = compute_source_quotas(
        doc_sizes.groupBy("source").agg(F.sum("tokens").alias("supply")), config
    )
    block_assignments = lookup(doc_sizes, quotas, ["source"]).withColumn(
        "block", F.pmod("lot", "blocks")
    )
    schedule = materialize_with_stats(_schedule_blocks(block_assignments, config.seed))

    docs_with_quota, quota_col = join_results(docs, {"source": source_key}, quotas)
    block = F.pmod(doc_hash, F.col(quota_col)["blocks"])
    scheduled_docs, read_col = join_results(
        docs_with_quota, {"source": source_key, "block": block}, schedule, "inner"
    )
    return (
        scheduled_docs.withColumn(read_col, F.explode(F.col(read_col)["reads"]))
        .filter(doc_hash <= F.col(read_col)["last_lot"])
        .withColumns(
            {
                "weight": F.col(quota_col)["weight"],
                "epoch": F.col(read_col)["epoch"],
                "block": block,
                "position": F.col(read_col)["position"],
            }
        )
        .drop(quota_col, read_col)
    )


def compute_source_quotas(source_totals: DataFrame, config: MixtureConfig) -> Measured:
    """Add each source's ``weight``, token ``quota`` and number of ``blocks``.

    Solving for the exponent only collects the distinct token totals (``supply``). These sum to at
    most the corpus size, so there are fewer than ``sqrt(2 * corpus_tokens)`` of them regardless of
    the number of sources.
    """
    source_totals = materialize_with_stats(source_totals).rows
    histogram = source_totals.groupBy("supply").count().orderBy("supply").toArrow()
    sizes, counts = (
        histogram[name].to_numpy().astype(float) for name in ("supply", "count")
    )
    budget = float(
        sizes @ counts if config.token_budget is None else config.token_budget
    )
    exponent = solve_exponent(sizes, counts, budget, config)
    weight = F.pow("supply", exponent) / float(sizes**exponent @ counts)
    return materialize_with_stats(
        source_totals.withColumns(
            {
                "weight": weight,
                # The tolerance stops rounding error from dropping the last document of an epoch.
                "quota": F.floor(weight * budget * (1 + 1e-14)),
                "blocks": F.ceil(F.col("supply") / config.block_tokens),
            }
        )
    )


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, config: MixtureConfig
) -> float:
    """Find the sampling exponent, given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    Bisection works because both the entropy and the highest epoch count fall as the exponent rises.
    """
    if not len(sizes):
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy < config.target_entropy * log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= config.max_epochs

    exponent = (
        0.0
        if config.target_entropy is None
        else bisect(is_below_target_entropy, 0.0, 1.0)
    )
    if config.max_epochs is None:
        return exponent
    if budget > config.max_epochs * (sizes @ counts):
        raise ValueError(
            f"The corpus cannot fill the budget in {config.max_epochs} epochs"
        )
    return bisect(is_within_max_epochs, exponent, 1.0)


def _schedule_blocks(block_assignments: DataFrame, seed: int) -> DataFrame:
    """Build each block's ``reads``: epoch, position and inclusive hash cutoff (``last_lot``)."""
    block_epochs = (
        block_assignments.groupBy("source", "block", "supply", "quota")
        .agg(F.sum("tokens").alias("tokens"))
        .filter("quota > 0")
        .selectExpr("*", "explode(sequence(0, (quota - 1) div supply)) AS epoch")
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
    )
    token_spans = with_cumulative_spans(
        block_epochs, ["epoch", "turn", "block"], ["source"], weight="tokens"
    )
    reads = materialize_with_stats(
        token_spans.filter("span_start < quota").selectExpr(
            "source",
            "block",
            "epoch",
            "span_start / quota AS position",
            "if(span_end > quota, quota - span_start, NULL) AS room",
        )
    ).rows

    full_reads = reads.filter("room IS NULL").withColumn("last_lot", F.lit(2**63 - 1))
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("source", "block").orderBy("lot")
    )
    partial_reads = (
        lookup(
            block_assignments,
            materialize_with_stats(reads.filter("room IS NOT NULL")),
            ["source", "block"],
            "inner",
        )
        .groupBy(*reads.columns, "lot")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("so_far", cumulative_tokens)
        .filter("so_far <= room")
        .groupBy(*reads.columns)
        .agg(F.max("lot").alias("last_lot"))
    )
    read_struct = F.struct("epoch", "position", "last_lot")
    all_reads = full_reads.unionByName(partial_reads)
    return all_reads.groupBy("source", "block").agg(
        F.collect_list(read_struct).alias("reads")
    )

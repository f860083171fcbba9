"""Fit one logistic regression per group, using the same solver for groups of any size.

The solver only needs sums over a group's examples (see ``softmax``). A group small enough for one
task runs all its iterations there. Larger groups are split into blocks and trained together, with
one pass over all blocks per iteration, so the job count is independent of the number of groups.
"""

import pickle
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.operators.features import Formula, check_model_size
from deedwright.operators.lookup import lookup
from deedwright.operators.quantiles import histogram
from deedwright.operators.softmax import Block, Solver
from deedwright.operators.trials import HOLDOUT
from deedwright.runtime import (
    checkpoint,
    materialize_with_stats,
    get_shuffle_partitions,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit on examples * classes per block, which keeps each array to tens of MB.
MAX_NUMBERS_PER_TASK = 4_000_000
_MIN_NUMBERS_PER_EXAMPLE = 10

_SCORES_SCHEMA = (
    "training_count bigint, log_loss double, testing_count bigint, hit_count bigint"
)
_STATE_SCHEMA = "key string, is_done boolean, loss double, point binary, solver binary"


def evaluate_per_group(
    df: DataFrame,
    group_col: str,
    formula: Formula,
    max_iterations: int = 50,
    max_numbers_per_task: int = MAX_NUMBERS_PER_TASK,
) -> DataFrame:
    """Fit and evaluate one model per group, using ``split`` to separate training and test rows.

    ``group_col`` must be a non-null string column. Groups without training rows are omitted.
    """
    spark, label = df.sparkSession, formula.label
    keyed = df.selectExpr(
        f"{group_col} AS key", f"{HOLDOUT.training} AS trains", *formula.columns
    )
    examples = checkpoint(histogram(keyed, keyed.columns))
    sizes = materialize_with_stats(
        _estimate_group_sizes(examples, formula, max_numbers_per_task)
    )
    largest = sizes.rows.orderBy(F.expr("-terms * classes")).first()
    if largest:
        check_model_size(spark, largest.terms, largest.classes)

    bucketed = lookup(examples, sizes, ["key"], "inner").withColumn(
        "block", F.pmod(F.xxhash64(*keyed.columns), "blocks")
    )
    designs = checkpoint(_build_group_designs(bucketed, formula))

    def apply_per_block(condition: str, func: partial, schema: str) -> DataFrame:
        replicated_designs = designs.selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block"
        )
        # An explicit partition count stops Spark coalescing these few expensive rows into one task.
        left, right = (
            side.toDF(*side.columns)
            .where(condition)
            .repartition(get_shuffle_partitions(spark), "key", "block")
            .groupBy("key", "block")
            for side in (bucketed, replicated_designs)
        )
        return left.cogroup(right).applyInPandas(
            lambda a, b: func(a, _design(b)), schema
        )

    fit_in_task = partial(_fit_in_task, label=label, max_iterations=max_iterations)
    scores = apply_per_block("blocks = 1", fit_in_task, f"key string, {_SCORES_SCHEMA}")
    large_designs = designs.where("blocks > 1")
    if not large_designs.isEmpty():
        schema = "key string, training binary, testing binary"
        blocks = checkpoint(
            apply_per_block(
                "blocks > 1", partial(_serialize_blocks, label=label), schema
            )
        )
        scores = scores.unionByName(
            _fit_distributed(blocks, large_designs, max_iterations)
        )
    return scores.withColumnRenamed("key", group_col)


def _estimate_group_sizes(
    examples: DataFrame, formula: Formula, max_elements: int
) -> DataFrame:
    def training_cardinality(column: str) -> str:
        return f"count(DISTINCT if(trains, {column}, NULL))"

    terms = " + ".join(
        [str(1 + len(formula.numeric)), *map(training_cardinality, formula.categorical)]
    )
    elements = f"size * greatest(classes, {_MIN_NUMBERS_PER_EXAMPLE})"
    return (
        histogram(examples, ["key", "trains", *formula.categorical, formula.label])
        .groupBy("key")
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr(f"{terms} AS terms"),
            F.expr(f"{training_cardinality(formula.label)} AS classes"),
        )
        .where("classes > 0")
        .selectExpr(
            "key", "terms", "classes", f"ceil({elements} / {max_elements}) AS blocks"
        )
    )


def _build_group_designs(examples: DataFrame, formula: Formula) -> DataFrame:
    """Compute the scaling statistics, categories and labels shared by all blocks of a group.

    ``check_model_size`` has already bounded the size of the collected lists.
    """
    scales = [
        f"'{name}', array(avg({name}), stddev_pop({name}))" for name in formula.numeric
    ]
    categories = [
        f"'{name}', sort_array(collect_set({name}))" for name in formula.categorical
    ]
    return (
        examples.where("trains")
        .groupBy("key", "blocks")
        .agg(
            F.expr(f"map({', '.join(scales)})::map<string, array<double>> AS scales"),
            F.expr(
                f"map({', '.join(categories)})::map<string, array<string>> AS categories"
            ),
            F.expr(f"sort_array(collect_set({formula.label})) AS labels"),
        )
    )


def _fit_distributed(
    blocks: DataFrame, designs: DataFrame, max_iterations: int
) -> DataFrame:
    def init_state(design: pd.DataFrame) -> pd.DataFrame:
        return _state(design["key"].iat[0], Solver.of(_design(design), max_iterations))

    states = checkpoint(designs.groupBy("key").applyInPandas(init_state, _STATE_SCHEMA))
    while (
        active := materialize_with_stats(
            states.where("NOT is_done").select("key", "point")
        )
    ).count:
        sums = lookup(blocks, active, ["key"], "inner").mapInPandas(
            _compute_partial_sums, "key string, sums binary"
        )
        combined = states.unionByName(sums, allowMissingColumns=True)
        states = checkpoint(
            combined.groupBy("key").applyInPandas(_update_solver_states, _STATE_SCHEMA)
        )
    count_cols = ("training_count", "testing_count", "hit_count")
    return (
        lookup(
            blocks,
            materialize_with_stats(states.select("key", "loss", "point")),
            ["key"],
        )
        .mapInPandas(_score_blocks, f"key string, {_SCORES_SCHEMA}")
        .groupBy("key", "log_loss")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def _design(pdf: pd.DataFrame) -> dict:
    return pdf.iloc[0].to_dict()


def _encode_blocks(own: pd.DataFrame, design: dict, label: str) -> list[Block]:
    return [
        Block.of(own[own["trains"] == is_train], label, design)
        for is_train in (True, False)
    ]


def _scores(
    training: Block, testing: Block, coefficients: np.ndarray, loss: float
) -> tuple:
    return (
        training.weights.sum(),
        loss,
        testing.weights.sum(),
        testing.hits(coefficients),
    )


def _fit_in_task(
    own: pd.DataFrame, design: dict, label: str, max_iterations: int
) -> pd.DataFrame:
    training, testing = _encode_blocks(own, design, label)
    solver = Solver.of(design, max_iterations)
    while not solver.is_done:
        solver.advance(training.sums(solver.trial))
    return pd.DataFrame(
        [(design["key"], *_scores(training, testing, solver.point, solver.loss))]
    )


def _serialize_blocks(own: pd.DataFrame, design: dict, label: str) -> pd.DataFrame:
    pickled = (
        pickle.dumps(vars(block)) for block in _encode_blocks(own, design, label)
    )
    return pd.DataFrame([(design["key"], *pickled)])


def _state(key: str, solver: Solver) -> pd.DataFrame:
    point = pickle.dumps(solver.point if solver.is_done else solver.trial)
    return pd.DataFrame(
        [(key, solver.is_done, solver.loss, point, pickle.dumps(vars(solver)))]
    )


def _compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        totals: dict[str, np.ndarray] = {}
        for row in batch.itertuples():
            sums = Block(**pickle.loads(row.training)).sums(pickle.loads(row.point))
            totals[row.key] = totals.get(row.key, 0) + sums
        yield pd.DataFrame(
            {"key": list(totals), "sums": [s.tobytes() for s in totals.values()]}
        )


def _update_solver_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Accumulate a group's partial sums batch by batch, then advance its solver."""
    total = 0
    for batch in batches:
        total = sum(map(np.frombuffer, batch["sums"].dropna()), total)
        for row in batch.dropna(subset="solver").itertuples():
            key = row.key
            solver = Solver(**pickle.loads(row.solver))
    if not solver.is_done:
        solver.advance(total)
    yield _state(key, solver)


def _score_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["key", "training_count", "log_loss", "testing_count", "hit_count"]
    for batch in batches:
        for row in batch.itertuples():
            blocks = (
                Block(**pickle.loads(pickled))
                for pickled in (row.training, row.testing)
            )
            scores = _scores(*blocks, pickle.loads(row.point), row.loss)
            yield pd.DataFrame([(row.key, *scores)], columns=columns)

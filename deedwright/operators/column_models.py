"""Fit and apply MLlib models on plain columns when per-example feature vectors are too expensive.

For examples with the same categories, linear scores differ only in the numeric terms. A logistic
regression pass therefore needs only each example's numeric values and weight to sum over them all.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deedwright.functions.literals import double_sql, strings_sql
from deedwright.operators.column_kernels import (
    INTERCEPT,
    Levels,
    expected_sums,
    linear_scores,
    observed_sums,
    pack,
    encode_predictors,
    tree_scores,
)
from deedwright.operators.copies import split_weights
from deedwright.operators.features import Encoder
from deedwright.operators.lbfgs import minimise
from deedwright.runtime import MAX_BYTES_PER_FIT_TASK, SMALL_TABLE_BYTES, new_work_dir

# Below this many examples, task startup takes longer than the pass itself.
_MIN_EXAMPLES_PER_TASK = 2**21


def fit_logistic(
    estimators: Sequence[LogisticRegression],
    examples_df: DataFrame,
    encoder: Encoder,
    labels: Sequence[str],
) -> list[tuple[LogisticRegressionModel, list[float]]]:
    """Return an unregularised multinomial regression and its loss history for each estimator.

    Initialisation, standardisation and optimiser steps match MLlib, so results differ only by
    rounding. The estimators share their passes over the data and may differ only in ``maxIter``.
    """
    numeric = encoder.formula.numeric
    shape = (len(labels), len(encoder.terms) + 2)
    num_examples, total_weight, dof, means, sum_squares = _compute_moments(
        examples_df, numeric
    )
    centred_df = examples_df.withColumns(
        {name: F.col(name) - mean for name, mean in zip(numeric, means)}
    )
    blocks = _build_block_rdd(centred_df, num_examples, encoder, labels).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        observed = _total(blocks, partial(observed_sums, shape=shape), shape)
        counts = observed[:, len(numeric) : INTERCEPT].sum(axis=0)
        offsets = np.append(np.zeros(len(numeric)), counts / total_weight)
        sum_squares = np.append(
            sum_squares, counts * (total_weight - counts) / total_weight
        )
        inverse_std = np.sqrt(dof / np.where(sum_squares > 0, sum_squares, np.inf))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            slopes = params[:, :-1] * inverse_std
            coefficients = _stack_coefficients(slopes, params[:, -1] - slopes @ offsets)
            expected = _total(
                blocks, partial(expected_sums, coefficients=coefficients), shape
            )
            raw_grad = (expected[:-1].reshape(shape) - observed) / total_weight
            slope_grad = (
                raw_grad[:, :INTERCEPT] - raw_grad[:, [INTERCEPT]] * offsets
            ) * inverse_std
            loss = (expected[-1] - (coefficients * observed).sum()) / total_weight
            return loss, np.column_stack([slope_grad, raw_grad[:, INTERCEPT]])

        log_priors = np.log1p(observed[:, INTERCEPT])
        initial_params = np.column_stack(
            [np.zeros((len(labels), len(inverse_std))), log_priors - log_priors.mean()]
        )
        iteration_limits = [estimator.getMaxIter() for estimator in estimators]
        results = minimise(
            objective, initial_params, iteration_limits, estimators[0].getTol()
        )
    finally:
        blocks.unpersist()
    fitted = []
    for estimator, (solution, losses) in zip(estimators, results):
        params = solution - solution.mean(axis=0)
        slopes = params[:, :-1] * inverse_std
        intercepts = params[:, -1] - slopes @ np.append(means, counts / total_weight)
        fitted.append((_to_mllib_model(estimator, slopes, intercepts), losses))
    return fitted


def predict_class(spark: SparkSession, model: Model, encoder: Encoder) -> Column:
    """Return the class id predicted by a regression, tree or forest. Predictors must be finite."""
    if isinstance(model, LogisticRegressionModel):
        coefficients = _stack_coefficients(
            model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
        score_fn = partial(linear_scores, coefficients)
    else:
        score_fn = partial(
            tree_scores,
            [_parse_tree(nodes, encoder) for nodes in _load_tree_nodes(spark, model)],
        )
    levels = _get_category_levels(encoder)

    @F.arrow_udf("long")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(score_fn(*encode_predictors(columns, levels)).argmax(axis=1))

    return predict_batch(*_get_predictor_columns(encoder))


def _get_category_levels(encoder: Encoder) -> Levels:
    return [list(encoder.categories[name]) for name in encoder.formula.categorical]


def _get_predictor_columns(encoder: Encoder) -> list[Column]:
    numeric_cols = [F.col(name).cast("double") for name in encoder.formula.numeric]
    return numeric_cols + [
        F.col(name).cast("string") for name in encoder.formula.categorical
    ]


def _stack_coefficients(slopes: np.ndarray, intercepts: np.ndarray) -> np.ndarray:
    coefficients = np.column_stack([slopes, intercepts, np.zeros(len(slopes))])
    # A binomial model stores coefficients only for its second class, relative to the first.
    return (
        np.vstack([-coefficients, coefficients]) if len(slopes) == 1 else coefficients
    )


def _compute_moments(examples_df: DataFrame, numeric: Sequence[str]) -> tuple:
    """Return the count, total weight, degrees of freedom, means and sums of squared deviations."""
    [(num_examples, total_weight, sum_squared_weights, *means)] = (
        split_weights(examples_df)
        .selectExpr(
            "count(*)",
            "sum(weight)",
            "sum(double(weight) * weight)",
            *(f"sum(double(weight) * {name}) / sum(weight)" for name in numeric),
        )
        .collect()
    )
    deviation_exprs = [
        f"if(min({name}) < max({name}), sum(weight * pow({name} - {double_sql(mean)}, 2)), 0)"
        for name, mean in zip(numeric, means)
    ]
    sum_squares = (
        list(examples_df.selectExpr(*deviation_exprs).first()) if numeric else []
    )
    return (
        num_examples,
        total_weight,
        total_weight - sum_squared_weights / total_weight,
        means,
        sum_squares,
    )


def _build_block_rdd(
    examples_df: DataFrame, size: int, encoder: Encoder, labels: Sequence[str]
) -> RDD:
    formula = encoder.formula
    class_id = F.expr(
        f"int(array_position(array({strings_sql(labels)}), {formula.label}) - 1)"
    )
    num_partitions = max(
        min(
            examples_df.sparkSession.sparkContext.defaultParallelism,
            size // _MIN_EXAMPLES_PER_TASK,
        ),
        ceil(size * 8 * (len(formula.numeric) + 1) / MAX_BYTES_PER_FIT_TASK),
    )
    return (
        examples_df.select(
            *_get_predictor_columns(encoder), class_id, F.col("weight").cast("double")
        )
        .mapInArrow(
            partial(pack, levels=_get_category_levels(encoder), classes=len(labels)),
            "block binary",
        )
        .repartition(num_partitions)
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _total(
    blocks: RDD, sums: Callable[..., np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Add up per-partition sums, reducing on the executors first if their total size is large."""
    depth = (
        1 if 8 * np.prod(shape) * blocks.getNumPartitions() <= SMALL_TABLE_BYTES else 3
    )
    return blocks.mapPartitions(lambda partition: [sums(partition)]).treeReduce(
        np.add, depth
    )


def _to_mllib_model(
    estimator: LogisticRegression, slopes: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    """Build a standard MLlib model from coefficients, using the JVM-only constructor."""
    java_model = estimator._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        DenseMatrix(*slopes.shape, slopes.ravel(), isTransposed=True),
        DenseVector(intercepts),
        len(intercepts),
        True,
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))


def _load_tree_nodes(spark: SparkSession, model: Model) -> list[list[Row]]:
    """Return each tree's nodes in id order. Python can only read them from a saved model."""
    path = new_work_dir(spark, "trees")
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data")
    fields = (
        ("treeID", "nodeData.*")
        if "treeID" in nodes_df.columns
        else ("0 AS treeID", "*")
    )
    nodes_by_tree = defaultdict(list)
    for node in sorted(
        nodes_df.selectExpr(*fields).collect(), key=lambda row: (row.treeID, row.id)
    ):
        nodes_by_tree[node.treeID].append(node)
    return list(nodes_by_tree.values())


def _parse_tree(
    nodes: Sequence[Row], encoder: Encoder
) -> tuple[dict[int, tuple], np.ndarray]:
    """Return a tree's splits by node id and the class probabilities of each node.

    Each split is a tuple of (column index, threshold or slot, true child, false child).
    """
    terms, splits = encoder.terms, {}
    for node in nodes:
        if node.leftChild < 0:
            continue
        slot, left_values = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        name, category = terms[slot]
        if category is None:
            rule = (left_values[0], node.leftChild, node.rightChild)
        else:
            rule = (
                slot,
                *(
                    node.leftChild if bit in left_values else node.rightChild
                    for bit in (1, 0)
                ),
            )
        splits[node.id] = (encoder.formula.predictors.index(name), *rule)
    class_counts = np.array([node.impurityStats for node in nodes])
    node_totals = class_counts.sum(axis=1, keepdims=True)
    return splits, class_counts / np.where(node_totals > 0, node_totals, 1)

"""Export fitted models as human-readable tables."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from deedwright.operators.classifiers import Classifier
from deedwright.operators.features import Encoder
from deedwright.runtime import literal_table, new_work_dir


def coefficient_table(
    spark: SparkSession, classifier: Classifier, encoder: Encoder
) -> DataFrame:
    """Return one coefficient per label and term.

    Class probabilities are the softmax of the summed terms.
    """
    model = classifier.model
    coefficients = np.column_stack(
        [model.interceptVector, model.coefficientMatrix.toArray()]
    )
    if len(classifier.labels) == 1:
        # MLlib gives a single-class model an infinite intercept, but any value gives probability 1.
        coefficients[:] = 0
    terms = [("intercept", None), *encoder.terms]
    return literal_table(
        spark,
        (
            (label, predictor, category or "", float(coefficient))
            for label, label_coefficients in zip(classifier.labels, coefficients)
            for (predictor, category), coefficient in zip(
                terms, label_coefficients, strict=True
            )
        ),
        f"{encoder.formula.label} string, predictor string, category string, coefficient double",
    )


def loss_history(classifier: Classifier) -> list[float]:
    """Return a freshly fitted logistic regression's mean log loss for iterations 0 to ``maxIter``.

    If the fit converged early, the history is padded with the final loss.
    """
    losses = list(classifier.losses or classifier.model.summary.objectiveHistory)
    length = classifier.model.getMaxIter() + 1
    return (losses + losses[-1:] * length)[:length]


def tree_table(
    spark: SparkSession, classifier: Classifier, encoder: Encoder
) -> DataFrame:
    """Return a decision tree's nodes, numbered from 1 so that node i has children 2i and 2i + 1.

    A row goes to 2i + 1 if its predictor exceeds the ``threshold`` or equals the ``category``.
    """
    # PySpark does not expose individual tree nodes, so read them from the saved model.
    path = new_work_dir(spark, "tree")
    classifier.model.save(path)
    nodes = {node.id: node for node in spark.read.parquet(f"{path}/data").collect()}
    terms = encoder.terms

    def walk(node: Row, node_no: int) -> Iterator[tuple]:
        counts = np.array(node.impurityStats)
        gini = 1 - float(np.sum((counts / counts.sum()) ** 2))
        node_stats = (round(counts.sum()), classifier.labels[counts.argmax()], gini)
        if node.leftChild < 0:
            yield (node_no, None, None, None, *node_stats)
            return
        predictor, category = terms[node.split.featureIndex]
        [split_value] = node.split.leftCategoriesOrThreshold
        children = [node.leftChild, node.rightChild]
        if category is not None and split_value == 1:
            children.reverse()
        yield (
            node_no,
            predictor,
            split_value if category is None else None,
            category,
            *node_stats,
        )
        for offset, child_id in enumerate(children):
            yield from walk(nodes[child_id], 2 * node_no + offset)

    return literal_table(
        spark,
        sorted(walk(nodes[0], 1)),
        "node_no int, predictor string, threshold double, category string,"
        " sale_count bigint, predicted_type string, gini double",
    )


def importance_table(
    spark: SparkSession, classifier: Classifier, encoder: Encoder
) -> DataFrame:
    """Rank a tree model's predictors by impurity-based importance, summed over one-hot features."""
    features = defaultdict(list)
    importances = classifier.model.featureImportances.toArray().tolist()
    for (predictor, category), importance in zip(
        encoder.terms, importances, strict=True
    ):
        features[predictor].append((importance, category))
    rows = []
    for predictor in encoder.formula.predictors:
        used = [feature for feature in features[predictor] if feature[0] > 0]
        _, top_category = max(used, key=lambda feature: feature[0], default=(0, None))
        importance = sum((score for score, _ in used), 0.0)
        rows.append(
            (predictor, importance, len(features[predictor]), len(used), top_category)
        )
    rows.sort(key=lambda row: (-row[1], row[0]))
    return literal_table(
        spark,
        ((rank, *row) for rank, row in enumerate(rows, 1)),
        "importance_rank int, predictor string, importance double,"
        " feature_count int, used_feature_count int, top_category string",
    )

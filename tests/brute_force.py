"""Brute-force, single-machine reference implementations of the models and estimates."""

from collections import Counter

import numpy as np
import pandas as pd

from deedwright.schema import CATEGORICAL_PREDICTORS, LABEL


def weighted_metrics(confusion: Counter):
    """Compute accuracy and weighted precision, recall and F1 from (actual, predicted) counts."""
    total = confusion.total()
    sums = np.zeros(4)
    for label in {actual for actual, _ in confusion}:
        actual = sum(count for pair, count in confusion.items() if pair[0] == label)
        predicted = sum(count for pair, count in confusion.items() if pair[1] == label)
        if true_positives := confusion[label, label]:
            precision = true_positives / predicted
            recall = true_positives / actual
            f1 = 2 * precision * recall / (precision + recall)
            sums += [true_positives, actual * precision, actual * recall, actual * f1]
    return list(sums / total)


def silhouettes(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from its squared distances to all other points."""
    scores = np.zeros(len(points))
    masks = {cluster: clusters == cluster for cluster in set(clusters)}
    for i, (point, own_cluster) in enumerate(zip(points, clusters)):
        if masks[own_cluster].sum() > 1:
            distances = ((points - point) ** 2).sum(axis=1)
            a = distances[masks[own_cluster]].sum() / (masks[own_cluster].sum() - 1)
            b = min(
                distances[mask].mean()
                for other, mask in masks.items()
                if other != own_cluster
            )
            scores[i] = (b - a) / max(a, b)
    return scores


def squared_distances(points: np.ndarray, centres) -> np.ndarray:
    return ((points[:, None, :] - np.asarray(centres)[None, :, :]) ** 2).sum(axis=2)


def best_interval_cost(prices: np.ndarray, k: int) -> float:
    """Return the minimum sum of squared errors over all splits of the prices into k intervals."""
    values, counts = np.unique(prices, return_counts=True)
    n, sums, squares = (
        np.append(0, np.cumsum(counts * values**power)) for power in range(3)
    )
    min_costs = np.append(0, np.full(len(values), np.inf))
    for _ in range(k):
        previous_costs = min_costs.copy()
        for end in range(1, len(min_costs)):
            interval_costs = (
                squares[end]
                - squares[:end]
                - (sums[end] - sums[:end]) ** 2 / (n[end] - n[:end])
            )
            min_costs[end] = (previous_costs[:end] + interval_costs).min()
    return min_costs[-1]


def within_rank_error(
    values: np.ndarray, estimate: float, p: float, error: float
) -> bool:
    n = len(values)
    num_below = (values < estimate).sum()
    num_at_or_below = (values <= estimate).sum()
    return num_below <= (p + error) * n + 1 and num_at_or_below >= (p - error) * n - 1


class SoftmaxRegression:
    """Multinomial logistic regression for property type, trained with many steps of Adam."""

    def __init__(self, sales: pd.DataFrame, steps: int = 700):
        self.labels, classes = np.unique(sales[LABEL], return_inverse=True)
        self._training = sales
        features = self._design(sales)
        targets = np.eye(len(self.labels), dtype="f")[classes]
        self._weights = np.zeros((features.shape[1], len(self.labels)), dtype="f")
        moment1 = np.zeros_like(self._weights)
        moment2 = np.zeros_like(self._weights)
        for step in range(steps):
            gradient = features.T @ (self._softmax(features) - targets) / len(sales)
            moment1 = 0.9 * moment1 + 0.1 * gradient
            moment2 = 0.99 * moment2 + 0.01 * gradient**2
            self._weights -= (
                0.2 * (1 - step / steps) * moment1 / (np.sqrt(moment2) + 1e-12)
            )
        self.loss = -np.log(
            self._softmax(features)[np.arange(len(sales)), classes]
        ).mean()

    def probabilities(self, sales: pd.DataFrame) -> np.ndarray:
        return self._softmax(self._design(sales))

    def predict(self, sales: pd.DataFrame) -> np.ndarray:
        return self.labels[self.probabilities(sales).argmax(axis=1)]

    def accuracy(self, sales: pd.DataFrame) -> float:
        return (self.predict(sales) == sales[LABEL]).mean()

    def _design(self, sales):
        train_df = self._training
        columns = [
            np.ones(len(sales)),
            (sales.price - train_df.price.mean()) / train_df.price.std(),
        ]
        for name in CATEGORICAL_PREDICTORS:
            categories = pd.Index(train_df[name].unique())
            columns.append(
                categories.get_indexer(sales[name])[:, None] == range(len(categories))
            )
        return np.column_stack(columns).astype("f")

    def _softmax(self, features):
        logits = features @ self._weights
        exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def count_correct_tree_predictions(
    train_df: pd.DataFrame, test_df: pd.DataFrame, depth: int
) -> int:
    """Count the test rows correctly classified by a Gini tree with exhaustive split search."""
    one_hot_labels = pd.get_dummies(train_df[LABEL]).astype(int)
    total = one_hot_labels.sum().to_numpy()
    best_split = None
    best_purity = (total**2).sum() / total.sum() + 1e-9
    for feature in ("price", *CATEGORICAL_PREDICTORS) if depth else ():
        counts = one_hot_labels.groupby(train_df[feature]).sum()
        left = (counts.cumsum() if feature == "price" else counts).to_numpy()
        purity = sum(
            (side**2).sum(1) / np.maximum(side.sum(1), 1)
            for side in (left, total - left)
        )
        if purity.max() > best_purity:
            best_split = (feature, counts.index[purity.argmax()])
            best_purity = purity.max()
    if best_split is None:
        return int((test_df[LABEL] == one_hot_labels.columns[total.argmax()]).sum())
    feature, value = best_split
    goes_left = pd.Series.le if feature == "price" else pd.Series.eq
    train_mask = goes_left(train_df[feature], value)
    test_mask = goes_left(test_df[feature], value)
    return sum(
        count_correct_tree_predictions(
            train_df[train_mask == side], test_df[test_mask == side], depth - 1
        )
        for side in (True, False)
    )


def predict_forest_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, num_trees: int = 20
) -> pd.DataFrame:
    """Predict class probabilities with a random forest of bootstrapped, depth-5 Gini trees."""
    rng = np.random.default_rng(0)
    combined = pd.concat([train_df, test_df])
    features = pd.get_dummies(combined[["price", *CATEGORICAL_PREDICTORS]]).to_numpy(
        float
    )
    x_train, x_test = np.split(
        features[:, features[: len(train_df)].any(axis=0)], [len(train_df)]
    )
    one_hot_labels = pd.get_dummies(train_df[LABEL])
    y_train = one_hot_labels.to_numpy(int)
    probabilities = np.zeros((len(test_df), one_hot_labels.shape[1]))
    price_thresholds = np.quantile(x_train[:, 0], np.arange(1, 32) / 32)

    def purity(rows):
        return (y_train[rows].sum(axis=0) ** 2).sum() / max(len(rows), 1)

    def grow_tree(rows, test_rows, depth):
        candidate_features = rng.permutation(x_train.shape[1])[
            : int(np.ceil(x_train.shape[1] ** 0.5))
        ]
        splits = [
            (
                purity(rows[x_train[rows, feature] <= threshold])
                + purity(rows[x_train[rows, feature] > threshold]),
                feature,
                threshold,
            )
            for feature in (candidate_features if depth else ())
            for threshold in (price_thresholds if feature == 0 else [0.5])
        ]
        best_purity, feature, threshold = max(splits, default=(0, 0, 0))
        if best_purity <= purity(rows) + 1e-9:
            probabilities[test_rows] += y_train[rows].mean(axis=0) / num_trees
            return
        for compare in (np.less_equal, np.greater):
            child_test_rows = test_rows[compare(x_test[test_rows, feature], threshold)]
            grow_tree(
                rows[compare(x_train[rows, feature], threshold)],
                child_test_rows,
                depth - 1,
            )

    for _ in range(num_trees):
        grow_tree(
            rng.integers(len(x_train), size=len(x_train)), np.arange(len(x_test)), 5
        )
    return pd.DataFrame(probabilities, test_df.index, one_hot_labels.columns)

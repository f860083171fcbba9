"""NumPy kernels that aggregate and score a partition's columns without building feature vectors."""

import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialise this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Two slots follow the features: the intercept, set on every row, and one for unlisted categories.
INTERCEPT, UNLISTED = -2, -1

_SORTED_ROWS = 2**19
# Sized so that a block's scores fit in the CPU cache.
_SCORES_PER_BLOCK = 2**16

Levels = Sequence[Sequence[str]]


def encode_predictors(
    columns: Sequence[pa.Array], levels: Levels
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading numeric columns, and slot indices for the categories and intercept."""
    offset, num_rows = len(columns) - len(levels), len(columns[0])
    numbers = np.array([np.asarray(column) for column in columns[:offset]]).reshape(
        offset, num_rows
    )
    slots = []
    for column, categories in zip(columns[offset:], levels):
        category_indices = pc.index_in(column, pa.array(categories, column.type))
        slots.append(np.asarray(pc.add(category_indices, offset).fill_null(UNLISTED)))
        offset += len(categories)
    return numbers, np.array([*slots, np.full(num_rows, INTERCEPT)], np.int32)


def pack(batches: Iterator[pa.RecordBatch], levels: Levels, classes: int) -> Iterator:
    """Pack Arrow batches of predictors, class ids and weights into pickled blocks.

    Slots are run-length encoded: a block stores them once per run of examples that share them.
    """
    buffer, buffered_rows = [], 0
    for batch in batches:
        *predictors, class_ids, weights = batch.columns
        numbers, slots = encode_predictors(predictors, levels)
        buffer.append((numbers, np.asarray(weights), slots, np.asarray(class_ids)))
        buffered_rows += len(batch)
        if buffered_rows >= _SORTED_ROWS:
            yield from _build_blocks(buffer, classes)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield from _build_blocks(buffer, classes)


def observed_sums(blocks: Iterable[tuple], shape: tuple[int, int]) -> np.ndarray:
    """Return the weighted sum of each feature slot over the examples of each class."""
    sums = np.zeros(shape)
    for numbers, weights, run_lengths, slots, class_ids in blocks:
        class_mask = np.arange(len(sums))[:, None] == class_ids
        _accumulate_sums(sums, class_mask * weights, numbers, run_lengths, slots)
    return sums


def expected_sums(blocks: Iterable[tuple], coefficients: np.ndarray) -> np.ndarray:
    """Return the model's expected feature sums, flattened, with the log normaliser appended."""
    sums = np.zeros(coefficients.shape)
    log_normaliser = 0.0
    for numbers, weights, run_lengths, slots, _ in blocks:
        scores = np.repeat(coefficients[:, slots].sum(axis=1), run_lengths, axis=1)
        for slot, values in enumerate(numbers):
            scores += coefficients[:, [slot]] * values
        max_scores = scores.max(axis=0)
        scores -= max_scores
        sum_exp = np.exp(scores, out=scores).sum(axis=0)
        log_normaliser += (weights * (max_scores + np.log(sum_exp))).sum()
        scores *= weights / sum_exp
        _accumulate_sums(sums, scores, numbers, run_lengths, slots)
    return np.append(sums, log_normaliser)


def linear_scores(
    coefficients: np.ndarray, numbers: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Return the linear score (logit) for each row and class."""
    slot_coefs = np.ascontiguousarray(coefficients.T)
    numeric_scores = sum(
        values[:, None] * slot_coefs[slot] for slot, values in enumerate(numbers)
    )
    return sum((slot_coefs.take(indices, axis=0) for indices in slots), numeric_scores)


def tree_scores(
    trees: Sequence[tuple], numbers: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Sum each row's class probabilities over trees given as (splits, node probabilities)."""
    return sum(
        probs.take(_find_leaves(splits, numbers, slots), axis=0)
        for splits, probs in trees
    )


def _find_leaves(
    splits: Mapping[int, tuple], numbers: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    columns = [*numbers, *slots]
    leaf_ids = np.empty(slots.shape[1], int)
    stack = [(0, np.arange(len(leaf_ids)))]
    while stack:
        node_id, row_indices = stack.pop()
        if node_id not in splits:
            leaf_ids[row_indices] = node_id
        elif len(row_indices):
            column_index, split_value, true_child, false_child = splits[node_id]
            values = columns[column_index][row_indices]
            mask = (
                values <= split_value
                if column_index < len(numbers)
                else values == split_value
            )
            stack += [
                (true_child, row_indices[mask]),
                (false_child, row_indices[~mask]),
            ]
    return leaf_ids


def _build_blocks(buffer: Sequence[tuple], classes: int) -> Iterator[pa.RecordBatch]:
    numbers, weights, slots, class_ids = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*buffer)
    )
    class_ids = class_ids.astype(np.min_scalar_type(classes))
    # Merge adjacent examples that differed only by a tag, such as the fold, which the fit ignores.
    group_starts = _find_run_starts([*numbers, *slots, class_ids])
    weights = np.add.reduceat(weights, group_starts)
    order = np.lexsort(slots[:, group_starts])
    block_size = max(_SCORES_PER_BLOCK // classes, 1)
    for group_indices in np.split(order, range(block_size, len(order), block_size)):
        row_indices = group_starts[group_indices]
        run_starts = _find_run_starts(slots[:, row_indices])
        runs = (
            np.diff(run_starts, append=len(row_indices)),
            slots[:, row_indices[run_starts]],
        )
        block = (
            numbers.take(row_indices, axis=1),
            weights[group_indices],
            *runs,
            class_ids[row_indices],
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _find_run_starts(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return the start index of each run of identical consecutive rows."""
    differs = np.any([values[1:] != values[:-1] for values in columns], axis=0)
    return np.flatnonzero(np.append(True, differs))


def _accumulate_sums(
    sums: np.ndarray,
    weights: np.ndarray,
    numbers: np.ndarray,
    run_lengths: np.ndarray,
    slots: np.ndarray,
) -> None:
    np.add.at(
        sums.T,
        slots,
        np.add.reduceat(weights, run_lengths.cumsum() - run_lengths, axis=1).T,
    )
    sums[:, : len(numbers)] += np.einsum("kn,sn->ks", weights, numbers)

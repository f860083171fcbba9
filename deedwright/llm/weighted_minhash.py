"""Weighted MinHash and Jaccard similarity, via improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from deedwright.llm.words import mix64

# Each of the three random tables is indexed by a separate bit field of the element's hash.
_TABLE_BITS = 13
_ELEMENTS_PER_STEP = 512


class WeightedSampler:
    """MinHash sampler whose collision probability is the weighted Jaccard similarity of two sets."""

    def __init__(self, num_samples: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (2**_TABLE_BITS, num_samples)
        self.steps = rng.gamma(2.0, size=shape).astype(np.float32)
        self.log_costs = np.log(rng.gamma(2.0, size=shape)).astype(np.float32)
        self.phases = rng.random(shape, np.float32)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return, for each sample, a hash of the minimum-cost element and its quantised weight."""
        columns = np.arange(self.steps.shape[1])
        min_costs = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(elements), _ELEMENTS_PER_STEP):
            chunk = slice(start, start + _ELEMENTS_PER_STEP)
            rows = (elements[chunk].view(np.uint16).reshape(-1, 4) % 2**_TABLE_BITS).T
            steps = self.steps[rows[0]]
            phases = self.phases[rows[1]]
            levels = np.floor(log_weights[chunk] / steps + phases)
            costs = self.log_costs[rows[2]] - steps * (levels - phases + 1)
            min_indices = costs.argmin(axis=0)
            candidates = elements[chunk][min_indices] + levels[
                min_indices, columns
            ].astype(np.int64).view(np.uint64)
            signature = np.where(
                costs[min_indices, columns] < min_costs, candidates, signature
            )
            min_costs = np.minimum(min_costs, costs[min_indices, columns])
        return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band. Two sets share a key if all samples in that band match."""
    positional_hashes = mix64(
        mix64(signature) + np.arange(len(signature), dtype=np.uint64)
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def intersect_weights(
    elements: np.ndarray,
    weights: np.ndarray,
    other_elements: np.ndarray,
    other_weights: np.ndarray,
) -> np.ndarray:
    """Return each element's minimum weight across both sets, or 0 if the other set lacks it.

    ``other_elements`` must be sorted and non-empty.
    """
    indices = np.minimum(
        np.searchsorted(other_elements, elements), len(other_elements) - 1
    )
    return np.minimum(weights, other_weights[indices]) * (
        other_elements[indices] == elements
    )

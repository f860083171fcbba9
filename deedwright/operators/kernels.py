"""NumPy routines for groups known to be small enough for a single task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run Lloyd's algorithm and return the final centres.

    Ties go to the lowest cluster index, and an empty cluster keeps its previous centre.
    """
    for _ in range(max_iterations):
        assignments = (
            ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        )
        new_centres = centres.copy()
        for cluster in np.unique(assignments):
            mask = assignments == cluster
            new_centres[cluster] = np.average(
                points[mask], axis=0, weights=weights[mask]
            )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres

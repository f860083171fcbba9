"""Distance expressions between points stored in columns and a fixed number of centroids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedwright.functions.literals import double_sql

# One coordinate per dimension: a number, or a SQL expression if the centroids vary by row.
Centre = Sequence[float | str]


def squared_distance_sql(columns: Sequence[str], centroid: Centre) -> str:
    """Build SQL for the squared Euclidean distance from a row's point to a centroid."""
    deltas = [
        f"({column} - {coord if isinstance(coord, str) else double_sql(coord)})"
        for column, coord in zip(columns, centroid, strict=True)
    ]
    return "(" + " + ".join(f"{delta} * {delta}" for delta in deltas) + ")"


def nearest_centre(columns: Sequence[str], centroids: Sequence[Centre]) -> Column:
    """Return the zero-based index of the nearest centroid. Ties resolve to the lowest index."""
    distances = _squared_distances_sql(columns, centroids)
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def nearest_squared_distance(
    columns: Sequence[str], centroids: Sequence[Centre]
) -> Column:
    """Return the squared distance to the nearest centroid."""
    return F.expr(f"array_min({_squared_distances_sql(columns, centroids)})")


def _squared_distances_sql(columns: Sequence[str], centroids: Sequence[Centre]) -> str:
    distances = ", ".join(
        squared_distance_sql(columns, centroid) for centroid in centroids
    )
    return f"CAST(array({distances}) AS array<double>)"

"""Deterministic k-means for low-dimensional data, independent of row order and partitioning.

Spark's built-in k-means initializes from per-partition samples, so the same table can produce different clusters.
This implementation initializes from a coarse, fixed-size grid, so it also needs only a few passes over the table.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from oleometer.functions.columns import alias_expressions, quote_identifier

Centroid = tuple[float, ...]

GRID_CELLS = 1000
# Fixed-point scale: coordinates are summed as integer multiples of 1 / RESOLUTION, making sums order-independent.
RESOLUTION = 10_000


def fit_centroids(
    points: DataFrame, columns: Sequence[str], k: int, tolerance: float
) -> list[Centroid]:
    """Return the sorted centroids of non-empty clusters, each within `tolerance` of the mean of its assigned points.

    Returns fewer than `k` centroids only if there are fewer than `k` distinct points. Coordinates must not be null.
    """
    centroids, reseeded = _seed_from_grid(points, columns, k), False
    while centroids:
        means = [
            mean
            for _, mean in _group_means(
                points, columns, nearest_centroid(columns, centroids)
            )
        ]
        if (
            len(means) == k
            and not reseeded
            and max(map(math.dist, centroids, means)) <= tolerance
        ):
            break
        if reseeded := len(means) < k:
            new_centroid = _furthest_point(points, columns, means)
            if new_centroid is None:
                return sorted(means)
            means.append(new_centroid)
        centroids = sorted(means)
    return centroids


def nearest_centroid(columns: Sequence[str], centroids: Sequence[Centroid]) -> Column:
    """Return the 1-based index of each point's nearest centroid. Ties resolve to the lowest index."""
    distances = _squared_distances(columns, centroids)
    return expr(f"int(array_position({distances}, array_min({distances})))")


def _squared_distances(columns: Sequence[str], centroids: Sequence[Centroid]) -> str:
    distances = (
        " + ".join(
            f"pow({quote_identifier(column)} - ({coord!r}d), 2)"
            for column, coord in zip(columns, centroid)
        )
        for centroid in centroids
    )
    return f"cast(array({', '.join(distances)}) AS array<double>)"


def _group_means(
    points: DataFrame, columns: Sequence[str], group_key: Column
) -> list[tuple[int, Centroid]]:
    """Collect (size, mean) for a bounded number of groups, in key order. The mean of identical points is exact."""
    mean_exprs = (
        f"greatest(min({x}), least(max({x}), round(avg(rint({x} * {RESOLUTION})) / {RESOLUTION}, 6)))"
        for x in map(quote_identifier, columns)
    )
    groups = points.groupBy(group_key).agg(count("*"), *map(expr, mean_exprs)).collect()
    return [(size, tuple(mean)) for _, size, *mean in sorted(groups)]


def _furthest_point(
    points: DataFrame, columns: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point furthest from its nearest centroid, or None if every point is a centroid."""
    distance = f"array_min({_squared_distances(columns, centroids)})"
    (furthest,) = points.agg(
        *alias_expressions(
            furthest=f"max(struct({distance}, {', '.join(map(quote_identifier, columns))}))"
        )
    ).first()
    return tuple(furthest[1:]) if furthest[0] > 0 else None


def _seed_from_grid(
    points: DataFrame, columns: Sequence[str], k: int
) -> list[Centroid]:
    """Initialize centroids by running count-weighted k-means on grid cell means, starting from equal-weight slices."""
    bounds = points.selectExpr(
        *(f"array(min({x}), max({x}))" for x in map(quote_identifier, columns))
    ).first()
    if bounds[0][0] is None:
        return []
    n_bins = max(round(GRID_CELLS ** (1 / len(columns))), 2)
    bin_exprs = (
        f"least(floor(({quote_identifier(column)} - ({low!r}d)) / {(high - low) / n_bins or 1.0!r}d), {n_bins - 1})"
        for column, (low, high) in zip(columns, bounds)
    )
    sizes, means = map(
        np.array,
        zip(*_group_means(points, columns, expr(f"array({', '.join(bin_exprs)})"))),
    )

    labels = (np.cumsum(sizes) - sizes / 2) * k // sizes.sum()
    for _ in range(GRID_CELLS):
        centroids = np.array(
            [
                np.average(means, axis=0, weights=sizes * (labels == i))
                for i in np.unique(labels)
            ]
        )
        new_labels = np.linalg.norm(means[:, None] - centroids, axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return sorted(map(tuple, centroids.tolist()))

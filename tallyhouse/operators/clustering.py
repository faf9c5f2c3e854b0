"""Deterministic k-means for a few standardised features, in a small number of passes over the data.

One pass aggregates the points into a grid of bounded size, on which multiple restarts are cheap. The best result
is then refined on all points. Sums use fixed-point arithmetic, so the centres don't depend on the partitioning.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_GRID_CELLS = 32_768
GRID_STDDEVS = 4.0
NUM_RESTARTS = 12
MAX_PASSES = 50
CONVERGENCE_THRESHOLD = 0.01

_FIXED_POINT = "decimal(18,9)"
_SAME_POINT_TOLERANCE = 1e-17


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1. A constant feature becomes 0."""
    stats = [
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in features
    ]
    scaled = {}
    for name, (mean, stddev, varies) in zip(features, df.agg(*stats).first()):
        scaled[name] = (
            (F.col(name) - _round_statistic(mean)) / _round_statistic(stddev)
            if varies
            else F.lit(0.0)
        )
    return df.withColumns(scaled)


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the 1-based index of the centre nearest to the row."""
    distances = _squared_distances(features, centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_centres(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Return the centres of ``k`` non-empty clusters, or fewer if there are fewer distinct points.

    ``points`` is read several times and should be materialized. Raises ``RuntimeError`` if the fit doesn't converge.
    """
    cells = _aggregate_grid_cells(points, features)
    if not len(cells):
        return np.zeros((1, len(features)))
    centres = _initialise_centres(cells[:, 1:], cells[:, 0], k)
    previous_centres = None
    for _ in range(MAX_PASSES):
        cluster = nearest_centre(features, centres)
        is_reassigned = (
            F.lit(True)
            if previous_centres is None
            else cluster != nearest_centre(features, previous_centres)
        )
        cluster_stats = points.groupBy(cluster).agg(
            F.count_if(is_reassigned), *_count_and_mean(features)
        )
        _, reassigned_counts, sizes, *means = np.array(
            sorted(cluster_stats.collect())
        ).T
        if reassigned_counts.sum() <= CONVERGENCE_THRESHOLD * sizes.sum():
            return previous_centres
        centres, previous_centres = np.column_stack(means), centres
        if len(centres) < k:
            distance = F.array_min(_squared_distances(features, centres))
            max_distance, *farthest_point = points.agg(
                F.max(F.struct(distance, *features))
            ).first()[0]
            if max_distance > _SAME_POINT_TOLERANCE:
                centres = np.vstack([centres, farthest_point])
                previous_centres = None
    raise RuntimeError(f"The centres have not settled after {MAX_PASSES} passes.")


def _round_statistic(statistic: float) -> float:
    """Round to 9 significant digits, because later digits vary with task completion order."""
    return float(f"{statistic:.9g}")


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> Column:
    def squared_distance(centre: np.ndarray) -> Column:
        offsets = [F.col(name) - float(value) for name, value in zip(features, centre)]
        return sum(offset * offset for offset in offsets)

    return F.array(*map(squared_distance, centres))


def _count_and_mean(features: Sequence[str]) -> list[Column]:
    return [
        F.count("*"),
        *[F.avg(F.col(name).cast(_FIXED_POINT)).cast("double") for name in features],
    ]


def _aggregate_grid_cells(points: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return the count and mean of each non-empty cell (at most ``MAX_GRID_CELLS``). Edge cells are unbounded."""
    bins = int(MAX_GRID_CELLS ** (1 / len(features)))
    bounds = F.lit(-GRID_STDDEVS), F.lit(GRID_STDDEVS)
    cell = F.array(
        *[F.width_bucket(name, *bounds, bins - 2) for name in features]
    ).alias("cell")
    return np.array(
        sorted(
            points.groupBy(cell).agg(*_count_and_mean(features)).drop("cell").collect()
        )
    )


def _initialise_centres(means: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ on the grid cells several times and return the best run's centres, sorted."""
    rng = np.random.default_rng(0)

    def distances_to(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = means[:0], weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(means, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * distances_to(centres).min(axis=1)
        for _ in range(MAX_PASSES):
            labels = distances_to(centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres, previous_centres = (
                member_weights @ means / member_weights.sum(axis=1, keepdims=True),
                centres,
            )
            if np.array_equal(centres, previous_centres):
                break
        return centres

    best = min(
        (run_kmeans() for _ in range(NUM_RESTARTS)),
        key=lambda centres: weights @ distances_to(centres).min(axis=1),
    )
    return np.array(sorted(best.tolist()))

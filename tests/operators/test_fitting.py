import numpy as np
import pytest

from tallyhouse.operators.clustering import fit_centres, nearest_centre, standardise
from tallyhouse.operators.trends import fit_linear_trends
from tests.support import create_df, collect_tuples

FEATURES = ["x", "y"]


def fit_clusters(spark, points, k, partitions=1):
    df = create_df(
        spark,
        "id int, x double, y double",
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    scaled_df = standardise(df.repartition(partitions), FEATURES)
    cluster_by_id = dict(
        collect_tuples(
            scaled_df.select(
                "id", nearest_centre(FEATURES, fit_centres(scaled_df, FEATURES, k))
            )
        )
    )
    return [cluster_by_id[point_id] for point_id in range(len(points))]


def test_finds_well_separated_clusters_regardless_of_partitioning(spark):
    centres = np.repeat([[0.0, 0.0], [10.0, 9.0], [20.0, 0.0]], [600, 20, 200], axis=0)
    points = (centres + np.random.default_rng(0).normal(0, 0.5, centres.shape)).tolist()
    assert (
        fit_clusters(spark, points, 3)
        == fit_clusters(spark, points, 3, partitions=7)
        == [1] * 600 + [2] * 20 + [3] * 200
    )


def test_all_clusters_are_used_when_distinct_points_share_a_grid_cell(spark):
    points = [(step / 1000, 5.0) for step in range(4)] * 10 + [(1000.0, 5.0)]
    assert set(fit_clusters(spark, points, 5)) == {1, 2, 3, 4, 5}


def test_fewer_distinct_points_than_clusters(spark):
    assert fit_clusters(spark, [(1.0, 1.0), (1.0, 1.0), (2.0, 1.0)], 5) == [1, 1, 2]
    assert fit_clusters(spark, [(1.0, 1.0)], 5) == [1]


def test_raises_when_centres_do_not_converge(spark, monkeypatch):
    monkeypatch.setattr("tallyhouse.operators.clustering.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_clusters(spark, [(1.0, 1.0), (2.0, 1.0)], 2)


def fit_trend(spark, series, length):
    points_df = create_df(
        spark,
        "key int, step int, value bigint",
        [(0, *point) for point in series.items()],
    )
    return (
        fit_linear_trends(points_df, ["key"], "step", "value", length)
        .drop("key")
        .first()
    )


def test_linear_series_of_large_values_has_zero_residual(spark):
    assert fit_trend(spark, {step: 10**12 + 3 * step for step in range(48)}, 48) == (
        10**12,
        3,
        0,
    )


@pytest.mark.parametrize(("size", "length"), [(1, 6), (10**15, 100_000)])
def test_missing_steps_count_as_zero(spark, size, length):
    series = {1: 5 * size, 4: -2 * size}
    steps = np.arange(length)
    values = np.array([series.get(step, 0) for step in range(length)], dtype=float)
    slope, intercept = np.polyfit(steps, values, 1)
    rmse = np.sqrt(np.mean((values - intercept - slope * steps) ** 2))
    assert tuple(fit_trend(spark, series, length)) == pytest.approx(
        (intercept, slope, rmse)
    )

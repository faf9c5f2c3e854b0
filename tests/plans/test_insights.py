"""Tests that estimates stay within their stated error bounds and that models match reference implementations."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tallyhouse.plans.insights import estimates, models
from tests.support import (
    append_table_file,
    assert_same_rows,
    run_duckdb_sql,
    read_table_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Return each dataset directory, including the largest because sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb_sql(
        data_dir,
        """SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT stock_item_id)
           FROM invoice_lines JOIN invoices USING (invoice_id),
                unnest([strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y'), 'all']) AS periods(period)
           GROUP BY ALL""",
    )
    expected = [
        (period, line_count, *[pytest.approx(n, rel=0.05) for n in counts])
        for period, line_count, *counts in sorted(exact)
    ]
    assert (
        sorted(collect_tuples(estimates.approx_monthly_buyers(spark, data_dir)))
        == expected
    )


def test_percentiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    _, exact = run_duckdb_sql(
        data_dir,
        """SELECT month, list(total ORDER BY total)
           FROM (SELECT invoice_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
                        sum(quantity * CAST(unit_price AS DECIMAL(28,2))) AS total
                 FROM invoice_lines JOIN invoices USING (invoice_id) GROUP BY ALL)
           WHERE total IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(
        collect_tuples(estimates.approx_invoice_percentiles(spark, data_dir))
    )
    assert [row[:2] for row in actual] == [
        (month, len(totals)) for month, totals in exact
    ]
    for (_, count, *values), (_, totals) in zip(actual, exact):
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = range(
                bisect_left(totals, value) + 1, bisect_right(totals, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= count / 200 + 1 for rank in ranks
            )


def assert_frequent_items(spark, input_dir):
    exact = dict(
        run_duckdb_sql(
            input_dir, "SELECT stock_item_id, count(*) FROM order_lines GROUP BY ALL"
        )[1]
    )
    total = sum(exact.values())
    actual = collect_tuples(estimates.approx_frequent_items(spark, input_dir))
    assert {
        item for item, line_count in exact.items() if line_count >= 0.0005 * total
    } <= {item for item, _, _ in actual}
    for item, line_count, total_lines in actual:
        assert (
            exact[item] >= 0.0004 * total
            and abs(line_count - exact[item]) <= 0.0001 * total
            and total_lines == total
        )


def test_finds_frequent_items(spark, data_dir):
    assert_frequent_items(spark, data_dir)


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    item_expr = "if(id % 10 = 0, floor(sqrt(pmod(hash(id), 90000))), 1000 + id) AS stock_item_id"
    spark.range(1_000_000, numPartitions=3).selectExpr(item_expr).write.parquet(
        str(tmp_path / "order_lines.parquet")
    )
    assert_frequent_items(spark, str(tmp_path))


def test_weight_groups_match_quantile_buckets_within_tolerance(spark, data_dir):
    _, exact = run_duckdb_sql(
        data_dir,
        """SELECT order_line_id, quantity * CAST(typical_weight_per_unit AS DECIMAL(28,3)) AS weight
           FROM order_lines JOIN stock_items USING (stock_item_id) WHERE weight IS NOT NULL""",
    )
    actual = collect_tuples(estimates.approx_line_weight_groups(spark, data_dir))
    assert_same_rows([row[:2] for row in actual], exact)
    weights = sorted(weight for _, weight in exact)
    groups = sorted({row[1:] for row in actual})
    assert len(groups) == len(set(weights)) and [
        group for _, group in groups
    ] == sorted(group for _, group in groups)
    for weight, group in groups:
        min_quantile, max_quantile = (
            bisect_fn(weights, weight) / len(weights)
            for bisect_fn in (bisect_left, bisect_right)
        )
        assert (
            max(1, math.ceil(30 * (min_quantile - 0.005)))
            <= group
            <= min(30, math.ceil(30 * (max_quantile + 0.005)))
        )


def test_scores_match_reference_logistic_regression(spark, data_dir):
    customers = sorted(
        read_table_rows(data_dir, "customer_accounts"),
        key=lambda row: row["customer_id"],
    )
    feature_scales = {
        "payment_days": 30,
        "standard_discount_percentage": 10,
        "is_statement_sent": 1,
    }
    features = np.array(
        [
            [
                1,
                *[
                    float(row[name] or 0) / scale
                    for name, scale in feature_scales.items()
                ],
            ]
            for row in customers
        ]
    )
    has_label = [row["is_on_credit_hold"] is not None for row in customers]
    expected = []
    if customers:
        x = features[has_label]
        y = np.array([row["is_on_credit_hold"] for row in customers])[has_label].astype(
            float
        )
        weights = np.zeros(4)
        ridge = np.diag([0, 0.01, 0.01, 0.01])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            hessian = (x.T * p * (1 - p)) @ x / len(y) + ridge
            weights -= np.linalg.solve(
                hessian, x.T @ (p - y) / len(y) + ridge @ weights
            )
        for row, p in zip(customers, 1 / (1 + np.exp(-features @ weights))):
            expected.append(
                (
                    row["customer_id"],
                    row["is_on_credit_hold"],
                    pytest.approx(p, rel=1e-6),
                )
            )
    assert (
        sorted(collect_tuples(models.credit_hold_scores(spark, data_dir))) == expected
    )


def test_scores_predict_credit_holds_for_unlabelled_customers(spark, tmp_path):
    rng = random.Random(0)
    payment_days = [rng.choice([0, 7, 60, 90]) for _ in range(1000)]
    true_labels = [rng.random() < (0.9 if days > 30 else 0.1) for days in payment_days]
    rows = [
        {
            "customer_id": key,
            "payment_days": payment_days[key],
            "is_on_credit_hold": true_labels[key] if key < 700 else None,
        }
        for key in range(1000)
    ]
    scores_df = models.credit_hold_scores(
        spark, write_tables(tmp_path, customer_accounts=rows)
    )
    assert (
        np.mean(
            [
                (p > 0.5) == true_labels[key]
                for key, _, p in collect_tuples(scores_df)
                if key >= 700
            ]
        )
        >= 0.85
    )


def test_single_class_training_data_yields_null_scores(spark, tmp_path):
    append_table_file(
        tmp_path,
        "customer_accounts",
        [{"customer_id": 1, "is_on_credit_hold": False}, {"customer_id": 2}],
    )
    assert_same_rows(
        models.credit_hold_scores(spark, str(tmp_path)),
        [(1, False, None), (2, None, None)],
    )


def compute_squared_distances(points, labels):
    centres = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def compute_reference_kmeans_cost(points, seed):
    initial_centres = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), 5, replace=False
    )
    distances = ((points[:, None] - initial_centres[None]) ** 2).sum(axis=2)
    for _ in range(60):
        distances = compute_squared_distances(points, distances.argmin(axis=1))
    return distances.min(axis=1).sum()


def test_segments_converge_with_cost_near_best_of_ten_kmeans_runs(spark, data_dir):
    _, exact = run_duckdb_sql(
        data_dir,
        """SELECT customer_id, (SELECT max(invoice_date) FROM invoices) - max(invoice_date), count(DISTINCT invoice_id),
                  coalesce(sum(quantity * CAST(unit_price AS DECIMAL(28,2))), 0)
           FROM customer_accounts JOIN invoices USING (customer_id) LEFT JOIN invoice_lines USING (invoice_id)
           GROUP BY customer_id""",
    )
    actual = collect_tuples(models.customer_segments(spark, data_dir))
    assert_same_rows([row[:4] for row in actual], exact)
    assert_same_rows(models.customer_segments(spark, data_dir), actual)
    if actual:
        points = np.log1p(np.array([row[1:4] for row in actual], dtype=float).clip(0))
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        labels = np.array([row[4] for row in actual])
        distances = compute_squared_distances(points, labels)
        assigned_distances = distances[np.arange(len(points)), labels - 1]
        assert set(labels) == {1, 2, 3, 4, 5}
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
        assert assigned_distances.sum() <= 1.05 * min(
            compute_reference_kmeans_cost(points, seed) for seed in range(10)
        )

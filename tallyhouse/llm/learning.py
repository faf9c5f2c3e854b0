"""A sparse feature matrix and two small models that are trained on a bounded sample of its rows."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import start_offsets

MAX_SWEEPS = 60


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row index (``owners``)."""

    COLUMN_TYPE: ClassVar[str] = "array<struct<column: int, value: float>>"

    count: int
    owners: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(
        cls,
        num_rows: int,
        row_indices: np.ndarray,
        col_indices: np.ndarray,
        values: np.ndarray | None = None,
    ):
        """Build a matrix by summing the entries of each (row, column) cell, or counting them if ``values`` is None."""
        cell_keys = row_indices.astype(np.int64) << 32 | col_indices
        if values is None:
            cell_keys, totals = np.unique(cell_keys, return_counts=True)
        else:
            cell_keys, inverse_indices = np.unique(cell_keys, return_inverse=True)
            totals = np.bincount(inverse_indices, values, len(cell_keys))
        return cls(num_rows, cell_keys >> 32, cell_keys.astype(np.int32), totals)

    @classmethod
    def collect(
        cls, sample_df: DataFrame, features: Column
    ) -> tuple["SparseRows", np.ndarray]:
        """Collect the ``features`` and labels of a bounded sample, in an order independent of its partitioning.

        Rows are sorted as views of the Arrow batches, so the entries are copied only once. Sorting the Arrow table
        would make several copies, whose memory the allocator retains for the rest of the application.
        """
        table = (
            sample_df.select(features.alias("features"), "label")
            .withColumn("order", F.xxhash64("features"))
            .toArrow()
        )
        labels = table["label"].to_numpy()
        order = np.lexsort((labels, table["order"].to_numpy()))
        views = []
        for chunk in table["features"].chunks:
            columns, values = (field.to_numpy() for field in chunk.values.flatten())
            views += [
                (columns[start:end], values[start:end])
                for start, end in pairwise(chunk.offsets.to_numpy())
            ]
        views = [views[row] for row in order]
        row_indices = np.repeat(
            np.arange(len(views), dtype=np.int32),
            [len(columns) for columns, _ in views],
        )
        empty_row = np.empty(0, np.int32), np.empty(0, np.float32)
        return (
            cls(len(views), row_indices, *map(np.concatenate, zip(empty_row, *views))),
            labels[order],
        )

    def to_arrow(self) -> pa.Array:
        fields = [self.columns.astype(np.int32), self.values.astype(np.float32)]
        return pa.ListArray.from_arrays(
            self._bounds, pa.StructArray.from_arrays(fields, ["column", "value"])
        )

    def take(self, indices: np.ndarray) -> "SparseRows":
        sizes = self._bounds[indices + 1] - self._bounds[indices]
        entries = np.repeat(
            self._bounds[indices] - start_offsets(sizes), sizes
        ) + np.arange(sizes.sum())
        row_indices = np.repeat(np.arange(len(indices)), sizes)
        return SparseRows(
            len(indices),
            row_indices,
            self.columns[entries].astype(int),
            self.values[entries].astype(float),
        )

    def times(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, after raising each stored value to ``power``."""
        return np.bincount(
            self.owners, weights[self.columns] * self.values**power, self.count
        )

    @cached_property
    def _bounds(self) -> np.ndarray:
        return np.searchsorted(self.owners, np.arange(self.count + 1))


def fit_nonnegative_logistic(
    features: SparseRows,
    labels: np.ndarray,
    prior_weights: np.ndarray,
    prior_bias: float,
    ridge: float,
    lasso: float = 0.0,
    least_weight: float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with non-negative weights by coordinate descent with Newton steps.

    ``ridge`` is an L2 penalty that shrinks the weights and bias toward their priors. ``lasso`` is an L1 penalty on
    weights whose prior is 0. Weights below a threshold that ramps up to ``least_weight`` are pruned, and the remaining
    weights are refitted to compensate.
    """
    order = np.argsort(features.columns, kind="stable")
    splits = np.searchsorted(features.columns[order], np.arange(1, len(prior_weights)))
    by_column = list(
        zip(
            np.split(features.owners[order], splits),
            np.split(features.values[order].astype(float), splits),
        )
    )
    weights, bias = prior_weights.copy(), prior_bias
    log_odds = bias + features.times(weights)

    def compute_newton_step(
        row_indices: np.ndarray | slice, values: np.ndarray, penalty_grad: float
    ) -> float:
        probs = sigmoid(log_odds[row_indices])
        step = ((labels[row_indices] - probs) @ values - penalty_grad) / (
            (probs * (1 - probs)) @ values**2 + ridge
        )
        return min(max(step, -0.5), 0.5)

    for prune_threshold in least_weight * np.linspace(-0.5, 1.5, MAX_SWEEPS).clip(0, 1):
        for column, (row_indices, values) in enumerate(by_column):
            delta = -weights[column]
            if weights[column] >= prune_threshold:
                penalty_grad = ridge * (weights[column] - prior_weights[column]) + (
                    0 if prior_weights[column] else lasso
                )
                delta = max(
                    delta, compute_newton_step(row_indices, values, penalty_grad)
                )
            weights[column] += delta
            log_odds[row_indices] += delta * values
        delta = compute_newton_step(
            slice(None), np.ones(features.count), ridge * (bias - prior_bias)
        )
        bias += delta
        log_odds += delta
    return weights, float(bias)


@dataclass
class FactorisationMachine:
    """A linear model plus pairwise feature interactions, each weighted by the dot product of two latent vectors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray  # Shape: (rank, number of features)

    def log_odds(self, features: SparseRows) -> np.ndarray:
        return self._forward(features)[0]

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        labels: np.ndarray,
        width: int,
        rank: int = 8,
        num_steps: int = 1000,
        batch_size: int = 32,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Minimise the log loss by stochastic gradient descent. With no training rows, every score is 0.5."""
        num_positive = labels.sum()
        num_negative = features.count - labels.sum()
        model = cls(
            np.log((num_positive + 1) / (num_negative + 1)),
            np.zeros(width),
            np.zeros((rank, width)),
        )
        if num_positive and num_negative:
            rng = np.random.default_rng(seed)
            model.factors = rng.normal(0, 0.02, (rank, width))
            for learning_rate in np.linspace(0.5, 0.02, num_steps):
                batch_indices = rng.integers(features.count, size=batch_size)
                model._descend(
                    features.take(batch_indices), labels[batch_indices], learning_rate
                )
        return model

    def _forward(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and per-factor sums. Interactions take linear time as (sum² - sum of squares) / 2."""
        sums = np.array([features.times(factor) for factor in self.factors])
        sum_of_squares = features.times(
            np.einsum("fc,fc->c", self.factors, self.factors), power=2
        )
        return (
            self.bias
            + features.times(self.weights)
            + ((sums**2).sum(axis=0) - sum_of_squares) / 2,
            sums,
        )

    def _descend(
        self, features: SparseRows, labels: np.ndarray, learning_rate: float
    ) -> None:
        log_odds, sums = self._forward(features)
        errors = (sigmoid(log_odds) - labels) / features.count
        entry_grads = errors[features.owners] * features.values
        active_columns, inverse_indices = np.unique(
            features.columns, return_inverse=True
        )
        weight_grads = np.bincount(inverse_indices, entry_grads)
        leave_one_out_sums = (
            sums[:, features.owners]
            - self.factors[:, features.columns] * features.values
        )
        factor_grads = np.array(
            [
                np.bincount(inverse_indices, entry_grads * others)
                for others in leave_one_out_sums
            ]
        )
        # Clip the gradient norm: the loss is not convex in the factors, and one large step can make them diverge.
        learning_rate /= max(
            1.0, np.sqrt((weight_grads**2).sum() + (factor_grads**2).sum())
        )
        self.bias -= learning_rate * errors.sum()
        self.weights[active_columns] -= learning_rate * weight_grads
        self.factors[:, active_columns] -= learning_rate * factor_grads

"""Weighted logistic regression using Newton's method, which needs only a few passes over the data.

L-BFGS takes many more passes, over full feature vectors. Here the rows are cached as compressed
Arrow batches, and each pass aggregates the loss, gradient and Hessian.
The coefficient vector holds the intercept followed by one coefficient per feature slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from paysieve.models.binning import deterministic_sample
from paysieve.models.preprocessing import Preprocessor
from paysieve.models.weights import ClassCounts
from paysieve.workers import map_numeric_batches, ship_library

# The Hessian grows quadratically with the number of coefficients.
MOST_COEFFICIENTS = 512
# The sample is only used to warm-start the fit on the full dataset.
START_ROWS, START_SHARE = 100_000, 0.1


@dataclass(frozen=True)
class LogLoss:
    """Weighted log loss over rows containing the label followed by ``Preprocessor.inputs``."""

    numbers: int
    category_sizes: Sequence[int]
    weights: Sequence[float]

    @classmethod
    def of(
        cls, preprocessor: Preprocessor, class_counts: ClassCounts, c: float
    ) -> LogLoss:
        weights = [c * weight for weight in class_counts.balanced]
        return cls(len(preprocessor.numeric), preprocessor.category_sizes, weights)

    @property
    def size(self) -> int:
        return 1 + self.numbers + sum(self.category_sizes)

    def terms(self, rows: pa.Table, coefficients: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian (only its lower triangle is valid) in one array."""
        labels, *columns = (column.to_numpy() for column in rows.columns)
        dense = np.array([np.ones(len(labels)), *columns[: self.numbers]])
        size, num_dense = self.size, len(dense)
        offsets = np.cumsum([num_dense, *self.category_sizes])
        one_hot_slots = [
            offset + code.astype(np.intp)
            for offset, code in zip(offsets, columns[num_dense - 1 :])
        ]

        signs = 1.0 - 2 * labels
        weights = np.take(self.weights, labels)
        neg_margins = signs * (
            coefficients[:num_dense] @ dense
            + sum(map(coefficients.take, one_hot_slots))
        )
        losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
        residuals = weights * signs * np.exp(neg_margins - losses)
        curvatures = weights * np.exp(neg_margins - 2 * losses)

        gradient = np.zeros(size)
        hessian = np.zeros((size, size))
        weighted_dense = dense * curvatures
        gradient[:num_dense], hessian[:num_dense, :num_dense] = (
            dense @ residuals,
            weighted_dense @ dense.T,
        )
        for i, slots in enumerate(one_hot_slots):
            gradient += np.bincount(slots, residuals, size)
            hessian[:, :num_dense] += np.transpose(
                [np.bincount(slots, row, size) for row in weighted_dense]
            )
            for other_slots in one_hot_slots[: i + 1]:
                hessian += np.bincount(
                    slots * size + other_slots, curvatures, size**2
                ).reshape(size, -1)
        return np.concatenate([[weights @ losses], gradient, hessian.ravel()])

    def total(self, packed: RDD[bytes], coefficients: np.ndarray) -> np.ndarray:
        """Sum ``terms`` over all serialized batches."""
        return packed.map(
            lambda rows: self.terms(_deserialize_table(rows), coefficients)
        ).treeReduce(add)


def fit_coefficients(
    train_df: DataFrame,
    rows: int,
    preprocessor: Preprocessor,
    loss: LogLoss,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Minimise ``loss`` plus an L2 penalty, and return the coefficients and objective value.

    The penalty is half the sum of squared coefficients, excluding the intercept.
    """
    ship_library(train_df.sparkSession)
    minimise = partial(_minimise, max_iterations=max_iterations, tolerance=tolerance)
    sample_df = deterministic_sample(train_df, min(START_SHARE, START_ROWS / rows))
    sample_table = preprocessor.inputs(sample_df, "is_fraud").toArrow()
    start = np.zeros(loss.size)
    if len(sample_table["is_fraud"].unique()) > 1:
        start, _ = minimise(partial(loss.terms, sample_table.combine_chunks()), start)
    batches = map_numeric_batches(
        preprocessor.inputs(train_df, "is_fraud"), _serialize_batches, "rows binary"
    )
    packed = batches.rdd.map(itemgetter(0)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return minimise(partial(loss.total, packed), start)
    finally:
        packed.unpersist()


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one blob, which Spark sends to Python much faster than scalars."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_table(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _minimise(
    terms_at: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Run Newton's method with backtracking, halving any step that increases the objective.

    Converges when the predicted decrease is at most ``tolerance`` times the objective.
    """
    size = len(start)
    penalty_mask = np.minimum(np.arange(size), 1.0)
    best_coefficients = start
    best_objective = np.inf
    step = np.zeros(size)
    for _ in range(max_iterations + 1):
        candidate = best_coefficients + step
        terms = terms_at(candidate)
        if not np.isfinite(terms).all():
            raise ValueError(
                "cannot fit a logistic model on features that are not finite"
            )
        objective = terms[0] + penalty_mask @ candidate**2 / 2
        if objective > best_objective:
            step = step / 2
            continue

        gradient = terms[1 : size + 1] + penalty_mask * candidate
        lower_hessian = np.tril(terms[size + 1 :].reshape(size, size))
        step = -np.linalg.solve(
            lower_hessian + np.tril(lower_hessian, -1).T + np.diag(penalty_mask),
            gradient,
        )
        best_coefficients = candidate
        best_objective = float(objective)
        predicted_decrease = float(-gradient @ step / 2)
        if predicted_decrease <= tolerance * best_objective:
            return best_coefficients + step, best_objective - predicted_decrease
    return best_coefficients, best_objective

"""Distributed PCA for sparse matrices of any shape, using block Krylov iteration.

The scatter matrix is never materialized. In each pass, tasks multiply their sparse rows by a block of search
directions and Spark sums the partial products. The driver finds the best axes in the subspace searched so far, and
their residuals give the next directions. Driver memory is linear in the column count. All groups share each pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from fundtrail.operators.matrix import Matrices
from fundtrail.session import limit_python_batch_size

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Extra directions per pass beyond the requested components, and the number of passes retained before a restart.
_OVERSAMPLES = 29
_PASSES_KEPT = 8

# Convergence tolerance for an axis, relative to the matrix's sum of squares. Slightly above rounding error.
_TOLERANCE = 1e-13

# Maximum number of cells, including zeros, that a task processes at once. A wider row gets a slice of its own.
_SLICE_CELLS = 2**17


@dataclass(frozen=True)
class Components:
    """The top principal components of one matrix. `axes` has one unit vector per row, by descending variance."""

    mean: np.ndarray
    axes: np.ndarray
    explained_ratios: list[float | None]


class _SolverState:
    """Solver state for one matrix. `directions` holds the row vectors to multiply next, and is empty on convergence."""

    def __init__(
        self, mean: np.ndarray, num_rows: int, total_scatter: float, count: int
    ):
        self.mean = mean
        self.total_scatter = total_scatter
        self.count = count
        self.block = min(count + _OVERSAMPLES, len(mean))
        self.allowed_error = _TOLERANCE * (total_scatter + num_rows * mean @ mean)
        self.axes = self.products = np.empty((0, len(mean)))
        self.scatters = np.empty(0)
        self.directions = self._beyond_axes(
            np.random.default_rng(0).normal(size=(self.block, len(mean)))
        )

    def advance(self, products: np.ndarray) -> None:
        """Run one iteration, given the `products` of the scatter matrix with `directions`."""
        basis = np.vstack([self.axes, self.directions])
        products = np.vstack([self.products, products])
        eigenvalues, rotation = np.linalg.eigh(basis @ products.T)
        num_retained = (
            len(basis) if len(basis) < _PASSES_KEPT * self.block else 2 * self.block
        )
        self.scatters, rotation = (
            eigenvalues[::-1][:num_retained],
            rotation.T[::-1][:num_retained],
        )
        self.axes, self.products = rotation @ basis, rotation @ products

        residuals = (self.products - self.scatters[:, None] * self.axes)[: self.block]
        residuals -= residuals @ basis.T @ basis
        converged = (
            np.linalg.norm(residuals[: self.count], axis=1).max() <= self.allowed_error
        )
        self.directions = (
            residuals[:0]
            if converged or len(basis) == len(self.mean)
            else self._beyond_axes(residuals)
        )

    def components(self) -> Components:
        # The sign of an axis is arbitrary. Make its largest-magnitude entry positive, using the first on ties.
        axes = self.axes[: self.count]
        axes = (
            axes
            * np.sign(
                axes[np.arange(self.count), np.abs(axes).round(9).argmax(axis=1)]
            )[:, None]
        )

        # With identical rows, rounding error leaves the scatter slightly above zero.
        has_variance = self.total_scatter > 1e-24 * (self.mean @ self.mean)
        ratios = [
            float(max(scatter, 0) / self.total_scatter) if has_variance else None
            for scatter in self.scatters[: self.count]
        ]
        return Components(self.mean, axes, ratios)

    def _beyond_axes(self, vectors: np.ndarray) -> np.ndarray:
        """Orthonormalize `vectors` against the current axes."""
        return np.linalg.qr(np.vstack([self.axes, vectors]).T).Q.T[len(self.axes) :]


def fit_pca(matrices: Matrices, count: int) -> dict[object, Components]:
    """Compute the top `count` components of each centred, unscaled matrix that has enough rows and columns."""
    states = _init_solver_states(matrices, count)
    while unconverged := {
        key: state for key, state in states.items() if len(state.directions)
    }:
        for state, products in zip(
            unconverged.values(), _multiply_by_scatter(matrices, unconverged)
        ):
            state.advance(products)
    return {key: state.components() for key, state in states.items()}


def project(matrices: Matrices, components: dict[object, Components]) -> DataFrame:
    """Project each row onto its group's components, returning its `scores` and `residual` norm."""
    group_col = matrices.group
    key_cols = [matrices.group, *matrices.row_keys]

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, batch in _iter_group_slices(batches, group_col):
            mean = components[key].mean
            axes = components[key].axes
            row_idx, col_idx, values = _to_coo(batch)
            centred = np.tile(-mean, (len(batch), 1))
            centred[row_idx, col_idx] += values
            scores = centred @ axes.T
            scored = batch.select(key_cols).append_column(
                "scores", pa.array(scores.tolist())
            )
            yield scored.append_column(
                "residual", pa.array(np.linalg.norm(centred - scores @ axes, axis=1))
            )

    sparse_rows = _prepare_sparse_rows(matrices, list(components))
    schema = StructType([sparse_rows.schema[name] for name in key_cols])
    return sparse_rows.mapInArrow(
        project_batches,
        schema.add("scores", ArrayType(DoubleType())).add("residual", "double"),
    )


def _init_solver_states(matrices: Matrices, count: int) -> dict[object, _SolverState]:
    group_col, states = matrices.group, {}
    column_stats = (
        matrices.sparse.select(group_col, F.inline(F.arrays_zip("positions", "values")))
        .groupBy(group_col, "positions")
        .agg(
            F.count("*").alias("filled"),
            F.avg("values").alias("average"),
            F.var_pop("values").alias("variance"),
        )
        .toArrow()
        .sort_by("positions")
    )
    for key, num_rows in matrices.sparse.groupBy(group_col).count().collect():
        if num_rows > count and len(matrices.labels[key]) >= count:
            group_stats = column_stats.filter(pc.field(group_col) == key)
            nnz, average, variance = (
                group_stats[name].to_numpy()
                for name in ("filled", "average", "variance")
            )
            mean = average * (nnz / num_rows)
            scatter = (
                nnz * (variance + (average - mean) ** 2) + (num_rows - nnz) * mean**2
            )
            states[key] = _SolverState(mean, num_rows, scatter.sum(), count)
    return states


def _multiply_by_scatter(
    matrices: Matrices, states: dict[object, _SolverState]
) -> list[np.ndarray]:
    """Multiply each solver's search directions by the scatter matrix of its centred data."""
    group_col = matrices.group
    group_keys = list(states)
    task_inputs = {
        key: (state.directions, state.directions @ state.mean)
        for key, state in states.items()
    }

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum one partition's products. The last column holds the score sums, used later to centre the others."""
        sums: dict[object, np.ndarray] = {}
        for key, batch in _iter_group_slices(batches, group_col):
            (directions, offsets), (row_idx, col_idx, values) = task_inputs[
                key
            ], _to_coo(batch)
            products = sums.setdefault(
                key, np.zeros((len(directions), directions.shape[1] + 1))
            )
            for direction, offset, product in zip(directions, offsets, products):
                scores = (
                    np.bincount(row_idx, values * direction[col_idx], len(batch))
                    - offset
                )
                product += np.append(
                    np.bincount(col_idx, values * scores[row_idx], len(direction)),
                    scores.sum(),
                )
        for key, products in sums.items():
            [cell_idx] = products.ravel().nonzero()
            state_idx = np.full(len(cell_idx), group_keys.index(key))
            yield pa.record_batch(
                {
                    "search": state_idx,
                    "cell": cell_idx,
                    "value": products.ravel()[cell_idx],
                }
            )

    cells = (
        _prepare_sparse_rows(matrices, group_keys)
        .mapInArrow(
            compute_partial_products, "search bigint, cell bigint, value double"
        )
        .groupBy("search", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )

    def assemble_products(state_idx: int, state: _SolverState) -> np.ndarray:
        group_cells = cells.filter(pc.field("search") == state_idx)
        sums = np.zeros((len(state.directions), len(state.mean) + 1))
        sums.flat[group_cells["cell"].to_numpy()] = group_cells["value"].to_numpy()
        return sums[:, :-1] - np.outer(sums[:, -1], state.mean)

    return [
        assemble_products(state_idx, state)
        for state_idx, state in enumerate(states.values())
    ]


def _prepare_sparse_rows(matrices: Matrices, group_keys: list) -> DataFrame:
    """Return the sparse rows for `group_keys`. Rows can be large, so also limit the Python batch size in bytes."""
    limit_python_batch_size(matrices.sparse.sparkSession)
    return matrices.sparse.filter(F.col(matrices.group).isin(group_keys))


def _iter_group_slices(
    batches: Iterator[pa.RecordBatch], group_col: str
) -> Iterator[tuple[object, pa.RecordBatch]]:
    """Yield (group key, slice) pairs, where each slice has up to `_SLICE_CELLS` cells from a single matrix."""
    for batch in batches:
        for key in batch[group_col].unique():
            row_idx = pc.indices_nonzero(pc.equal(batch[group_col], key))
            rows_per_slice = max(
                1, _SLICE_CELLS // batch["width"][row_idx[0].as_py()].as_py()
            )
            for start in range(0, len(row_idx), rows_per_slice):
                yield key.as_py(), batch.take(row_idx.slice(start, rows_per_slice))


def _to_coo(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse rows to COO format: row indices, column indices and values."""
    positions = batch["positions"]
    values = batch["values"]
    return (
        positions.value_parent_indices().to_numpy(),
        positions.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )

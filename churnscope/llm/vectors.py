"""Integer vectors: reading them from tables and multiplying them without rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(table: DataFrame, key: str, column: str, factor: int, size: int | None = None) -> DataFrame:
    """``id`` and ``vector``: each component times ``factor``, rounded down.

    Left out are vectors that are null, hold a null or a component that isn't
    finite, or have another number of components than ``size``, where given.
    Without ``size`` shorter vectors are filled up with zeros.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = table.where(F.col(column).isNotNull()).where(finite)
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * factor))
    if size is None:
        width = found.agg(F.max(F.size(column))).first()[0] or 0
        whole = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(column)))
    else:
        found = found.where(F.size(column) == size)
    return found.select(F.col(key).cast("long").alias("id"), whole.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors, one row for each."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _exact(a: np.ndarray, b: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Both in the fastest type that holds whole numbers up to ``most``, else as Python's integers."""
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else object
    return a.astype(kind), b.astype(kind)


def _largest(a: np.ndarray) -> float:
    return float(np.abs(a.astype(float)).max(initial=0))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``a`` with every row of ``b``; an OverflowError beyond 64 bits."""
    a, b = _exact(a, b, a.shape[1] * _largest(a) * _largest(b))
    return (a @ b.T).astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``a`` to every row of ``b``; an OverflowError beyond 64 bits."""
    a, b = _exact(a, b, a.shape[1] * (_largest(a) + _largest(b)) ** 2)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)

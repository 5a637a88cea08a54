"""Whitened embeddings: leading principal components found by Chebyshev-filtered subspace iteration.

The covariance matrix V is never formed. Each pass over the vectors multiplies it with a narrow
block Q: every task centres its rows, adds up C'(CQ), and only these sums, of a fixed size, are
added over tasks and reach the driver. A Chebyshev recurrence of such passes damps all directions whose
eigenvalue is below the block's smallest; QR and a Rayleigh-Ritz step then turn the block towards
the eigenvectors, until the residual of every wanted one certifies it.

Vectors hold whole numbers (see ``fixed_point``), so sums and centred values carry no rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_refinery.llm.batches import staged

TOLERANCE = 1e-13
MAX_ROUNDS = 60
MAX_DEGREE = 24
SUM_TASKS = 8
# Directions searched for each wanted one: more of them make a pass dearer and passes fewer.
WIDTH = 3


def fixed_point(vector: Column | str, scale: float = 64, offset: int = 1_000_000) -> Column:
    """floor(scale * entry) + offset for each entry; NULL for a vector that is NULL, empty or holds a NULL or non-finite entry."""
    column = F.col(vector) if isinstance(vector, str) else vector
    usable = (F.size(column) > 0) & F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(column, lambda c: F.floor(c.cast("double") * scale) + offset))


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``axes`` holds one unit eigenvector per column, largest eigenvalue first."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of integer vectors, one row each."""
        return self.centred(x) @ (self.axes / np.sqrt(self.eigenvalues))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A list column without NULLs as a matrix with one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(vectors: DataFrame, n: int, sums: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The covariance matrix times ``block``, in one pass over ``vectors.x``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            if batch.num_rows:
                c = (n * matrix(batch["x"]) - sums) / n
                total += c.T @ (c @ block)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.size)
        for batch in batches:
            for part in batch["total"]:
                total += np.frombuffer(part.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

    # Each task makes one row; a few tasks add them up, so the driver gets a few rows however many there were.
    parts = vectors.select("x").mapInArrow(multiply, "total binary").repartition(SUM_TASKS).mapInArrow(add, "total binary").collect()
    return sum(np.frombuffer(x["total"]) for x in parts).reshape(block.shape) / n


def chebyshev_filter(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, cut: float, top: float, degree: int) -> np.ndarray:
    """Apply the polynomial that stays small for eigenvalues in [0, cut] and grows above; 1 at ``top``."""
    half = cut / 2
    scale = half / (top - half)
    first = scale
    before, now = block, (times(block) - half * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues above rounding and their eigenvectors, at most ``wanted``.

    ``times`` multiplies a positive semidefinite matrix with a block. Directions without variance
    are left out. Raises ArithmeticError when the residuals stay above the tolerance.
    """
    width = min(size, WIDTH * wanted)
    block = np.linalg.qr(np.random.default_rng(1).standard_normal((size, width)))[0]
    best = np.inf
    for _ in range(MAX_ROUNDS):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = values[0]
        if top <= 0:
            return values[:0], block[:, :0]
        found = min(wanted, int((values > 1e-12 * top).sum()))
        residual = np.linalg.norm(image - block * values, axis=0)[:found].max() / top
        # Rounding may hold the residual just above the tolerance; then it no longer falls.
        if residual <= tolerance or best <= 100 * tolerance and residual > best / 2:
            return values[:found], block[:, :found]
        best = min(best, residual)
        cut = max(values[-1], 1e-12 * top)
        gain = np.arccosh(max(2 * values[found - 1] / cut - 1, 1 + 1e-6))
        degree = int(np.clip(np.ceil(np.arccosh(1e6) / gain), 2, MAX_DEGREE))
        block = np.linalg.qr(chebyshev_filter(times, block, cut, top, degree))[0]
    raise ArithmeticError(f"eigenvectors are not certified: relative residual {best:.1e}")


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the distinct vectors of column ``x``, each counted once; NULL vectors are left out.

    Returns None when there is no vector. Equal vectors alone leave no component.
    """
    distinct = staged(vectors.where("x IS NOT NULL").select("x").distinct(), "distinct-vectors")
    shape = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, size = shape[0], shape[1]
    if not n:
        return None
    if size != shape[2]:
        raise ValueError(f"vectors have between {size} and {shape[2]} entries")
    places = distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value"), F.var_pop("value")).orderBy("place").collect()
    sums, trace = np.array([x[1] for x in places], np.int64), sum(x[2] for x in places)

    def times(block: np.ndarray) -> np.ndarray:
        return products(distinct, n, sums, block)

    values, axes = leading_eigenvectors(times, size, components)
    whitened = axes / np.sqrt(values)
    error = float(np.abs(whitened.T @ times(whitened) - np.eye(values.size)).max()) if values.size else 0.0
    return Whitening(n, sums, values, axes, values / trace if trace else values, error)


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id") -> DataFrame:
    """Whitened coordinates of all rows: vec_id, x, coordinates, explained, n, sums, identity_error.

    ``vectors`` has an id and the integer vector ``x``; rows whose ``x`` is NULL are left out, other
    columns ignored. Repeated rows, ids and NULL ids keep their rows. ``coordinates`` has at most ``components`` entries, fewer when
    the vectors vary in fewer directions. The fit counts equal vectors once. ``identity_error`` is
    the largest entry by which the covariance of the whitened vectors misses the identity.
    """
    rows = vectors.where("x IS NOT NULL").select(F.col(vec_id).alias("vec_id"), "x")
    fitted = fit(rows, components)
    if fitted is None:
        empty = {"coordinates": "array<double>", "explained": "array<double>", "n": "long", "sums": "array<long>", "identity_error": "double"}
        return rows.limit(0).withColumns({name: F.lit(None).cast(kind) for name, kind in empty.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = fitted.project(matrix(batch["x"]))
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * found.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], ["vec_id", "x", "coordinates"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {id_type}, x array<long>, coordinates array<double>").withColumns(
        {
            "explained": F.lit(fitted.explained.tolist()).cast("array<double>"),
            "n": F.lit(fitted.n).cast("long"),
            "sums": F.lit(fitted.sums.tolist()).cast("array<long>"),
            "identity_error": F.lit(fitted.identity_error),
        }
    )

"""Whitening of embeddings: uncorrelated components of unit variance, largest variance first.

Tasks sum up the centred moments of their vectors, so only one matrix of the vectors' width
reaches the caller, whatever their number. Its leading eigenvalues are found by slicing the
spectrum. By Sylvester's law the factors L D L^T of a shifted covariance have as many positive
pivots as there are eigenvalues above the shift. Such counts narrow an interval down to the one
eigenvalue with a given number; Rayleigh quotient iteration then finds it and its vector in a
few steps, and counts on both sides of the result certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TINY = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """A fitted transform.

    n vectors had the given sums in each dimension. components holds a unit eigenvector of their
    covariance in each row, eigenvalues the variances along these, and total the variance in all
    dimensions. The mean is origin + shift, where origin holds whole numbers: subtracting these
    first keeps all digits of vectors far from zero.
    """

    n: int
    sums: list[int | float]
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float


def usable(vector: str | Column) -> Column:
    """Whether a vector has at least one entry, and only finite ones."""
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def usable_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Rows that can be whitened together: finite vectors of the most common length (the longest of equally common ones)."""
    rows = rows.where(usable(vector_col))
    length = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector_col) == length["length"]) if length else rows


def fit_whitening(rows: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit the transform to all rows, whose vectors are usable and of one length; None if there are none.

    Dimensions without variance of their own, as in fewer vectors than dimensions or in copies
    of one another, cannot be scaled to unit variance: their components are left out.
    """
    vectors = rows.select(F.col(vector_col).alias("vector"))
    whole = vectors.schema["vector"].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    kind = "decimal(38,0)" if whole else "double"
    sums = vectors.select(F.posexplode("vector").alias("i", "c")).groupBy("i").agg(F.sum(F.col("c").cast(kind)).alias("s"), F.count("*").alias("n"))
    found = sums.orderBy("i").collect()
    if not found:
        return None
    n, totals = found[0]["n"], [int(r["s"]) if whole else r["s"] for r in found]
    origin = np.array([float(s // n) for s in totals])
    shift = np.array([(s - n * (s // n)) / n for s in totals])
    centre = Whitening(n, totals, origin, shift, np.eye(len(origin)), np.ones(len(origin)), 0.0)
    covariance = _moments(vectors, centre, centre.components) / n
    values, axes = leading_eigenpairs(covariance, components)
    return replace(centre, components=axes, eigenvalues=values, total=float(np.trace(covariance)))


def _scaled(model: Whitening) -> np.ndarray:
    """The components as columns, each divided by the deviation along it."""
    return (model.components / np.sqrt(model.eigenvalues)[:, None]).T


def _project(batch: pa.RecordBatch, model: Whitening, axes: np.ndarray) -> np.ndarray:
    vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
    return (vectors.reshape(-1, len(model.origin)) - model.origin - model.shift) @ axes


def whiten(rows: DataFrame, model: Whitening, vector_col: str = "embedding", output_col: str = "whitened") -> DataFrame:
    """Add the whitened vectors (array of double, one entry for each component) as output_col."""
    names = [c for c in rows.columns if c != output_col]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*names).schema)
    axes = _scaled(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _project(batch, model, axes)
            offsets = np.arange(len(points) + 1, dtype=np.int32) * points.shape[1]
            whitened = pa.ListArray.from_arrays(offsets, points.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened], [*names, output_col])

    return rows.select(*names, F.col(vector_col).alias("vector")).mapInArrow(project, f"{kinds}, `{output_col}` array<double>")


def identity_error(rows: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened rows is from the identity, in its worst entry."""
    size = len(model.eigenvalues)
    moments = _moments(rows.select(F.col(vector_col).alias("vector")), model, _scaled(model))
    return float(np.abs(moments / model.n - np.eye(size)).max()) if size else 0.0


def _moments(vectors: DataFrame, model: Whitening, axes: np.ndarray) -> np.ndarray:
    """The sum over all vectors of p p^T, where p is the centred vector times axes."""
    size = axes.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            points = _project(batch, model, axes)
            total += points.T @ points
        yield pa.RecordBatch.from_pydict({"i": np.arange(size, dtype=np.int32), "row": pa.array(list(total), pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(add_up, "i int, row array<double>").select("i", F.posexplode("row").alias("j", "m"))
    cells = parts.groupBy("i", "j").agg(F.sum("m").alias("m")).toPandas()
    moments = np.zeros((size, size))
    moments[cells["i"], cells["j"]] = cells["m"]
    return (moments + moments.T) / 2


def eigenvalues_above(matrix: np.ndarray, shift: float, block: int = 48) -> int:
    """How many eigenvalues of a symmetric matrix lie above shift: the positive pivots of matrix - shift.

    Pivots are taken block by block. What a block leaves of the rest is again symmetric, and the
    counts of both add up.
    """
    rest = matrix - shift * np.eye(len(matrix))
    least = _TINY * max(np.abs(matrix).max(initial=0.0), abs(shift), np.finfo(float).tiny)
    count = 0
    while len(rest):
        head, side = rest[:block, :block].copy(), rest[:block, block:].copy()
        for k in range(len(head)):
            pivot = head[k, k] if abs(head[k, k]) > least else -least
            count += pivot > 0
            factors = head[k + 1 :, k] / pivot
            side[k + 1 :] -= np.outer(factors, side[k])
            head[k + 1 :, k + 1 :] -= np.outer(factors, head[k, k + 1 :])
            head[k, k] = pivot
        rest = rest[block:, block:] - side.T @ (side / np.diag(head)[:, None])
    return int(count)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric, positive semidefinite matrix, falling, and a unit eigenvector for each in rows.

    At most `most` are given, and only those above 1e-11 of the matrix's norm: smaller ones can be
    rounding errors.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    floor = 1e-11 * norm
    margin = 1e-10 * norm  # counts close to an eigenvalue lose digits, most where it occurs several times
    wanted = min(most, eigenvalues_above(matrix, floor)) if norm else 0
    values, axes = np.zeros(wanted), np.zeros((wanted, size))
    counts = {floor: eigenvalues_above(matrix, floor), 1.001 * norm: 0} if norm else {}
    random = np.random.default_rng(0)
    for k in range(wanted):
        low = max(s for s, c in counts.items() if c > k)
        high = min(s for s, c in counts.items() if c <= k)
        while True:
            narrow = high - low <= floor
            if narrow or counts[low] == k + 1 and counts[high] == k:
                value, axis = _refine(matrix, (low + high) / 2, random.standard_normal(size), axes[:k], norm)
                if low < value <= high or narrow and low - margin < value <= high + margin:
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {k + 1} could not be refined")
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if counts[middle] > k else (low, middle)
        values[k], axes[k] = value, axis
    for k, value in enumerate(values):  # at most k values lie above the next one, and k + 1 above a shift just below it
        # A pivot near zero can spoil a count, so a place that seems wrong is counted again a little further off.
        if not any(eigenvalues_above(matrix, value + m) <= k < eigenvalues_above(matrix, value - m) for m in (margin, 3 * margin, 10 * margin)):
            raise ArithmeticError(f"eigenvalue {k + 1} has another number")
    order = np.argsort(-values, kind="stable")  # values closer than the margin can come in either order
    return values[order], axes[order]


def _refine(matrix: np.ndarray, start: float, axis: np.ndarray, found: np.ndarray, norm: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift near the eigenvalue, at right angles to the vectors found before."""
    unit, value = np.eye(len(matrix)), start
    for step in range(40):
        try:
            axis = np.linalg.solve(matrix - value * unit, axis)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            axis = np.linalg.solve(matrix - (value + 4 * _TINY * norm) * unit, axis)
        for _ in range(2):
            axis = axis / np.linalg.norm(axis)
            axis = axis - found.T @ (found @ axis)
        axis = axis / np.linalg.norm(axis)
        quotient = float(axis @ matrix @ axis)
        if np.linalg.norm(matrix @ axis - quotient * axis) <= 4 * len(matrix) * _TINY * norm and step:
            return quotient, axis
        if step >= 2:  # the first steps keep the shift, so that the nearest eigenvalue wins
            value = quotient
    return quotient, axis

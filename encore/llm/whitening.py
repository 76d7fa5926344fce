"""Whiten embeddings: uncorrelated components of variance one, strongest first.

Spark sums up the covariance of all vectors.  Its leading eigenvectors come from
contour integration (FEAST): a circle around the wanted eigenvalues, complex
linear solves at a few points of it, and a projection that keeps only what lies
inside.  Counts of negative pivots (Sylvester's law of inertia) place the circle
and prove that no eigenvalue in it was missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.vectors import finite_vectors, longest, summed, whole_numbers

#: Largest component after scaling: sums over ten billion vectors still fit 64 bits.
LIMIT = 1 << 29

#: Eigenvalues below this part of their sum are noise and can't be scaled to one.
NOISE = 1e-11


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``: the positive pivots of matrix - shift."""
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(left).max(initial=0), np.finfo(float).tiny)
    positive = 0
    for i in range(len(left)):
        pivot = left[i, i] if abs(left[i, i]) > tiny else tiny
        positive += pivot > 0
        left[i + 1:, i + 1:] -= np.outer(left[i + 1:, i], left[i, i + 1:] / pivot)
    return positive


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, n: int, points: int = 8,
                       max_rounds: int = 48) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` eigenvalues between ``low`` and ``high``, falling, with unit eigenvectors as columns.

    Raises an error if they are not found to working precision.
    """
    size, norm = len(matrix), np.abs(matrix).sum(axis=1).max()
    basis = np.random.default_rng(3).standard_normal((size, min(size, n + n // 2 + 4)))
    centre, radius = (low + high) / 2, (high - low) / 2
    before = np.inf
    for turn in range(max_rounds):
        # Gauss-Legendre points of the upper half circle; the lower half gives the conjugates.  Where eigenvalues lie
        # close to the circle, on both sides, more points tell them apart.
        nodes, weights = np.polynomial.legendre.leggauss(points << turn // 8)
        turns = np.exp(0.5j * np.pi * (1 - nodes))
        inside = sum((w / 2 * radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)).real
                     for t, w in zip(turns, weights))
        q, _ = np.linalg.qr(inside)
        values, small = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ small
        wanted = np.flatnonzero((values > low) & (values < high))[::-1]
        rest = np.abs(matrix @ basis[:, wanted] - basis[:, wanted] * values[wanted]).max(initial=0)
        # Residuals fall until rounding stops them.
        if len(wanted) == n and rest <= 1e-12 * norm and rest >= before / 2:
            return values[wanted], basis[:, wanted]
        before = rest
    raise ArithmeticError(f"{len(wanted)} of {n} eigenvalues found between {low} and {high}")


def _gap(matrix: np.ndarray, point: float) -> float:
    """The middle of the gap between eigenvalues where ``point`` lies, or nearly so."""
    n, ends = count_above(matrix, point), []
    for far in (0.0, 16 * point):
        near = point
        for _ in range(12):
            middle = (near + far) / 2
            near, far = (middle, far) if count_above(matrix, middle) == n else (near, middle)
        ends.append(near)
    return sum(ends) / 2


def leading_eigenpairs(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues of a covariance, fewer if the others are noise, and their unit eigenvectors."""
    total = np.trace(matrix)
    if not total > 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    last, high = NOISE * total, 1.001 * np.abs(matrix).sum(axis=1).max()
    # Halve the distance to a place below the n-th eigenvalue; equal eigenvalues stay together.
    ceiling = high
    while count_above(matrix, last) > n and ceiling - last > 1e-14 * high:
        middle = (last + ceiling) / 2
        last, ceiling = (middle, ceiling) if count_above(matrix, middle) >= n else (last, middle)
    # Small eigenvalues get intervals of their own: beside large ones they would hardly stand apart.
    pairs, above, point, wanted = [], 0, high, min(n, count_above(matrix, last))
    while above < wanted:
        point = max(last, point / 4)
        inside = count_above(matrix, point) - above
        if inside:
            low = _gap(matrix, point)
            pairs.append(eigenpairs_between(matrix, low, high, inside))
            above, high, point = above + inside, low, low
    values, vectors = (np.concatenate(x, axis=-1) for x in zip(*pairs))
    return values[:n], vectors[:, :n]


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for the vectors (vec_id, embedding).

    A component c counts as x = floor(scale * c); a number added to every x would change nothing.
    The result has one row for each vector and component, numbered from 1: n is the number of
    vectors, deviation the sum of (n * x - sum of x)^2 over all dimensions (NULL beyond 64 bits),
    whitened the coordinate, explained the component's share of the variance and identity_error
    how far the covariance of whitened is from the identity, measured over all rows.

    Rows without embedding, or with a component that is NULL or not finite, are left
    out; shorter vectors end in zeros.  Directions without variance have no component, so that a
    single vector, or equal ones, give no rows.
    """
    rows = finite_vectors(vectors, "vec_id")
    size = longest(rows)

    def numbers(batch: pa.RecordBatch) -> np.ndarray:
        return whole_numbers(batch, size, scale, LIMIT)

    *sums, n = summed(rows, lambda b: np.append(numbers(b).sum(axis=0), b.num_rows), size + 1).tolist()
    middle = np.array([round(s / n) if n else 0 for s in sums], np.int64)
    rest = np.array([n * int(m) - s for m, s in zip(middle, sums)], np.int64)  # n times what the rounded mean is too high
    shift = rest / max(n, 1)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        centred = (numbers(batch) - middle).astype(np.float64)  # whole numbers: exact while their sums stay under 2^53
        return (centred.T @ centred).reshape(-1)

    covariance = summed(rows, products, size * size, "double").reshape(size, size) / max(n, 1) - np.outer(shift, shift)
    values, axes = leading_eigenpairs(covariance, components)
    explained, axes = values / max(np.trace(covariance), 1e-300), axes / np.sqrt(values)
    k = len(values)

    def coordinates(batch: pa.RecordBatch) -> np.ndarray:
        return (numbers(batch) - middle + shift) @ axes

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        own = coordinates(batch)
        return np.append(own.T @ own, own.sum(axis=0))

    measured = summed(rows, moments, k * k + k, "double") / max(n, 1)
    mean = measured[k * k:]
    error = float(np.abs(measured[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows if k else 0, 1_000):
                batch = whole.slice(start, 1_000)
                away = n * (numbers(batch) - middle) + rest
                deviation = (away * away).sum(axis=1)
                fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
                each = np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                     pa.array(np.full(len(each), n)), pa.array(deviation[each], mask=~fits[each]),
                     pa.array(coordinates(batch).reshape(-1)), pa.array(np.tile(explained, batch.num_rows)),
                     pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                    "identity_error double")

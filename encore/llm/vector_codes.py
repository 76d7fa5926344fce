"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Parts and entries are whole numbers and are compared after a Walsh-Hadamard
transform, which multiplies every squared distance by its size and gathers most
of a part's weight in its first coefficients.  Squared differences are added up
coefficient by coefficient, in the order of their sign changes; an entry is out
as soon as its sum exceeds the distance of an entry already known.  Nothing is
rounded, so codes and errors are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.vectors import finite_vectors, longest, summed, whole_numbers

#: Largest component after scaling: squared distances of 4,096 such components still fit 64 bits.
LIMIT = 1 << 23


def walsh(size: int) -> np.ndarray:
    """Walsh-Hadamard matrix of a power of two, its rows ordered by their sign changes."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < size:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort(np.count_nonzero(np.diff(matrix), axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest of ``entries`` for each of ``parts``; ties go to the first entry."""
    size = 1 << (parts.shape[1] - 1).bit_length()
    transform = walsh(size)[:, :parts.shape[1]].T  # as if zeros were added to parts and entries
    own, known = parts @ transform, entries @ transform
    sums = (own[:, :1] - known[:, 0]) ** 2
    # The entry that is nearest in the first coefficient sets the bar.
    bar = ((own - known[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    rows, left = np.nonzero(sums <= bar[:, None])
    sums = sums[rows, left]
    for i in range(1, size):
        sums += (own[rows, i] - known[left, i]) ** 2
        still = sums <= bar[rows]
        rows, left, sums = rows[still], left[still], sums[still]
    order = np.lexsort((left, sums, rows))
    first = order[np.searchsorted(rows, np.arange(len(parts)))]
    return left[first], sums[first] // size


def _parts(batch: pa.RecordBatch, codebooks: np.ndarray, scale: int) -> np.ndarray:
    """(part, row, component) of a batch of vectors."""
    parts, _, width = codebooks.shape
    return whole_numbers(batch, parts * width, scale, LIMIT).reshape(-1, parts, width).transpose(1, 0, 2)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> np.ndarray:
    """Codebooks (part, entry, component) fitted to all ``vectors`` (vec_id, embedding), starting with the smallest vec_ids.

    A component x counts as floor(scale * x).  Every round assigns each part
    to its nearest entry and moves the entries to their parts' mean, rounded
    down; an entry without parts stays.  Rows without embedding, or with a
    component that is NULL or not finite, take no part.  Vectors that are shorter than
    the longest, or do not divide into ``parts``, end in zeros.  With fewer
    vectors than ``entries`` there are fewer entries, none without vectors.
    """
    rows = finite_vectors(vectors, "vec_id")
    width = -(-longest(rows) // parts) or 1
    first = rows.orderBy(rows["vec_id"].asc_nulls_last(), "v").limit(entries).toArrow().combine_chunks()
    codebooks = np.zeros((parts, first.num_rows, width), np.int64)
    for batch in first.to_batches():
        codebooks = _parts(batch, codebooks, scale)
    if not first.num_rows:
        return codebooks

    for _ in range(rounds):
        def members(batch: pa.RecordBatch, known: np.ndarray = codebooks) -> np.ndarray:
            """For each part and entry, how many parts are nearest to it, and their sum."""
            found = np.zeros((*known.shape[:2], width + 1), np.int64)
            for sums, own, book in zip(found, _parts(batch, known, scale), known):
                np.add.at(sums, nearest_entries(own, book)[0], np.insert(own, 0, 1, axis=1))
            return found.reshape(-1)

        sums = summed(rows, members, codebooks[:, :, 0].size * (width + 1)).reshape(parts, -1, width + 1)
        count = sums[:, :, :1]
        codebooks = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, *keep: str, scale: int = 256) -> DataFrame:
    """(vec_id, ``keep`` columns, codes, error) for the rows of ``vectors`` that have a finite embedding.

    codes has the nearest entry of each part's codebook, and error the squared
    distance between the vector and its entries, in units of 1 / ``scale``.
    """
    rows = finite_vectors(vectors, "vec_id", *keep)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [nearest_entries(own, book) for own, book in zip(_parts(batch, codebooks, scale), codebooks)]
                codes, errors = (np.stack(x, axis=1) for x in zip(*found))
                kept = batch.select(["vec_id", *keep])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(errors.sum(axis=1))],
                    [*kept.schema.names, "codes", "error"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("v").schema]
    return rows.mapInArrow(encode, ", ".join([*fields, "codes array<int>", "error long"]))

"""Vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and v, the embedding, of the rows whose embedding is there and has finite components only."""
    rows = vectors.select(*keep, F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("v").isNotNull() & finite)


def longest(rows: DataFrame) -> int:
    """Components of the longest vector v; 0 without rows."""
    return rows.agg(F.max(F.size("v"))).first()[0] or 0


def whole_numbers(batch: pa.RecordBatch, length: int, scale: int, limit: int) -> np.ndarray:
    """floor(scale * v) for a batch of finite vectors; shorter ones end in zeros.

    Numbers beyond ``limit`` would leave no room for exact sums and raise an error.
    """
    numbers = np.floor(scale * batch["v"].flatten().to_numpy(zero_copy_only=False))
    if np.abs(numbers).max(initial=0) > limit:
        raise ValueError(f"a component beyond {limit / scale:g} is too large for exact sums")
    out = np.zeros((batch.num_rows, length), np.int64)
    out[np.arange(length) < batch["v"].value_lengths().to_numpy()[:, None]] = numbers
    return out


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str = "long") -> np.ndarray:
    """The sum over all batches of ``rows`` of ``part``, an array of ``size`` numbers.

    Each task adds up its own batches; Spark adds the tasks' sums by position.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch) for batch in batches)
        if np.ndim(total):
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["position", "value"])

    sums = rows.mapInArrow(add, f"position long, value {kind}").groupBy("position").agg(F.sum("value")).collect()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for position, value in sums:
        out[position] = value
    return out

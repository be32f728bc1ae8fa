"""Places on a Hilbert curve through the grid of all dimensions of a table of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BITS = 2  # four cells for each dimension


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A column of lists of equal length as rows of numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def curve_keys(cells: np.ndarray, bits: int = BITS) -> list[bytes]:
    """The place on the curve of each row of cell numbers below 2^bits, as bytes that sort
    like the places. Cells next to each other on the curve differ by one in one dimension."""
    x = np.ascontiguousarray(cells.T.astype(np.int64))
    # From the coarsest grid to the finest, turn the axes so that each cell's own curve
    # starts where the one before it ended.
    for level in reversed(range(1, bits)):
        finer = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(upper, finer, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for level in range(1, bits):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    planes = np.stack([(x >> level) & 1 for level in reversed(range(bits))])
    packed = np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def learn_grid(vectors: DataFrame, column: str, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each dimension over all rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, dimensions))
        for batch in batches:
            values = matrix(batch.column(0), dimensions)
            total += np.stack([np.full(dimensions, len(values)), values.sum(axis=0), (values**2).sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dimensions)), *map(pa.array, total)], ["at", "n", "s", "q"])

    summed = vectors.select(column).mapInArrow(sums, "at bigint, n double, s double, q double")
    rows = sorted(summed.groupBy("at").agg(F.sum("n"), F.sum("s"), F.sum("q")).collect())
    n, s, q = np.array([row[1:] for row in rows]).T.reshape(3, -1)
    mean = s / np.maximum(n, 1)
    return mean, np.sqrt(np.maximum(q / np.maximum(n, 1) - mean**2, 1e-12))


def hilbert_key(column: Column | str, mean: np.ndarray, spread: np.ndarray) -> Column:
    """The place of each vector on the curve, as binary; about a quarter of the rows lies
    in each cell of a dimension if it is normally distributed."""
    edges = np.array([-0.6745, 0, 0.6745])

    def keys(vectors: pa.Array) -> pa.Array:
        cells = np.searchsorted(edges, (matrix(vectors, len(mean)) - mean) / spread)
        return pa.array(curve_keys(cells) if len(vectors) else [], pa.binary())

    return arrow_udf(keys, "binary")(column)

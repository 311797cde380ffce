"""Whiten embeddings: uncorrelated components of variance one, from an exact covariance.

Entries become whole numbers.  The scatter matrix comes from their bits: each bit of a dimension, over
many rows, is packed into words, and the ones that two such planes share count what those two bits add
to the product of their dimensions.  All sums are exact, whatever the order they are taken in, so the
result doesn't depend on how rows lie in partitions; only the last step uses floating point.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.vectors import only_usable, usable, whole_numbers

LARGEST = 1 << 40
#: Rows whose bits are packed at a time.
BLOCK = 1 << 13


def shared_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """For non-negative ``values`` (rows, dimensions): how often bits a of i and b of j are both set.

    Returns (2 * bits - 1, dimensions, dimensions) counts by the weight a + b, for i <= j.
    """
    dims = values.shape[1]
    padded = np.zeros((-(-len(values) // 64) * 64, dims), "int64")
    padded[:len(values)] = values
    ones = np.stack([np.ascontiguousarray((padded >> b & 1).T, "uint8") for b in range(bits)], axis=1)
    planes = np.packbits(ones, axis=2).view("uint64")  # (dimensions, bits, words)
    counts = np.zeros((2 * bits - 1, dims, dims), "int64")
    for i in range(dims):
        for a in range(bits):
            both = np.bitwise_count(planes[i:] & planes[i, a]).sum(axis=2, dtype="int64")
            counts[a:a + bits, i, i:] += both.T
    return counts


def cross_products(batches: Iterator[np.ndarray], bits: int, dims: int) -> list[list[int]]:
    """Sums over all rows of the product of each two dimensions (i <= j), as exact whole numbers."""
    counts = np.zeros((2 * bits - 1, dims, dims), "int64")
    for values in batches:
        for at in range(0, len(values), BLOCK):
            counts += shared_bits(values[at:at + BLOCK], bits)
    weights = [1 << w for w in range(len(counts))]
    return [[sum(w * int(c) for w, c in zip(weights, counts[:, i, j])) for j in range(i, dims)] for i in range(dims)]


@dataclass
class Whitening:
    """A fitted transformation.  ``sums`` are those of the shifted entries."""
    n: int
    scale: int
    shift: np.ndarray
    sums: np.ndarray
    axes: np.ndarray  # (dimensions, components), unit length
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, shifted: np.ndarray) -> np.ndarray:
        return shifted - self.sums.astype("float64") / self.n

    def whiten(self, shifted: np.ndarray) -> np.ndarray:
        return self.centred(shifted) @ self.axes / np.sqrt(self.variances)

    def deviations(self, shifted: np.ndarray) -> list[Decimal]:
        """Sum over dimensions of (n * x - sum) squared, exact."""
        # Expanded, so that big numbers appear once per row and not once per entry.
        total = sum(int(s) ** 2 for s in self.sums)
        dims, top = len(self.sums), int(shifted.max(initial=0))
        exact = "int64" if dims * top * max(top, int(self.sums.max(initial=0))) < 1 << 63 else "object"
        x = shifted.astype(exact)
        squares, mixed = (x * x).sum(axis=1), (x * self.sums.astype(exact)).sum(axis=1)
        return [Decimal(self.n * self.n * int(q) - 2 * self.n * int(m) + total) for q, m in zip(squares, mixed)]


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 8, scale: int = 1024) -> Whitening | None:
    """Fit on every usable vector of ``rows``; None if there is none.

    Entries count as floor(``scale`` * entry).  Components come by falling variance.  Directions in which
    the vectors don't vary have no whitened form and are left out, so equal vectors give no component.
    """
    vectors = only_usable(rows, vector)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole_numbers(batch.column(0), scale, LARGEST)
            if len(x):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(x.shape[1])), pa.array(np.full(x.shape[1], len(x))), pa.array(x.sum(axis=0)),
                     pa.array(x.min(axis=0)), pa.array(x.max(axis=0))], ["dim", "n", "total", "low", "high"])

    facts = (vectors.mapInArrow(ranges, "dim long, n long, total long, low long, high long").groupBy("dim")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"),
                  F.max("high").alias("high")).orderBy("dim").collect())  # one row per dimension
    if not facts:
        return None
    n, dims = facts[0].n, len(facts)
    if any(f.n != n for f in facts):
        raise ValueError("vectors differ in length")
    shift = np.array([f.low for f in facts])
    sums = np.array([f.total - n * f.low for f in facts], "object")
    bits = max(max((f.high - f.low).bit_length() for f in facts), 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = cross_products((whole_numbers(b.column(0), scale, LARGEST) - shift for b in batches), bits, dims)
        i, j, total = zip(*[(i, i + k, Decimal(p)) for i, row in enumerate(found) for k, p in enumerate(row)])
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total, pa.decimal128(38, 0))],
                                         ["i", "j", "total"])

    scatter = np.zeros((dims, dims))
    for r in (vectors.mapInArrow(products, "i long, j long, total decimal(38,0)").groupBy("i", "j")
              .agg(F.sum("total").alias("total")).collect()):  # one row per two dimensions
        centred = n * int(r.total) - sums[r.i] * sums[r.j]
        scatter[r.i, r.j] = scatter[r.j, r.i] = centred / (n * n)
    variances, axes = np.linalg.eigh(scatter)
    trace = scatter.trace()
    order = [k for k in np.argsort(-variances) if variances[k] > 1e-12 * trace][:components]
    variances, axes = variances[order], axes[:, order]
    # Whitening is linear, so the covariance of its results follows from that of the vectors.
    whitened = axes.T @ scatter @ axes / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(whitened - np.eye(len(order))).max(initial=0))
    return Whitening(n, scale, shift, sums, axes, variances, variances / trace, error)


def whiten(rows: DataFrame, fitted: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number per component) and ``deviation`` to every row with a usable vector.

    ``deviation`` is the exact sum over dimensions of (n * x - sum of all x) squared.  Rows whose vector is
    null or has null or non-finite entries are left out.  Repeated rows stay, and input columns
    named like a result column are replaced.  Vectors of different lengths stop the job.
    """
    def apply(vectors: pd.Series) -> pd.DataFrame:
        shifted = whole_numbers(list(vectors), fitted.scale, LARGEST) - fitted.shift
        return pd.DataFrame({"whitened": list(fitted.whiten(shifted)), "deviation": fitted.deviations(shifted)})

    kept = rows.where(usable(vector)).drop("whitened", "deviation")
    if fitted is None:
        return kept.withColumns({"whitened": F.lit(None).cast("array<double>"),
                                 "deviation": F.lit(None).cast("decimal(38,0)")}).limit(0)
    applied = F.pandas_udf(apply, "whitened array<double>, deviation decimal(38,0)")
    return kept.select("*", applied(vector).alias("_w")).select(*kept.columns, "_w.whitened", "_w.deviation")

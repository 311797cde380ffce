"""Embedding vectors as matrices: what the vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and has only finite entries."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def whole_numbers(vectors: list | pa.Array, scale: int, largest: int) -> np.ndarray:
    """Every entry times ``scale``, rounded down; one row per vector.

    Vectors of different lengths and entries beyond ``largest`` after scaling raise ``ValueError``.
    """
    if isinstance(vectors, pa.Array):
        sizes = set(vectors.value_lengths().to_pylist())
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        sizes = {len(v) for v in vectors}
        flat = np.concatenate(vectors) if len(vectors) else np.empty(0)
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sorted(sizes)}")
    scaled = np.floor(flat.astype("float64") * scale)
    if scaled.size and np.abs(scaled).max() > largest:
        raise ValueError(f"a vector has an entry beyond {largest / scale}")
    return scaled.astype("int64").reshape(len(vectors), max(sizes, default=0))


def only_usable(rows: DataFrame, vector: str) -> DataFrame:
    """The vectors of ``rows`` that take part, alone."""
    return rows.where(usable(vector)).select(F.col(vector).alias("vector"))

"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by an equal-average search.  Entries are sorted by the sum of their
components.  Two vectors whose sums differ by g lie at least g * g / dimensions apart (squared), so the
search starts at a part's own sum, looks further up and down, and ends where that bound
exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.vectors import only_usable, usable, whole_numbers

#: Largest scaled entry; squared distances of vectors with up to 256 such entries fit a long.
LARGEST = 1 << 26


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of every part's nearest entry; of equally near ones the first."""
    size = parts.shape[1]
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, wanted = sums[order], parts.sum(axis=1)
    above = np.searchsorted(sums, wanted)
    best = np.full(len(parts), np.iinfo("int64").max // max(size, 1))
    found = np.full(len(parts), len(entries))
    searching = {1: np.arange(len(parts)), -1: np.arange(len(parts))}
    for step in range(len(entries)):
        for way, rows in searching.items():
            at = above[rows] + step if way == 1 else above[rows] - 1 - step
            inside = (at >= 0) & (at < len(entries))
            rows, at = rows[inside], at[inside]
            near = (sums[at] - wanted[rows]) ** 2 <= size * best[rows]
            rows, entry = rows[near], order[at[near]]
            distance = ((parts[rows] - entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], entry[better]
            searching[way] = rows
    return found, best


class Codebooks:
    """One codebook per part: an array of (parts, entries, components of a part)."""

    def __init__(self, entries: np.ndarray, scale: int):
        self.entries, self.scale = entries, scale

    def parts_of(self, vectors: list | pa.Array) -> np.ndarray:
        whole = whole_numbers(vectors, self.scale, LARGEST)
        parts, _, size = self.entries.shape
        if whole.shape[1] != parts * size and len(whole):
            raise ValueError(f"vectors have {whole.shape[1]} entries, the codebooks {parts * size}")
        return whole.reshape(-1, parts, size)

    def assign(self, vectors: list | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers (vectors, parts) and summed squared distances."""
        cut = self.parts_of(vectors)
        found = [nearest_entries(cut[:, p], book) for p, book in enumerate(self.entries)]
        return np.stack([f for f, _ in found], axis=1), sum(d for _, d in found)

    def sha256(self) -> str:
        """Digest of all entries' components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _first_entries(rows: DataFrame, key: str, vector: str, parts: int, entries: int, scale: int) -> Codebooks | None:
    first = rows.where(usable(vector)).orderBy(key, vector).limit(entries).select(vector).collect()
    if not first:
        return None
    whole = whole_numbers([r[0] for r in first], scale, LARGEST)
    if whole.shape[1] % parts or not whole.shape[1]:
        raise ValueError(f"vectors of {whole.shape[1]} entries can't be cut into {parts} equal parts")
    return Codebooks(whole.reshape(len(first), parts, -1).swapaxes(0, 1), scale)


def _refined(rows: DataFrame, vector: str, books: Codebooks) -> Codebooks:
    """Every entry replaced by the mean, rounded down, of the parts nearest to it."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books.entries), np.zeros(books.entries.shape[:2], "int64")
        for batch in batches:
            cut, (codes, _) = books.parts_of(batch.column(0)), books.assign(batch.column(0))
            for p in range(cut.shape[1]):
                np.add.at(sums[p], codes[:, p], cut[:, p])
                counts[p] += np.bincount(codes[:, p], minlength=counts.shape[1])
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(place), pa.array(counts[part, entry]),
             pa.array(sums[part, entry, place])], ["part", "entry", "place", "n", "total"])

    summed = (only_usable(rows, vector).mapInArrow(totals, "part long, entry long, place long, n long, total long")
              .groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    refined = books.entries.copy()
    for r in summed.collect():  # at most one row per component of a codebook
        refined[r.part, r.entry, r.place] = r.total // r.n
    return Codebooks(refined, books.scale)


def train_codebooks(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks | None:
    """Codebooks for ``vector``, refined over all vectors in each round; None without any usable vector.

    They start as the parts of the vectors with the smallest keys.  Entries are whole numbers: vector
    components times ``scale``, rounded down.  An entry that is nearest to no part stays as it was.
    """
    books = _first_entries(rows, key, vector, parts, entries, scale)
    for _ in range(rounds if books else 0):
        books = _refined(rows, vector, books)
    return books


def encode(rows: DataFrame, books: Codebooks | None, vector: str = "embedding") -> DataFrame:
    """Add ``code`` (two hex digits per part) and ``error`` (squared distance to the coded vector).

    Rows whose vector is null or has null or non-finite components are left out.  Repeated rows
    stay, and input columns named like a result column are replaced.  Vectors of another length than
    the codebooks', or with a component beyond 2**26 after scaling, stop the job.
    """
    def codes(vectors: pd.Series) -> pd.DataFrame:
        numbers, errors = books.assign(list(vectors))
        text = numbers.astype("uint8").tobytes().hex()
        width = 2 * numbers.shape[1]
        return pd.DataFrame({"code": [text[i:i + width] for i in range(0, len(text), width)], "error": errors})

    if books and books.entries.shape[1] > 256:
        raise ValueError("two hex digits hold no more than 256 entries")
    kept = rows.where(usable(vector)).drop("code", "error")
    if not books:
        return kept.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")}).limit(0)
    coded = F.pandas_udf(codes, "code string, error long")
    return kept.select("*", coded(vector).alias("_coded")).select(*kept.columns, "_coded.code", "_coded.error")

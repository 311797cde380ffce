"""Pack tokenized documents into sequences of one length with little padding.

Full sequences are cut off long documents.  What is left of each document is sized in units
of a few tokens.  A histogram of these sizes goes to the driver, where a cutting-stock plan
finds patterns of sizes that fill a sequence.  A document's place follows from its size and its
rank among all documents of that size, so no text and no token is shuffled.  Sizes that the
patterns leave over are laid end to end and cut where a sequence ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.cutting_stock import rounded_plan
from matchlens.llm.token_files import id_encoder
from matchlens.llm.tokens import Vocabulary

#: Tokens per unit of size.
UNIT = 4
#: Rows of (partition, size) offsets, about 50 bytes each, up to which they are sent to every executor.
BROADCAST_OFFSETS = 1_000_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, place long"


class Places:
    """Where each rank of each size goes: a run of ranks fills one pattern, or the stream of leftovers."""

    def __init__(self, counts: dict[int, int], length: int, first_sequence: int):
        self.units = length // UNIT
        sizes = np.array(sorted(counts), np.int64)
        plan, left = rounded_plan(sizes, np.array([counts[s] for s in sizes.tolist()], np.int64), self.units)
        rank, sequence, runs = np.zeros(len(sizes), np.int64), first_sequence, []
        for pattern, uses in plan:
            place = 0
            for i in np.flatnonzero(pattern):
                runs.append((sizes[i], rank[i], sequence, pattern[i], place))
                rank[i] += uses * pattern[i]
                place += pattern[i] * sizes[i]
            sequence += uses
        stream = 0
        for i in np.flatnonzero(left):
            runs.append((sizes[i], rank[i], sequence, 0, stream))
            stream += left[i] * sizes[i]
        runs.sort(key=lambda r: (r[0], r[1]))
        self.size, self.rank, self.sequence, self.each, self.place = (
            np.array(c, np.int64) for c in (zip(*runs) if runs else [[]] * 5))
        self.key = (self.size << 48) + self.rank

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and first unit of the documents' rests; one may reach into the next sequence."""
        run = np.searchsorted(self.key, (size << 48) + rank, "right") - 1
        nth, each = rank - self.rank[run], self.each[run]
        streamed = self.place[run] + nth * size
        in_pattern = self.place[run] + nth % np.maximum(each, 1) * size
        return (self.sequence[run] + np.where(each > 0, nth // np.maximum(each, 1), streamed // self.units),
                np.where(each > 0, in_pattern, streamed % self.units))


def _ranked(length: int, width: str):
    """Number the documents of each partition among those of equal size, and their full sequences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, full = TaskContext.get().partitionId(), np.zeros(length // UNIT + 1, np.int64), 0
        for batch in batches:
            tokens = np.array([len(x.as_py()) for x in batch["ids"]], np.int64) // np.dtype(width).itemsize
            size, rank = -(-(tokens % length) // UNIT), np.empty(len(tokens), np.int64)
            for i, s in enumerate(size.tolist()):
                rank[i] = seen[s]
                seen[s] += 1
            fulls = tokens // length
            before = full + np.cumsum(fulls) - fulls
            full += int(fulls.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["ids"], *map(pa.array, (np.full(len(size), part), size, rank, fulls, before))],
                ["doc_id", "ids", "part", "size", "rank", "fulls", "fulls_before"])
    return run


def pack(docs: DataFrame, vocabulary_path: str, end_id: int, folder: str, length: int = 2048,
         width: str = "<u2") -> DataFrame:
    """One row per piece of a document: where it starts, its length and checksum, and its place in a sequence.

    Every text is encoded whole and followed by ``end_id``; a null text is empty.  Each token
    lies in exactly one piece, the pieces of a sequence follow each other from ``offset`` 0
    without gaps, and no sequence holds more than ``length`` tokens, a power of two.  ``docs``
    has ``doc_id`` (a whole number) and ``text``; other columns don't matter, repeated rows are
    packed as often as they come.  The encoded documents are kept in the new folder ``folder``.
    """
    spark = docs.sparkSession
    encode, rank = id_encoder(Vocabulary(spark, vocabulary_path), end_id, width), _ranked(length, width)
    # In one step, so that a task has one Python process and an executor no more token caches than cores.
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(lambda batches: rank(encode(batches)), "doc_id long, ids binary, part long, size long, rank long, "
                                                        "fulls long, fulls_before long")
     .write.option("compression", "zstd").parquet(folder))
    staged = spark.read.parquet(folder)
    counts = staged.groupBy("part", "size").agg(F.count("*").alias("n"), F.sum("fulls").alias("fulls"))
    by_size = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    fulls = counts.agg(F.sum("fulls")).first()[0] or 0
    by_size.pop(0, None)
    places = spark.sparkContext.broadcast(Places(by_size, length, int(fulls)))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the encoded documents.
    first_full = (counts.groupBy("part").agg(F.sum("fulls").alias("fulls"))
                  .select("part", F.coalesce(F.sum("fulls").over(earlier), F.lit(0)).alias("first_full")))
    first_rank = F.coalesce(F.sum("n").over(
        Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("part", "size", first_rank.alias("first_rank")).join(first_full, "part")
    offsets = F.broadcast(offsets) if counts.count() <= BROADCAST_OFFSETS else offsets

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = length // UNIT
        for batch in batches:
            size, rank = batch["size"].to_numpy(), batch["rank"].to_numpy()
            sequence, place = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            rests = size > 0
            if rests.any():
                sequence[rests], place[rests] = places.value.find(size[rests], rank[rests])
            out: list[tuple] = []
            for doc, coded, full, first, seq, at in zip(*(batch[c].to_pylist() for c in ("doc_id", "ids", "fulls",
                                                                                         "first_full")),
                                                        sequence.tolist(), place.tolist()):
                ids = np.frombuffer(coded, width).astype("<u4")
                room = (units - at) * UNIT
                pieces = [(k * length, length, first + k, 0) for k in range(full)]
                begin, rest = full * length, len(ids) - full * length
                if rest:
                    pieces.append((begin, min(rest, room), seq, at))
                if rest > room:
                    pieces.append((begin + room, rest - room, seq + 1, 0))
                out += [(doc, a, n, zlib.crc32(ids[a:a + n].tobytes()), len(ids), s, p) for a, n, s, p in pieces]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 7)],
                                             [c.split()[0] for c in PIECES.split(", ")])

    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (staged.join(offsets, ["part", "size"])
            .select("doc_id", "ids", "size", (F.col("rank") + F.col("first_rank")).alias("rank"), "fulls",
                    (F.col("fulls_before") + F.col("first_full")).alias("first_full"))
            .mapInArrow(cut, PIECES)
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .drop("place"))

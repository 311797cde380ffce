"""Token files: ids ranked by frequency, in one to four bytes each, control bytes kept apart.

A token file is a Parquet dataset with one row per document, in ascending order of the ids of
the documents within and across its shards:

* ``shard``, ``doc_id``, ``n_tokens`` and ``start_in_shard`` (tokens of the shard before the document);
* ``control``: two bits per token, four tokens per byte from the low bits up, for the number of
  its bytes less one;
* ``data``: the bytes of the tokens' frequency ranks, low byte first.

Each document is filled up to a multiple of four tokens with rank 0.  ``ranks`` beside the
shards lists which id each rank stands for; the most frequent id has rank 0, so that common
tokens take one byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.tokens import Vocabulary

#: For every control byte, which of the four bytes of each of its four tokens are stored.
STORED = (np.arange(4) <= ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)[..., None]).reshape(256, 16)


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control and data bytes of ranks, whose number is a multiple of four."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control, ranks.astype("<u4").view(np.uint8)[STORED[control].ravel()]


def decode_ranks(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The inverse of ``encode_ranks``."""
    out = np.zeros(16 * len(control), np.uint8)
    out[STORED[control].ravel()] = data
    return out.view("<u4")


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each row starts in them (with the end)."""
    large = column.cast(pa.large_binary())
    offsets = np.frombuffer(large.buffers()[1], np.int64)[large.offset:large.offset + len(large) + 1]
    data = np.frombuffer(large.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _rows(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column from its bytes and row starts."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def id_encoder(vocabulary: Vocabulary, end_id: int, width: str) -> Callable[[Iterator[pa.RecordBatch]],
                                                                           Iterator[pa.RecordBatch]]:
    """From batches of ``doc_id`` and ``text`` to ``doc_id`` and ``ids``, the end id included, as integers of numpy
    type ``width``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.get()
        for batch in batches:
            ids = [np.frombuffer(encoder.ids(t.as_py()) + end, "<u4").astype(width).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return run


def frequency_ranks(tokens: DataFrame, width: str) -> np.ndarray:
    """The ids met in all documents, the most frequent first (of equally frequent ones the smaller)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_binary(batch["ids"])[0].view(width))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    # One histogram, as long as the vocabulary, leaves each of a fixed number of tasks.
    tasks = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (tokens.select("ids").coalesce(tasks).mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id"))
    return np.array([row.id for row in counts.collect()], "<u4")


def write_token_files(docs: DataFrame, vocabulary_path: str, end_id: int, folder: str,
                      width: str = "<u2") -> None:
    """Encode every whole text and write its token file to the new folder ``folder``.

    ``docs`` has ``doc_id`` (a whole number) and ``text``; other columns don't matter.  A null
    text is empty and has the end id only.  Repeated rows are written as often as they come, and
    null ids come first.  ``width`` is the numpy type that holds every id of the vocabulary.
    """
    spark = docs.sparkSession
    staged = f"{folder}/staged"
    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(id_encoder(Vocabulary(spark, vocabulary_path), end_id, width), "doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(staged))
    tokens = spark.read.parquet(staged)
    ids = frequency_ranks(tokens, width)
    spark.createDataFrame(pa.table({"rank": np.arange(len(ids)), "id": ids.astype(np.int64)}),
                          "rank long, id long").coalesce(1).write.parquet(f"{folder}/ranks")
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, "<u4")
    rank_of[ids] = np.arange(len(ids))
    ranks = spark.sparkContext.broadcast(rank_of)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            data, starts = _binary(batch["ids"])
            found = ranks.value[data.view(width)]
            size = np.diff(starts) // np.dtype(width).itemsize
            place = np.cumsum(size) - size
            groups = np.concatenate([[0], np.cumsum((size + 3) // 4)])
            filled = np.zeros(4 * groups[-1], "<u4")
            filled[np.arange(len(found)) + np.repeat(4 * groups[:-1] - place, size)] = found
            control, stored = encode_ranks(filled)
            bytes_before = np.concatenate([[0], np.cumsum(STORED.sum(1)[control])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(size), shard, np.int32)), pa.array(before + place), batch["doc_id"],
                 pa.array(size.astype(np.int64)), _rows(control, groups), _rows(stored, bytes_before[groups])],
                ["shard", "start_in_shard", "doc_id", "n_tokens", "control", "data"])
            before += int(size.sum())

    # Finding the ranges reads the rows once more, so it comes before the encoding.
    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "shard int, start_in_shard long, doc_id long, n_tokens long, control binary, data binary")
     .write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token file: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit integers)."""
    ids = np.array([r.id for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], "<u4")
    id_of = spark.sparkContext.broadcast(ids)
    shards = spark.read.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard.
    starts = (shards.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            control, groups = _binary(batch["control"])
            found = id_of.value[decode_ranks(control, _binary(batch["data"])[0])]
            size = batch["n_tokens"].to_numpy()
            ids = [found[a:a + n].tobytes() for a, n in zip((4 * groups[:-1]).tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"],
                                              pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return (shards.join(F.broadcast(starts), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "control",
                    "data")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))

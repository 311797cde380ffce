"""Group documents whose sets of word shingles overlap almost wholly.

The elements of each set are hashed into as many groups as two linked sets can have
differences, and a few more, so that linked sets agree on some whole group.  Documents meet on
the digests of these groups.  Where many meet, an R-tree over the numbers of elements per group
bounds the overlap of any two (``count_tree``), and pairs that pass are compared element by
element.  Equal sets are collapsed first, and pairs already connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.components import connected_components
from matchlens.llm.count_tree import CountTree, may_link, most_shared
from matchlens.llm.shingles import mix, shingle_sets
from matchlens.sources.workspace import shuffles_dropped

#: Groups whose counts are a document's point.
POINT_GROUPS = 256
#: Documents of one meeting that are compared in one piece of work.
MEETING_BLOCK = 2048
#: Tasks that share the meetings of one large family of near copies.
FAMILY_SHARES = 16
#: Up to this number (16 bytes each) document ids are sent to every executor.
BROADCAST_IDS = 2_000_000
#: Documents whose digests a task holds at once.
SKETCHED_AT_ONCE = 1000


class Levels:
    """Ranges of set sizes, such that linked sets lie in the same range or in neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.starts, self.groups, self.spare = percent, [1, 2], [], []
        self.edges: dict[int, np.ndarray] = {}

    def of(self, size: int) -> int:
        while self.starts[-1] <= size:
            largest = self.starts[-1] - 1
            self.starts.append(max(self.starts[-1] + 1, largest * 100 // self.percent + 1))
        while len(self.groups) < len(self.starts) - 1:
            level = len(self.groups)
            differences = (self.starts[level + 1] - 1) * (100 - self.percent) // self.percent
            spare = 1
            for _ in range(20):  # as many spare groups as a set of this range usually leaves empty, or more
                groups = differences + 1 + spare
                empty = groups * np.exp(-self.starts[level] / groups)
                spare = max(spare, int(np.ceil(empty + 2 * np.sqrt(empty))))
            self.groups.append(differences + 1 + spare if differences else 0)
            self.spare.append(spare)
        return int(np.searchsorted(self.starts, size, "right")) - 1

    def bounds(self, groups: int) -> np.ndarray:
        """Where each of so many equal ranges of hashes starts, but for the first."""
        if groups not in self.edges:
            self.edges[groups] = (np.arange(1, groups, dtype=np.float64) * (2.0 ** 64 / groups)).astype(np.uint64)
        return self.edges[groups]

    def digests(self, elements: np.ndarray) -> np.ndarray:
        """One digest for every group of the sorted set, for its own range of sizes and the one below.

        Two linked sets agree on more groups than are spare.  A set with no more empty groups than
        that agrees on one that is not empty, so only sets with more of them need digests of those.
        """
        if not len(elements):
            return np.empty(0, np.uint64)
        own, out = self.of(len(elements)), []
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(elements), dtype=np.uint64)])
        for level in (own, own - 1):
            groups = self.groups[level] if level >= 0 else 0
            if groups:
                cuts = np.concatenate([[0], np.searchsorted(elements, self.bounds(groups)), [len(elements)]])
                filled = np.diff(cuts) > 0
                content = sums[cuts[1:]] - sums[cuts[:-1]]
                keys = mix(content + np.uint64(level << 40) + np.arange(groups, dtype=np.uint64))
                out.append(keys if groups - filled.sum() > self.spare[level] else keys[filled])
        return np.concatenate(out) if out else np.empty(0, np.uint64)


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document the number of its shingles, a digest of the set, its point and the digests of its groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, places = Levels(percent), Levels(percent).bounds(POINT_GROUPS)
        for batch in (b.slice(i, SKETCHED_AT_ONCE) for b in batches for i in range(0, len(b), SKETCHED_AT_ONCE)):
            n, digest, point, groups = [], [], [], []
            for s in shingle_sets(batch["text"], words):
                n.append(len(s))
                digest.append(xxhash.xxh3_128_digest(s.tobytes()))
                counts = np.diff(np.searchsorted(s, places), prepend=0, append=len(s))
                small = np.minimum(counts, 255).astype("u1")
                point.append(small.tobytes() + int(len(s) - small.sum(dtype=np.int64)).to_bytes(8, "little"))
                groups.append(levels.digests(s).view(np.int64))
            ends = np.cumsum([0, *map(len, groups)]).astype(np.int32)
            keys = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *groups])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(digest, pa.binary()),
                                              pa.array(point, pa.binary()), keys],
                                             ["doc_id", "n_shingles", "digest", "point", "groups"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, point binary, groups array<long>")


def _points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts per group, one byte each, and what they leave out."""
    rows = np.frombuffer(b"".join(column.to_pylist()), [("counts", "u1", POINT_GROUPS), ("excess", "<i8")])
    return rows["counts"], rows["excess"]


def _within_reach(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs whose counts per group allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, more), (right, other_more) = _points(batch["left"]), _points(batch["right"])
            sizes = left.sum(1, dtype=np.int64) + more, right.sum(1, dtype=np.int64) + other_more
            keep = may_link(most_shared(left, right, more, other_more), *sizes, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (pairs.join(known.select(F.col("doc_id").alias("a"), F.col("point").alias("left")), "a")
            .join(known.select(F.col("doc_id").alias("b"), F.col("point").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(run, "a long, b long").distinct())


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that are linked, compared element by element; only their documents are read again."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = pa.array([s.tobytes() for s in shingle_sets(batch["text"], words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], elements], ["doc_id", "elements"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    ids = F.broadcast(ids) if pairs.count() <= BROADCAST_IDS else ids
    found = (docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
             .mapInArrow(sets, "doc_id long, elements binary"))
    return (pairs.join(found.select(F.col("doc_id").alias("a"), F.col("elements").alias("left")), "a")
            .join(found.select(F.col("doc_id").alias("b"), F.col("elements").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long").distinct().checkpoint())


def _across(meetings: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents that meet, lie in different components and may be linked.

    ``meetings`` has ``key``, ``doc_id``, ``component``, ``members`` and ``first``, the smallest member.  Large
    meetings are split into blocks, and every two blocks of a meeting are a piece of work of their own.
    Pieces with the same smallest member mostly hold the same pairs, so they follow each other in a few tasks.
    """
    blocks = F.ceil(F.col("members") / MEETING_BLOCK)
    block = F.pmod(F.xxhash64("doc_id"), blocks)
    pieces = (meetings.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumn("near", F.xxhash64("first", F.pmod(F.xxhash64("key"), F.lit(FAMILY_SHARES)),
                                             F.least("block", "other"), F.greatest("block", "other")))
              .withColumn("piece", F.xxhash64("key", "near"))
              .join(known.select("doc_id", "point"), "doc_id")
              .select("near", "piece", "doc_id", "component", "block", (F.col("block") == F.col("other")).alias("alone"),
                      "point"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            held = [b for b in (rest, batch) if b is not None and len(b)]
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            piece = table["piece"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(piece[1:] != piece[:-1]) + 1])
            stop = len(piece) if batch is None else int(starts[-1])
            rest = table.slice(stop).to_batches()[0] if stop < len(piece) else None
            doc, component, own, alone = (table[c].to_numpy() for c in ("doc_id", "component", "block", "alone"))
            points, excess = _points(table["point"])
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(piece)]):
                if a >= stop or (component[a:b] == component[a]).all():
                    continue
                # One of any two documents in different components lies outside the largest one.
                numbers = np.unique(component[a:b], return_inverse=True)[1]
                outside = np.flatnonzero(numbers != np.bincount(numbers).argmax())
                for row, other in CountTree(points[a:b], excess[a:b], percent).near(outside):
                    i, j = row + a, other + a
                    keep = (component[i] != component[j]) & (alone[i] | (own[i] != own[j]))
                    i, j = doc[i[keep]], doc[j[keep]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(i, j)), pa.array(np.maximum(i, j))], ["a", "b"])

    return (pieces.repartition("near").sortWithinPartitions("near", "piece").mapInArrow(search, "a long, b long").distinct())


def _totals(rows: DataFrame, condition: str, *totals: Column) -> DataFrame:
    """Totals of every ``key`` that meet the condition, aggregated before the shuffle."""
    return rows.groupBy("key").agg(*totals).where(condition)


def sized(rows: DataFrame) -> DataFrame:
    """Written ``rows``, to be sent to every executor if they are few; then the other side of a join stays in place."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows


def _different_meetings(meetings: DataFrame) -> DataFrame:
    """One of all meetings with the same members.  Near copies meet on many keys, and each time they are the same pairs."""
    member = F.xxhash64("doc_id")
    met = meetings.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(member).alias("x"),
                                      F.sum(member.cast("decimal(20,0)")).alias("s"))
    return meetings.join(sized(met.groupBy("n", "x", "s").agg(F.min("key").alias("key")).select("key")), "key", "left_semi")


def near_copies(docs: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words) and ``component_id``.

    Two documents are linked when the Jaccard similarity of their sets is ``percent`` per cent or
    more; the component is the smallest id reachable over links, the document's own included.
    A-Z count as a-z.  A text with fewer words than a run is one run; a null or blank text has none
    and is linked with nothing.  Rows with the same id count as one document in links and come
    out as often as they come in; rows with a null id are not linked.  ``docs`` has ``doc_id`` (a
    whole number) and ``text``; other columns don't matter.  ``folder``, a new one that all
    executors reach, takes intermediate tables; ``spark.checkpoint.dir`` must be set.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with shuffles_dropped(docs.sparkSession):
        known, groups = _grouped(docs, folder, words, percent)
    return (known.join(groups, known["doc_id"] == groups["id"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _grouped(docs: DataFrame, folder: str, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sketches, and the component of every document that is linked."""
    spark = docs.sparkSession
    sketches(docs, words, percent).write.parquet(f"{folder}/sketches")
    known = spark.read.parquet(f"{folder}/sketches")
    linkable = known.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    copies = linkable.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = (linkable.select("doc_id", "digest").join(copies.drop("n"), "digest")
             .where("doc_id != first").select("doc_id", "first").distinct().checkpoint())

    keys = (linkable.select("doc_id", "groups").join(sized(later.select("doc_id")), "doc_id", "left_anti")
            .select("doc_id", F.explode("groups").alias("key")))
    shared = _totals(keys, "members > 1", F.count("*").alias("members"), F.min("doc_id").alias("first"))
    keys.join(sized(shared), "key").write.parquet(f"{folder}/all-meetings")
    _different_meetings(spark.read.parquet(f"{folder}/all-meetings")).write.parquet(f"{folder}/meetings")
    meetings = spark.read.parquet(f"{folder}/meetings")

    near_first = meetings.where("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    links = _linked(_within_reach(near_first.distinct(), known, percent), docs, words, percent)
    links = links.unionByName(later.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    groups = connected_components(links)

    placed = (meetings.join(groups, meetings["doc_id"] == groups["id"], "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    several = _totals(placed, "least != most", F.min("component").alias("least"), F.max("component").alias("most"))
    more = _linked(_across(placed.join(several, "key"), known, percent), docs, words, percent)
    return known, connected_components(links.unionByName(more)) if more.count() else groups

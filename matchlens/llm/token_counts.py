"""Count the tokens of whole texts where the texts lie, without moving any words.

Two tiers answer for a word: a compact table of frequent words and their token numbers,
sent to every executor, and each worker's own cache, filled by encoding the words the table
lacks.  Both only save work; the counts are those of the library on the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.tokens import Remembered, Vocabulary

#: Spaces and the word after them; the library writes a space as U+2581.
PIECE = re.compile(" *[^ ]+| +")
SPACE_MARK = "▁"
#: Different words that a task counts before it passes their numbers on.
COUNTED_AT_ONCE = 300_000


def pieces_of(text: str) -> list[str]:
    """The parts of a text whose tokens do not depend on each other, each with its leading spaces."""
    return PIECE.findall(" " + text.replace(SPACE_MARK, " "))


class PieceCounter:
    """Numbers of tokens of a ``sentencepiece`` model, without begin and end tokens."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model, self.frequent = SentencePieceProcessor(model_proto=model), {}
        self.counts = Remembered(self._count)

    def _count(self, piece: str) -> int:
        # The library puts one space before any text but an empty one.
        known = self.frequent.get(piece)
        return known or (len(self.model.encode(piece[1:])) if len(piece) > 1 else 1)

    def count(self, text: str | None) -> int:
        return sum(map(self.counts.__getitem__, pieces_of(text))) if text else 0


def frequent_lengths(docs: DataFrame, model: Vocabulary, words: int) -> dict[str, int]:
    """Token numbers of the ``words`` most frequent words of all documents."""
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(pieces_of(text))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield pd.DataFrame(counts.items(), columns=["piece", "seen"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["piece", "seen"])

    def lengths(pieces: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = model.get()._count
        for batch in pieces:
            yield batch.map(count).astype("int64")

    top = (docs.where(F.col("text").isNotNull()).select("text").mapInPandas(seen, "piece string, seen long")
           .groupBy("piece").agg(F.sum("seen").alias("seen")).where("seen > 1")
           .orderBy(F.desc("seen"), "piece").limit(words))
    return {r.piece: r.tokens for r in top.select("piece", F.pandas_udf(lengths, "long")("piece").alias("tokens")).collect()}


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, frequent_words: int = 20_000) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to every document.

    ``model_path`` names a ``sentencepiece`` model that does not normalise texts.  Special strings
    inside texts count as the library counts them by default, as ordinary text.  A null text is
    empty and has no tokens.  Repeated rows stay; input columns named like a result column are
    replaced.  ``frequent_words`` is the size of the table of frequent words, which are counted over all documents.
    """
    spark = docs.sparkSession
    model = Vocabulary(spark, model_path, PieceCounter)
    frequent = spark.sparkContext.broadcast(frequent_lengths(docs, model, frequent_words))

    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = model.get()
        counter.frequent = frequent.value
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    tokens = F.pandas_udf(counts, "long")
    others = [c for c in docs.columns if c not in ("n_bytes", "n_tokens", "over_limit")]
    return (docs.select(*others, F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                        tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

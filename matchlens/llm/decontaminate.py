"""Find documents that contain passages of a test set, by spaced-seed hashing.

A seed is a fixed mask over a run of words; hashing only the words at its marked places
finds passages in which the words between them were replaced.  Document windows and test
windows meet on these hashes.  Every hit fixes how a test item lies on the document, and it
counts only if some stretch of the item agrees there in enough words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Word places that each mask compares.  However one word of nine or two of ten to thirteen are replaced, some mask
#: lies on a place where it compares none of them; no four masks of six words do that.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 5, 6), (0, 1, 3, 4, 6, 7), (0, 1, 2, 6, 7, 8), (0, 1, 3, 6, 8, 9))
#: Items with fewer words are too short to allow replaced words.
LEAST_CHANGED_WORDS = 9
#: Test windows up to this number (about 50 bytes each in memory) are sent to every executor.
BROADCAST_WINDOWS = 2_000_000


def lower_words(text: Column) -> Column:
    """Lower-cased words between white space; none for a null or blank text."""
    blank = " \t\n\u000b\f\r"
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(blank))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _seeded(rows: DataFrame, key: str, masks: dict[int, tuple[int, ...]]) -> DataFrame:
    """The hash (``seed``) of every numbered mask at every ``place`` of every text long enough for one."""
    shortest, span = (f(m[-1] + 1 for m in masks.values()) for f in (min, max))
    hashed = rows.select(key, F.transform(lower_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    # The outer form keeps the optimizer from computing the windows a second time in a filter on their number.
    windows = hashed.select(key, F.expr(f"""
        posexplode_outer(case when size(hashes) >= {shortest} then transform(
            sequence(0, size(hashes) - {shortest}), i -> slice(hashes, i + 1, {span})) end) as (place, words)"""))
    # A mask that reaches beyond the end of the text has no hash there, and a null one meets nothing.
    seeds = [F.when(F.size("words") > mask[-1], F.xxhash64(F.lit(m), *[F.get("words", F.lit(i)) for i in mask]))
             for m, mask in masks.items()]
    return windows.where(F.col("place").isNotNull()).select(key, "place", F.explode(F.array(*seeds)).alias("seed"))


#: Whether some run of an item's words agrees with the document in enough of them, and how many agree in all.
AGREEMENT = """
    transform(array(transform(item_words, (w, i) ->
                  case when i + at_word >= 0 and get(doc_words, i + at_word) = w then 1 else 0 end)),
              agree -> named_struct(
                  'leaks', exists(sequence(0, size(agree) - least({window}, size(agree))), i ->
                      aggregate(slice(agree, i + 1, {window}), 0, (a, x) -> a + x) >= ({share}) * least({window}, size(agree))),
                  'words', aggregate(agree, 0, (a, x) -> a + x)))[0]"""


def find_leaks(docs: DataFrame, tests: DataFrame, window: int = 13, share: float = 0.8,
               least_words: int = 5) -> DataFrame:
    """Pairs of a document and a test item that it contains, at least in part.

    ``docs`` has ``doc_id`` and ``text``, ``tests`` has ``item_id`` and ``text``.  A pair is reported
    when, with the item laid on the document at some place, ``share`` of the words agree within
    some run of ``window`` words of the item (or within all of a shorter item).  ``at_word`` is
    the first such place of the item's first word in the document (from 0; negative if the
    document has only a later part) and ``matched_words`` the words that agree over the whole item.
    With the given limits, or stricter ones, no such pair is missed; looser ones can miss some.

    An item under nine words counts only where all its words follow each other unchanged, and one under
    ``least_words`` is too short to tell a leak from chance and never counts.
    Null and empty texts match nothing, rows with a null id are ignored, repeated rows give one
    pair, and other columns don't matter.  ``spark.checkpoint.dir`` must be set.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    tests = tests.where(F.col("item_id").isNotNull()).select("item_id", "text")
    masks, n_words = dict(enumerate(MASKS)), F.size(lower_words(F.col("text")))
    tests = tests.where(n_words >= least_words)
    seeds = _seeded(tests.where(n_words >= LEAST_CHANGED_WORDS), "item_id", masks)
    short = tests.where(n_words < LEAST_CHANGED_WORDS)
    if not short.isEmpty():
        run = {len(MASKS): tuple(range(least_words))}
        seeds, masks = seeds.unionByName(_seeded(short, "item_id", run)), masks | run
    seeds = seeds.where("seed is not null").withColumnRenamed("place", "item_place").distinct()
    seeds = F.broadcast(seeds) if seeds.count() <= BROADCAST_WINDOWS else seeds
    hits = (_seeded(docs, "doc_id", masks).join(seeds, "seed")
            .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("at_word")).distinct().checkpoint())
    least_share = f"case when size(agree) < {LEAST_CHANGED_WORDS} then 1 else {share} end"
    item_words = tests.select("item_id", lower_words(F.col("text")).alias("item_words"))
    # Few documents have hits: where their ids fit everywhere, no text is shuffled to find them.
    ids = hits.select("doc_id").distinct()
    ids = F.broadcast(ids) if hits.count() <= BROADCAST_WINDOWS else ids
    doc_words = (docs.join(ids, "doc_id", "left_semi")
                 .select("doc_id", lower_words(F.col("text")).alias("doc_words")))
    return (hits.join(doc_words, "doc_id").join(item_words, "item_id")
            .select("doc_id", "item_id", "at_word", F.size("item_words").alias("item_words"),
                    F.expr(AGREEMENT.format(window=window, share=least_share)).alias("agreement"))
            .where("agreement.leaks").groupBy("doc_id", "item_id")
            .agg(F.min("at_word").alias("at_word"), F.max("agreement.words").alias("matched_words"),
                 F.max("item_words").alias("item_words")))


def without_leaks(docs: DataFrame, tests: DataFrame, **limits) -> DataFrame:
    """The documents in which ``find_leaks`` finds no test item; rows with a null id stay."""
    leaks = find_leaks(docs, tests, **limits).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)

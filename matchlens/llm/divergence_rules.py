"""Quality rules: text counts, and how far a text's histograms lie from those of its language.

Each text gets two histograms, one of character classes and one of common words.  Both
are compared, by Jensen-Shannon distance, with the mean histograms of every known language
over all documents; the nearest language counts.  How far common words may lie from a language
follows from its histogram: nearly as far as those of a text that has none.  Texts too short to
have a meaningful histogram are not judged by it.
"""

from __future__ import annotations

from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words, for regular expressions and for trimming.
SPACES, SPACE_CHARS = r"[\x20\x09-\x0D]+", " \t\n\u000b\f\r"
SYMBOLS = r"[^#*$%&|<>]+"

#: Frequent function words by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for", "it", "with"],
    "de": ["der", "die", "und", "das", "den", "von", "zu", "ist", "mit", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "un", "une", "que", "dans"],
    "es": ["de", "la", "el", "y", "los", "que", "en", "del", "las", "por"],
}
#: Character classes counted beside the symbols; what is in none of them is letters and the like.
CLASSES = {"upper": r"[^\p{Lu}]+", "digit": r"[^0-9]+", "punctuation": r"[^.,;:!?'\"()-]+", "space": r"[^\x20\x09-\x0D]+"}
#: Common words that a text of its length has on average in a language, for their absence to tell.
EXPECTED_COMMON = 10
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
OUTPUT = [*COUNTS, "base_failed", "class_distance", "word_distance", "kept"]


def words_of(text: Column) -> Column:
    """The words of a text; none for a null or blank one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    return F.size(lines) - F.size(F.array_distinct(lines))


def window_marks(words: str) -> Column:
    """Sorted marks of all 3-word windows: a hash in the high bits, the window's position in the low ones.

    The position takes only as many bits as the text needs, so two different windows of a text
    of 10,000 words share a hash with a chance below one in a million.
    """
    return F.expr(f"""
        case when size({words}) < 3 then cast(array() as array<bigint>)
        else sort_array(transform(sequence(0, size({words}) - 3),
             i -> (xxhash64({words}[i], {words}[i + 1], {words}[i + 2]) & shiftleft(-1L, position_bits)) | i)) end""")


REPEATED_POSITIONS = """
    sort_array(transform(
        filter(marks, (m, i) -> shiftright(m, position_bits) = coalesce(shiftright(get(marks, i + 1), position_bits), m)
                             or shiftright(m, position_bits) = coalesce(shiftright(get(marks, i - 1), position_bits), m)),
        m -> m & ~shiftleft(-1L, position_bits)))"""
#: Words that the windows at the sorted positions cover.
COVERED_WORDS = """
    aggregate(repeated, named_struct('covered', 0L, 'last', -3L),
        (a, p) -> named_struct('covered', a.covered + least(3L, p - a.last), 'last', p), a -> a.covered)"""


def _histograms(docs: DataFrame) -> DataFrame:
    """Add ``classes`` and ``commons``, the two histograms as shares, from ``text`` and ``words``."""
    def count_of(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, ""))

    known = sorted({w for words in COMMON_WORDS.values() for w in words})
    counts = F.array(F.col("n_symbols"), *[count_of(p) for p in CLASSES.values()])
    common = F.filter(F.col("words"), lambda w: F.lower(w).isin(known))
    joined = F.lower(F.concat(F.lit(" "), F.array_join(common, "  "), F.lit(" ")))
    found = F.array(*[((F.length("common") - F.length(F.replace(F.col("common"), F.lit(f" {w} "), F.lit(""))))
                       / (len(w) + 2)) for w in known])
    return (docs.withColumn("n_symbols", F.coalesce(count_of(SYMBOLS), F.lit(0)).cast("long"))
            .withColumn("class_counts", counts).withColumn("common", joined).withColumn("word_counts", found)
            .withColumn("classes", _shares("class_counts", F.length("text")))
            .withColumn("commons", _shares("word_counts", F.size("words")))
            .drop("class_counts", "common", "word_counts"))


def _shares(counts: str, total: Column) -> Column:
    """Counts as shares of the total, followed by the share of all the rest."""
    shares = F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))
    rest = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c)
    return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - rest / F.greatest(total, F.lit(1)))))


def language_references(docs: DataFrame, min_words: int = 50) -> list[dict]:
    """Mean histograms of each language in ``COMMON_WORDS`` over all its documents of ``min_words`` words or more."""
    texts = (docs.where(F.col("lang").isin(list(COMMON_WORDS)) & F.col("text").isNotNull())
             .select("lang", "text", words_of(F.col("text")).alias("words")))
    long_enough = F.size("words") >= min_words
    bins = {"classes": len(CLASSES) + 2, "commons": len({w for x in COMMON_WORDS.values() for w in x}) + 1}
    rows = (_histograms(texts).groupBy("lang")
            .agg(*[F.array(*[F.avg(F.when(long_enough, F.col(name)[i])) for i in range(n)]).alias(name)
                   for name, n in bins.items()])
            .where(F.col("classes")[0].isNotNull()).collect())
    return [row.asDict() for row in sorted(rows, key=lambda r: r["lang"])]


def _distance(shares: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 for equal histograms to 1 for ones without a common bin."""
    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    q = F.array(*[F.lit(float(x)) for x in reference])
    terms = F.zip_with(shares, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def _wordless_distance(reference: list[float]) -> float:
    """The distance from a histogram of common words to that of a text without any."""
    rest = reference[-1]
    return sqrt((1 - rest + log2(2 / (1 + rest)) + (rest * log2(2 * rest / (1 + rest)) if rest else 0)) / 2)


def judge_texts(docs: DataFrame, references: list[dict], max_class_distance: float = 0.3,
                max_word_share: float = 0.9, min_words: int = 50) -> DataFrame:
    """Add the text counts, ``base_failed``, the two distances and ``kept`` to every document.

    ``references`` comes from ``language_references``.  ``base_failed`` marks texts of under 50
    words and texts of which more than half the words lie in repeated 3-word windows.  Any
    other text is kept unless it has ``min_words`` words or more and lies too far from every
    reference: farther than ``max_class_distance`` by its characters, or than ``max_word_share`` of
    the distance of a text without common words by those.  The latter counts only if a text of its
    length has ``EXPECTED_COMMON`` of them on average in each language.  Without references only the base rules decide.  A null text has no
    words and fails; repeated rows stay; input columns named like a result column are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    others = [c for c in docs.columns if c != "text" and c not in OUTPUT]
    start = docs.select(F.struct(*[docs[c] for c in [*others, "text"]]).alias("row"), text.alias("text"))
    counted = (_histograms(start.withColumn("words", words_of(F.col("text"))))
               .withColumn("position_bits", F.expr("length(bin(size(words)))"))
               .withColumn("marks", window_marks("words"))
               .withColumn("repeated", F.expr(REPEATED_POSITIONS))
               .withColumn("n_words", F.size("words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
               .withColumn("n_dup_lines", duplicate_lines(F.col("text")).cast("long"))
               .withColumn("n_repeat_words", F.expr(COVERED_WORDS)))

    def distances(name: str) -> Column:
        return F.array(*[_distance(name, r[name]) for r in references] or [F.lit(0.0)])

    wordless = F.lit(bool(references))
    for i, r in enumerate(references):
        wordless &= ((F.col("n_words") * (1 - r["commons"][-1]) >= EXPECTED_COMMON)
                     & (F.col("word_distances")[i] > max_word_share * _wordless_distance(r["commons"])))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.col("class_distance") > max_class_distance) | wordless
    return (counted.withColumn("class_distance", F.array_min(distances("classes")))
            .withColumn("word_distances", distances("commons"))
            .withColumn("word_distance", F.array_min("word_distances"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~(far & (F.col("n_words") >= min_words)))
            .select("row.*", *OUTPUT))


def keep_natural_texts(docs: DataFrame, references: list[dict], **limits) -> DataFrame:
    """The documents that ``judge_texts`` keeps, with their own columns."""
    judged = judge_texts(docs.withColumn("doc", F.struct(*docs.columns)), references, **limits)
    # A filter on a generated column stays above the counts; one on ``kept`` would be pushed down and compute them anew
    # for every word.
    return (judged.select("doc", F.explode_outer(F.when(F.col("kept"), F.array(F.lit(1)))).alias("keep"))
            .where(F.col("keep").isNotNull()).select("doc.*"))

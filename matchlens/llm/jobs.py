"""Jobs over a folder of text tables: each applies one operator to its whole table.

Tables are ``documents`` (doc_id, text, lang, ...), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label).  Jobs with tokens take their vocabulary from the folder
named by ``TOKENIZER_DIR`` unless told otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import (decontaminate, divergence_rules, license_spans, main_text, near_copies, packing,
                           quality_ranker, token_counts, token_files, url_filter, vector_codes, whitening)
from matchlens.sources.tables import read_table
from matchlens.sources.workspace import job_folder

#: Host, path and action of the rules applied when no others are given.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]

#: Up to so many labels, their totals are sent to every executor.
BROADCAST_LABELS = 1_000_000


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the URL rule that fits it best, and whether to keep the page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    ranker = quality_ranker.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (quality_ranker.score_quality(docs.select("doc_id", "text"), ranker)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def text_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    return divergence_rules.judge_texts(docs.select("doc_id", "text"), divergence_rules.language_references(docs))


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return where each lies in them, with a checksum of its ids."""
    folder = job_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"),
                                  _vocabulary("word_bpe_49k.json", tokenizer_dir), 2, folder)
    return (token_files.read_token_files(spark, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, _vocabulary("piece_bpe_32k.model", tokenizer_dir))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents, packed into training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json", tokenizer_dir), 1,
                        job_folder(spark, "packing"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_text(read_table(spark, data_dir, "pages"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return near_copies.near_copies(read_table(spark, data_dir, "documents"), job_folder(spark, "near-copies"), 3, 90)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark, with the items they contain."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's leading whitened components, one row each, with how much each component explains."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fitted = whitening.fit_whitening(rows)
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained]) if fitted else F.lit(None).cast("array<double>")
    return (whitening.whiten(rows, fitted)
            .select("vec_id", F.col("deviation").cast("long").alias("deviation"),
                    # An inner explode would whiten every row once more to filter it first.
                    F.posexplode_outer("whitened").alias("place", "whitened"))
            .where(F.col("place").isNotNull())
            .select("vec_id", (F.col("place") + 1).alias("component"),
                    F.lit(fitted.n if fitted else None).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(fitted.identity_error if fitted else None).cast("double").alias("identity_error")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of 16 codebook entries, with its error and that of all vectors of its label."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.train_codebooks(rows)
    folder = job_folder(spark, "vector-codes")
    vector_codes.encode(rows, books).drop("embedding").write.parquet(folder)
    coded = spark.read.parquet(folder)
    # Labels are summed before they meet the rows, so a frequent one is no larger than others.
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    totals = F.broadcast(totals) if totals.count() <= BROADCAST_LABELS else totals
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes, and where it first and last names one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    named = F.array_join(F.array_sort(F.array_distinct("mentions.label")), ",")
    return license_spans.find_licenses(docs).select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"), F.array_max("mentions.word").alias("last_word"),
        named.alias("base_labels"), "labels", "score")

"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps; the last
returns the pieces of the packed sequences.  ``run`` writes every stage's result as Parquet
under ``spark.checkpoint.dir`` and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import decontaminate, divergence_rules, near_copies, packing, quality_ranker
from matchlens.sources.tables import read_table
from matchlens.sources.workspace import job_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a ranker learned from ``labels`` scores as bad."""
    ranker = quality_ranker.train(docs, read_table(spark, sf_dir, "labels"))
    return quality_ranker.score_quality(docs, ranker).where("predicted = 1").select(*docs.columns)


def keep_natural_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or lie far from every language."""
    return divergence_rules.keep_natural_texts(docs, divergence_rules.language_references(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their 5-word shingles, keep the one with the smallest id.

    Rows with the same id are one document, and one of them stays.  A row without an id is
    compared like any other, under an id made from its text that is larger than ordinary ones; so
    of equal texts without an id one stays, and none if a document with an id has that text.
    """
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), made).alias("doc_id"), "text",
                       F.struct(*docs.columns).alias("row"))
    groups = near_copies.near_copies(rows, job_folder(spark, "near-copies"))
    several = (groups.groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
               .where("first != doc_id or n > 1").checkpoint())
    # Few ids are sent to the texts, which then stay in place.
    single = rows.join(near_copies.sized(several.select("doc_id")), "doc_id", "left_anti").select("row.*")
    repeated = (rows.join(near_copies.sized(several.where("first = doc_id").select("doc_id")), "doc_id")
                .groupBy("doc_id").agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*"))
    return single.unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of ``benchmark``."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, vocabulary, 1, job_folder(spark, "packing"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_natural_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

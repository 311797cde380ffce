"""Realign four histories whose files hold different lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.operators.positions import LINE_RANGE, with_line_ids
from matchlens.plans.concurrent import run_all
from matchlens.sources.versioned import VersionedTables

POSITIONS = {"hist_match_detail": "detail_pos", "hist_shoot": "shoot_pos", "hist_pass": "pass_pos", "hist_defence": "defence_pos"}


def numbered_within_match(hist: DataFrame) -> DataFrame:
    """line, matchId and ``nth``: the how-manieth line of its match each line is.

    Lines are numbered within ranges and matches counted per range, so a match that
    holds many of the lines isn't numbered by one task.
    """
    ranged = hist.select("line", "matchId", F.floor(F.col("line") / LINE_RANGE).alias("range"))
    counts = ranged.groupBy("matchId", "range").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("matchId").orderBy("range")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("matchId", "range").orderBy("line"))
    return (ranged.withColumn("place", place).join(counts.select("matchId", "range", earlier.alias("before")), ["matchId", "range"])
            .select("line", "matchId", (F.col("before") + F.col("place")).alias("nth")))


def repair_histories(spark: SparkSession, hists: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Keep the participants whose line is in all four histories, in the order of match details.

    The n-th line of a match in one history belongs to its n-th line in the others.  Writes the four repaired
    histories, with text unchanged and lines from 1, and the lines without a partner (``unpaired``: name, line,
    matchId) as one committed version.  Returns id, matchId and the line each history had.
    """
    tables = VersionedTables(spark, out_root)
    version = tables.new_version()
    numbered = {name: numbered_within_match(df) for name, df in hists.items()}
    paired = None
    for name, df in numbered.items():
        lines = df.withColumnRenamed("line", POSITIONS[name])
        paired = lines if paired is None else paired.join(lines, ["matchId", "nth"])
    ranked = with_line_ids(paired.withColumn("line", F.col("detail_pos"))).select("id", "matchId", *POSITIONS.values())
    repaired = spark.read.parquet(tables.stage(version, "pairs", ranked))

    unpaired = None
    writes = {}
    for name, df in hists.items():
        lines = repaired.select("id", F.col(POSITIONS[name]).alias("line"))
        alone = df.select(F.lit(name).alias("name"), "line", "matchId").join(lines, "line", "left_anti")
        unpaired = alone if unpaired is None else unpaired.unionByName(alone)
        columns = [F.col(f"`{c}`") for c in S.history_columns(name)[1:]]
        kept = df.join(lines, "line").select(F.col("id").alias("line"), *columns)
        writes[name] = lambda n=name, k=kept: tables.stage(version, n, k)
    run_all({**writes, "unpaired": lambda: tables.stage(version, "unpaired", unpaired.select("name", "line", "matchId"))})
    tables.commit(version, ["pairs", *hists, "unpaired"])
    return tables.read("pairs", version)

"""Which statistics, led together against the opponent, go with winning."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.matches import WINNER_LOSER_DELTAS_SQL

LEAD_FIELDS = ["possession", "dribble", "cornerKick", "foul", "yellowCards", "redCards", "shootTotal",
               "effectiveShootTotal", "passTry", "passSuccess", "blockSuccess", "tackleSuccess"]
#: Fields joined by '+', and the bits that stand for them.
COMBINATIONS = [("+".join(LEAD_FIELDS[i] for i in some), sum(1 << i for i in some))
                for size in (1, 2, 3) for some in combinations(range(len(LEAD_FIELDS)), size)]


def winning_combinations(deltas: DataFrame) -> DataFrame:
    """Per combination of up to three fields: sides that lead in all of them, and how many of those won.

    ``deltas`` holds the winner's statistics minus the loser's.  A side becomes the set of fields it leads
    in, as bits; only the counts per set, at most 4096, are spread over combinations.
    """
    def leads(sign: int):
        ahead = [F.when(sign * F.col(f"d_{f}") > 0, 1 << i).otherwise(0) for i, f in enumerate(LEAD_FIELDS)]
        return F.struct(sum(ahead, F.lit(0)).alias("bits"), F.lit(int(sign > 0)).alias("won"))

    sets = (deltas.select(F.inline(F.array(leads(1), leads(-1)))).groupBy("bits")
            .agg(F.count(F.lit(1)).alias("sides"), F.sum("won").alias("wins")))
    every = F.array(*[F.lit(bits) for _, bits in COMBINATIONS])
    led = (sets.select("sides", "wins", F.explode(F.filter(every, lambda b: b.bitwiseAND(F.col("bits")) == b)).alias("of"))
           .groupBy("of").agg(F.sum("sides").alias("sides"), F.sum("wins").alias("wins")))
    names = deltas.sparkSession.createDataFrame(COMBINATIONS, "fields string, of int")
    return (names.join(led, "of", "left").na.fill(0, ["sides", "wins"])
            .select("fields", "sides", "wins", F.when(F.col("sides") > 0, F.col("wins") / F.col("sides")).alias("win_share")))


# Reference statement (DuckDB over the landed tables): every side against every combination.
_LEADS = ", ".join(f"coalesce(s * d_{f} > 0, false) AS {f}" for f in LEAD_FIELDS)
_ONE_EACH = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS fields, count(*) AS sides, count(CASE WHEN s = 1 THEN 1 END) AS wins FROM sides "
    f"WHERE {name.replace('+', ' AND ')}" for name, _ in COMBINATIONS)
WINNING_COMBINATIONS_SQL = f"""WITH d AS ({WINNER_LOSER_DELTAS_SQL}),
sides AS MATERIALIZED (SELECT s, {_LEADS} FROM d, (SELECT unnest([1, -1]) AS s)),
c AS ({_ONE_EACH})
SELECT *, CASE WHEN sides > 0 THEN wins / sides END AS win_share FROM c"""

"""How strong players are, judged by their results and by whom they met.

Strengths are those under which every player's expected result equals the real one, where a player
of strength s beats one of strength t with probability s / (s + t).  One win and one loss against
a player of strength 1 are added for everyone, which makes the solution finite and unique.

The solver works on logarithms of strengths.  One pass over the pairs of players gives everyone's
difference between real and expected result; steps mix the last few passes, so that chains and
heavy rivalries settle as fast as the rest.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORES = {"win": 1.0, "draw": 0.5, "lose": 0.0}
MIXED_STEPS = 3
DAMPING = 0.7


def two_player_matches(first: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(matchId, player, opponent, result) for both sides of every match between two known, different players
    with results that fit together, and each side's columns in ``keep``.  ``first`` holds each participant
    once, with ``player``."""
    columns = ("player", "matchResult", *keep)
    sides = first.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.max(F.when(F.col("slot") == s, F.col(c))).alias(f"{c}_{s}") for s in (0, 1) for c in columns])
    results = F.concat_ws("-", "matchResult_0", "matchResult_1")
    met = sides.where((F.col("n") == 2) & (F.col("player_0") != F.col("player_1"))
                      & results.isin("win-lose", "lose-win", "draw-draw"))
    return met.select("matchId", F.inline(F.array(*[
        F.struct(F.col(f"player_{s}").alias("player"), F.col(f"player_{1 - s}").alias("opponent"),
                 F.col(f"matchResult_{s}").alias("result"), *[F.col(f"{c}_{s}").alias(c) for c in keep]) for s in (0, 1)])))


def _expected(difference: Column) -> Column:
    return 1 / (1 + F.exp(-difference))


def player_strength(matches: DataFrame, folder: str, tolerance: float = 0.01, most_passes: int = 200) -> DataFrame:
    """player, matches, wins, draws, losses and strength, from the rows of ``two_player_matches``.

    Every strength lies within ``tolerance`` of the exact one.  That is certain once the results expected
    with all strengths that much higher are nobody's too low, and with all that much lower nobody's too
    high.  Passes are written to the new ``folder``.
    """
    spark = matches.sparkSession
    matches.groupBy("player", "opponent", "result").agg(F.count(F.lit(1)).alias("games")).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    count = {name: F.coalesce(F.sum(F.when(F.col("result") == r, F.col("games"))), F.lit(0)).alias(name)
             for name, r in (("wins", "win"), ("draws", "draw"), ("losses", "lose"))}
    none = F.array().cast("array<double>")
    players = (pairs.groupBy("player").agg(F.sum("games").alias("matches"), *count.values())
               .withColumns({"at": F.lit(0.0), "ats": none, "steps": none}))
    met = pairs.groupBy("player", "opponent").agg(F.sum("games").alias("games"))
    width = math.log1p(tolerance) * 0.95

    for n in range(most_passes):
        win = _expected(F.col("at") - F.col("opponent_at"))
        sums = (met.join(players.select("player", "at"), "player")
                .join(players.select(F.col("player").alias("opponent"), F.col("at").alias("opponent_at")), "opponent")
                .groupBy("player").agg(F.sum(F.col("games") * win).alias("expected"),
                                       F.sum(F.col("games") * win * (1 - win)).alias("slope")))
        one = _expected(F.col("at"))
        missing = F.col("wins") + F.col("draws") / 2 + 1 - F.col("expected") - 2 * one
        higher, lower = (missing - 2 * (_expected(F.col("at") + w) - one) for w in (width, -width))
        slope = F.col("slope") + 2 * one * (1 - one)
        step = DAMPING * missing / slope
        (players.join(sums, "player").withColumns({"settled": (higher <= 0) & (lower >= 0), "slope": slope, "step": step})
         .drop("expected").write.parquet(f"{folder}/pass={n}"))
        players = spark.read.parquet(f"{folder}/pass={n}")

        earlier = min(n, MIXED_STEPS)
        change = [F.col("step") - F.col("steps")[i] for i in range(earlier)]
        products = [F.sum(F.col("slope") * a * b) for a in change for b in [*change, F.col("step")]]
        settled, *sums_of_products = players.agg(F.coalesce(F.min("settled"), F.lit(True)), *products).first()
        if settled:
            return players.select("player", "matches", "wins", "draws", "losses", F.exp("at").alias("strength"))
        system = np.array(sums_of_products).reshape(earlier, earlier + 1)
        weights = np.linalg.lstsq(system[:, :-1] + 1e-12 * np.eye(earlier), system[:, -1], rcond=None)[0]
        mixed = F.col("step")
        for i, w in enumerate(weights):
            mixed = mixed - float(w) * (F.col("at") - F.col("ats")[i] + change[i])
        players = players.select(
            "player", "matches", "wins", "draws", "losses",
            (F.col("at") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), mixed))).alias("at"),
            F.slice(F.array_prepend("ats", F.col("at")), 1, MIXED_STEPS).alias("ats"),
            F.slice(F.array_prepend("steps", F.col("step")), 1, MIXED_STEPS).alias("steps"))
    raise RuntimeError(f"strengths have not settled after {most_passes} passes")

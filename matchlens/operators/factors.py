"""Factors behind wins: form, thresholds and weights."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.operators import sql_common as Q
from matchlens.operators.matches import DELTA_FIELDS, WINNER_LOSER_DELTAS_SQL

MATCH_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def form_effect(entries: DataFrame) -> DataFrame:
    """How players fare after runs of equal results.

    ``entries`` holds player, result, matchId and played_at, two rows per match.  ``form`` is the result just
    before and ``streak`` how many came in a row.  A player's matches are put in order in one task: nobody
    plays two at a time, so their number is bounded by the calendar.
    """
    order = Window.partitionBy("player").orderBy("played_at", "matchId")
    place = F.row_number().over(order)
    turned = ~F.col("result").eqNullSafe(F.lag("result").over(order))
    runs = entries.withColumn("place", place).withColumn("since", F.when(turned, F.col("place")))
    streak = F.col("place") - F.max("since").over(order.rowsBetween(Window.unboundedPreceding, 0)) + 1
    before = runs.withColumn("run", streak).select(
        "result", F.coalesce(F.lag("result").over(order), F.lit("none")).alias("form"),
        F.coalesce(F.lag("run").over(order), F.lit(0)).cast("bigint").alias("streak"))
    counts = [F.count(F.when(F.col("result") == r, 1)).alias(n) for n, r in (("wins", "win"), ("draws", "draw"), ("losses", "lose"))]
    return (before.groupBy("form", "streak").agg(F.count(F.lit(1)).alias("entries"), *counts)
            .withColumn("win_share", F.col("wins") / F.col("entries")))


THRESHOLD_FIELDS = [f for f in S.ALL_FIELDS if f not in ("seasonId", "matchResult", "matchEndType", "controller")]


def win_thresholds(first: DataFrame) -> DataFrame:
    """Per statistic, the value whose share of winners at or above it differs most from that of losers.

    Participants are first counted per value, so the search runs over values and not over rows.
    """
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("value")) for f in THRESHOLD_FIELDS])
    won = F.col("matchResult") == "win"
    counts = (first.where(F.col("matchResult").isin("win", "lose")).select(won.alias("won"), F.inline(values))
              .where("value IS NOT NULL").groupBy("field", "value")
              .agg(F.count(F.when(F.col("won"), 1)).alias("w"), F.count(F.when(~F.col("won"), 1)).alias("l")))
    every, above = Window.partitionBy("field"), Window.partitionBy("field").orderBy(F.col("value").desc())
    placed = counts.select("field", "value", F.sum("w").over(every).alias("winners"), F.sum("l").over(every).alias("losers"),
                           F.sum("w").over(above).alias("wa"), F.sum("l").over(above).alias("la"))
    # Gaps are compared as whole numbers: the difference of the two shares times both totals.
    exact = F.col("wa").cast("decimal(19,0)") * F.col("losers") - F.col("la").cast("decimal(19,0)") * F.col("winners")
    best = placed.groupBy("field").agg(
        F.max("winners").alias("winners"), F.max("losers").alias("losers"),
        F.max_by(F.struct("value", "wa", "la"), F.struct(F.abs(exact), -F.col("value"))).alias("b"))
    wa, la, winners, losers = F.col("b.wa"), F.col("b.la"), F.col("winners"), F.col("losers")
    both = (winners > 0) & (losers > 0)
    below = winners + losers - wa - la
    names = first.sparkSession.createDataFrame([(f,) for f in THRESHOLD_FIELDS], "field string")
    return (names.join(best, "field", "left").na.fill(0, ["winners", "losers"])
            .select("field", "winners", "losers", F.when(both, F.col("b.value")).alias("cut"),
                    F.when(both, wa / winners - la / losers).alias("gap"),
                    F.when(both, wa / (wa + la)).alias("win_share_from"),
                    F.when(both & (below > 0), (winners - wa) / below).alias("win_share_below")))


WEIGHT_FIELDS = [f for f in DELTA_FIELDS if f != "goalTotal"] + ["pass_rate"]


def win_factor_weights(deltas: DataFrame, folder: str, most_passes: int = 100) -> DataFrame:
    """field, matches and weight: how much each statistic counts for a win when the others are equal.

    The weights minimise the sum of ln(1 + exp(-w x)) over matches plus half the sum of squared weights, for
    winner-minus-loser differences x of root mean square one.  Every Newton step is one pass that sums a
    fixed number of products.  The squared weights make the sum curve by at least one everywhere, so
    weights lie no further from the exact ones than the gradient is long.  Differences are written to
    the new ``folder``.
    """
    spark = deltas.sparkSession
    columns = [f"d_{f}" for f in WEIGHT_FIELDS]
    deltas.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop().write.parquet(folder)
    rows = spark.read.parquet(folder)
    n, *squares = rows.agg(F.count(F.lit(1)), *[F.sum(F.col(c) * F.col(c)) for c in columns]).first()
    scales = [(s / n) ** 0.5 if s else 1.0 for s in squares] if n else [1.0] * len(columns)
    x = [F.col(c) / s for c, s in zip(columns, scales)]
    pairs = list(combinations_with_replacement(range(len(x)), 2))
    weights, last, step = np.zeros(len(x)), np.inf, np.zeros(len(x))
    for _ in range(most_passes if n else 0):
        margin = sum((float(w) * c for w, c in zip(weights, x)), F.lit(0.0))
        wrong = 1 / (1 + F.exp(F.col("margin")))
        sums = (rows.withColumn("margin", margin).withColumn("wrong", wrong)
                .agg(F.sum(F.greatest(-F.col("margin"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("margin")))),
                     *[F.sum(F.col("wrong") * c) for c in x],
                     *[F.sum(F.col("wrong") * (1 - F.col("wrong")) * x[i] * x[j]) for i, j in pairs]).first())
        loss = sums[0] + weights @ weights / 2
        if loss > last + 1e-9 * abs(last):  # the step went too far
            step = step / 2
            weights = weights - step
            continue
        gradient = weights - np.array(sums[1:len(x) + 1])
        curve = np.eye(len(x))
        for (i, j), s in zip(pairs, sums[len(x) + 1:]):
            curve[i, j] += s
            curve[j, i] = curve[i, j]
        if np.linalg.norm(gradient) <= 1e-8 * max(1, n) ** 0.5:
            break
        last, step = loss, -np.linalg.solve(curve, gradient)
        weights = weights + step
    else:
        if n:
            raise RuntimeError(f"weights have not settled after {most_passes} passes")
    return spark.createDataFrame([(f, n, float(w)) for f, w in zip(WEIGHT_FIELDS, weights)],
                                 "field string, matches bigint, weight double")


# Reference statements (DuckDB over the landed tables).
FORM_EFFECT_SQL = f"""WITH {Q.PARTICIPANT_CTES},
e AS (SELECT f.matchId, f.slot, f.matchResult AS result, json_extract_string(els.el, '$.ouid') AS player,
  json_extract_string(r.body, '$.matchDate') AS t FROM firstfetch f JOIN els USING (response_id, slot) JOIN r USING (response_id)),
m AS (SELECT matchId FROM e GROUP BY matchId HAVING count(*) = 2 AND max(slot) = 1 AND count(DISTINCT player) = 2
  AND count(player) = 2 AND string_agg(result, '-' ORDER BY result) IN ('lose-win', 'draw-draw') AND count(result) = 2
  AND bool_and(coalesce(regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'), false))),
o AS (SELECT e.*, row_number() OVER w AS n, row_number() OVER (PARTITION BY player, result ORDER BY t, matchId) AS k
  FROM e SEMI JOIN m USING (matchId) WINDOW w AS (PARTITION BY player ORDER BY t, matchId)),
s AS (SELECT *, row_number() OVER (PARTITION BY player, result, n - k ORDER BY n) AS run FROM o),
b AS (SELECT result, coalesce(lag(result) OVER w, 'none') AS form, coalesce(lag(run) OVER w, 0) AS streak FROM s
  WINDOW w AS (PARTITION BY player ORDER BY n))
SELECT form, streak, count(*) AS entries, count(CASE WHEN result = 'win' THEN 1 END) AS wins,
  count(CASE WHEN result = 'draw' THEN 1 END) AS draws, count(CASE WHEN result = 'lose' THEN 1 END) AS losses,
  wins / entries AS win_share FROM b GROUP BY form, streak"""
_VALUES = "\nUNION ALL\n".join(f"SELECT '{f}' AS field, matchResult, CAST({f} AS DOUBLE) AS v FROM firstfetch "
                               "WHERE matchResult IN ('win', 'lose')" for f in THRESHOLD_FIELDS)
WIN_THRESHOLDS_SQL = f"""WITH {Q.PARTICIPANT_CTES}, v AS MATERIALIZED ({_VALUES}),
t AS (SELECT field, count(CASE WHEN matchResult = 'win' THEN v END) AS winners,
  count(CASE WHEN matchResult = 'lose' THEN v END) AS losers FROM v GROUP BY field),
c AS (SELECT field, v, sum(count(CASE WHEN matchResult = 'win' THEN 1 END)) OVER w AS wa,
  sum(count(CASE WHEN matchResult = 'lose' THEN 1 END)) OVER w AS la
  FROM v WHERE v IS NOT NULL GROUP BY field, v WINDOW w AS (PARTITION BY field ORDER BY v DESC)),
b AS (SELECT * FROM c JOIN t USING (field) WHERE winners > 0 AND losers > 0
  QUALIFY row_number() OVER (PARTITION BY field ORDER BY abs(wa * losers - la * winners) DESC, v) = 1)
SELECT t.field, t.winners, t.losers, b.v AS cut, wa / b.winners - la / b.losers AS gap, wa / (wa + la) AS win_share_from,
  CASE WHEN b.winners + b.losers > wa + la THEN (b.winners - wa) / (b.winners + b.losers - wa - la) END AS win_share_below
FROM t LEFT JOIN b USING (field)"""

"""Match-level views built from each participant's first fetch.

A match has few participants, so every per-match view is one grouped
aggregation with conditional columns per slot: no self-join of a large table,
and a re-served match is already a single row per slot after ``first_fetch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.measures import success_rate
from matchlens.operators import sql_common as Q

DELTA_FIELDS = ["possession", "shootTotal", "effectiveShootTotal", "goalTotal", "passTry", "passSuccess",
                "dribble", "foul", "yellowCards", "redCards", "cornerKick", "tackleSuccess", "blockSuccess"]


def _at_slot(slot: int, c: str) -> Column:
    return F.max(F.when(F.col("slot") == slot, F.col(c)))


def match_summary(first: DataFrame) -> DataFrame:
    """One row per match: both sides' results, goals and possession, and the season."""
    return first.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("participants"),
        _at_slot(0, "matchResult").alias("result_0"),
        _at_slot(1, "matchResult").alias("result_1"),
        _at_slot(0, "goalTotal").alias("goals_0"),
        _at_slot(1, "goalTotal").alias("goals_1"),
        _at_slot(0, "possession").alias("possession_0"),
        _at_slot(1, "possession").alias("possession_1"),
        F.max("seasonId").alias("seasonId"),
        F.max((F.col("slot") == 0).cast("int")).alias("_has_0"),
        F.max((F.col("slot") == 1).cast("int")).alias("_has_1"),
    )


def result_consistency(summary: DataFrame) -> DataFrame:
    """Two-sided matches whose results disagree, or whose score contradicts the results."""
    both = summary.filter((F.col("_has_0") == 1) & (F.col("_has_1") == 1))
    r0, r1, g0, g1 = (F.col(c) for c in ("result_0", "result_1", "goals_0", "goals_1"))
    paired = ((r0 == "win") & (r1 == "lose")) | ((r0 == "lose") & (r1 == "win")) | ((r0 == "draw") & (r1 == "draw"))
    paired = F.coalesce(paired, F.lit(False))
    goals_known = g0.isNotNull() & g1.isNotNull()
    wrong_score = (((r0 == "win") & (g0 < g1)) | ((r1 == "win") & (g1 < g0)) | ((r0 == "draw") & (g0 != g1)))
    reason = (F.when(~paired, F.lit("results"))
              .when(goals_known & F.coalesce(wrong_score, F.lit(False)), F.lit("score")))
    return both.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "matchId", "reason", "result_0", "result_1", "goals_0", "goals_1")


def winner_loser_deltas(first: DataFrame) -> DataFrame:
    """Winner minus loser per decided two-sided match (slots 0 and 1, one win, one lose)."""
    rows = first.withColumn("_rate", success_rate(F.col("passSuccess"), F.col("passTry")))
    fields = DELTA_FIELDS + ["_rate"]
    g = rows.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max((F.col("slot") == 0).cast("int")).alias("_has_0"),
        F.max((F.col("slot") == 1).cast("int")).alias("_has_1"),
        _at_slot(0, "matchResult").alias("_r0"),
        _at_slot(1, "matchResult").alias("_r1"),
        *[_at_slot(s, f).alias(f"_{f}_{s}") for f in fields for s in (0, 1)],
    )
    ok = (F.col("_n") == 2) & (F.col("_has_0") == 1) & (F.col("_has_1") == 1) & (
        ((F.col("_r0") == "win") & (F.col("_r1") == "lose")) | ((F.col("_r0") == "lose") & (F.col("_r1") == "win")))
    q = g.filter(F.coalesce(ok, F.lit(False)))
    w0 = F.col("_r0") == "win"

    def delta(f: str) -> Column:
        return F.when(w0, F.col(f"_{f}_0") - F.col(f"_{f}_1")).otherwise(F.col(f"_{f}_1") - F.col(f"_{f}_0"))

    return q.select(
        "matchId",
        F.when(w0, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("winner_slot"),
        *[delta(f).alias(f"d_{f}") for f in DELTA_FIELDS],
        delta("_rate").alias("d_pass_rate"),
    )


def win_factor_summary(deltas: DataFrame) -> DataFrame:
    """Per statistic: how many matches, the mean delta and how often the winner is higher or lower."""
    names = DELTA_FIELDS + ["pass_rate"]
    aggs = []
    for f in names:
        d = F.col(f"d_{f}")
        aggs += [F.count(d).alias(f"m__{f}"), F.avg(d.cast("double")).alias(f"mean__{f}"),
                 F.count(F.when(d > 0, 1)).alias(f"hi__{f}"), F.count(F.when(d < 0, 1)).alias(f"lo__{f}")]
    g = deltas.agg(*aggs)
    entries = [F.struct(F.lit(f).alias("field"), F.col(f"m__{f}").alias("matches"),
                        F.col(f"mean__{f}").alias("mean_delta"),
                        F.when(F.col(f"m__{f}") > 0, F.col(f"hi__{f}") / F.col(f"m__{f}")).alias("winner_higher"),
                        F.when(F.col(f"m__{f}") > 0, F.col(f"lo__{f}") / F.col(f"m__{f}")).alias("winner_lower"))
               for f in names]
    return g.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# Reference statements (DuckDB over the landed tables), compared with the jobs in tests.
_SUMMARY_CTE = f"""{Q.PARTICIPANT_CTES},
ms AS (
  SELECT matchId, count(*) AS participants,
    max(CASE WHEN slot = 0 THEN matchResult END) AS result_0, max(CASE WHEN slot = 1 THEN matchResult END) AS result_1,
    max(CASE WHEN slot = 0 THEN goalTotal END) AS goals_0, max(CASE WHEN slot = 1 THEN goalTotal END) AS goals_1,
    max(CASE WHEN slot = 0 THEN possession END) AS possession_0,
    max(CASE WHEN slot = 1 THEN possession END) AS possession_1,
    max(seasonId) AS seasonId, bool_or(slot = 0) AS h0, bool_or(slot = 1) AS h1
  FROM firstfetch GROUP BY matchId)"""
MATCH_SUMMARY_SQL = f"""WITH {_SUMMARY_CTE}
SELECT matchId, participants, result_0, result_1, goals_0, goals_1, possession_0, possession_1, seasonId FROM ms"""
RESULT_CONSISTENCY_CHECK_SQL = f"""WITH {_SUMMARY_CTE},
flagged AS (
  SELECT matchId,
    CASE WHEN NOT coalesce((result_0 = 'win' AND result_1 = 'lose') OR (result_0 = 'lose' AND result_1 = 'win')
                           OR (result_0 = 'draw' AND result_1 = 'draw'), false) THEN 'results'
         WHEN goals_0 IS NOT NULL AND goals_1 IS NOT NULL AND ((result_0 = 'win' AND goals_0 < goals_1)
              OR (result_1 = 'win' AND goals_1 < goals_0) OR (result_0 = 'draw' AND goals_0 <> goals_1))
         THEN 'score' END AS reason,
    result_0, result_1, goals_0, goals_1
  FROM ms WHERE h0 AND h1)
SELECT * FROM flagged WHERE reason IS NOT NULL"""
_RATE = Q.rate_sql("passSuccess", "passTry")
_SIDES = ",\n    ".join(
    f"max(CASE WHEN slot = {s} THEN {expr} END) AS {name}_{s}"
    for name, expr in [(f, f) for f in DELTA_FIELDS] + [("rate", _RATE)] for s in (0, 1))
WINNER_LOSER_DELTAS_SQL = f"""WITH {Q.PARTICIPANT_CTES},
g AS (
  SELECT matchId, count(*) AS n, bool_or(slot = 0) AS h0, bool_or(slot = 1) AS h1,
    max(CASE WHEN slot = 0 THEN matchResult END) AS r0, max(CASE WHEN slot = 1 THEN matchResult END) AS r1,
    {_SIDES}
  FROM firstfetch GROUP BY matchId)
SELECT matchId, CAST(CASE WHEN r0 = 'win' THEN 0 ELSE 1 END AS BIGINT) AS winner_slot,
  {", ".join(f"CASE WHEN r0 = 'win' THEN {f}_0 - {f}_1 ELSE {f}_1 - {f}_0 END AS d_{f}" for f in DELTA_FIELDS)},
  CASE WHEN r0 = 'win' THEN rate_0 - rate_1 ELSE rate_1 - rate_0 END AS d_pass_rate
FROM g WHERE n = 2 AND h0 AND h1 AND ((r0 = 'win' AND r1 = 'lose') OR (r0 = 'lose' AND r1 = 'win'))"""
WIN_FACTOR_SUMMARY_SQL = f"WITH d AS ({WINNER_LOSER_DELTAS_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field, count(d_{f}) AS matches, avg(CAST(d_{f} AS DOUBLE)) AS mean_delta,
  CASE WHEN count(d_{f}) > 0 THEN count(CASE WHEN d_{f} > 0 THEN 1 END) / count(d_{f}) END AS winner_higher,
  CASE WHEN count(d_{f}) > 0 THEN count(CASE WHEN d_{f} < 0 THEN 1 END) / count(d_{f}) END AS winner_lower
FROM d""" for f in DELTA_FIELDS + ["pass_rate"])

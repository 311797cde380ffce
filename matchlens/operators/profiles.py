"""Distributions of the statistics by match result and by controller or possession.

Aggregations run wide (one column per statistic) and are unpivoted only once
they are a handful of rows, so no row is multiplied by the number of
statistics.  Exact percentiles count each distinct value per group first;
the statistics are small whole numbers and ratings, so those count tables stay
small however many participants there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions.values import recode_result
from matchlens.operators import sql_common as Q
from matchlens.operators.history import wide

QUANTILE_STATS = ["possession", "passTry", "shootTotal", "dribble", "tackleTry", "averageRating"]


def _result_counts() -> list:
    return [
        F.count(F.lit(1)).alias("participants"),
        F.count(F.when(F.col("matchResult") == "win", 1)).alias("wins"),
        F.count(F.when(F.col("matchResult") == "draw", 1)).alias("draws"),
        F.count(F.when(F.col("matchResult") == "lose", 1)).alias("losses"),
    ]


def controller_win_rates(detail: DataFrame) -> DataFrame:
    g = detail.groupBy("controller").agg(*_result_counts())
    decided = F.col("wins") + F.col("draws") + F.col("losses")
    return g.withColumn("win_share", F.when(decided > 0, F.col("wins") / decided))


def controller_season_shift(detail: DataFrame) -> DataFrame:
    """Per (seasonId, controller) as stored: participants, results and win share of decided lines."""
    g = detail.groupBy("seasonId", "controller").agg(*_result_counts())
    decided = F.col("wins") + F.col("draws") + F.col("losses")
    return g.withColumn("win_share", F.when(decided > 0, F.col("wins") / decided))


def possession_band_win_rates(detail: DataFrame) -> DataFrame:
    d = detail.filter(F.col("possession").isNotNull()).withColumn(
        "band", (F.floor(F.col("possession") / 10) * 10).cast("bigint"))
    g = d.groupBy("band").agg(*_result_counts())
    return g.withColumn("win_share", F.col("wins") / F.col("participants"))


def _unpivot(df: DataFrame, keys: list[str], stats: list[str], parts: dict[str, str]) -> DataFrame:
    """Wide per-group aggregates named ``{part}__{stat}`` to rows (keys..., stat, part...)."""
    entries = []
    for s in stats:
        entries.append(F.struct(F.lit(s).alias("stat"),
                                *[F.col(f"{p}__{s}").cast(t).alias(p) for p, t in parts.items()]))
    return df.select(*keys, F.explode(F.array(*entries)).alias("_e")).select(*keys, "_e.*")


def end_type_profile(exploded: DataFrame) -> DataFrame:
    """Participants and results per end type, over every parsed participant (end type 4 included).

    Results are recoded as the ingest would; ``other`` counts any other label or none.
    """
    rows = exploded.withColumn("matchResult", recode_result(F.col("matchResult")))
    g = rows.groupBy("matchEndType").agg(
        *_result_counts(),
        F.count(F.when(~F.coalesce(F.col("matchResult").isin("win", "draw", "lose"), F.lit(False)), 1)).alias("other"))
    return g.withColumn("win_share", F.col("wins") / F.col("participants"))


def result_profile(hists: dict[str, DataFrame]) -> DataFrame:
    """n, total and mean of each of the 46 numeric statistics per match result."""
    stats = S.NUMERIC_STATS
    w = wide(hists, ["matchResult"] + stats)
    aggs = []
    for s in stats:
        aggs += [F.count(s).alias(f"n__{s}"), F.sum(s).alias(f"total__{s}")]
    g = w.groupBy("matchResult").agg(*aggs)
    long = _unpivot(g, ["matchResult"], stats, {"n": "bigint", "total": "double"})
    return long.withColumn("mean", F.when(F.col("n") > 0, F.col("total") / F.col("n")))


def _stat_values(hists: dict[str, DataFrame]) -> DataFrame:
    w = wide(hists, ["matchResult"] + QUANTILE_STATS)
    entries = [F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
               for s in QUANTILE_STATS]
    return w.select("matchResult", F.explode(F.array(*entries)).alias("_e")).select("matchResult", "_e.*")


def stat_percentiles(hists: dict[str, DataFrame]) -> DataFrame:
    """Exact nearest-rank p50 and p90: the smallest v with at least p% of values <= v.

    A missing value has a row with count 0, so a statistic without any value keeps its line.
    """
    vc = _stat_values(hists).groupBy("matchResult", "stat", "value").agg(F.count("value").alias("c"))
    w = Window.partitionBy("matchResult", "stat").orderBy("value")
    cum = vc.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
            .withColumn("tot", F.sum("c").over(Window.partitionBy("matchResult", "stat")))
    return cum.groupBy("matchResult", "stat").agg(
        F.sum("c").alias("n"),
        F.min(F.when(F.col("cum") * 100 >= F.col("tot") * 50, F.col("value"))).alias("p50"),
        F.min(F.when(F.col("cum") * 100 >= F.col("tot") * 90, F.col("value"))).alias("p90"))


def approx_stat_quantiles(hists: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p90 from mergeable quantile sketches (rank error <= n / accuracy)."""
    w = wide(hists, ["matchResult"] + QUANTILE_STATS)
    aggs = []
    for s in QUANTILE_STATS:
        q = F.percentile_approx(F.col(s).cast("double"), [0.5, 0.9], accuracy)
        aggs += [F.count(s).alias(f"n__{s}"), q.alias(f"q__{s}")]
    g = w.groupBy("matchResult").agg(*aggs)
    for s in QUANTILE_STATS:
        g = g.withColumn(f"p50__{s}", F.col(f"q__{s}")[0]).withColumn(f"p90__{s}", F.col(f"q__{s}")[1])
    return _unpivot(g, ["matchResult"], QUANTILE_STATS, {"n": "bigint", "p50": "double", "p90": "double"})


# Reference statements (DuckDB over the landed tables), compared with the jobs in tests.
_DETAIL = f"WITH {Q.TYPED_HISTORY_CTES}\n"
_COUNTS = ("count(*) AS participants, count(CASE WHEN matchResult = 'win' THEN 1 END) AS wins, "
           "count(CASE WHEN matchResult = 'draw' THEN 1 END) AS draws, "
           "count(CASE WHEN matchResult = 'lose' THEN 1 END) AS losses")
CONTROLLER_WIN_RATES_SQL = _DETAIL + f"""SELECT controller, {_COUNTS},
  CASE WHEN count(CASE WHEN matchResult IN ('win', 'draw', 'lose') THEN 1 END) > 0
       THEN count(CASE WHEN matchResult = 'win' THEN 1 END)
            / count(CASE WHEN matchResult IN ('win', 'draw', 'lose') THEN 1 END) END AS win_share
FROM t_hist_match_detail GROUP BY controller"""
POSSESSION_BAND_WIN_RATES_SQL = _DETAIL + f"""SELECT CAST(floor(possession / 10) * 10 AS BIGINT) AS band, {_COUNTS},
  count(CASE WHEN matchResult = 'win' THEN 1 END) / count(*) AS win_share
FROM t_hist_match_detail WHERE possession IS NOT NULL GROUP BY 1"""
_LONG = (f"WITH {Q.TYPED_HISTORY_CTES},\n{Q.WIDE_HISTORY_CTE},\n"
         "v AS (SELECT matchResult, stat, value FROM (SELECT matchResult, {cols} FROM wide) "
         "UNPIVOT INCLUDE NULLS (value FOR stat IN ({names})))\n")
RESULT_PROFILE_SQL = _LONG.format(
    cols=", ".join(f"CAST({s} AS DOUBLE) AS {s}" for s in S.NUMERIC_STATS),
    names=", ".join(S.NUMERIC_STATS)) + """SELECT matchResult, stat, count(value) AS n, sum(value) AS total,
  sum(value) / count(value) AS mean FROM v GROUP BY matchResult, stat"""
STAT_PERCENTILES_BY_RESULT_SQL = _LONG.format(
    cols=", ".join(f"CAST({s} AS DOUBLE) AS {s}" for s in QUANTILE_STATS),
    names=", ".join(QUANTILE_STATS)) + """, ranked AS (
  SELECT matchResult, stat, value,
         row_number() OVER (PARTITION BY matchResult, stat ORDER BY value) AS rn,
         count(value) OVER (PARTITION BY matchResult, stat) AS n
  FROM v WHERE value IS NOT NULL),
p AS (
  SELECT matchResult, stat,
         max(CASE WHEN rn = CAST(ceil(n * 50 / 100.0) AS BIGINT) THEN value END) AS p50,
         max(CASE WHEN rn = CAST(ceil(n * 90 / 100.0) AS BIGINT) THEN value END) AS p90
  FROM ranked GROUP BY matchResult, stat),
c AS (SELECT matchResult, stat, count(value) AS n FROM v GROUP BY matchResult, stat)
SELECT c.matchResult, c.stat, c.n, p.p50, p.p90 FROM c LEFT JOIN p
  ON p.matchResult IS NOT DISTINCT FROM c.matchResult AND p.stat = c.stat"""
END_TYPE_PROFILE_SQL = f"""WITH {Q.PARTICIPANT_CTES},
recoded AS (SELECT matchEndType, CASE matchResult WHEN '승' THEN 'win' WHEN '패' THEN 'lose' WHEN '무' THEN 'draw'
                                       ELSE matchResult END AS matchResult FROM explode)
SELECT matchEndType, {_COUNTS},
  count(CASE WHEN NOT coalesce(matchResult IN ('win', 'draw', 'lose'), false) THEN 1 END) AS other,
  count(CASE WHEN matchResult = 'win' THEN 1 END) / count(*) AS win_share
FROM recoded GROUP BY matchEndType"""
CONTROLLER_SEASON_SHIFT_SQL = _DETAIL + f"""SELECT seasonId, controller, {_COUNTS},
  CASE WHEN count(CASE WHEN matchResult IN ('win', 'draw', 'lose') THEN 1 END) > 0
       THEN count(CASE WHEN matchResult = 'win' THEN 1 END)
            / count(CASE WHEN matchResult IN ('win', 'draw', 'lose') THEN 1 END) END AS win_share
FROM t_hist_match_detail GROUP BY seasonId, controller"""

"""Result marts: which statistics separate wins, draws and losses.

Each mart groups by ``matchResult`` alone (NULL and unknown labels are their
own groups).  Partial aggregation reduces every task to a handful of rows per
result before the single small shuffle, so a result group holding a third of
all rows costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions import measures as M
from matchlens.operators import sql_common as Q
from matchlens.operators.history import wide, with_result


def mart_match_detail(detail: DataFrame) -> DataFrame:
    """From the typed match-detail history (or any participant rows)."""
    return detail.groupBy("matchResult").agg(*M.match_detail_measures())


def mart_shoot(shoot: DataFrame, detail: DataFrame) -> DataFrame:
    return with_result(shoot, detail).groupBy("matchResult").agg(*M.shoot_measures())


def mart_pass(pass_: DataFrame, detail: DataFrame) -> DataFrame:
    return with_result(pass_, detail).groupBy("matchResult").agg(*M.pass_measures())


def mart_defence(defence: DataFrame, detail: DataFrame) -> DataFrame:
    return with_result(defence, detail).groupBy("matchResult").agg(*M.defence_measures())


def four_marts(typed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four marts from typed histories, each section paired with results by line."""
    detail = typed["hist_match_detail"]
    return {
        "match_detail": mart_match_detail(detail),
        "shoot": mart_shoot(typed["hist_shoot"], detail),
        "pass": mart_pass(typed["hist_pass"], detail),
        "defence": mart_defence(typed["hist_defence"], detail),
    }


def combine_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Side by side on matchResult, NULL matching NULL; a mart lacking a group gives NULLs.

    The inputs have one row per result, so these joins are tiny.
    """
    keys = None
    for df in marts.values():
        k = df.select("matchResult")
        keys = k if keys is None else keys.unionByName(k)
    out = keys.distinct()
    for name, df in marts.items():
        r = df.withColumnRenamed("matchResult", "_k")
        out = out.join(r, out["matchResult"].eqNullSafe(r["_k"]), "left").drop("_k")
    return out.select("matchResult", *M.RESULT_MEASURE_COLUMNS)


def single_pass(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All nineteen measures in one aggregation over participant rows (no ids, no joins)."""
    keys = keys or ["matchResult"]
    return rows.groupBy(*keys).agg(*M.all_result_measures()).select(*keys, *M.RESULT_MEASURE_COLUMNS)


def by_season(hists: dict[str, DataFrame]) -> DataFrame:
    """The nineteen measures per (seasonId, matchResult) over the wide history."""
    need = {"seasonId", "matchResult", "controller", "yellowCards", "redCards", "foul", "dribble",
            "possession", "effectiveShootTotal", "goalTotal", "shootPenaltyKick", "passTry",
            "passSuccess", "blockTry", "blockSuccess", "tackleTry", "tackleSuccess"}
    return single_pass(wide(hists, sorted(need)), ["seasonId", "matchResult"])


def participant_success_rates(hists: dict[str, DataFrame]) -> DataFrame:
    """Per line, the nine success rates by the zero-attempt rule, unrounded."""
    need = ["matchResult"] + [c for pair in M.RATE_PAIRS.values() for c in pair]
    w = wide(hists, need)
    return w.select("line", "matchId", "matchResult",
                    *[M.rate_of(name).alias(f"{name}_rate") for name in M.RATE_PAIRS])


def pass_type_rates(pass_: DataFrame, detail: DataFrame) -> DataFrame:
    kinds = ["short_pass", "long_pass", "bouncing_lob_pass", "driven_ground_pass",
             "through_pass", "lobbed_through_pass"]
    return with_result(pass_, detail).groupBy("matchResult").agg(
        *[M.rounded_mean(M.rate_of(k)).alias(f"avg_{k}_rate") for k in kinds])


def shot_conversion(shoot: DataFrame, detail: DataFrame) -> DataFrame:
    j = with_result(shoot, detail)
    return j.groupBy("matchResult").agg(
        M.rounded_mean(M.success_rate(F.col("effectiveShootTotal"), F.col("shootTotal"))).alias("avg_shot_accuracy"),
        M.rounded_mean(M.success_rate(F.col("goalTotal"), F.col("effectiveShootTotal"))).alias("avg_conversion"),
    )


MART_TABLE_NAMES = {
    "match_detail": "matchResult_with_match_detail",
    "shoot": "matchResult_with_shoot",
    "pass": "matchResult_with_pass",
    "defence": "matchResult_with_defence",
}



# Reference statements (DuckDB over the landed tables), compared with the jobs in tests.

def _joined_mart_sql(table: str, measures: str) -> str:
    return (f"WITH {Q.TYPED_HISTORY_CTES}\n"
            f"SELECT d.matchResult, {measures}\n"
            f"FROM t_{table} x LEFT JOIN t_hist_match_detail d ON d.line = x.line GROUP BY d.matchResult")


_MD = """count(CASE WHEN controller = 'gamepad' THEN 1 END) AS gamepad_count,
  count(CASE WHEN controller = 'keyboard' THEN 1 END) AS keyboard_count,
  CAST(sum(yellowCards) AS BIGINT) AS total_yellow_cards, CAST(sum(redCards) AS BIGINT) AS total_red_cards,
  CAST(sum(foul) AS BIGINT) AS total_foul, """ + f"{Q.rmean('dribble')} AS avg_dribble, {Q.rmean('possession')} AS avg_possession"
_SH = ("CAST(sum(x.effectiveShootTotal) AS BIGINT) AS total_effective_shoot_total, "
       "CAST(sum(x.goalTotal) AS BIGINT) AS total_goal_total, "
       "CAST(sum(x.shootPenaltyKick) AS BIGINT) AS total_shoot_penalty_kick")
_PA = (f"{Q.rmean('x.passTry')} AS avg_pass_try, {Q.rmean('x.passSuccess')} AS avg_pass_success, "
       f"{Q.rmean(Q.rate_sql('x.passSuccess', 'x.passTry'))} AS avg_pass_success_rate")
_DE = (f"{Q.rmean('x.blockTry')} AS avg_block_try, {Q.rmean('x.blockSuccess')} AS avg_block_success, "
       f"{Q.rmean(Q.rate_sql('x.blockSuccess', 'x.blockTry'))} AS avg_block_success_rate, "
       f"{Q.rmean('x.tackleTry')} AS avg_tackle_try, {Q.rmean('x.tackleSuccess')} AS avg_tackle_success, "
       f"{Q.rmean(Q.rate_sql('x.tackleSuccess', 'x.tackleTry'))} AS avg_tackle_success_rate")

MART_MATCH_DETAIL_SQL = (f"WITH {Q.TYPED_HISTORY_CTES}\n"
                         f"SELECT matchResult, {_MD} FROM t_hist_match_detail GROUP BY matchResult")
MART_SHOOT_SQL = _joined_mart_sql("hist_shoot", _SH)
MART_PASS_SQL = _joined_mart_sql("hist_pass", _PA)
MART_DEFENCE_SQL = _joined_mart_sql("hist_defence", _DE)


def combined_marts_sql(detail: str, shoot: str, pass_: str, defence: str, ctes: str) -> str:
    """Four marts over the given relations (each with line), side by side on matchResult."""
    return f"""WITH {ctes},
md AS (SELECT matchResult, {_MD} FROM {detail} GROUP BY matchResult),
sh AS (SELECT d.matchResult, {_SH} FROM {shoot} x LEFT JOIN {detail} d ON d.line = x.line GROUP BY d.matchResult),
pa AS (SELECT d.matchResult, {_PA} FROM {pass_} x LEFT JOIN {detail} d ON d.line = x.line GROUP BY d.matchResult),
de AS (SELECT d.matchResult, {_DE} FROM {defence} x LEFT JOIN {detail} d ON d.line = x.line GROUP BY d.matchResult),
k AS (SELECT matchResult FROM md UNION SELECT matchResult FROM sh UNION SELECT matchResult FROM pa
      UNION SELECT matchResult FROM de)
SELECT k.matchResult, {", ".join("md." + c for c in M.MART_COLUMNS["match_detail"])},
  {", ".join("sh." + c for c in M.MART_COLUMNS["shoot"])}, {", ".join("pa." + c for c in M.MART_COLUMNS["pass"])},
  {", ".join("de." + c for c in M.MART_COLUMNS["defence"])}
FROM k LEFT JOIN md ON md.matchResult IS NOT DISTINCT FROM k.matchResult
LEFT JOIN sh ON sh.matchResult IS NOT DISTINCT FROM k.matchResult
LEFT JOIN pa ON pa.matchResult IS NOT DISTINCT FROM k.matchResult
LEFT JOIN de ON de.matchResult IS NOT DISTINCT FROM k.matchResult"""


MATCH_REFRESH_SQL = combined_marts_sql("t_hist_match_detail", "t_hist_shoot", "t_hist_pass", "t_hist_defence",
                                        Q.TYPED_HISTORY_CTES)
RESULT_MARTS_SINGLE_PASS_SQL = (f"WITH {Q.PARTICIPANT_CTES}\n"
                                f"SELECT matchResult, {Q.mart_measures_sql()} FROM ingest GROUP BY matchResult")
MARTS_BY_SEASON_SQL = (f"WITH {Q.TYPED_HISTORY_CTES},\n{Q.WIDE_HISTORY_CTE}\n"
                       f"SELECT seasonId, matchResult, {Q.mart_measures_sql()} FROM wide GROUP BY seasonId, matchResult")
PARTICIPANT_SUCCESS_RATES_SQL = (
    f"WITH {Q.TYPED_HISTORY_CTES},\n{Q.WIDE_HISTORY_CTE}\nSELECT line, matchId, matchResult, "
    + ", ".join(f"{Q.rate_sql(s, t)} AS {name}_rate" for name, (s, t) in M.RATE_PAIRS.items())
    + " FROM wide")
_PASS_KINDS = ["short_pass", "long_pass", "bouncing_lob_pass", "driven_ground_pass", "through_pass",
               "lobbed_through_pass"]
PASS_TYPE_RATES_BY_RESULT_SQL = _joined_mart_sql("hist_pass", ", ".join(
    f"{Q.rmean(Q.rate_sql('x.' + M.RATE_PAIRS[k][0], 'x.' + M.RATE_PAIRS[k][1]))} AS avg_{k}_rate" for k in _PASS_KINDS))
SHOT_CONVERSION_BY_RESULT_SQL = _joined_mart_sql(
    "hist_shoot",
    f"{Q.rmean(Q.rate_sql('x.effectiveShootTotal', 'x.shootTotal'))} AS avg_shot_accuracy, "
    f"{Q.rmean(Q.rate_sql('x.goalTotal', 'x.effectiveShootTotal'))} AS avg_conversion")

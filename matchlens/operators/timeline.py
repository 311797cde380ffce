"""The result marts as every hourly refresh would have shown them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions import measures as M
from matchlens.functions.values import due_hour, recode_result
from matchlens.operators import participants as PP
from matchlens.operators import sql_common as Q
from matchlens.operators.history import wide

REFRESH_MINUTE = 10
#: What the means of the marts average.
AVERAGED = {
    "avg_dribble": "dribble", "avg_possession": "possession", "avg_pass_try": "passTry", "avg_pass_success": "passSuccess",
    "avg_block_try": "blockTry", "avg_block_success": "blockSuccess", "avg_tackle_try": "tackleTry",
    "avg_tackle_success": "tackleSuccess",
}
SUMMED = {
    "total_yellow_cards": "yellowCards", "total_red_cards": "redCards", "total_foul": "foul",
    "total_effective_shoot_total": "effectiveShootTotal", "total_goal_total": "goalTotal",
    "total_shoot_penalty_kick": "shootPenaltyKick",
}
FIELDS = ["matchResult", "controller", *SUMMED.values(), *AVERAGED.values()]


def mart_timeline(hists: dict[str, DataFrame], responses: DataFrame) -> DataFrame:
    """One row per hourly refresh and match result: the lines seen by then and their nineteen measures.

    Lines are summed per hour of landing first; what follows works on one row per hour and result.
    """
    landed = responses.agg(*[f(due_hour(F.col("landed_at"), REFRESH_MINUTE)) for f in (F.min, F.max)]).first()
    first, last = (F.lit(h).cast("bigint") for h in landed)
    old = wide(hists, FIELDS).select(*FIELDS, first.alias("hour")).withColumn("matchResult", recode_result(F.col("matchResult")))
    new = (PP.ingest_filter(PP.explode(responses, ["landed_at"]))
           .select(*FIELDS, due_hour(F.col("landed_at"), REFRESH_MINUTE).alias("hour")))
    means = {**{name: F.col(f).cast("double") for name, f in AVERAGED.items()},
             **{f"avg_{rate}_success_rate": M.rate_of(rate) for rate in ("pass", "block", "tackle")}}
    counts = {"participants": F.count(F.lit(1)), "gamepad_count": M.exact_count(F.col("controller"), "gamepad"),
              "keyboard_count": M.exact_count(F.col("controller"), "keyboard")}
    hourly = old.unionByName(new).where(F.col("hour").isNotNull()).groupBy("hour", "matchResult").agg(
        *[c.alias(name) for name, c in counts.items()], *[F.sum(f).alias(name) for name, f in SUMMED.items()],
        *[f(c).alias(f"{name}_{f.__name__}") for name, c in means.items() for f in (F.sum, F.count)])
    by_result = Window.partitionBy("matchResult").orderBy("hour")

    def so_far(column: str):
        return F.sum(column).over(by_result)

    mean = {name: F.round(F.round(F.try_divide(so_far(f"{name}_sum"), so_far(f"{name}_count")), 9), 1) for name in means}
    totals = {name: so_far(name) for name in [*counts, *SUMMED]}
    until = F.coalesce(F.lead("hour").over(by_result) - 1, last)
    seen = hourly.select("matchResult", F.sequence("hour", until).alias("hours"),
                         *[c.alias(name) for name, c in {**totals, **mean}.items()])
    return (seen.withColumn("hour", F.explode("hours"))
            .select(F.timestamp_seconds(F.col("hour") * 3600 + REFRESH_MINUTE * 60).alias("refreshed_at"), "matchResult",
                    "participants", *M.RESULT_MEASURE_COLUMNS))


# Reference statement (DuckDB over the landed tables): every refresh over all lines it sees.
MART_TIMELINE_SQL = f"""WITH {Q.TYPED_HISTORY_CTES},
{Q.WIDE_HISTORY_CTE},
{Q.PARTICIPANT_CTES},
lines AS (SELECT {", ".join(FIELDS)}, NULL AS landed_at FROM wide
  UNION ALL SELECT {", ".join(f"i.{f}" for f in FIELDS)}, r.landed_at FROM ingest i JOIN r USING (response_id)),
due AS (SELECT unnest(generate_series(
  (SELECT date_trunc('hour', min(landed_at) - INTERVAL 10 MINUTE - INTERVAL 1 MICROSECOND) + INTERVAL 70 MINUTE FROM responses),
  (SELECT date_trunc('hour', max(landed_at) - INTERVAL 10 MINUTE - INTERVAL 1 MICROSECOND) + INTERVAL 70 MINUTE FROM responses),
  INTERVAL 1 HOUR)) AS refreshed_at)
SELECT refreshed_at, matchResult, count(*) AS participants,
  {Q.mart_measures_sql()}
FROM due JOIN lines ON landed_at IS NULL OR landed_at <= refreshed_at GROUP BY refreshed_at, matchResult"""

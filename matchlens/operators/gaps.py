"""What the crawler missed: hours without data, and matches that never came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.values import run_hour
from matchlens.operators import participants as PP
from matchlens.operators import sql_common as Q
from matchlens.operators.listing import RANKED_MATCH_TYPE


def ingest_outages(responses: DataFrame) -> DataFrame:
    """Longest unbroken stretches of due hours whose run brought no participant.

    A run is due every hour from the first to the last one seen.  Returns first_hour, last_hour, hours,
    missing_runs (hours without any response) and failed_responses (responses in the other hours).
    """
    runs = (PP.outcomes(responses).groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("responses"), (F.max("participants") > 0).alias("up"))
            .withColumn("hour", run_hour(F.col("batch_id"))))
    # One row per hour of the calendar from here on.
    due = runs.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a IS NOT NULL")
    hours = due.select(F.explode(F.sequence("a", "b")).alias("hour")).join(runs, "hour", "left")
    up = F.coalesce("up", F.lit(False))
    stretch = F.count(F.when(up, 1)).over(Window.orderBy("hour"))
    ends = F.min("hour"), F.max("hour")
    return (hours.withColumn("stretch", stretch).where(~up).groupBy("stretch")
            .agg(*[F.timestamp_seconds(e * 3600).alias(n) for e, n in zip(ends, ("first_hour", "last_hour"))],
                 F.count(F.lit(1)).alias("hours"), F.count(F.when(F.col("responses").isNull(), 1)).alias("missing_runs"),
                 F.coalesce(F.sum("responses"), F.lit(0)).alias("failed_responses"))
            .drop("stretch"))


def refetch_queue(index: DataFrame, responses: DataFrame, detail_history: DataFrame) -> DataFrame:
    """Ranked matches that were listed, but are neither in the history nor in any readable response.

    Returns matchId, its latest known matchDate, attempts (responses that requested it), and when the last
    attempt was made and how it ended.  Attempts are summed per match before they meet the list.
    """
    listed = index.where(F.col("matchType") == RANKED_MATCH_TYPE).groupBy("matchId").agg(F.max("matchDate").alias("matchDate"))
    tried = PP.outcomes(responses, ["fetched_at", "status"]).groupBy("matchId").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("participants").alias("got"),
        F.max(F.struct("fetched_at", "response_id", "status")).alias("last"))
    return (listed.join(detail_history.select("matchId").distinct(), "matchId", "left_anti")
            .join(tried, "matchId", "left").where(F.coalesce("got", F.lit(0)) == 0)
            .select("matchId", "matchDate", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.col("last.fetched_at").alias("last_fetched_at"), F.col("last.status").alias("last_status")))


# Reference statements (DuckDB over the landed tables).
INGEST_OUTAGES_SQL = f"""WITH {Q.PARTICIPANT_CTES},
runs AS (SELECT batch_id, count(*) AS n, bool_or(response_id IN (SELECT response_id FROM explode)) AS up,
  make_timestamptz(batch_id // 1000000, (batch_id // 10000) % 100, (batch_id // 100) % 100, batch_id % 100, 0, 0.0, 'UTC') AS t
  FROM r GROUP BY batch_id),
hours AS (SELECT unnest(generate_series((SELECT min(t) FROM runs), (SELECT max(t) FROM runs), INTERVAL 1 HOUR)) AS t),
h AS (SELECT t, n, coalesce(up, false) AS up,
  row_number() OVER (ORDER BY t) - row_number() OVER (PARTITION BY coalesce(up, false) ORDER BY t) AS g
  FROM hours LEFT JOIN runs USING (t))
SELECT min(t) AS first_hour, max(t) AS last_hour, count(*) AS hours, count(*) - count(n) AS missing_runs,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS failed_responses FROM h WHERE NOT up GROUP BY g"""
REFETCH_QUEUE_SQL = f"""WITH {Q.PARTICIPANT_CTES}
SELECT i.matchId, max(i.matchDate) AS matchDate,
  (SELECT count(*) FROM r WHERE r.matchId = i.matchId) AS attempts,
  (SELECT max(fetched_at) FROM r WHERE r.matchId = i.matchId) AS last_fetched_at,
  (SELECT arg_max(status, (fetched_at, response_id)) FROM r WHERE r.matchId = i.matchId) AS last_status
FROM match_index i WHERE i.matchType = {RANKED_MATCH_TYPE}
  AND i.matchId NOT IN (SELECT matchId FROM hist_match_detail) AND i.matchId NOT IN (SELECT matchId FROM explode)
GROUP BY i.matchId"""

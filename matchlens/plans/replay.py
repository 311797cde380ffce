"""Replay the scheduled hourly runs over landed responses into one lasting set of histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.values import due_hour, run_hour
from matchlens.operators import listing as L
from matchlens.operators import participants as PP
from matchlens.operators import sql_common as Q
from matchlens.plans.ingest import append_parsed
from matchlens.sources.history_store import HistoryStore
from matchlens.sources.workspace import new_run_id, staged

#: Scheduled runs that are appended with one commit.
RUNS_PER_COMMIT = 24 * 31


def listings_of_runs(index: DataFrame, runs: DataFrame, limit: int = L.DEFAULT_LIMIT) -> DataFrame:
    """(batch_id, matchId): the newest ranked ids that each run of ``runs`` finds listed by its minute 5.

    An id enters with the first run that sees it listed and keeps its place until ``limit`` newer ones
    have come, so only the best of each hour can be in any later listing.  The best of every hour up to
    a run come from merging them over spans of 16 hours, then of 16 such spans, and so on.
    """
    hours = runs.select("batch_id", run_hour(F.col("batch_id")).alias("hour"))
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        return runs.select("batch_id", F.lit(None).cast("string").alias("matchId")).limit(0)
    seen = due_hour(F.col("listed_at"), 5)
    best = Window.partitionBy("hour").orderBy(F.col("matchDate").desc_nulls_last(), F.col("matchId").desc())

    def newest(listed: DataFrame) -> DataFrame:
        ids = listed.groupBy("hour", "matchId").agg(F.max("matchDate").alias("matchDate"))
        return ids.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).drop("rank")

    found = newest(index.where(F.col("matchType") == L.RANKED_MATCH_TYPE)
                   .select("matchId", "matchDate", F.greatest(seen, F.lit(first)).alias("hour"))
                   .where(F.col("hour") <= last))
    span = 1
    while span <= last - first:
        until = F.least(F.col("hour") + 15 * span, F.col("hour") + F.floor((last - F.col("hour")) / span) * span)
        found = newest(found.withColumn("hour", F.explode(F.sequence("hour", until, F.lit(span).cast("long")))))
        span *= 16
    return found.join(hours, "hour").select("batch_id", "matchId")


def replay(store: HistoryStore, index: DataFrame, responses: DataFrame, runs_per_commit: int = RUNS_PER_COMMIT) -> DataFrame:
    """Append what every scheduled run would have appended, in order, and report on each run.

    Runs are appended in groups, each with one commit.  After a failure the histories hold all complete
    groups, and another replay into the same store goes on behind the last run of them.  Returns batch_id, listed (ids),
    responses, participants (lines appended) and history_lines (lines after the run) per run.
    """
    spark, folder = store.spark, f"{store.log_dir}/replays/{new_run_id()}"
    runs = responses.select("batch_id").distinct()
    with staged(PP.parsed(responses), f"{folder}/parsed") as parsed, \
            staged(listings_of_runs(index, runs), f"{folder}/listed") as listed:
        # The ids of all runs join compact rows, so a match served again and again moves no bodies.
        fetched = parsed.join(listed, ["batch_id", "matchId"], "left_semi")
        done = max((int(o.removeprefix("replay/")) for o in store.origins("replay/")), default=-1)
        batches = sorted(r[0] for r in runs.where(F.col("batch_id") > done).collect())  # one per hour
        for at in range(0, len(batches), runs_per_commit):
            group = batches[at:at + runs_per_commit]
            append_parsed(store, fetched.where(F.col("batch_id").between(group[0], group[-1])), new_run_id(),
                          f"replay/{group[-1]}")
        requested = responses.join(listed, ["batch_id", "matchId"], "left_semi").select("response_id", "batch_id")
        counts = (requested.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("responses")))
        appended = store.appended_by("replay/").groupBy("batch_id").agg(F.count(F.lit(1)).alias("participants"))
        before = store.read("hist_match_detail").count() - appended.agg(F.coalesce(F.sum("participants"), F.lit(0))).first()[0]
        report = (runs.join(listed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("listed")), "batch_id", "left")
                  .join(counts, "batch_id", "left").join(appended, "batch_id", "left").na.fill(0)
                  .withColumn("history_lines", before + F.sum("participants").over(Window.orderBy("batch_id"))))
        report.select("batch_id", "listed", "responses", "participants", "history_lines").write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


# Reference statement (DuckDB over the landed tables).
SCHEDULE_REPLAY_SQL = f"""WITH {Q.PARTICIPANT_CTES},
runs AS (SELECT DISTINCT batch_id,
  make_timestamptz(batch_id // 1000000, (batch_id // 10000) % 100, (batch_id // 100) % 100, batch_id % 100, 5, 0.0, 'UTC') AS t
  FROM responses),
ids AS (
  SELECT batch_id, matchId FROM runs JOIN match_index ON matchType = 50 AND listed_at <= t GROUP BY batch_id, matchId
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY max(matchDate) DESC NULLS LAST, matchId DESC) <= 100),
per_run AS (
  SELECT runs.batch_id, (SELECT count(*) FROM ids WHERE ids.batch_id = runs.batch_id) AS listed,
    (SELECT count(DISTINCT response_id) FROM responses r SEMI JOIN ids USING (batch_id, matchId)
     WHERE r.batch_id = runs.batch_id) AS responses,
    (SELECT count(*) FROM ingest i SEMI JOIN ids USING (batch_id, matchId) WHERE i.batch_id = runs.batch_id) AS participants
  FROM runs)
SELECT *, (SELECT count(*) FROM hist_match_detail) + CAST(sum(participants) OVER (ORDER BY batch_id) AS BIGINT) AS history_lines
FROM per_run"""

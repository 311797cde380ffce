"""Match listings: the crawler's "newest ranked matches" request and detail pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.values import utc_floor
from matchlens.operators import sql_common as Q

RANKED_MATCH_TYPE = 50
DEFAULT_LIMIT = 100


def _candidates(index: DataFrame, cutoff: Column | None = None, keys: list[str] | None = None) -> DataFrame:
    """One row per listed id (per key): its latest non-NULL matchDate among counted rows."""
    rows = index if cutoff is None else index.filter(F.col("listed_at") <= cutoff)
    keys = keys or []
    return rows.groupBy(*keys, "matchId").agg(F.max("matchDate").alias("matchDate"))


def _order() -> list[Column]:
    """Newest first (undated last), then the larger id first."""
    return [F.col("matchDate").desc_nulls_last(), F.col("matchId").desc()]


def latest_matches(index: DataFrame, match_type: int = RANKED_MATCH_TYPE, offset: int = 0,
                   limit: int = DEFAULT_LIMIT, cutoff: Column | None = None) -> DataFrame:
    """Newest listed ids of one type: date descending (NULL last), then id descending;
    ``rank`` is the 1-based position among the kept ids (after the offset).

    Repeated listings and copies collapse in a partially aggregated group-by;
    the ordered limit is a per-partition top-k, so only ``offset + limit`` rows
    per task reach the final merge.
    """
    cands = _candidates(index.filter(F.col("matchType") == match_type), cutoff)
    top = cands.orderBy(*_order()).offset(offset).limit(limit) if offset else cands.orderBy(*_order()).limit(limit)
    # The window below sees at most ``limit`` rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_order())).cast("bigint")) \
              .select("matchId", "matchDate", "rank")


def latest_matches_per_type(index: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The newest ``limit`` ids of every match type.

    ``row_number() <= limit`` lets Spark insert a partial group limit before the
    shuffle by type, so a dominant type never gathers all its ids in one task.
    """
    cands = _candidates(index, keys=["matchType"])
    w = Window.partitionBy("matchType").orderBy(*_order())
    ranked = cands.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= limit)
    return ranked.select("matchType", "matchId", "matchDate", "rank")


def listed_ids(index: DataFrame, match_type: int = RANKED_MATCH_TYPE) -> DataFrame:
    return index.filter(F.col("matchType") == match_type).select("matchId").distinct()


def detail_lookup(responses: DataFrame, ids: DataFrame, bounded_ids: bool = False) -> DataFrame:
    """Every landed response (each response_id once) whose matchId is among ``ids``.

    ``bounded_ids`` marks an id list of known small size (a limited listing),
    which is broadcast.  Otherwise ids are matched without the bodies, and the
    bodies are shuffled once, by ``response_id``, which no re-served match skews.
    """
    cols = ["response_id", "batch_id", "fetch_pos", "matchId", "status", "body"]
    if bounded_ids:
        found = responses.select(*cols).join(F.broadcast(ids.select("matchId")), "matchId", "left_semi")
    else:
        hits = responses.select("response_id", "matchId").join(ids.select("matchId"), "matchId", "left_semi")
        found = responses.select(*cols).join(hits.select("response_id"), "response_id", "left_semi")
    return found.dropDuplicates(["response_id"]).select(*cols)


def hourly_match_volume(index: DataFrame, fetched_ids: DataFrame) -> DataFrame:
    """Ranked matches per UTC hour of play against those with at least one parsed fetch."""
    ids = (index.filter(F.col("matchType") == RANKED_MATCH_TYPE)
           .groupBy("matchId").agg(F.min("matchDate").alias("t"))
           .filter(F.col("t").isNotNull()))
    fetched = fetched_ids.select("matchId").distinct().withColumn("_f", F.lit(1))
    j = ids.join(fetched, "matchId", "left")
    g = j.groupBy(utc_floor(F.col("t"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("listed"), F.count("_f").alias("fetched"))
    return g.withColumn("coverage", F.col("fetched") / F.col("listed"))


# Reference statements (DuckDB over the landed tables), compared with the jobs in tests.
LATEST_MATCHES_SQL = """WITH c AS (
  SELECT matchId, max(matchDate) AS matchDate FROM match_index WHERE matchType = 50 GROUP BY matchId)
SELECT matchId, matchDate, CAST(row_number() OVER (ORDER BY matchDate DESC NULLS LAST, matchId DESC) AS BIGINT) AS rank
FROM c QUALIFY rank <= 100"""
LATEST_MATCHES_PER_TYPE_SQL = """WITH c AS (
  SELECT matchType, matchId, max(matchDate) AS matchDate FROM match_index GROUP BY matchType, matchId)
SELECT matchType, matchId, matchDate,
  CAST(row_number() OVER (PARTITION BY matchType ORDER BY matchDate DESC NULLS LAST, matchId DESC) AS BIGINT) AS rank
FROM c QUALIFY rank <= 100"""
DETAIL_LOOKUP_SQL = """SELECT response_id, batch_id, fetch_pos, matchId, status, body
FROM (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id)
WHERE matchId IN (SELECT matchId FROM match_index WHERE matchType = 50)"""
HOURLY_MATCH_VOLUME_SQL = f"""WITH {Q.PARTICIPANT_CTES},
ids AS (SELECT matchId, min(matchDate) AS t FROM match_index WHERE matchType = 50 GROUP BY matchId
        HAVING min(matchDate) IS NOT NULL),
f AS (SELECT DISTINCT matchId FROM explode)
SELECT to_timestamp(epoch_us(ids.t) // 3600000000 * 3600) AS hour, count(*) AS listed,
       count(f.matchId) AS fetched, count(f.matchId) / count(*) AS coverage
FROM ids LEFT JOIN f ON f.matchId = ids.matchId GROUP BY 1"""

"""Hourly ingest: landed responses -> participant rows -> appended to the four histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators import listing as L
from matchlens.operators import participants as PP
from matchlens import schema as S
from matchlens.operators import sql_common as Q
from matchlens.operators.positions import with_append_lines
from matchlens.sources.history_store import HistoryStore
from matchlens.sources.workspace import new_run_id, staged


def append_parsed(store: HistoryStore, parsed: DataFrame, run_id: str, origin: str | None = None) -> DataFrame:
    """Append the participants among written ``parsed`` rows to all four histories, recoded and on new lines
    after the largest one, and set the bad responses aside, in one committed run.  Returns the appended rows."""
    store.set_aside(PP.set_aside(parsed), run_id)
    rows = PP.ingest_filter(PP.readable(parsed))
    return store.append(with_append_lines(rows, store.max_line() + F.lit(1)), run_id, origin)


def ingest(store: HistoryStore, responses: DataFrame, run_id: str | None = None) -> DataFrame:
    """Ingest every landed response: the kept, recoded participant rows are appended and
    the unreadable responses set aside, both in one committed run."""
    run_id = run_id or new_run_id()
    # Counting, numbering and both outputs read these compact rows and not the bodies.
    with staged(PP.parsed(responses), store.staging_folder(run_id)) as parsed:
        return append_parsed(store, parsed, run_id).drop("line")


def run_time(batch_id: int) -> dt.datetime:
    """A run ``yyyymmddhh`` starts at minute 5 of that UTC hour."""
    s = str(batch_id)
    return dt.datetime(int(s[0:4]), int(s[4:6]), int(s[6:8]), int(s[8:10]), 5, tzinfo=dt.timezone.utc)


def run_responses(index: DataFrame, responses: DataFrame, batch_id: int,
                  limit: int = L.DEFAULT_LIMIT) -> DataFrame:
    """The responses one scheduled run fetched: its batch, for the newest listed ranked ids."""
    ids = L.latest_matches(index, cutoff=F.lit(run_time(batch_id)), limit=limit).select("matchId")
    batch = responses.filter(F.col("batch_id") == batch_id)
    # The id list is a limited listing: its size is bounded by ``limit``.
    return batch.join(F.broadcast(ids), "matchId", "left_semi")


def hourly_run(store: HistoryStore, index: DataFrame, responses: DataFrame, batch_id: int,
               run_id: str | None = None) -> DataFrame:
    return ingest(store, run_responses(index, responses, batch_id), run_id)


# Reference statement (DuckDB over the landed tables) for one run, with B the latest
# run present: the ingest rows of run B's responses for the newest 100 ranked ids
# listed by minute 5 of hour B.
HOURLY_INGEST_RUN_SQL = f"""WITH {Q.PARTICIPANT_CTES},
b AS (SELECT max(batch_id) AS b FROM responses),
t AS (SELECT make_timestamptz(b // 1000000, (b // 10000) % 100, (b // 100) % 100, b % 100, 5, 0.0, 'UTC') AS t FROM b),
ids AS (
  SELECT matchId FROM (
    SELECT matchId, max(matchDate) AS md FROM match_index, t
    WHERE matchType = 50 AND listed_at <= t.t GROUP BY matchId)
  ORDER BY md DESC NULLS LAST, matchId DESC LIMIT 100)
SELECT {Q.PARTICIPANT_COLUMNS_SQL} FROM ingest
WHERE batch_id = (SELECT b FROM b) AND matchId IN (SELECT matchId FROM ids)"""


# Reference statement (DuckDB over the landed tables): the match-detail history after one
# ingest of all responses, the new lines numbered after the largest existing line.
HISTORY_APPEND_SQL = f"""WITH {Q.PARTICIPANT_CTES},
base_max AS (SELECT coalesce(max(line), 0) AS m FROM (
  SELECT line FROM hist_match_detail UNION ALL SELECT line FROM hist_shoot
  UNION ALL SELECT line FROM hist_pass UNION ALL SELECT line FROM hist_defence))
SELECT line, matchId, {", ".join(S.history_field_names("hist_match_detail"))} FROM hist_match_detail
UNION ALL
SELECT (SELECT m FROM base_max) + row_number() OVER (ORDER BY batch_id, fetch_pos, response_id, slot), matchId,
  {", ".join(f"CAST({f} AS VARCHAR)" for f in S.MATCH_DETAIL_FIELDS)}
FROM ingest"""

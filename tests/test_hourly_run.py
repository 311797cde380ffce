"""One scheduled run: newest ranked ids listed before the run, their responses of that run."""

import datetime as dt
import json

from matchlens import schema as S
from matchlens.operators import listing
from matchlens.plans.ingest import run_responses, run_time


def _utc(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_run_time_is_minute_five_of_the_hour():
    assert run_time(2026030213) == _utc(2026, 3, 2, 13, 5)


def test_run_takes_listed_ids_of_its_own_batch(spark):
    # Made-up listings: x and y listed before 13:05, z only after, w is not ranked.
    index = spark.createDataFrame([
        ("x", 50, _utc(2026, 3, 2, 12, 50), _utc(2026, 3, 2, 13, 1)),
        ("y", 50, _utc(2026, 3, 2, 12, 40), _utc(2026, 3, 2, 13, 2)),
        ("z", 50, _utc(2026, 3, 2, 13, 0), _utc(2026, 3, 2, 13, 30)),
        ("w", 52, _utc(2026, 3, 2, 12, 55), _utc(2026, 3, 2, 13, 0)),
    ], S.MATCH_INDEX_SCHEMA)
    body = json.dumps({"matchInfo": []})
    at = _utc(2026, 3, 2, 13, 6)
    responses = spark.createDataFrame([
        (1, 2026030213, 0, "x", at, at, 200, body),
        (2, 2026030213, 1, "z", at, at, 200, body),
        (3, 2026030213, 2, "w", at, at, 200, body),
        (4, 2026030212, 0, "y", at, at, 200, body),
        (5, 2026030213, 3, "y", at, at, 200, body),
    ], S.RESPONSES_SCHEMA)
    got = sorted(r["response_id"] for r in run_responses(index, responses, 2026030213).collect())
    assert got == [1, 5]


def test_latest_matches_orders_by_date_then_id_and_ranks_after_offset(spark):
    # Made-up listings, one undated and one listed twice.
    index = spark.createDataFrame([
        ("a", 50, _utc(2026, 3, 1), _utc(2026, 3, 1)),
        ("b", 50, _utc(2026, 3, 2), _utc(2026, 3, 2)),
        ("c", 50, _utc(2026, 3, 2), _utc(2026, 3, 2)),
        ("d", 50, None, _utc(2026, 3, 3)),
        ("a", 50, _utc(2026, 3, 4), _utc(2026, 3, 4)),
    ], S.MATCH_INDEX_SCHEMA)
    rows = listing.latest_matches(index).collect()
    assert [(r["matchId"], r["rank"]) for r in rows] == [("a", 1), ("c", 2), ("b", 3), ("d", 4)]
    later = listing.latest_matches(index, offset=1, limit=2).collect()
    assert [(r["matchId"], r["rank"]) for r in later] == [("c", 1), ("b", 2)]

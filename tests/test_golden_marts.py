"""The nineteen result measures on the hand-made fixture, by every route."""

import golden
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions import measures as M
from matchlens.operators import marts, participants
from matchlens.plans.ingest import ingest
from matchlens.plans.refresh import refresh
from matchlens.sources.history_store import HistoryStore


def _responses(spark):
    return spark.createDataFrame(golden.responses_rows(), S.RESPONSES_SCHEMA)


def _as_dict(df):
    return {r["matchResult"]: tuple(r[c] for c in M.RESULT_MEASURE_COLUMNS) for r in df.collect()}


def test_row_counts(spark):
    rows = participants.ingest_rows(_responses(spark))
    assert rows.count() == 11
    assert participants.first_fetch(rows).count() == 9


def test_single_pass_marts(spark):
    got = _as_dict(marts.single_pass(participants.ingest_rows(_responses(spark))))
    assert got == golden.EXPECTED


def test_single_pass_ignores_partitioning(spark):
    r = _responses(spark)
    for n in (1, 3, 7):
        got = _as_dict(marts.single_pass(participants.ingest_rows(r.repartition(n))))
        assert got == golden.EXPECTED


def test_history_route_equals_single_pass(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "history"))
    written = ingest(store, _responses(spark))
    assert written.count() == 11
    combined = refresh(spark, store.read_all(), str(tmp_path / "refresh"))
    assert _as_dict(combined) == golden.EXPECTED


def test_dedupe_counts_each_participant_once(spark):
    first = participants.first_fetch(participants.ingest_rows(_responses(spark)))
    m3 = first.filter(F.col("matchId") == "m3").select("batch_id").distinct().collect()
    assert [r[0] for r in m3] == [1]

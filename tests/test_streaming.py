"""Streaming jobs resume from their checkpoint and end where the batch jobs are."""

import golden
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions import measures as M
from matchlens.operators import participants as PP
from matchlens.sources import tables as T
from matchlens.sources.history_store import HistoryStore
from matchlens.sources.versioned import VersionedTables
from matchlens.streaming import jobs as SJ


def _land(spark, folder, rows):
    spark.createDataFrame(rows, S.RESPONSES_SCHEMA).write.mode("append").parquet(folder)


def test_marts_stream_over_two_runs_equals_the_fixture(spark, tmp_path):
    rows = golden.responses_rows()
    landing, marts, chk = str(tmp_path / "landing"), str(tmp_path / "marts"), str(tmp_path / "chk")
    for batch in (1, 2):
        _land(spark, landing, [r for r in rows if r[1] == batch])
        SJ.start_marts(SJ.landed_responses(spark, landing), marts, chk).awaitTermination()
    got = {r["matchResult"]: tuple(r[c] for c in M.RESULT_MEASURE_COLUMNS)
           for r in VersionedTables(spark, marts).read("marts").collect()}
    assert got == golden.EXPECTED


def test_ingest_stream_ignores_redelivered_copies(spark, tmp_path):
    rows = golden.responses_rows()
    landing, sink, chk = str(tmp_path / "landing"), str(tmp_path / "rows"), str(tmp_path / "chk")
    _land(spark, landing, rows)
    SJ.start_ingest(SJ.landed_responses(spark, landing), sink, chk).awaitTermination()
    # The same responses land again later; nothing new may be appended.
    _land(spark, landing, rows)
    SJ.start_ingest(SJ.landed_responses(spark, landing), sink, chk).awaitTermination()
    out = spark.read.parquet(sink)
    assert out.count() == 11
    assert out.select("response_id", "slot").distinct().count() == 11
    assert out.filter(F.col("matchEndType") == 4).count() == 0


def test_first_landed_participants_whatever_the_file_order(spark, small_dir, tmp_path):
    responses = T.responses(spark, small_dir).select(*S.RESPONSES_SCHEMA.names)
    landing, sink, chk = str(tmp_path / "landing"), str(tmp_path / "rows"), str(tmp_path / "chk")
    for part in (0, 1):
        mixed = responses.filter(F.pmod(F.xxhash64("response_id"), F.lit(2)) == part)
        mixed.repartition(20, F.xxhash64("response_id", "matchId")).write.mode("append").parquet(landing)
        SJ.start_dedupe_ingest(SJ.landed_responses(spark, landing, 7), sink, chk).awaitTermination()
    landed = PP.ingest_rows(responses).join(responses.select("response_id", "landed_at").distinct(), "response_id")
    expected = SJ.first_landed(landed).select("matchId", "slot", "response_id")
    got = SJ.admitted_participants(spark, sink).select("matchId", "slot", "response_id")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_history_stream_appends_each_response_once(spark, small_dir, tmp_path):
    rows = golden.responses_rows()
    landing = str(tmp_path / "landing")
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    before = store.read("hist_pass")
    lines, largest = before.count(), before.agg(F.max("line")).first()[0]

    def run(checkpoint):
        SJ.start_history_ingest(SJ.landed_responses(spark, landing), store, str(tmp_path / checkpoint)).awaitTermination()
        return {name: sorted(r.line for r in df.where(F.col("line") > largest).select("line").collect())
                for name, df in store.read_all().items()}

    _land(spark, landing, [r for r in rows if r[1] == 1])
    first = run("chk")
    assert len({tuple(new) for new in first.values()}) == 1 and 0 < len(first["hist_pass"]) < 11
    # The first run's responses land again, late, with the second run.
    _land(spark, landing, rows)
    second = run("chk")
    assert all(new == list(range(largest + 1, largest + 12)) for new in second.values())
    assert second["hist_pass"][:len(first["hist_pass"])] == first["hist_pass"]
    # Without its checkpoint the stream reads everything anew.
    assert run("new-chk") == second
    assert store.read("hist_pass").count() == lines + 11


def test_a_new_checkpoint_on_the_same_folder_shows_its_own_results(spark, tmp_path):
    rows = golden.responses_rows()
    landing, marts, quality = str(tmp_path / "landing"), str(tmp_path / "marts"), str(tmp_path / "quality")
    for batch in (1, 2):
        _land(spark, landing, [r for r in rows if r[1] == batch])
        SJ.start_marts(SJ.landed_responses(spark, landing), marts, str(tmp_path / "a")).awaitTermination()
        SJ.start_quality_monitor(SJ.landed_responses(spark, landing), quality, str(tmp_path / "b")).awaitTermination()
    before = sorted(map(str, VersionedTables(spark, quality).read("quality").collect()))
    SJ.start_marts(SJ.landed_responses(spark, landing), marts, str(tmp_path / "c")).awaitTermination()
    SJ.start_quality_monitor(SJ.landed_responses(spark, landing), quality, str(tmp_path / "d")).awaitTermination()
    got = {r["matchResult"]: tuple(r[c] for c in M.RESULT_MEASURE_COLUMNS)
           for r in VersionedTables(spark, marts).read("marts").collect()}
    assert got == golden.EXPECTED
    assert sorted(map(str, VersionedTables(spark, quality).read("quality").collect())) == before


def test_stream_state_holds_one_key_per_response(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, landing, golden.responses_rows())
    query = SJ.start_ingest(SJ.landed_responses(spark, landing), str(tmp_path / "rows"), str(tmp_path / "chk"))
    query.awaitTermination()
    keys = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert keys == len({r[0] for r in golden.responses_rows()})

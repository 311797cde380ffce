"""Jobs that work on one lasting set of histories: replay and cleanup; and the reports on missing data."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchlens import jobs
from matchlens import schema as S
from matchlens.operators import gaps
from matchlens.operators.shots import shots_of
from matchlens.plans import cleanup, ingest, repair, replay
from matchlens.sources import tables as T
from matchlens.sources.history_store import HistoryStore
from matchlens.sources.versioned import VersionedTables


def _lines(store):
    return {name: sorted(map(tuple, df.collect()), key=repr) for name, df in store.read_all().items()}


def test_a_replay_that_fails_goes_on_where_it_stopped(spark, small_dir, tmp_path, monkeypatch):
    index, responses = T.match_index(spark, small_dir), T.responses(spark, small_dir)
    whole = HistoryStore(spark, str(tmp_path / "whole"), base_dir=small_dir)
    report = sorted(map(tuple, replay.replay(whole, index, responses).collect()))
    broken = HistoryStore(spark, str(tmp_path / "broken"), base_dir=small_dir)
    append, calls = replay.append_parsed, []

    def failing(*args):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made-up failure")
        return append(*args)

    monkeypatch.setattr(replay, "append_parsed", failing)
    with pytest.raises(OSError):
        replay.replay(broken, index, responses, runs_per_commit=80)
    kept = broken.read("hist_pass").count()
    assert T.read_table(spark, small_dir, "hist_pass").count() < kept < whole.read("hist_pass").count()
    again = replay.replay(broken, index, responses, runs_per_commit=80)
    assert sorted(map(tuple, again.collect())) == report
    assert _lines(broken) == _lines(whole)


def test_a_replay_appends_what_single_runs_do(spark, small_dir, tmp_path):
    index, responses = T.match_index(spark, small_dir), T.responses(spark, small_dir)
    some = [r[0] for r in responses.select("batch_id").distinct().orderBy("batch_id").limit(4).collect()]
    one_by_one = HistoryStore(spark, str(tmp_path / "single"), base_dir=small_dir)
    for batch in some:
        ingest.hourly_run(one_by_one, index, responses, batch)
    together = HistoryStore(spark, str(tmp_path / "replay"), base_dir=small_dir)
    replay.replay(together, index, responses.where(F.col("batch_id").isin(some)))
    assert _lines(together) == _lines(one_by_one)


def test_cleaning_keeps_text_and_removes_nothing_the_second_time(spark, small_dir, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    before = {name: {r.line: tuple(r) for r in df.collect()} for name, df in store.read_all().items()}
    kept = {r.line for r in cleanup.clean_histories(store).collect()}
    assert 0 < len(kept) < len(before["hist_pass"])
    after = _lines(store)
    assert after == {name: sorted((rows[line] for line in kept), key=repr) for name, rows in before.items()}
    assert {r.copies for r in cleanup.clean_histories(store).collect()} == {1}
    assert _lines(store) == after
    # New participants still get new lines.
    ingest.ingest(store, T.responses(spark, small_dir))
    assert store.read("hist_pass").select("line").distinct().count() == store.read("hist_pass").count() > len(kept)


def test_a_failed_cleanup_changes_no_history(spark, small_dir, tmp_path, monkeypatch):
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    before = _lines(store)
    hists = store.read_all()
    hists["hist_defence"] = hists["hist_defence"].withColumn("blockTry", F.raise_error(F.lit("made-up failure")))
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(hists, store.view())
    assert _lines(store) == before


def _response(n, batch, good):
    element = {"matchDetail": {"matchEndType": 0}, "shoot": {}, "pass": {}, "defence": {}}
    body = json.dumps({"matchInfo": [element] if good else []})
    return (n, batch, 0, f"m{n}", None, None, 200, body)


def test_outages_reach_across_midnight_and_month_ends(spark):
    rows = [_response(1, 2024022822, True), _response(2, 2024022823, False), _response(3, 2024022823, False),
            _response(3, 2024022823, False), _response(4, 2024030101, True), _response(5, 2024030102, False)]
    got = sorted(map(tuple, gaps.ingest_outages(spark.createDataFrame(rows, S.RESPONSES_SCHEMA)).collect()))
    hour = dt.datetime
    assert got == [(hour(2024, 2, 28, 23), hour(2024, 3, 1, 0), 26, 25, 2), (hour(2024, 3, 1, 2), hour(2024, 3, 1, 2), 1, 0, 1)]
    assert gaps.ingest_outages(spark.createDataFrame([], S.RESPONSES_SCHEMA)).collect() == []


def test_shots_lie_in_the_cell_of_their_written_decimals(spark):
    shots = ['{"x": 0.3, "y": 1, "result": 2}', '{"x": 0.7, "y": 0.299999999999999, "result": null}', '{"x": null, "y": 1}',
             '{"y": 1}', "7", '{"x": 0.60, "y": 6e-1}']
    df = spark.createDataFrame([(f"[{', '.join(shots)}]",), (None,), ("{}",), ("5",)], "d string")
    got = [[tuple(s) for s in r.s or []] for r in df.select(shots_of(F.col("d")).alias("s")).collect()]
    assert got == [[(2, 3, 10), (None, 7, 2), (None, 6, 6)], [], [], []]


def test_repair_keeps_aligned_histories_and_sets_lone_lines_aside(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(repair, "LINE_RANGE", 16)
    aligned = T.histories(spark, small_dir)
    kept = repair.repair_histories(spark, aligned, str(tmp_path / "a")).collect()
    assert len(kept) == aligned["hist_pass"].count()
    assert all(r.detail_pos == r.shoot_pos == r.pass_pos == r.defence_pos for r in kept)
    broken = {**aligned, "hist_shoot": aligned["hist_shoot"].where("line % 7 != 0")}
    pairs = repair.repair_histories(spark, broken, str(tmp_path / "b")).count()
    tables = VersionedTables(spark, str(tmp_path / "b"))
    assert {tables.read(name).count() for name in S.HISTORY_TABLES} == {pairs}
    alone = {r["name"]: r["count"] for r in tables.read("unpaired").groupBy("name").count().collect()}
    assert {name: df.count() - pairs for name, df in broken.items()} == {name: alone.get(name, 0) for name in S.HISTORY_TABLES}
    again = repair.repair_histories(spark, {name: tables.read(name) for name in S.HISTORY_TABLES}, str(tmp_path / "c"))
    assert {(r.id, r.detail_pos, r.shoot_pos, r.pass_pos, r.defence_pos) for r in again.collect()} == \
        {(i,) * 5 for i in range(1, pairs + 1)}

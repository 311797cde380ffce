"""Storage guarantees: all-or-nothing appends and refreshes, exact CSV round trips, bootstrap."""

import csv
import random

import pytest
from pyspark.sql import functions as F

import golden
from matchlens import jobs
from matchlens import schema as S
from matchlens.operators import participants, positions
from matchlens.plans import refresh as R
from matchlens.plans.bootstrap import bootstrap
from matchlens.plans.ingest import ingest
from matchlens.plans.upsert import ParticipantTable
from matchlens.sources import history_csv as C
from matchlens.sources.history_store import HistoryStore
from matchlens.sources import tables as T
from matchlens.sources.tables import histories
from matchlens.sources.versioned import VersionedTables


def _responses(spark):
    return spark.createDataFrame(golden.responses_rows(), S.RESPONSES_SCHEMA)


def test_appended_lines_follow_run_request_response_and_slot(spark, monkeypatch):
    monkeypatch.setattr(positions, "FETCH_RANGE", 3)
    rows = [(b, f, r, s) for b in (2, 1, 5) for f in range(8) for r in (9 - f, 20) for s in (0, 1)]
    df = spark.createDataFrame(rows, "batch_id long, fetch_pos long, response_id long, slot long").repartition(5)
    got = positions.with_append_lines(df, F.lit(100)).orderBy("line").collect()
    assert [tuple(r) for r in got] == [(*r, 100 + i) for i, r in enumerate(sorted(rows))]


def test_ingest_appends_aligned_lines_after_the_history(spark, small_dir, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    before = store.read("hist_match_detail").agg(F.max("line"), F.count(F.lit(1))).first()
    rows = ingest(store, _responses(spark))
    hist = store.read_all()
    lines = {name: sorted(r[0] for r in df.filter(F.col("line") > before[0]).select("line").collect())
             for name, df in hist.items()}
    assert all(v == list(range(before[0] + 1, before[0] + 12)) for v in lines.values())
    assert rows.count() == 11
    assert hist["hist_shoot"].columns[-1] == "goalPenaltykick"


def test_failed_append_leaves_histories_unchanged(spark, small_dir, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    counts = {n: df.count() for n, df in store.read_all().items()}
    # A made-up row whose line type cannot be written as a number makes the run fail part-way.
    bad = participants.ingest_rows(_responses(spark)).withColumn(
        "line", F.raise_error(F.lit("disk full")).cast("bigint"))
    with pytest.raises(Exception):
        store.append(bad, "broken-run")
    assert {n: df.count() for n, df in store.read_all().items()} == counts


def test_refresh_failure_keeps_previous_marts(spark, small_dir, tmp_path):
    root = str(tmp_path / "refresh")
    hists = histories(spark, small_dir)
    first = {r["matchResult"]: r["gamepad_count"] for r in R.refresh(spark, hists, root).collect()}
    broken = dict(hists)
    broken["hist_shoot"] = hists["hist_shoot"].filter(F.col("line") > 5)
    with pytest.raises(R.RefreshError):
        R.refresh(spark, broken, root)
    tables = VersionedTables(spark, root)
    kept = {r["matchResult"]: r["gamepad_count"] for r in tables.read("matchResult_with_match_detail").collect()}
    assert kept == first


def test_refresh_rejects_non_numeric_text(spark, small_dir, tmp_path):
    hists = histories(spark, small_dir)
    hists["hist_pass"] = hists["hist_pass"].withColumn(
        "passTry", F.when(F.col("line") == 3, F.lit("n/a")).otherwise(F.col("passTry")))
    with pytest.raises(Exception, match="non-numeric"):
        R.refresh(spark, hists, str(tmp_path / "refresh"))


def test_csv_round_trip_keeps_text_and_alignment(spark, tmp_path):
    # Made-up history lines with spaces, quotes, commas, a line break, Korean text and NULL vs empty.
    rows = [(5, "a,b", None, "기권", None, None, None, None, None, None, None, None, None, None, None, " keyboard "),
            (9, 'q"x', "202603", "", "0", "1", None, None, None, None, None, None, None, None, "7.1", "line\nbreak"),
            (2, "m2", "3.0", "win", "0", "0", "0", "0", "0", "0", "0", "0", "50", "0", "6.5", "gamepad")]
    df = spark.createDataFrame(rows, S.history_schema("hist_match_detail"))
    path = str(tmp_path / "csv" / "hist_match_detail")
    C.write_history_csv(df, path, chunk_lines=4)
    back = C.read_history_csv(spark, path, "hist_match_detail").orderBy("line").collect()
    expected = sorted(rows, key=lambda r: r[0])
    assert [tuple(r)[1:] for r in back] == [r[1:] for r in expected]
    assert [r["line"] for r in back] == [1, 2, 3]
    assert C.header_line(spark, path) == ",".join(S.history_columns("hist_match_detail")[1:])


def test_bootstrap_creates_only_absent_tables(spark, small_dir, tmp_path):
    target = tmp_path / "hist"
    target.mkdir()
    existing = spark.read.parquet(f"{small_dir}/hist_pass.parquet")
    existing.write.parquet(str(target / "hist_pass.parquet"))
    first = {r["name"]: (r["created"], r["rows"]) for r in bootstrap(spark, str(target)).collect()}
    assert first["hist_pass"] == (False, existing.count())
    assert first["hist_shoot"] == (True, 0)
    again = {r["name"]: r["created"] for r in bootstrap(spark, str(target)).collect()}
    assert not any(again.values())
    cols = spark.read.parquet(str(target / "hist_shoot.parquet")).columns
    assert cols == S.history_columns("hist_shoot")


def test_upsert_run_by_run_equals_all_at_once(spark, tmp_path):
    rows = participants.ingest_rows(_responses(spark))
    one = ParticipantTable(spark, str(tmp_path / "one"))
    for b in (2, 1, 2):
        one.merge(rows.filter(F.col("batch_id") == b))
    together = ParticipantTable(spark, str(tmp_path / "all")).merge(rows)
    key = ["matchId", "slot", "response_id"]
    assert sorted(map(tuple, one.current().select(*key).collect())) == \
        sorted(map(tuple, together.select(*key).collect()))
    assert together.count() == 9


def test_ingest_sets_bad_responses_aside(spark, small_dir, tmp_path):
    responses = T.responses(spark, small_dir)
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    ingest(store, responses)
    kept = sorted(tuple(r) for r in store.bad_responses().collect())
    expected = sorted(tuple(r) for r in participants.bad_responses(responses).collect())
    assert kept == expected and kept


def test_compaction_keeps_the_history_and_later_runs(spark, small_dir, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    ingest(store, _responses(spark))
    before = {n: sorted(map(tuple, df.collect())) for n, df in store.read_all().items()}
    store.compact()
    assert {n: sorted(map(tuple, df.collect())) for n, df in store.read_all().items()} == before
    ingest(store, _responses(spark))
    after = store.read("hist_defence")
    assert after.count() == len(before["hist_defence"]) + 11
    assert after.select("line").distinct().count() == after.count()


def test_a_view_stays_the_same_while_runs_are_committed(spark, small_dir, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "log"), base_dir=small_dir)
    view = store.view()
    before = store.read("hist_shoot", view).count()
    ingest(store, _responses(spark))
    assert {df.count() for df in store.read_all(view).values()} == {before}
    assert store.read("hist_shoot").count() == before + 11


def test_the_same_run_in_a_lasting_folder_appends_twice(spark, small_dir, tmp_path):
    folder = str(tmp_path / "store")
    first = jobs.history_append(spark, small_dir, folder).count()
    added = first - T.read_table(spark, small_dir, "hist_match_detail").count()
    assert added > 0 and jobs.history_append(spark, small_dir, folder).count() == first + added


def test_empty_history_exports_its_header(spark, tmp_path):
    empty = {t: spark.createDataFrame([], S.history_schema(t)) for t in S.HISTORY_TABLES}
    report = {r["name"]: (r["data_lines"], r["header"]) for r in C.export_histories(spark, empty, str(tmp_path)).collect()}
    assert report == {t: (0, ",".join(S.history_columns(t)[1:])) for t in S.HISTORY_TABLES}


def test_lines_that_another_run_took_are_not_committed_again(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "log"))
    rows = participants.ingest_rows(_responses(spark)).withColumn("line", F.monotonically_increasing_id() + 1)
    store.append(rows, "first")
    with pytest.raises(RuntimeError, match="another run"):
        store.append(rows, "second")
    assert store.committed_runs() == ["first"]


@pytest.fixture
def tiny_splits(spark):
    """Files are read in pieces of 50 bytes."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_csv_file_is_read_in_many_splits(spark, tmp_path, tiny_splits, line_end):
    # Made-up values with line breaks, quotes, commas and spaces, in two files.
    rng = random.Random(4)
    parts = ["a", "b\nc", "\n\n", '"', ",", " ", "\r\n", "승", "x" * 70]
    rows = [["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(5)] for _ in range(300)]
    for name, some in (("1.csv", rows[:290]), ("2.csv", rows[290:])):
        with open(tmp_path / name, "w", newline="") as f:
            writer = csv.writer(f, lineterminator=line_end)
            writer.writerows([["matchId", "a\nheader", "x", "y", "z"], *some])
    back = C.read_history_csv(spark, str(tmp_path), "hist_defence").orderBy("line").collect()
    assert [list(r) for r in back] == [[i + 1, *r] for i, r in enumerate(rows)]
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4


def _write_csv(folder, texts):
    paths = {}
    for name in S.HISTORY_TABLES:
        paths[name] = f"{folder}/{name}.csv"
        with open(paths[name], "w") as f:
            f.write(texts.get(name) or ",".join(S.history_columns(name)[1:]) + "\n")
    return paths


def test_refresh_from_csv_refuses_bad_files_and_keeps_the_last_version(spark, small_dir, tmp_path):
    root = str(tmp_path / "marts")
    for name, df in histories(spark, small_dir).items():
        C.write_history_csv(df, f"{tmp_path}/csv/{name}")
    good = {name: f"{tmp_path}/csv/{name}" for name in S.HISTORY_TABLES}
    first = sorted(map(str, R.refresh_from_csv(spark, good, root).collect()))
    assert first == sorted(map(str, jobs.match_refresh(spark, small_dir).collect()))
    header = "matchId,a,b,c,d\n"
    for text in (header + "m,1,2,3\n", header + "m,1,2,3,4,5\n", header + "m,1,2,3,4\n", header + 'm,1,2,3,"4\n',
                 header + "m,1,2,3,four\n", header + "\n"):
        with pytest.raises(Exception):
            R.refresh_from_csv(spark, _write_csv(str(tmp_path), {"hist_defence": text}), root)
    versions = R.refresh_versions(spark, root).collect()
    assert len(versions) == 8 and all(v.version == 1 and v.current for v in versions)
    assert R.refresh_from_csv(spark, _write_csv(str(tmp_path), {}), root).collect() == []
    assert sorted({(v.version, v.current) for v in R.refresh_versions(spark, root).collect()}) == [(1, False), (2, True)]


def test_an_ingest_leaves_no_staged_rows(spark, small_dir, tmp_path):
    ingest(HistoryStore(spark, str(tmp_path), base_dir=small_dir), _responses(spark))
    assert list((tmp_path / "staged").iterdir()) == []


def test_versions_of_the_same_second_keep_their_order(spark, tmp_path, monkeypatch):
    tables = VersionedTables(spark, str(tmp_path))
    for version in ("same-b", "same-a"):
        tables.stage(version, "t", spark.range(len(version)))
        tables.commit(version, ["t"])
    assert tables.current_version() == "same-a"

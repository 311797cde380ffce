"""The four aligned histories as a layered, append-only store.

* **base**: the history as first imported (``<base>/<name>.parquet``), read-only.
* **runs**: each ingest run writes its participants (typed, wide) and the four
  section tables (text, as the history files hold them) into
  ``<log>/<table>/run=<id>``, then a commit marker into ``<log>/_commits``.

Readers see the base plus committed runs only, so a run that fails part-way
leaves all four histories unchanged.  The result labels are recoded on read,
which applies the ingest's recoding to the whole history (it is idempotent).

``compact`` rewrites the current history as a snapshot and records which runs
it covers; readers then take the latest snapshot plus the runs committed
after it, so the number of folders a read lists stays small however many
hourly runs have been appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from matchlens import schema as S
from matchlens.functions.values import recode_result
from matchlens.plans.concurrent import run_all
from matchlens.sources.tables import HISTORY_NAMES, table_path
from matchlens.sources.workspace import new_run_id

PARTICIPANTS = "participants"
BAD_SCHEMA = "response_id bigint, batch_id bigint, matchId string, reason string"
#: ``origin`` names what a run appended where that must not be appended twice.
COMMIT_SCHEMA = "run_id string, rows bigint, last_line bigint, origin string"
SNAPSHOT_SCHEMA = "number bigint, snapshot_id string, covered array<string>"


class HistoryStore:
    def __init__(self, spark: SparkSession, log_dir: str, base_dir: str | None = None):
        self.spark = spark
        self.log_dir = log_dir.rstrip("/")
        self.base_dir = base_dir

    # -- reading -------------------------------------------------------------

    def committed_runs(self) -> list[str]:
        """Ids of committed runs (one small row per run)."""
        return sorted(r[0] for r in self._commits().select("run_id").distinct().collect())

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.log_dir}/_commits")
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def _snapshots(self) -> DataFrame:
        try:
            return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.log_dir}/_snapshots")
        except AnalysisException:
            return self.spark.createDataFrame([], SNAPSHOT_SCHEMA)

    def _latest_snapshot(self) -> tuple[str, set[str]] | None:
        row = self._snapshots().orderBy(F.col("number").desc()).select("snapshot_id", "covered").first()
        return None if row is None else (row[0], set(row[1]))

    def _base(self, name: str, snapshot: str | None) -> DataFrame | None:
        if snapshot is not None:
            return self.spark.read.parquet(f"{self.log_dir}/snapshot={snapshot}/{name}")
        if self.base_dir is None:
            return None
        try:
            return self.spark.read.parquet(table_path(self.base_dir, name))
        except AnalysisException:
            return None

    def view(self) -> tuple[str | None, list[str], list[str]]:
        """What a reader sees now: the latest snapshot, the runs in it, and the runs committed since.

        Tables read with the same view hold the same lines, whatever is committed meanwhile.
        """
        snapshot, covered = self._latest_snapshot() or (None, set())
        return snapshot, sorted(covered), [r for r in self.committed_runs() if r not in covered]

    def _run_paths(self, table: str, runs: list[str]) -> list[str]:
        return [f"{self.log_dir}/{table}/run={r}" for r in runs]

    def read(self, name: str, view: tuple[str | None, list[str], list[str]] | None = None) -> DataFrame:
        """One history table as stored text: base lines, then every committed run."""
        snapshot, _, runs = view or self.view()
        cols = S.history_columns(name)
        schema = S.history_schema(name)
        parts = []
        base = self._base(name, snapshot)
        if base is not None:
            parts.append(base.select(*[F.col(f"`{c}`").cast("bigint" if c == "line" else "string").alias(c)
                                       for c in cols]))
        if runs:
            parts.append(self.spark.read.schema(schema).parquet(*self._run_paths(name, runs)).select(*cols))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        if name == "hist_match_detail":
            out = out.withColumn("matchResult", recode_result(F.col("matchResult")))
        return out

    def read_all(self, view: tuple[str | None, list[str], list[str]] | None = None) -> dict[str, DataFrame]:
        view = view or self.view()
        return {name: self.read(name, view) for name in HISTORY_NAMES}

    def staging_folder(self, run_id: str) -> str:
        """Where a run may keep rows until it has committed."""
        return f"{self.log_dir}/staged/run={run_id}"

    def origins(self, prefix: str) -> list[str]:
        """Origins of committed runs that start with ``prefix``."""
        return [r[0] for r in self._commits().where(F.col("origin").startswith(prefix)).select("origin").collect()]

    def streamed_responses(self, except_query: str) -> DataFrame | None:
        """Ids of the responses that streams other than ``except_query`` appended or set aside."""
        query = F.split_part("origin", F.lit("/"), F.lit(1))
        runs = [r[0] for r in self._commits().where(query != except_query).select("run_id").collect()]
        if not runs:
            return None
        return (self.spark.read.parquet(*self._run_paths(PARTICIPANTS, runs)).select("response_id")
                .unionByName(self.spark.read.parquet(*self._run_paths("bad_responses", runs)).select("response_id")))

    def appended_by(self, origin: str) -> DataFrame:
        """Participants of the committed runs whose origin starts with ``origin``."""
        runs = [r[0] for r in self._commits().where(F.col("origin").startswith(origin)).select("run_id").collect()]
        if not runs:
            return self.spark.createDataFrame([], S.participant_schema())
        return self.spark.read.parquet(*self._run_paths(PARTICIPANTS, runs))

    def run_participants(self, run_id: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.log_dir}/{PARTICIPANTS}/run={run_id}")

    def last_appended_line(self) -> int | None:
        """The largest line that a committed run appended, from the commit markers alone."""
        return self._commits().agg(F.max("last_line")).first()[0]

    def max_line(self) -> Column:
        """Largest line in any of the four histories, 0 when empty.

        Runs number their lines after all earlier ones, so only the first one has to look into the histories.
        """
        last = self.last_appended_line()
        if last is not None:
            return F.lit(last).cast("bigint")
        lines = None
        for table in self.read_all().values():
            ln = table.select("line")
            lines = ln if lines is None else lines.unionByName(ln)
        return lines.select(F.coalesce(F.max("line"), F.lit(0))).scalar()

    # -- writing -------------------------------------------------------------

    def compact(self) -> str:
        """Write the four histories as they now read into a new snapshot; returns its id."""
        view = self.view()
        return self.replace(self.read_all(view), view)

    def replace(self, tables: dict[str, DataFrame], view: tuple[str | None, list[str], list[str]]) -> str:
        """Put ``tables``, made from the histories of ``view``, in their place, all four at once, as a
        new snapshot.  Runs committed since stay behind them."""
        snapshot_id = new_run_id()
        covered = view[1] + view[2]
        folder = f"{self.log_dir}/snapshot={snapshot_id}"
        run_all({name: (lambda n=name: tables[n].write.mode("errorifexists").parquet(f"{folder}/{n}"))
                 for name in HISTORY_NAMES})
        marker = self.spark.createDataFrame([(self._snapshots().count() + 1, snapshot_id, covered)], SNAPSHOT_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{self.log_dir}/_snapshots")
        return snapshot_id

    def set_aside(self, bad: DataFrame, run_id: str) -> None:
        """Keep a run's unreadable responses (with their reason) next to its rows."""
        bad.write.mode("errorifexists").parquet(f"{self.log_dir}/bad_responses/run={run_id}")

    def bad_responses(self) -> DataFrame:
        """Unreadable responses of every committed run."""
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], BAD_SCHEMA)
        return self.spark.read.schema(BAD_SCHEMA).parquet(*self._run_paths("bad_responses", runs))

    def append(self, positioned: DataFrame, run_id: str, origin: str | None = None) -> DataFrame:
        """Append typed participant rows that already carry their new ``line``.

        The rows are materialised once (the run's wide participants), and the
        four section tables are projections of that written copy.  If another run has
        committed the same lines meanwhile, this one stays uncommitted and raises.
        """
        ppath = f"{self.log_dir}/{PARTICIPANTS}/run={run_id}"
        positioned.write.mode("errorifexists").parquet(ppath)
        written = self.spark.read.parquet(ppath)

        def section(name: str):
            fields = S.SECTIONS[S.HISTORY_TABLES[name]]
            stored = S.history_field_names(name)
            text = written.select(
                F.col("line").cast("bigint").alias("line"), "matchId",
                *[F.col(f).cast("string").alias(dst) for f, dst in zip(fields, stored)])
            return lambda: text.write.mode("errorifexists").parquet(self._run_paths(name, [run_id])[0])

        run_all({name: section(name) for name in HISTORY_NAMES})
        n, first, last = written.agg(F.count(F.lit(1)), F.min("line"), F.max("line")).first()
        taken = self.last_appended_line()
        if n and taken is not None and taken >= first:
            raise RuntimeError(f"another run has appended lines up to {taken}; run {run_id} starts at {first}: repeat it")
        marker = self.spark.createDataFrame([(run_id, n, last, origin)], COMMIT_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{self.log_dir}/_commits")
        return written

"""Streaming jobs over landed responses.

The jobs apply the same DataFrame operators as the batch jobs.  Bodies are
parsed where they are read; re-delivered copies are then dropped among the
compact rows (the state holds one key per response, so a copy is ignored however
late it arrives).
Outputs are an exactly-once file sink (append), the histories, or a table replaced
per update through ``foreachBatch``: each micro-batch, a replayed one too, commits a
version of its own, and readers see the newest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlens import schema as S
from matchlens.functions import measures as M
from matchlens.functions.payload import BAD, NO_MATCH_INFO
from matchlens.operators import participants as PP
from matchlens.operators import reports as R
from matchlens.plans.ingest import append_parsed
from matchlens.sources.history_store import HistoryStore
from matchlens.sources.versioned import VersionedTables
from matchlens.sources.workspace import new_run_id, staged

LATE_AFTER_SECONDS = 6 * 3600


def landed_responses(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed response files (Parquet) as a stream, oldest files first."""
    reader = spark.readStream.schema(S.RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _ingest_rows(stream: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return PP.ingest_filter(PP.readable(PP.parsed_once(stream, keep)))


def _query_id(spark: SparkSession) -> str:
    """Id of the running query: the same after every restart from its checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def start_ingest(stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append kept participant rows to a Parquet sink, exactly once."""
    w = _ingest_rows(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now).start(sink_dir)


def start_bad_responses(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Set aside unreadable responses (response_id, batch_id, matchId, reason), each once."""
    w = PP.bad_responses(stream).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _trigger(w, available_now).start(sink_dir)


def _versioned_sink(spark: SparkSession, root: str, name: str):
    tables = VersionedTables(spark, root)

    def write(batch: DataFrame, epoch: int) -> None:
        version = tables.new_version()
        tables.stage(version, name, batch)
        tables.commit(version, [name])

    return write


def start_marts(stream: DataFrame, marts_root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the nineteen result measures current; each update replaces the marts table."""
    agg = _ingest_rows(stream).groupBy("matchResult").agg(*M.all_result_measures()) \
        .select("matchResult", *M.RESULT_MEASURE_COLUMNS)
    w = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_versioned_sink(stream.sparkSession, marts_root, "marts")))
    return _trigger(w, available_now).start()


def start_hourly_results(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Result counts per UTC hour of fetch; rows landing over six hours late are counted apart.

    State is one row per hour of fetch time, so it grows with the calendar, not with the data.
    """
    rows = _ingest_rows(stream, ["fetched_at", "landed_at"])
    late = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) > LATE_AFTER_SECONDS * 1_000_000
    on_time = ~late
    res = F.col("matchResult")
    agg = rows.groupBy(F.window("fetched_at", "1 hour")).agg(
        F.count(F.when(on_time & (res == "win"), 1)).alias("wins"),
        F.count(F.when(on_time & (res == "draw"), 1)).alias("draws"),
        F.count(F.when(on_time & (res == "lose"), 1)).alias("losses"),
        F.count(F.when(on_time & ~F.coalesce(res.isin("win", "draw", "lose"), F.lit(False)), 1)).alias("other"),
        F.count(F.when(late, 1)).alias("late_participants"),
    ).select(F.col("window.start").alias("window_start"), "wins", "draws", "losses", "other", "late_participants")
    w = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
         .foreachBatch(_versioned_sink(stream.sparkSession, root, "hourly_results")))
    return _trigger(w, available_now).start()


def start_quality_monitor(stream: DataFrame, root: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Per-run ingest quality, rebuilt after each update from counts per (run, match).

    Each micro-batch adds the counts of its new responses.  The report needs all
    counts, since whether a fetch is a re-fetch depends on runs that may land later.
    """
    spark = stream.sparkSession
    tables = VersionedTables(spark, root)
    counts_dir = f"{root.rstrip('/')}/_run_counts"

    def update(batch: DataFrame, epoch: int) -> None:
        R.run_counts(batch).write.mode("append").parquet(f"{counts_dir}/query={_query_id(spark)}/epoch={epoch}")
        # A replayed micro-batch adds the same counts under the same epoch again.
        added = (spark.read.parquet(counts_dir).where(F.col("query") == _query_id(spark))
                 .dropDuplicates(["epoch", "batch_id", "matchId"]))
        counts = added.groupBy("batch_id", "matchId").agg(*[F.sum(c).alias(c) for c in R.RUN_COUNTS])
        version = tables.new_version()
        tables.stage(version, "quality", R.quality_report(counts))
        tables.commit(version, ["quality"])

    w = R.response_facts(stream).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(update)
    return _trigger(w, available_now).start()


def first_landed(rows: DataFrame) -> DataFrame:
    """One row per participant (matchId, slot): the one whose response landed first."""
    order = ["landed_at", "response_id"]
    others = [c for c in rows.columns if c not in ("matchId", "slot", *order)]
    best = rows.groupBy("matchId", "slot").agg(F.min(F.struct(*order, *others)).alias("best"))
    return best.select("matchId", "slot", "best.*").select(*rows.columns)


def start_dedupe_ingest(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep each participant once, from the first response to land with it.

    Every micro-batch appends its own first-landed rows; ``admitted_participants`` takes the
    first of all.  Files may therefore arrive in any order, and a replayed micro-batch adds
    only copies, which change nothing.
    """
    dec = PP.decoded(stream, ["landed_at"])
    rows = PP.ingest_filter(PP.explode_decoded(dec, ["landed_at"])).select(*S.PARTICIPANT_COLUMNS, "landed_at")

    def admit(batch: DataFrame, epoch: int) -> None:
        first_landed(batch).write.mode("append").parquet(sink_dir)

    w = rows.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(admit)
    return _trigger(w, available_now).start()


def admitted_participants(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The participants that ``start_dedupe_ingest`` has kept so far."""
    return first_landed(spark.read.parquet(sink_dir)).select(*S.PARTICIPANT_COLUMNS)


def start_history_ingest(stream: DataFrame, store: HistoryStore, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append kept participants to the four histories that the refresh reads, each response once.

    A micro-batch is one committed run, so a reader sees all of it in all four histories or nothing.
    One that is replayed after its commit is known by its number.  A stream that starts anew, without
    its old checkpoint, reads everything again; responses that other streams appended are then left out.
    """
    spark = stream.sparkSession

    def append(batch: DataFrame, epoch: int) -> None:
        origin = f"{_query_id(spark)}/{epoch}"
        if origin in store.origins(origin):
            return
        run_id = new_run_id()
        others = store.streamed_responses(except_query=_query_id(spark))
        fresh = batch if others is None else batch.join(others, "response_id", "left_anti")
        with staged(fresh, store.staging_folder(run_id)) as parsed:
            append_parsed(store, parsed, run_id, origin)

    w = PP.parsed_once(stream).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    return _trigger(w, available_now).start()


ALERT_COLUMNS = ["batch_id", "kind", "response_id", "matchId", "status", "landed_at"]


def start_failure_alerts(stream: DataFrame, alerts_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append one alert per scheduled run and kind of failure, for its first failed response to be processed.

    Kinds are ``bad`` (unreadable) and ``error_body`` (JSON without match data).  Alerts raised before,
    also by a micro-batch that is replayed after a restart, aren't raised again.
    """
    spark = stream.sparkSession
    kind = F.when(F.col("outcome") == BAD, "bad").when(F.col("outcome") == NO_MATCH_INFO, "error_body")
    failed = PP.decoded(stream, ["status", "landed_at"]).withColumn("kind", kind).where("kind IS NOT NULL").select(*ALERT_COLUMNS)

    def alert(batch: DataFrame, epoch: int) -> None:
        first = F.min(F.struct("landed_at", "response_id", "matchId", "status")).alias("f")
        new = batch.groupBy("batch_id", "kind").agg(first).select("batch_id", "kind", "f.*").select(*ALERT_COLUMNS)
        # At most two alerts per run were raised before.
        new.join(raised_alerts(spark, alerts_dir), ["batch_id", "kind"], "left_anti").write.mode("append").parquet(alerts_dir)

    w = failed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(alert)
    return _trigger(w, available_now).start()


def raised_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts of ``start_failure_alerts`` so far."""
    schema = "batch_id bigint, kind string, response_id bigint, matchId string, status bigint, landed_at timestamp"
    try:
        return spark.read.schema(schema).parquet(alerts_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)

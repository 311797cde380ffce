"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``<name>.parquet``) and returns the job's result as a DataFrame.

Read-only jobs build a lazy plan.  Jobs that write (ingest, refresh, exports,
streams) write under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import combinations as K
from matchlens.operators import factors as W
from matchlens.operators import gaps as G
from matchlens.operators import history as H
from matchlens.operators import listing as L
from matchlens.operators import marts as M
from matchlens.operators import matches as X
from matchlens.operators import participants as PP
from matchlens.operators import profiles as PR
from matchlens.operators import reports as R
from matchlens.operators.learn import STYLE_FIELDS
from matchlens.operators.learn import playstyle_clusters as cluster
from matchlens.operators.learn import playstyle_matchups as style_matchups
from matchlens.operators.learn import style_profiles
from matchlens.operators.learn import win_factor_model as fit_and_score
from matchlens.operators.shots import shot_map as count_shots
from matchlens.operators.shots import shots_of
from matchlens.operators.strength import player_strength as rate_players
from matchlens.operators.strength import two_player_matches
from matchlens.operators.timeline import mart_timeline as timeline
from matchlens.plans.bootstrap import bootstrap
from matchlens.plans.cleanup import clean_histories
from matchlens.plans.ingest import hourly_run, ingest
from matchlens.plans.refresh import refresh
from matchlens.plans.replay import replay
from matchlens.plans.upsert import ParticipantTable
from matchlens.sources import history_csv as C
from matchlens.sources import tables as T
from matchlens.sources.history_store import HistoryStore
from matchlens.sources.versioned import VersionedTables
from matchlens.sources.workspace import job_folder


# --- landed responses -> participants ---------------------------------------

def participant_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed participant rows of every readable response; the unreadable ones are set
    aside, with their reason, in a ``bad_responses`` table under a new job folder."""
    folder = job_folder(spark, "explode")
    PP.parsed(T.responses(spark, data_dir)).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")
    PP.set_aside(parsed).write.parquet(f"{folder}/bad_responses")
    return PP.readable(parsed)


def bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.bad_responses(T.responses(spark, data_dir))


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every landed response decodes: outcome, reason when bad, element count."""
    return PP.outcomes(T.responses(spark, data_dir))


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses that carry a top-level matchInfo key (the rest yield nothing)."""
    return PP.with_match_info(T.responses(spark, data_dir))


def end_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participant rows without the excluded end type, labels as sent."""
    return PP.drop_excluded_end_type(PP.explode(T.responses(spark, data_dir)))


def _section(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return PP.section_text(PP.ingest_rows(T.responses(spark, data_dir)), table)


def section_match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The match-detail section of every ingested participant, as the history stores it."""
    return _section(spark, data_dir, "hist_match_detail")


def section_shoot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _section(spark, data_dir, "hist_shoot")


def section_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return _section(spark, data_dir, "hist_pass")


def section_defence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _section(spark, data_dir, "hist_defence")


def dedupe_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return PP.dedupe_participants(T.responses(spark, data_dir))


def result_marts_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.single_pass(PP.ingest_rows(T.responses(spark, data_dir)))


# --- listings ---------------------------------------------------------------

def latest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_matches(T.match_index(spark, data_dir))


def latest_matches_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_matches_per_type(T.match_index(spark, data_dir))


def detail_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = L.listed_ids(T.match_index(spark, data_dir))
    return L.detail_lookup(T.responses(spark, data_dir), ids)


def hourly_match_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    fetched = PP.explode_decoded(PP.decoded(T.responses(spark, data_dir))).select("matchId")
    return L.hourly_match_volume(T.match_index(spark, data_dir), fetched).select(
        "hour", "listed", "fetched", "coverage")


# --- histories --------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str, table: str, store_dir: str | None) -> DataFrame:
    """Type and number one history, replace its raw table (a new committed version), return it.

    Non-numeric or over-long text stops the write, so no version becomes visible."""
    tables = VersionedTables(spark, store_dir or job_folder(spark, f"raw-{table}"))
    version = tables.new_version()
    name = "raw_" + table.removeprefix("hist_")
    tables.stage(version, name, H.raw_table(T.read_table(spark, data_dir, table), table))
    tables.commit(version, [name])
    return tables.read(name, version)


def raw_match_detail_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return _raw(spark, data_dir, "hist_match_detail", store_dir)


def raw_shoot_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return _raw(spark, data_dir, "hist_shoot", store_dir)


def raw_pass_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return _raw(spark, data_dir, "hist_pass", store_dir)


def raw_defence_load(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return _raw(spark, data_dir, "hist_defence", store_dir)


def history_import(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.wide(T.histories(spark, data_dir))


def row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.row_ids(T.histories(spark, data_dir))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = H.raw_table(T.read_table(spark, data_dir, "hist_match_detail"), "hist_match_detail", keep_line=True)
    return H.distinct_rows(raw).drop("line")


def history_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.alignment_check(T.histories(spark, data_dir))


def outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.outcome_join(T.read_table(spark, data_dir, "hist_defence"),
                          T.read_table(spark, data_dir, "hist_match_detail"))


def history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.history_overlap(T.read_table(spark, data_dir, "hist_match_detail"), T.responses(spark, data_dir))


# --- marts ------------------------------------------------------------------

def _typed(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [H.typed_section(T.read_table(spark, data_dir, t), t) for t in tables]


def mart_match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    (detail,) = _typed(spark, data_dir, "hist_match_detail")
    return M.mart_match_detail(detail)


def mart_shoot(spark: SparkSession, data_dir: str) -> DataFrame:
    shoot, detail = _typed(spark, data_dir, "hist_shoot", "hist_match_detail")
    return M.mart_shoot(shoot, detail)


def mart_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    pass_, detail = _typed(spark, data_dir, "hist_pass", "hist_match_detail")
    return M.mart_pass(pass_, detail)


def mart_defence(spark: SparkSession, data_dir: str) -> DataFrame:
    defence, detail = _typed(spark, data_dir, "hist_defence", "hist_match_detail")
    return M.mart_defence(defence, detail)


def marts_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.by_season(T.histories(spark, data_dir))


def participant_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.participant_success_rates(T.histories(spark, data_dir))


def pass_type_rates_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    pass_, detail = _typed(spark, data_dir, "hist_pass", "hist_match_detail")
    return M.pass_type_rates(pass_, detail)


def shot_conversion_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    shoot, detail = _typed(spark, data_dir, "hist_shoot", "hist_match_detail")
    return M.shot_conversion(shoot, detail)


# --- profiles ---------------------------------------------------------------

def controller_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    (detail,) = _typed(spark, data_dir, "hist_match_detail")
    return PR.controller_win_rates(detail)


def controller_season_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win share per season and controller, to see whether controller choice matters more over time."""
    (detail,) = _typed(spark, data_dir, "hist_match_detail")
    return PR.controller_season_shift(detail)


def possession_band_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    (detail,) = _typed(spark, data_dir, "hist_match_detail")
    return PR.possession_band_win_rates(detail)


def end_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Participants and result shares per end type, to show what each code means."""
    return PR.end_type_profile(PP.explode(T.responses(spark, data_dir)))


def result_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.result_profile(T.histories(spark, data_dir))


def stat_percentiles_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.stat_percentiles(T.histories(spark, data_dir))


def approx_stat_quantiles_by_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.approx_stat_quantiles(T.histories(spark, data_dir))


# --- ingest validation --------------------------------------------------------

def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.quality_report(R.run_counts(R.response_facts(T.responses(spark, data_dir))))


def refetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.refetch_report(T.responses(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.schema_drift_report(T.responses(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.late_arrival_report(T.responses(spark, data_dir))


def result_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = PP.explode(T.responses(spark, data_dir))
    return R.result_label_audit(rows, T.read_table(spark, data_dir, "hist_match_detail"))


def approx_daily_distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_distinct_matches(R.response_facts(T.responses(spark, data_dir)))


def approx_top_refetched(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_top_refetched(R.response_facts(T.responses(spark, data_dir)))


# --- match level ----------------------------------------------------------------

def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = X.match_summary(dedupe_participants(spark, data_dir))
    return s.select("matchId", "participants", "result_0", "result_1", "goals_0", "goals_1",
                    "possession_0", "possession_1", "seasonId")


def result_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.result_consistency(X.match_summary(dedupe_participants(spark, data_dir)))


def winner_loser_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.winner_loser_deltas(dedupe_participants(spark, data_dir))


def win_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.win_factor_summary(winner_loser_deltas(spark, data_dir))


def winning_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often sides win that lead in one, two or three statistics together."""
    return K.winning_combinations(winner_loser_deltas(spark, data_dir))


def player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's results, and a strength that accounts for the opponents met."""
    player = F.col("e")["ouid"].alias("player")
    first = PP.first_fetch_with(T.responses(spark, data_dir), "ouid", player)
    return rate_players(two_player_matches(first), job_folder(spark, "player-strength"))


def form_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How players fare after runs of wins, draws or losses."""
    # A side without a proper time counts as unknown, which leaves its match out.
    player = F.when(F.col("match_date").rlike(W.MATCH_TIME), F.col("e")["ouid"]).alias("player")
    first = PP.first_fetch_with(T.responses(spark, data_dir), "ouid", player, F.col("match_date").alias("played_at"))
    return W.form_effect(two_player_matches(first, ("played_at",)))


def win_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statistic, the value that best parts winners from losers."""
    return W.win_thresholds(dedupe_participants(spark, data_dir))


def win_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each statistic counts for a win when the others are equal."""
    return W.win_factor_weights(winner_loser_deltas(spark, data_dir), job_folder(spark, "factor-weights"))


def mart_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result marts at every hourly refresh."""
    return timeline(T.histories(spark, data_dir), T.responses(spark, data_dir))


def playstyle_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which play style wins against which."""
    return style_matchups(dedupe_participants(spark, data_dir))


def shot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots per match result, shot result and cell of the pitch."""
    shots = shots_of(F.col("e")["shootDetail"]).alias("shots")
    return count_shots(PP.first_fetch_with(T.responses(spark, data_dir), "shootDetail", shots))


# --- what the crawler missed ------------------------------------------------------

def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.ingest_outages(T.responses(spark, data_dir))


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.refetch_queue(T.match_index(spark, data_dir), T.responses(spark, data_dir),
                           T.read_table(spark, data_dir, "hist_match_detail"))


# --- jobs that write ------------------------------------------------------------

# Each takes ``store_dir``, the lasting folder that a schedule passes to every run: later runs add to or
# replace what earlier ones left there.  Without it a run starts a folder of its own.
def _store(spark: SparkSession, data_dir: str, job: str, store_dir: str | None):
    return HistoryStore(spark, store_dir or job_folder(spark, job), base_dir=data_dir)


def match_ingest(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest all landed responses into the histories of ``data_dir`` (appended in a
    new run folder; the given tables stay as they are) and return the appended rows."""
    return ingest(_store(spark, data_dir, "ingest", store_dir), T.responses(spark, data_dir))


def history_append(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The match-detail history after appending one ingest of every landed response."""
    store = _store(spark, data_dir, "append", store_dir)
    ingest(store, T.responses(spark, data_dir))
    return store.read("hist_match_detail")


def hourly_ingest_run(spark: SparkSession, data_dir: str, batch_id: int | None = None,
                      store_dir: str | None = None) -> DataFrame:
    """One scheduled run; by default the latest run present in the responses."""
    responses = T.responses(spark, data_dir)
    if batch_id is None:
        batch_id = responses.agg({"batch_id": "max"}).first()[0]
    store = _store(spark, data_dir, "hourly-run", store_dir)
    return hourly_run(store, T.match_index(spark, data_dir), responses, batch_id)


def participant_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    table = ParticipantTable(spark, store_dir or job_folder(spark, "participants"))
    return table.merge(PP.ingest_rows(T.responses(spark, data_dir)))


def match_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    return refresh(spark, T.histories(spark, data_dir), store_dir or job_folder(spark, "refresh"))


def hourly_cycle(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest every landed response, then refresh the marts over the grown history."""
    store = _store(spark, data_dir, "cycle", store_dir)
    ingest(store, T.responses(spark, data_dir))
    marts = f"{store_dir.rstrip('/')}/marts" if store_dir else job_folder(spark, "cycle-refresh")
    return refresh(spark, store.read_all(), marts)


def schedule_replay(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the histories by every scheduled run in order; one report row per run."""
    store = _store(spark, data_dir, "replay", store_dir)
    return replay(store, T.match_index(spark, data_dir), T.responses(spark, data_dir))


def history_cleanup(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Remove participants appended again by later runs from all four histories; the lines that stay."""
    return clean_histories(_store(spark, data_dir, "cleanup", store_dir))


def history_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap(spark, data_dir)


def history_csv_export(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Write the four histories as headed CSV (a new export version); report lines and headers."""
    return C.export_histories(spark, T.histories(spark, data_dir), store_dir or job_folder(spark, "csv"))


# --- learned views ----------------------------------------------------------------

def win_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_and_score(dedupe_participants(spark, data_dir))


def playstyle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play styles of every history line (participant), from the typed wide history."""
    return cluster(H.wide(T.histories(spark, data_dir), STYLE_FIELDS))


def playstyle_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each play style is: its size, win share and mean profile."""
    return style_profiles(H.wide(T.histories(spark, data_dir), STYLE_FIELDS))

"""Every job with a DuckDB reference statement equals it, on the smallest scale and on the odd tables."""

import pytest

import compare as C
from matchlens import jobs
from matchlens.operators import (combinations, factors, gaps, history, listing, marts, matches, participants, profiles,
                                 reports, shots, timeline)
from matchlens.plans import bootstrap, cleanup, replay, upsert
from matchlens.plans import ingest as ingest_plan
from matchlens.plans import refresh as refresh_plan
from matchlens.sources import history_csv

CASES = {
    "participant_explode": (jobs.participant_explode, participants.PARTICIPANT_EXPLODE_SQL),
    "bad_responses": (jobs.bad_responses, participants.BAD_RESPONSES_SQL),
    "payload_parse": (jobs.payload_parse, participants.PAYLOAD_PARSE_SQL),
    "response_filter": (jobs.response_filter, participants.RESPONSE_FILTER_SQL),
    "end_type_filter": (jobs.end_type_filter, participants.END_TYPE_FILTER_SQL),
    "section_match_detail": (jobs.section_match_detail, participants.SECTION_MATCH_DETAIL_SQL),
    "section_shoot": (jobs.section_shoot, participants.SECTION_SHOOT_SQL),
    "section_pass": (jobs.section_pass, participants.SECTION_PASS_SQL),
    "section_defence": (jobs.section_defence, participants.SECTION_DEFENCE_SQL),
    "history_append": (jobs.history_append, ingest_plan.HISTORY_APPEND_SQL),
    "match_ingest": (jobs.match_ingest, participants.MATCH_INGEST_SQL),
    "dedupe_participants": (jobs.dedupe_participants, participants.DEDUPE_PARTICIPANTS_SQL),
    "participant_upsert": (jobs.participant_upsert, upsert.PARTICIPANT_UPSERT_SQL),
    "hourly_ingest_run": (jobs.hourly_ingest_run, ingest_plan.HOURLY_INGEST_RUN_SQL),
    "latest_matches": (jobs.latest_matches, listing.LATEST_MATCHES_SQL),
    "latest_matches_per_type": (jobs.latest_matches_per_type, listing.LATEST_MATCHES_PER_TYPE_SQL),
    "detail_lookup": (jobs.detail_lookup, listing.DETAIL_LOOKUP_SQL),
    "hourly_match_volume": (jobs.hourly_match_volume, listing.HOURLY_MATCH_VOLUME_SQL),
    "history_bootstrap": (jobs.history_bootstrap, bootstrap.HISTORY_BOOTSTRAP_SQL),
    "history_csv_export": (jobs.history_csv_export, history_csv.HISTORY_CSV_EXPORT_SQL),
    "history_import": (jobs.history_import, history.HISTORY_IMPORT_SQL),
    "history_alignment_check": (jobs.history_alignment_check, history.HISTORY_ALIGNMENT_CHECK_SQL),
    "raw_match_detail_load": (jobs.raw_match_detail_load, history.RAW_MATCH_DETAIL_LOAD_SQL),
    "raw_shoot_load": (jobs.raw_shoot_load, history.RAW_SHOOT_LOAD_SQL),
    "raw_pass_load": (jobs.raw_pass_load, history.RAW_PASS_LOAD_SQL),
    "raw_defence_load": (jobs.raw_defence_load, history.RAW_DEFENCE_LOAD_SQL),
    "row_ids": (jobs.row_ids, history.ROW_IDS_SQL),
    "distinct_rows": (jobs.distinct_rows, history.DISTINCT_ROWS_SQL),
    "outcome_join": (jobs.outcome_join, history.OUTCOME_JOIN_SQL),
    "mart_match_detail": (jobs.mart_match_detail, marts.MART_MATCH_DETAIL_SQL),
    "mart_shoot": (jobs.mart_shoot, marts.MART_SHOOT_SQL),
    "mart_pass": (jobs.mart_pass, marts.MART_PASS_SQL),
    "mart_defence": (jobs.mart_defence, marts.MART_DEFENCE_SQL),
    "match_refresh": (jobs.match_refresh, marts.MATCH_REFRESH_SQL),
    "hourly_cycle": (jobs.hourly_cycle, refresh_plan.HOURLY_CYCLE_SQL),
    "result_marts_single_pass": (jobs.result_marts_single_pass, marts.RESULT_MARTS_SINGLE_PASS_SQL),
    "marts_by_season": (jobs.marts_by_season, marts.MARTS_BY_SEASON_SQL),
    "participant_success_rates": (jobs.participant_success_rates, marts.PARTICIPANT_SUCCESS_RATES_SQL),
    "pass_type_rates_by_result": (jobs.pass_type_rates_by_result, marts.PASS_TYPE_RATES_BY_RESULT_SQL),
    "shot_conversion_by_result": (jobs.shot_conversion_by_result, marts.SHOT_CONVERSION_BY_RESULT_SQL),
    "controller_win_rates": (jobs.controller_win_rates, profiles.CONTROLLER_WIN_RATES_SQL),
    "possession_band_win_rates": (jobs.possession_band_win_rates, profiles.POSSESSION_BAND_WIN_RATES_SQL),
    "result_profile": (jobs.result_profile, profiles.RESULT_PROFILE_SQL),
    "end_type_profile": (jobs.end_type_profile, profiles.END_TYPE_PROFILE_SQL),
    "controller_season_shift": (jobs.controller_season_shift, profiles.CONTROLLER_SEASON_SHIFT_SQL),
    "stat_percentiles_by_result": (jobs.stat_percentiles_by_result, profiles.STAT_PERCENTILES_BY_RESULT_SQL),
    "ingest_quality_report": (jobs.ingest_quality_report, reports.INGEST_QUALITY_REPORT_SQL),
    "refetch_report": (jobs.refetch_report, reports.REFETCH_REPORT_SQL),
    "late_arrival_report": (jobs.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    "result_label_audit": (jobs.result_label_audit, reports.RESULT_LABEL_AUDIT_SQL),
    "history_overlap": (jobs.history_overlap, reports.HISTORY_OVERLAP_SQL),
    "schema_drift_report": (jobs.schema_drift_report, reports.SCHEMA_DRIFT_REPORT_SQL),
    "schedule_replay": (jobs.schedule_replay, replay.SCHEDULE_REPLAY_SQL),
    "history_cleanup": (jobs.history_cleanup, cleanup.HISTORY_CLEANUP_SQL),
    "winning_combinations": (jobs.winning_combinations, combinations.WINNING_COMBINATIONS_SQL),
    "form_effect": (jobs.form_effect, factors.FORM_EFFECT_SQL),
    "win_thresholds": (jobs.win_thresholds, factors.WIN_THRESHOLDS_SQL),
    "mart_timeline": (jobs.mart_timeline, timeline.MART_TIMELINE_SQL),
    "shot_map": (jobs.shot_map, shots.SHOT_MAP_SQL),
    "ingest_outages": (jobs.ingest_outages, gaps.INGEST_OUTAGES_SQL),
    "refetch_queue": (jobs.refetch_queue, gaps.REFETCH_QUEUE_SQL),
    "match_summary": (jobs.match_summary, matches.MATCH_SUMMARY_SQL),
    "result_consistency_check": (jobs.result_consistency_check, matches.RESULT_CONSISTENCY_CHECK_SQL),
    "winner_loser_deltas": (jobs.winner_loser_deltas, matches.WINNER_LOSER_DELTAS_SQL),
    "win_factor_summary": (jobs.win_factor_summary, matches.WIN_FACTOR_SUMMARY_SQL),
}

# The odd tables exercise parsing and duplicates; these jobs read the responses.
ODD_CASES = ["participant_explode", "payload_parse", "bad_responses", "match_ingest", "dedupe_participants", "ingest_quality_report",
             "refetch_report", "schema_drift_report", "result_label_audit", "winner_loser_deltas",
             "history_import", "latest_matches", "hourly_match_volume", "match_refresh",
             "schedule_replay", "history_cleanup", "winning_combinations", "shot_map", "ingest_outages", "refetch_queue",
             "form_effect", "win_thresholds"]


def _check(spark, data_dir, name):
    job, sql = CASES[name]
    cols, got = C.spark_rows(job(spark, data_dir))
    exp = C.duck_rows(C.duck(data_dir), sql, cols)
    assert got == exp, C.diff(got, exp)


@pytest.mark.parametrize("name", sorted(CASES))
def test_equals_reference_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_equals_reference_sql_on_odd_tables(spark, odd_dir, name):
    _check(spark, odd_dir, name)

"""Physical-plan properties the jobs rely on to scale."""

import re

import pytest

from matchlens import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["participant_explode", "result_marts_single_pass", "dedupe_participants",
                                  "ingest_quality_report", "match_summary", "winner_loser_deltas",
                                  "refetch_report", "late_arrival_report"])
def test_each_body_is_decoded_once(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    # Bodies without matchInfo are not decoded; another branch only looks whether they are JSON at all.
    looks = plan.count("from_json(ArrayType(StringType")
    assert looks <= 1 and plan.count("from_json(") - looks <= 1
    assert plan.count("jsonObjectKeys(") <= 1


@pytest.mark.parametrize("name", ["result_marts_single_pass", "mart_match_detail", "mart_pass", "marts_by_season",
                                  "participant_explode", "dedupe_participants", "ingest_quality_report",
                                  "stat_percentiles_by_result", "history_import", "schema_drift_report"])
def test_batch_jobs_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["schema_drift_report", "bad_responses", "end_type_profile", "refetch_report"])
def test_bodies_are_never_shuffled(spark, small_dir, name):
    query = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution()
    text = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(query, "formatted")
    shuffled = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*?)\]\n", text)
    assert shuffled and not any("body#" in columns or "elements#" in columns for columns in shuffled)


def test_percentiles_read_each_history_once(spark, small_dir):
    assert _plan(jobs.stat_percentiles_by_result(spark, small_dir)).count("FileScan parquet") == 4


def test_first_fetch_aggregates_before_its_shuffle(spark, small_dir):
    plan = _plan(jobs.dedupe_participants(spark, small_dir))
    assert "partial_min" in plan


def test_marts_aggregate_partially_before_the_small_shuffle(spark, small_dir):
    plan = _plan(jobs.result_marts_single_pass(spark, small_dir))
    assert "partial_count" in plan and "partial_avg" in plan


def test_per_type_top_k_limits_each_partition_first(spark, small_dir):
    plan = _plan(jobs.latest_matches_per_type(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_mart_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.mart_shoot(spark, small_dir))
    assert "shootHeading" not in plan


def test_command_line_offers_every_job():
    from matchlens.__main__ import available_jobs

    names = set(available_jobs())
    assert {"participant_explode", "match_refresh", "result_marts_single_pass", "win_factor_model"} <= names
    assert not any(n.startswith("_") for n in names)

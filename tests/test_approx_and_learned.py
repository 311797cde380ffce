"""Guarantees of the approximate and learned jobs, checked against exact computations."""

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from matchlens import jobs
from matchlens.operators import participants, reports
from matchlens.sources import tables as T


def test_approx_quantiles_within_rank_tolerance(spark, small_dir):
    approx = {(r["matchResult"], r["stat"]): r for r in jobs.approx_stat_quantiles_by_result(spark, small_dir).collect()}
    wide = jobs.history_import(spark, small_dir)
    for (res, stat), row in approx.items():
        cond = F.col("matchResult").isNull() if res is None else F.col("matchResult") == res
        vals = sorted(r[0] for r in wide.filter(cond).select(F.col(stat).cast("double")).collect() if r[0] is not None)
        assert row["n"] == len(vals)
        for p, got in ((50, row["p50"]), (90, row["p90"])):
            if not vals:
                assert got is None
                continue
            target = math.ceil(p * len(vals) / 100)
            tol = math.ceil(0.01 * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_daily_distinct_estimate_within_two_percent(spark, small_dir):
    facts = reports.response_facts(T.responses(spark, small_dir))
    exact = {r[0]: r[1] for r in facts.filter(F.col("participants") > 0).groupBy(
        reports.utc_floor(F.col("fetched_at"), 86400)).agg(F.countDistinct("matchId")).collect()}
    for row in jobs.approx_daily_distinct_matches(spark, small_dir).collect():
        e = exact.get(row["day"], 0)
        assert abs(row["matches_estimate"] - e) <= 0.02 * e


def test_top_refetched_reports_every_heavy_id(spark, small_dir):
    facts = reports.response_facts(T.responses(spark, small_dir)).filter(F.col("participants") > 0)
    total = facts.count()
    counts = {r[0]: r[1] for r in facts.groupBy("matchId").count().collect()}
    got = {r["matchId"]: r["fetches_estimate"] for r in jobs.approx_top_refetched(spark, small_dir).collect()}
    for mid, n in counts.items():
        if n >= 0.01 * total:
            assert mid in got
        if n < 0.005 * total:
            assert mid not in got
    for mid, est in got.items():
        assert abs(est - counts[mid]) <= 0.01 * counts[mid]


def test_win_model_fits_only_first_season_and_ranks_wins(spark, data_root):
    # Held-out quality needs enough later-season participants: use the largest scale present.
    data_dir = next(d for d in (os.path.join(data_root, s) for s in ("sf0.1", "sf0.01", "sf0.001"))
                    if os.path.isdir(d))
    scored = jobs.win_factor_model(spark, data_dir)
    first = participants.dedupe_participants(T.responses(spark, data_dir))
    later = first.filter((F.col("seasonId") > 202603) & F.col("matchResult").isin("win", "lose")).count()
    assert scored.count() == later
    assert scored.filter((F.col("p_win") < 0) | (F.col("p_win") > 1)).count() == 0
    if later >= 2000:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_win", labelCol="label").evaluate(
            scored.withColumn("label", F.col("label").cast("double")))
        assert auc >= 0.62


def test_playstyles_cover_every_line(spark, small_dir):
    styles = jobs.playstyle_clusters(spark, small_dir)
    n_lines = T.read_table(spark, small_dir, "hist_match_detail").count()
    assert styles.count() == n_lines
    assert styles.select("line").distinct().count() == n_lines
    assert styles.select("style").distinct().count() > 1


def test_playstyle_profiles_account_for_every_line(spark, small_dir):
    profiles = jobs.playstyle_profiles(spark, small_dir).collect()
    n_lines = T.read_table(spark, small_dir, "hist_match_detail").count()
    assert sum(r["participants"] for r in profiles) == n_lines
    assert all(0 <= r["win_share"] <= 1 for r in profiles)

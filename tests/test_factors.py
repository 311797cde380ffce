"""Weights of win factors and style matchups, by properties that hold for the right answer alone."""

import numpy as np

from matchlens import jobs
from matchlens.operators.factors import WEIGHT_FIELDS, win_factor_weights


def test_weights_are_the_minimum(spark, small_dir, tmp_path):
    deltas = jobs.winner_loser_deltas(spark, small_dir)
    got = {r.field: r for r in win_factor_weights(deltas, str(tmp_path / "w")).collect()}
    columns = [f"d_{f}" for f in WEIGHT_FIELDS]
    rows = np.array([list(r) for r in deltas.select(*columns).collect() if None not in tuple(r)], "float64")
    size = np.sqrt((rows ** 2).mean(axis=0))
    x = rows / np.where(size > 0, size, 1)
    w = np.array([got[f].weight for f in WEIGHT_FIELDS])
    # The sum is strictly convex: its gradient is zero at one point only.
    gradient = w - (x / (1 + np.exp(x @ w))[:, None]).sum(axis=0)
    assert np.abs(gradient).max() < 1e-5
    assert {r.matches for r in got.values()} == {len(x)}


def test_weights_without_matches_and_with_equal_sides_are_zero(spark, small_dir, tmp_path):
    deltas = jobs.winner_loser_deltas(spark, small_dir)
    assert {(r.matches, r.weight) for r in win_factor_weights(deltas.limit(0), str(tmp_path / "none")).collect()} == {(0, 0.0)}
    equal = deltas.withColumn("d_foul", deltas.d_foul * 0)
    (foul,) = (r for r in win_factor_weights(equal, str(tmp_path / "equal")).collect() if r.field == "foul")
    assert foul.weight == 0 and foul.matches > 0


def test_style_matchups_mirror_each_other(spark, small_dir):
    met = {(r.style, r.opponent_style): r for r in jobs.playstyle_matchups(spark, small_dir).collect()}
    assert all((r.sides, r.wins, r.draws, r.losses) == (met[b, a].sides, met[b, a].losses, met[b, a].draws, met[b, a].wins)
               for (a, b), r in met.items())

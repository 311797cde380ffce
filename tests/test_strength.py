"""Player strengths against a plain solver of the same equations, on made-up results."""

import math
import random

import pytest

from matchlens.operators.strength import player_strength, two_player_matches


def _solve(games):
    """Strengths by repeated substitution, far past any tolerance."""
    players = {p for g in games for p in g[:2]}
    strength = dict.fromkeys(players, 1.0)
    for _ in range(20_000):
        score, share = dict.fromkeys(players, 1.0), {p: 2 / (s + 1) for p, s in strength.items()}
        for a, b, score_a in games:
            score[a] += score_a
            score[b] += 1 - score_a
            share[a] += 1 / (strength[a] + strength[b])
            share[b] += 1 / (strength[a] + strength[b])
        new = {p: score[p] / share[p] for p in players}
        moved = max(abs(math.log(new[p] / strength[p])) for p in players)
        strength = new
        if moved < 1e-9:
            return strength
    raise AssertionError("not settled")


def _chain():
    return [(f"p{i}", f"p{i + 1}", 1.0) for i in range(25)]


def _rivals():
    return [("a", "b", float(i % 3 > 0)) for i in range(300)] + [("b", "c", 0.5)]


def _mixed():
    rng = random.Random(8)
    pairs = [rng.sample(range(30), 2) for _ in range(150)]
    return [(f"p{a}", f"p{b}", rng.choice([0.0, 0.5, 1.0])) for a, b in pairs]


@pytest.mark.parametrize("games", [_chain(), _rivals(), _mixed()])
def test_strengths_lie_within_a_hundredth_of_a_plain_solver(spark, tmp_path, games):
    labels = {1.0: ("win", "lose"), 0.5: ("draw", "draw"), 0.0: ("lose", "win")}
    rows = [(f"m{i}", slot, (a, b)[slot], labels[s][slot]) for i, (a, b, s) in enumerate(games) for slot in (0, 1)]
    first = spark.createDataFrame(rows, "matchId string, slot long, player string, matchResult string")
    got = {r.player: r for r in player_strength(two_player_matches(first), str(tmp_path / "s")).collect()}
    want = _solve(games)
    assert got.keys() == want.keys()
    assert all(abs(got[p].strength / s - 1) <= 0.01 for p, s in want.items())
    assert all(r.wins + r.draws + r.losses == r.matches for r in got.values())
    assert sum(r.matches for r in got.values()) == 2 * len(games)


def test_only_whole_matches_of_two_known_players_count(spark, tmp_path):
    rows = [("one side", 0, "a", "win"), ("same", 0, "a", "win"), ("same", 1, "a", "lose"), ("unknown", 0, None, "win"),
            ("unknown", 1, "b", "lose"), ("two winners", 0, "a", "win"), ("two winners", 1, "b", "win"),
            ("no result", 0, "a", None), ("no result", 1, "b", "lose"), ("slots", 0, "a", "win"), ("slots", 2, "b", "lose"),
            ("three", 0, "a", "win"), ("three", 1, "b", "lose"), ("three", 2, "c", "lose")]
    first = spark.createDataFrame(rows, "matchId string, slot long, player string, matchResult string")
    assert two_player_matches(first).collect() == []
    assert player_strength(two_player_matches(first), str(tmp_path / "s")).collect() == []

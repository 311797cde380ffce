"""A hand-made two-run fixture of landed responses and the marts it must give.

All match ids, labels and statistics here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

# batch_id, fetch_pos, matchId, slot, matchResult, matchEndType, controller, yellowCards, redCards, foul,
# dribble, possession, effectiveShootTotal, goalTotal, shootPenaltyKick, passTry, passSuccess, blockTry,
# blockSuccess, tackleTry, tackleSuccess  (None = JSON null)
N = None
ELEMENTS = [
    (1, 0, "m3", 0, "승", 0, "gamepad", 1, 0, 2, 80, 55, 6, 3, 1, 100, 90, 4, 1, 10, 7),
    (1, 0, "m3", 1, "패", 0, "keyboard", 2, 1, 4, 70, 45, 2, 1, 0, 80, 60, 0, 0, 8, 2),
    (1, 1, "m2", 0, "무", 0, "keyboard", 0, 0, 1, 60, 50, 3, 1, 0, 3, 1, 3, 1, 3, 2),
    (1, 1, "m2", 1, "무", 0, "etc", 1, 0, 0, 61, 50, 4, 1, 1, 0, 0, 3, 1, 3, 2),
    (1, 2, "m1", 0, "승", 1, "keyboard", 0, 0, 0, 11, 60, 1, 1, 0, 10, 5, 0, 0, 1, 1),
    (1, 2, "m1", 1, "패", 2, N, N, N, N, N, N, N, N, N, N, N, N, N, N, N),
    (1, 3, "m0", 0, "승", 4, "gamepad", 9, 9, 9, 99, 99, 9, 9, 9, 99, 99, 9, 9, 9, 9),
    (1, 3, "m0", 1, "오류", N, N, N, N, N, N, N, N, N, N, 0, N, N, 1, 3, N),
    (2, 0, "m4", 0, N, 0, "Gamepad", 0, 0, 3, 40, 48, 1, 0, 0, 50, 40, 2, 2, 4, 1),
    (2, 0, "m4", 1, "승", 0, "gamepad", 0, 0, 1, 70, 52, 5, 2, 0, 60, 45, 5, 2, 6, 3),
    (2, 1, "m3", 0, "승", 0, "gamepad", 1, 0, 2, 80, 55, 6, 3, 1, 100, 90, 4, 1, 10, 7),
    (2, 1, "m3", 1, "패", 0, "keyboard", 2, 1, 4, 70, 45, 2, 1, 0, 80, 60, 0, 0, 8, 2),
]


def _element(e):
    (_, _, _, _, res, end, ctrl, yc, rc, foul, drib, poss, eff, goal, pk, ptry, psucc, btry, bsucc, ttry, tsucc) = e
    return {
        "ouid": "0" * 32,
        "matchDetail": {"matchResult": res, "matchEndType": end, "controller": ctrl, "yellowCards": yc,
                        "redCards": rc, "foul": foul, "dribble": drib, "possession": poss},
        "shoot": {"effectiveShootTotal": eff, "goalTotal": goal, "shootPenaltyKick": pk},
        "pass": {"passTry": ptry, "passSuccess": psucc},
        "defence": {"blockTry": btry, "blockSuccess": bsucc, "tackleTry": ttry, "tackleSuccess": tsucc},
    }


def responses_rows():
    """Landed rows: one per (batch, fetch_pos), plus an error body in run 1."""
    t0 = dt.datetime(2026, 3, 2, 1, 5, tzinfo=dt.timezone.utc)
    groups = {}
    for e in ELEMENTS:
        groups.setdefault((e[0], e[1], e[2]), []).append(e)
    rows = []
    rid = 0
    for (batch, pos, mid), els in sorted(groups.items()):
        body = json.dumps({"matchId": mid, "matchInfo": [_element(e) for e in sorted(els, key=lambda x: x[3])]},
                          ensure_ascii=False)
        at = t0 + dt.timedelta(hours=batch, minutes=pos)
        rows.append((rid, batch, pos, mid, at, at, 200, body))
        rid += 1
    at = t0 + dt.timedelta(hours=1, minutes=4)
    rows.append((rid, 1, 4, "m9", at, at, 404, json.dumps({"error": {}})))
    return rows


_NONE = None
EXPECTED = {
    # matchResult: 19 measures in mart column order
    "win": (3, 1, 2, 0, 5, 60.3, 55.5, 18, 9, 2, 67.5, 57.5, 76.3, 3.3, 1.0, 22.5, 6.8, 4.5, 72.5),
    "draw": (0, 1, 1, 0, 1, 60.5, 50.0, 7, 2, 1, 1.5, 0.5, 16.7, 3.0, 1.0, 33.3, 3.0, 2.0, 66.7),
    "lose": (0, 2, 4, 2, 8, 70.0, 45.0, 4, 2, 0, 80.0, 60.0, 75.0, 0.0, 0.0, 0.0, 8.0, 2.0, 25.0),
    "오류": (0, 0, _NONE, _NONE, _NONE, _NONE, _NONE, _NONE, _NONE, _NONE, 0.0, _NONE, 0.0, _NONE, 1.0, _NONE,
           3.0, _NONE, _NONE),
    None: (0, 0, 0, 0, 3, 40.0, 48.0, 1, 0, 0, 50.0, 40.0, 80.0, 2.0, 2.0, 100.0, 4.0, 1.0, 25.0),
}

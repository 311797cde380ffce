"""Plain-Python restatements of the parsing and ingest rules, used as test oracles.

They walk every landed row with the standard json module, independently of
the Spark expressions under test.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from matchlens import schema as S


def _num(v, as_double=False):
    if v is None or isinstance(v, bool):
        return None if v is None else None
    try:
        d = Decimal(str(v))
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    if as_double:
        return float(str(v))
    return int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _no_number(name):
    raise ValueError(name)


def classify(body):
    """(outcome, reason, elements) for one body, by the documented rules."""
    try:
        doc = json.loads(body, parse_constant=_no_number)
    except ValueError:
        return "bad", "invalid_json", None
    if not isinstance(doc, dict) or "matchInfo" not in doc:
        return "no_match_info", None, None
    mi = doc["matchInfo"]
    if not isinstance(mi, list):
        return "bad", "match_info_not_array", None
    for e in mi:
        if not isinstance(e, dict) or not isinstance(e.get("matchDetail"), dict) \
                or "matchEndType" not in e["matchDetail"]:
            return "bad", "element_without_match_end_type", None
    for e in mi:
        if _num(e["matchDetail"]["matchEndType"]) != 4:
            if not all(isinstance(e.get(s), dict) for s in ("shoot", "pass", "defence")):
                return "bad", "element_without_section", None
    return "good", None, mi


def _value(section, field):
    if not isinstance(section, dict):
        return None
    v = section.get(field)
    if field == "goalPenaltyKick" and v is None:
        v = section.get("goalPenaltykick")
    if field in S.TEXT_FIELDS:
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)
    return _num(v, field in S.DOUBLE_FIELDS)


def explode_rows(responses):
    """participant rows (dicts) of the distinct landed responses."""
    seen = set()
    out = []
    for r in responses:
        if r["response_id"] in seen:
            continue
        seen.add(r["response_id"])
        outcome, _, mi = classify(r["body"])
        if outcome != "good":
            continue
        for slot, e in enumerate(mi):
            row = {k: r[k] for k in ("response_id", "batch_id", "fetch_pos", "matchId")}
            row["slot"] = slot
            for sec, fields in S.SECTIONS.items():
                for f in fields:
                    row[f] = _value(e.get(sec), f)
            out.append(row)
    return out


def ingest_rows(responses):
    rows = []
    for row in explode_rows(responses):
        if row["matchEndType"] == 4:
            continue
        row = dict(row)
        row["matchResult"] = S.RESULT_RECODE.get(row["matchResult"], row["matchResult"])
        rows.append(row)
    return rows


def first_fetch(rows):
    best = {}
    for row in rows:
        k = (row["matchId"], row["slot"])
        o = (row["batch_id"], row["fetch_pos"], row["response_id"])
        if k not in best or o < (best[k]["batch_id"], best[k]["fetch_pos"], best[k]["response_id"]):
            best[k] = row
    return list(best.values())

"""Decoding of landed match-detail bodies.

A body is decoded once with ``from_json`` into a document whose four sections
are ``map<string,string>``: that gives the values (as their JSON text) and
which keys were present in a single parse, keeps undeclared keys harmless, and
lets both spellings of the goal-penalty-kick key be read exactly.  Top-level
keys come from ``json_object_keys``; only bodies that are not JSON objects pay
for a third look to tell valid JSON from garbage.

Outcomes of one response:

* ``no_match_info`` - valid JSON without a top-level ``matchInfo`` key (error
  bodies such as ``{"error": {...}}``); yields nothing and is not bad.
* ``bad`` - not valid JSON, ``matchInfo`` not an array, an element without a
  ``matchDetail`` object holding ``matchEndType``, or an element whose end type
  is not 4 (NULL counts as not 4) without a ``shoot``, ``pass`` or ``defence``
  object.  Bad responses are set aside with a reason.
* ``good`` - one participant row per element (end type 4 included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions.values import payload_double, payload_long

_SECTION_MAP = "map<string,string>"


def document_schema(extra: tuple[str, ...] = ()) -> str:
    """Schema of a body; ``extra`` names element keys to read besides the sections, as text or JSON text."""
    keys = [f"`{name}`: {_SECTION_MAP}" for name in S.SECTIONS] + [f"`{name}`: string" for name in extra]
    return f"struct<matchDate: string, matchInfo: array<struct<{', '.join(keys)}>>>"


# Elements as key -> raw JSON text, for reports on element-level keys.
ELEMENT_KEYS_SCHEMA = "struct<matchInfo: array<map<string,string>>>"

GOOD = "good"
BAD = "bad"
NO_MATCH_INFO = "no_match_info"

REASON_INVALID_JSON = "invalid_json"
REASON_NOT_ARRAY = "match_info_not_array"
REASON_NO_END_TYPE = "element_without_match_end_type"
REASON_NO_SECTION = "element_without_section"

def _is_excluded(end_type: Column) -> Column:
    """True only for a present, numeric end type equal to the excluded code."""
    return F.coalesce(payload_long(end_type) == S.EXCLUDED_END_TYPE, F.lit(False))


def _element_has_end_type(e: Column) -> Column:
    return F.coalesce(F.map_contains_key(e["matchDetail"], "matchEndType"), F.lit(False))


def _element_complete(e: Column) -> Column:
    """A non-excluded element must carry all three statistic sections as objects."""
    have_all = e["shoot"].isNotNull() & e["pass"].isNotNull() & e["defence"].isNotNull()
    return _is_excluded(e["matchDetail"]["matchEndType"]) | have_all


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CODES = [GOOD, NO_MATCH_INFO, BAD, BAD, BAD, BAD]
_REASONS = [None, None, REASON_INVALID_JSON, REASON_NOT_ARRAY, REASON_NO_END_TYPE, REASON_NO_SECTION]


def _in_array(body: Column) -> Column:
    """A body as the one element of an array, where it can't hide text after its end or a second document."""
    return F.concat(F.lit("["), body, F.lit("]"))


def is_one_document(body: Column) -> Column:
    """Whether a body is exactly one JSON value."""
    return F.coalesce(F.size(F.from_json(_in_array(body), "array<string>", STRICT)) == 1, F.lit(False))


def decode(responses: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``outcome``, ``reason`` and ``elements`` (array of section maps) to responses.

    Narrow: no shuffle, every other column passes through.  Each expensive
    value (top-level keys, the parsed elements, the outcome code) is one
    column referenced by name, so the optimizer keeps it evaluated once per
    row; ``elements`` is NULL unless the response is good, so exploding it
    needs no filter.  ``match_date`` is the text of the body's ``matchDate``.
    """
    keys = F.col("_keys")
    body = F.col("body")
    el = F.col("_els")
    has_match_info = F.coalesce(F.array_contains(keys, "matchInfo"), F.lit(False))
    missing_end_type = F.exists(el, lambda e: e.isNull() | ~_element_has_end_type(e))
    missing_section = F.exists(el, lambda e: ~_element_complete(e))
    code = (
        F.when(~F.col("_valid"), F.lit(2))
        .when(~has_match_info, F.lit(1))
        .when(el.isNull(), F.lit(3))
        .when(missing_end_type, F.lit(4))
        .when(missing_section, F.lit(5))
        .otherwise(F.lit(0))
    )
    c = F.col("_code")
    outcome = F.element_at(F.array(*[F.lit(x) for x in _CODES]), c + 1)
    reason = F.element_at(F.array(*[F.lit(x).cast("string") for x in _REASONS]), c + 1)
    return (
        responses.withColumn("_keys", F.json_object_keys("body"))
        .withColumn("_docs", F.when(has_match_info, F.from_json(_in_array(body), f"array<{document_schema(extra)}>", STRICT)))
        .withColumn("_els", F.get("_docs", F.lit(0))["matchInfo"])
        .withColumn("match_date", F.get("_docs", F.lit(0))["matchDate"])
        .withColumn("_valid", F.when(has_match_info, F.coalesce(F.size("_docs") == 1, F.lit(False)))
                    .otherwise(is_one_document(body)))
        .withColumn("_code", code)
        .withColumn("outcome", outcome)
        .withColumn("reason", reason)
        .withColumn("elements", F.when(c == 0, el))
        .drop("_keys", "_docs", "_els", "_valid", "_code")
    )


def section_value(section: Column, field: str) -> Column:
    """Typed value of one declared field from a section map (exact key)."""
    raw = section[field]
    if field == S.GOAL_PENALTY_KICK:
        raw = F.coalesce(section[S.GOAL_PENALTY_KICK], section[S.GOAL_PENALTY_KICK_ALT])
    if field in S.TEXT_FIELDS:
        return raw
    if field in S.DOUBLE_FIELDS:
        return payload_double(raw)
    return payload_long(raw)


def element_fields(e: Column) -> list[Column]:
    """The 48 typed fields of one element struct, in table order."""
    return [section_value(e[section], f).alias(f)
            for section, fields in S.SECTIONS.items() for f in fields]

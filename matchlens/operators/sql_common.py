"""Common table expressions for the DuckDB reference statements kept beside each operator.

The reference statements restate each job's rules in SQL over the landed
tables (registered as views under their names), independently of the Spark
plans; tests compare the two.  These fragments hold what many statements
share: typed history tables and the participants parsed from the JSON bodies.
"""

from __future__ import annotations

from matchlens import schema as S


def _num(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL "
            f"ELSE CAST(ROUND(CAST({expr} AS DECIMAL(38,10))) AS BIGINT) END")


def _dbl(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} = '' THEN NULL ELSE CAST({expr} AS DOUBLE) END"


def _typed_expr(stored: str, field: str) -> str:
    col = f'"{stored}"'
    if field in S.TEXT_FIELDS:
        return f"{col} AS {field}"
    if field in S.DOUBLE_FIELDS:
        return f"{_dbl(col)} AS {field}"
    return f"{_num(col)} AS {field}"


def typed_history_select(table: str) -> str:
    """SELECT of one history table typed: line, matchId, its fields."""
    fields = S.SECTIONS[S.HISTORY_TABLES[table]]
    stored = S.history_field_names(table)
    cols = ", ".join(_typed_expr(s, f) for s, f in zip(stored, fields))
    return f"SELECT line, matchId, {cols} FROM {table}"


TYPED_HISTORY_CTES = ",\n".join(
    f"t_{name} AS ({typed_history_select(name)})" for name in S.HISTORY_TABLES)

WIDE_HISTORY_CTE = (
    "wide AS (SELECT d.line, d.matchId, "
    + ", ".join(f"d.{f}" for f in S.MATCH_DETAIL_FIELDS) + ", "
    + ", ".join(f"s.{f}" for f in S.SHOOT_FIELDS) + ", "
    + ", ".join(f"p.{f}" for f in S.PASS_FIELDS) + ", "
    + ", ".join(f"f.{f}" for f in S.DEFENCE_FIELDS)
    + " FROM t_hist_match_detail d LEFT JOIN t_hist_shoot s ON s.line = d.line"
    " LEFT JOIN t_hist_pass p ON p.line = d.line LEFT JOIN t_hist_defence f ON f.line = d.line)"
)


def rate_sql(success: str, tries: str) -> str:
    return (f"CASE WHEN {tries} = 0 THEN 0.0 WHEN {tries} IS NULL OR {success} IS NULL THEN NULL "
            f"ELSE CAST({success} * 100 AS DOUBLE) / {tries} END")


def rmean(expr: str) -> str:
    return f"round(round(avg({expr}), 9), 1)"


def _json_field(section: str, field: str) -> str:
    path = f"json_extract_string(el, '$.{section}.{field}')"
    if field == S.GOAL_PENALTY_KICK:
        path = f"coalesce({path}, json_extract_string(el, '$.{section}.{S.GOAL_PENALTY_KICK_ALT}'))"
    if field in S.TEXT_FIELDS:
        return f"{path} AS {field}"
    if field in S.DOUBLE_FIELDS:
        return f"TRY_CAST({path} AS DOUBLE) AS {field}"
    return f"TRY_CAST(ROUND(TRY_CAST({path} AS DECIMAL(38,10))) AS BIGINT) AS {field}"


_EXCLUDED = (f"coalesce(TRY_CAST(json_extract_string(el, '$.matchDetail.matchEndType') AS DOUBLE) "
             f"= {S.EXCLUDED_END_TYPE}, false)")
_HAS_END_TYPE = ("coalesce(json_type(el, '$.matchDetail') = 'OBJECT' AND "
                 "list_contains(json_keys(el, '$.matchDetail'), 'matchEndType'), false)")
_HAS_SECTIONS = " AND ".join(f"coalesce(json_type(el, '$.{s}') = 'OBJECT', false)" for s in ("shoot", "pass", "defence"))

# Responses once per response_id, each with its outcome; then one row per element of
# the good ones.  Outcome: no_match_info | bad | good.
RESPONSE_OUTCOME_CTES = f"""r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
rc AS (
  SELECT r.*,
    json_valid(body) AS valid,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
         THEN list_contains(json_keys(body), 'matchInfo') ELSE false END AS has_mi
  FROM r),
rm AS (
  SELECT rc.*, CASE WHEN has_mi AND json_type(body, '$.matchInfo') = 'ARRAY'
                    THEN json_extract(body, '$.matchInfo') END AS mi
  FROM rc),
els AS (
  SELECT rm.response_id, s.slot, json_extract(rm.mi, '$[' || s.slot || ']') AS el
  FROM rm, LATERAL (SELECT unnest(range(CAST(json_array_length(rm.mi) AS BIGINT))) AS slot) s
  WHERE rm.mi IS NOT NULL),
elchk AS (
  SELECT response_id,
    bool_or(NOT {_HAS_END_TYPE}) AS no_end_type,
    bool_or({_HAS_END_TYPE} AND NOT {_EXCLUDED} AND NOT ({_HAS_SECTIONS})) AS no_section,
    count(*) AS n_el,
    count(CASE WHEN {_EXCLUDED} THEN 1 END) AS n_excl
  FROM els GROUP BY response_id),
outcomes AS (
  SELECT rm.*,
    CASE WHEN NOT valid THEN 'bad'
         WHEN NOT has_mi THEN 'no_match_info'
         WHEN mi IS NULL THEN 'bad'
         WHEN coalesce(e.no_end_type, false) OR coalesce(e.no_section, false) THEN 'bad'
         ELSE 'good' END AS outcome,
    CASE WHEN NOT valid THEN 'invalid_json'
         WHEN NOT has_mi THEN NULL
         WHEN mi IS NULL THEN 'match_info_not_array'
         WHEN coalesce(e.no_end_type, false) THEN 'element_without_match_end_type'
         WHEN coalesce(e.no_section, false) THEN 'element_without_section' END AS reason,
    coalesce(e.n_el, 0) AS n_el, coalesce(e.n_excl, 0) AS n_excl
  FROM rm LEFT JOIN elchk e USING (response_id))"""

_FIELDS_SQL = ", ".join(_json_field(sec, f) for sec, fields in S.SECTIONS.items() for f in fields)

PARTICIPANT_CTES = RESPONSE_OUTCOME_CTES + f""",
explode AS (
  SELECT o.response_id, o.batch_id, o.fetch_pos, o.matchId, CAST(els.slot AS BIGINT) AS slot,
         {_FIELDS_SQL}
  FROM outcomes o JOIN els USING (response_id) WHERE o.outcome = 'good'),
ingest AS (
  SELECT * REPLACE (CASE matchResult WHEN '승' THEN 'win' WHEN '패' THEN 'lose' WHEN '무' THEN 'draw'
                        ELSE matchResult END AS matchResult)
  FROM explode WHERE matchEndType IS DISTINCT FROM {S.EXCLUDED_END_TYPE}),
firstfetch AS (
  SELECT * FROM ingest
  QUALIFY row_number() OVER (PARTITION BY matchId, slot ORDER BY batch_id, fetch_pos, response_id) = 1)"""

PARTICIPANT_COLUMNS_SQL = ", ".join(S.PARTICIPANT_COLUMNS)


def mart_measures_sql() -> str:
    """The nineteen measures as DuckDB select items, in mart column order."""
    items = [
        "count(CASE WHEN controller = 'gamepad' THEN 1 END) AS gamepad_count",
        "count(CASE WHEN controller = 'keyboard' THEN 1 END) AS keyboard_count",
        "CAST(sum(yellowCards) AS BIGINT) AS total_yellow_cards",
        "CAST(sum(redCards) AS BIGINT) AS total_red_cards",
        "CAST(sum(foul) AS BIGINT) AS total_foul",
        f"{rmean('dribble')} AS avg_dribble",
        f"{rmean('possession')} AS avg_possession",
        "CAST(sum(effectiveShootTotal) AS BIGINT) AS total_effective_shoot_total",
        "CAST(sum(goalTotal) AS BIGINT) AS total_goal_total",
        "CAST(sum(shootPenaltyKick) AS BIGINT) AS total_shoot_penalty_kick",
        f"{rmean('passTry')} AS avg_pass_try",
        f"{rmean('passSuccess')} AS avg_pass_success",
        f"{rmean(rate_sql('passSuccess', 'passTry'))} AS avg_pass_success_rate",
        f"{rmean('blockTry')} AS avg_block_try",
        f"{rmean('blockSuccess')} AS avg_block_success",
        f"{rmean(rate_sql('blockSuccess', 'blockTry'))} AS avg_block_success_rate",
        f"{rmean('tackleTry')} AS avg_tackle_try",
        f"{rmean('tackleSuccess')} AS avg_tackle_success",
        f"{rmean(rate_sql('tackleSuccess', 'tackleTry'))} AS avg_tackle_success_rate",
    ]
    return ",\n  ".join(items)

"""From landed responses to typed participant rows.

``explode`` turns every good response into one row per ``matchInfo`` element,
``bad_responses`` sets the unreadable ones aside with a reason, ``ingest_rows``
applies the ingest's end-type filter and result recoding, and ``first_fetch``
keeps the first fetch of each participant.

Copies of one landed row (same ``response_id``) are collapsed after parsing,
on compact typed rows, so the shuffle never carries the raw JSON bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions import payload as P
from matchlens.functions.values import recode_result
from matchlens.operators import sql_common as Q

ORDER_COLUMNS = ["batch_id", "fetch_pos", "response_id"]


def decoded(responses: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Responses with ``outcome``/``reason``/``elements``; keeps the key columns and ``extra``."""
    cols = ["response_id", "batch_id", "fetch_pos", "matchId"] + (extra or [])
    return P.decode(responses.select(*cols, "body")).drop("body")


def explode_decoded(dec: DataFrame, keep: list[str] | None = None, with_bad: bool = False) -> DataFrame:
    """One row per element of the good responses of a decoded frame (no dedupe).

    ``elements`` is NULL for responses that are not good.  The outer explode
    plus a filter on the generated slot keeps the optimizer from inferring a
    non-empty-array filter and pushing it, with the whole decoding inlined,
    beneath the projection that decodes each body once.  ``with_bad`` adds one
    row without a slot for each bad response.
    """
    keep = keep or []
    wanted = F.col("slot").isNotNull()
    rows = dec.select(
        "response_id", "batch_id", "fetch_pos", "matchId", "outcome", *keep,
        F.posexplode_outer("elements").alias("slot", "e"),
    ).filter(wanted | (F.col("outcome") == P.BAD) if with_bad else wanted)
    return rows.select(
        "response_id", "batch_id", "fetch_pos", "matchId",
        F.col("slot").cast("bigint").alias("slot"),
        *P.element_fields(F.col("e")),
        *keep,
    )


def explode(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed participant rows of all good responses, each landed response once.

    Columns: response_id, batch_id, fetch_pos, matchId (the requested id),
    slot (0-based position in ``matchInfo``), the 48 section fields and the
    response's columns named in ``keep``.
    """
    rows = explode_decoded(decoded(responses, keep), keep)
    return rows.dropDuplicates(["response_id", "slot"]).select(*S.PARTICIPANT_COLUMNS, *(keep or []))


def parsed(responses: DataFrame) -> DataFrame:
    """All that an ingest takes from the bodies, in one decode: the rows of ``explode`` and, with no
    ``slot`` but a ``reason``, one row per bad response.  ``readable`` and ``set_aside`` part them."""
    rows = explode_decoded(decoded(responses), ["reason"], with_bad=True)
    return rows.dropDuplicates(["response_id", "slot"])


def parsed_once(stream: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The rows of ``parsed``, and the columns in ``keep``, for a stream of responses.

    A copy of a response is dropped however late it lands.  Each response is one compact row with all its
    participants until then, so a stream's state holds one key per response.
    """
    keep = keep or []
    rows = decoded(stream, keep).select(
        "response_id", "batch_id", "fetch_pos", "matchId", "outcome", "reason", *keep,
        F.transform("elements", lambda e: F.struct(*P.element_fields(e))).alias("elements"))
    slots = rows.dropDuplicates(["response_id"]).select("*", F.posexplode_outer("elements").alias("slot", "e"))
    return (slots.where(F.col("slot").isNotNull() | (F.col("outcome") == P.BAD))
            .withColumn("slot", F.col("slot").cast("bigint"))
            .select("response_id", "batch_id", "fetch_pos", "matchId", "slot", *[f"e.{f}" for f in S.ALL_FIELDS],
                    "reason", *keep))


def readable(parsed_rows: DataFrame) -> DataFrame:
    """The participants among the rows of ``parsed``."""
    return parsed_rows.filter(F.col("slot").isNotNull()).drop("reason")


def set_aside(parsed_rows: DataFrame) -> DataFrame:
    """The bad responses among the rows of ``parsed``: response_id, batch_id, matchId, reason."""
    return parsed_rows.filter(F.col("slot").isNull()).select("response_id", "batch_id", "matchId", "reason")


def bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be read whole: response_id, batch_id, matchId, reason."""
    # Collapse copies first: a filter on the outcome above the dedupe is not
    # pushed into the decoding, which therefore runs once per landed row.
    dec = decoded(responses).select("response_id", "batch_id", "matchId", "outcome", "reason")
    return (dec.dropDuplicates(["response_id"]).filter(F.col("outcome") == P.BAD)
            .select("response_id", "batch_id", "matchId", "reason"))


def with_match_info(responses: DataFrame) -> DataFrame:
    """Landed responses (each once) whose body is a JSON object with a top-level ``matchInfo`` key.

    Copies are equal, so the filter comes first and only the bodies it keeps are shuffled.
    """
    cols = ["response_id", "batch_id", "fetch_pos", "matchId", "status", "body"]
    has_match_info = F.array_contains(F.json_object_keys("body"), "matchInfo")
    return (responses.select(*cols).filter(has_match_info & P.is_one_document(F.col("body")))
            .dropDuplicates(["response_id"]))


def outcomes(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per landed response: its outcome, the reason if bad, its element count and the columns in ``keep``."""
    dec = decoded(responses, keep)
    return dec.select(
        "response_id", "batch_id", "fetch_pos", "matchId", "outcome", "reason",
        F.coalesce(F.size("elements"), F.lit(0)).cast("bigint").alias("participants"), *(keep or []),
    ).dropDuplicates(["response_id"])


def drop_excluded_end_type(rows: DataFrame) -> DataFrame:
    """Participants whose end type is not the excluded code; a missing end type is kept."""
    return rows.filter(~F.col("matchEndType").eqNullSafe(S.EXCLUDED_END_TYPE))


def section_text(rows: DataFrame, table: str) -> DataFrame:
    """One section of participant rows as its history table stores it: text values,
    the stored column names, keyed by response_id and slot."""
    fields = S.SECTIONS[S.HISTORY_TABLES[table]]
    stored = S.history_field_names(table)
    return rows.select("response_id", "slot", "matchId",
                       *[F.col(f).cast("string").alias(dst) for f, dst in zip(fields, stored)])


def ingest_filter(rows: DataFrame) -> DataFrame:
    """Drop participants whose end type is the excluded code (NULL is kept); recode results."""
    return drop_excluded_end_type(rows).withColumn("matchResult", recode_result(F.col("matchResult")))


def ingest_rows(responses: DataFrame) -> DataFrame:
    """The rows an ingest appends: exploded participants minus end type 4, results recoded."""
    return ingest_filter(explode(responses))


def first_fetch(rows: DataFrame) -> DataFrame:
    """One row per (matchId, slot): the one with the smallest (batch_id, fetch_pos, response_id).

    A grouped ``min`` over a struct led by the order columns rather than a
    window: partial aggregation collapses a heavily re-fetched match on the map
    side, so no task ever holds all fetches of one hot id.  Idempotent.
    """
    value_cols = [c for c in rows.columns if c not in ("matchId", "slot")]
    ordered = ORDER_COLUMNS + [c for c in value_cols if c not in ORDER_COLUMNS]
    best = rows.groupBy("matchId", "slot").agg(F.min(F.struct(*ordered)).alias("_b"))
    return best.select(*[F.col(f"_b.{c}").alias(c) if c not in ("matchId", "slot") else F.col(c)
                         for c in rows.columns])


def first_fetch_with(responses: DataFrame, key: str, *values: Column) -> DataFrame:
    """The rows of ``dedupe_participants`` with ``values`` of their element ``e``, which is read with its
    ``key`` as well, and of ``match_date``, the text of the body's match date."""
    keys = ["response_id", "batch_id", "fetch_pos", "matchId"]
    elements = (P.decode(responses.select(*keys, "body"), (key,))
                .select(*keys, "match_date", F.posexplode_outer("elements").alias("slot", "e")).where(F.col("slot").isNotNull()))
    detail = [P.section_value(F.col("e")["matchDetail"], f).alias(f) for f in ("matchResult", "matchEndType")]
    return first_fetch(ingest_filter(elements.select(*keys, "slot", *detail, *values)))


def dedupe_participants(responses: DataFrame) -> DataFrame:
    return first_fetch(ingest_rows(responses)).select(*S.PARTICIPANT_COLUMNS)


# Reference statements (DuckDB over the landed tables), compared with the jobs in tests.

PARTICIPANT_EXPLODE_SQL = f"WITH {Q.PARTICIPANT_CTES}\nSELECT {Q.PARTICIPANT_COLUMNS_SQL} FROM explode"
MATCH_INGEST_SQL = f"WITH {Q.PARTICIPANT_CTES}\nSELECT {Q.PARTICIPANT_COLUMNS_SQL} FROM ingest"
DEDUPE_PARTICIPANTS_SQL = f"WITH {Q.PARTICIPANT_CTES}\nSELECT {Q.PARTICIPANT_COLUMNS_SQL} FROM firstfetch"
RESPONSE_FILTER_SQL = f"""WITH {Q.RESPONSE_OUTCOME_CTES}
SELECT response_id, batch_id, fetch_pos, matchId, status, body FROM outcomes WHERE has_mi"""
PAYLOAD_PARSE_SQL = f"""WITH {Q.RESPONSE_OUTCOME_CTES}
SELECT response_id, batch_id, fetch_pos, matchId, outcome, reason,
       CAST(CASE WHEN outcome = 'good' THEN n_el ELSE 0 END AS BIGINT) AS participants
FROM outcomes"""
BAD_RESPONSES_SQL = f"""WITH {Q.RESPONSE_OUTCOME_CTES}
SELECT response_id, batch_id, matchId, reason FROM outcomes WHERE outcome = 'bad'"""
END_TYPE_FILTER_SQL = (f"WITH {Q.PARTICIPANT_CTES}\nSELECT {Q.PARTICIPANT_COLUMNS_SQL} FROM explode "
                       f"WHERE matchEndType IS DISTINCT FROM {S.EXCLUDED_END_TYPE}")


def _section_sql(table: str) -> str:
    fields = S.SECTIONS[S.HISTORY_TABLES[table]]
    stored = S.history_field_names(table)
    cols = ", ".join(f"CAST({f} AS VARCHAR) AS {dst}" for f, dst in zip(fields, stored))
    return f"WITH {Q.PARTICIPANT_CTES}\nSELECT response_id, slot, matchId, {cols} FROM ingest"


SECTION_MATCH_DETAIL_SQL = _section_sql("hist_match_detail")
SECTION_SHOOT_SQL = _section_sql("hist_shoot")
SECTION_PASS_SQL = _section_sql("hist_pass")
SECTION_DEFENCE_SQL = _section_sql("hist_defence")

"""Ingest validation reports over landed responses.

Each landed row is first reduced to one compact fact (outcome, element counts,
times) while it is still in its scan partition; copies are then collapsed on
``response_id``.  Reports keyed by match id aggregate per (matchId, batch)
first, which bounds a heavily re-served id by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions import payload as P
from matchlens.functions.values import payload_long, utc_floor
from matchlens.operators import sql_common as Q

RUN_COUNTS = ["responses", "error_bodies", "bad", "good", "empty", "participants", "dropped_end_type_4"]


def fact_rows(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """Per landed row (copies not yet collapsed): keys, times, outcome and element counts.

    ``with_body`` adds the body's SHA-256 digest and length, enough to tell
    whether two fetched bodies are identical without moving the bodies.
    """
    extra = ["fetched_at", "landed_at", "status"]
    dec = P.decode(responses.select("response_id", "batch_id", "fetch_pos", "matchId", *extra, "body"))
    if with_body:
        dec = dec.withColumn("body_sha256", F.sha2("body", 256)).withColumn("body_length", F.length("body"))
    el = F.col("elements")
    n_excl = F.size(F.filter(el, lambda e: F.coalesce(
        payload_long(e["matchDetail"]["matchEndType"]) == S.EXCLUDED_END_TYPE, F.lit(False))))
    facts = dec.select(
        "response_id", "batch_id", "fetch_pos", "matchId", *extra, "outcome", "reason",
        F.when(F.col("outcome") == P.GOOD, F.size(el)).otherwise(0).cast("bigint").alias("participants"),
        F.when(F.col("outcome") == P.GOOD, n_excl).otherwise(0).cast("bigint").alias("dropped_end_type_4"),
        *(["body_sha256", "body_length"] if with_body else []),
    )
    return facts


def response_facts(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """One row per response_id: keys, times, outcome and element counts."""
    return fact_rows(responses, with_body).dropDuplicates(["response_id"])


def run_counts(facts: DataFrame) -> DataFrame:
    """Everything the quality report counts, per (batch, match), in one partially aggregated pass."""
    good = F.col("outcome") == P.GOOD
    return facts.groupBy("batch_id", "matchId").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("outcome") == P.NO_MATCH_INFO, 1)).alias("error_bodies"),
        F.count(F.when(F.col("outcome") == P.BAD, 1)).alias("bad"),
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(good & (F.col("participants") == 0), 1)).alias("empty"),
        F.sum("participants").alias("participants"),
        F.sum("dropped_end_type_4").alias("dropped_end_type_4"),
    )


def quality_report(counts: DataFrame) -> DataFrame:
    """Per batch: responses by outcome, participants kept or dropped, and re-fetches, from ``run_counts``.

    A good response is a re-fetch when its match has a good response in an
    earlier batch.  A match has at most one row per run, so the window that
    finds its first good batch is bounded by the number of runs, even for an
    id re-served in every run.  The per-batch report sums those rows.
    """
    first_good = F.min(F.when(F.col("good") > 0, F.col("batch_id"))).over(Window.partitionBy("matchId"))
    report = counts.withColumn("_first", first_good).groupBy("batch_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in RUN_COUNTS],
        F.sum(F.when(F.col("batch_id") > F.col("_first"), F.col("good")).otherwise(0)).cast("bigint")
        .alias("refetched"),
    )
    return report.select("batch_id", "responses", "error_bodies", "bad", "good", "empty", "participants",
                         "dropped_end_type_4",
                         (F.col("participants") - F.col("dropped_end_type_4")).alias("kept"), "refetched")


def refetch_report(responses: DataFrame) -> DataFrame:
    """Matches with two or more parsed fetches, the runs they span and whether bodies match."""
    facts = response_facts(responses, with_body=True).filter(F.col("participants") > 0)
    g = facts.groupBy("matchId").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("batch_id").alias("runs"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        ((F.min("body_sha256") == F.max("body_sha256"))
         & (F.min("body_length") == F.max("body_length"))).alias("identical"),
    )
    return g.filter(F.col("fetches") >= 2)


def late_arrival_report(responses: DataFrame) -> DataFrame:
    r = responses.select("response_id", "fetched_at", "landed_at").dropDuplicates(["response_id"])
    lag_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    hour_us = 3600 * 1_000_000
    return r.groupBy(utc_floor(F.col("fetched_at"), 86400).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(lag_us > hour_us, 1)).alias("late_1h"),
        F.count(F.when(lag_us > 6 * hour_us, 1)).alias("late_6h"),
        F.max(F.floor(lag_us / 1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def result_label_audit(explode_rows: DataFrame, detail_hist: DataFrame) -> DataFrame:
    landed = explode_rows.groupBy(F.col("matchResult").alias("label")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("responses").alias("source"), "label", "rows",
                F.coalesce(F.col("label").isin(*S.RESULT_RECODE), F.lit(False)).alias("known"))
    hist = detail_hist.groupBy(F.col("matchResult").alias("label")).agg(F.count(F.lit(1)).alias("rows")) \
        .select(F.lit("history").alias("source"), "label", "rows",
                F.coalesce(F.col("label").isin(*S.HISTORY_RESULTS), F.lit(False)).alias("known"))
    return landed.unionByName(hist)


def history_overlap(detail_hist: DataFrame, responses: DataFrame) -> DataFrame:
    """Matches both in the history and among parsed responses; one row per side before joining."""
    h = detail_hist.groupBy("matchId").agg(F.count(F.lit(1)).alias("history_lines"))
    facts = response_facts(responses).filter(F.col("participants") > 0)
    f = facts.groupBy("matchId").agg(F.count(F.lit(1)).alias("fetches"),
                                     F.min("fetched_at").alias("first_fetch"))
    return h.join(f, "matchId", "inner").select("matchId", "history_lines", "fetches", "first_fetch")


def _tag_section(section: str):
    def tag(s: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), s["key"].alias("key"), s["kind"].alias("kind"))
    return tag


def schema_drift_report(responses: DataFrame) -> DataFrame:
    """Absent, alternate and undeclared keys and missing sections, counted per element."""
    dec = P.decode(responses.select("response_id", "body"))
    keyed = dec.select("response_id", F.from_json("body", P.ELEMENT_KEYS_SCHEMA)["matchInfo"].alias("raw"), "elements")
    # ``elements`` is NULL unless the response is good; the outer explode keeps the
    # decoding out of any pushed-down filter.
    pairs = F.arrays_zip(F.col("elements").alias("e"), F.col("raw").alias("r"))
    el = keyed.select("response_id", F.posexplode_outer(pairs).alias("slot", "z")).filter(F.col("slot").isNotNull())
    findings = []
    element_known = F.array(*[F.lit(k) for k in list(S.SECTIONS) + S.ELEMENT_EXTRA_KEYS])
    for section, fields in S.SECTIONS.items():
        sec = F.col("z.e")[section]
        declared = F.array(*[F.lit(f) for f in fields])
        keys = F.map_keys(sec)
        alt_present = F.array_contains(keys, S.GOAL_PENALTY_KICK_ALT) if section == "shoot" else F.lit(False)
        absent = F.array_except(declared, keys)
        if section == "shoot":
            absent = F.when(alt_present, F.array_remove(absent, S.GOAL_PENALTY_KICK)).otherwise(absent)
        undeclared = F.array_except(keys, declared)
        if section == "shoot":
            undeclared = F.array_remove(undeclared, S.GOAL_PENALTY_KICK_ALT)
        per = F.when(sec.isNull(), F.array(F.struct(F.lit(section).alias("key"), F.lit("missing_section").alias("kind"))))
        per = per.otherwise(F.concat(
            F.transform(absent, lambda k: F.struct(k.alias("key"), F.lit("absent").alias("kind"))),
            F.transform(undeclared, lambda k: F.struct(k.alias("key"), F.lit("undeclared").alias("kind"))),
            F.when(alt_present, F.array(F.struct(F.lit(S.GOAL_PENALTY_KICK_ALT).alias("key"),
                                                 F.lit("alternate").alias("kind"))))
            .otherwise(F.array().cast("array<struct<key:string,kind:string>>")),
        ))
        findings.append(F.transform(per, _tag_section(section)))
    extra = F.array_except(F.map_keys(F.col("z.r")), element_known)
    findings.append(F.transform(extra, lambda k: F.struct(F.lit("element").alias("section"), k.alias("key"),
                                                          F.lit("undeclared").alias("kind"))))
    # Copies are removed once an element is down to its few findings, so no parsed text is shuffled.
    each = (el.select("response_id", "slot", F.array_distinct(F.concat(*findings)).alias("fs"))
            .dropDuplicates(["response_id", "slot"]))
    found = each.select(F.explode("fs").alias("f")).select("f.*")
    return found.groupBy("section", "key", "kind").agg(F.count(F.lit(1)).alias("elements"))


def approx_daily_distinct_matches(facts: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day of fetch: exact distinct responses and a HyperLogLog++ estimate of
    distinct matches with at least one parsed participant."""
    parsed_match = F.when(F.col("participants") > 0, F.col("matchId"))
    return facts.groupBy(utc_floor(F.col("fetched_at"), 86400).alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.approx_count_distinct(parsed_match, rsd).cast("double").alias("matches_estimate"),
    )


def approx_top_refetched(facts: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Match ids holding at least ``report_share`` of all parsed fetches.

    Per-id fetch counts come from a partially aggregated count (one partial row
    per id per task), which is both cheaper than a frequency sketch here and
    exact; the share threshold sits between the must-report (1%) and
    must-not-report (0.5%) shares.
    """
    fetches = facts.filter(F.col("participants") > 0)
    # Stored once, the counts also give the total without a second look at the bodies.
    per_id = fetches.groupBy("matchId").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = per_id.select(F.sum("n")).scalar()
    return (per_id.filter(F.col("n") >= total * report_share)
            .select("matchId", F.col("n").cast("double").alias("fetches_estimate")))



# Reference statements (DuckDB over the landed tables), compared with the jobs in tests.
INGEST_QUALITY_REPORT_SQL = f"""WITH {Q.RESPONSE_OUTCOME_CTES},
fg AS (SELECT matchId, min(batch_id) AS fb FROM outcomes WHERE outcome = 'good' GROUP BY matchId)
SELECT batch_id, count(*) AS responses,
  count(CASE WHEN outcome = 'no_match_info' THEN 1 END) AS error_bodies,
  count(CASE WHEN outcome = 'bad' THEN 1 END) AS bad,
  count(CASE WHEN outcome = 'good' THEN 1 END) AS good,
  count(CASE WHEN outcome = 'good' AND n_el = 0 THEN 1 END) AS empty,
  CAST(sum(CASE WHEN outcome = 'good' THEN n_el ELSE 0 END) AS BIGINT) AS participants,
  CAST(sum(CASE WHEN outcome = 'good' THEN n_excl ELSE 0 END) AS BIGINT) AS dropped_end_type_4,
  CAST(sum(CASE WHEN outcome = 'good' THEN n_el - n_excl ELSE 0 END) AS BIGINT) AS kept,
  count(CASE WHEN outcome = 'good' AND batch_id > fb THEN 1 END) AS refetched
FROM outcomes LEFT JOIN fg USING (matchId) GROUP BY batch_id"""
REFETCH_REPORT_SQL = f"""WITH {Q.RESPONSE_OUTCOME_CTES}
SELECT matchId, count(*) AS fetches, count(DISTINCT batch_id) AS runs, min(batch_id) AS first_batch,
  max(batch_id) AS last_batch, count(DISTINCT body) = 1 AS identical
FROM outcomes WHERE outcome = 'good' AND n_el > 0 GROUP BY matchId HAVING count(*) >= 2"""
LATE_ARRIVAL_REPORT_SQL = """WITH r AS (SELECT DISTINCT ON (response_id) * FROM responses ORDER BY response_id),
l AS (SELECT fetched_at, epoch_us(landed_at) - epoch_us(fetched_at) AS lag FROM r)
SELECT to_timestamp(epoch_us(fetched_at) // 86400000000 * 86400) AS day, count(*) AS responses,
  count(CASE WHEN lag > 3600000000 THEN 1 END) AS late_1h,
  count(CASE WHEN lag > 21600000000 THEN 1 END) AS late_6h,
  CAST(max(floor(lag / 1000000)) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY 1"""
RESULT_LABEL_AUDIT_SQL = f"""WITH {Q.PARTICIPANT_CTES}
SELECT 'responses' AS source, matchResult AS label, count(*) AS rows,
       coalesce(matchResult IN ('승', '패', '무'), false) AS known
FROM explode GROUP BY matchResult
UNION ALL
SELECT 'history', matchResult, count(*), coalesce(matchResult IN ('win', 'lose', 'draw'), false)
FROM hist_match_detail GROUP BY matchResult"""
HISTORY_OVERLAP_SQL = f"""WITH {Q.RESPONSE_OUTCOME_CTES},
h AS (SELECT matchId, count(*) AS history_lines FROM hist_match_detail GROUP BY matchId),
f AS (SELECT matchId, count(DISTINCT response_id) AS fetches, min(fetched_at) AS first_fetch
      FROM outcomes WHERE outcome = 'good' AND n_el > 0 GROUP BY matchId)
SELECT matchId, history_lines, fetches, first_fetch FROM h JOIN f USING (matchId)"""
_DECLARED = ", ".join(f"('{sec}', '{f}')" for sec, fields in S.SECTIONS.items() for f in fields)
_ELEMENT_KNOWN = ", ".join(f"'{k}'" for k in list(S.SECTIONS) + S.ELEMENT_EXTRA_KEYS)
SCHEMA_DRIFT_REPORT_SQL = f"""WITH {Q.RESPONSE_OUTCOME_CTES},
ge AS (SELECT els.response_id, els.slot, els.el FROM els JOIN outcomes USING (response_id) WHERE outcome = 'good'),
declared AS (SELECT * FROM (VALUES {_DECLARED}) t(section, field)),
sections AS (SELECT DISTINCT section FROM declared),
present AS (SELECT ge.response_id, ge.slot, ge.el, s.section FROM ge, sections s
            WHERE coalesce(json_type(ge.el, '$.' || s.section) = 'OBJECT', false)),
findings AS (
  SELECT s.section, s.section AS key, 'missing_section' AS kind, ge.response_id, ge.slot FROM ge, sections s
  WHERE coalesce(json_type(ge.el, '$.' || s.section) <> 'OBJECT', true)
  UNION ALL
  SELECT p.section, d.field, 'absent', p.response_id, p.slot FROM present p JOIN declared d USING (section)
  WHERE NOT list_contains(json_keys(p.el, '$.' || p.section), d.field)
    AND NOT (d.field = 'goalPenaltyKick' AND list_contains(json_keys(p.el, '$.shoot'), 'goalPenaltykick'))
  UNION ALL
  SELECT 'shoot', 'goalPenaltykick', 'alternate', p.response_id, p.slot FROM present p
  WHERE p.section = 'shoot' AND list_contains(json_keys(p.el, '$.shoot'), 'goalPenaltykick')
  UNION ALL
  SELECT k.section, k.key, 'undeclared', k.response_id, k.slot
  FROM (SELECT p.section, p.response_id, p.slot, unnest(json_keys(p.el, '$.' || p.section)) AS key FROM present p) k
  WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.section = k.section AND d.field = k.key)
    AND NOT (k.section = 'shoot' AND k.key = 'goalPenaltykick')
  UNION ALL
  SELECT 'element', k.key, 'undeclared', k.response_id, k.slot
  FROM (SELECT response_id, slot, unnest(json_keys(el)) AS key FROM ge) k
  WHERE k.key NOT IN ({_ELEMENT_KNOWN}))
SELECT section, key, kind, count(DISTINCT (response_id, slot)) AS elements FROM findings GROUP BY ALL"""

"""Typed views of the four text histories.

Every history table holds ``line`` (the row's position in the history file,
shared by the four tables for one participant), ``matchId`` and one section's
fields as text.  The typed forms here are what the refresh loads and what all
history-based reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.functions.values import checked_text, typed_field
from matchlens.operators import sql_common as Q
from matchlens.operators.positions import with_line_ids


def typed_section(hist: DataFrame, table: str, keep_line: bool = True, check_length: bool = True) -> DataFrame:
    """Type one history table: numbers to bigint/double, text checked for length.

    The history's ``goalPenaltykick`` column comes out as ``goalPenaltyKick``.
    Non-numeric text in a numeric column stops the job, and so does text longer than
    its raw table allows, unless ``check_length`` is off.
    """
    fields = S.SECTIONS[S.HISTORY_TABLES[table]]
    stored = S.history_field_names(table)
    cols = [F.col("line").cast("bigint").alias("line")] if keep_line else []
    limit = S.TEXT_LIMITS["matchId"] if check_length else None
    cols.append(checked_text(F.col("matchId"), "matchId", limit).alias("matchId"))
    cols += [typed_field(F.col(f"`{src}`"), dst, check_length).alias(dst) for src, dst in zip(stored, fields)]
    return hist.select(*cols)


def raw_table(hist: DataFrame, table: str, keep_line: bool = False, numbered: bool = False) -> DataFrame:
    """The typed raw table of a history: ``id`` (1-based rank of ``line``), matchId, fields.

    ``keep_line`` keeps the history line next to the id (for pairing tables by line); ``numbered``
    says that lines are ranks already.
    """
    typed = typed_section(hist, table)
    fields = S.SECTIONS[S.HISTORY_TABLES[table]]
    ranked = typed.withColumn("id", F.col("line")) if numbered else with_line_ids(typed)
    return ranked.select("id", *(["line"] if keep_line else []), "matchId", *fields)


def row_ids(hists: dict[str, DataFrame]) -> DataFrame:
    """(name, line, id) for every line of every history; ids dense from 1 per table."""
    out = None
    for name, df in hists.items():
        part = with_line_ids(df.select("line")).select(
            F.lit(name).alias("name"), "line", "id")
        out = part if out is None else out.unionByName(part)
    return out


def wide(hists: dict[str, DataFrame], fields: list[str] | None = None) -> DataFrame:
    """One typed row per line of the match-detail history, with the other sections
    of the same line (NULL where a table lacks the line).

    ``fields`` restricts the output to those section fields (plus line,
    matchId); unused tables are not read at all.
    """
    wanted = set(fields) if fields is not None else None
    base = typed_section(hists["hist_match_detail"], "hist_match_detail", check_length=False)
    base_fields = [f for f in S.MATCH_DETAIL_FIELDS if wanted is None or f in wanted]
    out = base.select("line", "matchId", *base_fields)
    for table in ("hist_shoot", "hist_pass", "hist_defence"):
        sec = S.SECTIONS[S.HISTORY_TABLES[table]]
        need = [f for f in sec if wanted is None or f in wanted]
        if not need:
            continue
        t = typed_section(hists[table], table, check_length=False).select("line", *need)
        out = out.join(t, "line", "left")
    order = ["line", "matchId"] + [f for f in S.ALL_FIELDS if wanted is None or f in wanted]
    return out.select(*order)


def with_result(stats: DataFrame, detail: DataFrame) -> DataFrame:
    """Attach the match result of the same line; NULL when the detail history lacks it.

    Both sides grow together, so this is a shuffled equi-join on the unique
    ``line`` (no broadcast, no skew).
    """
    return stats.join(detail.select("line", "matchResult"), "line", "left")


def outcome_join(defence_hist: DataFrame, detail_hist: DataFrame) -> DataFrame:
    d = typed_section(defence_hist, "hist_defence")
    md = typed_section(detail_hist, "hist_match_detail")
    return with_result(d, md).select("line", "matchId", *S.DEFENCE_FIELDS, "matchResult")


def alignment_check(hists: dict[str, DataFrame]) -> DataFrame:
    """Lines missing from a table, or whose tables disagree on matchId.

    One union and one grouped aggregation on ``line`` (at most four rows per
    line), instead of a chain of full outer joins.
    """
    tags = {"hist_match_detail": "has_detail", "hist_shoot": "has_shoot",
            "hist_pass": "has_pass", "hist_defence": "has_defence"}
    parts = None
    for table, tag in tags.items():
        p = hists[table].select("line", "matchId", F.lit(tag).alias("tag"))
        parts = p if parts is None else parts.unionByName(p)
    agg = parts.groupBy("line").agg(
        *[F.max(F.col("tag") == tag).alias(tag) for tag in tags.values()],
        F.array_size(F.collect_set("matchId")).cast("bigint").alias("match_ids"),
        F.max(F.col("matchId").isNull()).alias("_any_null"),
        F.count(F.lit(1)).alias("_rows"),
    )
    all_present = F.col("has_detail") & F.col("has_shoot") & F.col("has_pass") & F.col("has_defence")
    agree = (F.col("match_ids") <= 1) & ~(F.col("_any_null") & (F.col("match_ids") >= 1))
    return agg.filter(~(all_present & agree)).select(
        "line", *tags.values(), "match_ids")


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Whole-row duplicate removal over every column of a raw table, id included (one shuffle)."""
    return raw.distinct()


# Reference statements (DuckDB over the landed tables), compared with the jobs in tests.

def _raw_load_sql(table: str) -> str:
    fields = ", ".join(S.SECTIONS[S.HISTORY_TABLES[table]])
    return (f"WITH {Q.TYPED_HISTORY_CTES}\n"
            f"SELECT CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS id, matchId, {fields} FROM t_{table}")


RAW_MATCH_DETAIL_LOAD_SQL = _raw_load_sql("hist_match_detail")
RAW_SHOOT_LOAD_SQL = _raw_load_sql("hist_shoot")
RAW_PASS_LOAD_SQL = _raw_load_sql("hist_pass")
RAW_DEFENCE_LOAD_SQL = _raw_load_sql("hist_defence")
DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM ({RAW_MATCH_DETAIL_LOAD_SQL})"
ROW_IDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS name, line, CAST(row_number() OVER (ORDER BY line) AS BIGINT) AS id FROM {t}"
    for t in S.HISTORY_TABLES)
HISTORY_IMPORT_SQL = f"WITH {Q.TYPED_HISTORY_CTES},\n{Q.WIDE_HISTORY_CTE}\nSELECT * FROM wide"
OUTCOME_JOIN_SQL = (
    f"WITH {Q.TYPED_HISTORY_CTES}\n"
    "SELECT f.line, f.matchId, f.blockTry, f.blockSuccess, f.tackleTry, f.tackleSuccess, d.matchResult\n"
    "FROM t_hist_defence f LEFT JOIN t_hist_match_detail d ON d.line = f.line")
HISTORY_ALIGNMENT_CHECK_SQL = """WITH u AS (
  SELECT line, matchId, 'd' AS t FROM hist_match_detail UNION ALL
  SELECT line, matchId, 's' FROM hist_shoot UNION ALL
  SELECT line, matchId, 'p' FROM hist_pass UNION ALL
  SELECT line, matchId, 'f' FROM hist_defence),
g AS (
  SELECT line, bool_or(t = 'd') AS has_detail, bool_or(t = 's') AS has_shoot, bool_or(t = 'p') AS has_pass,
         bool_or(t = 'f') AS has_defence, CAST(count(DISTINCT matchId) AS BIGINT) AS match_ids,
         bool_or(matchId IS NULL) AS any_null
  FROM u GROUP BY line)
SELECT line, has_detail, has_shoot, has_pass, has_defence, match_ids FROM g
WHERE NOT (has_detail AND has_shoot AND has_pass AND has_defence AND match_ids <= 1
           AND NOT (any_null AND match_ids >= 1))"""

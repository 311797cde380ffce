"""Refresh: text histories -> typed raw tables with position ids -> four result marts.

Everything is staged in a new version and made visible by one commit marker,
so a failure (non-numeric text, over-long text, tables of different lengths)
leaves the previous raw tables and marts readable and unchanged.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.operators import history as H
from matchlens.operators import marts as M
from matchlens.operators import sql_common as Q
from matchlens.plans.concurrent import run_all
from matchlens.sources.history_csv import numbered_history_csv
from matchlens.sources.versioned import VersionedTables

RAW_NAMES = {"hist_match_detail": "match_detail", "hist_shoot": "shoot",
             "hist_pass": "pass", "hist_defence": "defence"}


class RefreshError(RuntimeError):
    pass


def refresh(spark: SparkSession, hists: dict[str, DataFrame], out_root: str, numbered: bool = False) -> DataFrame:
    """Load, de-duplicate and summarise the histories; returns the combined marts.

    ``numbered`` says that lines already count from 1 without gaps, as those of files do.
    """
    tables = VersionedTables(spark, out_root)
    version = tables.new_version()

    def load(table: str, short: str):
        raw = H.raw_table(hists[table], table, keep_line=True, numbered=numbered)
        return lambda: tables.stage(version, f"raw_{short}", H.distinct_rows(raw))

    staged = run_all({table: load(table, short) for table, short in RAW_NAMES.items()})
    raw_names = [f"raw_{short}" for short in RAW_NAMES.values()]
    counts = tables.row_counts(version, raw_names)
    if len(set(counts.values())) > 1:
        raise RefreshError(f"history tables differ in row count: {counts}")
    marts = M.four_marts({table: spark.read.parquet(path) for table, path in staged.items()})
    run_all({short: (lambda s=short, df=df: tables.stage(version, M.MART_TABLE_NAMES[s], df))
             for short, df in marts.items()})
    tables.commit(version, raw_names + [M.MART_TABLE_NAMES[s] for s in marts])
    return M.combine_marts({short: tables.read(M.MART_TABLE_NAMES[short], version) for short in marts})


def refresh_from_csv(spark: SparkSession, paths: dict[str, str], out_root: str) -> DataFrame:
    """The same refresh from headed CSV files, one file or folder of files per history."""
    with ExitStack() as stack:
        hists = {table: stack.enter_context(numbered_history_csv(spark, path, table)) for table, path in paths.items()}
        return refresh(spark, hists, out_root, numbered=True)


def refresh_versions(spark: SparkSession, out_root: str) -> DataFrame:
    """What every committed refresh holds: row counts of its raw tables and marts, and which one readers see."""
    raw = F.col("name").startswith("raw_")
    return VersionedTables(spark, out_root).committed_tables().select(
        "version", F.when(raw, "raw_data").otherwise("analytics").alias("layer"),
        F.regexp_replace("name", "^raw_", "").alias("table_name"), "row_count", "current")


# Reference statement (DuckDB over the landed tables) for the full cycle: the marts over
# the history's lines plus one appended line per kept participant of the responses.
_APPENDED = f"""{Q.TYPED_HISTORY_CTES},
{Q.PARTICIPANT_CTES},
base_max AS (SELECT coalesce(max(line), 0) AS m FROM (
  SELECT line FROM hist_match_detail UNION ALL SELECT line FROM hist_shoot
  UNION ALL SELECT line FROM hist_pass UNION ALL SELECT line FROM hist_defence)),
appended AS (SELECT (SELECT m FROM base_max)
                    + row_number() OVER (ORDER BY batch_id, fetch_pos, response_id, slot) AS line, *
             FROM ingest),
all_detail AS (SELECT line, {", ".join(S.MATCH_DETAIL_FIELDS)} FROM t_hist_match_detail
               UNION ALL SELECT line, {", ".join(S.MATCH_DETAIL_FIELDS)} FROM appended),
all_shoot AS (SELECT line, {", ".join(S.SHOOT_FIELDS)} FROM t_hist_shoot
              UNION ALL SELECT line, {", ".join(S.SHOOT_FIELDS)} FROM appended),
all_pass AS (SELECT line, {", ".join(S.PASS_FIELDS)} FROM t_hist_pass
             UNION ALL SELECT line, {", ".join(S.PASS_FIELDS)} FROM appended),
all_defence AS (SELECT line, {", ".join(S.DEFENCE_FIELDS)} FROM t_hist_defence
                UNION ALL SELECT line, {", ".join(S.DEFENCE_FIELDS)} FROM appended)"""
HOURLY_CYCLE_SQL = M.combined_marts_sql("all_detail", "all_shoot", "all_pass", "all_defence", _APPENDED)

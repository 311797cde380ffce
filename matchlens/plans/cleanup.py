"""Remove participants that later runs appended again, from all four histories at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.operators import history as H
from matchlens.operators import sql_common as Q
from matchlens.sources.history_store import HistoryStore
from matchlens.sources.workspace import new_run_id


def repeats(hists: dict[str, DataFrame]) -> DataFrame:
    """One row per set of lines that are equal in match and all fields: line (the smallest), matchId, copies, last_line.

    Grouping treats NULL as equal to NULL, and copies collapse before the shuffle.
    """
    return (H.wide(hists).groupBy("matchId", *S.ALL_FIELDS)
            .agg(F.min("line").alias("line"), F.count(F.lit(1)).alias("copies"), F.max("line").alias("last_line"))
            .select("line", "matchId", "copies", "last_line"))


def clean_histories(store: HistoryStore) -> DataFrame:
    """Keep the first line of every set of repeats in all four histories; returns the kept lines.

    Values keep their text.  The cleaned histories replace the old ones with one commit, so a failure
    leaves all four as they were.
    """
    view = store.view()
    hists = store.read_all(view)
    folder = f"{store.log_dir}/cleanups/{new_run_id()}"
    kept = repeats(hists)
    kept.write.parquet(folder)
    kept = store.spark.read.parquet(folder)
    store.replace({name: df.join(kept.select("line"), "line", "left_semi") for name, df in hists.items()}, view)
    return kept


# Reference statement (DuckDB over the landed tables).
HISTORY_CLEANUP_SQL = f"""WITH {Q.TYPED_HISTORY_CTES},
{Q.WIDE_HISTORY_CTE}
SELECT min(line) AS line, matchId, count(*) AS copies, max(line) AS last_line
FROM wide GROUP BY matchId, {", ".join(S.ALL_FIELDS)}"""

"""Make sure the four history tables exist before the first ingest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matchlens import schema as S
from matchlens.sources.tables import HISTORY_NAMES, table_path


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def bootstrap(spark: SparkSession, history_dir: str) -> DataFrame:
    """Create each absent history table with its columns and no rows; leave existing ones as they are.

    Returns name, created, rows, columns per history.
    """
    report = []
    for name in HISTORY_NAMES:
        path = table_path(history_dir, name)
        df = _existing(spark, path)
        created = df is None
        if created:
            # "ignore" never touches a table that appeared in the meantime.
            spark.createDataFrame([], S.history_schema(name)).write.mode("ignore").parquet(path)
            df = spark.read.parquet(path)
        report.append((name, created, df.count(), df.columns))
    return spark.createDataFrame(report, "name string, created boolean, rows bigint, columns array<string>")


# Reference statement (DuckDB over the landed tables) when all four histories exist.
HISTORY_BOOTSTRAP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, false AS created, (SELECT count(*) FROM {name}) AS rows, "
    f"[{', '.join(repr(c) for c in S.history_columns(name))}] AS columns"
    for name in HISTORY_NAMES)

"""Reading the landed tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens import schema as S

HISTORY_NAMES = list(S.HISTORY_TABLES)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def responses(spark: SparkSession, base: str) -> DataFrame:
    """The landed responses, parsed in place unless the session says otherwise.

    A table that landed as a few large row groups keeps most cores idle while its bodies are parsed.
    The session setting ``matchlens.responses.partitions`` spreads it over so many tasks first.
    """
    rows, partitions = read_table(spark, base, "responses"), spark.conf.get("matchlens.responses.partitions", None)
    return rows.repartition(int(partitions), "response_id") if partitions else rows


def match_index(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "match_index")


def histories(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The four history tables as stored (line, matchId and text columns)."""
    return {name: read_table(spark, base, name) for name in HISTORY_NAMES}

"""Tables replaced as a set: readers see the last committed version only.

A new version's files are written into their own folder; a marker in ``_versions`` is written
last and makes the whole set visible at once.  A job that fails before the marker leaves the
previous version in place.  Markers are numbered in commit order and keep the row counts of
their tables, so earlier versions stay on record.  One job at a time may commit to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from matchlens.sources.workspace import new_run_id

MARKER_SCHEMA = "number bigint, version string, tables array<struct<name: string, rows: bigint>>"


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker_dir(self) -> str:
        return f"{self.root}/_versions"

    def _markers(self) -> DataFrame:
        try:
            return self.spark.read.schema(MARKER_SCHEMA).parquet(self._marker_dir())
        except AnalysisException:
            return self.spark.createDataFrame([], MARKER_SCHEMA)

    def _last(self) -> tuple[int, str | None]:
        row = self._markers().agg(F.max(F.struct("number", "version")).alias("m")).first()
        return (row.m.number, row.m.version) if row.m else (0, None)

    def current_version(self) -> str | None:
        return self._last()[1]

    def committed_tables(self) -> DataFrame:
        """Every table of every committed version: version (from 1, in commit order), name, row_count, current."""
        newest = self._last()[0]
        return (self._markers().select(F.col("number").alias("version"), F.inline("tables"))
                .select("version", "name", F.col("rows").alias("row_count"),
                        (F.col("version") == newest).alias("current")))

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/v={version}/{name}"

    def stage(self, version: str, name: str, df: DataFrame) -> str:
        """Write one table of a pending version (invisible until ``commit``)."""
        p = self.path(version, name)
        df.write.mode("errorifexists").parquet(p)
        return p

    def row_counts(self, version: str, names: list[str]) -> dict[str, int]:
        """Rows of staged tables, counted together."""
        counts = None
        for name in names:
            c = self.spark.read.parquet(self.path(version, name)).groupBy().count().withColumn("name", F.lit(name))
            counts = c if counts is None else counts.unionByName(c)
        return {r["name"]: r["count"] for r in counts.collect()}

    def commit(self, version: str, names: list[str], rows: dict[str, int] | None = None) -> None:
        """Make a version's tables visible; ``rows`` gives their row counts where they are not Parquet."""
        rows = rows or self.row_counts(version, names)
        marker = self.spark.createDataFrame([(self._last()[0] + 1, version, [(n, rows[n]) for n in names])], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(self._marker_dir())

    def new_version(self) -> str:
        return new_run_id()

    def read(self, name: str, version: str | None = None) -> DataFrame:
        v = version or self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.path(v, name))

"""A participant table keyed by (matchId, slot) that keeps each participant's first fetch.

Merging is a grouped minimum over (batch_id, fetch_pos, response_id), so it is
associative and idempotent: merging runs one by one, all at once, or a run
twice gives the same table.  Each merge writes a new committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens import schema as S
from matchlens.operators import sql_common as Q
from matchlens.operators.participants import first_fetch
from matchlens.sources.versioned import VersionedTables

TABLE = "participants"


class ParticipantTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTables(spark, root)

    def current(self) -> DataFrame | None:
        v = self.versions.current_version()
        return None if v is None else self.versions.read(TABLE, v)

    def merge(self, candidates: DataFrame) -> DataFrame:
        cur = self.current()
        rows = candidates.select(*S.PARTICIPANT_COLUMNS)
        if cur is not None:
            rows = cur.select(*S.PARTICIPANT_COLUMNS).unionByName(rows)
        version = self.versions.new_version()
        self.versions.stage(version, TABLE, first_fetch(rows).select(*S.PARTICIPANT_COLUMNS))
        self.versions.commit(version, [TABLE])
        return self.versions.read(TABLE, version)


# The merged table equals the first fetch of every participant.
PARTICIPANT_UPSERT_SQL = f"WITH {Q.PARTICIPANT_CTES}\nSELECT {Q.PARTICIPANT_COLUMNS_SQL} FROM firstfetch"

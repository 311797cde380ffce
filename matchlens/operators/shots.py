"""Shots by place on the pitch, outcome and match result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.values import payload_long
from matchlens.operators import sql_common as Q


def shots_of(detail: Column) -> Column:
    """The shots in the JSON text of a ``shootDetail`` array: shot_result, x_cell and y_cell, tenths of the pitch.

    Places are cut as the decimals written (up to 15 digits), not as binary fractions.  Shots without a place are left
    out; anything but an array has no shots.
    """
    def cell(place: Column) -> Column:
        return F.floor(place.try_cast("decimal(38,18)") * 10).cast("bigint")

    shots = F.transform(F.from_json(detail, "array<string>"),
                        lambda t: F.from_json(t, "struct<result: string, x: string, y: string>"))
    cells = F.transform(shots, lambda s: F.struct(payload_long(s["result"]).alias("shot_result"), cell(s["x"]).alias("x_cell"),
                                                  cell(s["y"]).alias("y_cell")))
    return F.filter(cells, lambda s: s["x_cell"].isNotNull() & s["y_cell"].isNotNull())


def shot_map(first: DataFrame) -> DataFrame:
    """Count the ``shots`` of participants per match result, shot result and cell."""
    return (first.select("matchResult", F.inline("shots")).groupBy("matchResult", "shot_result", "x_cell", "y_cell")
            .agg(F.count(F.lit(1)).alias("shots")))


# Reference statement (DuckDB over the landed tables).
SHOT_MAP_SQL = f"""WITH {Q.PARTICIPANT_CTES},
s AS (SELECT f.matchResult, unnest(json_extract(e.el, '$.shootDetail[*]')) AS shot
      FROM firstfetch f JOIN els e USING (response_id, slot)),
c AS (SELECT matchResult, CAST(json_extract_string(shot, '$.result') AS BIGINT) AS shot_result,
  CAST(floor(10 * CAST(json_extract_string(shot, '$.x') AS DECIMAL(30,15))) AS BIGINT) AS x_cell,
  CAST(floor(10 * CAST(json_extract_string(shot, '$.y') AS DECIMAL(30,15))) AS BIGINT) AS y_cell FROM s)
SELECT *, count(*) AS shots FROM c WHERE x_cell IS NOT NULL AND y_cell IS NOT NULL GROUP BY ALL"""

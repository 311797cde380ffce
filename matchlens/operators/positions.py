"""Dense positions in a global order, without a global window.

Rows are counted in ranges of the order that no task finds too large; a row's position is the number
of rows in earlier ranges and its place in its own.  Counts and places come from the same written
rows, so it doesn't matter how a run cuts them into tasks or which tasks it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Lines numbered by one task.
LINE_RANGE = 1 << 18
#: Requests of one run numbered by one task.
FETCH_RANGE = 1 << 14


def with_append_lines(rows: DataFrame, start: Column) -> DataFrame:
    """Add ``line``: ``start`` and up, in the order of run, request within the run, response and slot."""
    ranged = rows.withColumn("_range", F.floor(F.col("fetch_pos") / FETCH_RANGE))
    counts = ranged.groupBy("batch_id", "_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per scheduled run.
    runs = counts.groupBy(F.col("batch_id").alias("_run")).agg(F.sum("_n").alias("_run_n"))
    before_run = F.sum("_run_n").over(Window.orderBy("_run")) - F.col("_run_n")
    before_range = F.sum("_n").over(Window.partitionBy("batch_id").orderBy("_range")) - F.col("_n")
    offsets = (counts.join(runs.select("_run", before_run.alias("_before_run")), F.col("batch_id") == F.col("_run"))
               .select("batch_id", "_range", (F.col("_before_run") + before_range).alias("_before")))
    place = F.row_number().over(Window.partitionBy("batch_id", "_range").orderBy("fetch_pos", "response_id", "slot"))
    return (ranged.withColumn("_place", place).join(offsets, ["batch_id", "_range"])
            .select(*rows.columns, (start + F.col("_before") + F.col("_place") - 1).alias("line")))


def with_line_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Add column ``name``: the 1-based rank of the row's ``line``, a unique whole number.

    Fixed ranges of lines are counted from the ``line`` column alone; a row's rank is the number
    of lines in earlier ranges and its place in its own.
    """
    part = F.floor(F.col("line") / LINE_RANGE)
    counts = df.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (df.withColumn("_range", part)
            .withColumn("_place", F.row_number().over(Window.partitionBy("_range").orderBy("line")))
            .join(offsets, "_range")
            .withColumn(name, F.col("_before") + F.col("_place"))
            .drop("_range", "_place", "_before"))

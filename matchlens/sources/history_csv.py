"""The histories as headed CSV text, and back.

A history is written as one CSV dataset per table, split into ordered chunks
of line ranges (``chunk=00000000``, ``chunk=00000001``, ...).  The chunk of a
row depends only on its ``line``, so the four tables are cut at the same
places and the n-th data line of every table is the same participant; each
chunk is sorted by line and written by one task, whose size is bounded by the
chunk width.  Values keep their exact text (leading and trailing spaces, non-
ASCII), NULL is an empty field and quoting follows RFC 4180.

Any headed CSV is read by many tasks, however large its files are.  A text line lies in a quoted field
if an odd number of quotes comes before it in its file; each split counts its own quotes and record
starts, and sums over the splits tell where every record begins and what number it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens import schema as S
from matchlens.plans.concurrent import run_all
from matchlens.sources.versioned import VersionedTables
from matchlens.sources.workspace import job_folder, staged

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading: an unquoted empty field is NULL, a quoted empty field ("") is empty text.
# The reader maps the unquoted empty field to ``nullValue``, so that marker must
# differ from the empty text a quoted "" gives.
CSV_NULL_MARKER = "\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": CSV_NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}
DEFAULT_CHUNK_LINES = 4_000_000


def write_history_csv(hist: DataFrame, path: str, chunk_lines: int = DEFAULT_CHUNK_LINES) -> None:
    """Write one history table (line, matchId, fields) as headed CSV, in line order, into a new folder."""
    cols = [c for c in hist.columns if c != "line"]
    chunk = F.lpad(F.floor(F.col("line") / chunk_lines).cast("string"), 8, "0")
    out = (hist.withColumn("chunk", chunk)
           .repartition("chunk")
           .sortWithinPartitions("chunk", "line")
           .select(*cols, "chunk"))
    if hist.isEmpty():
        # One chunk with nothing but the header.
        (hist.select(*cols).coalesce(1).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS)
         .csv(f"{path}/chunk=00000000"))
    else:
        out.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).partitionBy("chunk").csv(path)


def _read_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    schema = ", ".join(f"`{c}` string" for c in S.history_columns(table)[1:])
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their place in their split: ``before`` counts earlier quotes, ``place`` lines and
    ``even`` lines with an even ``before``, itself included."""
    split = Window.partitionBy("file", "start").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return (spark.read.option("lineSep", "\n").text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("start"),
                    F.monotonically_increasing_id().alias("at"), quotes.cast("long").alias("quotes"))
            .withColumn("before", F.sum("quotes").over(split) - F.col("quotes"))
            .withColumn("place", F.row_number().over(split).cast("long"))
            .withColumn("even", F.sum((F.col("before") % 2 == 0).cast("long")).over(split)))


def _split_offsets(lines: DataFrame) -> DataFrame:
    """Per split: whether it starts inside a quoted field, records before it in all files and in its own."""
    by_file = Window.partitionBy("file")
    earlier = by_file.orderBy("start")
    splits = lines.groupBy("file", "start").agg(F.sum("quotes").alias("q"), F.count(F.lit(1)).alias("n"),
                                                F.max("even").alias("even"))
    unclosed = F.raise_error(F.concat(F.lit("a quoted field doesn't end in "), F.col("file"))).cast("long")
    opened = F.when(F.sum("q").over(by_file) % 2 == 1, unclosed).otherwise((F.sum("q").over(earlier) - F.col("q")) % 2)
    records = F.when(F.col("opened") == 0, F.col("even")).otherwise(F.col("n") - F.col("even"))
    # One row per split from here on.
    everything = Window.orderBy("file", "start")
    return (splits.withColumn("opened", opened).withColumn("records", records)
            .select("file", "start", "opened",
                    (F.sum("records").over(everything) - F.col("records")).alias("all_before"),
                    (F.sum("records").over(earlier) - F.col("records")).alias("file_before"),
                    F.dense_rank().over(Window.orderBy("file")).alias("headers")))


def _history_rows(lines: DataFrame, table: str) -> DataFrame:
    """The data lines among written text lines, as the history stores them."""
    number = F.when(F.col("opened") == 0, F.col("even")).otherwise(F.col("place") - F.col("even"))
    placed = (lines.join(F.broadcast(_split_offsets(lines)), ["file", "start"])
              .where(F.col("file_before") + number > 1)  # a file's first record is its header
              .withColumn("line", F.col("all_before") + number - F.col("headers")))
    whole = ((F.col("opened") + F.col("before")) % 2 == 0) & (F.col("quotes") % 2 == 0)
    several = placed.where(~whole).groupBy("line").agg(F.array_sort(F.collect_list(F.struct("start", "at", "value"))).alias("v"))
    records = placed.where(whole).select("line", "value").unionByName(
        several.select("line", F.array_join("v.value", "\n").alias("value")))
    names = S.history_columns(table)[1:]
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if k != "header"}
    # Files may end their lines with \r\n; a \r of a value is in quotes.
    row = F.from_csv(F.regexp_replace("value", "\r\\z", ""), ", ".join(f"`{c}` string" for c in names), options)
    return records.select("line", row.alias("r")).select("line", *[F.col(f"r.`{c}`") for c in names])


def read_history_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a headed history CSV, a file or a folder of files, by position (columns named as the history
    stores them) and number its data lines from 1 in file order, files by path.

    Lines with too few or too many fields stop the job.  The text is kept in a new job folder.
    """
    folder = job_folder(spark, "csv-lines")
    _text_lines(spark, path).write.parquet(folder)
    return _history_rows(spark.read.parquet(folder), table)


@contextmanager
def numbered_history_csv(spark: SparkSession, path: str, table: str) -> Iterator[DataFrame]:
    """``read_history_csv`` for the length of a ``with`` block; its job folder is deleted afterwards."""
    with staged(_text_lines(spark, path), job_folder(spark, "csv-lines")) as lines:
        yield _history_rows(lines, table)


def export_histories(spark: SparkSession, hists: dict[str, DataFrame], root: str,
                     chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Write the four histories as CSV into a new version under ``root``, replacing the
    previous export once all four are written.  Returns name, data_lines and header per file."""
    tables = VersionedTables(spark, root)
    version = tables.new_version()
    paths = {name: tables.path(version, name) for name in hists}
    run_all({name: (lambda n=name: write_history_csv(hists[n], paths[n], chunk_lines)) for name in hists})
    rows = [(name, _read_text(spark, path, name).count(), header_line(spark, path))
            for name, path in paths.items()]
    tables.commit(version, list(hists), {name: n for name, n, _ in rows})
    return spark.createDataFrame(rows, "name string, data_lines bigint, header string")


def header_line(spark: SparkSession, path: str) -> str:
    """The header line of a written history CSV (every chunk starts with it)."""
    return spark.read.text(path).select("value").first()[0]


# Reference statement (DuckDB over the landed tables) for the export's report.
HISTORY_CSV_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS name, (SELECT count(*) FROM {name}) AS data_lines, "
    f"'{','.join(S.history_columns(name)[1:])}' AS header"
    for name in S.HISTORY_TABLES)

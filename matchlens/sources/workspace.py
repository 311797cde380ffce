"""Where jobs that write keep their output: under the session's shared checkpoint folder."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def new_run_id() -> str:
    """Sortable, unique id for one job run."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/matchlens/{job}-{new_run_id()}"


@contextmanager
def staged(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``rows`` written once into the new ``folder``, which is deleted when the work with them is done."""
    spark = rows.sparkSession
    rows.write.mode("errorifexists").parquet(folder)
    try:
        yield spark.read.parquet(folder)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes a query's shuffle files when the query ends, not when their plan is collected."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)

"""Session-level helpers: where jobs keep their durable working data.

Jobs that write tables, commit logs or lineage cuts put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is
absent (a laptop or a test session) do we pick a fresh local folder and register
it as the checkpoint directory, so every later job agrees on the same root.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate data of this application."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="contrail-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and drop its lineage.

    Used by iterative jobs (graph searches, ranking iterations) so that the
    plan does not grow with the iteration count and a lost executor recomputes
    from the checkpoint, not from the first iteration.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable dataset of format ``fmt``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


@contextmanager
def unsorted_partition_writes(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Within it, a task of a partitioned write keeps up to ``open_files`` files open at a time.

    By itself Spark sorts each task's rows by folder, to write one file after the other; wide rows of a large input split then
    go through the disk. Only a task that meets more folders than this still sorts the rest of its rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(open_files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)

"""Restart-safe sinks for streaming updates.

Update-mode streams emit the newest version of a keyed row whenever it
changes.  ``versioned_updates`` writes each micro-batch into its own
``batch_id=<n>`` folder with overwrite, so a batch re-run after a restart
replaces its own output instead of adding to it; ``latest`` reads the
current table as the newest version of every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def versioned_updates(path: str):
    """foreachBatch function writing every batch to ``path/batch_id=<id>``."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch_id={int(batch_id)}")

    return write


def latest(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Newest version of every key across all written batches."""
    rows = spark.read.parquet(path)
    newest = F.max_by(F.struct(*columns), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def has_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (any Hadoop file system)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def list_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of sub-folders of ``path`` starting with ``prefix`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]

"""Spark session settings for running the jobs.

The jobs themselves never depend on these settings for correctness; they
are the defaults we recommend: adaptive execution (runtime coalescing,
skew-join splitting and broadcast of sides measured small at runtime) and
Arrow batches for the NumPy steps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build(master: str = "local[*]", app: str = "tessera", shuffle_partitions: int = 8,
          extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def results_folder(spark: SparkSession, name: str) -> str:
    """Folder ``name`` for a job's written results, on storage that all executors share.

    It lies under the cluster's checkpoint folder, or else under the warehouse.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{name}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    root = checkpoint_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root


def written(df: DataFrame, name: str, *partition: str) -> DataFrame:
    """``df`` as a table in a new folder on shared storage, partitioned by the given columns.

    Steps that follow read fixed rows: they never repeat the work before, also
    after an executor is lost.  Each run has its own folder, so a rerun leaves the
    tables of earlier runs to their readers; ``inputFiles`` tells where it is.
    """
    path = results_folder(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    # Rows of one partition gather in few files; a partition that holds many is split.
    ready = df.hint("rebalance", *partition) if partition else df
    ready.write.partitionBy(*partition).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

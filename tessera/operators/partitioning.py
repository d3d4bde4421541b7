"""Partitioning ahead of CPU-heavy Python steps.

Adaptive execution coalesces shuffle partitions by bytes.  Steps that fold
small rows into matrices in NumPy (least-squares summaries, per-tensor
factorizations) are bound by CPU, not bytes, so a byte-sized plan would put
many groups on a few cores.  ``spread`` hash-partitions by the group keys
into an explicit number of partitions, which adaptive execution keeps: at
least one per core and at least the configured shuffle partition count.  A
grouped step on the same keys then adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def python_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    cores = int(spark.sparkContext.defaultParallelism)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(cores, configured, 1)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` over ``python_partitions`` partitions."""
    return df.repartition(python_partitions(df), *keys)

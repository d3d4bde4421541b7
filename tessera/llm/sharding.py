"""Shuffle a table that exceeds memory and cut it into equal shards.

First pass: every record gets a seeded random number, which is stored with it
and scatters the records uniformly over memory-sized buckets.  Second pass: each
bucket is put in order and Fisher-Yates shuffled by itself.  The buckets' sizes
give every record its place in the whole shuffled table, and shards are equal
stretches of it: their row counts are at most one apart.

Edge cases: null texts, ids and repeated rows are records like any other and are
spread alike; an empty table gives no rows; columns of the input named
``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

BUCKET_BYTES = 32 << 20


def _fisher_yates(seed: int) -> Callable[[pa.Table], pa.Table]:
    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("_draw")
        order = np.arange(bucket.num_rows)
        np.random.default_rng([seed, bucket["_bucket"][0].as_py()]).shuffle(order)
        return bucket.take(pa.array(order)).append_column("_place", pa.array(np.arange(len(order))))

    return shuffle


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 17, text_col: str = "text") -> DataFrame:
    """Return all columns of ``docs`` with ``shard`` and the gapless ``slot`` in it."""
    drawn = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = stored(docs.drop("shard", "slot").withColumn("_draw", drawn), "scattered")
    size = scattered.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    scattered = scattered.withColumn("_bucket", F.pmod("_draw", F.lit(buckets)).cast("long"))
    counts = scattered.groupBy("_bucket").count()
    total = scattered.count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each BUCKET_BYTES of input.
    offsets = F.broadcast(counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scattered.schema)
    place = F.col("_before") + F.col("_place")
    return (
        scattered.groupBy("_bucket").applyInArrow(_fisher_yates(seed), f"{fields}, _place long")
        .join(offsets, "_bucket")
        .withColumn("shard", F.expr(f"cast((_before + _place) * {shards} div {max(1, total)} as int)"))
        .withColumn("slot", place - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
        .drop("_draw", "_bucket", "_place", "_before")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder for each shard, its rows in the order of ``slot`` within each file."""
    sharded.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 24 shuffled shards of equal row counts."""
    sharded = shuffle_into_shards(spark.read.parquet(f"{folder}/documents.parquet"), 24)
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

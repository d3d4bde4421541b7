"""Keep a current table of exchange rates: per series and day, the latest publication.

The table lives in versioned folders ``<path>/v=<n>``; a merge reads the
newest version, combines it with new publications and writes the next
version, so readers always see a complete table.  Each row remembers the
publication times it has seen, which makes a merge idempotent: applying
the same rows again, in any batches or order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import FX_RATES
from tessera.streaming.sinks import has_file, list_dirs

KEYS = ["series_code", "obs_date"]

TABLE = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("seen", T.ArrayType(T.TimestampNTZType())),
])


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Versions whose write finished; a merge that broke off leaves no success marker."""
    return sorted(int(name.split("=", 1)[1]) for name in list_dirs(spark, path, "v=")
                  if has_file(spark, f"{path.rstrip('/')}/{name}/_SUCCESS"))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version: series_code, obs_date, value, published_at, versions."""
    versions = _versions(spark, path)
    if not versions:
        return spark.createDataFrame([], TABLE).select(*KEYS, "value", "published_at",
                                                       F.size("seen").alias("versions"))
    cur = spark.read.schema(TABLE).parquet(f"{path.rstrip('/')}/v={versions[-1]}")
    return cur.select(*KEYS, "value", "published_at", F.size("seen").cast("int").alias("versions"))


def _summarise(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(
        F.max_by(F.col("value"), F.col("published_at")).alias("value"),
        F.max("published_at").alias("published_at"),
        F.array_sort(F.collect_set("published_at")).alias("seen"),
    )


def merge(old: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Combine a stored table with new publication rows; the latest publication wins."""
    new = _summarise(new_rows).alias("n")
    o = old.alias("o")
    j = o.join(new, on=KEYS, how="full")
    take_new = F.col("o.published_at").isNull() | (F.col("n.published_at") > F.col("o.published_at"))
    return j.select(
        *KEYS,
        F.when(take_new, F.col("n.value")).otherwise(F.col("o.value")).alias("value"),
        F.when(take_new, F.col("n.published_at")).otherwise(F.col("o.published_at")).alias("published_at"),
        F.array_sort(F.array_union(F.coalesce(F.col("o.seen"), F.array().cast("array<timestamp_ntz>")),
                                   F.coalesce(F.col("n.seen"), F.array().cast("array<timestamp_ntz>"))))
        .alias("seen"),
    )


def upsert(spark: SparkSession, path: str, new_rows: DataFrame) -> int:
    """Merge publication rows into the table at ``path``; returns the version written."""
    versions = _versions(spark, path)
    base = path.rstrip("/")
    if versions:
        old = spark.read.schema(TABLE).parquet(f"{base}/v={versions[-1]}")
    else:
        old = spark.createDataFrame([], TABLE)
    nxt = (versions[-1] + 1) if versions else 0
    merge(old, new_rows.select(*[f.name for f in FX_RATES.fields])).write.mode("overwrite").parquet(f"{base}/v={nxt}")
    return nxt


def run_stream(spark: SparkSession, landing: str, path: str, checkpoint: str,
               max_files_per_trigger: int | None = None) -> None:
    """Upsert every publication file in ``landing`` not yet processed, then stop.

    A restarted run resumes from its checkpoint; a batch replayed after a
    failure merges the same rows again, which leaves the table unchanged.
    """
    reader = spark.readStream.schema(FX_RATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def apply(batch: DataFrame, _batch_id: int) -> None:
        upsert(spark, path, batch)

    (reader.parquet(landing).writeStream.foreachBatch(apply)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())

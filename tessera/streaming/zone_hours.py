"""Hourly order totals per zone from a stream of taxi reports.

Reports arrive in the order they were received; some are up to seven days
late and some are re-sent copies.  The job keeps, per zone and span of 28 days,
the reports already counted and the running totals of each hour, so a copy
never counts twice and a late report still lands in its own hour.  State lives in Spark's checkpointed
state store: a restarted query resumes from its last committed batch.
Once the event-time watermark, seven days behind the newest slot, has passed a
day's end, its hours are emitted once more as final and its reports are forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.sources import taxi
from tessera.streaming.sinks import latest, versioned_updates

WATERMARK = "7 days"

OUTPUT = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("hour", T.TimestampNTZType()),
    T.StructField("orders", T.LongType()),
    T.StructField("reports", T.LongType()),
    T.StructField("null_reports", T.LongType()),
    T.StructField("final", T.BooleanType()),
])

DAYS = 28  # a span: long enough that calls for each group of rows cost little
DAY = 24 * 3600

# State per (zone, span), as packed 64-bit integers: feed and second of the reports already
# counted, the totals of each hour (one row per column of COLUMNS), and the days already final.
STATE = T.StructType([
    T.StructField("feeds", T.BinaryType()),
    T.StructField("seconds", T.BinaryType()),
    T.StructField("totals", T.BinaryType()),
    T.StructField("final_days", T.LongType()),
])

COLUMNS = ["orders", "reports", "null_reports"]


def _rows(zone_id: int, start: int, totals: np.ndarray, hours: np.ndarray, final: np.ndarray) -> pd.DataFrame:
    at = (start + hours * 3600).astype("datetime64[s]").astype("datetime64[ns]")
    return pd.DataFrame({"zone_id": zone_id, "hour": at, **dict(zip(COLUMNS, totals[:, hours], strict=True)), "final": final})


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    zone_id, span = key
    start = int(span) * DAYS * DAY
    feeds, seconds, totals, final_days = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros((3, DAYS * 24), np.int64), 0
    if state.exists:
        *packed, final_days = state.get
        feeds, seconds, totals = (np.frombuffer(p, np.int64) for p in packed)
        totals = totals.reshape(3, -1).copy()
    touched = np.zeros(DAYS * 24, dtype=bool)
    if not state.hasTimedOut:
        for pdf in batches:
            known = len(feeds)
            feeds = np.concatenate([feeds, pdf["feed_id"].to_numpy(np.int64)])
            seconds = np.concatenate([seconds, pdf["second"].to_numpy(np.int64) - start])
            feed = np.unique(feeds, return_inverse=True)[1]
            first = np.sort(np.unique(feed * (DAYS * DAY) + seconds, return_index=True)[1])
            feeds, seconds, new = feeds[first], seconds[first], first[first >= known] - known
            hour = seconds[len(first) - len(new):] // 3600
            null = pdf["is_null"].to_numpy(bool)[new]
            for row, amount in zip(totals, (pdf["orders"].to_numpy(np.int64)[new], 1, null), strict=True):
                np.add.at(row, hour, amount)
            touched[hour] = True
    passed = min(max((state.getCurrentWatermarkMs() // 1000 - start) // DAY, final_days), DAYS)
    hours = np.arange(DAYS * 24)
    final = (hours >= final_days * 24) & (hours < passed * 24) & (totals[1] > 0)
    if passed == DAYS:
        state.remove()
    else:
        live = seconds >= passed * DAY
        state.update((feeds[live].tobytes(), seconds[live].tobytes(), totals.tobytes(), int(passed)))
        state.setTimeoutTimestamp((start + (int(passed) + 1) * DAY) * 1000)
    out = np.flatnonzero(touched | final)
    if len(out):
        yield _rows(zone_id, start, totals, out, out < passed * 24)


def zone_hours(reports: DataFrame) -> DataFrame:
    """Streaming (or batch) reports to update rows of hourly totals per zone."""
    # slots carry no time zone: count them as UTC, whatever the session's zone is
    seconds = F.unix_date(F.to_date("ts")).cast("long") * DAY + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    parsed = (
        reports.withColumn("ts", taxi.parse_slot("datetime"))
        .where(F.col("ts").isNotNull())
        .withColumn("second", seconds.cast("long"))
        .withColumn("event_time", F.timestamp_seconds("second"))
        .withWatermark("event_time", WATERMARK)
        .select("zone_id", F.floor(F.col("second") / (DAYS * DAY)).alias("span"), "feed_id", "second", "event_time",
                F.coalesce("num_orders", F.lit(0)).alias("orders"), F.col("num_orders").isNull().alias("is_null"))
    )
    return parsed.groupBy("zone_id", "span").applyInPandasWithState(
        _update, OUTPUT, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def run(spark: SparkSession, landing: str, schema: T.StructType, out: str, checkpoint: str,
        max_files_per_trigger: int | None = None) -> None:
    """Process every report file in ``landing`` not yet processed, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    query = (
        zone_hours(stream).writeStream.outputMode("update")
        .foreachBatch(versioned_updates(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, out: str) -> DataFrame:
    """The hourly table as of the last committed batch."""
    return latest(spark, out, ["zone_id", "hour"], COLUMNS)


def finished(spark: SparkSession, out: str) -> DataFrame:
    """Only the hours whose watermark has passed (their rows never change again)."""
    rows = spark.read.parquet(out).where(F.col("final"))
    return rows.select("zone_id", "hour", *COLUMNS)


def batch(reports: DataFrame) -> DataFrame:
    """The same totals computed over a whole table at once."""
    d = taxi.distinct_reports(reports).withColumn(
        "hour", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz"))
    return d.groupBy("zone_id", "hour").agg(
        F.coalesce(F.sum("num_orders"), F.lit(0)).cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("reports"),
        F.count_if(F.col("num_orders").isNull()).cast("long").alias("null_reports"),
    )

"""One-step scoring of arriving taxi reports with stored lag-10 models.

Models come from a model table (one row per series with its weights); the
stream's new windows of values join it as a static side.  Per series the state keeps the reports
that can still change a prediction: everything not yet behind the
event-time watermark plus the ten values just before it.  Late reports are
inserted at their slot and every prediction they touch is emitted again;
the newest emission per (series, slot) is the result.  A prediction is for
slot ts from the ten preceding values of the series by ts, newest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.sources import taxi
from tessera.streaming.sinks import latest, versioned_updates

LAG = 10
WATERMARK = "7 days"
SCORE_FROM = "2018-08-01"

LAGS = [f"lag{k}" for k in range(1, LAG + 1)]

# A slot with the values before it, newest first.
WINDOW = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    *(T.StructField(name, T.DoubleType()) for name in ["y", *LAGS]),
])

# Per series, packed: slots in microseconds and their values (NaN where there is none).
STATE = T.StructType([
    T.StructField("ts", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def _windows(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    zone_id, feed_id = key
    old_ts, old_value = state.get if state.exists else (b"", b"")
    pdfs = list(batches)
    ts = np.concatenate([np.frombuffer(old_ts, np.int64), *(p["ts_us"].to_numpy(np.int64) for p in pdfs)])
    value = np.concatenate([np.frombuffer(old_value), *(p["value"].to_numpy(np.float64) for p in pdfs)])
    ts, first = np.unique(ts, return_index=True)  # of copies the first counts
    value = value[first]
    new = first >= len(old_ts) // 8
    touched = np.convolve(new, np.ones(LAG + 1))[:len(ts)] > 0.5
    touched[:LAG] = False
    at = np.flatnonzero(touched & (ts >= pd.Timestamp(SCORE_FROM).value // 1000))
    keep = max(0, int(np.searchsorted(ts, state.getCurrentWatermarkMs() * 1000)) - LAG)
    state.update((ts[keep:].tobytes(), value[keep:].tobytes()))
    if len(at):
        yield pd.DataFrame({"zone_id": zone_id, "feed_id": feed_id, "ts": ts[at].astype("datetime64[us]").astype("datetime64[ns]"),
                            "y": value[at], **{name: value[at - k] for k, name in enumerate(LAGS, 1)}})


def _slot_micros(ts: str) -> Column:
    """Microseconds of a zone-less time since 1970, whatever the session's time zone."""
    seconds = F.unix_date(F.to_date(ts)) * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return seconds.cast("long") * 1_000_000


def score(reports: DataFrame, models: DataFrame) -> DataFrame:
    """Update rows (series, ts, y, y_hat) for a stream of reports and a model table.

    ``models`` has zone_id, feed_id and ``coef`` (intercept first, then lags
    newest first); series without a model are left out by the join.
    """
    parsed = (
        reports.withColumn("ts", taxi.parse_slot("datetime"))
        .where(F.col("ts").isNotNull())
        .withColumn("ts_us", _slot_micros("ts"))
        .withColumn("event_time", F.timestamp_micros("ts_us"))
        .withWatermark("event_time", WATERMARK)
        .select("zone_id", "feed_id", "ts_us", F.col("num_orders").cast("double").alias("value"), "event_time")
    )
    windows = parsed.groupBy("zone_id", "feed_id").applyInPandasWithState(
        _windows, WINDOW, STATE, "update", GroupStateTimeout.NoTimeout)
    # A null that arrives late withdraws predictions made without it: their sum is null.
    y_hat = sum((F.col(name) * F.col("coef")[k] for k, name in enumerate(LAGS, 1)), F.col("coef")[0])
    return windows.join(models.select("zone_id", "feed_id", "coef"), on=["zone_id", "feed_id"]).select(
        "zone_id", "feed_id", "ts", "y", y_hat.alias("y_hat"))


def run(spark: SparkSession, landing: str, schema: T.StructType, models: DataFrame, out: str,
        checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Score every report file in ``landing`` not yet processed, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        score(reader.parquet(landing), models).writeStream.outputMode("update")
        .foreachBatch(versioned_updates(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, out: str) -> DataFrame:
    """The newest prediction of every slot, without those that were withdrawn."""
    return latest(spark, out, ["zone_id", "feed_id", "ts"], ["y", "y_hat"]).where("y_hat is not null")

"""Taxi order counts: raw reports to a clean keyed series table.

A series is one ``(zone_id, feed_id)``; its rows are the ten-minute slots
that got a report.  Re-sent reports are exact copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.positions import day_bucket, dense_positions
from tessera.sources.tables import read_table

SERIES_KEYS = ["zone_id", "feed_id"]
SLOT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_slot(col: str = "datetime") -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a zone-less timestamp, null if invalid."""
    text = F.col(col)
    return F.when(text.rlike(SLOT_PATTERN), F.expr(f"try_cast({col} AS TIMESTAMP_NTZ)"))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_counts")


def with_slot(raw: DataFrame) -> DataFrame:
    return raw.withColumn("ts", parse_slot("datetime"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Reports whose slot text does not parse, set aside with a reason."""
    return with_slot(raw).where(F.col("ts").isNull()).drop("ts").withColumn("reason", F.lit("unparsable datetime"))


def distinct_reports(raw: DataFrame) -> DataFrame:
    """One row per (zone_id, feed_id, slot) with a parsed ``ts``.

    Exact copies share (zone_id, feed_id, datetime), so grouping on those
    keys (with map-side partial aggregation) keeps one of each.
    """
    parsed = with_slot(raw).where(F.col("ts").isNotNull())
    return parsed.groupBy(*SERIES_KEYS, "datetime").agg(
        F.first("ts").alias("ts"),
        F.first("num_orders").alias("num_orders"),
        F.first("received_at").alias("received_at"),
    )


def series(raw: DataFrame, total: str | None = None) -> DataFrame:
    """Clean series table: zone_id, feed_id, ts, t, value, received_at[, row count of the series]."""
    rows = distinct_reports(raw).select(
        *SERIES_KEYS, "ts", F.col("num_orders").cast("double").alias("value"), "received_at")
    return dense_positions(rows, SERIES_KEYS, ["ts"], day_bucket("ts"), total=total).select(
        *SERIES_KEYS, "ts", "t", "value", "received_at", *([total] if total else []))


def zone_demand(raw: DataFrame) -> DataFrame:
    """Orders per zone and slot summed over feeds (non-null counts only).

    Slots whose counts are all null, or that have no report, have no row.
    The sum is combined map-side first, so a hot zone costs one partial
    row per task and slot rather than one shuffled row per report.
    """
    return (
        distinct_reports(raw)
        .where(F.col("num_orders").isNotNull())
        .groupBy("zone_id", "ts")
        .agg(F.sum("num_orders").cast("double").alias("value"))
    )

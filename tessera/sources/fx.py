"""Exchange-rate publications: latest revision per series and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.positions import dense_positions
from tessera.sources.tables import read_table


def read_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fx_rates")


def latest(raw: DataFrame) -> DataFrame:
    """One row per (series_code, obs_date): the value of the latest publication.

    The latest publication wins even when its value is null.  ``versions``
    counts distinct publications; exact copies share a publication time
    and count once.  The result does not depend on row order.
    """
    return raw.groupBy("series_code", "obs_date").agg(
        F.max_by(F.col("value"), F.col("published_at")).alias("value"),
        F.max("published_at").alias("published_at"),
        F.count_distinct("published_at").cast("int").alias("versions"),
    )


def year_bucket():
    return F.year(F.col("obs_date"))


def series(raw: DataFrame) -> DataFrame:
    """The value series of every code: series_code, t, obs_date, value (nulls dropped).

    Positions follow obs_date over the latest revisions.
    """
    cur = latest(raw).select("series_code", "obs_date", "value")
    present = cur.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return dense_positions(present, ["series_code"], ["obs_date"], year_bucket())

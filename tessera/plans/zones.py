"""Low-rank views of each zone's order demand (orders summed over feeds).

Demand per zone and ten-minute slot is aggregated map-side first, so a hot
zone costs one partial row per task and slot.  After aggregation a zone's
series has at most one value per slot of the calendar, which bounds the
block handed to NumPy whatever the number of reports.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import linalg as la
from tessera.operators.autocovariance import autocovariances
from tessera.operators.tensors import EPS, per_tensor
from tessera.session import written
from tessera.sources import taxi
from tessera.sources.images import spread

SKETCH_SEED = 11
HOURS = 24
SLOTS_PER_HOUR = 6


def _zone_arrays(spark: SparkSession, folder: str) -> DataFrame:
    demand = taxi.zone_demand(taxi.read_reports(spark, folder))
    packed = demand.groupBy("zone_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("ts", "value"))), lambda e: e["value"]).alias("values"))
    return spread(packed, "zone_id")


SKETCH_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("shape", T.ArrayType(T.LongType())),
    T.StructField("rank", T.IntegerType()),
    T.StructField("min_rank", T.IntegerType()),
    T.StructField("rel_error", T.DoubleType()),
])


def _sketch(rec):
    x = np.asarray(rec["values"], dtype=np.float64)
    shape = la.balanced_fold(x.size, 2)
    if shape is None:
        return
    a = x.reshape(shape)
    norm = float(np.linalg.norm(a))
    s = np.linalg.svd(a, compute_uv=False)
    min_rank = 1 if norm == 0.0 else la.smallest_rank(s, EPS * norm)
    rank, err = la.randomized_svd_rank(a, EPS, seed=SKETCH_SEED + int(rec["zone_id"]))
    yield {"zone_id": int(rec["zone_id"]), "shape": list(shape), "rank": int(rank), "min_rank": int(min_rank),
           "rel_error": float(err)}


def long_series_sketch_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Randomized 5 % truncated SVD of each zone's demand folded near-square."""
    return per_tensor(_zone_arrays(spark, folder), _sketch, SKETCH_SCHEMA)


TT_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("ranks", T.ArrayType(T.IntegerType())),
    T.StructField("n_params", T.LongType()),
    T.StructField("rel_error", T.DoubleType()),
])


def _day_tensor(rec):
    days = int(rec["days"])
    a = np.zeros(days * HOURS * SLOTS_PER_HOUR)
    cells = np.asarray(rec["cells"], dtype=np.int64)
    a[cells] = np.asarray(rec["vals"], dtype=np.float64)
    t = a.reshape(days, HOURS, SLOTS_PER_HOUR)
    res = la.tt_compress(t, eps=EPS)
    yield {"zone_id": int(rec["zone_id"]), "ranks": res["ranks"], "n_params": res["n_params"],
           "rel_error": res["rel_error"]}


def zone_day_tt(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's demand as a day x hour x slot tensor, compressed by TT at 5 %.

    The days run from the first to the last one reported by any zone.
    """
    raw = taxi.read_reports(spark, folder)
    demand = taxi.zone_demand(raw)
    first, last = taxi.with_slot(raw).select(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    days = (last - first).days + 1 if first else 0
    day = F.datediff(F.to_date("ts"), F.lit(first).cast("date"))
    cell = day * (HOURS * SLOTS_PER_HOUR) + F.hour("ts") * SLOTS_PER_HOUR + F.floor(F.minute("ts") / 10)
    packed = demand.groupBy("zone_id").agg(
        F.collect_list(cell.cast("long")).alias("cells"), F.collect_list("value").alias("vals"),
        F.lit(days).alias("days"))
    return per_tensor(spread(packed, "zone_id"), _day_tensor, TT_SCHEMA)


MEMORY = 2016  # two weeks of ten-minute slots
AHEAD = 144
FORECAST = "zone_id long, slot long, forecast double"


def _forecast(c: pd.DataFrame, recent: pd.DataFrame) -> pd.DataFrame:
    """Forecasts of one zone from its autocovariances and its last MEMORY values less the mean."""
    if c.empty:
        return pd.DataFrame({"zone_id": [], "slot": [], "forecast": []})
    order, mean, last = len(c) - 1, float(c["mean"].iloc[0]), int(c["n"].iloc[0])
    weights = la.levinson(c.sort_values("lag")["c"].to_numpy(), order)
    u = np.zeros(order + AHEAD)  # values from the oldest that counts to the last forecast
    u[max(order - last, 0):order] = -mean
    u[recent["t"].to_numpy() - last + order] += recent["v"].to_numpy()
    for t in range(order, order + AHEAD):
        u[t] = weights @ u[t - order:t][::-1]
    return pd.DataFrame({"zone_id": c["zone_id"].iloc[0], "slot": np.arange(last, last + AHEAD), "forecast": mean + u[order:]})


def zone_long_memory_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each zone's next day by an autoregression over the last two weeks.

    Slots without orders count as zero.  The weights follow from the autocovariances
    by Levinson's recursion.
    """
    slot = F.unix_date(F.to_date("ts")).cast("long") * 144 + F.hour("ts") * 6 + F.floor(F.minute("ts") / 10)
    demand = written(taxi.distinct_reports(taxi.read_reports(spark, folder)).groupBy("zone_id", slot.alias("slot")).agg(
        F.coalesce(F.sum("num_orders"), F.lit(0)).cast("double").alias("v")), "demand")
    first, last = demand.agg(F.min("slot"), F.max("slot")).first()
    if first is None:
        return spark.createDataFrame([], "zone_id long, ts timestamp_ntz, forecast double")
    n = last - first + 1
    series = demand.select("zone_id", (F.col("slot") - first).alias("t"), "v")
    found = autocovariances(series, "zone_id", n, MEMORY)
    recent = series.where(F.col("t") >= n - MEMORY)
    ahead = found.groupBy("zone_id").cogroup(recent.groupBy("zone_id")).applyInPandas(_forecast, FORECAST)
    at = F.col("slot") + first
    ts = F.date_from_unix_date(F.floor(at / 144).cast("int")).cast("timestamp_ntz") + F.make_dt_interval(mins=(at % 144 * 10).cast("int"))
    return ahead.select("zone_id", ts.alias("ts"), "forecast")

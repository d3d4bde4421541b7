"""Autocovariances of keyed series over thousands of lags.

A series is cut into blocks of positions.  Each block also gets the ``order`` positions
before it, and one correlation by FFT gives its share of every lag's sum; the shares of a
key are then added up.  So a task holds one block, however long the series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.partitioning import spread

BLOCK = 1 << 16


def autocovariances(series: DataFrame, key: str, n: int, order: int, block: int = BLOCK) -> DataFrame:
    """``key, lag, c, mean, n`` for the lags 0..order of series of ``n`` values at ``t`` = 0..n-1.

    ``series`` has the columns ``key, t, v``; absent positions are zero.  With u the values
    less their mean and zero before the start, ``c(k) = sum_t u(t) u(t - k) / n``; all
    are exactly zero for a constant series.
    """
    block = max(block, order)
    absent = F.count("*") < n
    same = F.when(absent, (F.min("v") == 0) & (F.max("v") == 0)).otherwise(F.min("v") == F.max("v"))
    means = series.groupBy(key).agg((F.sum("v") / n).alias("mean"), same.alias("constant"))
    home = F.floor(F.col("t") / block)
    after = (F.col("t") % block >= block - order) & (home < (n - 1) // block)
    placed = series.select(key, "t", "v", F.explode(F.when(after, F.array(home, home + 1)).otherwise(F.array(home))).alias("block"))
    # Every block exists, also one without any row: its values differ from the mean.
    every = means.select(key, F.lit(None).cast("long").alias("t"), F.lit(None).cast("double").alias("v"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit((n - 1) // block).cast("long"))).alias("block"))
    rows = placed.unionByName(every).join(means, key)

    def share(pdf: pd.DataFrame) -> pd.DataFrame:
        start, mean = int(pdf["block"].iloc[0]) * block, float(pdf["mean"].iloc[0])
        u = np.zeros(order + min(block, n - start))
        if not pdf["constant"].iloc[0]:
            u[max(order - start, 0):] = -mean
            some = pdf[pdf["t"].notna()]
            u[some["t"].to_numpy(dtype=np.int64) - start + order] += some["v"].to_numpy()
        own = u.copy()
        own[:order] = 0
        size = 1 << int(2 * len(u) - 1).bit_length()
        sums = np.fft.irfft(np.fft.rfft(own, size) * np.conj(np.fft.rfft(u, size)), size)[: order + 1]
        return pd.DataFrame({key: pdf[key].iloc[0], "lag": np.arange(order + 1), "s": sums, "mean": mean})

    schema = f"{key} {dict(series.dtypes)[key]}, lag long, s double, mean double"
    shares = spread(rows, key, "block").groupBy(key, "block").applyInPandas(share, schema)
    return shares.groupBy(key, "lag").agg((F.sum("s") / n).alias("c"), F.first("mean").alias("mean"), F.lit(n).cast("long").alias("n"))

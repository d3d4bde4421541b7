"""Lag features of keyed series.

For a series with dense positions ``t``, the design row at ``t >= p`` is
``x = [v(t-1), .., v(t-p)]`` (newest first) and ``y = v(t)``.

A window over the whole key would put a long series into one task.  Rows are
cut into blocks of ``block`` positions instead; each block also receives a
copy of the last ``p`` rows of the block before it (a halo), so every lag is
found inside (key, block) and each window partition stays bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 12


def lag_columns(df: DataFrame, keys: Sequence[str], p: int, t: str = "t",
                value: str = "value", block: int = DEFAULT_BLOCK, prefix: str = "_lag") -> DataFrame:
    """Add columns ``{prefix}1 .. {prefix}p`` holding v(t-1) .. v(t-p).

    A lag is null when its position is before the series start or its value
    is null.  Positions must be dense within each key.
    """
    keys = list(keys)
    size = max(int(block), int(p), 1)
    blk = F.floor(F.col(t) / F.lit(size)).cast("long")
    in_halo = (F.col(t) % F.lit(size)) >= F.lit(size - p)
    blocks = F.when(in_halo & F.lit(p > 0), F.array(blk, blk + 1)).otherwise(F.array(blk))
    exploded = df.withColumn("_blk", F.explode(blocks))
    w = Window.partitionBy(*keys, "_blk").orderBy(t)
    lags = [F.lag(F.col(value), k).over(w).alias(f"{prefix}{k}") for k in range(1, p + 1)]
    return exploded.select("*", *lags).where(blk == F.col("_blk")).drop("_blk")


def design_rows(df: DataFrame, keys: Sequence[str], p: int, intercept: bool,
                t: str = "t", value: str = "value", block: int = DEFAULT_BLOCK,
                keep: Sequence[str] = ()) -> DataFrame:
    """Design table: one row per position t >= p whose p + 1 values are present.

    Columns: keys, ``t``, ``keep`` columns, ``x`` (intercept first when
    asked, then lags newest first) and ``y``.
    """
    lagged = lag_columns(df, keys, p, t=t, value=value, block=block)
    parts = ([F.lit(1.0)] if intercept else []) + [F.col(f"_lag{k}") for k in range(1, p + 1)]
    present = F.col(value).isNotNull()
    for k in range(1, p + 1):
        present = present & F.col(f"_lag{k}").isNotNull()
    return (
        lagged.where((F.col(t) >= F.lit(p)) & present)
        .select(*keys, t, *keep,
                F.array(*parts).cast("array<double>").alias("x"),
                F.col(value).cast("double").alias("y"))
    )


def sweep_design(df: DataFrame, keys: Sequence[str], lags: Sequence[int], intercept: bool,
                 t: str = "t", value: str = "value", block: int = DEFAULT_BLOCK,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Design rows for several lag orders from one window pass.

    The widest lag set is built once; each order p takes its first p lags
    and keeps the rows valid for it.  Output adds an int column ``lags``.
    The fan-out to the orders is a narrow explode.
    """
    lags = sorted({int(p) for p in lags})
    pmax = max(lags)
    lagged = lag_columns(df, keys, pmax, t=t, value=value, block=block)
    entries = []
    for p in lags:
        ok = F.col(value).isNotNull() & (F.col(t) >= F.lit(p))
        for k in range(1, p + 1):
            ok = ok & F.col(f"_lag{k}").isNotNull()
        parts = ([F.lit(1.0)] if intercept else []) + [F.col(f"_lag{k}") for k in range(1, p + 1)]
        entries.append(F.when(ok, F.struct(F.lit(p).alias("lags"),
                                           F.array(*parts).cast("array<double>").alias("x"))))
    exploded = lagged.select(*keys, t, *keep, F.col(value).cast("double").alias("y"),
                             F.explode(F.array_compact(F.array(*entries))).alias("_e"))
    return exploded.select(*keys, t, *keep, F.col("_e.lags").alias("lags"), F.col("_e.x").alias("x"), "y")

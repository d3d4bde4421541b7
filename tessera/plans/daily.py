"""Forecasting jobs over the wide daily panel (one column per series)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import linalg as la
from tessera.operators import matrix
from tessera.operators.fit import fit_split, lag_partials
from tessera.operators.grids import with_grid
from tessera.operators.partitioning import spread
from tessera.operators.tensors import REPORT_FIELDS
from tessera.session import written
from tessera.sources import daily

SWEEP_LAGS = (5, 10, 50)
AR_ORDER = 70
BACKTEST_LAG = 10
BACKTEST_SPLITS = 200
BACKTEST_SHARE = 0.95


def long_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Long series table with the panel row count ``n_rows`` on every row."""
    return daily.unpivot(daily.read_panel(spark, folder), total="n_rows")


def _series_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's series names, one row each."""
    columns = daily.series_columns(daily.read_panel(spark, folder))
    return spark.createDataFrame([(c,) for c in columns], "series_id string")


def daily_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per column and panel row: series_id, t, row_no, value (NaN as null)."""
    return written(daily.unpivot(daily.read_panel(spark, folder)), "daily_series", "series_id")


def flatten_columns(spark: SparkSession, folder: str) -> DataFrame:
    """All columns interleaved row by row: pos = r * width + j, every value kept."""
    panel = daily.read_panel(spark, folder)
    columns = daily.series_columns(panel)
    cells = daily.positioned_cells(panel, columns)
    return cells.select((F.col("r") * len(columns) + F.col("j")).cast("long").alias("pos"), "value")


def _dense_after_first(spark: SparkSession, folder: str, total: str | None = None) -> DataFrame:
    """Series without the first panel row and without nulls, renumbered 0..n-1."""
    long = daily.unpivot(daily.read_panel(spark, folder)).where(F.col("t") >= 1)
    return daily.dense_values(long, total)


def _grid(counts: DataFrame) -> DataFrame:
    i = F.explode(F.sequence(F.lit(1), F.lit(BACKTEST_SPLITS - 1))).alias("i")
    g = counts.select("series_id", "n", i)
    n_test = F.ceil(F.col("i") * F.lit(BACKTEST_SHARE) / F.lit(BACKTEST_SPLITS) * F.col("n")).cast("long")
    return g.select("series_id", F.col("i").cast("int"), F.col("n").cast("long"),
                    (F.col("n") - n_test).alias("n_train"), n_test.alias("n_test"))


def split_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The 199 expanding train/test cuts of every column."""
    dense = _dense_after_first(spark, folder)
    counts = dense.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"))
    return _grid(counts)


def stride_sample(spark: SparkSession, folder: str, step: int = 3) -> DataFrame:
    """Every third value of each column's test part (first and last panel rows dropped)."""
    long = daily.trimmed(long_panel(spark, folder), 1, 1)
    cut = F.floor(F.col("n_rows") * F.lit(0.8))
    test = long.where(F.col("t") >= cut).withColumn("k", (F.col("t") - cut).cast("long"))
    return test.where(F.col("k") % step == 0).select("series_id", "k", "value")


def daily_lag_sweep(spark: SparkSession, folder: str, solvers: Sequence[str] = ("lstsq", "qr", "svd")) -> DataFrame:
    """Lags 5, 10, 50 by three solvers per column: first 80 % trains, the rest validates."""
    long = long_panel(spark, folder).withColumn("_cut", F.floor(F.col("n_rows") * F.lit(0.8)))
    parts = (
        long.withColumn("split", F.when(F.col("t") < F.col("_cut"), "train").otherwise("val"))
        .withColumn("t", F.when(F.col("t") < F.col("_cut"), F.col("t")).otherwise(F.col("t") - F.col("_cut")))
    )
    fits = fit_split(lag_partials(parts, ["series_id", "split"], SWEEP_LAGS, intercept=True),
                     ["series_id", "lags"], solvers)
    ids = _series_ids(spark, folder)
    grid = [(p, s) for p in SWEEP_LAGS for s in solvers]
    full = with_grid(ids, ["lags", "solver"], grid).join(fits, on=["series_id", "lags", "solver"], how="left")
    short = (F.coalesce(F.col("n_train"), F.lit(0)) == 0) | (F.coalesce(F.col("n_val"), F.lit(0)) == 0)
    ok = ~short & F.col("coef").isNotNull()
    return full.select(
        "series_id", "lags", "solver",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.col("n_val"), F.lit(0)).cast("long").alias("n_val"),
        F.when(~short, F.col("cond")).alias("cond"),
        F.when(ok, F.col("coef")).alias("coef"),
        F.when(ok, F.sqrt("val_sse")).alias("val_l2"),
        F.when(short, "too_short").otherwise(F.col("status")).alias("status"),
    )


def daily_lag_sweep_normal(spark: SparkSession, folder: str) -> DataFrame:
    """The lag sweep with the normal-equation solver added, to see what conditioning does to it."""
    return daily_lag_sweep(spark, folder, la.SOLVERS)


def _trimmed_split(spark: SparkSession, folder: str) -> DataFrame:
    """First and last panel rows dropped; the first 80 % of the rest train."""
    long = daily.trimmed(long_panel(spark, folder), 1, 1)
    cut = F.floor(F.col("n_rows") * F.lit(0.8))
    return (
        long.withColumn("split", F.when(F.col("t") < cut, "train").otherwise("val"))
        .withColumn("t", F.when(F.col("t") < cut, F.col("t")).otherwise(F.col("t") - cut))
    )


AR70_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("qr_l2", T.DoubleType()),
    T.StructField("svd_l2", T.DoubleType()),
    T.StructField("gap_l2", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def _ar70(pdf: pd.DataFrame) -> pd.DataFrame:
    """QR and SVD fits of one series from its partial triangles, scored on the test part."""
    sid = pdf["series_id"].iloc[0]
    q = int(pdf["q"].iloc[0])
    recs = pdf.to_dict("records")
    n_tr, rt = _merged([x for x in recs if x["split"] == "train"], q)
    n_te, rv = _merged([x for x in recs if x["split"] == "val"], q)
    row = {"series_id": sid, "n_train": n_tr, "n_test": n_te,
           "qr_l2": None, "svd_l2": None, "gap_l2": None, "status": "ok"}
    if n_tr == 0 or n_te == 0:
        row["status"] = "too_short"
    else:
        res = la.solve_from_triangle(rt, n_tr, ("qr", "svd"))
        if res["singular"]:
            row["status"] = "singular"
        else:
            wq, ws = res["qr"], res["svd"]
            row["qr_l2"] = math.sqrt(la.residual_sum_squares(rv, wq))
            row["svd_l2"] = math.sqrt(la.residual_sum_squares(rv, ws))
            row["gap_l2"] = float(np.linalg.norm(rv[:-1, :-1] @ (wq - ws)))
    return pd.DataFrame([row], columns=AR70_SCHEMA.fieldNames())


def _merged(rows: list[dict], q: int):
    if not rows:
        return 0, None
    r = la.merge_triangles([np.asarray(x["r"], dtype=np.float64).reshape(q, q) for x in rows], q)
    return int(sum(int(x["n"]) for x in rows)), r


def daily_ar70_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """AR(70) without intercept per column by QR and by SVD: holdout error and prediction gap."""
    partials = lag_partials(_trimmed_split(spark, folder), ["series_id", "split"], [AR_ORDER], intercept=False)
    scored = spread(partials, "series_id").groupBy("series_id").applyInPandas(_ar70, AR70_SCHEMA)
    ids = _series_ids(spark, folder)
    return ids.join(scored, on="series_id", how="left").select(
        "series_id",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.col("n_test"), F.lit(0)).cast("long").alias("n_test"),
        "qr_l2", "svd_l2", "gap_l2",
        F.coalesce(F.col("status"), F.lit("too_short")).alias("status"),
    )


def daily_autoreg_insample(spark: SparkSession, folder: str) -> DataFrame:
    """AR(70) with a constant on each column's training part: in-sample error."""
    parts = _trimmed_split(spark, folder).where(F.col("split") == "train")
    fits = fit_split(lag_partials(parts, ["series_id"], [AR_ORDER], intercept=True), ["series_id"], ("lstsq",),
                     split=None)
    ids = _series_ids(spark, folder)
    full = ids.join(fits, on="series_id", how="left")
    ok = F.coalesce(F.col("n_train"), F.lit(0)) > 0
    l2 = F.sqrt(F.col("train_sse"))
    return full.select(
        "series_id",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_obs"),
        F.when(ok, F.element_at("coef", 1)).alias("const"),
        F.when(ok, l2).alias("l2_insample"),
        F.when(ok, l2 / F.sqrt(F.col("n_train"))).alias("rmse"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
    )


# ---------------------------------------------------------------------------
# Expanding-window backtest
# ---------------------------------------------------------------------------


def backtest_cuts(n: int, splits: int = BACKTEST_SPLITS, share: float = BACKTEST_SHARE) -> list[int]:
    """Training sizes n - ceil(i * share / splits * n) for i = 1..splits-1."""
    return [n - math.ceil(i * share / splits * n) for i in range(1, splits)]


def _boundaries(n: int, lag: int) -> np.ndarray:
    cuts = backtest_cuts(n)
    return np.unique(np.array(cuts + [c + lag for c in cuts], dtype=np.int64))


def _segment(t: np.ndarray, row: dict) -> np.ndarray:
    """Segment of each design row: how many backtest boundaries lie at or before t."""
    return np.searchsorted(_boundaries(int(row["n_values"]), BACKTEST_LAG), t, side="right").astype(np.int64)


BACKTEST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()),
    T.StructField("std_qr", T.DoubleType()),
    T.StructField("std_normal", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def _backtest_series(pdf: pd.DataFrame) -> pd.DataFrame:
    """All splits of one series from its segment summaries (at most ~400 of them).

    Training sets are prefixes ending at a cut and test sets are suffixes
    starting ``lag`` rows after it, so the triangles are accumulated once
    from the left (stopping at each cut) and once from the right (stopping
    at each test start), merging only the segments in between.
    """
    sid = pdf["series_id"].iloc[0]
    n = int(pdf["n_values"].iloc[0])
    q = BACKTEST_LAG + 1
    bounds = _boundaries(n, BACKTEST_LAG)
    nseg = len(bounds) + 1
    seg = pdf["seg"].to_numpy(dtype=np.int64)
    rs = np.stack(pdf["r"].to_numpy()).reshape(-1, q, q)
    seg_n = np.bincount(seg, weights=pdf["n"].to_numpy(dtype=np.float64), minlength=nseg).astype(np.int64)
    seg_s = np.zeros((nseg, q))
    np.add.at(seg_s, seg, np.stack(pdf["s"].to_numpy()))
    blocks: list[list[np.ndarray]] = [[] for _ in range(nseg)]
    for j, r in zip(seg, rs):
        blocks[int(j)].append(r)

    pos = {int(b): k for k, b in enumerate(bounds)}
    cuts = backtest_cuts(n)
    train_end = sorted({pos[c] for c in cuts})               # prefix of segments 0..k
    test_start = sorted({pos[c + BACKTEST_LAG] + 1 for c in cuts}, reverse=True)  # suffix k..nseg-1

    pre_r: dict[int, np.ndarray] = {}
    acc, done = np.zeros((q, q)), 0
    for k in train_end:
        between = [b for j in range(done, k + 1) for b in blocks[j]]
        if between:
            acc = la.qr_triangle(np.vstack([acc, *between]))
        pre_r[k], done = acc, k + 1
    suf_r: dict[int, np.ndarray] = {}
    acc, done = np.zeros((q, q)), nseg
    for k in test_start:
        between = [b for j in range(k, done) for b in blocks[j]]
        if between:
            acc = la.qr_triangle(np.vstack([acc, *between]))
        suf_r[k], done = acc, k

    pre_n, pre_s = np.cumsum(seg_n), np.cumsum(seg_s, axis=0)
    suf_n = np.concatenate([np.cumsum(seg_n[::-1])[::-1], [0]])
    suf_s = np.vstack([np.cumsum(seg_s[::-1], axis=0)[::-1], np.zeros((1, q))])
    rows = []
    for i, c in enumerate(cuts, start=1):
        tr = pos[c]
        te = pos[c + BACKTEST_LAG] + 1
        n_tr, n_te = int(pre_n[tr]), int(suf_n[te])
        row = {"series_id": sid, "i": i, "n_train": c, "n_test": n - c,
               "std_qr": None, "std_normal": None, "status": "ok"}
        if n_tr < BACKTEST_LAG or n_te < 2:
            row["status"] = "too_short"
            rows.append(row)
            continue
        res = la.solve_from_triangle(pre_r[tr], n_tr, ("qr", "normal"))
        if res["singular"]:
            row["status"] = "singular"
            rows.append(row)
            continue
        for name, key in (("qr", "std_qr"), ("normal", "std_normal")):
            w = res[name]
            sse = la.residual_sum_squares(suf_r[te], w)
            total = float(suf_s[te][-1] - suf_s[te][:-1] @ w)
            row[key] = la.sample_std_from_moments(n_te, sse, total)
        rows.append(row)
    return pd.DataFrame(rows, columns=BACKTEST_SCHEMA.fieldNames())


def panel_backtest_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Per column and split: test residual spread of the QR and normal-equation lag-10 fits.

    Training sets are nested and test sets are suffixes, so each design row
    is reduced once into the segment between consecutive cut points; the
    per-split fits then merge segment triangles by prefix (train) and
    suffix (test).  Nothing is copied per split.
    """
    rows = _dense_after_first(spark, folder, total="n_values")
    tri = lag_partials(rows, ["series_id", "n_values"], [BACKTEST_LAG], intercept=False, tag=("seg", _segment))
    return spread(tri, "series_id").groupBy("series_id").applyInPandas(_backtest_series, BACKTEST_SCHEMA)


def daily_panel_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: mean residual spread over usable splits for QR and normal equations, and the gap."""
    splits = panel_backtest_splits(spark, folder)
    used = F.col("status") == "ok"
    return splits.groupBy("series_id").agg(
        F.avg(F.when(used, F.col("std_qr"))).alias("mean_qr"),
        F.avg(F.when(used, F.col("std_normal"))).alias("mean_normal"),
        F.count_if(used).cast("int").alias("n_splits"),
        F.count_if(~used).cast("int").alias("n_skipped"),
    ).select("series_id", "mean_qr", "mean_normal", (F.col("mean_qr") - F.col("mean_normal")).alias("gap"),
             "n_splits", "n_skipped")


# ---------------------------------------------------------------------------
# The whole panel as one matrix or tensor
# ---------------------------------------------------------------------------

EPS = 0.05
WEEK = 7

PANEL_FACTOR_SCHEMA = T.StructType([
    T.StructField("part", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
    T.StructField("rel_error", T.DoubleType()),
])


def _filled_panel(panel: DataFrame) -> tuple[DataFrame, list[float]]:
    """Panel rows as (row_no, vals) with missing cells at their column's mean, and those means."""
    rows = panel.select("row_no", daily.value_array(daily.series_columns(panel)).alias("vals"))
    means = matrix.column_means(rows, "vals", len(daily.series_columns(panel)))
    return rows.select("row_no", matrix.filled("vals", means).alias("vals")), means


def daily_panel_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated SVD of the whole panel (rows x series) at 5 %: one row per day, series and the spectrum.

    Missing cells take their column's mean.  Tasks fold their rows into one
    triangle as wide as the panel has series; its SVD gives the singular values
    and the series' vectors, and every day is then projected on those.
    """
    panel = daily.read_panel(spark, folder)
    rows, _ = _filled_panel(panel)
    found = matrix.triangle(rows, "vals").first()
    if found is None:
        return spark.createDataFrame([], PANEL_FACTOR_SCHEMA)
    r = np.asarray(found["r"]).reshape(found["q"], found["q"])
    res = la.svd_compress(r, EPS)
    _, s, vt = res["factors"]
    lead = np.abs(vt).argmax(axis=1)
    v = vt.T * np.where(vt[np.arange(len(vt)), lead] < 0, -1.0, 1.0)
    error = res["rel_error"]
    # an all-zero panel has no direction: its days share one constant unit vector
    constant = None if res["norm"] > 0 else 1.0 / math.sqrt(found["n"])

    def project(batches):
        for pdf in batches:
            u = np.vstack(pdf["vals"]) @ v / s if constant is None else np.full((len(pdf), 1), constant)
            yield pd.DataFrame({"part": "day", "item": pdf["row_no"].astype(str), "vec": list(u), "rel_error": error})

    series = [("series", c, w.tolist(), error) for c, w in zip(daily.series_columns(panel), v)]
    small = spark.createDataFrame([("sigma", "all", s.tolist(), error), *series], PANEL_FACTOR_SCHEMA)
    return rows.where(F.size("vals") > 0).mapInPandas(project, PANEL_FACTOR_SCHEMA).unionByName(small)


PANEL_REPORT_SCHEMA = T.StructType([f for f in REPORT_FIELDS if f.name != "status"])


def daily_panel_tensor(spark: SparkSession, folder: str) -> DataFrame:
    """The whole panel as a week x weekday x series tensor: TT and HOSVD at 5 %.

    Missing cells, also the days lacking in the last week, take their series'
    mean.  Tasks fold the weeks into one triangle.  It differs from the tensor by
    a rotation of the weeks, which changes neither ranks nor errors.
    """
    rows, means = _filled_panel(daily.read_panel(spark, folder))
    placed = daily.with_positions(rows)
    weeks = placed.groupBy(F.floor(F.col("r") / WEEK).alias("week")).agg(
        F.sort_array(F.collect_list(F.struct((F.col("r") % WEEK).alias("day"), "vals")))["vals"].alias("days"))
    lacking = F.array_repeat(F.lit(means).cast("array<double>"), WEEK - F.size("days"))
    whole = weeks.select(F.flatten(F.concat("days", lacking)).alias("vals"))

    def report(batches):
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                q, n_weeks = int(rec["q"]), int(rec["n"])
                _, s, vt = np.linalg.svd(np.asarray(rec["r"]).reshape(q, q))
                k = min(n_weeks, q)
                core = (s[:k, None] * vt[:k]).reshape(k, WEEK, q // WEEK)
                out = []
                for method, compress in (("tt", la.tt_compress), ("hosvd", la.hosvd_compress)):
                    res = compress(core, eps=EPS)
                    cells, params = n_weeks * q, res["n_params"] + (n_weeks - k) * res["ranks"][0]
                    out.append({"method": method, "shape": [n_weeks, WEEK, q // WEEK], "ranks": res["ranks"],
                                "n_cells": cells, "n_params": params, "ratio": cells / params,
                                "rel_error": res["rel_error"]})
                yield pd.DataFrame(out, columns=PANEL_REPORT_SCHEMA.fieldNames())

    return matrix.triangle(whole, "vals").mapInPandas(report, PANEL_REPORT_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names)
# ---------------------------------------------------------------------------

LONG_PANEL_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS r FROM daily_wide)
SELECT series_id, CAST(r AS BIGINT) AS t, row_no,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM p UNPIVOT INCLUDE NULLS (value FOR series_id IN (COLUMNS('^v[0-9]+$')))
"""

INTERLEAVED_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS r FROM daily_wide)
SELECT CAST(r * 250 + CAST(substr(series_id, 2) AS BIGINT) - 1 AS BIGINT) AS pos,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM p UNPIVOT INCLUDE NULLS (value FOR series_id IN (COLUMNS('^v[0-9]+$')))
"""

TEST_STRIDE_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS r, count(*) OVER () AS n FROM daily_wide),
     u AS (SELECT series_id, r - 1 AS t, n - 2 AS m, value
           FROM p UNPIVOT INCLUDE NULLS (value FOR series_id IN (COLUMNS('^v[0-9]+$')))
           WHERE r >= 1 AND r < n - 1)
SELECT series_id, CAST(t - floor(0.8::DOUBLE * m) AS BIGINT) AS k,
       CASE WHEN isnan(value) THEN NULL ELSE value END AS value
FROM u
WHERE t >= floor(0.8::DOUBLE * m) AND CAST(t - floor(0.8::DOUBLE * m) AS BIGINT) % 3 = 0
"""

BACKTEST_CUTS_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY row_no) - 1 AS r FROM daily_wide),
     u AS (SELECT series_id, r, value
           FROM p UNPIVOT INCLUDE NULLS (value FOR series_id IN (COLUMNS('^v[0-9]+$')))),
     c AS (SELECT series_id, CAST(count(*) AS BIGINT) AS n FROM u
           WHERE r >= 1 AND value IS NOT NULL AND NOT isnan(value) GROUP BY series_id),
     g AS (SELECT series_id, n, CAST(unnest(range(1, 200)) AS INTEGER) AS i FROM c)
SELECT series_id, i, n,
       n - CAST(ceil(CAST(i AS DOUBLE) * 0.95::DOUBLE / 200 * n) AS BIGINT) AS n_train,
       CAST(ceil(CAST(i AS DOUBLE) * 0.95::DOUBLE / 200 * n) AS BIGINT) AS n_test
FROM g
"""

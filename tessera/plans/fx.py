"""Compression and tensor jobs over the exchange-rate series.

A series is the latest published value of every business day of one
``series_code``, ordered by day, with missing values dropped.  Its length is
bounded by the calendar, so one series is a bounded block: the set-based
steps (latest revision, positions, fold shapes, cells, norms) run as Spark
expressions, and the factorizations run per series in NumPy.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import linalg as la
from tessera.operators.tensors import (EPS, REPORT_FIELDS, compress_three_ways, factor_shapes,
                                       headline_rank, orient, per_tensor, power_blocks, quality,
                                       shapes_label)
from tessera.operators.fit import fit_split, lag_partials
from tessera.session import results_folder, written
from tessera.sources import fx
from tessera.sources.images import spread
from tessera.streaming import upsert

RANDOM_SEED = 7
FIXED_RANK = 3
CP_RANK = 3


def series_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series_code with its values in day order (``values``), their ``days`` and N.

    A series whose values are all missing keeps its row, with empty arrays.
    """
    value = F.col("value")
    cell = F.when(value.isNotNull() & ~F.isnan(value), F.struct("obs_date", "value"))
    cells = fx.latest(fx.read_rates(spark, folder)).groupBy("series_code").agg(
        F.sort_array(F.collect_list(cell)).alias("cells"))
    return spread(cells.select("series_code", F.col("cells.value").alias("values"),
                               F.col("cells.obs_date").alias("days"), F.size("cells").cast("long").alias("n")),
                  "series_code")


def series_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Number of present values of every series, 0 where all are missing."""
    value = F.col("value")
    return fx.latest(fx.read_rates(spark, folder)).groupBy("series_code").agg(
        F.count_if(value.isNotNull() & ~F.isnan(value)).alias("n"))


# ---------------------------------------------------------------------------
# Fold shapes as set operations
# ---------------------------------------------------------------------------


def _centre(n: Column, d: int) -> Column:
    return F.floor(F.pow(n.cast("double"), F.lit(1.0 / d)))


def balanced_shapes(lengths: DataFrame, d: int, n: str = "n") -> DataFrame:
    """Balanced d-way fold (d = 2 or 3) of every distinct length, as a join table.

    Candidates: first d-1 sides within c +/- 10*floor(sqrt(c)) of
    c = floor(N^(1/d)), clipped to 1..N, dividing N; the last side is the
    quotient.  The one with least L1 distance to (c, .., c) wins, the
    lexicographically first on ties; its sides are sorted descending.
    Output: ``n`` and ``shape`` (null when no candidate exists).
    """
    base = lengths.select(F.col(n).alias("n")).distinct()
    c = _centre(F.col("n"), d)
    e = F.lit(10) * F.floor(F.sqrt(c))
    lo = F.greatest(F.lit(1), c - e)
    hi = F.least(F.col("n"), c + e)
    cand = base.where(F.col("n") >= 1).select("n", c.alias("c"), F.explode(F.sequence(lo, hi)).alias("a"))
    cand = cand.where(F.col("n") % F.col("a") == 0)
    if d == 2:
        sides = [F.col("a"), (F.col("n") / F.col("a")).cast("long")]
        order = F.struct((F.abs(sides[0] - F.col("c")) + F.abs(sides[1] - F.col("c"))).alias("dist"),
                         F.col("a").alias("a"))
    else:
        cand = cand.select("n", "c", "a", F.explode(F.sequence(lo.alias("lo"), hi)).alias("b"))
        cand = cand.where(F.col("n") % (F.col("a") * F.col("b")) == 0)
        sides = [F.col("a"), F.col("b"), (F.col("n") / (F.col("a") * F.col("b"))).cast("long")]
        dist = sum((F.abs(s - F.col("c")) for s in sides[1:]), F.abs(sides[0] - F.col("c")))
        order = F.struct(dist.alias("dist"), F.col("a").alias("a"), F.col("b").alias("b"))
    best = cand.groupBy("n").agg(F.min_by(F.array(*[s.cast("long") for s in sides]), order).alias("shape"))
    return base.join(best, on="n", how="left").select(
        "n", F.sort_array("shape", asc=False).alias("shape"))


def fold_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced 2-way and 3-way fold shape of every series length."""
    lengths = series_lengths(spark, folder)
    out = []
    for d in (2, 3):
        shp = balanced_shapes(lengths, d)
        out.append(lengths.join(shp, on="n", how="left").select(
            "series_code", F.lit(d).alias("d"), F.col("n").cast("long"), "shape",
            F.when(F.col("shape").isNull(), "no_shape").otherwise("ok").alias("status")))
    return out[0].unionByName(out[1])


def series_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every series folded into its balanced 3-way tensor, one row per cell with indices."""
    s = fx.series(fx.read_rates(spark, folder))
    lengths = s.groupBy("series_code").agg(F.count(F.lit(1)).alias("n"))
    shapes = lengths.join(balanced_shapes(lengths, 3), on="n").where(F.col("shape").isNotNull())
    j = s.join(shapes.select("series_code", "shape"), on="series_code")
    n1, n2 = F.col("shape")[1], F.col("shape")[2]
    idx = F.array((F.col("t") / (n1 * n2)).cast("long"), (F.floor(F.col("t") / n2) % n1).cast("long"),
                  (F.col("t") % n2).cast("long"))
    return j.select("series_code", "shape", F.col("t").alias("pos"), idx.alias("idx"), "value")


def fx_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Frobenius norm and length of every series (JVM-side aggregate)."""
    s = fx.series(fx.read_rates(spark, folder))
    return s.groupBy("series_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_cells"),
        F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"),
    ).select(F.lit("fx").alias("kind"), F.col("series_code").alias("id"), "n_cells", "norm")


def frobenius_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Norm and cell count of every image tensor and every exchange-rate series."""
    from tessera.plans.images import image_norms
    return image_norms(spark, folder).unionByName(fx_norms(spark, folder))


# ---------------------------------------------------------------------------
# Factorizations per series
# ---------------------------------------------------------------------------

FX_REPORT_SCHEMA = T.StructType([T.StructField("series_code", T.StringType())] + REPORT_FIELDS)


def _values(rec) -> np.ndarray:
    return np.asarray(rec["values"], dtype=np.float64)


def _compress(random: bool):
    def fn(rec):
        x = _values(rec)
        n = x.size
        if random:
            s2 = la.random_fold(n, 2, RANDOM_SEED, rec["series_code"])
            s3 = la.random_fold(n, 3, RANDOM_SEED, rec["series_code"])
        else:
            s2, s3 = la.balanced_fold(n, 2), la.balanced_fold(n, 3)
        for row in compress_three_ways(x, s2, s3):
            yield {"series_code": rec["series_code"], **row}
    return fn


def balanced_report(spark: SparkSession, folder: str) -> DataFrame:
    """SVD, HOSVD and TT of every series on its balanced folds at 5 % tolerance."""
    return per_tensor(series_arrays(spark, folder), _compress(False), FX_REPORT_SCHEMA)


def fx_compress_balanced(spark: SparkSession, folder: str) -> DataFrame:
    """``balanced_report``, stored by method."""
    return written(balanced_report(spark, folder), "fx_compression", "method")


def fx_compress_random(spark: SparkSession, folder: str) -> DataFrame:
    """The same on a seeded random valid fold per series."""
    return per_tensor(series_arrays(spark, folder), _compress(True), FX_REPORT_SCHEMA)


SPECTRUM_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("tail_rel", T.DoubleType()),
])


def _spectrum(rec):
    x = _values(rec)
    shape = la.balanced_fold(x.size, 2)
    if shape is None:
        return
    s = np.linalg.svd(x.reshape(shape), compute_uv=False)
    norm = float(np.linalg.norm(x))
    tail = la.tail_norms(s)
    for i in range(1, len(s) + 1):
        yield {"series_code": rec["series_code"], "i": i, "sigma": float(s[i - 1]),
               "tail_rel": float(tail[i] / norm) if norm > 0 else 0.0}


def fx_singular_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Singular values of each series' balanced matrix with the relative tail error."""
    return per_tensor(series_arrays(spark, folder), _spectrum, SPECTRUM_SCHEMA)


FACTOR_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("part", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.LongType())),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.DoubleType()),
])


def _svd_factors(rec):
    x = _values(rec)
    shape = la.balanced_fold(x.size, 2)
    if shape is None:
        return
    res = la.svd_compress(x.reshape(shape), EPS)
    u, s, vt = res["factors"]
    u, vt = orient(u, vt)
    for part, f in enumerate((u, s, vt)):
        for pos, v in enumerate(np.ravel(f)):
            yield {"series_code": rec["series_code"], "part": part, "shape": list(np.shape(f)),
                   "pos": pos, "value": float(v)}


def svd_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated SVD factors (U, s, Vt) of every series' balanced matrix at 5 %."""
    return written(per_tensor(series_arrays(spark, folder), _svd_factors, FACTOR_SCHEMA), "fx_factors")


RESTORED_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("method", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("restored", T.DoubleType()),
])


def _restore(batches):
    schema = pa.schema([("series_code", pa.string()), ("obs_date", pa.date32()), ("method", pa.string()),
                        ("value", pa.float64()), ("restored", pa.float64())])
    for batch in batches:
        for rec in batch.to_pylist():
            x = _values(rec)
            for method, d in (("svd", 2), ("hosvd", 3), ("tt", 3)):
                shape = la.balanced_fold(x.size, d)
                if shape is None:
                    restored = pa.nulls(x.size, pa.float64())
                elif method == "svd":
                    u, s, vt = la.svd_compress(x.reshape(shape), EPS)["factors"]
                    restored = pa.array(((u * s) @ vt).ravel())
                else:
                    compress = la.hosvd_compress if method == "hosvd" else la.tt_compress
                    restored = pa.array(compress(x.reshape(shape), eps=EPS)["approx"].ravel())
                yield pa.RecordBatch.from_arrays([
                    pa.array([rec["series_code"]] * x.size, pa.string()), pa.array(rec["days"], pa.date32()),
                    pa.array([method] * x.size, pa.string()), pa.array(x), restored,
                ], schema=schema)


def fx_reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    """Every series restored from its 5 % SVD, HOSVD and TT factors, beside its own values.

    ``restored`` is null where the length of a series has no fold.
    """
    return series_arrays(spark, folder).mapInArrow(_restore, RESTORED_SCHEMA)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("shapes", T.StringType()),
    T.StructField("headline", T.LongType()),
])


def _summary(rec):
    x = _values(rec)
    for method, d, compress in (("svd", 2, la.svd_compress), ("hosvd", 3, la.hosvd_compress), ("tt", 3, la.tt_compress)):
        shape = la.balanced_fold(x.size, d)
        row = {"series_code": rec["series_code"], "method": method, "shapes": None, "headline": None}
        if shape is not None:
            shapes = factor_shapes(method, compress(x.reshape(shape), eps=EPS))
            row |= {"shapes": shapes_label(shapes), "headline": headline_rank(shapes)}
        yield row


def factor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Factor shapes as text and a headline rank for each series and method; null without a fold."""
    return per_tensor(series_arrays(spark, folder), _summary, SUMMARY_SCHEMA)


ARCHIVE_LAG = 10
ARCHIVE_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("own", T.ArrayType(T.DoubleType())),
    T.StructField("copy", T.ArrayType(T.DoubleType())),
])


def _archived(rec):
    x = _values(rec)
    shape = la.balanced_fold(x.size, 2)
    copy = None
    if shape is not None:
        u, s, vt = la.svd_compress(x.reshape(shape), EPS)["factors"]
        copy = (u * s @ vt).ravel()
    yield {"series_code": rec["series_code"], "own": x, "copy": copy}


def fx_archive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of each series' lag model learned from the series and from its compressed copy.

    Both models are scored on the original values.
    """
    series = written(per_tensor(series_arrays(spark, folder), _archived, ARCHIVE_SCHEMA), "archived")
    cut = F.floor(F.lit(0.8) * F.size("own"))
    rest = F.expr("slice(own, int(floor(0.8D * size(own))) + 1, size(own))")

    def part(model: str, split: str, values: Column) -> Column:
        return F.struct(F.lit(model).alias("model"), F.lit(split).alias("split"), values.alias("values"))

    parts = F.array(part("own", "train", F.slice("own", F.lit(1), cut.cast("int"))), part("own", "val", rest),
                    part("copy", "train", F.slice("copy", F.lit(1), cut.cast("int"))), part("copy", "val", rest))
    rows = series.select("series_code", F.explode(parts).alias("p")).select(
        "series_code", "p.model", "p.split", F.posexplode("p.values").alias("t", "value"))
    fits = fit_split(lag_partials(rows, ["series_code", "model", "split"], [ARCHIVE_LAG], intercept=True), ["series_code", "model"], ["lstsq"])
    error = F.when((F.col("n_train") > 0) & (F.col("n_val") > 0), F.sqrt("val_sse"))
    own, copy = (fits.where(F.col("model") == m).select("series_code", "n_train", "n_val", error.alias(f"{m}_l2")) for m in ("own", "copy"))
    return (series.select("series_code").join(own, "series_code", "left").join(copy.select("series_code", "copy_l2"), "series_code", "left")
            .select("series_code", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_val", F.lit(0)).alias("n_val"), "own_l2", "copy_l2"))


FIXED_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("n_values", T.LongType()),
    T.StructField("n_left", T.LongType()),
    T.StructField("n_params", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("rel_error", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("status", T.StringType()),
])


def _fixed_rank(rec):
    x = _values(rec)
    sid = rec["series_code"]
    if x.size < 9:
        for method in ("tt", "tucker", "qtt"):
            yield {"series_code": sid, "method": method, "start": 0, "n_values": int(x.size), "status": "too_short"}
        return
    for start, levels in power_blocks(x.size, 3):
        n = 3 ** levels
        a = x[start:start + n]
        s3 = la.balanced_fold(n, 3)
        runs = (("tt", a.reshape(s3), lambda t: la.tt_compress(t, cap=FIXED_RANK)),
                ("tucker", a.reshape(s3), lambda t: la.hosvd_compress(t, cap=FIXED_RANK)),
                ("qtt", a.reshape([3] * levels or [1]), lambda t: la.tt_compress(t, cap=FIXED_RANK)))
        for method, t, fn in runs:
            res = fn(t)
            q = quality(t, res["approx"])
            yield {"series_code": sid, "method": method, "start": start, "n_values": n,
                   "n_left": int(x.size - start - n), "n_params": int(res["n_params"]), "ratio": n / res["n_params"],
                   "rel_error": q["rel_error"], "rmse": q["rmse"], "r2": q["r2"], "status": "ok"}


def fx_fixed_rank_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-3 TT, Tucker and base-3 quantized TT of each series: size and quality.

    A series is cut into consecutive blocks of 3^L values, the longest first, so
    that every value is in one; ``start`` is a block's first position and
    ``n_left`` counts the values after it.
    """
    return per_tensor(series_arrays(spark, folder), _fixed_rank, FIXED_SCHEMA)


QTT_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("levels", T.IntegerType()),
    T.StructField("ranks", T.ArrayType(T.IntegerType())),
    T.StructField("n_params", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("rel_error", T.DoubleType()),
    T.StructField("n_left", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _qtt(rec):
    x = _values(rec)
    sid = rec["series_code"]
    if x.size < 4:
        yield {"series_code": sid, "start": 0, "ranks": None, "n_left": int(x.size), "status": "too_short"}
        return
    for start, levels in power_blocks(x.size, 2):
        n = 2 ** levels
        res = la.tt_compress(x[start:start + n].reshape([2] * levels or [1]), eps=EPS)
        yield {"series_code": sid, "start": start, "levels": levels, "ranks": res["ranks"],
               "n_params": res["n_params"], "ratio": n / res["n_params"], "rel_error": res["rel_error"],
               "n_left": int(x.size - start - n), "status": "ok"}


def qtt_compress(spark: SparkSession, folder: str) -> DataFrame:
    """Each series folded into modes of size 2 and compressed by TT at 5 %.

    A series is cut into consecutive blocks of 2^L values, the longest first, so
    that every value is in one; ``start`` is a block's first position and
    ``n_left`` counts the values after it.
    """
    return per_tensor(series_arrays(spark, folder), _qtt, QTT_SCHEMA)


CP_SCHEMA = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("shape", T.ArrayType(T.LongType())),
    T.StructField("rank", T.IntegerType()),
    T.StructField("n_params", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("rel_error", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("sweeps", T.IntegerType()),
    T.StructField("status", T.StringType()),
])


def _cp(rec):
    x = _values(rec)
    s3 = la.balanced_fold(x.size, 3)
    sid = rec["series_code"]
    if s3 is None or x.size == 0:
        yield {"series_code": sid, "shape": None, "rank": CP_RANK, "n_params": None, "ratio": None,
               "rel_error": None, "rmse": None, "r2": None, "sweeps": None, "status": "no_shape"}
        return
    a = x.reshape(s3)
    res = la.cp_als(a, CP_RANK)
    q = quality(a, res["approx"])
    yield {"series_code": sid, "shape": list(s3), "rank": CP_RANK, "n_params": res["n_params"],
           "ratio": a.size / res["n_params"], "rel_error": q["rel_error"], "rmse": q["rmse"], "r2": q["r2"],
           "sweeps": res["sweeps"], "status": "ok" if res["converged"] else "not_converged"}


def cp_fixed_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-3 CP decomposition of each series folded three ways (balanced)."""
    return per_tensor(series_arrays(spark, folder), _cp, CP_SCHEMA)


def fx_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all publications into a new current table: per series and day the latest value."""
    path = results_folder(spark, f"fx_current-{uuid.uuid4().hex}")
    upsert.upsert(spark, path, fx.read_rates(spark, folder))
    return upsert.read_current(spark, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names)
# ---------------------------------------------------------------------------

LATEST_REVISION_SQL = """
SELECT series_code, obs_date, arg_max_null(value, published_at) AS value,
       max(published_at) AS published_at, CAST(count(DISTINCT published_at) AS INTEGER) AS versions
FROM fx_rates GROUP BY series_code, obs_date
"""

_FX_SERIES_SQL = """
WITH latest AS (
  SELECT series_code, obs_date, arg_max_null(value, published_at) AS value
  FROM fx_rates GROUP BY series_code, obs_date
), s AS (
  SELECT series_code, obs_date, value,
         row_number() OVER (PARTITION BY series_code ORDER BY obs_date) - 1 AS t
  FROM latest WHERE value IS NOT NULL AND NOT isnan(value)
), len AS (SELECT series_code, CAST(count_if(value IS NOT NULL AND NOT isnan(value)) AS BIGINT) AS n FROM latest GROUP BY series_code),
ns AS (SELECT DISTINCT n FROM len WHERE n > 0),
c2 AS (SELECT n, CAST(floor(pow(n, 1.0::DOUBLE / 2)) AS BIGINT) AS c FROM ns),
c3 AS (SELECT n, CAST(floor(pow(n, 1.0::DOUBLE / 3)) AS BIGINT) AS c FROM ns),
a2 AS (SELECT n, c, unnest(range(greatest(1, c - 10 * CAST(floor(sqrt(c)) AS BIGINT)),
                                 least(n, c + 10 * CAST(floor(sqrt(c)) AS BIGINT)) + 1)) AS a FROM c2),
k2 AS (SELECT n, a, n // a AS b, abs(a - c) + abs(n // a - c) AS dist FROM a2 WHERE n % a = 0),
b2 AS (SELECT n, list_reverse_sort([a, b]) AS shape,
              row_number() OVER (PARTITION BY n ORDER BY dist, a) AS rk FROM k2),
a3 AS (SELECT n, c, unnest(range(greatest(1, c - 10 * CAST(floor(sqrt(c)) AS BIGINT)),
                                 least(n, c + 10 * CAST(floor(sqrt(c)) AS BIGINT)) + 1)) AS a FROM c3),
ab3 AS (SELECT n, c, a, unnest(range(greatest(1, c - 10 * CAST(floor(sqrt(c)) AS BIGINT)),
                                     least(n, c + 10 * CAST(floor(sqrt(c)) AS BIGINT)) + 1)) AS b FROM a3),
k3 AS (SELECT n, a, b, n // (a * b) AS e, abs(a - c) + abs(b - c) + abs(n // (a * b) - c) AS dist
       FROM ab3 WHERE n % (a * b) = 0),
b3 AS (SELECT n, list_reverse_sort([a, b, e]) AS shape,
              row_number() OVER (PARTITION BY n ORDER BY dist, a, b) AS rk FROM k3)
"""

FOLD_SHAPES_SQL = _FX_SERIES_SQL + """
SELECT len.series_code, d.d, CAST(len.n AS BIGINT) AS n,
       CAST(CASE WHEN d.d = 2 THEN b2.shape ELSE b3.shape END AS BIGINT[]) AS shape,
       CASE WHEN (CASE WHEN d.d = 2 THEN b2.shape ELSE b3.shape END) IS NULL THEN 'no_shape' ELSE 'ok' END AS status
FROM len CROSS JOIN (VALUES (2), (3)) d(d)
LEFT JOIN b2 ON b2.n = len.n AND b2.rk = 1
LEFT JOIN b3 ON b3.n = len.n AND b3.rk = 1
"""

THREE_WAY_CELLS_SQL = _FX_SERIES_SQL + """
SELECT s.series_code, CAST(b3.shape AS BIGINT[]) AS shape, CAST(s.t AS BIGINT) AS pos,
       CAST([s.t // (b3.shape[2] * b3.shape[3]), (s.t // b3.shape[3]) % b3.shape[2], s.t % b3.shape[3]]
            AS BIGINT[]) AS idx,
       s.value
FROM s JOIN len ON s.series_code = len.series_code
JOIN b3 ON b3.n = len.n AND b3.rk = 1
"""

"""Compression and tensor jobs over a folder of decoded images.

Every decodable image is one tensor of shape height x width x 3 (bytes in
stored BGR order).  Each job spreads the image rows over the cores and runs
its NumPy routine per image inside ``mapInPandas``; images never shuffle
pixel by pixel.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import linalg as la
from tessera.operators.tensors import (EPS, REPORT_FIELDS, compress_three_ways, per_tensor,
                                       quality)
from tessera.session import written
from tessera.sources import images as img

RANDOM_SEED = 7
GREY_WEIGHTS = (0.114, 0.587, 0.299)  # channel 0, 1, 2 = stored B, G, R
SELECT_EPS = (0.01, 0.05, 0.1, 0.2)
APPROX_RANKS = (1, 5, 20)
TT_CAPS = (10, 35, 60, 85)
TUCKER_CAPS = (3, 10, 30)
CP_RANK = 5


def _tensors(spark: SparkSession, folder: str) -> DataFrame:
    return img.spread(img.decodable(img.read_images(spark, folder)), "origin")


def _tensor(rec) -> np.ndarray:
    return img.to_tensor(rec["height"], rec["width"], rec["nChannels"], rec["data"]).astype(np.float64)


def image_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Pixel table of every decodable file (three channels, bytes 0..255), stored beside the list of the others."""
    written(rejected_files(spark, folder), "image_rejects")
    return written(img.pixels(img.read_images(spark, folder)), "pixels")


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Image files that could not be decoded, listed with their origin."""
    return img.rejected(img.read_images(spark, folder))


def mode_product(spark: SparkSession, folder: str) -> DataFrame:
    """Channel-mode contraction with the grey weighting: one grey value per pixel."""
    trip = img.pixel_triples(img.read_images(spark, folder))
    w0, w1, w2 = GREY_WEIGHTS
    grey = F.col("c0") * F.lit(w0) + F.col("c1") * F.lit(w1) + F.col("c2") * F.lit(w2)
    return trip.select("origin", "row", "col", grey.alias("grey"))


# ---------------------------------------------------------------------------
# Layout jobs
# ---------------------------------------------------------------------------

CELLS_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("shape", T.ArrayType(T.LongType())),
    T.StructField("pos", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

_CELLS_ARROW = pa.schema([
    pa.field("origin", pa.string()), pa.field("shape", pa.list_(pa.int64())),
    pa.field("pos", pa.int64()), pa.field("value", pa.float64()),
])


def _channel_first(batches):
    for batch in batches:
        d = batch.to_pydict()
        for origin, h, w, c, data in zip(d["origin"], d["height"], d["width"], d["nChannels"], d["data"]):
            a = img.to_tensor(h, w, c, data)
            t = np.transpose(a, (2, 0, 1)).astype(np.float64) / 256.0
            n = t.size
            yield pa.RecordBatch.from_arrays([
                pa.array([origin] * n, pa.string()),
                pa.array([[3, int(h), int(w)]] * n, pa.list_(pa.int64())),
                pa.array(np.arange(n, dtype=np.int64)),
                pa.array(t.ravel()),
            ], schema=_CELLS_ARROW)


def channel_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every image as a channel x height x width tensor of byte/256 values."""
    return img.decodable(img.read_images(spark, folder)).mapInArrow(_channel_first, CELLS_SCHEMA)


UNFOLD_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("i", T.LongType()),
    T.StructField("vec", T.ArrayType(T.DoubleType())),
])


def _unfold_rows(rec):
    a = _tensor(rec)
    for k in range(3):
        m = la.unfold(a, k)
        for i in range(m.shape[0]):
            yield {"origin": rec["origin"], "mode": k, "i": i, "vec": m[i].tolist()}


def unfold(spark: SparkSession, folder: str) -> DataFrame:
    """Mode-k unfoldings (axes 0 and k swapped), one fibre per row."""
    return per_tensor(_tensors(spark, folder), _unfold_rows, UNFOLD_SCHEMA)


NORM_FIELDS = [
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("n_cells", T.LongType()),
    T.StructField("norm", T.DoubleType()),
]


def image_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Frobenius norm and cell count of every image, from its channel sums."""
    trip = img.pixel_triples(img.read_images(spark, folder))
    sq = F.col("c0") * F.col("c0") + F.col("c1") * F.col("c1") + F.col("c2") * F.col("c2")
    return trip.groupBy("origin").agg(
        (F.count(F.lit(1)) * 3).cast("long").alias("n_cells"),
        F.sqrt(F.sum(sq.cast("double"))).alias("norm"),
    ).select(F.lit("image").alias("kind"), F.col("origin").alias("id"), "n_cells", "norm")


# ---------------------------------------------------------------------------
# Spectra and rank choice
# ---------------------------------------------------------------------------

SPECTRA_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("i", T.IntegerType()),
    T.StructField("sigma", T.DoubleType()),
])


def _spectra(rec):
    a = _tensor(rec)
    for k in range(3):
        s = np.linalg.svd(la.unfold(a, k), compute_uv=False)
        for i, v in enumerate(s, start=1):
            yield {"origin": rec["origin"], "mode": k, "i": i, "sigma": float(v)}


def image_mode_spectra(spark: SparkSession, folder: str) -> DataFrame:
    """Singular values of each mode unfolding of every image tensor."""
    return per_tensor(_tensors(spark, folder), _spectra, SPECTRA_SCHEMA)


def _native_matrix(rec) -> np.ndarray:
    a = _tensor(rec)
    return a.reshape(a.shape[0], -1)


SELECT_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("eps", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("rel_error", T.DoubleType()),
])


def _select(rec):
    m = _native_matrix(rec)
    s = np.linalg.svd(m, compute_uv=False)
    norm = float(np.linalg.norm(m))
    tail = la.tail_norms(s)
    for eps in SELECT_EPS:
        if norm == 0.0:
            yield {"origin": rec["origin"], "eps": eps, "rank": 1, "rel_error": 0.0}
            continue
        r = la.smallest_rank(s, eps * norm)
        yield {"origin": rec["origin"], "eps": eps, "rank": r, "rel_error": float(tail[r] / norm)}


def select_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest truncation rank of each native image matrix for several tolerances."""
    return per_tensor(_tensors(spark, folder), _select, SELECT_SCHEMA)


APPROX_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("abs_error", T.DoubleType()),
    T.StructField("rel_error", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])


def _approx(rec):
    m = _native_matrix(rec)
    u, s, vt = np.linalg.svd(m, full_matrices=False)
    for r in APPROX_RANKS:
        k = min(r, len(s))
        b = (u[:, :k] * s[:k]) @ vt[:k]
        q = quality(m, b)
        yield {"origin": rec["origin"], "r": r, "abs_error": q["abs_error"], "rel_error": q["rel_error"],
               "rmse": q["rmse"], "r2": q["r2"]}


def approx_error(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute and relative error, RMSE and R^2 of rank-1, 5 and 20 approximations."""
    return per_tensor(_tensors(spark, folder), _approx, APPROX_SCHEMA)


# ---------------------------------------------------------------------------
# Compression reports
# ---------------------------------------------------------------------------

IMAGE_REPORT_SCHEMA = T.StructType(
    [T.StructField("origin", T.StringType()), T.StructField("shape_mode", T.StringType())] + REPORT_FIELDS)


def _compress_modes(rec, modes=("native", "balanced", "random")):
    a = _tensor(rec)
    h, w, _ = a.shape
    x = a.ravel()
    n = x.size
    for mode in modes:
        if mode == "native":
            s2, s3 = (h, 3 * w), (h, w, 3)
        elif mode == "balanced":
            s2, s3 = la.balanced_fold(n, 2), la.balanced_fold(n, 3)
        else:
            s2 = la.random_fold(n, 2, RANDOM_SEED, rec["origin"])
            s3 = la.random_fold(n, 3, RANDOM_SEED, rec["origin"])
        for row in compress_three_ways(x, s2, s3):
            yield {"origin": rec["origin"], "shape_mode": mode, **row}


def shape_reports(spark: SparkSession, folder: str) -> DataFrame:
    """SVD, HOSVD and TT of every image in native, balanced and random shapes at 5 %."""
    return per_tensor(_tensors(spark, folder), _compress_modes, IMAGE_REPORT_SCHEMA)


def image_compress(spark: SparkSession, folder: str) -> DataFrame:
    """``shape_reports``, stored by method and shape mode."""
    return written(shape_reports(spark, folder), "image_compression", "method", "shape_mode")


def native_reports(spark: SparkSession, folder: str) -> DataFrame:
    return per_tensor(_tensors(spark, folder), lambda rec: _compress_modes(rec, ("native",)),
                      IMAGE_REPORT_SCHEMA)


def compression_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Cells over stored numbers of each native-shape method, as a float and truncated."""
    rep = native_reports(spark, folder)
    return rep.select("origin", "method", "n_cells", "n_params", "ratio",
                      F.floor(F.col("n_cells") / F.col("n_params")).cast("long").alias("ratio_int"))


RECON_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("pixel", T.IntegerType()),
])

_RECON_ARROW = pa.schema([
    pa.field("origin", pa.string()), pa.field("row", pa.int32()), pa.field("col", pa.int32()),
    pa.field("channel", pa.int32()), pa.field("value", pa.float64()), pa.field("pixel", pa.int32()),
])


def _reconstruct(batches):
    for batch in batches:
        d = batch.to_pydict()
        for origin, h, w, c, data in zip(d["origin"], d["height"], d["width"], d["nChannels"], d["data"]):
            a = img.to_tensor(h, w, c, data).astype(np.float64)
            m = a.reshape(a.shape[0], -1)
            res = la.svd_compress(m, EPS)
            u, s, vt = res["factors"]
            b = ((u * s) @ vt).reshape(a.shape)
            r, cc, ch = np.indices(a.shape, dtype=np.int32)
            pixel = np.floor(np.clip(b, 0.0, 255.0)).astype(np.int32)
            n = b.size
            yield pa.RecordBatch.from_arrays([
                pa.array([origin] * n, pa.string()), pa.array(r.ravel()), pa.array(cc.ravel()),
                pa.array(ch.ravel()), pa.array(b.ravel()), pa.array(pixel.ravel()),
            ], schema=_RECON_ARROW)


def image_reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    """Every image rebuilt from its 5 % truncated SVD (native shape), clipped pixels."""
    return written(_tensors(spark, folder).mapInArrow(_reconstruct, RECON_SCHEMA), "restored_images")


RESTORED_SCHEMA = T.StructType([RECON_SCHEMA["origin"], T.StructField("method", T.StringType()), *RECON_SCHEMA.fields[1:]])


def whole_pixels(values: np.ndarray) -> np.ndarray:
    """Values clipped to 0..255 and truncated; one within 1e-6 of a whole number counts as that number."""
    v = np.clip(values, 0.0, 255.0)
    near = np.rint(v)
    return np.where(np.abs(v - near) < 1e-6, near, np.floor(v)).astype(np.int32)


def _restore(batches):
    schema = pa.schema([_RECON_ARROW.field("origin"), pa.field("method", pa.string()), *list(_RECON_ARROW)[1:]])
    for batch in batches:
        for rec in batch.to_pylist():
            a = _tensor(rec)
            r, c, ch = (pa.array(i.ravel()) for i in np.indices(a.shape, dtype=np.int32))
            for method, compress in (("tt", la.tt_compress), ("hosvd", la.hosvd_compress)):
                b = compress(a, eps=EPS)["approx"].ravel()
                yield pa.RecordBatch.from_arrays([
                    pa.array([rec["origin"]] * b.size, pa.string()), pa.array([method] * b.size, pa.string()),
                    r, c, ch, pa.array(b), pa.array(whole_pixels(b)),
                ], schema=schema)


def image_reconstruct_tt(spark: SparkSession, folder: str) -> DataFrame:
    """Every image rebuilt from its 5 % tensor-train and HOSVD factors, clipped pixels."""
    return written(_tensors(spark, folder).mapInArrow(_restore, RESTORED_SCHEMA), "restored_images")


SWEEP_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("rank_cap", T.IntegerType()),
    T.StructField("ranks", T.ArrayType(T.IntegerType())),
    T.StructField("n_params", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("rel_error", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])


def _tt_sweep(rec):
    a = np.transpose(_tensor(rec), (2, 0, 1)) / 256.0
    for cap in TT_CAPS:
        res = la.tt_compress(a, cap=cap)
        q = quality(a, res["approx"])
        yield {"origin": rec["origin"], "rank_cap": cap, "ranks": res["ranks"], "n_params": res["n_params"],
               "ratio": a.size / res["n_params"], "rel_error": q["rel_error"], "rmse": q["rmse"], "r2": q["r2"]}


def image_tt_rank_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """TT of each scaled channel-first image at rank caps 10, 35, 60 and 85."""
    return per_tensor(_tensors(spark, folder), _tt_sweep, SWEEP_SCHEMA)


TUCKER_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("cap", T.IntegerType()),
    T.StructField("ranks", T.ArrayType(T.IntegerType())),
    T.StructField("n_params", T.LongType()),
    T.StructField("rel_error", T.DoubleType()),
])


def _tucker(rec):
    a = _tensor(rec)
    for cap in TUCKER_CAPS:
        res = la.hosvd_compress(a, cap=cap)
        yield {"origin": rec["origin"], "cap": cap, "ranks": res["ranks"], "n_params": res["n_params"],
               "rel_error": res["rel_error"]}


def tucker_fixed_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated HOSVD (Tucker) of every image with mode ranks capped at 3, 10 and 30."""
    return per_tensor(_tensors(spark, folder), _tucker, TUCKER_SCHEMA)


CORES_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("core", T.IntegerType()),
    T.StructField("shape", T.ArrayType(T.LongType())),
    T.StructField("ranks", T.ArrayType(T.IntegerType())),
    T.StructField("n_params", T.LongType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def _cores(rec):
    res = la.tt_compress(_tensor(rec), eps=EPS)
    for k, g in enumerate(res["factors"]):
        yield {"origin": rec["origin"], "core": k, "shape": list(g.shape), "ranks": res["ranks"],
               "n_params": res["n_params"], "values": g.ravel().tolist()}


def tt_cores(spark: SparkSession, folder: str) -> DataFrame:
    """TT cores of every image at 5 % tolerance as a factor table."""
    return per_tensor(_tensors(spark, folder), _cores, CORES_SCHEMA)


HOSVD_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("r", T.IntegerType()),
    T.StructField("ranks", T.ArrayType(T.IntegerType())),
    T.StructField("n_params", T.LongType()),
    T.StructField("rel_error", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])


def _hosvd_ranks(rec):
    a = _tensor(rec)
    norm = float(np.linalg.norm(a))
    budget = EPS * norm / math.sqrt(a.ndim - 1)
    for row in la.hosvd_sweep(a):
        chosen = row["error"] < budget or norm == 0.0
        yield {"origin": rec["origin"], "r": row["r"], "ranks": row["ranks"], "n_params": row["n_params"],
               "rel_error": row["error"] / norm if norm > 0 else 0.0, "chosen": chosen}
        if chosen:
            break


def hosvd_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """HOSVD error of every image at each shared rank up to the one chosen at 5 %."""
    return per_tensor(_tensors(spark, folder), _hosvd_ranks, HOSVD_SCHEMA)


CP_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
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
    a = _tensor(rec)
    res = la.cp_als(a, CP_RANK)
    q = quality(a, res["approx"])
    yield {"origin": rec["origin"], "rank": CP_RANK, "n_params": res["n_params"],
           "ratio": a.size / res["n_params"], "rel_error": q["rel_error"], "rmse": q["rmse"],
           "r2": q["r2"], "sweeps": res["sweeps"], "status": "ok" if res["converged"] else "not_converged"}


def image_cp_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-5 CP decomposition of every image tensor by alternating least squares."""
    return per_tensor(_tensors(spark, folder), _cp, CP_SCHEMA)

"""Per-tensor operators: run a NumPy routine on every tensor of a table.

A tensor here is one row of a DataFrame that carries a bounded block of
values (one image, one series).  ``per_tensor`` maps each row to
output rows inside ``mapInPandas``, so the work is spread over tasks and
never gathers more than one tensor in a Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.functions import linalg as la

EPS = 0.05
# Output leaves the worker once a tensor brings it to this many rows.
OUTPUT_ROWS = 1000


def per_tensor(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType) -> DataFrame:
    """Apply ``fn`` to every row (as a dict); each call yields output rows."""
    names = schema.fieldNames()

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                out.extend(fn(rec))
                if len(out) >= OUTPUT_ROWS:
                    yield pd.DataFrame(out, columns=names)
                    out = []
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


REPORT_FIELDS = [
    T.StructField("method", T.StringType()),
    T.StructField("shape", T.ArrayType(T.LongType())),
    T.StructField("ranks", T.ArrayType(T.IntegerType())),
    T.StructField("n_cells", T.LongType()),
    T.StructField("n_params", T.LongType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("rel_error", T.DoubleType()),
    T.StructField("status", T.StringType()),
]


def compress_three_ways(x: np.ndarray, shape2, shape3, eps: float = EPS) -> list[dict]:
    """Truncated SVD on the 2-way fold; HOSVD and TT on the 3-way fold.

    Ranks are the smallest meeting each budget strictly (SVD: eps*||A||;
    HOSVD total and every TT step: eps*||A||/sqrt(2)).
    """
    n = int(x.size)
    rows = []
    for method, shape in (("svd", shape2), ("hosvd", shape3), ("tt", shape3)):
        if shape is None:
            rows.append({"method": method, "shape": None, "ranks": None, "n_cells": n, "n_params": None,
                         "ratio": None, "rel_error": None, "status": "no_shape"})
            continue
        a = x.reshape(tuple(int(s) for s in shape))
        if method == "svd":
            res = la.svd_compress(a, eps)
        elif method == "hosvd":
            res = la.hosvd_compress(a, eps=eps)
        else:
            res = la.tt_compress(a, eps=eps)
        rows.append({"method": method, "shape": [int(s) for s in shape], "ranks": [int(r) for r in res["ranks"]],
                     "n_cells": n, "n_params": int(res["n_params"]),
                     "ratio": n / res["n_params"], "rel_error": float(res["rel_error"]), "status": "ok"})
    return rows


def factor_shapes(method: str, res: dict) -> list[tuple]:
    """Shapes of the stored factors, in order."""
    return [tuple(int(s) for s in np.shape(f)) for f in res["factors"]]


def shapes_label(shapes: list[tuple]) -> str:
    return ", ".join(" x ".join(str(s) for s in shp) for shp in shapes)


def headline_rank(shapes: list[tuple]) -> int:
    return int(max(min(shp) for shp in shapes))


def orient(u: np.ndarray, vt: np.ndarray):
    """Flip each singular pair so that the largest-magnitude entry of u is positive."""
    u = u.copy()
    vt = vt.copy()
    for j in range(u.shape[1]):
        k = int(np.argmax(np.abs(u[:, j])))
        if u[k, j] < 0:
            u[:, j] *= -1
            vt[j] *= -1
    return u, vt


def quality(a: np.ndarray, b: np.ndarray) -> dict:
    q = la.fit_quality(a, b)
    return {"rel_error": q["rel_error"], "rmse": q["rmse"], "r2": q["r2"], "abs_error": q["abs_error"]}


def power_blocks(n: int, base: int) -> list[tuple[int, int]]:
    """Cut 0..n-1 into consecutive blocks of base**L positions, the longest first, as (start, L)."""
    blocks, start = [], 0
    while start < n:
        levels = 0
        while base ** (levels + 1) <= n - start:
            levels += 1
        blocks.append((start, levels))
        start += base ** levels
    return blocks

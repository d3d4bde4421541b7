"""Spark operators against plain single-window or NumPy versions of the same step."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions import linalg as la
from tessera.operators.fit import fit_and_score, lag_partials, tree_merged, triangles
from tessera.operators.forecast import recursive_path
from tessera.operators.lags import design_rows, lag_columns, sweep_design
from tessera.operators.positions import dense_positions, numeric_bucket, split_at
from tessera.plans.daily import backtest_cuts
from tessera.plans.fx import balanced_shapes


def keyed_frame(spark, n_keys=3, n=200, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for k in range(n_keys):
        order = rng.permutation(n * 3)[:n]
        for o in order:
            v = None if rng.random() < 0.03 else float(rng.normal())
            rows.append((f"k{k}", int(o), v))
    return spark.createDataFrame(rows, "key string, o long, value double").repartition(5)


def test_dense_positions_match_row_number(spark):
    df = keyed_frame(spark)
    got = dense_positions(df, ["key"], ["o"], numeric_bucket("o", 37))
    ref = df.withColumn("t_ref", F.row_number().over(Window.partitionBy("key").orderBy("o")) - 1)
    j = got.join(ref, ["key", "o"])
    assert j.count() == df.count()
    assert j.where(F.col("t") != F.col("t_ref")).count() == 0


def test_block_lags_equal_plain_window(spark):
    df = dense_positions(keyed_frame(spark), ["key"], ["o"], numeric_bucket("o", 50))
    got = lag_columns(df, ["key"], 5, block=7)
    w = Window.partitionBy("key").orderBy("t")
    ref = df.select("key", "t", *[F.lag("value", k).over(w).alias(f"r{k}") for k in range(1, 6)])
    j = got.join(ref, ["key", "t"])
    assert j.count() == df.count()
    for k in range(1, 6):
        assert j.where(~F.col(f"_lag{k}").eqNullSafe(F.col(f"r{k}"))).count() == 0


def test_lag_matrix_small_case(spark):
    df = spark.createDataFrame([("a", t, float(t + 1)) for t in range(5)], "key string, t long, value double")
    rows = design_rows(df, ["key"], 2, intercept=False).orderBy("t").collect()
    assert [r.x for r in rows] == [[2.0, 1.0], [3.0, 2.0], [4.0, 3.0]]
    assert [r.y for r in rows] == [3.0, 4.0, 5.0]


def test_sweep_design_keeps_rows_valid_per_lag(spark):
    df = spark.createDataFrame([("a", t, float(t)) for t in range(8)], "key string, t long, value double")
    d = sweep_design(df, ["key"], (2, 5), intercept=True)
    counts = {r["lags"]: r["count"] for r in d.groupBy("lags").count().collect()}
    assert counts == {2: 6, 5: 3}


def test_tsqr_fit_matches_numpy(spark):
    rng = np.random.default_rng(11)
    rows = []
    truth = {}
    for k in range(4):
        w = rng.normal(size=3)
        truth[k] = w
        for i in range(400):
            x = [1.0, float(rng.normal()), float(rng.normal())]
            rows.append((k, x, float(np.dot(w, x) + 0.1 * rng.normal())))
    df = spark.createDataFrame(rows, "key int, x array<double>, y double").repartition(7)
    fits = fit_and_score(triangles(df, ["key"]), None, ["key"], la.SOLVERS).collect()
    for r in fits:
        xs = np.array([x for k, x, _ in rows if k == r.key])
        ys = np.array([y for k, _, y in rows if k == r.key])
        np.testing.assert_allclose(r.coef, np.linalg.lstsq(xs, ys, rcond=None)[0], rtol=1e-8, atol=1e-10)
        assert r.n_train == 400


def test_split_at_boundary_day(spark):
    start = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(start + dt.timedelta(hours=h),) for h in range(72)], "ts timestamp_ntz")
    for overlap, want in ((False, {"train": 24, "val": 48}), (True, {"train": 48, "val": 48})):
        got = {r["split"]: r["count"] for r in split_at(df, "ts", "2024-01-02", overlap).groupBy("split").count().collect()}
        assert got == want


def test_recursive_forecast_known_answer(spark):
    df = spark.createDataFrame([([1.0, 2.0], [85.0, 43.0])], "coef array<double>, state array<double>")
    path = df.select(recursive_path(F.col("coef"), F.col("state"), 3, 2, intercept=False).alias("p")).first().p
    assert path == [171.0, 341.0, 683.0]


def test_backtest_cut_sizes():
    assert [100 - c for c in backtest_cuts(100, splits=4)] == [24, 48, 72]


def test_spark_fold_equals_numpy(spark):
    ns = list(range(1, 400)) + [997, 1000, 4096, 6339, 6561, 7197, 10000, 10332]
    lengths = spark.createDataFrame([(n,) for n in ns], "n long")
    for d in (2, 3):
        got = {r.n: (tuple(r.shape) if r.shape else None) for r in balanced_shapes(lengths, d).collect()}
        for n in ns:
            assert got[n] == la.balanced_fold(n, d), (n, d)


def _merged_by(rows, key_cols):
    """Merge partial summaries per key in NumPy: {key: (n, R^T R, column sums)}."""
    out = {}
    for r in rows:
        k = tuple(r[c] for c in key_cols)
        q = r["q"]
        rr = np.asarray(r["r"]).reshape(q, q)
        n, g, s = out.get(k, (0, np.zeros((q, q)), np.zeros(q)))
        out[k] = (n + r["n"], g + rr.T @ rr, s + np.asarray(r["s"]))
    return out


@pytest.mark.parametrize("intercept,block,chunk", [(True, 16, 4096), (False, 16, 4096), (True, 1 << 18, 7)])
def test_lag_partials_equal_window_design(spark, intercept, block, chunk):
    df = dense_positions(keyed_frame(spark, n=300, seed=3), ["key"], ["o"], numeric_bucket("o", 50))
    lags = (2, 5, 9)
    partials = lag_partials(df, ["key"], lags, intercept, block=block, chunk=chunk)
    got = _merged_by([r.asDict() for r in partials.collect()], ["key", "lags"])
    want = {}
    for p in lags:
        d = design_rows(df, ["key"], p, intercept).collect()
        for key in {r.key for r in d}:
            m = np.array([list(r.x) + [r.y] for r in d if r.key == key])
            want[(key, p)] = (len(m), m.T @ m, m.sum(axis=0))
    assert set(got) == set(want)
    for k, (n, g, s) in want.items():
        assert got[k][0] == n
        np.testing.assert_allclose(got[k][1], g, rtol=1e-9, atol=1e-9)
        np.testing.assert_allclose(got[k][2], s, rtol=1e-9, atol=1e-9)


def test_lag_partials_tag_splits_rows(spark):
    df = spark.createDataFrame([("a", t, float((t * 7) % 11)) for t in range(40)], "key string, t long, value double")
    tagged = lag_partials(df, ["key"], [3], False, block=8, tag=("seg", lambda t, row: (t >= 20).astype(np.int64)))
    got = _merged_by([r.asDict() for r in tagged.collect()], ["seg"])
    assert got[(0,)][0] == 17 and got[(1,)][0] == 20


def test_tree_merge_bounds_summaries_per_key(spark):
    rng = np.random.default_rng(5)
    rows, want = [], {}
    for key, blocks in (("hot", 40), ("cold", 1), ("mid", 5)):
        grams = []
        for b in range(blocks):
            m = rng.normal(size=(7, 3))
            rows.append((key, b, 7, 3, la.qr_triangle(m).ravel().tolist(), m.sum(axis=0).tolist()))
            grams.append(m.T @ m)
        want[key] = (7 * blocks, sum(grams))
    schema = "key string, block long, n long, q int, r array<double>, s array<double>"
    parts = spark.createDataFrame(rows, schema).repartition(3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        got = tree_merged(parts, ["key"], "block", fanout=2, levels=3).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    by_key = {}
    for r in got:
        by_key.setdefault(r.key, []).append(r)
    assert len(by_key["hot"]) == 5 and len(by_key["mid"]) == 1 and len(by_key["cold"]) == 1
    for key, (n, gram) in want.items():
        assert sum(r.n for r in by_key[key]) == n
        g = sum(np.asarray(r.r).reshape(3, 3).T @ np.asarray(r.r).reshape(3, 3) for r in by_key[key])
        np.testing.assert_allclose(g, gram, rtol=1e-10, atol=1e-10)

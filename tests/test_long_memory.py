"""Autocovariances, Levinson's recursion and the long-memory forecast against NumPy."""

import os

import numpy as np
import pandas as pd
import pytest

from tessera.functions import linalg as la
from tessera.operators.autocovariance import autocovariances
from tessera.plans import fx, zones


def covariances(v, order):
    u = v - v.mean()
    return np.array([u[k:] @ u[:len(u) - k] for k in range(min(order + 1, len(u)))] + [0.0] * (order + 1 - len(u))) / len(u)


def dense(c, order):
    i = np.arange(order)
    return np.linalg.solve(c[np.abs(i[:, None] - i)], c[1:order + 1])


@pytest.mark.parametrize("order", [1, 10, 2000])
def test_recursion_equals_the_dense_solve(order):
    v = np.random.default_rng(order).poisson(5 + 4 * np.sin(np.arange(9000) / 20)).astype(float)
    c = covariances(v, order)
    np.testing.assert_allclose(la.levinson(c, order), dense(c, order), atol=1e-9)


def test_autocovariances_in_blocks(spark):
    rng = np.random.default_rng(3)
    n, order = 1000, 40
    values = {1: rng.poisson(1, n).astype(float), 2: np.full(n, 0.1), 3: np.zeros(n), 4: np.r_[7.0, np.zeros(n - 1)]}
    rows = [(k, t, float(x)) for k, v in values.items() for t, x in enumerate(v) if x or t == 0]
    got = autocovariances(spark.createDataFrame(rows, "id long, t long, v double"), "id", n, order, block=64).toPandas()
    for k, v in values.items():
        c = got[got.id == k].sort_values("lag").c.to_numpy()
        np.testing.assert_allclose(c, covariances(v, order) if k != 2 else np.zeros(order + 1), atol=1e-10)
    assert (got[got.id.isin([2, 3])].c == 0).all()


def test_zone_forecast(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    df = pd.read_parquet(os.path.join(folder, "taxi_counts.parquet")).drop_duplicates(["zone_id", "feed_id", "datetime"])
    df["ts"] = pd.to_datetime(df["datetime"], format="%Y-%m-%d %H:%M:%S", errors="coerce").dt.floor("10min")
    df = df.dropna(subset=["ts"])
    every = pd.date_range(df.ts.min(), df.ts.max(), freq="10min")
    got = zones.zone_long_memory_forecast(spark, folder).toPandas()
    assert len(got) == 144 * df.zone_id.nunique()
    for zone, rows in df.groupby("zone_id"):
        v = rows.groupby("ts").num_orders.sum().reindex(every).fillna(0).to_numpy(dtype=float)
        a, u = dense(covariances(v, 2016), 2016), list(v - v.mean())
        for _ in range(144):
            u.append(float(a @ np.array(u[-2016:])[::-1]))
        mine = got[got.zone_id == zone].sort_values("ts")
        assert mine.ts.iloc[0] == every[-1] + pd.Timedelta("10min")
        np.testing.assert_allclose(mine.forecast, v.mean() + np.array(u[-144:]), rtol=1e-6, atol=1e-6)


def test_archive_forecast(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    df = pd.read_parquet(os.path.join(folder, "fx_rates.parquet")).sort_values("published_at").drop_duplicates(["series_code", "obs_date"], keep="last")
    got = {r.series_code: r for r in fx.fx_archive_forecast(spark, folder).collect()}
    assert set(got) == set(df.series_code)

    def design(v):
        rows = np.array([[1.0, *v[t - 10:t][::-1], v[t]] for t in range(10, len(v))]).reshape(-1, 12)
        return rows[:, :-1], rows[:, -1]

    for code, rows in df.groupby("series_code"):
        v = rows.sort_values("obs_date")["value"].dropna().to_numpy()
        cut, shape = int(0.8 * len(v)), la.balanced_fold(len(v), 2)
        x, y = design(v[cut:])
        assert (got[code].n_train, got[code].n_val) == (max(cut - 10, 0), len(y))
        copy = None if shape is None else la.svd_compress(v.reshape(shape), 0.05)["factors"]
        for name, w in (("own_l2", v), ("copy_l2", None if copy is None else (copy[0] * copy[1] @ copy[2]).ravel())):
            if w is None or not len(y) or cut <= 10:
                assert got[code][name] is None
                continue
            coef = np.linalg.lstsq(*design(w[:cut]), rcond=None)[0]
            assert got[code][name] == pytest.approx(np.linalg.norm(y - x @ coef), rel=1e-5)


def test_factor_summary_has_every_series_and_method():
    rows = {r["method"]: r for r in fx._summary({"series_code": "A", "values": np.arange(8467.0) + 1})}
    assert set(rows) == {"svd", "hosvd", "tt"}
    assert rows["svd"]["shapes"] is None and rows["svd"]["headline"] is None
    assert rows["tt"]["shapes"] and rows["hosvd"]["headline"] >= 1
    assert len(list(fx._summary({"series_code": "B", "values": np.array([])}))) == 3

"""Exchange-rate, panel and river-flow jobs against direct NumPy and pandas work."""

import math
import os
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tessera.plans import daily, fx, reports, taxi
from tessera.sources.tables import FX_RATES


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def rates(spark, tmp_path_factory):
    """Made-up rates: 10,500 values, 13 values, 5 values and none."""
    path = str(tmp_path_factory.mktemp("rates"))
    rng = np.random.default_rng(3)
    series = {"LONG": 100 + rng.normal(size=10_500).cumsum(), "SHORT": 5 + rng.normal(size=13), "TINY": np.arange(1.0, 6.0)}
    rows = [(code, date.fromordinal(700_000 + i), float(v), datetime(2025, 1, 1)) for code, x in series.items() for i, v in enumerate(x)]
    rows += [("EMPTY", date(2020, 1, k), None, datetime(2025, 1, 1)) for k in (1, 2)]
    spark.createDataFrame(rows, FX_RATES).write.parquet(f"{path}/fx_rates.parquet")
    return path, series | {"EMPTY": np.array([])}


def test_quantized_folds_cover_whole_series(spark, rates):
    path, series = rates
    for job, base, least in ((fx.qtt_compress, 2, 4), (fx.fx_fixed_rank_compare, 3, 9)):
        got = job(spark, path).toPandas()
        assert set(got.series_code) == set(series)
        if "method" in got:
            got = got[got.method == "qtt"]
        else:
            got["n_values"] = base ** got.levels
        for code, g in got.groupby("series_code"):
            g = g.sort_values("start")
            if len(series[code]) < least:
                assert list(g.status) == ["too_short"]
                continue
            assert g.n_values.sum() == len(series[code])
            assert list(g.start) == [0, *np.cumsum(g.n_values)[:-1]]
            assert list(g.n_left) == list(len(series[code]) - np.cumsum(g.n_values))
            if base == 2:
                assert (g.rel_error < 0.05).all()
    short = fx.qtt_compress(spark, path).where("series_code = 'SHORT' and start = 0").first()
    x = series["SHORT"][:8]
    # first step of the train: the smallest rank of the 2 x 4 matrix within the budget
    s = np.linalg.svd(x.reshape(2, 4), compute_uv=False)
    assert short.ranks[0] == (1 if s[1] < 0.05 * np.linalg.norm(x) / math.sqrt(2) else 2)


def test_series_restored_and_summarised(spark, rates):
    path, series = rates
    got = fx.fx_reconstruct(spark, path).toPandas()
    for (code, method), g in got.groupby(["series_code", "method"]):
        g = g.sort_values("obs_date")
        np.testing.assert_array_equal(g.value, series[code])
        assert np.linalg.norm(g.restored - g.value) < 0.05 * np.linalg.norm(g.value), method
    assert len(got) == 3 * sum(map(len, series.values()))
    reports_by_code = fx.fx_compress_balanced(spark, path).toPandas().set_index(["series_code", "method"])
    assert (reports_by_code.loc["EMPTY"].status == "no_shape").all()
    assert (reports_by_code.loc["LONG"].n_cells == 10_500).all()
    summary = {(r.series_code, r.method): r for r in fx.factor_summary(spark, path).collect()}
    m, n = reports_by_code.loc[("LONG", "svd"), "shape"]
    r = reports_by_code.loc[("LONG", "svd"), "ranks"][0]
    assert summary["LONG", "svd"].shapes == f"{m} x {r}, {r}, {r} x {n}"
    cp = {r.series_code: r for r in fx.cp_fixed_rank(spark, path).collect()}
    assert cp["EMPTY"].status == "no_shape" and 0 <= cp["LONG"].rel_error < 0.5


def test_results_folder_replaces_only_what_is_written(spark, folder, rates, tmp_path):
    out = str(tmp_path / "results")
    whole = reports.compression_results_sink(spark, folder, out)
    n = whole.count()
    images = whole.where("kind = 'image'").count()
    assert n == reports.all_results(spark, folder).count() and images > 0
    assert reports.compression_results_sink(spark, folder, out).count() == n
    path, series = rates
    reports.write_results(reports.fx_results(spark, path), out)
    kept = reports.read_results(spark, out)
    assert {r.id for r in kept.where("kind = 'fx'").select("id").distinct().collect()} == set(series)
    assert kept.where("kind = 'image'").count() == images


def filled(panel):
    a = panel.drop(columns="row_no").to_numpy(float)
    a[~np.isfinite(a)] = np.nan
    means = np.nan_to_num(np.array([c[~np.isnan(c)].mean() if (~np.isnan(c)).any() else 0.0 for c in a.T]))
    return np.where(np.isnan(a), means, a), means


@pytest.fixture(scope="module", params=["stored", "odd"])
def panel(request, spark, folder, tmp_path_factory):
    """The stored panel, and a made-up one of 17 days whose columns have other names and gaps."""
    if request.param == "stored":
        return folder, pd.read_parquet(f"{folder}/daily_wide.parquet").sort_values("row_no")
    path = str(tmp_path_factory.mktemp("panel"))
    x = np.random.default_rng(5).normal(size=(17, 3)) + [1, 20, 0]
    x[3, 0], x[4, 1], x[:, 2] = np.nan, np.inf, np.nan
    odd = pd.DataFrame(x, columns=["a", "b`c", "d"]).assign(row_no=np.arange(17) * 100_000)
    spark.createDataFrame(odd).write.parquet(f"{path}/daily_wide.parquet")
    return path, odd


def test_panel_svd(spark, panel):
    path, table = panel
    a, _ = filled(table)
    got = daily.daily_panel_svd(spark, path).toPandas()
    part = {p: g.set_index("item").vec for p, g in got.groupby("part")}
    u = np.vstack(part["day"].loc[[str(k) for k in table.row_no]])
    v = np.vstack(part["series"].loc[[c for c in table.columns if c != "row_no"]])
    s = part["sigma"].loc["all"]
    want = np.linalg.svd(a, compute_uv=False)
    rank = next(r for r in range(1, len(want) + 1) if np.linalg.norm(want[r:]) < 0.05 * np.linalg.norm(a))
    assert u.shape == (len(a), rank)
    np.testing.assert_allclose(s, want[:rank], rtol=1e-9)
    np.testing.assert_allclose(u.T @ u, np.eye(rank), atol=1e-8)
    np.testing.assert_allclose(v.T @ v, np.eye(rank), atol=1e-8)
    assert (v[np.abs(v).argmax(axis=0), np.arange(rank)] > 0).all()
    error = np.linalg.norm(a - (u * s) @ v.T) / np.linalg.norm(a)
    np.testing.assert_allclose(got.rel_error, error, atol=1e-9)


def test_panel_tensor(spark, panel):
    path, table = panel
    a, means = filled(table)
    a = np.vstack([a, np.tile(means, (-len(a) % 7, 1))]).reshape(-1, 7, a.shape[1])
    budget = 0.05 * np.linalg.norm(a) / math.sqrt(2)
    got = {r.method: r for r in daily.daily_panel_tensor(spark, path).collect()}
    u, s, vt = np.linalg.svd(a.reshape(len(a), -1), full_matrices=False)
    r1 = next(r for r in range(1, len(s) + 1) if np.linalg.norm(s[r:]) < budget)
    s2 = np.linalg.svd((s[:r1, None] * vt[:r1]).reshape(r1 * 7, -1), compute_uv=False)
    r2 = next(r for r in range(1, len(s2) + 1) if np.linalg.norm(s2[r:]) < budget)
    tt = got["tt"]
    assert tt.shape == list(a.shape) and tt.ranks == [r1, r2]
    assert tt.n_params == len(a) * r1 + r1 * 7 * r2 + r2 * a.shape[2] and tt.ratio == pytest.approx(a.size / tt.n_params)
    assert tt.rel_error == pytest.approx(math.hypot(np.linalg.norm(s[r1:]), np.linalg.norm(s2[r2:])) / np.linalg.norm(a), abs=1e-9)
    hosvd = got["hosvd"]
    left = [np.linalg.svd(np.moveaxis(a, k, 0).reshape(n, -1), full_matrices=False)[0] for k, n in enumerate(a.shape)]
    for r in range(1, max(a.shape) + 1):
        ranks = [min(r, n, a.size // n) for n in a.shape]
        b = a
        for k, (u, n) in enumerate(zip(left, ranks)):
            b = np.moveaxis(np.tensordot(u[:, :n] @ u[:, :n].T, b, axes=(1, k)), 0, k)
        if np.linalg.norm(a - b) < budget:
            break
    assert hosvd.ranks == ranks and hosvd.rel_error == pytest.approx(np.linalg.norm(a - b) / np.linalg.norm(a), abs=1e-9)
    assert hosvd.n_params == math.prod(ranks) + sum(n * k for n, k in zip(a.shape, ranks))


def design(v, p):
    """Design rows [1, lags newest first] and targets of a series, without those that miss a value."""
    m = np.array([[1.0, *v[t - p:t][::-1], v[t]] for t in range(p, len(v))]).reshape(-1, p + 2)
    m = m[~np.isnan(m).any(axis=1)]
    return m[:, :-1], m[:, -1]


def months(folder, name):
    df = pd.read_parquet(f"{folder}/{name}.parquet")
    df["site_id"] = df.site_id.str.strip()
    df = df.groupby(["site_id", "year", "month"], as_index=False).volume.max()
    return df.sort_values(["site_id", "year", "month"])


def test_daily_lag_sweep(spark, folder):
    got = daily.daily_lag_sweep_normal(spark, folder).toPandas().set_index(["series_id", "lags", "solver"])
    table = pd.read_parquet(f"{folder}/daily_wide.parquet").sort_values("row_no")
    assert len(got) == 250 * 3 * 4
    cut = math.floor(0.8 * len(table))
    for name in ("v1", "v7", "v120", "v250"):
        v = table[name].to_numpy()
        for p in (5, 10, 50):
            (x, y), (xv, yv) = design(v[:cut], p), design(v[cut:], p)
            row = got.loc[(name, p, "lstsq")]
            assert (row.n_train, row.n_val) == (len(y), len(yv))
            if not len(y) or not len(yv):
                assert row.status == "too_short"
                continue
            w = np.linalg.lstsq(x, y, rcond=None)[0]
            assert row.val_l2 == pytest.approx(np.linalg.norm(yv - xv @ w), rel=1e-6)
            if got.loc[(name, p, "qr"), "status"] == "ok":
                assert got.loc[(name, p, "normal"), "val_l2"] == pytest.approx(row.val_l2, rel=1e-5)


def test_ar70_holdout(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = daily.daily_ar70_holdout(spark, folder).toPandas().set_index("series_id")
    table = pd.read_parquet(f"{folder}/daily_wide.parquet").sort_values("row_no").iloc[1:-1]
    cut, checked = math.floor(0.8 * len(table)), 0
    for name in got.index[got.status == "ok"][:8]:
        v = table[name].to_numpy()
        (x, y), (xv, yv) = design(v[:cut], 70), design(v[cut:], 70)
        w = np.linalg.lstsq(x[:, 1:], y, rcond=None)[0]
        want = np.linalg.norm(yv - xv[:, 1:] @ w)
        assert got.loc[name, "qr_l2"] == pytest.approx(want, rel=1e-6)
        assert got.loc[name, "svd_l2"] == pytest.approx(want, rel=1e-6)
        assert got.loc[name, "gap_l2"] < 1e-4 * want
        checked += 1
    assert checked == 8


def test_shared_taxi_model_and_zone_forecast(spark, folder, tmp_path):
    raw = pd.read_parquet(f"{folder}/taxi_counts.parquet").drop_duplicates(["zone_id", "feed_id", "datetime"]).sort_values("datetime")
    parts = {k: (design(g[g.datetime < "2018-08-02"].num_orders.to_numpy(float), 10),
                 design(g[g.datetime >= "2018-08-01"].num_orders.to_numpy(float), 10))
             for k, g in raw.groupby(["zone_id", "feed_id"])}
    shared = np.linalg.lstsq(np.vstack([t[0] for t, _ in parts.values()]), np.concatenate([t[1] for t, _ in parts.values()]), rcond=None)[0]
    got = taxi.taxi_shared_model(spark, folder, str(tmp_path / "model")).collect()
    np.testing.assert_allclose(spark.read.parquet(str(tmp_path / "model/weights")).first().coef, shared, rtol=1e-6)
    assert len(got) == len(parts)
    for r in got:
        (x, y), (xv, yv) = parts[r.zone_id, r.feed_id]
        own = np.linalg.lstsq(x, y, rcond=None)[0]
        assert (r.n_train, r.n_val) == (len(y), len(yv))
        assert r.own_l2 == pytest.approx(np.linalg.norm(yv - xv @ own), rel=1e-6)
        assert r.shared_l2 == pytest.approx(np.linalg.norm(yv - xv @ shared), rel=1e-6)
    zones = {r.zone_id: r for r in taxi.zone_demand_forecast(spark, folder).collect()}
    for zone, g in raw.dropna(subset="num_orders").groupby("zone_id"):
        demand = g.groupby("datetime").num_orders.sum()
        x, y = design(demand[demand.index < "2018-08-01"].to_numpy(float), 10)
        xv, yv = design(demand[demand.index >= "2018-08-01"].to_numpy(float), 10)
        w = np.linalg.lstsq(x, y, rcond=None)[0]
        assert zones[zone].val_l2 == pytest.approx(np.linalg.norm(yv - xv @ w), rel=1e-6)
        assert zones[zone].val_std == pytest.approx(np.std(yv - xv @ w, ddof=1), rel=1e-6)

"""Jobs without a SQL statement, checked by brute force in NumPy/pandas or by their laws."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions import linalg as la
from tessera.plans import daily, fx, images, reports, taxi, zones
from tessera.sources.images import to_tensor
from tessera.streaming import upsert


def taxi_series(folder):
    df = pd.read_parquet(os.path.join(folder, "taxi_counts.parquet"))
    df = df.drop_duplicates(["zone_id", "feed_id", "datetime"]).copy()
    df["ts"] = pd.to_datetime(df["datetime"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    return df.dropna(subset=["ts"]).sort_values("ts")


def lag_design(v, p, intercept=True):
    xs, ys = [], []
    for t in range(p, len(v)):
        row = ([1.0] if intercept else []) + [v[t - k] for k in range(1, p + 1)]
        if np.isnan(v[t]) or np.isnan(row).any():
            continue
        xs.append(row)
        ys.append(v[t])
    return np.array(xs).reshape(-1, p + intercept), np.array(ys)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_taxi_lag_sweep_matches_numpy(spark, small):
    got = taxi.taxi_lag_sweep(spark, small).where(F.col("solver") == "lstsq").toPandas()
    s = taxi_series(small)
    checked = 0
    for (z, f), g in s.groupby(["zone_id", "feed_id"]):
        tr = g[g.ts < "2018-08-02"]["num_orders"].astype(float).to_numpy()
        va = g[g.ts >= "2018-08-01"]["num_orders"].astype(float).to_numpy()
        for p in (5, 10, 50):
            x, y = lag_design(tr, p)
            xv, yv = lag_design(va, p)
            row = got[(got.zone_id == z) & (got.feed_id == f) & (got.lags == p)].iloc[0]
            assert row.n_train == len(y) and row.n_val == len(yv)
            w = np.linalg.lstsq(x, y, rcond=None)[0]
            np.testing.assert_allclose(row.coef, w, rtol=1e-6, atol=1e-8)
            assert row.val_l2 == pytest.approx(np.linalg.norm(yv - xv @ w), rel=1e-8)
            assert row.cond == pytest.approx(np.linalg.cond(x), rel=1e-6)
            checked += 1
    assert checked > 0


def test_taxi_size_sweep_matches_numpy(spark, small):
    got = taxi.taxi_size_sweep(spark, small).toPandas()
    s = taxi_series(small)
    checked = 0
    for (z, f), g in s.groupby(["zone_id", "feed_id"]):
        tr = g[g.ts < "2018-08-02"]["num_orders"].astype(float).to_numpy()
        va = g[g.ts >= "2018-08-01"]["num_orders"].astype(float).to_numpy()
        xv, yv = lag_design(va, 10)
        for frac in (0.1, 0.25, 0.5, 1.0):
            x, y = lag_design(tr[:math.floor(frac * len(tr))], 10)
            for solver in ("lstsq", "qr", "svd"):
                row = got[(got.zone_id == z) & (got.feed_id == f) & (got.fraction == frac)
                          & (got.solver == solver)].iloc[0]
                assert row.n_train == len(y)
                if len(y) <= 11:
                    continue
                assert row.n_val == len(yv)
                w = np.linalg.lstsq(x, y, rcond=None)[0]
                np.testing.assert_allclose(row.coef, w, rtol=1e-5, atol=1e-7)
                assert row.val_l2 == pytest.approx(np.linalg.norm(yv - xv @ w), rel=1e-6)
                checked += 1
    assert checked > 0


def test_one_step_predictions_and_norms(spark, small):
    pred = taxi.one_step_predictions(spark, small)
    norms = taxi.residual_norms(spark, small).collect()
    assert norms
    for r in norms:
        assert r.linf <= r.l2 + 1e-9 <= r.l1 + 2e-9
    n_pred = pred.count()
    assert n_pred == sum(r.n for r in norms)


def test_toeplitz_and_recursive_forecast(spark, small):
    s = taxi_series(small)
    toe = {(r.zone_id, r.feed_id): r for r in taxi.toeplitz_fit(spark, small).collect()}
    fc = taxi.taxi_recursive_forecast(spark, small).toPandas()
    for (z, f), g in s.groupby(["zone_id", "feed_id"]):
        v = g["num_orders"].astype(float).to_numpy()
        last = v[-20:]
        r = toe[(z, f)]
        if np.isnan(last).any() or len(last) < 20:
            assert r.status == "too_short"
        else:
            x = np.array([[last[t - k] for k in range(1, 11)] for t in range(10, 20)])
            np.testing.assert_allclose(r.coef, np.linalg.solve(x, last[10:]), rtol=1e-6, atol=1e-6)
        x, y = lag_design(v, 10)
        w = np.linalg.lstsq(x, y, rcond=None)[0]
        state = list(v[-10:][::-1])
        if np.isnan(state).any():
            assert fc[(fc.zone_id == z) & (fc.feed_id == f)].empty
            continue
        want = []
        for _ in range(144):
            p = w[0] + float(np.dot(w[1:], state))
            want.append(p)
            state = [p] + state[:-1]
        got = fc[(fc.zone_id == z) & (fc.feed_id == f)].sort_values("step")["forecast"].to_numpy()
        np.testing.assert_allclose(got, want, rtol=1e-6)


def test_daily_backtest_matches_direct_loop(spark, small):
    got = daily.daily_panel_backtest(spark, small).toPandas().set_index("series_id")
    panel = pd.read_parquet(os.path.join(small, "daily_wide.parquet")).sort_values("row_no")
    for sid in ("v1", "v2", "v12"):
        v = panel[sid].iloc[1:].to_numpy(dtype=float)
        v = v[~np.isnan(v)]
        qr, ne = [], []
        for i in range(1, 200):
            nt = math.ceil(i * 0.95 / 200 * len(v))
            tr, te = v[:len(v) - nt], v[len(v) - nt:]
            x, y = lag_design(tr, 10, intercept=False)
            xt, yt = lag_design(te, 10, intercept=False)
            if len(y) < 10 or len(yt) < 2:
                continue
            w = np.linalg.lstsq(x, y, rcond=None)[0]
            wn = np.linalg.solve(x.T @ x, x.T @ y)
            qr.append(np.std(yt - xt @ w, ddof=1))
            ne.append(np.std(yt - xt @ wn, ddof=1))
        row = got.loc[sid]
        assert row.n_splits == len(qr)
        assert row.mean_qr == pytest.approx(np.mean(qr), rel=1e-7)
        assert row.mean_normal == pytest.approx(np.mean(ne), rel=1e-7)


def decoded_images(folder):
    df = pd.read_parquet(os.path.join(folder, "image_files.parquet"))
    out = {}
    for img in df["image"]:
        if img["height"] == -1:
            continue
        out[img["origin"]] = to_tensor(img["height"], img["width"], img["nChannels"], img["data"]).astype(float)
    return out


def test_image_jobs_against_numpy(spark, small):
    imgs = decoded_images(small)
    pix = images.image_pixels(spark, small)
    assert pix.count() == sum(a.size for a in imgs.values())
    rep = images.image_compress(spark, small).toPandas()
    assert (rep["rel_error"] < 0.05).all()
    for origin, a in imgs.items():
        m = a.reshape(a.shape[0], -1)
        s = np.linalg.svd(m, compute_uv=False)
        want = la.smallest_rank(s, 0.05 * np.linalg.norm(m))
        r = rep[(rep.origin == origin) & (rep.shape_mode == "native") & (rep.method == "svd")].iloc[0]
        assert r.ranks[0] == want and r.n_params == want * (m.shape[0] + m.shape[1] + 1)
        rnd = rep[(rep.origin == origin) & (rep.shape_mode == "random")]
        assert (rnd.n_cells == a.size).all()
    cores = images.tt_cores(spark, small).toPandas()
    for origin, g in cores.groupby("origin"):
        fs = [np.array(v).reshape(s) for v, s in zip(g.sort_values("core")["values"], g.sort_values("core")["shape"])]
        a = imgs[origin]
        assert np.linalg.norm(a - la.tt_full(fs).reshape(a.shape)) < 0.05 * np.linalg.norm(a)
    grey = images.mode_product(spark, small).toPandas()
    origin, a = next(iter(imgs.items()))
    g = grey[grey.origin == origin].sort_values(["row", "col"])["grey"].to_numpy()
    np.testing.assert_allclose(g, (a @ np.array([0.114, 0.587, 0.299])).ravel(), rtol=1e-12)


def test_reconstruction_within_tolerance(spark, small):
    rec = images.image_reconstruct(spark, small)
    imgs = decoded_images(small)
    got = rec.groupBy("origin").agg(F.sum(F.col("value") * F.col("value")).alias("ss")).collect()
    assert len(got) == len(imgs)
    pdf = rec.toPandas()
    for origin, a in imgs.items():
        g = pdf[pdf.origin == origin].sort_values(["row", "col", "channel"])
        assert np.linalg.norm(g["value"].to_numpy() - a.ravel()) < 0.05 * np.linalg.norm(a)
        assert g["pixel"].between(0, 255).all()


def test_fx_jobs_laws(spark, small):
    rep = fx.fx_compress_balanced(spark, small).toPandas()
    assert (rep[rep.status == "ok"]["rel_error"] < 0.05).all()
    rnd = fx.fx_compress_random(spark, small).toPandas()
    assert (rnd[rnd.status == "ok"]["rel_error"] < 0.05).all()
    spec = fx.fx_singular_spectrum(spark, small).toPandas()
    norms = fx.fx_norms(spark, small).toPandas().set_index("id")
    for sid, g in spec.groupby("series_code"):
        sig = g.sort_values("i")["sigma"].to_numpy()
        assert np.all(np.diff(sig) <= 1e-9)
        assert float(np.sum(sig ** 2)) == pytest.approx(norms.loc[sid, "norm"] ** 2, rel=1e-9)
    fac = fx.svd_factors(spark, small).toPandas()
    for sid, g in fac.groupby("series_code"):
        parts = {p: grp.sort_values("pos") for p, grp in g.groupby("part")}
        u = parts[0]["value"].to_numpy().reshape(parts[0]["shape"].iloc[0])
        s = parts[1]["value"].to_numpy()
        vt = parts[2]["value"].to_numpy().reshape(parts[2]["shape"].iloc[0])
        approx = (u * s) @ vt
        assert approx.size == norms.loc[sid, "n_cells"]


def test_tolerance_audit_strict(spark, small):
    out = reports.tolerance_audit(spark, small, strict=True)
    assert out.where(~F.col("within_tol")).count() == 0
    bad = spark.createDataFrame([("fx", "x", "svd", 0.2)], "kind string, id string, method string, rel_error double")
    with pytest.raises(reports.ToleranceError):
        reports.audit(bad, strict=True)


def test_zone_jobs(spark, small):
    sk = zones.long_series_sketch_svd(spark, small).collect()
    for r in sk:
        assert r.rel_error < 0.05
        assert r.min_rank <= r.rank <= math.ceil(1.1 * r.min_rank) + 2
    tt = zones.zone_day_tt(spark, small).collect()
    for r in tt:
        r1, r2 = r.ranks
        assert r.n_params == 184 * r1 + r1 * 24 * r2 + r2 * 6
        assert r.rel_error < 0.05


def test_upsert_is_idempotent_and_order_free(spark, small, tmp_path):
    rates = fx.fx.read_rates(spark, small)
    halves = rates.randomSplit([0.5, 0.5], seed=4)
    path_a = str(tmp_path / "a")
    path_b = str(tmp_path / "b")
    upsert.upsert(spark, path_a, halves[0])
    upsert.upsert(spark, path_a, halves[1])
    upsert.upsert(spark, path_a, halves[1])
    upsert.upsert(spark, path_b, halves[1])
    upsert.upsert(spark, path_b, halves[0])
    want = fx.fx.latest(rates)
    for path in (path_a, path_b):
        got = upsert.read_current(spark, path)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0


def test_daily_autoreg_insample_matches_numpy(spark, small):
    got = daily.daily_autoreg_insample(spark, small).toPandas().set_index("series_id")
    panel = pd.read_parquet(os.path.join(small, "daily_wide.parquet")).sort_values("row_no")
    m = len(panel) - 2
    for c in [f"v{i}" for i in range(1, 251)]:
        vals = panel[c].to_numpy(dtype=float)[1:-1]
        x, y = lag_design(vals[:math.floor(0.8 * m)], 70)
        row = got.loc[c]
        assert row.n_obs == len(y)
        if len(y) == 0:
            assert row.status == "too_short" and pd.isna(row.l2_insample)
            continue
        w = np.linalg.lstsq(x, y, rcond=None)[0]
        l2 = np.linalg.norm(y - x @ w)
        assert row.l2_insample == pytest.approx(l2, rel=1e-6, abs=1e-9 * (1 + np.linalg.norm(y)))
        assert row.rmse == pytest.approx(row.l2_insample / math.sqrt(len(y)), rel=1e-12)
        if np.linalg.cond(x) < 1e8:
            assert row.const == pytest.approx(w[0], rel=1e-5, abs=1e-7 * (1 + abs(w[0])))


def test_taxi_training_fits_match_numpy(spark, small):
    """condition_number, fit_models and solver_coef_distance against direct NumPy fits."""
    cond = taxi.condition_number(spark, small).toPandas()
    models = taxi.fit_models(spark, small).toPandas()
    dist = taxi.solver_coef_distance(spark, small).toPandas()
    s = taxi_series(small)
    for (z, f), g in s.groupby(["zone_id", "feed_id"]):
        tr = g[g.ts < "2018-08-02"]["num_orders"].astype(float).to_numpy()
        x, y = lag_design(tr, 10)
        c = cond[(cond.zone_id == z) & (cond.feed_id == f)].iloc[0]
        assert c.n_rows == len(y) and c.n_cols == 11
        assert c.cond == pytest.approx(np.linalg.cond(x), rel=1e-6)
        w = np.linalg.lstsq(x, y, rcond=None)[0]
        for solver in ("lstsq", "qr", "svd", "normal"):
            mrow = models[(models.zone_id == z) & (models.feed_id == f) & (models.solver == solver)].iloc[0]
            assert mrow.n_obs == len(y) and mrow.status == "ok"
            np.testing.assert_allclose(mrow.coef, w, rtol=1e-5, atol=1e-7)
        for p in (5, 10, 50):
            xp, yp = lag_design(tr, p)
            wl = np.linalg.lstsq(xp, yp, rcond=None)[0]
            q, r = np.linalg.qr(xp)
            wq = np.linalg.solve(r, q.T @ yp)
            u, sv, vt = np.linalg.svd(xp, full_matrices=False)
            ws = vt.T @ ((u.T @ yp) / sv)
            want = {("lstsq", "qr"): wl - wq, ("lstsq", "svd"): wl - ws, ("qr", "svd"): wq - ws}
            rows = dist[(dist.zone_id == z) & (dist.feed_id == f) & (dist.lags == p)]
            assert len(rows) == 3
            for _, d in rows.iterrows():
                scale = 1e-6 * (1 + np.linalg.norm(wl))
                assert abs(d.distance - np.linalg.norm(want[(d.solver_a, d.solver_b)])) <= scale


def test_sweeps_list_short_and_late_series(spark, tmp_path):
    """Made-up reports: a 30-row series and one with August rows only still get every grid row."""
    from pyspark.sql import functions as F

    from tessera.plans import taxi
    from tessera.sources.tables import TAXI_COUNTS

    start = F.when(F.col("zone_id") == 1, F.lit("2018-03-01")).otherwise(F.lit("2018-08-05")).cast("timestamp_ntz")
    rows = spark.range(60).select(
        (F.col("id") % 2 + 1).alias("zone_id"), F.lit(1).cast("long").alias("feed_id"), F.floor(F.col("id") / 2).alias("k"),
        (F.col("id") * F.col("id") % 17).alias("num_orders"))
    slot = start + F.make_dt_interval(mins=(F.col("k") * 10).cast("int"))
    rows = rows.withColumn("slot", slot).select(
        "zone_id", "feed_id", F.date_format("slot", "yyyy-MM-dd HH:mm:ss").alias("datetime"), "num_orders", F.col("slot").alias("received_at"))
    rows.select(*[F.col(f.name).cast(f.dataType) for f in TAXI_COUNTS]).write.parquet(f"{tmp_path}/taxi_counts.parquet")
    sweep = taxi.taxi_lag_sweep(spark, str(tmp_path))
    assert sweep.count() == 2 * 3 * 3 and sweep.where("zone_id = 2 and status != 'too_short'").count() == 0
    assert taxi.taxi_size_sweep(spark, str(tmp_path)).count() == 2 * 4 * 3
    distances = taxi.solver_coef_distance(spark, str(tmp_path))
    assert distances.count() == 2 * 3 * 3 and distances.where("zone_id = 2 and distance is not null").count() == 0
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert {r.gaps for r in taxi.taxi_quality_report(spark, str(tmp_path)).collect()} == {0}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unfinished_upsert_version_is_ignored(spark, small, tmp_path):
    from tessera.sources import fx

    path = f"{tmp_path}/table"
    upsert.upsert(spark, path, fx.read_rates(spark, small))
    whole = upsert.read_current(spark, path).count()
    (tmp_path / "table" / "v=1").mkdir()  # what a merge leaves that broke off
    assert upsert.read_current(spark, path).count() == whole
    upsert.upsert(spark, path, fx.read_rates(spark, small).limit(1))
    assert upsert.read_current(spark, path).count() == whole


def test_late_null_withdraws_predictions(spark, tmp_path):
    """Made-up reports: slot 11 arrives late and null, so ten later predictions lose a lag."""
    from datetime import datetime, timedelta

    from tessera.sources.tables import TAXI_COUNTS
    from tessera.streaming import scoring

    def land(slots):
        times = {k: datetime(2018, 8, 5) + timedelta(minutes=10 * k) for k in slots}
        rows = [(1, 1, t.strftime("%Y-%m-%d %H:%M:%S"), None if k == 11 else k, t) for k, t in times.items()]
        spark.createDataFrame(rows, TAXI_COUNTS).write.mode("append").parquet(f"{tmp_path}/landing")

    models = spark.createDataFrame([(1, 1, [0.0, 1.0] + [0.0] * 9)], "zone_id long, feed_id long, coef array<double>")
    where = (f"{tmp_path}/landing", TAXI_COUNTS, models, f"{tmp_path}/out", f"{tmp_path}/ckpt")
    land([k for k in range(25) if k != 11])
    scoring.run(spark, *where)
    assert scoring.current(spark, f"{tmp_path}/out").count() == 14
    land([11])
    scoring.run(spark, *where)
    got = {r.ts: r.y_hat for r in scoring.current(spark, f"{tmp_path}/out").collect()}
    assert got == {datetime(2018, 8, 5) + timedelta(minutes=10 * k): k - 1.0 for k in (10, 11, 22, 23, 24)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hours_are_final_a_week_after_their_day(spark, tmp_path, zone):
    """Made-up reports: one on 1 August, then one whose slot is just over seven days past that day."""
    from datetime import datetime

    from tessera.sources.tables import TAXI_COUNTS
    from tessera.streaming import zone_hours

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for slot in (datetime(2018, 8, 1, 23, 50), datetime(2018, 8, 9, 0, 10)):
            spark.createDataFrame([(1, 1, str(slot), 4, slot)], TAXI_COUNTS).write.mode("append").parquet(f"{tmp_path}/in")
            zone_hours.run(spark, f"{tmp_path}/in", TAXI_COUNTS, f"{tmp_path}/out", f"{tmp_path}/ckpt")
        got = zone_hours.finished(spark, f"{tmp_path}/out").collect()
        assert [(r.hour, r.orders) for r in got] == [(datetime(2018, 8, 1, 23), 4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

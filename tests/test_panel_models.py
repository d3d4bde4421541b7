"""Streamed panel models: equal to one fit over the whole table, whatever the batches."""

import numpy as np
import pytest

from tessera.sources.daily import read_panel
from tessera.streaming import panel_models


def whole_fit(values):
    """Design rows, weights and forecast of one series by NumPy's own solver."""
    v = np.array([x if x is not None and np.isfinite(x) else np.nan for x in values], dtype=float)
    rows = [[1, *v[t - 10:t][::-1], v[t]] for t in range(10, len(v)) if np.isfinite(v[t - 10:t + 1]).all()]
    if not rows:
        return 0, None, None
    m = np.array(rows)
    coef = np.linalg.lstsq(m[:, :-1], m[:, -1], rcond=np.finfo(float).eps * max(m.shape[0], 11))[0]
    last = v[-10:][::-1]
    return len(rows), coef, coef[0] + coef[1:] @ last if np.isfinite(last).all() else None


def check(got, want):
    assert got.n_obs == want[0]
    assert (got.coef is None) == (want[1] is None) and (got.forecast is None) == (want[2] is None)
    if want[1] is not None:
        assert np.allclose(got.coef, want[1], rtol=1e-6, atol=1e-8)
    if want[2] is not None:
        assert got.forecast == pytest.approx(want[2], rel=1e-6)


def test_late_rows_and_restarts_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(panel_models, "BLOCK", 16)  # some blocks hold fewer rows than the lags reach back
    rng = np.random.default_rng(4)
    numbers = sorted(rng.choice(900, 150, replace=False).tolist())
    a, b = rng.normal(size=150).cumsum().tolist(), rng.normal(size=150).tolist()
    b[40], b[41], b[90] = None, float("nan"), float("inf")
    c = [*rng.normal(size=149).tolist(), None]
    rows = list(zip(numbers, a, b, c, [None] * 150, [2.0] * 150, strict=True))
    schema = "row_no long, a double, `b c` double, ends_missing double, missing double, constant double"
    order = rng.permutation(150)
    landing, out, ckpt = (f"{tmp_path}/{name}" for name in ("landing", "out", "ckpt"))

    def arrive(part):
        spark.createDataFrame([rows[i] for i in part], schema).coalesce(1).write.mode("append").parquet(landing)

    panel = spark.createDataFrame([], schema)
    arrive(order[:60])
    arrive(order[60:61])
    panel_models.run(spark, landing, panel, out, ckpt, 1)
    arrive([*order[61:], *order[:5]])  # five rows arrive twice
    panel_models.run(spark, landing, panel, out, ckpt, 1)
    got = {r.series_id: r for r in panel_models.current(spark, out, panel.columns[1:]).collect()}
    assert len(got) == 5
    for name, values in zip(panel.columns[1:], list(zip(*rows, strict=True))[1:], strict=True):
        check(got[name], whole_fit(values))

    # The last batch runs again, as after a failure.
    panel_models.update(spark.createDataFrame([rows[i] for i in order[61:]], schema), 2, out)
    again = {r.series_id: r for r in panel_models.current(spark, out, panel.columns[1:]).collect()}
    assert {k: r.n_obs for k, r in again.items()} == {k: r.n_obs for k, r in got.items()}


def test_the_whole_panel(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    panel = read_panel(spark, folder).orderBy("row_no").toPandas()
    got = panel_models.daily_stream_models(spark, folder).collect()
    assert [r.series_id for r in sorted(got, key=lambda r: panel.columns.get_loc(r.series_id))] == list(panel.columns[1:])
    for r in got[::25]:
        n, coef, forecast = whole_fit(panel[r.series_id].tolist())
        assert r.n_obs == n and (r.forecast is None) == (forecast is None)
        if forecast is not None:
            assert r.forecast == pytest.approx(forecast, rel=1e-5)


def test_an_empty_panel_has_empty_models(spark, tmp_path):
    spark.createDataFrame([], "row_no long, a double").write.parquet(f"{tmp_path}/daily_wide.parquet")
    assert [tuple(r) for r in panel_models.daily_stream_models(spark, str(tmp_path)).collect()] == [("a", 0, None, None)]

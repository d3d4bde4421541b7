"""Image jobs against direct NumPy work on every decodable image."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tessera.plans import images


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def tensors(folder):
    """Height x width x 3 arrays by origin, decoded here without the library."""
    out = {}
    for i in pd.read_parquet(f"{folder}/image_files.parquet")["image"]:
        if i["height"] != -1:
            a = np.frombuffer(i["data"], np.uint8).reshape(i["height"], i["width"], i["nChannels"]).astype(float)
            out[i["origin"]] = np.concatenate([a] * 3, axis=2) if a.shape[2] == 1 else a[:, :, :3]
    return out


def rows(df, **where):
    out = df.toPandas()
    for k, v in where.items():
        out = out[out[k] == v]
    return out


def swapped(a, k):
    """Mode-k unfolding with axes 0 and k exchanged."""
    return np.swapaxes(a, 0, k).reshape(a.shape[k], -1)


def projected(a, ranks):
    """``a`` projected on the leading left singular vectors of its own unfoldings."""
    out = a
    for k, r in enumerate(ranks):
        u = np.linalg.svd(np.moveaxis(a, k, 0).reshape(a.shape[k], -1), full_matrices=False)[0][:, :r]
        out = np.moveaxis(np.tensordot(u @ u.T, out, axes=(1, k)), 0, k)
    return out


def test_spectra_ranks_and_errors(spark, folder, tensors):
    spectra = rows(images.image_mode_spectra(spark, folder))
    chosen = rows(images.select_rank(spark, folder))
    errors = rows(images.approx_error(spark, folder))
    assert set(spectra.origin) == set(chosen.origin) == set(errors.origin) == set(tensors)
    for origin, a in tensors.items():
        for k in range(3):
            got = spectra[(spectra.origin == origin) & (spectra["mode"] == k)].sort_values("i").sigma
            want = np.linalg.svd(swapped(a, k), compute_uv=False)
            np.testing.assert_allclose(got, want, atol=1e-8 * want[0])
        m = a.reshape(len(a), -1)
        u, s, vt = np.linalg.svd(m, full_matrices=False)
        left = [np.linalg.norm(s[r:]) / np.linalg.norm(m) for r in range(len(s) + 1)]
        for _, r in chosen[chosen.origin == origin].iterrows():
            assert r["rank"] == next(k for k in range(1, len(left)) if left[k] < r.eps)
            assert r.rel_error == pytest.approx(left[r["rank"]], rel=1e-6)
        for _, r in errors[errors.origin == origin].iterrows():
            gap = m - (u[:, :r.r] * s[:r.r]) @ vt[:r.r]
            assert r.abs_error == pytest.approx(np.linalg.norm(gap), rel=1e-6)
            assert r.rmse == pytest.approx(math.sqrt((gap ** 2).mean()), rel=1e-6)
            assert r.r2 == pytest.approx(1 - (gap ** 2).sum() / ((m - m.mean()) ** 2).sum(), rel=1e-6)


def test_layouts_and_norms(spark, folder, tensors):
    first = rows(images.channel_first(spark, folder))
    fibres = rows(images.unfold(spark, folder))
    norms = rows(images.image_norms(spark, folder)).set_index("id")
    for origin, a in tensors.items():
        got = first[first.origin == origin].sort_values("pos").value
        np.testing.assert_array_equal(got, np.moveaxis(a, 2, 0).ravel() / 256)
        for k in range(3):
            got = fibres[(fibres.origin == origin) & (fibres["mode"] == k)].sort_values("i").vec
            np.testing.assert_array_equal(np.vstack(got), swapped(a, k))
        assert norms.loc[origin, "norm"] == pytest.approx(np.linalg.norm(a)) and norms.loc[origin, "n_cells"] == a.size


def test_hosvd_and_tucker(spark, folder, tensors):
    shared = rows(images.hosvd_ranks(spark, folder))
    capped = rows(images.tucker_fixed_rank(spark, folder))
    for origin, a in tensors.items():
        budget = 0.05 / math.sqrt(2)
        found = shared[shared.origin == origin].sort_values("r")
        assert list(found.chosen) == [False] * (len(found) - 1) + [True]
        for _, r in found.iloc[[0, -1]].iterrows():
            want = np.linalg.norm(a - projected(a, r.ranks)) / np.linalg.norm(a)
            assert r.rel_error == pytest.approx(want, rel=1e-6) and (want < budget) == r.chosen
        for _, r in capped[capped.origin == origin].iterrows():
            ranks = [min(r.cap, n, a.size // n) for n in a.shape]
            assert list(r.ranks) == ranks
            assert r.n_params == math.prod(ranks) + sum(n * k for n, k in zip(a.shape, ranks))
            assert r.rel_error == pytest.approx(np.linalg.norm(a - projected(a, ranks)) / np.linalg.norm(a), abs=1e-9)


def test_rank_sweep_and_ratio(spark, folder, tensors):
    sweep = rows(images.image_tt_rank_sweep(spark, folder))
    ratio = rows(images.compression_ratio(spark, folder), method="svd").set_index("origin")
    for origin, a in tensors.items():
        t = np.moveaxis(a, 2, 0) / 256
        for _, r in sweep[sweep.origin == origin].iterrows():
            r1 = min(r.rank_cap, 3)
            r2 = min(r.rank_cap, r1 * t.shape[1], t.shape[2])
            # all three channels are kept, so one truncation decides the error
            s = np.linalg.svd(t.reshape(-1, t.shape[2]), compute_uv=False)
            assert list(r.ranks) == [r1, r2] and r.n_params == 3 * r1 + r1 * t.shape[1] * r2 + r2 * t.shape[2]
            assert r.rel_error == pytest.approx(np.linalg.norm(s[r2:]) / np.linalg.norm(t), abs=1e-9)
        got = ratio.loc[origin]
        assert got.ratio == pytest.approx(a.size / got.n_params) and got.ratio_int == a.size // got.n_params


def test_restored_from_tensor_train_and_hosvd(spark, folder, tensors):
    got = rows(images.image_reconstruct_tt(spark, folder))
    assert len(got) == 2 * sum(a.size for a in tensors.values())
    for (origin, _), g in got.groupby(["origin", "method"]):
        a = tensors[origin]
        values = np.zeros(a.shape)
        values[g.row, g.col, g.channel] = g.value
        assert 0 < np.linalg.norm(values - a) < 0.05 * np.linalg.norm(a)
        assert (np.abs(g.pixel - g.value.clip(0, 255)) <= 1).all()
    np.testing.assert_array_equal(images.whole_pixels(np.array([-3.0, 6.9999999, 7.2, 7.9, 300.0])), [0, 7, 7, 7, 255])


def test_rejected_files_and_cp(spark, folder, tensors):
    files = [i["origin"] for i in pd.read_parquet(f"{folder}/image_files.parquet")["image"]]
    assert {r.origin for r in images.rejected_files(spark, folder).collect()} == set(files) - set(tensors)
    for r in images.image_cp_decompose(spark, folder).collect():
        a = tensors[r.origin]
        best = max(np.linalg.norm(np.linalg.svd(swapped(a, k), compute_uv=False)[5:]) for k in range(3))
        assert best / np.linalg.norm(a) - 1e-9 <= r.rel_error < 0.5  # no rank-5 model beats a rank-5 matrix
        assert r.n_params == 5 * sum(a.shape) and r.status in ("ok", "not_converged")

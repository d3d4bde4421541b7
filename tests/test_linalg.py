"""Known answers and properties of the dense block routines (no Spark)."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import linalg as la
from tessera.operators.tensors import power_blocks


def design(v, p, intercept):
    rows = [([1.0] if intercept else []) + [v[t - k] for k in range(1, p + 1)] for t in range(p, len(v))]
    return np.array(rows, dtype=float), np.array(v[p:], dtype=float)


def triangle(x, y):
    return la.qr_triangle(np.hstack([x, y[:, None]]))


def test_exact_recurrence_all_solvers():
    x, y = design([1, 1, 3, 5, 11, 21, 43, 85], 2, intercept=False)
    res = la.solve_from_triangle(triangle(x, y), len(y))
    for s in la.SOLVERS:
        np.testing.assert_allclose(res[s], [1.0, 2.0], atol=1e-9)
        assert la.residual_sum_squares(triangle(x, y), res[s]) == pytest.approx(0.0, abs=1e-12)


def test_rank_deficient_design():
    x, y = design([2.0] * 6, 2, intercept=True)
    res = la.solve_from_triangle(triangle(x, y), len(y))
    np.testing.assert_allclose(res["lstsq"], [2 / 9, 4 / 9, 4 / 9], atol=1e-9)
    assert res["singular"]
    assert res["qr"] is None and res["svd"] is None and res["normal"] is None


def test_triangle_merge_matches_direct():
    rng = np.random.default_rng(3)
    m = rng.normal(size=(500, 6))
    parts = [la.qr_triangle(m[i:i + 70]) for i in range(0, 500, 70)]
    merged = la.merge_triangles(parts, 6)
    np.testing.assert_allclose(np.abs(np.diag(merged)), np.abs(np.diag(la.qr_triangle(m))), rtol=1e-10)
    np.testing.assert_allclose(merged.T @ merged, m.T @ m, rtol=1e-9, atol=1e-9)


def test_solver_matches_numpy_lstsq_and_cond():
    rng = np.random.default_rng(5)
    x = np.hstack([np.ones((300, 1)), rng.normal(size=(300, 4))])
    y = x @ np.array([1.0, -2.0, 0.5, 3.0, 0.1]) + rng.normal(size=300)
    res = la.solve_from_triangle(triangle(x, y), 300)
    np.testing.assert_allclose(res["lstsq"], np.linalg.lstsq(x, y, rcond=None)[0], rtol=1e-10)
    assert res["cond"] == pytest.approx(np.linalg.cond(x), rel=1e-9)


def test_residual_std_from_moments():
    r = np.array([3.0, 3.0, 3.0, 3.0])
    assert math.sqrt(float(r @ r)) == 6.0
    assert la.sample_std_from_moments(4, float(r @ r), float(r.sum())) == pytest.approx(0.0, abs=1e-12)
    assert la.sample_std_from_moments(1, 9.0, 3.0) is None


@pytest.mark.parametrize("n,two,three", [
    (10332, (123, 84), (41, 21, 12)),
    (1000, (40, 25), (10, 10, 10)),
    (10000, (100, 100), (25, 20, 20)),
    (100000, (400, 250), (50, 50, 40)),
    (97, (97, 1), (97, 1, 1)),
])
def test_balanced_folds(n, two, three):
    assert la.balanced_fold(n, 2) == two
    assert la.balanced_fold(n, 3) == three


def test_random_fold_is_a_repeatable_candidate():
    a = la.random_fold(10332, 3, 7, "QFX")
    assert a == la.random_fold(10332, 3, 7, "QFX")
    assert a in la.fold_candidates(10332, 3)
    assert math.prod(a) == 10332


def test_strict_rank_rule():
    s = np.array([4.0, 3.0])
    assert la.smallest_rank(s, 3.0) == 2
    assert la.smallest_rank(s, 3.1) == 1


def test_small_tensor_hosvd_and_tt():
    a = np.arange(24, dtype=float).reshape(2, 3, 4)
    assert float(np.sum(a * a)) == 4324.0
    h = la.hosvd_compress(a, eps=1e-8)
    assert h["ranks"] == [2, 2, 2] and h["n_params"] == 26 and a.size // h["n_params"] == 0
    t = la.tt_compress(a, eps=1e-8)
    assert t["ranks"] == [2, 2] and t["n_params"] == 24 and a.size // t["n_params"] == 1


def test_qtt_exact_at_rank_two():
    x = np.arange(6561, dtype=float).reshape([3] * 8)
    res = la.tt_compress(x, cap=2)
    assert res["n_params"] == 84
    assert res["rel_error"] < 1e-12


def test_fit_quality_is_not_squared_correlation():
    q = la.fit_quality(np.array([1.0, 2.0, 3.0]), np.array([2.0, 4.0, 6.0]))
    assert q["rel_error"] == pytest.approx(1.0)
    assert q["r2"] == pytest.approx(-6.0)


def test_zero_tensor_rank_one():
    z = np.zeros((4, 5))
    res = la.svd_compress(z, 0.05)
    assert res["ranks"] == [1] and res["rel_error"] == 0.0
    assert la.tt_compress(np.zeros((2, 3, 4)), eps=0.05)["ranks"] == [1, 1]


def test_power_blocks_cover_every_position():
    assert power_blocks(6561, 3) == [(0, 8)]
    assert power_blocks(13, 2) == [(0, 3), (8, 2), (12, 0)]
    for base in (2, 3):
        for n in range(200):
            at = 0
            for start, levels in power_blocks(n, base):
                assert start == at
                at += base ** levels
            assert at == n


def test_cp_recovers_rank_one():
    a = np.einsum("i,j,k->ijk", np.arange(1, 5.0), np.arange(2, 7.0), np.array([1.0, -1.0, 2.0]))
    res = la.cp_als(a, 1)
    assert res["rel_error"] < 1e-10


@settings(max_examples=25, deadline=None)
@given(st.integers(2, 12), st.integers(2, 12), st.integers(1, 4), st.integers(0, 10_000))
def test_tolerances_hold_and_rank_is_minimal(m, n, k, seed):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=(m, k)) @ rng.normal(size=(k, n)) + 0.01 * rng.normal(size=(m, n))
    res = la.svd_compress(a, 0.05)
    assert res["rel_error"] < 0.05
    r = res["ranks"][0]
    if r > 1:
        s = res["spectrum"]
        assert la.tail_norms(s)[r - 1] >= 0.05 * np.linalg.norm(a)
    t3 = a.reshape(m, n, 1) if m * n > 1 else a
    assert la.tt_compress(t3, eps=0.05)["rel_error"] < 0.05
    assert la.hosvd_compress(t3, eps=0.05)["rel_error"] < 0.05


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 5000), st.sampled_from([2, 3]))
def test_fold_round_trip(n, d):
    shape = la.balanced_fold(n, d)
    assert shape is not None and math.prod(shape) == n
    x = np.arange(n, dtype=float)
    assert np.array_equal(x.reshape(shape).ravel(), x)


def test_randomized_rank_bounds():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(120, 6)) @ rng.normal(size=(6, 90)) + 0.05 * rng.normal(size=(120, 90))
    s = np.linalg.svd(a, compute_uv=False)
    min_rank = la.smallest_rank(s, 0.05 * np.linalg.norm(a))
    rank, err = la.randomized_svd_rank(a, 0.05, seed=3)
    assert err < 0.05
    assert min_rank <= rank <= math.ceil(1.1 * min_rank) + 2

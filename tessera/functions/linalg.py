"""Dense linear algebra on small, bounded blocks.

Everything here runs inside a Spark task on one block whose size does not
grow with the table: a (p+1) x (p+1) triangle of a design, or a single
tensor (one image, one capped series).  Spark decides which blocks exist
and where they run; these functions only do the arithmetic.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(np.float64).eps


# ---------------------------------------------------------------------------
# Triangles of a tall matrix (TSQR)
# ---------------------------------------------------------------------------


def qr_triangle(m: np.ndarray) -> np.ndarray:
    """Upper triangle R (q x q) with m = Q R; rows beyond the rank are zero."""
    q = m.shape[1]
    if m.shape[0] == 0:
        return np.zeros((q, q))
    r = np.linalg.qr(m, mode="r")
    if r.shape[0] < q:
        r = np.vstack([r, np.zeros((q - r.shape[0], q))])
    return r


def merge_triangles(blocks: list[np.ndarray], q: int) -> np.ndarray:
    """Merge stacked triangles (or raw rows) into one q x q triangle."""
    if not blocks:
        return np.zeros((q, q))
    return qr_triangle(np.vstack(blocks))


# ---------------------------------------------------------------------------
# Least-squares solvers from the triangle of [X y]
# ---------------------------------------------------------------------------

SOLVERS = ("lstsq", "qr", "svd", "normal")


def solve_from_triangle(r: np.ndarray, n_rows: int, solvers=SOLVERS) -> dict:
    """Solve min ||X w - y|| for several solvers given R of [X y].

    Returns a dict with ``cond``, ``rank`` and, per solver, a weight vector
    or ``None`` when that solver cannot handle a rank-deficient design.
    ``lstsq`` keeps singular values above ``eps * max(n_rows, p) * s_max``
    and returns the minimum-norm solution; the others need full rank.
    """
    p = r.shape[0] - 1
    rx = r[:p, :p]
    z = r[:p, p]
    out: dict = {"cond": None, "rank": 0, "singular": True}
    if n_rows <= 0:
        for s in solvers:
            out[s] = None
        return out
    u, sv, vt = np.linalg.svd(rx)
    smax = sv[0] if sv.size else 0.0
    smin = sv[-1] if sv.size else 0.0
    out["cond"] = float(smax / smin) if smin > 0 else math.inf
    tol = EPS * max(n_rows, p) * smax
    keep = sv > tol
    rank = int(keep.sum())
    singular = rank < p
    out["rank"] = rank
    out["singular"] = singular
    if singular:
        out["cond"] = math.inf
    uz = u.T @ z
    for s in solvers:
        if s == "lstsq":
            w = np.zeros(p)
            if rank:
                w = vt[keep].T @ (uz[keep] / sv[keep])
            out[s] = w
        elif singular:
            out[s] = None
        elif s == "qr":
            out[s] = _back_substitute(rx, z)
        elif s == "svd":
            out[s] = vt.T @ (uz / sv)
        elif s == "normal":
            gram = rx.T @ rx
            out[s] = np.linalg.solve(gram, rx.T @ z)
        else:
            raise ValueError(f"unknown solver {s}")
    return out


def _back_substitute(rx: np.ndarray, z: np.ndarray) -> np.ndarray:
    p = rx.shape[0]
    w = np.zeros(p)
    for i in range(p - 1, -1, -1):
        w[i] = (z[i] - rx[i, i + 1:] @ w[i + 1:]) / rx[i, i]
    return w


def residual_sum_squares(r: np.ndarray, w: np.ndarray) -> float:
    """||X w - y||^2 for the rows summarised by the triangle R of [X y]."""
    v = np.append(w, -1.0)
    return float(np.sum((r @ v) ** 2))


def sample_std_from_moments(n: int, sse: float, total: float):
    """Sample standard deviation from count, sum of squares and sum."""
    if n < 2:
        return None
    var = (sse - total * total / n) / (n - 1)
    return math.sqrt(max(var, 0.0))


# ---------------------------------------------------------------------------
# Fold shapes
# ---------------------------------------------------------------------------


def fold_candidates(n: int, d: int) -> list[tuple[int, ...]]:
    """Every d-way shape with product n whose first d-1 sides lie near n^(1/d).

    The centre is ``c = floor(n ** (1/d))`` computed in floating point and the
    search radius ``10 * floor(sqrt(c))``; sides are clipped to 1..n and the
    last side is the whole quotient.  Candidates come in lexicographic order.
    """
    if n < 1:
        return []
    c = int(math.pow(n, 1.0 / d))
    e = 10 * int(math.sqrt(c))
    lo, hi = max(1, c - e), min(n, c + e)
    sides = np.arange(lo, hi + 1, dtype=np.int64)
    combos = [()]
    for _ in range(d - 1):
        combos = [t + (int(s),) for t in combos for s in sides if n % (math.prod(t) * int(s)) == 0]
    return [t + (n // math.prod(t),) for t in combos]


def balanced_fold(n: int, d: int):
    """The candidate closest to (c, .., c) in L1, first on ties, sorted descending."""
    cands = fold_candidates(n, d)
    if not cands:
        return None
    c = int(math.pow(n, 1.0 / d))
    best = min(cands, key=lambda t: sum(abs(x - c) for x in t))
    return tuple(sorted(best, reverse=True))


def random_fold(n: int, d: int, seed: int, key: str):
    """A uniformly drawn candidate, unsorted; repeatable for (seed, key)."""
    cands = fold_candidates(n, d)
    if not cands:
        return None
    rng = np.random.default_rng([int(seed), _stable_hash(key), n, d])
    return cands[int(rng.integers(len(cands)))]


def _stable_hash(text: str) -> int:
    h = 2166136261
    for b in str(text).encode("utf-8"):
        h = ((h ^ b) * 16777619) & 0xFFFFFFFF
    return h


def levinson(c: np.ndarray, order: int) -> np.ndarray:
    """Solve ``sum_j a_j c(|i - j|) = c(i)``, i = 1..order, for autocovariances c(0..order).

    Each step extends the solution by one lag from the one before, so time grows with
    the square of the order, where a dense solve needs its cube.  All zero if c(0) is.
    """
    a = np.zeros(order)
    left = float(c[0])  # variance not explained so far
    for k in range(order if left > 0 else 0):
        step = (c[k + 1] - a[:k] @ c[k:0:-1]) / left
        a[:k] -= step * a[:k][::-1]
        a[k] = step
        left *= 1 - step * step
    return a


# ---------------------------------------------------------------------------
# Rank selection and decompositions of one tensor
# ---------------------------------------------------------------------------


def tail_norms(s: np.ndarray) -> np.ndarray:
    """tail[i] = sqrt(sum of s_j^2 for j >= i), with tail[len(s)] = 0."""
    sq = np.asarray(s, dtype=np.float64) ** 2
    t = np.concatenate([np.cumsum(sq[::-1])[::-1], [0.0]])
    return np.sqrt(np.maximum(t, 0.0))


def smallest_rank(s: np.ndarray, budget: float) -> int:
    """Smallest r >= 1 whose discarded energy is strictly under budget, else full."""
    tail = tail_norms(s)
    for r in range(1, len(s) + 1):
        if tail[r] < budget:
            return r
    return max(1, len(s))


def unfold(a: np.ndarray, k: int) -> np.ndarray:
    """Mode-k unfolding: swap axes 0 and k, then reshape to n_k rows."""
    perm = list(range(a.ndim))
    perm[0], perm[k] = k, 0
    return a.transpose(perm).reshape(a.shape[k], -1)


def mode_multiply(a: np.ndarray, m: np.ndarray, k: int) -> np.ndarray:
    """Contract mode k of a with the first axis of m (a x_k m^T)."""
    out = np.tensordot(a, m, axes=([k], [0]))
    return np.moveaxis(out, -1, k)


def svd_compress(a: np.ndarray, eps: float) -> dict:
    """Truncated SVD of a matrix; rank = smallest under eps * ||A||."""
    norm = float(np.linalg.norm(a))
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    r = 1 if norm == 0.0 else smallest_rank(s, eps * norm)
    m, n = a.shape
    err = float(tail_norms(s)[r])
    return {
        "ranks": [r],
        "n_params": r * (m + n + 1),
        "rel_error": err / norm if norm > 0 else 0.0,
        "factors": [u[:, :r], s[:r], vt[:r]],
        "spectrum": s,
        "norm": norm,
    }


def hosvd_tables(a: np.ndarray):
    """Mode factors of the original tensor and the cumulative core energy."""
    us = [np.linalg.svd(unfold(a, k), full_matrices=False)[0] for k in range(a.ndim)]
    core = a
    for k, u in enumerate(us):
        core = mode_multiply(core, u, k)
    energy = core ** 2
    for k in range(a.ndim):
        energy = np.cumsum(energy, axis=k)
    return us, core, energy


def hosvd_mode_ranks(shape, r: int) -> list[int]:
    n = math.prod(shape)
    return [int(min(r, nk, n // nk)) for nk in shape]


def hosvd_sweep(a: np.ndarray) -> list[dict]:
    """Error of the truncated HOSVD at every shared rank r = 1..max(n_k)."""
    norm2 = float(np.sum(a * a))
    _, _, energy = hosvd_tables(a)
    rows = []
    for r in range(1, max(a.shape) + 1):
        rk = hosvd_mode_ranks(a.shape, r)
        kept = float(energy[tuple(x - 1 for x in rk)])
        err = math.sqrt(max(norm2 - kept, 0.0))
        rows.append({
            "r": r,
            "ranks": rk,
            "n_params": math.prod(rk) + sum(nk * x for nk, x in zip(a.shape, rk)),
            "error": err,
        })
    return rows


def hosvd_compress(a: np.ndarray, eps: float | None = None, cap: int | None = None) -> dict:
    """Truncated HOSVD with one shared rank (by tolerance) or a rank cap."""
    norm = float(np.linalg.norm(a))
    us, core, energy = hosvd_tables(a)
    d = a.ndim
    if cap is not None:
        rk = hosvd_mode_ranks(a.shape, cap)
    else:
        budget = eps * norm / math.sqrt(d - 1)
        rk = hosvd_mode_ranks(a.shape, max(a.shape))
        if norm == 0.0:
            rk = hosvd_mode_ranks(a.shape, 1)
        else:
            for r in range(1, max(a.shape) + 1):
                cand = hosvd_mode_ranks(a.shape, r)
                kept = float(energy[tuple(x - 1 for x in cand)])
                if math.sqrt(max(norm * norm - kept, 0.0)) < budget:
                    rk = cand
                    break
    g = core[tuple(slice(0, x) for x in rk)]
    factors = [u[:, :x] for u, x in zip(us, rk)]
    approx = g
    for k, u in enumerate(factors):
        approx = mode_multiply(approx, u.T, k)
    err = float(np.linalg.norm(a - approx))
    return {
        "ranks": rk,
        "n_params": int(g.size + sum(f.size for f in factors)),
        "rel_error": err / norm if norm > 0 else 0.0,
        "factors": [g] + factors,
        "approx": approx,
        "norm": norm,
    }


def tt_compress(a: np.ndarray, eps: float | None = None, cap: int | None = None) -> dict:
    """Left-to-right TT-SVD (Oseledets 2011, Algorithm 1).

    With ``eps`` every step keeps the smallest rank whose discarded energy is
    strictly under ``eps * ||A|| / sqrt(d - 1)``; with ``cap`` every step keeps
    ``min(cap, rows, cols)`` singular vectors.  The first core has shape
    (1, n_1, r_1) and the last is the 2-D remainder (r_(d-1), n_d).
    """
    d = a.ndim
    norm = float(np.linalg.norm(a))
    budget = eps * norm / math.sqrt(max(d - 1, 1)) if eps is not None else None
    cores = []
    ranks = []
    c = a.reshape(-1)
    r0 = 1
    for nk in a.shape[:-1]:
        c = c.reshape(r0 * nk, -1)
        u, s, vt = np.linalg.svd(c, full_matrices=False)
        if cap is not None:
            rk = int(min(cap, c.shape[0], c.shape[1]))
        elif norm == 0.0:
            rk = 1
        else:
            rk = smallest_rank(s, budget)
        cores.append(u[:, :rk].reshape(r0, nk, rk))
        c = s[:rk, None] * vt[:rk]
        ranks.append(rk)
        r0 = rk
    cores.append(c)
    approx = tt_full(cores)
    err = float(np.linalg.norm(a - approx.reshape(a.shape)))
    return {
        "ranks": ranks,
        "n_params": int(sum(g.size for g in cores)),
        "rel_error": err / norm if norm > 0 else 0.0,
        "factors": cores,
        "approx": approx.reshape(a.shape),
        "norm": norm,
    }


def tt_full(cores: list[np.ndarray]) -> np.ndarray:
    """Contract TT cores back into a full tensor."""
    out = cores[0]
    for g in cores[1:]:
        out = np.tensordot(out, g, axes=([-1], [0]))
    if out.shape[0] == 1:
        out = out[0]
    return out


def cp_als(a: np.ndarray, rank: int, max_sweeps: int = 200, tol: float = 1e-10) -> dict:
    """Rank-R CP decomposition by alternating least squares (Kolda and Bader).

    The start is deterministic: each factor begins with the leading left
    singular vectors of its mode unfolding (columns beyond the mode size are
    filled with a fixed cosine pattern), so reruns give the same answer.
    ``converged`` is False when the error still moved after ``max_sweeps``.
    """
    d = a.ndim
    norm = float(np.linalg.norm(a))
    converged = False
    factors = []
    for k, nk in enumerate(a.shape):
        u = np.linalg.svd(unfold(a, k), full_matrices=False)[0]
        f = np.zeros((nk, rank))
        m = min(rank, u.shape[1])
        f[:, :m] = u[:, :m]
        for j in range(m, rank):
            f[:, j] = np.cos(np.arange(nk) * (j + 1) + k + 1.0)
        factors.append(f)
    weights = np.ones(rank)
    prev = math.inf
    sweeps = 0
    err = norm
    for sweeps in range(1, max_sweeps + 1):
        for k in range(d):
            others = [factors[j] for j in range(d) if j != k]
            gram = np.ones((rank, rank))
            for f in others:
                gram *= f.T @ f
            kr = _khatri_rao(others)
            mttkrp = _unfold_c(a, k) @ kr
            f = mttkrp @ np.linalg.pinv(gram)
            weights = np.linalg.norm(f, axis=0)
            weights[weights == 0] = 1.0
            factors[k] = f / weights
        approx = cp_full(factors, weights)
        err = float(np.linalg.norm(a - approx))
        if abs(prev - err) <= tol * max(norm, 1.0):
            converged = True
            break
        prev = err
    return {
        "ranks": [rank],
        "n_params": int(rank * sum(a.shape)),
        "rel_error": err / norm if norm > 0 else 0.0,
        "factors": factors,
        "weights": weights,
        "approx": cp_full(factors, weights),
        "sweeps": sweeps,
        "converged": converged,
        "norm": norm,
    }


def _unfold_c(a: np.ndarray, k: int) -> np.ndarray:
    """Mode-k unfolding with the remaining modes in their natural order."""
    return np.moveaxis(a, k, 0).reshape(a.shape[k], -1)


def _khatri_rao(mats: list[np.ndarray]) -> np.ndarray:
    out = mats[0]
    for m in mats[1:]:
        out = (out[:, None, :] * m[None, :, :]).reshape(-1, out.shape[1])
    return out


def cp_full(factors: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    shape = tuple(f.shape[0] for f in factors)
    kr = _khatri_rao(factors[1:]) if len(factors) > 1 else np.ones((1, len(weights)))
    return ((factors[0] * weights) @ kr.T).reshape(shape)


def fit_quality(a: np.ndarray, b: np.ndarray) -> dict:
    """Relative error, RMSE and R^2 = 1 - SSE/SST (SST around the mean of a)."""
    diff = a - b
    sse = float(np.sum(diff * diff))
    norm = float(np.linalg.norm(a))
    sst = float(np.sum((a - a.mean()) ** 2)) if a.size else 0.0
    return {
        "abs_error": math.sqrt(sse),
        "rel_error": math.sqrt(sse) / norm if norm > 0 else None,
        "rmse": math.sqrt(sse / a.size) if a.size else None,
        "r2": 1.0 - sse / sst if sst > 0 else None,
    }


def randomized_svd_rank(a: np.ndarray, eps: float, seed: int, oversample: int = 5):
    """Randomized range finder (Halko, Martinsson and Tropp 2011).

    The sketch grows in blocks until the measured error of the projected,
    truncated approximation is under ``eps * ||A||``.  Returns the rank used
    and the measured relative error; the rank may exceed the minimum.
    """
    m, n = a.shape
    norm = float(np.linalg.norm(a))
    if norm == 0.0:
        return 1, 0.0
    rng = np.random.default_rng(seed)
    k = 1
    full = min(m, n)
    while True:
        width = min(full, k + oversample)
        omega = rng.standard_normal((n, width))
        y = a @ omega
        y = a @ (a.T @ y)
        q, _ = np.linalg.qr(y)
        b = q.T @ a
        ub, s, vt = np.linalg.svd(b, full_matrices=False)
        r = smallest_rank(s, eps * norm)
        approx = (q @ ub[:, :r]) @ (s[:r, None] * vt[:r])
        err = float(np.linalg.norm(a - approx))
        if err < eps * norm or width >= full:
            return r, err / norm
        k = min(full, 2 * k)

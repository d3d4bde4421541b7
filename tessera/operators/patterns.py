"""A few patterns that explain a tensor of cells: CP decomposition by alternating least squares.

Each sweep updates one mode after the other.  The cells meet the other modes' factors
by joins, and sums over the cells give the normal equations, of which only a
rank x rank matrix reaches the driver.  Factors are tables ``i, f0, f1, ..`` and are
stored after each update, so modes and cells may exceed a task.

A good start comes from the tensor seen through the leading vectors of each mode: this
small core is fitted from many random starts, and the best fit is kept.  The vectors of
a mode longer than ``WIDE`` are found from the tensor already seen through the other
modes, so what reaches the driver grows with a mode's length, not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import cells as ct
from tessera.session import written

CORE = 12  # leading vectors of each mode that the start looks through
STARTS = 24
WIDE = 1024  # a longer mode gets no matrix of its length squared
LEAST_GAIN = 1e-6  # sweeps end when the error falls by less than this share


def _fit(core: np.ndarray, rank: int, rng: np.random.Generator, sweeps: int = 300) -> tuple[float, list[np.ndarray]]:
    """Alternating least squares on an array; its error and factors."""
    letters = "abcdefgh"[:core.ndim]
    factors = [rng.standard_normal((n, rank)) for n in core.shape]
    error, size = math.inf, float(np.sum(core ** 2))
    for _ in range(sweeps):
        for k in range(core.ndim):
            others = [m for m in range(core.ndim) if m != k]
            m = np.einsum(f"{letters},{','.join(letters[o] + 'r' for o in others)}->{letters[k]}r", core, *(factors[o] for o in others))
            gram = np.prod([factors[o].T @ factors[o] for o in others], axis=0)
            factors[k] = m @ np.linalg.pinv(gram, rcond=1e-12)
        now = size - 2 * float(np.sum(m * factors[-1])) + float(np.sum(gram * (factors[-1].T @ factors[-1])))
        if error - now <= 1e-9 * size:
            break
        error = now
    return now, factors


def _leading(cells: DataFrame, shape: Sequence[int], count: int) -> list[np.ndarray]:
    """Up to ``count`` leading vectors of each mode."""
    names, rng = ct.indices(len(shape)), np.random.default_rng(7)
    vectors = {k: ct.spectrum(cells, names[k], n)[1][:, :count] for k, n in enumerate(shape) if n <= WIDE}
    for k in sorted(set(range(len(shape))) - set(vectors)):
        others = [m for m in range(len(shape)) if m != k]
        views = [vectors[m] if m in vectors else rng.standard_normal((shape[m], 4 * count)) for m in others]
        seen = cells
        for m, view in zip(others, views, strict=True):
            seen = ct.multiply(seen, names[m], view)
        sizes = [view.shape[1] for view in views]
        seen = written(seen.select(F.col(names[k]).alias("row"), ct.raveled([names[m] for m in others], sizes).alias("col"), "v"), "leading")
        s, right = ct.spectrum(seen, "col", math.prod(sizes))
        scale = np.where(s[:count] > 1e-12 * s[0], s[:count], np.inf)
        vectors[k] = ct.collected(ct.multiply(seen, "col", right[:, :count] / scale), "row", "col", (shape[k], len(scale)))
    return [vectors[k] for k in range(len(shape))]


def _start(cells: DataFrame, shape: Sequence[int], rank: int) -> list[DataFrame]:
    names = ct.indices(len(shape))
    vectors = _leading(cells, shape, max(CORE, rank))
    small = cells
    for name, u in zip(names, vectors, strict=True):
        small = ct.multiply(small, name, u)
    core = np.zeros([u.shape[1] for u in vectors])
    for *at, v in small.select(*names, "v").collect():  # at most CORE or rank cells a side
        core[tuple(at)] = v
    rng = np.random.default_rng(7)
    _, factors = min((_fit(core, rank, rng) for _ in range(STARTS)), key=lambda found: found[0])
    columns = ["i", *(f"f{r}" for r in range(rank))]
    return [cells.sparkSession.createDataFrame([(i, *row) for i, row in enumerate((u @ f).tolist())], columns)
            for u, f in zip(vectors, factors, strict=True)]


def _gram(factor: DataFrame, rank: int) -> np.ndarray:
    sums = [F.sum(F.col(f"f{a}") * F.col(f"f{b}")) for a in range(rank) for b in range(rank)]
    return np.array([v or 0.0 for v in factor.agg(*sums).first()]).reshape(rank, rank)


def _sums(cells: DataFrame, factors: list[DataFrame], k: int, rank: int) -> DataFrame:
    """For each index of mode k and each pattern: the cells times the other modes' factors, summed."""
    met, weight = cells, [F.col("v")] * rank
    for m, factor in enumerate(factors):
        if m != k:
            met = met.join(factor.select(F.col("i").alias(f"i{m}"), *(F.col(f"f{r}").alias(f"f{m}_{r}") for r in range(rank))), f"i{m}")
            weight = [w * F.col(f"f{m}_{r}") for r, w in enumerate(weight)]
    return met.groupBy(F.col(f"i{k}").alias("i")).agg(*(F.sum(w).alias(f"m{r}") for r, w in enumerate(weight)))


def cp(cells: DataFrame, shape: Sequence[int], rank: int, most_sweeps: int = 30) -> tuple[list[DataFrame], list[float]]:
    """Factors of each mode (``i, f0, f1, ..``) and the relative error after each sweep."""
    size = ct.norm(cells)
    factors = _start(cells, shape, rank)
    if not size:
        return factors, [0.0]
    grams, errors = [_gram(f, rank) for f in factors], []
    for _ in range(most_sweeps):
        for k in range(len(shape)):
            gram = np.prod([g for m, g in enumerate(grams) if m != k], axis=0)
            solve = np.linalg.pinv(gram, rcond=1e-12)
            new = [sum(F.col(f"m{s}") * F.lit(float(solve[s, r])) for s in range(rank)).alias(f"f{r}") for r in range(rank)]
            found = written(_sums(cells, factors, k, rank).select("*", *new), "patterns")
            factors[k], grams[k] = found.drop(*(f"m{r}" for r in range(rank))), _gram(found, rank)
        inner = found.agg(F.sum(sum(F.col(f"m{r}") * F.col(f"f{r}") for r in range(rank)))).first()[0]
        square = size ** 2 - 2 * inner + float(np.sum(gram * grams[-1]))
        errors.append(math.sqrt(max(square, 0.0)) / size)
        if len(errors) > 1 and errors[-2] - errors[-1] <= LEAST_GAIN * errors[-2]:
            break
    return factors, errors


def unit_patterns(factors: list[DataFrame], rank: int) -> tuple[list[DataFrame], list[float]]:
    """Factors as unit vectors, ``i, vec``, and the patterns' weights, largest first.

    In every mode but the first the entry of largest magnitude is positive.
    """
    names = [f"f{r}" for r in range(rank)]
    norms = np.array([np.sqrt(np.diag(_gram(f, rank))) for f in factors])
    weights = norms.prod(axis=0)
    signs = np.array([[math.copysign(1.0, v or 1.0) for v in f.agg(*(F.max_by(n, F.abs(n)) for n in names)).first()] for f in factors])
    signs[0] = signs[1:].prod(axis=0)
    order = np.argsort(-weights, kind="stable")
    scale = signs / np.where(norms > 0, norms, np.inf)
    return [f.select("i", F.array(*(F.col(names[r]) * F.lit(float(scale[k, r])) for r in order)).alias("vec"))
            for k, f in enumerate(factors)], weights[order].tolist()

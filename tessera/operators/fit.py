"""Keyed least-squares fits as partial and final aggregates (TSQR).

``triangles`` reduces a design table ``(groups.., x array<double>, y double)``
to one small summary per group: the R factor of ``[X y]`` (q x q with
q = len(x) + 1), the row count and the column sums.  It runs in two steps:

1. ``mapInArrow`` folds the rows of every group seen by an input partition
   into a triangle.  This is narrow (no shuffle) and splits a hot group
   across as many tasks as hold its rows.
2. Only the triangles shuffle; ``applyInPandas`` stacks and re-factors them.

``lag_partials`` produces the same summaries straight from series rows
``(groups.., t, value)``: it shuffles only those narrow rows by (group,
block) and builds each block's lag matrix in NumPy, so lag designs are never
materialised as rows.

State is O(q^2) per group whatever the row count.  From the summary every
solver, the condition number and the residual norm of any weight vector on
those rows follow exactly (Demmel et al., communication-optimal QR), so the
design rows never have to be joined with the fitted models.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import linalg as la
from tessera.operators.partitioning import spread

SUMMARY_FIELDS = [
    T.StructField("n", T.LongType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("r", T.ArrayType(T.DoubleType())),
    T.StructField("s", T.ArrayType(T.DoubleType())),
]


def _group_schema(df: DataFrame, groups: Sequence[str]) -> T.StructType:
    fields = {f.name: f for f in df.schema.fields}
    return T.StructType([fields[g] for g in groups] + SUMMARY_FIELDS)


def _partial(groups: list[str], x: str, y: str, out_schema: pa.Schema, derive=None):
    def run(batches):
        state: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            lengths = pc.list_value_length(batch.column(x)).to_numpy(zero_copy_only=False)
            if derive is None:
                keys = batch.select(groups).to_pandas()
            else:
                keys = batch.select(groups[:-1]).to_pandas()
                keys[groups[-1]] = derive(batch)
            yv = batch.column(y).to_numpy(zero_copy_only=False).astype(np.float64)
            for length in np.unique(lengths):
                rows = np.nonzero(lengths == length)[0]
                xs = pc.list_flatten(batch.column(x).take(pa.array(rows)))
                xm = xs.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), int(length))
                m = np.hstack([xm, yv[rows, None]])
                sub = keys.iloc[rows]
                for key, idx in sub.groupby(groups, sort=False, dropna=False).indices.items():
                    key = key if isinstance(key, tuple) else (key,)
                    block = m[idx]
                    prev = state.get(key)
                    if prev is None:
                        state[key] = [la.qr_triangle(block), len(idx), block.sum(axis=0)]
                    else:
                        prev[0] = la.qr_triangle(np.vstack([prev[0], block]))
                        prev[1] += len(idx)
                        prev[2] = prev[2] + block.sum(axis=0)
        if state:
            cols = {g: [k[i] for k in state] for i, g in enumerate(groups)}
            cols["n"] = [v[1] for v in state.values()]
            cols["q"] = [v[0].shape[0] for v in state.values()]
            cols["r"] = [v[0].ravel().tolist() for v in state.values()]
            cols["s"] = [v[2].tolist() for v in state.values()]
            yield pa.RecordBatch.from_pydict(cols, schema=out_schema)
    return run


def _merge(groups: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = int(pdf["q"].iloc[0])
        blocks = [np.asarray(r, dtype=np.float64).reshape(q, q) for r in pdf["r"]]
        r = la.merge_triangles(blocks, q)
        s = np.sum([np.asarray(v, dtype=np.float64) for v in pdf["s"]], axis=0)
        out = {g: [pdf[g].iloc[0]] for g in groups}
        out.update(n=[int(pdf["n"].sum())], q=[q], r=[r.ravel().tolist()], s=[s.tolist()])
        return pd.DataFrame(out)
    return run


def partial_triangles(design: DataFrame, groups: Sequence[str], x: str = "x", y: str = "y",
                      derived: tuple[str, Sequence[str], object] | None = None) -> DataFrame:
    """Per input partition, one summary row (n, q, r, s) per group seen there.

    A group may appear once per partition; merge them with ``triangles`` or
    inside a later grouped step that needs all of a key's summaries anyway.
    ``derived = (name, columns, fn)`` adds a last, long-typed group key
    computed inside the task by ``fn(arrow_batch)`` from ``columns``.
    """
    groups = list(groups)
    extra_cols: list[str] = []
    derive = None
    if derived is not None:
        name, extra_cols, derive = derived
        extra_cols = [c for c in extra_cols if c not in groups]
        base = _group_schema(design, groups)
        schema = T.StructType(base.fields[:len(groups)] + [T.StructField(name, T.LongType())] + SUMMARY_FIELDS)
        groups_out = groups + [name]
    else:
        schema = _group_schema(design, groups)
        groups_out = groups
    arrow_schema = pa.schema([
        pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields
    ])
    return design.select(*groups, *extra_cols, x, y).mapInArrow(
        _partial(groups_out, x, y, arrow_schema, derive), schema)


def merged(partials: DataFrame, groups: Sequence[str]) -> DataFrame:
    """One summary row (n, q, r, s) per group from partial summaries of it."""
    groups = list(groups)
    partial = partials.select(*groups, "n", "q", "r", "s")
    return spread(partial, *groups).groupBy(*groups).applyInPandas(_merge(groups), partial.schema)


def bounded_partials(design: DataFrame, groups: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """``partial_triangles`` tree-merged over input partitions.

    A group spread over many input partitions has one summary per partition;
    merging them ``MERGE_FANOUT`` partitions at a time keeps the number any
    later step gathers per group bounded.
    """
    partials = partial_triangles(design, list(groups), x, y).withColumn(
        "_block", F.spark_partition_id().cast("long"))
    return tree_merged(partials, list(groups), "_block").drop("_block")


def triangles(design: DataFrame, groups: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """One summary row (n, q, r, s) per group of the design table."""
    return merged(bounded_partials(design, groups, x, y), groups)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.DateType):
        return pa.date32()
    if isinstance(dt, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(f"unsupported group type {dt}")


def unpack(row_r, q: int) -> np.ndarray:
    return np.asarray(row_r, dtype=np.float64).reshape(q, q)


# ---------------------------------------------------------------------------
# Fitting and scoring from summaries
# ---------------------------------------------------------------------------

FIT_FIELDS = [
    T.StructField("solver", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_val", T.LongType()),
    T.StructField("cond", T.DoubleType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("val_sse", T.DoubleType()),
    T.StructField("val_sum", T.DoubleType()),
    T.StructField("train_sse", T.DoubleType()),
    T.StructField("status", T.StringType()),
]


def fit_and_score(train: DataFrame, val: DataFrame | None, groups: Sequence[str],
                  solvers: Sequence[str] = ("lstsq", "qr", "svd")) -> DataFrame:
    """Fit every solver on the training summary and score it on the validation one.

    Output: one row per group and solver with the weights, the condition
    number of the training design, training and validation residual sums.
    ``status`` is 'ok', 'singular' (solver needs full rank; weights null)
    or 'too_short' (no training row).  Groups are the union of both sides.
    """
    groups = list(groups)
    tr = train.select(*groups, *[F.col(c).alias(f"tr_{c}") for c in ("n", "q", "r", "s")])
    if val is not None:
        va = val.select(*groups, *[F.col(c).alias(f"va_{c}") for c in ("n", "q", "r", "s")])
        both = tr.join(va, on=groups, how="full")
    else:
        both = tr.select("*", *[F.lit(None).cast(tr.schema[f"tr_{c}"].dataType).alias(f"va_{c}")
                                for c in ("n", "q", "r", "s")])
    fields = {f.name: f for f in both.schema.fields}
    schema = T.StructType([fields[g] for g in groups] + FIT_FIELDS)
    solvers = list(solvers)

    def run(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                base = {g: rec[g] for g in groups}
                n_tr = _count(rec["tr_n"])
                n_va = _count(rec["va_n"])
                if n_tr == 0:
                    for s in solvers:
                        rows.append({**base, "solver": s, "n_train": n_tr, "n_val": n_va, "cond": None,
                                     "coef": None, "val_sse": None, "val_sum": None, "train_sse": None,
                                     "status": "too_short"})
                    continue
                q = int(rec["tr_q"])
                rt = unpack(rec["tr_r"], q)
                res = la.solve_from_triangle(rt, n_tr, solvers)
                rv = unpack(rec["va_r"], q) if n_va else None
                sv = np.asarray(rec["va_s"], dtype=np.float64) if n_va else None
                for s in solvers:
                    w = res[s]
                    row = {**base, "solver": s, "n_train": n_tr, "n_val": n_va,
                           "cond": _finite_or_inf(res["cond"]), "coef": None, "val_sse": None,
                           "val_sum": None, "train_sse": None, "status": "ok"}
                    if w is None:
                        row["status"] = "singular"
                    else:
                        row["coef"] = w.tolist()
                        row["train_sse"] = la.residual_sum_squares(rt, w)
                        if n_va:
                            row["val_sse"] = la.residual_sum_squares(rv, w)
                            row["val_sum"] = float(sv[-1] - sv[:-1] @ w)
                    rows.append(row)
            yield pd.DataFrame(rows, columns=schema.fieldNames())

    return both.mapInPandas(run, schema)


def _count(v) -> int:
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return 0
    return int(v)


def _finite_or_inf(v):
    if v is None:
        return None
    return float(v)


def std_from_moments(n: str = "n_val", sse: str = "val_sse", total: str = "val_sum"):
    """Sample standard deviation of residuals from their count, SSE and sum."""
    var = (F.col(sse) - F.col(total) * F.col(total) / F.col(n)) / (F.col(n) - 1)
    return F.when(F.col(n) >= 2, F.sqrt(F.greatest(var, F.lit(0.0))))


def dot(x: str, coef: str):
    """x . coef as a JVM-side array expression."""
    return F.aggregate(F.zip_with(F.col(x), F.col(coef), lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def _merge_rows(rows: list[dict], q: int):
    """Merge partial summaries (n, r, s) of one group into (n, R, s)."""
    if not rows:
        return 0, None, None
    r = la.merge_triangles([np.asarray(x["r"], dtype=np.float64).reshape(q, q) for x in rows], q)
    s = np.sum([np.asarray(x["s"], dtype=np.float64) for x in rows], axis=0)
    return int(sum(int(x["n"]) for x in rows)), r, s


def fit_split(partials: DataFrame, groups: Sequence[str], solvers: Sequence[str] = ("lstsq", "qr", "svd"),
              split: str | None = "split", train: str = "train", val: str = "val") -> DataFrame:
    """Merge, fit and score in one grouped step over partial summaries.

    ``partials`` comes from ``partial_triangles`` grouped by ``groups`` (and
    ``split`` when given).  Each group's partial rows meet once: the
    training ones are merged and solved, the validation ones merged and used
    to score.  Only the small summaries shuffle, and the plan above them
    runs once.  Output columns are those of ``fit_and_score``.
    """
    groups = list(groups)
    fields = {f.name: f for f in partials.schema.fields}
    schema = T.StructType([fields[g] for g in groups] + FIT_FIELDS)
    solvers = list(solvers)
    names = schema.fieldNames()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        base = {g: pdf[g].iloc[0] for g in groups}
        q = int(pdf["q"].iloc[0])
        recs = pdf.to_dict("records")
        if split is None:
            tr_rows, va_rows = recs, []
        else:
            tr_rows = [x for x in recs if x[split] == train]
            va_rows = [x for x in recs if x[split] == val]
        n_tr, rt, _ = _merge_rows(tr_rows, q)
        n_va, rv, sv = _merge_rows(va_rows, q)
        out = []
        if n_tr == 0:
            for s in solvers:
                out.append({**base, "solver": s, "n_train": 0, "n_val": n_va, "cond": None, "coef": None,
                            "val_sse": None, "val_sum": None, "train_sse": None, "status": "too_short"})
            return pd.DataFrame(out, columns=names)
        res = la.solve_from_triangle(rt, n_tr, solvers)
        for s in solvers:
            w = res[s]
            row = {**base, "solver": s, "n_train": n_tr, "n_val": n_va, "cond": _finite_or_inf(res["cond"]),
                   "coef": None, "val_sse": None, "val_sum": None, "train_sse": None, "status": "ok"}
            if w is None:
                row["status"] = "singular"
            else:
                row["coef"] = w.tolist()
                row["train_sse"] = la.residual_sum_squares(rt, w)
                if n_va:
                    row["val_sse"] = la.residual_sum_squares(rv, w)
                    row["val_sum"] = float(sv[-1] - sv[:-1] @ w)
            out.append(row)
        return pd.DataFrame(out, columns=names)

    return spread(partials, *groups).groupBy(*groups).applyInPandas(run, schema)


# ---------------------------------------------------------------------------
# Lag summaries straight from series rows
# ---------------------------------------------------------------------------

# Positions per block of a lag fit, and design rows folded per QR step.
LAG_BLOCK = 1 << 18
FOLD_CHUNK = 1 << 12


def _block_columns(t: str, size: int, halo: int):
    """Block of a position, and the blocks a row is sent to (its own, plus the next one for the last ``halo``)."""
    blk = F.floor(F.col(t) / F.lit(size)).cast("long")
    in_halo = (F.col(t) % F.lit(size)) >= F.lit(size - halo)
    targets = F.when(in_halo & F.lit(halo > 0), F.array(blk, blk + 1)).otherwise(F.array(blk))
    return blk, targets


def lag_partials(series: DataFrame, groups: Sequence[str], lags: Sequence[int], intercept: bool,
                 t: str = "t", value: str = "value", block: int = LAG_BLOCK,
                 tag: tuple[str, object] | None = None, chunk: int = FOLD_CHUNK) -> DataFrame:
    """Partial least-squares summaries of lag designs, built from series rows.

    ``series`` holds ``(groups.., t, value)`` with dense positions ``t`` per
    group.  For every lag order p the design row at position t is
    ``[1?, v(t-1), .., v(t-p)]`` with target ``v(t)``; it is used when
    ``t >= p`` and its p + 1 values are present (the rule of
    ``lags.design_rows``).

    Positions are cut into blocks of ``block``; the last ``max(lags)`` rows
    of a block are also sent to the next block, so every lag of a block's
    own rows is found inside (group, block).  Only the narrow series rows
    shuffle; each bounded (group, block) views its values through a NumPy
    sliding window and folds the valid design rows into the triangle of
    ``[X y]`` ``chunk`` rows at a time, so the wide design never exists
    as rows, a task holds at most one chunk of it, and a hot group is spread
    over its blocks.  Block summaries of one key are then tree-merged
    (``MERGE_FANOUT`` blocks at a time), so a key ends with at most one
    summary per ``block * MERGE_FANOUT`` rows.

    Output: ``groups``, ``lags`` (int), the optional tag, and the summary
    columns ``n, q, r, s`` — a few rows per (group, lag[, tag]); merge them
    with ``fit_split`` or any grouped step.  ``tag = (name, fn)`` adds
    a long key: ``fn(t_of_targets: ndarray, first_row: dict)`` returns one
    id per design row, and rows are summarised per id.
    """
    groups = list(groups)
    lags = sorted({int(p) for p in lags})
    pmax = max(lags)
    size = max(int(block), pmax, 1)
    blk, targets = _block_columns(t, size, pmax)
    rows = series.select(*groups, F.col(t).cast("long").alias("_t"), F.col(value).cast("double").alias("_v"),
                         blk.alias("_home"), F.explode(targets).alias("_blk"))
    fields = {f.name: f for f in series.schema.fields}
    out_fields = [fields[g] for g in groups] + [T.StructField("lags", T.IntegerType())]
    if tag is not None:
        out_fields.append(T.StructField(tag[0], T.LongType()))
    out_fields.append(T.StructField("_block", T.LongType()))
    schema = T.StructType(out_fields + SUMMARY_FIELDS)
    names = schema.fieldNames()
    extra = 1 if intercept else 0
    tag_fn = tag[1] if tag is not None else None

    def fold(win: np.ndarray, at: np.ndarray, p: int):
        """Triangle, count and column sums of the design rows whose windows start at ``at``."""
        r, total = None, np.zeros(p + extra + 1)
        step = max(int(chunk), 1)
        for st in range(0, len(at), step):
            w = win[at[st:st + step]]
            cols = [np.ones((len(w), 1))] if extra else []
            m = np.hstack(cols + [w[:, pmax - p:pmax][:, ::-1], w[:, pmax:]])
            r = la.qr_triangle(m if r is None else np.vstack([r, m]))
            total += m.sum(axis=0)
        return r, len(at), total

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        tv = pdf["_t"].to_numpy(dtype=np.int64)
        vv = pdf["_v"].to_numpy(dtype=np.float64, na_value=np.nan)
        own = pdf["_home"].to_numpy() == pdf["_blk"].to_numpy()
        t0 = int(tv.min())
        dense = np.full(int(tv.max()) - t0 + 1 + pmax, np.nan)
        dense[tv - t0 + pmax] = vv
        # missing[i] = number of absent values in dense[:i]
        missing = np.concatenate([[0], np.cumsum(np.isnan(dense))])
        win = np.lib.stride_tricks.sliding_window_view(dense, pmax + 1)
        tt = np.sort(tv[own])
        start = tt - t0          # window of position t covers dense[start .. start + pmax]
        end = start + pmax + 1
        base = {g: pdf[g].iloc[0] for g in groups}
        base["_block"] = int(pdf["_blk"].iloc[0])
        tags = tag_fn(tt, {**base, **pdf.iloc[0].to_dict()}) if tag_fn is not None else None
        out = []
        for p in lags:
            ok = (tt >= p) & (missing[end] - missing[end - p - 1] == 0)
            rows = np.flatnonzero(ok)
            if not len(rows):
                continue
            if tags is None:
                parts = [(None, rows)]
            else:
                tk = tags[rows]
                parts = [(int(k), rows[tk == k]) for k in np.unique(tk)]
            for k, sel in parts:
                r, n, total = fold(win, start[sel], p)
                row = {**base, "lags": p, "n": n, "q": p + extra + 1, "r": r.ravel().tolist(), "s": total.tolist()}
                if tag is not None:
                    row[tag[0]] = k
                out.append(row)
        return pd.DataFrame(out, columns=names)

    blocks = spread(rows, *groups, "_blk").groupBy(*groups, "_blk").applyInPandas(run, schema)
    keys = [*groups, "lags"] + ([tag[0]] if tag is not None else [])
    return tree_merged(blocks, keys, "_block", levels=1).drop("_block")


# ---------------------------------------------------------------------------
# Tree merge of block summaries
# ---------------------------------------------------------------------------

MERGE_FANOUT = 1024
MERGE_LEVELS = 2


def _merge_runs(keys: list[str], names: list[str]):
    """mapInPandas body: rows arrive sorted by ``keys``; merge each run of equal keys into one summary."""

    def merge_frame(pdf: pd.DataFrame) -> pd.DataFrame:
        kv = pdf[keys].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (kv[1:] != kv[:-1]).any(axis=1)]))
        ends = np.append(starts[1:], len(pdf))
        multi = (ends - starts) > 1
        single = pdf.iloc[starts[~multi]][names]
        if not multi.any():
            return single
        rows = []
        for st, en in zip(starts[multi], ends[multi]):
            q = int(pdf["q"].iloc[st])
            r = la.merge_triangles([np.asarray(v, dtype=np.float64).reshape(q, q) for v in pdf["r"].iloc[st:en]], q)
            sums = np.sum([np.asarray(v, dtype=np.float64) for v in pdf["s"].iloc[st:en]], axis=0)
            row = {k: pdf[k].iloc[st] for k in keys}
            row.update(n=int(pdf["n"].iloc[st:en].sum()), q=q, r=r.ravel().tolist(), s=sums.tolist())
            rows.append(row)
        return pd.concat([single, pd.DataFrame(rows, columns=names)], ignore_index=True)

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None and len(carry):
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[keys].iloc[-1]
            tail = (pdf[keys] == last).all(axis=1).to_numpy()
            carry = pdf[tail].reset_index(drop=True)
            if (~tail).any():
                yield merge_frame(pdf[~tail].reset_index(drop=True))
        if carry is not None and len(carry):
            yield merge_frame(carry)

    return run


def tree_merged(partials: DataFrame, keys: Sequence[str], block: str,
                fanout: int = MERGE_FANOUT, levels: int = MERGE_LEVELS) -> DataFrame:
    """Merge summaries of the same ``keys`` along their block numbers, ``fanout`` at a time.

    A key holding a large share of the rows has one summary per block; each
    level merges groups of ``fanout`` neighbouring blocks, so after ``levels``
    levels a key keeps at most one summary per ``fanout ** levels`` blocks and
    no later step gathers an unbounded number of them.  Each level sorts the
    (small) summaries within hash partitions and merges runs of equal keys in
    one pass, so keys with a single summary pass through untouched.  Keys
    must not be null.
    """
    keys = list(keys)
    out = partials
    for _ in range(levels):
        coarse = out.withColumn(block, F.floor(F.col(block) / F.lit(fanout)).cast("long"))
        group = [*keys, block]
        names = coarse.schema.fieldNames()
        out = (spread(coarse, *group).sortWithinPartitions(*group)
               .mapInPandas(_merge_runs(group, names), coarse.schema))
    return out

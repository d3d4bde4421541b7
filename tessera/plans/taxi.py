"""Forecasting jobs over the taxi order counts.

Every job reads the raw ``taxi_counts`` reports from a folder, cleans them
into keyed series (one per zone and feed) and runs its fits keyed by series,
so the number of series only changes how many groups Spark schedules.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import linalg as la
from tessera.operators.fit import dot, fit_split, lag_partials, merged, std_from_moments, unpack
from tessera.operators.forecast import recursive_path
from tessera.operators.grids import with_grid
from tessera.operators.lags import design_rows
from tessera.operators.partitioning import spread
from tessera.operators.positions import day_bucket, dense_positions, split_at
from tessera.session import results_folder, written
from tessera.sources import taxi
from tessera.sources.tables import read_table

KEYS = taxi.SERIES_KEYS
CUT = "2018-08-01"
LAG = 10
SWEEP_LAGS = (5, 10, 50)
SIZE_FRACTIONS = (0.1, 0.25, 0.5, 1.0)


def split_series(raw: DataFrame, cut: str = CUT, overlap: bool = True, total: str | None = None) -> DataFrame:
    """Distinct reports split at the cut, positions renumbered within each split.

    With ``total`` every row also carries its split's row count.
    """
    rows = taxi.distinct_reports(raw).select(*KEYS, "ts", F.col("num_orders").cast("double").alias("value"))
    parts = split_at(rows, "ts", cut, overlap)
    return dense_positions(parts, [*KEYS, "split"], ["ts"], day_bucket("ts"), total=total)


def split_design(raw: DataFrame, p: int = LAG, intercept: bool = True) -> DataFrame:
    return design_rows(split_series(raw), [*KEYS, "split"], p, intercept, keep=["ts"])


def all_keys(raw: DataFrame) -> DataFrame:
    return taxi.with_slot(raw).where(F.col("ts").isNotNull()).select(*KEYS).distinct()


def train_models(raw: DataFrame, solvers=("lstsq", "qr", "svd", "normal"), p: int = LAG,
                 series: DataFrame | None = None) -> DataFrame:
    """Lag-p models with intercept per series and solver, fitted on the training split."""
    series = series if series is not None else split_series(raw)
    train = series.where(F.col("split") == "train")
    return fit_split(lag_partials(train, [*KEYS, "split"], [p], intercept=True), KEYS, solvers, split=None)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def taxi_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean keyed series table: one row per report, parsed slot, dense position.

    It is stored by zone; reports whose time does not parse are stored beside it.
    """
    raw = taxi.read_reports(spark, folder)
    written(taxi.quarantine(raw), "taxi_quarantine")
    return written(taxi.series(raw), "taxi_series", "zone_id")


def taxi_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every series: raw rows, copies, nulls, late reports, range, gaps."""
    raw = taxi.read_reports(spark, folder)
    per_slot = raw.groupBy(*KEYS, "datetime").agg(
        F.count(F.lit(1)).alias("c"),
        F.first("num_orders").alias("num_orders"),
        F.first("received_at").alias("received_at"),
    ).withColumn("ts", taxi.parse_slot("datetime"))
    late = F.col("received_at") > F.col("ts") + F.expr("INTERVAL 70 MINUTES")
    prof = per_slot.groupBy(*KEYS).agg(
        F.sum("c").alias("raw_rows"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("num_orders").isNull()).alias("null_orders"),
        F.count_if(late).alias("late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("ts").alias("n_parsed"),
    )

    def seconds(ts: str) -> Column:  # from the parts, since a session's time zone may skip or repeat an hour
        return F.unix_date(F.to_date(ts)) * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    slots = F.floor((seconds("last_ts") - seconds("first_ts")) / F.lit(600)) + 1
    report = prof.select(
        *KEYS,
        F.col("raw_rows").cast("long"),
        (F.col("raw_rows") - F.col("n")).cast("long").alias("copies"),
        F.col("n").cast("long"),
        F.col("null_orders").cast("long"),
        F.col("late").cast("long"),
        "first_ts", "last_ts",
        F.when(F.col("n_parsed") > 0, slots - F.col("n_parsed")).cast("long").alias("gaps"),
    )
    return written(report, "taxi_quality")


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training and validation rows per series with and without the boundary day in both."""
    rows = taxi.distinct_reports(taxi.read_reports(spark, folder))
    cut = F.to_timestamp_ntz(F.lit(CUT))
    nxt = cut + F.expr("INTERVAL 1 DAY")
    agg = rows.groupBy(*KEYS).agg(
        F.count_if(F.col("ts") < nxt).alias("tr_o"),
        F.count_if(F.col("ts") >= cut).alias("va_o"),
        F.count_if(F.col("ts") < cut).alias("tr_d"),
    )
    both = F.array(
        F.struct(F.lit(True).alias("overlap"), F.col("tr_o").alias("n_train"), F.col("va_o").alias("n_val")),
        F.struct(F.lit(False).alias("overlap"), F.col("tr_d").alias("n_train"), F.col("va_o").alias("n_val")),
    )
    return agg.select(*KEYS, F.inline(both)).select(
        *KEYS, "overlap", F.col("n_train").cast("long"), F.col("n_val").cast("long"))


def lag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Lag-10 design rows with intercept for every series, per split."""
    d = split_design(taxi.read_reports(spark, folder))
    return d.select(*KEYS, "split", "t", "ts", "x", "y")


def fit_models(spark: SparkSession, folder: str) -> DataFrame:
    """Model table: lag-10 weights with intercept per series and solver."""
    raw = taxi.read_reports(spark, folder)
    fits = train_models(raw)
    keyed = with_grid(all_keys(raw), ["solver"], [(s,) for s in la.SOLVERS])
    models = keyed.join(fits, on=[*KEYS, "solver"], how="left").select(
        *KEYS, "solver", F.lit(LAG).alias("lags"), F.lit(True).alias("intercept"), "coef",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_obs"),
        F.coalesce(F.col("status"), F.lit("too_short")).alias("status"),
    )
    return written(models, "taxi_models")


def condition_number(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and condition number of every series' lag-10 training design."""
    raw = taxi.read_reports(spark, folder)
    fits = train_models(raw, solvers=("lstsq",))
    return all_keys(raw).join(fits, on=KEYS, how="left").select(
        *KEYS, F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(LAG + 1).alias("n_cols"), F.col("cond"))


def one_step_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """One-step predictions of every validation slot from observed lags (lstsq model)."""
    raw = taxi.read_reports(spark, folder)
    series = split_series(raw)
    design = design_rows(series, [*KEYS, "split"], LAG, intercept=True, keep=["ts"])
    models = train_models(raw, solvers=("lstsq",), series=series).where(F.col("status") == "ok")
    val = design.where(F.col("split") == "val")
    pred = val.join(models.select(*KEYS, "coef"), on=KEYS, how="inner")
    y_hat = dot("x", "coef")
    return pred.select(*KEYS, "t", "ts", "y", y_hat.alias("y_hat"), (F.col("y") - y_hat).alias("resid"))


def residual_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Vector norms and sample deviation of validation residuals per series."""
    r = F.col("resid")
    return one_step_predictions(spark, folder).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(r)).alias("l1"),
        F.sqrt(F.sum(r * r)).alias("l2"),
        F.max(F.abs(r)).alias("linf"),
        F.count_if(r != 0).alias("nonzero"),
        F.stddev_samp(r).alias("std"),
    )


def sweep_fits(series: DataFrame, keys: list[str], lags=SWEEP_LAGS, split: str | None = "split",
               solvers=("lstsq", "qr", "svd")) -> DataFrame:
    """Fit every key and lag order (intercept first) on 'train' and score on 'val' in one pass."""
    parts = [*keys, split] if split else list(keys)
    partials = lag_partials(series, parts, lags, intercept=True)
    return fit_split(partials, [*keys, "lags"], solvers, split)


def _all_keys(raw: DataFrame) -> DataFrame:
    """Every series with a readable slot, also those without training rows."""
    return raw.where(taxi.parse_slot("datetime").isNotNull()).select(*KEYS).distinct()


def _report(fits: DataFrame, keys: list[str], extra: list[str]) -> DataFrame:
    ok = F.col("coef").isNotNull()
    return fits.select(
        *keys, *extra, "solver", F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"), F.coalesce(F.col("n_val"), F.lit(0)).cast("long").alias("n_val"),
        "cond", "coef",
        F.when(ok & (F.col("n_val") > 0), F.sqrt("val_sse")).alias("val_l2"),
        F.coalesce(F.col("status"), F.lit("too_short")).alias("status"),
    )


def taxi_lag_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Lags 5, 10, 50 by lstsq, QR and SVD per series: conditioning and validation error."""
    series = split_series(taxi.read_reports(spark, folder))
    # Every readable report lies in a split, so the stored positions name every series.
    grid = with_grid(series.select(*KEYS).distinct(), ["lags", "solver"], [(p, s) for p in SWEEP_LAGS for s in ("lstsq", "qr", "svd")])
    fits = grid.join(sweep_fits(series, KEYS), on=[*KEYS, "lags", "solver"], how="left")
    return _report(fits, KEYS, ["lags"])


def _size_segment(t: np.ndarray, row: dict) -> np.ndarray:
    """Training rows: how many fraction cuts floor(f * n_rows) lie at or before t; validation rows: 0."""
    if row["split"] != "train":
        return np.zeros(len(t), dtype=np.int64)
    cuts = np.floor(np.asarray(SIZE_FRACTIONS) * int(row["n_rows"])).astype(np.int64)
    return np.searchsorted(cuts, t, side="right").astype(np.int64)


def taxi_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Lag-10 fits on the first 10/25/50/100 % of training rows, scored on fixed validation."""
    raw = taxi.read_reports(spark, folder)
    rows = split_series(raw, total="n_rows")
    # Training prefixes are nested: a design row at position t is in every
    # fraction f with t < floor(f * n_rows).  Rows are summarised once per
    # segment between consecutive cuts, and fraction k merges segments 0..k.
    partials = lag_partials(rows, [*KEYS, "split", "n_rows"], [LAG], intercept=True, tag=("seg", _size_segment))
    fr = F.array(*[F.lit(f) for f in SIZE_FRACTIONS])
    members = F.when(F.col("split") == "val", fr).otherwise(F.slice(fr, F.col("seg").cast("int") + 1, len(SIZE_FRACTIONS)))
    tagged = partials.select("*", F.explode(members).alias("fraction")).drop("seg", "n_rows", "lags")
    fits = fit_split(tagged, [*KEYS, "fraction"], ("lstsq", "qr", "svd"))
    full = with_grid(_all_keys(raw), ["fraction", "solver"],
                     [(f, s) for f in SIZE_FRACTIONS for s in ("lstsq", "qr", "svd")]).join(
        fits, on=[*KEYS, "fraction", "solver"], how="left")
    return _report(full, KEYS, ["fraction"])


def solver_coef_distance(spark: SparkSession, folder: str) -> DataFrame:
    """L2 distance between the weights of each pair of solvers, per series and lag."""
    raw = taxi.read_reports(spark, folder)
    train = split_series(raw).where(F.col("split") == "train").drop("split")
    fits = sweep_fits(train, KEYS, split=None)
    wide = fits.groupBy(*KEYS, "lags").pivot("solver", ["lstsq", "qr", "svd"]).agg(F.first("coef"))
    wide = with_grid(_all_keys(raw), ["lags"], [(p,) for p in SWEEP_LAGS]).join(wide, on=[*KEYS, "lags"], how="left")

    def dist(a, b):
        d2 = F.aggregate(F.zip_with(F.col(a), F.col(b), lambda u, v: (u - v) * (u - v)), F.lit(0.0),
                         lambda acc, v: acc + v)
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.sqrt(d2))

    pairs = F.array(*[
        F.struct(F.lit(a).alias("solver_a"), F.lit(b).alias("solver_b"), dist(a, b).alias("distance"))
        for a, b in (("lstsq", "qr"), ("lstsq", "svd"), ("qr", "svd"))
    ])
    return wide.select(*KEYS, "lags", F.inline(pairs))


SHARED_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("n_val", T.LongType()),
    T.StructField("own_l2", T.DoubleType()),
    T.StructField("shared_l2", T.DoubleType()),
])


def shared_model(summaries: DataFrame, groups: int = 1024) -> DataFrame:
    """One least-squares model over the training rows of all series together, from their summaries.

    The summaries are merged in ``groups`` groups of series first, so that no
    task gathers one per series.
    """
    train = summaries.where(F.col("split") == "train").withColumn("group", F.pmod(F.hash(*KEYS), F.lit(groups)))
    few = merged(train, ["lags", "group"])
    return fit_split(few, ["lags"], ("lstsq",), split=None).select("lags", "coef", F.col("n_train").alias("n_obs"))


def taxi_shared_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Validation error of every series under its own lag-10 model and under one shared by all.

    The series' summaries and the shared weights are stored in ``path``, by
    default a new folder on the session's shared storage.
    """
    path = path or results_folder(spark, f"taxi_shared_model/{uuid.uuid4().hex}")
    raw = taxi.read_reports(spark, folder)
    merged(lag_partials(split_series(raw), [*KEYS, "split"], [LAG], intercept=True),
           [*KEYS, "split", "lags"]).write.parquet(f"{path}/summaries")
    summaries = spark.read.parquet(f"{path}/summaries")
    shared_model(summaries).write.parquet(f"{path}/weights")
    stored = spark.read.parquet(f"{path}/weights").first()
    shared = None if stored is None else np.asarray(stored["coef"])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = {r["split"]: r for r in pdf.to_dict("records")}
        row = {k: pdf[k].iloc[0] for k in KEYS} | {
            "n_train": parts["train"]["n"] if "train" in parts else 0, "n_val": 0, "own_l2": None, "shared_l2": None}
        if "val" in parts:
            val = unpack(parts["val"]["r"], LAG + 2)
            row["n_val"] = parts["val"]["n"]
            if shared is not None:
                row["shared_l2"] = la.residual_sum_squares(val, shared) ** 0.5
            if "train" in parts:
                own = la.solve_from_triangle(unpack(parts["train"]["r"], LAG + 2), row["n_train"], ("lstsq",))["lstsq"]
                row["own_l2"] = la.residual_sum_squares(val, own) ** 0.5
        return pd.DataFrame([row], columns=SHARED_SCHEMA.fieldNames())

    scores = spread(summaries, *KEYS).groupBy(*KEYS).applyInPandas(score, SHARED_SCHEMA)
    return _all_keys(raw).join(scores, on=KEYS, how="left").fillna(0, ["n_train", "n_val"])


TOEPLITZ_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("status", T.StringType()),
])


def _solve_square(batches):
    for pdf in batches:
        out = []
        for rec in pdf.to_dict("records"):
            vals = rec["vals"]
            coef, status = None, "too_short"
            if vals is not None and len(vals) == 2 * LAG and all(v is not None and v == v for v in vals):
                v = np.asarray(vals, dtype=np.float64)
                x = np.array([[v[t - k] for k in range(1, LAG + 1)] for t in range(LAG, 2 * LAG)])
                y = v[LAG:]
                s = np.linalg.svd(x, compute_uv=False)
                if s[-1] <= la.EPS * LAG * s[0] or s[0] == 0:
                    status = "singular"
                else:
                    coef, status = np.linalg.solve(x, y).tolist(), "ok"
            out.append({"zone_id": rec["zone_id"], "feed_id": rec["feed_id"], "coef": coef, "status": status})
        yield pd.DataFrame(out, columns=TOEPLITZ_SCHEMA.fieldNames())


def toeplitz_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Exact square lag-10 solve from the last 20 values of every series."""
    series = taxi.series(taxi.read_reports(spark, folder), total="n")
    tail = series.where(F.col("t") >= F.col("n") - 2 * LAG)
    packed = spread(tail, *KEYS).groupBy(*KEYS).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("t", "value"))), lambda s: s["value"]).alias("vals"))
    return packed.mapInPandas(_solve_square, TOEPLITZ_SCHEMA)


HORIZON = 144


def taxi_recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """144-step recursive forecast per series from a lag-10 model fitted on all rows."""
    series = taxi.series(taxi.read_reports(spark, folder), total="n")
    fits = fit_split(lag_partials(series, KEYS, [LAG], intercept=True), KEYS, ("lstsq",),
                     split=None).where(F.col("status") == "ok")
    last = series.where(F.col("t") >= F.col("n") - LAG)
    state = last.groupBy(*KEYS).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(-F.col("t"), F.col("value")))), lambda s: s["value"])
        .alias("state"))
    state = state.where((F.size("state") == LAG) & F.forall("state", lambda v: v.isNotNull()))
    j = state.join(fits.select(*KEYS, "coef"), on=KEYS)
    path = recursive_path(F.col("coef"), F.col("state"), HORIZON, LAG)
    return j.select(*KEYS, F.posexplode(path).alias("pos", "forecast")).select(
        *KEYS, (F.col("pos") + 1).cast("int").alias("step"), "forecast")


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: orders summed over feeds per slot, lag-10 model scored on August."""
    raw = taxi.read_reports(spark, folder)
    demand = taxi.zone_demand(raw)
    parts = split_at(demand, "ts", CUT, overlap=False)
    pos = dense_positions(parts, ["zone_id", "split"], ["ts"], day_bucket("ts"))
    fits = fit_split(lag_partials(pos, ["zone_id", "split"], [LAG], intercept=True), ["zone_id"], ("lstsq",))
    zones = read_table(spark, folder, "taxi_zones").select("zone_id", "zone_name", "borough")
    zone_ids = demand.select("zone_id").distinct()
    out = zone_ids.join(fits, on="zone_id", how="left").join(zones, on="zone_id", how="left")
    has = F.col("coef").isNotNull() & (F.col("n_val") > 0)
    return out.select(
        "zone_id", "zone_name", "borough",
        F.coalesce(F.col("n_train"), F.lit(0)).cast("long").alias("n_train"),
        F.coalesce(F.col("n_val"), F.lit(0)).cast("long").alias("n_val"),
        "coef",
        F.when(has, F.sqrt("val_sse")).alias("val_l2"),
        F.when(has, std_from_moments()).alias("val_std"),
    )


def scoring_models(raw: DataFrame, cut: str = CUT) -> DataFrame:
    """Model table for scoring: lag-10 least-squares weights fitted on slots before the cut."""
    rows = split_series(raw, cut, overlap=False).where(F.col("split") == "train")
    fits = fit_split(lag_partials(rows, [*KEYS, "split"], [LAG], intercept=True), KEYS, ("lstsq",), split=None)
    return fits.where(F.col("status") == "ok").select(*KEYS, "coef")


def scores(raw: DataFrame, models: DataFrame, cut: str = CUT) -> DataFrame:
    """Batch form of the streaming scores: every report from the cut on whose ten
    preceding values (any split) are present, with its one-step prediction."""
    from tessera.operators.lags import lag_columns
    series = taxi.series(raw)
    lagged = lag_columns(series, KEYS, LAG)
    present = F.lit(True)
    for k in range(1, LAG + 1):
        present = present & F.col(f"_lag{k}").isNotNull()
    x = F.array(F.lit(1.0), *[F.col(f"_lag{k}") for k in range(1, LAG + 1)])
    rows = lagged.where(present & (F.col("ts") >= F.to_timestamp_ntz(F.lit(cut)))).select(
        *KEYS, "ts", F.col("value").alias("y"), x.alias("x"))
    return rows.join(models, on=KEYS).select(*KEYS, "ts", "y", dot("x", "coef").alias("y_hat"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for the jobs whose
# result SQL states directly; the tests compare each job with it.
# ---------------------------------------------------------------------------

SERIES_TABLE_SQL = """
WITH d AS (
  SELECT zone_id, feed_id, datetime, any_value(num_orders) AS num_orders,
         any_value(received_at) AS received_at,
         try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS ts
  FROM taxi_counts GROUP BY zone_id, feed_id, datetime
)
SELECT zone_id, feed_id, ts,
       CAST(row_number() OVER (PARTITION BY zone_id, feed_id ORDER BY ts) - 1 AS BIGINT) AS t,
       CAST(num_orders AS DOUBLE) AS value, received_at
FROM d WHERE ts IS NOT NULL
"""

SERIES_PROFILE_SQL = """
WITH s AS (
  SELECT zone_id, feed_id, datetime, count(*) AS c, any_value(num_orders) AS num_orders,
         any_value(received_at) AS received_at,
         try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS ts
  FROM taxi_counts GROUP BY zone_id, feed_id, datetime
)
SELECT zone_id, feed_id, CAST(sum(c) AS BIGINT) AS raw_rows, CAST(sum(c) - count(*) AS BIGINT) AS copies,
       CAST(count(*) AS BIGINT) AS n, CAST(count_if(num_orders IS NULL) AS BIGINT) AS null_orders,
       CAST(count_if(received_at > ts + INTERVAL 70 MINUTE) AS BIGINT) AS late,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(floor(date_diff('second', min(ts), max(ts)) / 600) + 1 - count(ts) AS BIGINT) AS gaps
FROM s GROUP BY zone_id, feed_id
"""

SPLIT_COUNTS_SQL = """
WITH d AS (
  SELECT DISTINCT zone_id, feed_id, try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS ts FROM taxi_counts
)
SELECT zone_id, feed_id, o.overlap,
       CAST(CASE WHEN o.overlap THEN count_if(ts < TIMESTAMP '2018-08-02')
                 ELSE count_if(ts < TIMESTAMP '2018-08-01') END AS BIGINT) AS n_train,
       CAST(count_if(ts >= TIMESTAMP '2018-08-01') AS BIGINT) AS n_val
FROM d CROSS JOIN (VALUES (true), (false)) o(overlap)
WHERE ts IS NOT NULL
GROUP BY zone_id, feed_id, o.overlap
"""

LAG_DESIGN_SQL = """
WITH d AS (
  SELECT zone_id, feed_id, any_value(num_orders) AS num_orders,
         try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS ts
  FROM taxi_counts GROUP BY zone_id, feed_id, datetime
), s AS (
  SELECT zone_id, feed_id, ts, CAST(num_orders AS DOUBLE) AS v, 'train' AS split
  FROM d WHERE ts < TIMESTAMP '2018-08-02'
  UNION ALL
  SELECT zone_id, feed_id, ts, CAST(num_orders AS DOUBLE) AS v, 'val' AS split
  FROM d WHERE ts >= TIMESTAMP '2018-08-01'
), p AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id, feed_id, split ORDER BY ts) - 1 AS t FROM s
), l AS (
  SELECT *, lag(v, 1) OVER w AS l1, lag(v, 2) OVER w AS l2, lag(v, 3) OVER w AS l3, lag(v, 4) OVER w AS l4,
         lag(v, 5) OVER w AS l5, lag(v, 6) OVER w AS l6, lag(v, 7) OVER w AS l7, lag(v, 8) OVER w AS l8,
         lag(v, 9) OVER w AS l9, lag(v, 10) OVER w AS l10
  FROM p WINDOW w AS (PARTITION BY zone_id, feed_id, split ORDER BY t)
)
SELECT zone_id, feed_id, split, CAST(t AS BIGINT) AS t, ts,
       [1.0::DOUBLE, l1, l2, l3, l4, l5, l6, l7, l8, l9, l10] AS x, v AS y
FROM l
WHERE t >= 10 AND v IS NOT NULL AND l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL
  AND l4 IS NOT NULL AND l5 IS NOT NULL AND l6 IS NOT NULL AND l7 IS NOT NULL AND l8 IS NOT NULL
  AND l9 IS NOT NULL AND l10 IS NOT NULL
"""

"""Keep a lag model and a next-day forecast of every panel series current while rows stream in.

Rows may arrive late, in any order and in batches of any size, so a new row can
stand between rows that were neighbours before.  Arrived rows are stored in
blocks of ``row_no``.  A batch only touches its own blocks: each is summarised
again from its rows as the triangle of its lag design, with its first and last
values.  Joining neighbouring blocks adds the few design rows that reach over
the seam, so the models follow from these summaries alone.

Every batch writes folders of its own and replaces them if it runs again after
a failure; nothing counts twice.  Infinite values and NaN are missing.  A row
that arrives again under the same ``row_no`` counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import linalg as la
from tessera.operators.partitioning import spread
from tessera.session import results_folder
from tessera.sources.daily import read_panel, series_columns, value_array
from tessera.streaming.sinks import has_file, latest, list_dirs

LAG = 10
BLOCK = 8192  # row numbers in a block

ROWS = "row_no long, vals array<double>, batch_id long, block long"
SUMMARY = "series long, block long, n long, r array<double>, head array<double>, tail array<double>"
MODEL = "series long, n_obs long, coef array<double>, forecast double"


def lag_rows(values: np.ndarray) -> np.ndarray:
    """Rows ``[1, lags newest first, value]`` of all values with ``LAG`` values before them, none missing."""
    if len(values) <= LAG:
        return np.empty((0, LAG + 2))
    windows = np.lib.stride_tricks.sliding_window_view(values, LAG + 1)
    windows = windows[np.isfinite(windows).all(axis=1)]
    return np.column_stack([np.ones(len(windows)), windows[:, LAG - 1::-1], windows[:, LAG]])


def _summarise(rows: pd.DataFrame) -> pd.DataFrame:
    """Summary of one series' values in one block."""
    rows = rows.sort_values(["row_no", "value"]).drop_duplicates("row_no")
    values = rows["value"].to_numpy(dtype=np.float64)
    design = lag_rows(values)
    return pd.DataFrame({
        "series": rows["series"].iloc[:1].to_numpy(), "block": rows["block"].iloc[:1].to_numpy(), "n": [len(design)],
        "r": [la.qr_triangle(design).ravel()], "head": [values[:LAG]], "tail": [values[-LAG:]]})


def _fit(blocks: pd.DataFrame) -> pd.DataFrame:
    """Model of one series from the summaries of its blocks."""
    n, parts, last = 0, [], np.empty(0)
    for block in blocks.sort_values("block").itertuples():
        seam = lag_rows(np.concatenate([last, np.asarray(block.head, dtype=np.float64)]) if len(last) else last)
        parts += [np.asarray(block.r, dtype=np.float64).reshape(LAG + 2, LAG + 2), seam]
        n += block.n + len(seam)
        last = np.concatenate([last, np.asarray(block.tail, dtype=np.float64)])[-LAG:]
    coef = la.solve_from_triangle(la.merge_triangles(parts, LAG + 2), n, ("lstsq",))["lstsq"]
    known = coef is not None and len(last) == LAG and np.isfinite(last).all()
    return pd.DataFrame({
        "series": blocks["series"].iloc[:1].to_numpy(), "n_obs": [n], "coef": [coef],
        "forecast": [float(coef[0] + coef[1:] @ last[::-1]) if known else None]})


def update(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add a batch of panel rows to the tables under ``out`` and store the models that follow."""
    spark = batch.sparkSession
    rows = batch.select("row_no", value_array(series_columns(batch)).alias("vals"),
                        F.floor(F.col("row_no") / BLOCK).cast("long").alias("block"))
    rows.hint("rebalance", "block").write.mode("overwrite").partitionBy("block").parquet(f"{out}/rows/batch_id={batch_id}")
    stored = spark.read.schema(ROWS).parquet(f"{out}/rows")
    touched = stored.where(F.col("batch_id") == batch_id).select("block").distinct()
    value = F.when(F.abs("value") < float("inf"), F.col("value"))
    cells = stored.join(touched, "block", "left_semi").select("row_no", "block", F.posexplode("vals").alias("series", "value"))
    cells = cells.select(F.col("series").cast("long"), "block", "row_no", value.alias("value"))
    (spread(cells, "series", "block").groupBy("series", "block").applyInPandas(_summarise, SUMMARY)
     .write.mode("overwrite").parquet(f"{out}/summaries/batch_id={batch_id}"))
    summaries = latest(spark, f"{out}/summaries", ["series", "block"], ["n", "r", "head", "tail"])
    (spread(summaries, "series").groupBy("series").applyInPandas(_fit, MODEL)
     .write.mode("overwrite").parquet(f"{out}/models/batch_id={batch_id}"))


def run(spark: SparkSession, landing: str, panel: DataFrame, out: str, checkpoint: str,
        max_files_per_trigger: int | None = None) -> None:
    """Take in every file of ``landing`` not yet processed, then stop; ``panel`` gives the columns."""
    reader = spark.readStream.schema(panel.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    (reader.parquet(landing).writeStream.foreachBatch(lambda batch, batch_id: update(batch, batch_id, out))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def current(spark: SparkSession, out: str, series: Sequence[str]) -> DataFrame:
    """The models after the last finished batch, one row for each name in ``series``."""
    names = spark.createDataFrame(list(enumerate(series)), "series long, series_id string")
    done = [int(name.split("=")[1]) for name in list_dirs(spark, f"{out}/models", "batch_id=")
            if has_file(spark, f"{out}/models/{name}/_SUCCESS")]
    models = (spark.read.schema(MODEL).parquet(f"{out}/models/batch_id={max(done)}") if done
              else spark.createDataFrame([], MODEL))
    return names.join(models, "series", "left").select(
        "series_id", F.coalesce("n_obs", F.lit(0).cast("long")).alias("n_obs"), "coef", "forecast")


def daily_stream_models(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily panel as a stream and return every series' model and forecast for the row after the last."""
    panel = read_panel(spark, folder)
    root = results_folder(spark, f"streams/{uuid.uuid4().hex}")
    # A pattern, since a stream's plain path must be a folder and the table may be one file.
    run(spark, f"{folder}/daily_wide.parquet*", panel, f"{root}/out", f"{root}/ckpt")
    return current(spark, f"{root}/out", series_columns(panel))

"""Cross-job reports: tolerance audit and the partitioned results folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tensors import EPS
from tessera.plans import fx, images
from tessera.session import results_folder


class ToleranceError(AssertionError):
    """Raised in strict mode when a compression result misses its tolerance."""


def audit(results: DataFrame, eps: float = EPS, strict: bool = False) -> DataFrame:
    """Flag results whose relative error is not strictly under ``eps``.

    ``results`` has kind, id, method, rel_error.  In strict mode the job
    fails when any row is outside (one aggregate over the flagged rows).
    """
    out = results.select("kind", "id", "method", "rel_error", F.lit(eps).alias("eps"),
                         (F.col("rel_error") < F.lit(eps)).alias("within_tol"))
    if strict:
        bad = out.where(~F.coalesce(F.col("within_tol"), F.lit(False))).limit(1).count()
        if bad:
            raise ToleranceError("a compression result is outside its tolerance")
    return out


def tolerance_audit(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Audit of the balanced fx compression and the native-shape image compression."""
    fx_rows = fx.balanced_report(spark, folder).where(F.col("status") == "ok").select(
        F.lit("fx").alias("kind"), F.col("series_code").alias("id"), "method", "rel_error")
    img_rows = images.native_reports(spark, folder).where(F.col("status") == "ok").select(
        F.lit("image").alias("kind"), F.col("origin").alias("id"), "method", "rel_error")
    return audit(fx_rows.unionByName(img_rows), strict=strict)


RESULT_COLUMNS = ["kind", "id", "shape_mode", "method", "n_params", "ratio", "rel_error", "status"]


def _labelled(report: DataFrame, kind: str, name: str, shape_mode: Column) -> DataFrame:
    return report.withColumns({"kind": F.lit(kind), "id": F.col(name), "shape_mode": shape_mode}).select(*RESULT_COLUMNS)


def fx_results(spark: SparkSession, folder: str) -> DataFrame:
    """The balanced and random exchange-rate compression reports."""
    balanced = _labelled(fx.balanced_report(spark, folder), "fx", "series_code", F.lit("balanced"))
    return balanced.unionByName(_labelled(fx.fx_compress_random(spark, folder), "fx", "series_code", F.lit("random")))


def all_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every compression report (fx balanced and random, images in all shapes) in one table."""
    pictures = _labelled(images.shape_reports(spark, folder), "image", "origin", F.col("shape_mode"))
    return fx_results(spark, folder).unionByName(pictures)


def write_results(results: DataFrame, path: str) -> None:
    """Write into a folder partitioned by kind, method and shape mode.

    Dynamic partition overwrite replaces only the partitions this run
    writes; partitions of other inputs stay as they are.
    """
    (results.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("kind", "method", "shape_mode")
     .parquet(path))


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RESULT_COLUMNS)


def compression_results_sink(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write every compression report to the results folder and return what it then holds.

    ``path`` defaults to ``compression_results`` on the session's shared storage.
    """
    path = path or results_folder(spark, "compression_results")
    write_results(all_results(spark, folder), path)
    return read_results(spark, path)

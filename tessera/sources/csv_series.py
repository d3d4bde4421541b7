"""CSV files of taxi counts, river flow and the daily panel as one series table.

Columns are found by their names in the header line, so their order is free;
all files of one table share it.  A line that does not parse, or lacks part of
its key, is set aside with its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.positions import day_bucket, dense_positions
from tessera.sources import daily, flow

LINE = "_line"
TYPES = {
    "taxi_counts": {"zone_id": "bigint", "feed_id": "bigint", "datetime": "timestamp_ntz", "num_orders": "double"},
    "flow_history": {"site_id": "string", "year": "int", "month": "int", "volume": "double"},
    "flow_holdout": {"site_id": "string", "year": "int", "month": "int", "volume": "double"},
    "daily_wide": {"row_no": "bigint"},
}
KEYS = {
    "taxi_counts": ["zone_id", "feed_id", "datetime"],
    "flow_history": ["site_id", "year", "month"],
    "flow_holdout": ["site_id", "year", "month"],
    "daily_wide": ["row_no"],
}


def read_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The lines of one table's CSV files with typed columns, their ``file`` and, if unreadable, the raw line."""
    names = spark.read.option("header", True).csv(path).columns
    other = "double" if table == "daily_wide" else "string"
    schema = ", ".join(f"`{n}` {TYPES[table].get(n, other)}" for n in names)
    return (
        spark.read.schema(f"{schema}, `{LINE}` string")
        .option("header", True).option("enforceSchema", False).option("columnPruning", False)
        .option("columnNameOfCorruptRecord", LINE).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path).withColumn("file", F.col("_metadata.file_path"))
    )


def _readable(table: str) -> Column:
    good = F.col(LINE).isNull()
    for key in KEYS[table]:
        good = good & F.col(key).isNotNull()
    return good & F.col("month").between(1, 12) if "month" in KEYS[table] else good


def unreadable(lines: DataFrame, table: str) -> DataFrame:
    """Lines set aside: source, file, line."""
    columns = [c for c in lines.columns if c not in (LINE, "file")]
    line = F.coalesce(F.col(LINE), F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns])))
    return lines.where(~_readable(table)).select(F.lit(table).alias("source"), "file", line.alias("line"))


def series(lines: DataFrame, table: str) -> DataFrame:
    """source, series_id, t, ts, value of the readable lines; copies count once."""
    rows = lines.where(_readable(table)).drop(LINE, "file")
    if table == "daily_wide":
        columns = daily.series_columns(rows)
        once = rows.select("row_no", daily.value_array(columns).alias("vals")).groupBy("row_no").agg(
            F.max("vals").alias("vals"))
        cells = daily.with_positions(once).select(F.col("r").alias("t"), F.posexplode("vals").alias("j", "value"))
        out = cells.select(F.element_at(F.lit(columns), F.col("j") + 1).alias("series_id"), "t",
                           F.lit(None).cast("timestamp_ntz").alias("ts"), "value")
    else:
        if table == "taxi_counts":
            name, ts, value = F.concat_ws("/", "zone_id", "feed_id"), F.col("datetime"), F.col("num_orders")
        else:
            name, ts, value = flow.site_name(), flow.month_start(), F.col("volume")
        once = rows.select(name.alias("series_id"), ts.alias("ts"), value.alias("value")).groupBy(
            "series_id", "ts").agg(F.max("value").alias("value"))
        out = dense_positions(once, ["series_id"], ["ts"], day_bucket("ts"))
    value = F.nanvl("value", F.lit(None).cast("double"))
    return out.select(F.lit(table).alias("source"), "series_id", "t", "ts", value.alias("value"))


def ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load ``<folder>/<table>.csv`` of all four tables into ``<out>/series``, by source, and return it.

    Unreadable lines go to ``<out>/unreadable``.  ``out`` must be a new folder.
    """
    for table in TYPES:
        lines = read_lines(spark, f"{folder}/{table}.csv", table)
        series(lines, table).write.mode("append").partitionBy("source").parquet(f"{out}/series")
        unreadable(lines, table).write.mode("append").partitionBy("source").parquet(f"{out}/unreadable")
    return spark.read.parquet(f"{out}/series").select("source", "series_id", "t", "ts", "value")

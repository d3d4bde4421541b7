"""Declared schemas and readers for the raw input tables.

Every reader takes the folder holding the tables and reads one Parquet
dataset with a declared schema, so a file with drifting types fails loudly
instead of silently changing the plan.  Column pruning and filters written
after the read reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAXI_COUNTS = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("num_orders", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TAXI_ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("borough", T.StringType()),
    T.StructField("opened", T.DateType()),
])

FLOW = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("volume", T.DoubleType()),
])

FX_RATES = T.StructType([
    T.StructField("series_code", T.StringType()),
    T.StructField("obs_date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("published_at", T.TimestampNTZType()),
])

IMAGE_STRUCT = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

IMAGE_FILES = T.StructType([T.StructField("image", IMAGE_STRUCT)])

SCHEMAS = {
    "taxi_counts": TAXI_COUNTS,
    "taxi_zones": TAXI_ZONES,
    "flow_history": FLOW,
    "flow_holdout": FLOW,
    "fx_rates": FX_RATES,
    "image_files": IMAGE_FILES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    The wide daily panel has none: its columns are whatever series the file holds.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))

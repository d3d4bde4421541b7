"""Decoded image files (Spark's image-source layout) as tensors and pixel tables.

Every image row is decoded on the executor that holds it; nothing about an
image crosses a shuffle unless a job asks to spread images across tasks.
Channels are normalised to three in stored (BGR) order: a grey image repeats
its one value, a four-channel image drops its alpha.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.partitioning import spread
from tessera.sources.tables import read_table


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_files")


def flat(images: DataFrame) -> DataFrame:
    """One row per file: origin, height, width, nChannels, data."""
    return images.select(
        F.col("image.origin").alias("origin"),
        F.col("image.height").alias("height"),
        F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("nChannels"),
        F.col("image.data").alias("data"),
    )


def decodable(images: DataFrame) -> DataFrame:
    return flat(images).where(F.col("height") != -1)


def rejected(images: DataFrame) -> DataFrame:
    """Files that could not be decoded, with their origin."""
    return flat(images).where(F.col("height") == -1).select(
        "origin", F.lit("not decodable").alias("reason"))


def to_tensor(height: int, width: int, channels: int, data: bytes) -> np.ndarray | None:
    """Height x width x 3 uint8 array, or None for an undecodable file."""
    if height is None or height < 0 or not data:
        return None
    a = np.frombuffer(bytes(data), dtype=np.uint8).reshape(int(height), int(width), int(channels))
    if channels == 1:
        return np.repeat(a, 3, axis=2)
    if channels >= 4:
        return a[:, :, :3]
    return a


PIXEL_TRIPLES = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("c0", T.IntegerType()),
    T.StructField("c1", T.IntegerType()),
    T.StructField("c2", T.IntegerType()),
])

_TRIPLE_ARROW = pa.schema([
    pa.field("origin", pa.string()),
    pa.field("row", pa.int32()),
    pa.field("col", pa.int32()),
    pa.field("c0", pa.int32()),
    pa.field("c1", pa.int32()),
    pa.field("c2", pa.int32()),
])


def _triples(batches):
    for batch in batches:
        cols = batch.to_pydict()
        for origin, h, w, c, data in zip(cols["origin"], cols["height"], cols["width"],
                                         cols["nChannels"], cols["data"]):
            a = to_tensor(h, w, c, data)
            if a is None:
                continue
            rows, cols_ = np.indices((a.shape[0], a.shape[1]), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(a.shape[0] * a.shape[1], origin, dtype=object), pa.string()),
                pa.array(rows.ravel()), pa.array(cols_.ravel()),
                pa.array(a[:, :, 0].ravel().astype(np.int32)),
                pa.array(a[:, :, 1].ravel().astype(np.int32)),
                pa.array(a[:, :, 2].ravel().astype(np.int32)),
            ], schema=_TRIPLE_ARROW)


def pixel_triples(images: DataFrame) -> DataFrame:
    """One row per decodable pixel with its three channel bytes c0, c1, c2."""
    return decodable(images).mapInArrow(_triples, PIXEL_TRIPLES)


def pixels(images: DataFrame) -> DataFrame:
    """Pixel table: origin, row, col, channel (0..2), value (0..255)."""
    trip = pixel_triples(images)
    chans = F.array(
        F.struct(F.lit(0).alias("channel"), F.col("c0").alias("value")),
        F.struct(F.lit(1).alias("channel"), F.col("c1").alias("value")),
        F.struct(F.lit(2).alias("channel"), F.col("c2").alias("value")),
    )
    return trip.select("origin", "row", "col", F.inline(chans))

"""Write an intermediate table to the cluster's shared folder and read it back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the folder of ``spark.checkpoint.dir``.

    What follows then reads fixed rows, also after an executor is lost.
    """
    root = checkpoint_root(df.sparkSession)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

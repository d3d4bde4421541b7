"""Row positions and splits of keyed series.

A series is a set of rows sharing key columns; its order column fixes each
row's position ``t`` (0-based, dense).  A plain ``row_number()`` over the
key would pull a whole series into one task, which breaks on a hot key that
holds a large share of the table.  ``dense_positions`` instead numbers rows
inside (key, bucket) cells and stores them.  The row counts of the cells then
come from the stored numbers, and the running count of a key's earlier buckets
is added to them.  So the input is read once, whatever was done to it before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written

# Buckets of the order column used for numbering.  For timestamps a day
# keeps cells small for ten-minute data; numeric orders use a fixed width.
DEFAULT_NUMERIC_BUCKET = 1 << 16


def day_bucket(col: str) -> Column:
    return F.unix_date(F.to_date(F.col(col)))


def numeric_bucket(col: str, width: int = DEFAULT_NUMERIC_BUCKET) -> Column:
    return F.floor(F.col(col) / F.lit(width))


def dense_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    bucket: Column, out: str = "t", total: str | None = None) -> DataFrame:
    """Add a dense 0-based position ``out`` per key, ordered by ``order``.

    ``bucket`` must be monotone in the order (a coarser version of it).
    The order columns must be unique within a key for the result to be
    deterministic.  With ``total``, the key's row count is added under that
    name; it rides on the small offsets table, so it costs no extra pass.
    """
    keys = list(keys)
    wb = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = df.withColumn("_bucket", bucket)
    ranked = b.withColumn("_rn", F.row_number().over(wb))
    if keys:
        b = ranked = written(ranked, "positions")
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    offsets = counts.select(
        *keys, "_bucket",
        F.coalesce(
            F.sum("_cnt").over(wk.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
        *([F.sum("_cnt").over(wk).alias(total)] if total else []),
    )
    if not keys:
        # Unkeyed numbering counts the rows of a plain table, of which it reads the
        # order column alone.  One offsets row per bucket of the whole input is a
        # bound far below the rows it numbers, so it is always the side to
        # broadcast; the numbered rows keep their own partitioning.
        offsets = F.broadcast(offsets)
    return (
        ranked.join(offsets, on=[*keys, "_bucket"], how="inner")
        .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_bucket", "_rn", "_off")
    )


def split_at(df: DataFrame, ts: str, cut: str, overlap: bool) -> DataFrame:
    """Split by a timestamp cut into 'train' and 'val' rows.

    With ``overlap`` the whole cut day lands on both sides (train keeps
    ts < cut + 1 day), which reproduces the classic date-slice behaviour;
    without it the parts are disjoint (train ts < cut).
    """
    cut_ts = F.to_timestamp_ntz(F.lit(cut))
    train_end = cut_ts + F.expr("INTERVAL 1 DAY") if overlap else cut_ts
    parts = F.array_compact(F.array(
        F.when(F.col(ts) < train_end, F.lit("train")),
        F.when(F.col(ts) >= cut_ts, F.lit("val")),
    ))
    return df.withColumn("split", F.explode(parts))

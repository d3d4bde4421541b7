"""Find hashes that occur more than once among all rows, without grouping rows in memory.

Rows ``(h, unit, pos)`` are partitioned and sorted by ``h``; one streaming pass
then compares neighbours, so a hash shared by very many rows never has to fit
in memory.  Hashes that a bounded sample already proves to be repeated need no
exchange at all: callers look them up with ``contains`` and leave them out,
which keeps the hottest hashes from meeting in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = "h long, unit long, pos int"


def contains(ordered: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Which of ``h`` are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(h), dtype=bool)
    at = np.minimum(np.searchsorted(ordered, h), len(ordered) - 1)
    return ordered[at] == h


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep rows whose hash equals that of the row before or after; input is sorted by hash."""
    held: tuple | None = None  # the last row so far, and whether it was already passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        h, unit, pos = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        same = h[1:] == h[:-1]
        keep = np.zeros(len(h), dtype=bool)
        keep[1:] |= same
        keep[:-1] |= same
        first = None
        if held is not None and held[0] == h[0]:
            keep[0] = True
            if not held[3]:
                first = held[1:3]
        held = (h[-1], unit[-1], pos[-1], bool(keep[-1]))
        u, p = unit[keep], pos[keep]
        if first is not None:
            u, p = np.append(u, first[0]), np.append(p, first[1])
        if len(u):
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(p, pa.int32())], ["unit", "pos"])


def repeated_positions(rows: DataFrame) -> DataFrame:
    """For each unit, the positions whose hash occurs in at least one other row.

    ``rows`` has the columns of ``ROWS``.  Returns ``unit`` and ``at``, an array
    that is never longer than the unit has rows.
    """
    found = (
        rows.repartition("h").sortWithinPartitions("h")
        .mapInArrow(_neighbours, "unit long, pos int")
    )
    return found.groupBy("unit").agg(F.collect_list("pos").alias("at"))


def frequent(docs: DataFrame, hashes: Callable[[list[str | None]], np.ndarray],
             sample_docs: int = 10_000, limit: int = 200_000) -> np.ndarray:
    """Sorted hashes that at least four rows of a bounded sample hold.

    ``docs`` has ``unit`` and ``text``.  The result only says which hashes are
    surely repeated, so it changes the work done but no result.  At most
    ``limit`` hashes, the most frequent ones, are returned to the driver.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    if share < 1:
        docs = docs.where(F.pmod(F.xxhash64(F.lit(11), "unit"), F.lit(1_000_000)) < int(share * 1_000_000))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h, n = np.unique(hashes(batch.column(0).to_pylist()), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["h", "n"])

    top = (
        docs.select("text").mapInArrow(emit, "h long, n long")
        .groupBy("h").agg(F.sum("n").alias("n")).where("n >= 4")
        .orderBy(F.desc("n"), "h").limit(limit).select("h").toPandas()
    )
    return np.sort(top["h"].to_numpy(dtype=np.int64).view(np.uint64))

"""Smaller Arrow batches for steps that hold several copies of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)

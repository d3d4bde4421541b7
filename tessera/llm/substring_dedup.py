"""Remove word passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document.  Every word that lies
in a window whose word sequence also starts at another place, in any document,
is removed.

Hashing every window would shuffle one row per word.  Instead, shorter runs are
hashed only at positions ``p`` with ``p mod 21`` in ``COVER``.  ``COVER`` is a
difference cover: any two positions have a common offset below 21 that brings
both onto the cover.  So two equal windows share an equal run ("anchor") that
starts in the window's first 21 words, and only windows that hold a repeated
anchor have to be hashed and compared at their full length.

Edge cases: a null text has no words; rows that repeat a document count as
other places, so both lose their long passages; texts shorter than a window are
kept; text is never cut.  Rows are told apart by a 64-bit hash of id and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import wordhash
from tessera.llm.batches import small
from tessera.llm.exchange import ROWS, contains, frequent, repeated_positions

PERIOD = 21
#: Differences of these values give every remainder modulo 21.
COVER = (3, 6, 7, 12, 14)
_ON_COVER = np.isin(np.arange(PERIOD), COVER)


def _texts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's index and word hashes."""
    for first, raw in wordhash.chunks(texts):
        h, at = wordhash.words(raw)
        for i in range(len(raw)):
            yield first + i, h[at[i]: at[i + 1]]


def _anchors(h: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    runs = wordhash.runs(h, window - PERIOD + 1)
    at = np.flatnonzero(_ON_COVER[np.arange(len(runs)) % PERIOD])
    return at, runs[at]


def _windows(h: np.ndarray, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of the windows with one of the anchors in their first PERIOD words."""
    runs = wordhash.runs(h, window)
    edge = np.zeros(len(h) + PERIOD + 1, dtype=np.int32)
    np.add.at(edge, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(edge, anchors + 1, -1)
    at = np.flatnonzero(np.cumsum(edge)[: len(runs)] > 0)
    return at, runs[at]


def _rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([h for _, _, h in found]).view(np.int64)),
        pa.array(np.repeat(np.array([u for u, _, _ in found], dtype=np.int64), [len(h) for _, _, h in found])),
        pa.array(np.concatenate([at for _, at, _ in found]).astype(np.int32)),
    ], ["h", "unit", "pos"])


def _in_batches(rows: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += len(row[2])
        if size > 200_000:
            yield _rows(found)
            found, size = [], 0
    if size:
        yield _rows(found)


def _listed(column: pa.Array, i: int) -> np.ndarray:
    got = column[i].values
    return np.zeros(0, dtype=np.int64) if got is None else got.to_numpy().astype(np.int64)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Add ``n_words, n_removed, kept_text`` to every row of ``docs`` (``doc_id``, ``text``, ...).

    ``kept_text`` joins the kept words by single spaces; ``window`` must be over
    21.  Columns of ``docs`` with the names of added ones are replaced.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be over {PERIOD} words")
    base = docs.drop("n_words", "n_removed", "kept_text", "unit", "anchors", "windows")
    fields = base.schema
    base = base.withColumn("unit", F.xxhash64("doc_id", "text"))

    def sampled(texts: list[str | None]) -> np.ndarray:
        parts = [x for _, h in _texts(texts) for x in (_anchors(h, window)[1], wordhash.runs(h, window))]
        return np.concatenate([np.zeros(0, np.uint64), *parts])

    hot = frequent(base, sampled)

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in small(batches):
                unit = batch.column(0).to_pylist()
                for i, h in _texts(batch.column(1).to_pylist()):
                    at, runs = _anchors(h, window)
                    new = ~contains(hot, runs)
                    # A shorter hash only adds candidates; whole windows decide.
                    yield unit[i], at[new], runs[new] >> np.uint64(20)
        yield from _in_batches(found())

    def candidates(h: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, runs = _anchors(h, window)
        at, runs = _windows(h, window, np.concatenate([anchors, at[contains(hot, runs)]]))
        return at, runs, contains(hot, runs)

    def window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for batch in small(batches):
                unit, anchors = batch.column("unit").to_pylist(), batch.column("anchors")
                for i, h in _texts(batch.column("text").to_pylist()):
                    at, runs, known = candidates(h, _listed(anchors, i))
                    yield unit[i], at[~known], runs[~known]
        yield from _in_batches(found())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, anchors, windows = batch.column("text").to_pylist(), batch.column("anchors"), batch.column("windows")
            n, gone, kept = [], [], []
            for i, h in _texts(texts):
                at, runs, known = candidates(h, _listed(anchors, i))
                start = np.concatenate([at[known], _listed(windows, i)])
                edge = np.zeros(len(h) + 1, dtype=np.int32)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + window, -1)
                covered = np.cumsum(edge)[:-1] > 0
                words = (texts[i] or "").encode("utf-8", "surrogatepass").split()
                if covered.any():
                    words = [words[k] for k in np.flatnonzero(~covered)]
                n.append(len(h))
                gone.append(int(covered.sum()))
                kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in fields), pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                [*fields.names, "n_words", "n_removed", "kept_text"])

    anchors = repeated_positions(base.select("unit", "text").mapInArrow(anchor_rows, ROWS))
    # Both uses read the same columns, so Spark shuffles the texts once.
    with_anchors = base.join(anchors.withColumnRenamed("at", "anchors"), "unit", "left")
    windows = repeated_positions(with_anchors.mapInArrow(window_rows, ROWS))
    out = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                        T.StructField("kept_text", T.StringType())])
    return with_anchors.join(windows.withColumnRenamed("at", "windows"), "unit", "left").mapInArrow(cut, out)


def without_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; texts without any stay as they are.

    Documents of which no word is left go.  ``n_chars`` follows the text.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    # The other columns travel as one, so that none of their names can clash.
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *rest).alias("rest"))
    cut = F.col("n_removed") > 0
    columns = {c: F.col("rest").getField(c) for c in rest}
    columns |= {"doc_id": F.col("doc_id"), "text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in rest:
        columns["n_chars"] = F.when(cut, F.length("kept_text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    found = remove_repeats(packed, window).where("n_removed = 0 or n_removed < n_words")
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated 35-word passages are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

"""Fingerprints that stay alike when a text is edited.

Every three consecutive bytes of a text are hashed into one of 512 buckets.  The
digest states for each bucket in which quartile of the counts it lies (two
bits), the text's length on a logarithmic scale, and a checksum.  Two digests
are compared by how far their quartiles are apart, set against how far they would
be by chance.  Short texts fill few buckets, so two of them agree on most by chance.

Edge cases: a null text counts as empty; texts under three bytes have no
triplets and are like their equals only; equal texts have equal digests; rows that
repeat an id follow each other in the order of their texts' hashes.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import small
from tessera.operators.partitioning import python_partitions

BUCKETS = 512
#: Ids may be of these types.
_ARROW = {"bigint": pa.int64(), "int": pa.int32()}
_TABLES = np.random.default_rng(512).integers(0, BUCKETS, (3, 256), dtype=np.uint16)


def digest(text: str | None) -> str:
    """Hexadecimal digest: 8 digits of checksum, 2 of length, 2 bits for each bucket."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    b = np.frombuffer(raw, dtype=np.uint8)
    a0, a1, a2 = _TABLES
    count = np.bincount(a0[b[:-2]] ^ a1[b[1:-1]] ^ a2[b[2:]], minlength=BUCKETS) if len(b) > 2 else np.zeros(BUCKETS, np.int64)
    cut = np.partition(count, (BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1))
    cut = cut[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    code = (count > cut[0]).astype(np.uint8) + (count > cut[1]) + (count > cut[2])
    packed = code[::4] << 6 | code[1::4] << 4 | code[2::4] << 2 | code[3::4]
    return f"{zlib.crc32(raw):08x}{min(255, round(8 * math.log2(len(raw) + 1))):02x}{packed.tobytes().hex()}"


def _quartiles(mark: str) -> np.ndarray:
    packed = np.frombuffer(bytes.fromhex(mark[10:]), dtype=np.uint8)
    return np.stack([packed >> s & 3 for s in (6, 4, 2, 0)], axis=1).ravel().astype(np.int64)


def likeness(a: str, b: str) -> float:
    """How alike two digests are, from 0 (no more than by chance) to 1 (equal digests)."""
    if a == b:
        return 1.0
    x, y = _quartiles(a), _quartiles(b)
    # Buckets at or above each quartile: had they nothing to do with each other, this many would differ.
    p, q = (np.array([(v >= k).mean() for k in (1, 2, 3)]) for v in (x, y))
    chance = BUCKETS * float((p + q - 2 * p * q).sum())
    if not chance:
        return 0.0
    lengths = abs(int(a[8:10], 16) - int(b[8:10], 16))
    return max(0.0, 1 - int(np.abs(x - y).sum()) / chance) * (1 - min(lengths, 16) / 32)


def with_next(docs: DataFrame) -> DataFrame:
    """Rows ``section, extra, doc_id, text`` in order; a row's follower in its section is its next document.

    Sections are ranges of ``doc_id`` between quantiles.  The first documents of
    a section are repeated (``extra`` 1) at the end of the section before, and
    those of the first at the end of the last, so that one shuffle is enough.
    """
    parts = 4 * python_partitions(docs)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    docs = docs.select("doc_id", "text", key.alias("key"))
    row = docs.agg(F.min("key"), F.percentile_approx("key", [i / parts for i in range(1, parts)], 100 * parts)).first()
    first = [] if row[0] is None else sorted({row[0], *row[1]})

    def section(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = np.array(first, dtype=np.int64)
        for batch in small(batches):
            k = batch.column(2).to_numpy()
            at = np.searchsorted(start, k, side="right") - 1
            copy = np.flatnonzero(start[at] == k)
            take = np.concatenate([np.arange(len(k)), copy])
            where = np.concatenate([at, (at[copy] - 1) % len(start)])
            extra = np.concatenate([np.zeros(len(k), np.int32), np.ones(len(copy), np.int32)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(where), pa.array(extra), *(c.take(pa.array(take)) for c in batch.columns)],
                ["section", "extra", "doc_id", "text", "key"])

    kind = dict(docs.dtypes)["doc_id"]
    return (
        docs.mapInArrow(section, f"section long, extra int, doc_id {kind}, text string, key long")
        .repartition(parts, "section")
        .sortWithinPartitions("section", "extra", "key", F.xxhash64("text"))
        .drop("key")
    )


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and the same text with its last half overwritten from the next one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its follower
        for batch in small(batches):
            out = []
            for section, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                mark = digest(text)
                if held and held[0] == section and not held[1]:
                    own = held[3]
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    changed = digest(edited)
                    out.append((held[2], len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                held[4], changed, likeness(held[4], changed), likeness(held[4], mark)))
                held = (section, extra, doc_id, text, mark)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    kind = dict(docs.dtypes)["doc_id"]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [_ARROW[kind], pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next(docs).mapInArrow(
        compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to ``docs`` (a column of that name is replaced)."""
    @F.pandas_udf("string")
    def marks(texts):
        return texts.map(digest)

    return docs.withColumn("fingerprint", marks(F.coalesce("text", F.lit(""))))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of their edited texts, and their likeness."""
    return compare_edits(spark.read.parquet(f"{folder}/documents.parquet"))

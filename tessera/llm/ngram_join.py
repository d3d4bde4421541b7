"""Link documents whose sets of word 5-grams have a Jaccard similarity of at least 0.75.

PartEnum signatures find the candidates.  A set is first described by equally many
features, so that all sets fall into one size band: for each of some bins, the
shingle that chance chose alike for all sets.  Two sets agree in a feature with a
probability equal to their similarity.  The domain of features is divided into
GROUPS groups of PARTS partitions, and every subset of a group's partitions that
leaves out one makes a signature.  Sets that differ in fewer than 2 * GROUPS
features share a signature for certain: in some group they differ in one partition
at most.  Any two sets of similarity 0.75 miss each other with a chance below one in
a hundred million, while texts that only have some common passages rarely meet.

Documents that share any signature form rough groups, however many others have
it too.  Texts of one group meet in blocks of bounded size, where exact
intersections decide every link.

Edge cases: null texts and texts without words have an empty set and no links;
fewer words than n form one shingle; equal texts are compared once; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import wordhash
from tessera.llm.batches import small
from tessera.llm.components import components
from tessera.operators.partitioning import python_partitions

#: Texts and characters of a block; two blocks at a time are compared in a task.
BLOCK, BLOCK_CHARS = 1500, 2_000_000
#: Groups of the feature domain, partitions of a group, features of a partition.
GROUPS, PARTS, ROWS = 36, 4, 2


def shingle_sets(texts: list[str | None], n: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; A-Z count as a-z."""
    for _, raw in wordhash.chunks(texts):
        h, at = wordhash.words(raw, lower=True)
        for a, b in zip(at[:-1], at[1:], strict=True):
            words = h[a:b]
            yield np.unique(wordhash.runs(words, min(n, max(1, len(words)))))


def features(s: np.ndarray) -> np.ndarray:
    """GROUPS x PARTS x ROWS features of a set that is not empty.

    In every round each shingle falls into a random bin, and a bin keeps the least
    of the first round that reaches it.  Rounds go on until no bin is empty.
    """
    bins = GROUPS * PARTS * ROWS
    least = np.full(bins, ~np.uint64(0))
    done, rounds = 0, -(-10 * bins // len(s))
    while (least == ~np.uint64(0)).any():
        turn = np.arange(done, done + rounds, dtype=np.uint64)[:, None]
        h = wordhash.mix(s + turn * np.uint64(0x9E3779B97F4A7C15))
        np.minimum.at(least, (h % np.uint64(bins)).astype(np.int64).ravel(), (turn << np.uint64(44) | h >> np.uint64(20)).ravel())
        done += rounds
    return least


def partition_subsets(least: np.ndarray) -> np.ndarray:
    """One hash for each group of partitions and each partition of it that is left out."""
    place = np.arange(len(least), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    part = wordhash.mix(least + place).reshape(GROUPS, PARTS, ROWS).sum(axis=2)
    return wordhash.mix(part.sum(axis=1, keepdims=True) - part).ravel()


def signatures(s: np.ndarray) -> np.ndarray:
    """The signatures of a set; an empty set has none."""
    return partition_subsets(features(s)) if len(s) else np.zeros(0, np.uint64)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link all units of one signature with its first; rows come sorted by signature and unit."""
    sig, first = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        h, unit = (c.to_numpy() for c in batch.columns)
        start = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
        length = np.diff(start, append=len(h))
        heads = unit[start]
        if h[0] == sig:
            heads[0] = first
        sig, first = h[-1], heads[-1]
        head = np.repeat(heads, length)
        far = unit != head
        yield pa.RecordBatch.from_arrays([pa.array(unit[far]), pa.array(head[far])], ["a", "b"])


def link_block(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The least linked index of each set, directly or through others, by exact intersections."""
    root = np.arange(len(sets))
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    value = np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    for i, s in enumerate(sets):
        if (root == root[0]).all() and i:
            break
        start, end = np.searchsorted(value, s), np.searchsorted(value, s, side="right")
        length = end - start
        at = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= percent * (size[i] + size - shared))
        joined = np.unique(root[near])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def similar_texts(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Components among the texts of ``docs`` (``unit``, ``text``; equal units have equal texts).

    Returns ``node`` and ``root`` for units linked with a different text.
    ``percent`` may be 75 or more.
    """
    if percent < 75:
        raise ValueError("signatures are made for similarities of 75 percent or more")

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # spares further copies of a text in this task
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                unit, text = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                new = []
                for i, u in enumerate(unit):
                    if u not in seen:
                        seen.add(u)
                        new.append(i)
                if len(seen) > 1_000_000:
                    seen.clear()
                found = [signatures(s) for s in shingle_sets([text[i] for i in new], n)]
                owner = np.repeat(np.array([unit[i] for i in new], dtype=np.int64), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)), pa.array(owner)], ["h", "unit"])

    shared = (
        docs.select("unit", "text").mapInArrow(emit, "h long, unit long")
        .repartition("h").sortWithinPartitions("h", "unit")
        .mapInArrow(_shared, "a long, b long")
    )
    one = docs.where("text is not null").groupBy("unit").agg(F.min("row").alias("row"), F.max(F.length("text")).alias("chars"))
    rough = components(shared).withColumnRenamed("node", "unit").join(one, "unit")
    blocks = rough.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("chars") / BLOCK_CHARS), F.lit(1)).cast("int").alias("blocks"))
    # Each member goes to its own block's row and column of the group's table of blocks.
    mine = F.pmod(F.xxhash64("unit"), F.col("blocks")).cast("int")
    placed = (
        rough.join(blocks, "root").withColumn("mine", mine)
        .select("unit", "row", "root", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("mine", other).alias("i"), F.greatest("mine", other).alias("j")))).alias("cell"))
        .select("unit", "row", F.xxhash64("root", "cell").alias("block"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(units: list[int], texts: list[str]) -> pa.RecordBatch:
            root = link_block(list(shingle_sets(texts, n)), percent)
            far = np.flatnonzero(root != np.arange(len(root)))
            unit = np.array(units, dtype=np.int64)
            return pa.RecordBatch.from_arrays([pa.array(unit[far]), pa.array(unit[root[far]])], ["a", "b"])

        block, units, texts = None, [], []
        for batch in small(batches):
            for g, unit, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if g != block:
                    if len(units) > 1:
                        yield links(units, texts)
                    block, units, texts = g, [], []
                if not units or unit != units[-1]:
                    units.append(unit)
                    texts.append(text)
        if len(units) > 1:
            yield links(units, texts)

    texts = docs.select("row", "text").join(placed, "row").select("block", "unit", "text")
    return components(
        texts.repartition(python_partitions(docs), "block").sortWithinPartitions("block", "unit")
        .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest id that links reach, the row's own included.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("unit"), F.xxhash64("doc_id", "text").alias("row"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(s) for s in shingle_sets(batch.column(2).to_pylist(), n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes, pa.int64())], ["doc_id", "unit", "n_shingles"])

    kind = dict(docs.dtypes)["doc_id"]
    sizes = docs.select("doc_id", "unit", "text").mapInArrow(count, f"doc_id {kind}, unit long, n_shingles long")
    found = similar_texts(docs, n, percent)
    rooted = sizes.join(found.withColumnRenamed("node", "unit"), "unit", "left").withColumn("root", F.coalesce("root", "unit"))
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rooted.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("least", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def without_copies(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each near-duplicate component.

    Texts without words are copies of nothing.  Of rows that repeat both id and
    text, one stays.
    """
    # The documents travel as one column, so that no name can clash.
    keyed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text",
                        F.xxhash64("text").alias("unit"), F.xxhash64("doc_id", "text").alias("row"))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = keyed.select("doc_id", "unit", "row", worded.alias("worded"))
    found = similar_texts(keyed.select("doc_id", "text", "unit", "row"), n, percent)
    rooted = rows.where("worded").join(found.withColumnRenamed("node", "unit"), "unit", "left")
    first = rooted.groupBy(F.coalesce("root", "unit").alias("root")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    stay = first.select("row").unionAll(rows.where("not worded").select("row")).distinct()
    return keyed.select("document", "row").join(stay, "row").dropDuplicates(["row"]).select("document.*")


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

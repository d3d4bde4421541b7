"""Group spelling variants: words that one inserted, deleted or replaced letter apart.

A single edit leaves a common prefix and a common suffix which together reach the
longer word's length minus one.  Words are cut into segments of ``SEGMENT`` letters;
an edit falls into one of them, so two near words agree on all others and meet under
the key of that segment.  Words in the order of their keys fill blocks: padded matrices
of code points, aligned left for prefixes and right for suffixes.  Two blocks are
compared as a whole, and only if they share a key.  Under a key words differ in few
letters, so the alphabet bounds its words, however common they are.

Each word's form is its most frequent near word, if at least ``RATIO`` times as frequent
as the word itself.  Following forms leads to the root; each step doubles the frequency
at least, so the number of steps grows with its logarithm.

Edge cases: null and empty texts have no words; repeated rows count each time; of
equally frequent near words the first in code-point order is the form; a table without
words gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.stored import stored

#: Words in texts that ``letters`` gives as Latin-1 bytes.
WORD = re.compile(rb"[a-z\xC0-\xFF]+")
SEGMENT = 2
MAX_SEGMENTS = 16
BLOCK = 64
RATIO = 2


def letters(text: str | None) -> bytes:
    """One byte per code point, A-Z lower-cased; what Latin-1 lacks becomes a question mark."""
    return (text or "").encode("latin-1", "replace").lower()


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words in all of ``text``; A-Z are lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(WORD.findall(letters(text)))
                if len(found) > 200_000:
                    yield table(found)
                    found = Counter()
        yield table(found)

    def table(found: Counter) -> pa.RecordBatch:
        kept = [w for w in found if len(w) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()), pa.array([found[w] for w in kept], pa.int64())], ["word", "n"])

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _keyed(words: DataFrame) -> DataFrame:
    """Each word under all but one of its segments, once as the longer word of a pair and once not.

    ``short`` is the length of the shorter word.  ``lead`` is the number of letters from
    the segment on: if a pair's common suffix is as long, an earlier segment has it too.
    """
    short, part, parts = F.col("short"), F.col("part"), F.col("parts")
    start, end = F.floor(short * part / parts).cast("int"), F.floor(short * (part + 1) / parts).cast("int")
    return (
        words.select("word", "n", F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("short")).where("short > 0")
        .withColumn("parts", F.least(F.ceil(short / SEGMENT), F.lit(MAX_SEGMENTS)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
        .select("word", "n", "short", F.when(part == 0, short + 1).otherwise(short - start).alias("lead"),
                F.xxhash64("short", "part", F.substr("word", F.lit(1), start), F.right("word", short - end)).alias("key"))
    )


class Block:
    """Words as matrices of code points, read from the left and from the right."""

    def __init__(self, batch: pa.RecordBatch):
        self.word = batch.column(0).to_pylist()
        self.n, self.short, self.lead, self.key = (c.to_numpy() for c in batch.columns[1:])
        self.size = np.array([len(w) for w in self.word])
        self.left, self.right = self._matrix(self.word), self._matrix([w[::-1] for w in self.word])

    def _matrix(self, words: list[str]) -> np.ndarray:
        width = int(self.size.max())
        return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each row of ``a`` and each row of ``b``."""
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T, strict=False):
        same &= (x[:, None] == y) & (y > 0)
        if not same.any():
            break
        length += same
    return length


def near_pairs(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` that are near words, each pair under the first key that it shares."""
    prefix, suffix = _common(a.left, b.left), _common(a.right, b.right)
    shorter, longer = np.minimum(a.size[:, None], b.size), np.maximum(a.size[:, None], b.size)
    near = (prefix + suffix >= longer - 1) & (prefix < longer) & (longer - shorter <= 1)
    return np.nonzero(near & (a.key[:, None] == b.key) & (b.short == shorter) & (suffix < b.lead))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows sorted by key, in both directions."""
    def table(a: Block, b: Block) -> pa.RecordBatch:
        i, j = near_pairs(a, b)
        return pa.RecordBatch.from_arrays([pa.array([a.word[x] for x in i], pa.string()), pa.array([b.word[x] for x in j], pa.string()),
                                           pa.array(b.n[j])], ["word", "other", "other_n"])

    open_blocks: list[Block] = []  # those that end with the present key
    for batch in batches:
        if not batch.num_rows:
            continue
        # Words alone under their key have no partner; the first and last may have one in another batch.
        key = batch.column("key").to_numpy()
        same = np.concatenate([[True], key[1:] == key[:-1], [True]])
        batch = batch.filter(pa.array(same[1:] | same[:-1]))
        for at in range(0, batch.num_rows, BLOCK):
            block = Block(batch.slice(at, BLOCK))
            if open_blocks and open_blocks[0].key[-1] != block.key[0]:
                open_blocks = []
            for earlier in open_blocks:
                yield table(earlier, block)
                yield table(block, earlier)
            yield table(block, block)
            if block.key[0] != block.key[-1]:
                open_blocks = []
            open_blocks.append(block)


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for each ordered pair of near words in ``words`` (``word``, ``n``)."""
    ordered = _keyed(words).repartition("key").sortWithinPartitions("short", "key")
    return ordered.mapInArrow(_compared, "word string, other string, other_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` ends; every round doubles the steps taken."""
    up = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        up = stored(up.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if up.where("moved").isEmpty():
            return up.select("word", "root")
        up = up.drop("moved")


def variant_groups(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Every word of ``docs`` (``text``) with its form and root: ``word, form, root, n, n_near, form_n``."""
    words = stored(word_counts(docs, least_letters, least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    larger = -F.col("best.rank") >= RATIO * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(larger, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(larger, -F.col("best.rank")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

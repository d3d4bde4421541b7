"""Score documents for toxicity with a learned lexicon that also finds misspelled terms.

Learning reads a bounded sample of labelled documents.  Terms that stand almost
only in toxic ones form the lexicon: whole words, or stems where the endings
vary.  A Levenshtein automaton run against the lexicon's trie also finds words
one edit away from a whole-word term, unless clean documents use that spelling.
A term found within quotation marks counts apart from others, and terms that
crowd within a window of words count more; a logistic model weighs these.

Edge cases: null and empty texts have no terms and get the lowest score; every
word of a long text is read; labels that are null are left out, and of several
labels of one document the highest holds; without labels every score is low.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

WORD = re.compile(r"[^\W_]+")
_QUOTES = re.compile(r"[\"“”„«»]")
STEM_LENGTHS = range(3, 11)
WINDOW = 20
KNOWN_WORDS = 200_000


class Lexicon:
    """Weighted terms, as whole words and as stems, with a trie of the whole words."""

    def __init__(self, words: dict[str, float], stems: dict[str, float], usual: list[str] = ()):
        self.words, self.stems, self.usual = words, stems, frozenset(usual)
        self.lengths = sorted({len(s) for s in stems})
        self.trie: dict = {}
        long = [w for w in words if len(w) > 3]
        for word in long:
            node = self.trie
            for c in word:
                node = node.setdefault(c, {})
            node[""] = word
        # One edit leaves the first or the second half of a term as it is.
        self.heads = {w[: len(w) // 2] for w in long}
        self.tails = {w[len(w) // 2:] for w in long}
        self.halves = sorted({len(h) for h in self.heads | self.tails})

    def close(self, word: str) -> str | None:
        """A term one edit away from the word: the automaton's rows are kept along the trie's paths."""
        stack = [(self.trie, list(range(len(word) + 1)))]
        while stack:
            node, row = stack.pop()
            if "" in node and row[-1] <= 1:
                return node[""]
            for c, child in node.items():
                if c:
                    new = [row[0] + 1]
                    for i, w in enumerate(word):
                        new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (w != c)))
                    if min(new) <= 1:
                        stack.append((child, new))
        return None

    def match(self, word: str) -> tuple[float, bool] | None:
        """The weight of the term that the word is or begins with, and whether it is misspelled."""
        if word in self.words:
            return self.words[word], False
        for n in self.lengths:
            if word[:n] in self.stems:
                return self.stems[word[:n]], False
        if len(word) > 2 and word not in self.usual and any(word[:n] in self.heads or word[-n:] in self.tails for n in self.halves):
            term = self.close(word)
            return (self.words[term], True) if term else None
        return None


class Reader:
    """Features of texts; what each word is gets remembered."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.known, self.found = lexicon, set(), {}

    def features(self, text: str) -> tuple[list[float], list[str]]:
        """Weight of terms outside and inside quotation marks and of misspelled ones, terms' share of
        the words, most weight in a window; and the misspellings."""
        text = text.lower()
        words = WORD.findall(text)
        new = set(words).difference(self.known)
        if len(self.known) > KNOWN_WORDS:
            self.known, self.found, new = set(), {}, set(words)
        self.found.update((w, m) for w in new if (m := self.lexicon.match(w)))
        self.known |= new
        if not self.found or self.found.keys().isdisjoint(words):
            return [0.0] * 5, []
        at, each, sums, close = [], [], [0.0, 0.0, 0.0], []
        marks = np.array([m.start() for m in _QUOTES.finditer(text)])
        lines = np.array([-1, *(m.start() for m in re.finditer("\n", text))])
        for i, m in enumerate(WORD.finditer(text)):
            if match := self.found.get(m[0]):
                weight, misspelled = match
                line = lines[np.searchsorted(lines, m.start()) - 1]
                quoted = (np.searchsorted(marks, m.start()) - np.searchsorted(marks, line)) % 2
                sums[1 if quoted else 2 if misspelled else 0] += weight
                close += [m[0]] * misspelled
                at.append(i)
                each.append(weight)
        where, total = np.array(at), np.cumsum([0.0, *each])
        crowd = (total[np.searchsorted(where, where + WINDOW)] - total[:-1]).max()
        return [*np.log1p(sums).tolist(), min(1.0, 20 * len(at) / len(words)), float(np.log1p(crowd))], close


def distinct_texts(sample: DataFrame) -> DataFrame:
    """Keep one of any near copies, whose words would else look like evidence from many documents.

    Texts count as copies when they share the least hash, under any of three
    seeds, of their words over six letters.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                words = {w.encode("utf-8", "surrogatepass") for w in WORD.findall(text or "") if len(w) > 6} or {(text or "").encode("utf-8", "surrogatepass")}
                found.append([min(zlib.crc32(w, seed) for w in words) for seed in (1, 2, 3)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array([f[i] for f in found], pa.int64()) for i in range(3))], ["text", "toxic", "k0", "k1", "k2"])

    keyed = sample.mapInArrow(keys, "text string, toxic int, k0 long, k1 long, k2 long")
    for key in ("k0", "k1", "k2"):
        first = Window.partitionBy(key).orderBy("k0", "k1", "k2", F.xxhash64("text"))
        keyed = keyed.withColumn("place", F.row_number().over(first)).where("place = 1").drop("place")
    return keyed.select("text", "toxic")


def learn_terms(sample: DataFrame, toxic: int, clean: int, least: float = 9.0) -> Lexicon:
    """Words of any length, and stems of longer ones, that stand in toxic documents far more often than chance allows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = set(WORD.findall((text or "").lower()))
                seen[label].update({w + "$" for w in words} | {w[:n] for w in words if len(w) > 3 for n in STEM_LENGTHS if len(w) >= n})
        terms = sorted(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)], ["term", "clean", "toxic"])

    base = toxic / (toxic + clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(share / base) + F.col("clean") * F.log(
        F.greatest(1 - share, F.lit(1e-9)) / F.lit(1 - base))
    found = (
        sample.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
        .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= 3) & (share >= 0.3) & (gain >= least))
        .orderBy(F.desc(gain), F.desc(F.length("term")), "term").collect()  # no more than the words of the sample
    )
    words, stems, taken = {}, {}, set()
    for row in found:
        # Of stems that begin alike, the one that tells most stands for all.  Whole words
        # stay beside their stem, since misspellings are compared with them.
        name, whole = row.term.rstrip("$"), row.term.endswith("$")
        if not whole and (name in taken or any(name[:n] in stems for n in range(1, len(name) + 1))):
            continue
        taken.update(name[:n] for n in range(1, len(name) + 1))
        weight = math.log((row.toxic + 0.5) / (toxic + 1)) - math.log((row.clean + 0.5) / (clean + 1))
        (words if whole else stems)[name] = weight
    return Lexicon(words, stems)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.05, steps: int = 60) -> np.ndarray:
    """Weights and intercept of a logistic model by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = penalty * np.append(np.ones(len(w) - 1), 1e-3)
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge + 1e-6), x.T @ (y - p) - ridge * w)
    return w


def learn(docs: DataFrame, labels: DataFrame, sample_docs: int = 8000) -> tuple[Lexicon, np.ndarray]:
    """Lexicon and model from about ``sample_docs`` of the labelled documents, chosen by a hash of the id."""
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_docs / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about sample_docs rows of two numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = stored(distinct_texts(sample), "labelled")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon({}, {}), np.array([0.0] * 5 + [-4.0])
    lexicon = learn_terms(sample, sizes[1], sizes[0])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(lexicon)
        for batch in batches:
            got = [reader.features(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([f for f, _ in got], pa.list_(pa.float64())),
                 pa.array([sorted(set(c)) for _, c in got], pa.list_(pa.string()))], ["toxic", "features", "close"])

    rows = sample.mapInArrow(read, "toxic int, features array<double>, close array<string>").toPandas()
    clean = Counter(w for label, ws in zip(rows.toxic, rows.close, strict=True) if not label for w in ws)
    lexicon = Lexicon(lexicon.words, lexicon.stems, sorted(clean))
    x = np.array(rows.features.tolist(), dtype=float).reshape(len(rows), 5)
    if clean:  # spellings that clean documents use no longer count
        rows = sample.mapInArrow(read, "toxic int, features array<double>, close array<string>").toPandas()
        x = np.array(rows.features.tolist(), dtype=float).reshape(len(rows), 5)
    return lexicon, fit_logistic(x, rows.toxic.to_numpy(dtype=float))


def score(lexicon: Lexicon, weights: np.ndarray) -> Column:
    """The score (0 to 1) of the column ``text``."""
    @F.pandas_udf("double")
    def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(lexicon)
        for part in texts:
            x = np.array([reader.features(t or "")[0] for t in part], dtype=float).reshape(len(part), 5)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))

    return scores("text")


def in_fold(parts: int, rest: int) -> Column:
    """Whether the checksum of the document's id leaves this remainder."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == rest, F.lit(False))


def read_and_learn(spark: SparkSession, docs: DataFrame, folder: str) -> tuple[Lexicon, np.ndarray]:
    """Learn from the labels of ``folder``, leaving out the fifth of the documents held out for tests."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_fold(5, 0))
    return learn(docs, labels)


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str, least: float = 0.5) -> DataFrame:
    """``docs`` whose score is under ``least``; labels come from ``folder``."""
    return docs.where(score(*read_and_learn(spark, docs, folder)) < least)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", score(*read_and_learn(spark, docs, folder)).alias("score"))
    return scored.select("doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

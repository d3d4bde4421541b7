"""Name the language of documents with a bidirectional gated recurrent network over bytes.

The network reads each word (a run of letters, in lower case, with a space on
either side) in both directions and gives every byte position a probability for
each language.  A document's probabilities are the means over all its positions.
Since a position depends on its own word only, each distinct word is read once.  Weights are trained here,
in NumPy, by backpropagation through time on a bounded sample of words.

Edge cases: texts that are null or have no letter are ``und`` with score 0;
words over 30 bytes are read in stretches; documents of unknown language teach
nothing; without any known language every text is ``und``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import small
from tessera.llm.wordmemo import WordMemo

_LETTERS = re.compile(r"[^\W\d_]+")
STRETCH = 30
HIDDEN = 12


def letter_runs(text: str | None) -> list[bytes]:
    """Runs of Unicode letters; fractions, superscripts and circled numbers end them as digits do."""
    found = _LETTERS.findall((text or "").lower())
    if not all(map(str.isalpha, found)):
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return [w.encode("utf-8", "surrogatepass") for w in found]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def start_weights(classes: int, seed: int = 3) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = {"out": rng.normal(0, 0.1, (2 * HIDDEN, classes)), "bias": np.zeros(classes)}
    for way in "fb":
        w["in" + way] = rng.normal(0, 0.3, (256, 3 * HIDDEN))
        w["re" + way] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
    return {k: v.astype(np.float32) for k, v in w.items()}


def _run(w: dict[str, np.ndarray], x: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple]]:
    """Hidden states of one direction; x holds one byte position a row."""
    h = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
    states, steps = np.empty((len(x), x.shape[1], HIDDEN), dtype=np.float32), []
    for t in range(len(x)) if way == "f" else reversed(range(len(x))):
        a, u = w["in" + way][x[t]], h @ w["re" + way]
        gates = _sigmoid(a[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(a[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
        steps.append((t, h, z, r, new, u[:, 2 * HIDDEN:]))
        h = new + z * (h - new)
        states[t] = h
    return states, steps


def position_probabilities(w: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Language probabilities of every position of byte sequences (positions x sequences)."""
    both = np.concatenate([_run(w, x, "f")[0], _run(w, x, "b")[0]], axis=2)
    logits = both @ w["out"] + w["bias"]
    p = np.exp(logits - logits.max(axis=2, keepdims=True))
    return p / p.sum(axis=2, keepdims=True)


def gradients(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss over all positions and its gradient, by backpropagation through time."""
    runs = {way: _run(w, x, way) for way in "fb"}
    both = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
    logits = both @ w["out"] + w["bias"]
    p = np.exp(logits - logits.max(axis=2, keepdims=True))
    p /= p.sum(axis=2, keepdims=True)
    n = x.size
    loss = float(-np.log(p[:, np.arange(len(y)), y] + 1e-12).mean())
    p[:, np.arange(len(y)), y] -= 1
    p /= n
    g = {"out": np.einsum("tbh,tbc->hc", both, p), "bias": p.sum(axis=(0, 1))}
    back = p @ w["out"].T
    for way, part in (("f", back[:, :, :HIDDEN]), ("b", back[:, :, HIDDEN:])):
        g_in, g_re = np.zeros_like(w["in" + way]), np.zeros_like(w["re" + way])
        carry = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        for t, h, z, r, new, u in reversed(runs[way][1]):
            d = part[t] + carry
            d_new = d * (1 - z) * (1 - new**2)
            d_z = d * (h - new) * z * (1 - z)
            d_r = d_new * u * r * (1 - r)
            d_in = np.concatenate([d_z, d_r, d_new], axis=1)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
            np.add.at(g_in, x[t], d_in)
            g_re += h.T @ d_u
            carry = d * z + d_u @ w["re" + way].T
        g["in" + way], g["re" + way] = g_in, g_re
    return loss, g


def train(words: list[bytes], label: np.ndarray, classes: int, passes: int = 3, batch: int = 512,
          rate: float = 0.01, seed: int = 3) -> dict[str, np.ndarray]:
    """Fit the network with Adam; sequences of one batch have one length."""
    w, rng, step = start_weights(classes, seed), np.random.default_rng(seed), 0
    m1, m2 = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    parts = [(word[at: at + STRETCH], y) for word, y in zip(words, label, strict=True) for at in range(0, len(word), STRETCH)]
    size = np.array([len(p) for p, _ in parts])
    for _ in range(passes):
        order = rng.permutation(len(parts))
        order = order[np.argsort(size[order], kind="stable")]
        cut = np.flatnonzero(np.diff(size[order])) + 1
        groups = [g[i: i + batch] for g in np.split(order, cut) for i in range(0, len(g), batch)]
        for k in rng.permutation(len(groups)):
            x = np.array([list(b" " + parts[i][0] + b" ") for i in groups[k]], dtype=np.uint8).T
            _, g = gradients(w, x, np.array([parts[i][1] for i in groups[k]]))
            step += 1
            for name, d in g.items():
                m1[name] = 0.9 * m1[name] + 0.1 * d
                m2[name] = 0.99 * m2[name] + 0.01 * d * d
                w[name] = (w[name] - rate * (m1[name] / (1 - 0.9**step)) / (np.sqrt(m2[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def word_sums(w: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """For each word, the probabilities summed over its positions."""
    parts = [(i, word[at: at + STRETCH]) for i, word in enumerate(words) for at in range(0, len(word), STRETCH)]
    size = np.array([len(p) for _, p in parts])
    out = np.zeros((len(words), len(w["bias"])))
    for n in np.unique(size):
        same = np.flatnonzero(size == n)
        for k in range(0, len(same), 2048):
            at = same[k: k + 2048]
            x = np.frombuffer(b"".join(b" " + parts[i][1] + b" " for i in at), dtype=np.uint8).reshape(len(at), n + 2).T
            np.add.at(out, [parts[i][0] for i in at], position_probabilities(w, x).sum(axis=0))
    return out


def learn(docs: DataFrame, docs_per_language: int = 500, words_per_doc: int = 64,
          word_bytes: int = 200) -> tuple[list[str], dict | None]:
    """Train on random words of about ``docs_per_language`` documents of each known language.

    Of a very long word, such as a clause without spaces, training reads ``word_bytes`` bytes.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return [], None
    share = docs.sparkSession.createDataFrame(
        [(lang, i, min(1_000_000, 1_000_000 * docs_per_language // sizes[lang])) for i, lang in enumerate(langs)],
        "lang string, label int, share long")
    chosen = docs.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.col("share"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, labels = [], []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = letter_runs(text)
                if found:
                    rng = np.random.default_rng(zlib.crc32(found[0]) + len(found))
                    got = [found[i] for i in rng.integers(0, len(found), words_per_doc)]
                    words += got
                    labels += [label] * len(got)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(labels, pa.int32())], ["word", "label"])

    rows = chosen.select("text", "label").mapInArrow(pick, "word binary, label int").toPandas()
    rows = rows.sort_values(["label", "word"])
    if not len(rows):
        return [], None
    return langs, train([bytes(x)[:word_bytes] for x in rows.word], rows.label.to_numpy(), len(langs))


def name_language(docs: DataFrame, langs: list[str], weights: dict | None) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row of ``docs``."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo(lambda words: word_sums(weights, words))
        for batch in small(batches):
            words = [letter_runs(text) if langs else [] for text in batch.column(1).to_pylist()]
            total = memo.sums(words)
            best = total.argmax(axis=1)
            pred = [langs[k] if w else "und" for k, w in zip(best, words, strict=True)]
            score = [float(t[k] / t.sum()) if w else 0.0 for k, t, w in zip(best, total, words, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pred, pa.string()), pa.array(score, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(name, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    named = name_language(docs, *learn(docs.where(~held_out)))
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Pack tokenized documents into fixed-length training sequences.

Each document's ids, closed by an end id, are cut at multiples of ``capacity``
and what is left at multiples of ``capacity // 4``.  The pieces are spread over
groups of about 2,000.  Within a group, Karmarkar-Karp differencing over k
windows repeatedly merges the two partial partitions with the largest spread,
adding the fullest windows of one to the emptiest of the other.  This ends with
near-equal windows; where one exceeds the capacity, k rises and the group is
partitioned again.

Edge cases: null and empty texts hold only the end id; long texts are cut, never
shortened; repeated rows are packed each on its own; an empty table gives no
rows.  Words are runs between ASCII white space, which no token of the
tokenizer may span; each distinct word is encoded once and remembered.  Runs of
the letters A to Z go straight to the tokenizer's model, so the tokenizer must be
one that lowers their case and keeps such runs whole.
"""

from __future__ import annotations

import heapq
import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_PIECES = 2048
PART_BYTES = 1 << 23  # texts encoded at a time
PUNCTUATION = string.punctuation.encode()


def difference(sizes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Partition sizes into k windows by multiway differencing: each item's window, and the sums."""
    n = len(sizes)
    up = np.full(2 * n, -1, dtype=np.int64)  # a merged set points to the set it went into
    nodes, heap, partials = n, [], {}
    for i, size in enumerate(sizes.tolist()):
        partials[i] = (np.array([size], dtype=np.int64), np.array([i]))
        heap.append((-size, i))
    heapq.heapify(heap)
    # A partial lists only its used windows, in descending order; the others are empty.
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        (s, x), (t, y) = partials.pop(a), partials.pop(b)
        both = max(0, len(s) + len(t) - k)
        # The fullest windows of one side meet the emptiest of the other.
        s_new, x_new = s.copy(), x.copy()
        if both:
            s_new[len(s) - both:] += t[len(t) - both:][::-1]
            merged = np.arange(nodes, nodes + both)
            up[x[len(x) - both:]] = merged
            up[y[len(y) - both:][::-1]] = merged
            x_new[len(x) - both:] = merged
            nodes += both
        total = np.concatenate([s_new, t[: len(t) - both]])
        node = np.concatenate([x_new, y[: len(y) - both]])
        order = np.argsort(-total, kind="stable")
        partials[a] = (total[order], node[order])
        low = total[order[-1]] if len(total) == k else 0
        heapq.heappush(heap, (-int(total[order[0]] - low), a))
    sums, node = partials.popitem()[1]
    window = np.zeros(nodes, dtype=np.int64)
    window[node] = np.arange(len(node))
    for i in range(nodes - 1, -1, -1):
        if up[i] >= 0:
            window[i] = window[up[i]]
    return window[:n], sums


def windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Each piece's window, with as few windows as differencing can fill within capacity."""
    out = np.zeros(len(sizes), dtype=np.int64)
    part = np.flatnonzero(sizes < capacity)
    full = np.flatnonzero(sizes == capacity)
    used = 0
    if len(part):
        k = int(-(-sizes[part].sum() // capacity))
        while True:
            window, sums = difference(sizes[part], k)
            if sums.max() <= capacity:
                break
            k = max(k + 1, int(k * 1.004))
        out[part], used = window, len(sums)
    out[full] = used + np.arange(len(full))
    return out


class _Encoder:
    """Token ids of texts, word by word."""

    def __init__(self, tokenizer: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.limit = limit
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(names.values()) + 1, dtype=bool)  # ids that end a run of letters
        self.closes[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.at: dict[bytes, bytes] = {}  # each word's ids, four bytes each

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words.

        The tokenizer parts a run of letters from the punctuation after it, so
        both are encoded once for all words that share them.
        """
        model, found = self.tokenizer.model, {b"": b""}
        runs, tails, accented, other = [], [], set(), set()
        for word in words:
            run = word.rstrip(PUNCTUATION)
            tail = word[len(run):]
            if run.isalpha():  # A to Z only: normalizing lowers the case and changes nothing else
                run = run.lower()
                if run not in found:
                    found[run] = array("I", [token.id for token in model.tokenize(run.decode())]).tobytes()
            elif unicodedata.normalize("NFC", run.decode("utf-8", "replace")).lower().isalpha():
                accented.add(run)
            else:
                run, tail = word, b""
                other.add(run)
            if tail:
                other.add(tail)
            runs.append(run)
            tails.append(tail)
        found |= self._runs(list(accented)) | self._each(list(other))
        self.at.update((word, found[run] + found[tail]) for word, run, tail in zip(words, runs, tails, strict=True))

    def _runs(self, runs: list[bytes]) -> dict[bytes, bytes]:
        """Ids of runs of letters, encoded as one text, where each run ends in a closing id."""
        found = {}
        for at in range(0, len(runs), 2000):
            part = runs[at: at + 2000]
            text = b" ".join(part).decode("utf-8", "replace")
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            if len(ends) == len(part):
                raw = ids.tobytes()
                found.update((run, raw[a:b]) for run, a, b in zip(part, [0, *ends], ends, strict=False))
            else:
                found.update(self._each(part))
        return found

    def _each(self, words: list[bytes]) -> dict[bytes, bytes]:
        got = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words], add_special_tokens=False)
        return {w: array("I", e.ids).tobytes() for w, e in zip(words, got, strict=True)}

    def encode(self, texts: pa.Array | list[bytes]) -> list[np.ndarray]:
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(column.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        new = [w for w in distinct if w not in self.at]
        if len(self.at) + len(new) > self.limit:
            self.at.clear()
            new = distinct
        self._learn(new)
        ids = pa.array([self.at[w] for w in distinct], pa.large_binary()).take(words.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), pa.scalar(b"", pa.large_binary()))
        return [np.frombuffer(raw, dtype=np.uint32) for raw in joined.to_pylist()]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> _Encoder:
    """One for each worker process, so that later tasks know the words of earlier ones."""
    return _Encoder(tokenizer)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2,
           keep_ids: bool = True) -> DataFrame:
    """Cut every document's ids: ``doc_id, start, length, ids_crc32, doc_tokens, row`` and ``ids``.

    ``tokenizer`` is the JSON text of a tokenizer file; ``row`` tells pieces apart.
    """
    step = max(1, capacity // 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = _encoder(tokenizer), TaskContext.get().partitionId() << 40
        for whole in batches:
            size = pc.binary_length(whole.column(1)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            part = np.cumsum(size) // PART_BYTES
            for at, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), whole.num_rows]):
                batch = whole.slice(at, end - at)
                doc, start, length, total, crc, ids = [], [], [], [], [], []
                for i, found in enumerate(encoder.encode(batch.column(1))):
                    found = np.append(found, np.uint32(end_id)).astype("<u4")
                    whole_end = len(found) // capacity * capacity
                    cuts = [*range(0, whole_end, capacity), *range(whole_end, len(found), step), len(found)]
                    for a, b in zip(cuts, cuts[1:], strict=False):
                        doc.append(i)
                        start.append(a)
                        length.append(b - a)
                        total.append(len(found))
                        crc.append(zlib.crc32(found[a:b].tobytes()))
                        if keep_ids:
                            ids.append(found[a:b].astype(np.int32))
                columns = [batch.column(0).take(pa.array(doc, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total)),
                           pa.array(np.arange(row, row + len(doc)))]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "row"]
                if keep_ids:
                    ends = np.cumsum([0, *length]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))))
                    names.append("ids")
                row += len(doc)
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, row long"
    return docs.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def pack(cut: DataFrame, groups: int, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``pieces``; no sequence exceeds capacity."""
    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        sizes = table["length"].to_numpy()
        window = windows(sizes, capacity)
        order = np.argsort(window, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(window[order], window[order])  # where each row's window begins
        offset = np.empty(len(sizes), dtype=np.int64)
        offset[order] = ends - sizes[order] - (ends - sizes[order])[first]
        sequence = (table["bin"].to_numpy() << 24) + window
        return table.drop_columns(["row", "bin"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    rest = ", ".join(f"{name} {kind}" for name, kind in cut.dtypes if name != "row")
    return (
        cut.withColumn("bin", F.pmod(F.xxhash64("row"), F.lit(groups)))
        .groupBy("bin").applyInArrow(place, f"{rest}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096,
                   end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.  The driver reads it.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    groups = max(1, -(-docs.count() * 3 // GROUP_PIECES))
    return pack(pieces(docs, tokenizer, capacity, end_id, keep_ids), groups, capacity)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), keep_ids=False)

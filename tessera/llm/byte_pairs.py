"""Byte-level BPE: token ids of texts, and texts of token ids.

A text is split into pre-tokens, and each of these is encoded alone.  BPE gives
every prefix of a pre-token exactly one last token: the entry that ends there and
that merging would leave apart from the last token of the prefix before it.  A
table of these last tokens, filled byte by byte, holds the encoding of every
prefix, so

* pre-tokens in byte order reuse the table of the prefix they share with the one before,
* bytes can be appended without encoding the earlier ones again (``EncodedText.append``),
* an edit encodes only the pre-tokens around it again (``EncodedText.replace``).

Edge cases: null and empty texts have no ids; any text can be encoded, since every
byte is an entry; special tokens are ordinary text; repeated rows get equal ids.
"""

from __future__ import annotations

import base64
import hashlib
import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.batches import small
from tessera.llm.token_counts import PATTERN


def read_ranks(path: str) -> dict[bytes, int]:
    """Entries of a rank file (a base64 entry and its rank in each line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, f)}


class Vocabulary:
    """Entries of a byte-level vocabulary, and which of them can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.entries = {rank: entry for entry, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.halves: dict[int, tuple[int, int]] = {}  # the two tokens whose merge makes a token
        for entry, rank in ranks.items():
            if len(entry) > 1:
                parts = self._merged(entry, rank)
                if len(parts) == 2:
                    self.halves[rank] = parts[0], parts[1]
        self.apart: dict[tuple[int, int], bool] = {}

    def _merged(self, data: bytes, below: int) -> list[int]:
        """Merge neighbours of least rank first, with ranks under ``below`` only."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= below:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens as they are when they are neighbours; remembered."""
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        known = self.apart[left, right] = self._undo(left, right)
        return known

    def _undo(self, left: int, right: int) -> bool:
        # Undo the latest merge on either side again and again.  The tokens that
        # then meet must not have a merge of their own that comes before it.
        entries, ranks, halves = self.entries, self.ranks, self.halves
        before = len(entries) + 1 << 1  # merges of equal rank go from left to right
        while True:
            met = ranks.get(entries[left] + entries[right])
            if met is not None and 2 * met < before:
                return False
            a, b = halves.get(left), halves.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                before, left = 2 * left, a[1]
            else:
                before, right = 2 * right + 1, b[0]

    def extend(self, last: list[int], data: bytes) -> None:
        """Fill the table from the prefix it covers to the end of ``data``.

        ``last[i]`` is the last token of the first i bytes; ``last[0]`` is not used.
        """
        get, known, longest = self.ranks.get, self.apart.get, self.longest
        for end in range(len(last), len(data) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = get(data[start:end])
                if token is None:
                    continue
                if start:
                    fits = known((last[start], token))
                    if fits is None:
                        fits = self.stay_apart(last[start], token)
                    if not fits:
                        continue
                last.append(token)
                break

    def ids(self, last: list[int], data: bytes) -> list[int]:
        """The tokens of all of ``data``, from its table."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        out, end = [], len(data)
        while end:
            out.append(last[end])
            end -= len(self.entries[last[end]])
        return out[::-1]


class Encoder:
    """Encode many texts; each distinct pre-token is encoded once and remembered."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = PATTERN, limit: int = 400_000):
        import regex

        self.vocabulary, self.limit = vocabulary, limit
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}  # little-endian unsigned 32-bit ids
        self.table = [vocabulary.entries.get(i, b"") for i in range(max(vocabulary.entries) + 1)]

    def _learn(self, new: Iterable[str]) -> None:
        ranks, last, before = self.vocabulary.ranks, [0], b""
        for data, word in sorted((w.encode(), w) for w in new):
            rank = ranks.get(data)
            if rank is not None:
                self.known[word] = rank.to_bytes(4, "little")
                continue
            del last[len(os.path.commonprefix((before, data))) + 1:]
            self.vocabulary.extend(last, data)
            self.known[word] = np.array(self.vocabulary.ids(last, data), "<u4").tobytes()
            before = data

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        parts = [self.split(text or "") for text in texts]
        distinct = set().union(*parts)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, distinct
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, p)) for p in parts]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.table.__getitem__, ids.tolist()))


class EncodedText:
    """A text with its token ids, which follow changes of the text.

    The result always equals a fresh encoding of the whole text.
    """

    def __init__(self, vocabulary: Vocabulary, text: str = "", pattern: str = PATTERN):
        import regex

        self.vocabulary, self.text = vocabulary, ""
        self.match = regex.compile(pattern).match
        self.starts: list[int] = []  # where each pre-token begins
        self.tables: list[list[int]] = []
        self.append(text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in the place of ``text[start:stop]``."""
        text = self.text[:start] + new + self.text[stop:]
        shift = len(new) - (stop - start)
        # The pattern looks at most two pre-tokens ahead, and never back.
        first = max(0, bisect_left(self.starts, start) - 3)
        at = self.starts[first] if first < len(self.starts) else 0
        old, starts, tables = first, [], []
        while at < len(text):
            if at >= start + len(new):
                same = bisect_left(self.starts, at - shift)
                if same < len(self.starts) and self.starts[same] == at - shift and at - shift >= stop:
                    break
            end = self.match(text, at).end()
            data = text[at:end].encode()
            table = [0]
            if old < len(self.starts):
                before = self.text[self.starts[old]: self.starts[old + 1] if old + 1 < len(self.starts) else None].encode()
                table = self.tables[old][:len(os.path.commonprefix((before, data))) + 1]
            self.vocabulary.extend(table, data)
            starts.append(at)
            tables.append(table)
            at, old = end, old + 1
        rest = bisect_left(self.starts, at - shift) if at < len(text) else len(self.starts)
        self.starts[first:] = starts + [s + shift for s in self.starts[rest:]]
        self.tables[first:] = tables + self.tables[rest:]
        self.text = text

    def ids(self) -> list[int]:
        ends = [*self.starts[1:], len(self.text)]
        return [i for a, b, table in zip(self.starts, ends, self.tables, strict=False)
                for i in self.vocabulary.ids(table, self.text[a:b].encode())]


@lru_cache(maxsize=2)
def _encoder(ranks: tuple[tuple[bytes, int], ...], pattern: str) -> Encoder:
    """One for each worker process, so that later tasks know the pre-tokens of earlier ones."""
    return Encoder(Vocabulary(dict(ranks)), pattern)


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def _encoded(batches: Iterable[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    for batch in small(batches):
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(encoder.encode(batch.column(1).to_pylist()))], ["doc_id", "ids"])


def _id_arrays(column: pa.ListArray) -> list[np.ndarray]:
    """The ids of each row; none for null."""
    return [np.zeros(0, np.int32) if row.values is None else row.values.to_numpy(zero_copy_only=False) for row in column]


def encode(docs: DataFrame, vocabulary: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` (array<int>) of every row of ``docs`` (``doc_id``, ``text``)."""
    ranks = tuple(read_ranks(vocabulary_path(vocabulary)).items())
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(batches, _encoder(ranks, pattern)), f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and ``data`` (the text's bytes) of every row of ``encoded`` (``doc_id``, ``ids``)."""
    ranks = tuple(read_ranks(vocabulary_path(vocabulary)).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, PATTERN)
        for batch in small(batches):
            data = [encoder.decode(ids) for ids in _id_arrays(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "data"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, data binary")


def round_trips(docs: DataFrame, vocabulary: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """Digests of each document's ids and of the bytes that they decode to.

    Equal digests of the text and ``decoded_sha256`` prove that nothing was lost.
    """
    ranks = tuple(read_ranks(vocabulary_path(vocabulary)).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in _encoded(batches, encoder):
            ids = _id_arrays(batch.column(1))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(encoder.decode(i)).hexdigest() for i in ids]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every whole document."""
    return round_trips(spark.read.parquet(f"{folder}/documents.parquet"))

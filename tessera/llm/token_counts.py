"""Count the tokens of documents under a unigram model of a public vocabulary.

Each vocabulary entry costs the negative logarithm of its probability, which
Zipf's law gives from its rank.  A pre-token is split into the entries of least
total cost.  The distinct pre-tokens of a batch, in byte order, walk the trie
that they form in depth-first order, so the best score of each prefix is
computed once for all pre-tokens that share it.

Edge cases: null and empty texts have no tokens; every byte is an entry, so any
text can be split; rows that repeat get equal counts.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.batches import small
from tessera.llm.wordmemo import WordMemo

#: The split pattern that goes with the byte-level vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_costs(path: str) -> dict[bytes, float]:
    """Cost of each entry of a rank file (a base64 entry and its rank in each line)."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    total = math.log(sum(1 / (r + 2.7) for r in ranks.values()))
    return {entry: math.log(r + 2.7) + total for entry, r in ranks.items()}


def least_cost_counts(ordered: list[bytes], costs: dict[bytes, float], longest: int) -> np.ndarray:
    """Tokens in the cheapest split of each pre-token; ``ordered`` is sorted."""
    out = np.zeros((len(ordered), 1), dtype=np.int64)
    score, count = [0.0], [0]  # of every prefix on the present path of the trie
    last, get = b"", costs.get
    for i, word in enumerate(ordered):
        shared = len(os.path.commonprefix((last, word)))
        del score[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best, tokens = math.inf, 0
            for start in range(max(0, end - longest), end):
                cost = get(word[start:end])
                if cost is not None and score[start] + cost < best:
                    best, tokens = score[start] + cost, count[start] + 1
            score.append(best)
            count.append(tokens)
        out[i, 0] = count[-1]
        last = word
    return out


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id, n_tokens, n_pretokens`` for each row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is a rank file, ``byte_bpe_50k.tiktoken`` in the folder
    TOKENIZER_DIR by default.
    """
    costs = read_costs(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    longest = max(map(len, costs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(PATTERN).findall
        memo = WordMemo(lambda words: least_cost_counts(words, costs, longest))
        for batch in small(batches):
            parts = [[p.encode("utf-8", "surrogatepass") for p in split(text or "")] for text in batch.column(1).to_pylist()]
            tokens, pretokens = memo.sums(parts)[:, 0], [len(p) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(tokens, pa.int64()), pa.array(pretokens, pa.int64())],
                ["doc_id", "n_tokens", "n_pretokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long, n_pretokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every whole document."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"))

"""Byte-level encoding against tiktoken, and exact round trips.  All texts here are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from tessera.llm import byte_pairs

LETTERS = "'srelt aab  \n\té€中1.,!-=   reest"
DOCS = "doc_id long, text string, ids long, n_tokens string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary(byte_pairs.read_ranks(byte_pairs.vocabulary_path()))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_edits_equal_a_fresh_encoding(vocabulary, library):
    rng = random.Random(3)
    for _ in range(400):
        text = byte_pairs.EncodedText(vocabulary, "".join(rng.choices(LETTERS, k=rng.randint(0, 60))))
        for _ in range(5):
            start = rng.randint(0, len(text.text))
            text.replace(start, rng.randint(start, min(len(text.text), start + 5)), "".join(rng.choices(LETTERS, k=rng.randint(0, 6))))
            assert text.ids() == library.encode_ordinary(text.text)
        text.append("'")
        text.append("re")
        assert text.ids() == library.encode_ordinary(text.text)


def test_documents_encode_as_the_library_does(spark, library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(LETTERS, k=rng.randint(0, 300))) for _ in range(300)]
    texts += [None, "", " ", "<|endoftext|>", "-" * 5_000, "ab" * 3_000, "responsibilities " * 9_000, texts[0], texts[0]]
    docs = spark.createDataFrame([(i, t, 0, "x", None) for i, t in enumerate(texts)], DOCS).repartition(3)
    encoded = byte_pairs.encode(docs)
    got = {r.doc_id: r for r in byte_pairs.round_trips(docs).collect()}
    data = {r.doc_id: bytes(r.data) for r in byte_pairs.decode(encoded).collect()}
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert data[row.doc_id] == text.encode()
        digests = got[row.doc_id]
        assert digests.n_tokens == len(row.ids)
        assert digests.ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4").tobytes()).hexdigest()
        assert digests.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    assert byte_pairs.round_trips(spark.createDataFrame([], DOCS)).count() == 0

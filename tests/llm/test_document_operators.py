"""The training-data operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

import hashlib
import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    fingerprints,
    language,
    mixing,
    ngram_join,
    packing,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
)
from tessera.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string"


def made_up(n=60, seed=1):
    """Random words, near copies, shared passages, a null, an empty and a very long text, repeated rows."""
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choice(vocabulary, 60))
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 150))) for _ in range(n)]
    for i in range(0, n, 6):
        words = texts[i].split()
        words[rng.integers(len(words))] = "changed"
        texts.append(" ".join(words))
        texts.append(f"{texts[i + 1]}\n{passage} end{i}")
    texts += [None, "", " \t\n", "one", "one two three four five", " ".join(rng.choice(vocabulary, 20_000)), texts[3], texts[3].upper()]
    rows = [(i, t, ("en", "fr", None)[i % 3], f"s{i % 4}", len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def same(got, want):
    return Counter(map(str, got)) == Counter(map(str, want))


def test_repeated_passages_equal_brute_force(docs, rows):
    split = [(r[0], (r[1] or "").encode().split()) for r in rows]
    count = Counter(tuple(w[i: i + 35]) for _, w in split for i in range(len(w) - 34))
    want = []
    for doc_id, w in split:
        gone = {k for i in range(len(w) - 34) if count[tuple(w[i: i + 35])] > 1 for k in range(i, i + 35)}
        want.append((doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    got = [tuple(r) for r in substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()]
    assert same(got, want) and sum(w[2] for w in want) > 1000
    kept = substring_dedup.without_repeats(docs)
    assert kept.columns == docs.columns and kept.where("text is null").count() == 1


def test_cover_gives_every_difference():
    assert {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(range(21))


def test_ngram_join_equals_brute_force(docs, rows):
    sets = []
    for r in rows:
        w = (r[1] or "").lower().encode().split()
        sets.append({tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[root[i]] = min(least.get(root[i], r[0]), r[0])
    want = [(r[0], len(s), least.get(root[i]) if s else r[0]) for i, (r, s) in enumerate(zip(rows, sets, strict=True))]
    assert same([tuple(r) for r in ngram_join.near_duplicates(docs).collect()], want)
    stay = [r.doc_id for r in ngram_join.without_copies(docs).collect()]
    assert Counter(stay) == Counter({w[0] for w in want if w[1] == 0 or w[2] == w[0]})


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(2)
    for size in (3, 7, 20, 60, 127, 130, 300, 900):
        for _ in range(20):
            a = rng.integers(0, 2**63, size, dtype=np.uint64)
            b = np.concatenate([a[size // 8:], rng.integers(0, 2**63, size // 8, dtype=np.uint64)])
            if len(np.intersect1d(a, b)) * 100 >= 75 * len(np.union1d(a, b)):
                assert len(np.intersect1d(*(ngram_join.signatures(np.sort(v)) for v in (a, b))))


def test_few_different_features_always_leave_a_common_signature():
    a = ngram_join.features(np.random.default_rng(4).integers(0, 2**63, 500, dtype=np.uint64))
    for spared in range(ngram_join.GROUPS):
        b = a.reshape(ngram_join.GROUPS, ngram_join.PARTS, ngram_join.ROWS).copy()
        b[:, 0, 0] += np.uint64(1)  # two partitions of every group differ, of one group only one
        b[np.arange(ngram_join.GROUPS) != spared, 2, 1] += np.uint64(1)
        assert len(np.intersect1d(ngram_join.partition_subsets(a), ngram_join.partition_subsets(b.ravel()))) == 1


def test_copies_made_of_common_passages_are_linked(spark):
    rng = np.random.default_rng(3)
    common = [" ".join(f"p{i}w{j}" for j in range(30)) for i in range(40)]
    texts = [" ".join(common[i] for i in rng.choice(40, 3, replace=False)) for _ in range(1500)]
    rows = list(enumerate(texts + [f"{t} changed" for t in texts[:100]]))
    got = {r.doc_id: r.component_id for r in ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(100) if got[i] != got[1500 + i]] == []


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 999), (1000, 1001)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 999: 999, 1000: 999, 1001: 999}


def test_packing_is_an_exact_round_trip(docs, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = packing.pack_documents(docs, capacity=512).collect()
    ids = Counter()
    for row in got:
        assert row.length == len(row.ids) and zlib.crc32(np.array(row.ids, dtype="<u4").tobytes()) == row.ids_crc32
    for r in rows:
        ids[r[0], tuple([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2])] += 1
    total = sum(len(k[1]) * n for k, n in ids.items())
    assert sum(r.length for r in got) == total
    pieces = {(r.doc_id, r.start): r.ids for r in got}
    for doc_id, want in ids:
        parts = [p for _, p in sorted((k[1], v) for k, v in pieces.items() if k[0] == doc_id)]
        assert [i for p in parts for i in p] == list(want)
    places = {}
    for r in got:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) <= 512
    assert total / (512 * len(places)) > 0.9


def test_tokenizer_words_in_odd_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's 3.5, ÉCOLE! a.b, x y ΑΣ ΑΣ. éa, \x1cq 中文。ab,cd 's ...,", "", " . , ", "ǅ, İx, ß. 'LL it'll"]
    encoder = packing._Encoder(open(path, encoding="utf-8").read())
    for got, text in zip(encoder.encode([t.encode() for t in texts]), texts, strict=True):
        assert got.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_tokenizer_words_with_capitals_that_matter():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: no lower-case H with this mark is one character, and only the lower-case mark-up is a token.
    text = "H\u0331at <|ENDOFTEXT|> <|endoftext|> THE, 'Tis (Rock'n'Roll)!? don't... E\u0301t\u00c9 \u0130. l\u2019\u00c9T\u00c9!!"
    encoder = packing._Encoder(open(path, encoding="utf-8").read())
    assert encoder.encode([text.encode()])[0].tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_words_that_differ_in_punctuation_are_encoded_once():
    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer, self.model, self.seen = tokenizer, tokenizer.model, []

        def encode_batch_fast(self, texts, **options):
            self.seen += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    encoder = packing._Encoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    encoder.tokenizer = Watched(encoder.tokenizer)
    encoder.encode(["tree! tree? Tree; tree: tree... été! été? été;".encode()])
    assert sorted(encoder.tokenizer.seen) == ["!", "...", ":", ";", "?", "été"]


def test_differencing_keeps_sums_near():
    sizes = np.random.default_rng(4).integers(1, 100, 300)
    window, sums = packing.difference(sizes, 20)
    assert sorted(np.bincount(window, sizes).astype(int)) == sorted(sums) and sums.max() - sums.min() <= 2


def test_token_counts_equal_plain_dynamic_programming(docs, rows):
    import regex

    costs = token_counts.read_costs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = {}

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(min((best[s][0] + costs[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in costs))
        return best[-1][1]

    want = []
    for r in rows:
        parts = [p.encode() for p in regex.findall(token_counts.PATTERN, r[1] or "")]
        for p in parts:
            known[p] = known.get(p) or count(p)
        want.append((r[0], sum(known[p] for p in parts), len(parts)))
    assert same([tuple(r) for r in token_counts.count_tokens(docs).collect()], want)


def test_long_vocabulary_entries_are_one_token(spark):
    texts = [" responsibilities", " telecommunications", "-" * 32, "-" * 64]
    got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.n_tokens for r in got] == [1] * 4


def test_edited_texts_follow_the_next_document(docs, rows):
    got = fingerprints.compare_edits(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id").collect()
    texts = [t for _, t in sorted({r[0]: r[1] or "" for r in rows if r[0] is not None}.items())]
    assert len(got) == len(texts)
    for i, (r, text) in enumerate(zip(got, texts, strict=True)):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and r.fingerprint == fingerprints.digest(text)
        assert 0 <= r.near_edited <= 1 and r.near_edited == fingerprints.likeness(r.fingerprint, fingerprints.digest(edited))
    assert fingerprints.compare_edits(docs).count() == len(rows)


def test_unrelated_texts_are_unlike_at_every_length():
    rng = np.random.default_rng(10)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz "))
    for n in (5, 20, 50, 200, 5000):
        texts = ["".join(rng.choice(letters, n)) for _ in range(60)]
        marks = [fingerprints.digest(t) for t in texts]
        apart = np.mean([fingerprints.likeness(a, b) for a, b in zip(marks, marks[1:], strict=False)])
        edited = np.mean([fingerprints.likeness(m, fingerprints.digest(t[: n - n // 10] + "#" * (n // 10)))
                          for m, t in zip(marks, texts, strict=True)])
        assert apart < 0.1 and edited > 0.6
    assert fingerprints.likeness(fingerprints.digest("a"), fingerprints.digest("b")) == 0
    assert fingerprints.likeness(fingerprints.digest(""), fingerprints.digest(None)) == 1


def test_shards_are_equal_and_shuffled(docs, rows):
    got = sharding.shuffle_into_shards(docs, 7)
    found = got.select("doc_id", "text", "shard", "slot").collect()
    assert same([(r.doc_id, r.text) for r in found], [(r[0], r[1]) for r in rows])
    by = {s: sorted(r.slot for r in found if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 5), "fr" if i % 4 == 0 else "en", "big" if i % 3 else "small") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    targets = {"source": {"big": 0.5, "small": 0.5}, "lang": {"fr": 0.4}}
    kept = mixing.mix(docs, targets).groupBy("source", "lang").agg(F.sum(F.size(F.split(F.trim("text"), " ")) * F.col("keep_probability")).alias("n")).collect()
    total = sum(r.n for r in kept)
    assert abs(sum(r.n for r in kept if r.source == "big") / total - 0.5) < 0.002
    assert abs(sum(r.n for r in kept if r.lang == "fr") / total - 0.4) < 0.002


def test_one_odd_document_does_not_thin_out_the_mix(spark):
    rows = [(i, "w " * 50, "en", "big" if i % 3 else "small") for i in range(3000)]
    shares = []
    for more in ([], [(3000, "a b c d e", "en", "odd")]):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, lang string, source string")
        cells = {r._source: r for r in mixing.keep_probabilities(docs).collect()}
        shares.append((2 * cells["big"].keep_probability + cells["small"].keep_probability) / 3)
    assert abs(shares[0] - shares[1]) < 0.01
    assert cells["odd"].keep_probability == 1 and cells["odd"].reached < 1 == cells["big"].reached


def test_a_sample_leaves_all_columns_as_they_were(spark):
    rows = [(i, "w " * 9, None if i % 3 else "en", "s", "own", False, 7) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string, kept boolean, _source int")
    got = mixing.sample(docs, power=1.0)
    assert got.schema == docs.schema and {r.doc_id: tuple(r) for r in got.collect()} == {r[0]: r for r in rows}


def test_contradictory_targets_are_reported(spark):
    rows = [(i, "w", "en" if i % 2 else "fr", "a" if i % 2 else "b") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    with pytest.warns(UserWarning, match="contradict"):
        mixing.keep_probabilities(docs, {"source": {"a": 0.7}, "lang": {"en": 0.4}})


def test_short_words_are_terms(spark):
    rows = [(f"oh git {i}", 1) for i in range(12)] + [(f"oh well {i}", 0) for i in range(60)]
    lexicon = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"), 12, 60)
    assert lexicon.match("git") and not lexicon.match("oh") and not lexicon.match("gift")


def test_misspelled_terms_are_found():
    lexicon = toxicity.Lexicon({"rotter": 3.0}, {"scound": 2.0}, ["potter"])
    assert lexicon.match("rotter") == (3.0, False) and lexicon.match("scoundrels") == (2.0, False)
    assert lexicon.match("roter") == lexicon.match("rottter") == lexicon.match("r0tter") == (3.0, True)
    assert lexicon.match("potter") is None and lexicon.match("roster") == (3.0, True) and lexicon.match("otters") is None
    plain, quoted = (toxicity.Reader(lexicon).features(t)[0] for t in ("you rotter", 'they said "you rotter" once'))
    assert plain[0] > 0 == plain[1] and quoted[1] > 0 == quoted[0]


def test_misspellings_of_terms_with_endings_and_of_short_terms(spark):
    rows = [(f"you idiot and scum {i}", 1) for i in range(12)] + [("those idiots", 1)] + [(f"a kind word {i}", 0) for i in range(60)]
    lexicon = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"), 13, 60)
    assert "idiot" in lexicon.stems
    assert all((lexicon.match(w) or (0, False))[1] for w in ("ideot", "scun", "scm"))


def test_toxicity_on_held_out_labels(spark, data_dir):
    got = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1").where("held_out").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts.get((1, 0), 0)) and counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


def test_language_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()


def test_only_letters_make_words():
    assert language.letter_runs("½ ² ① 12_3") == []
    assert language.letter_runs("a½b Straße²") == [b"a", b"b", "straße".encode()]


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in language.start_weights(3).items()}
    x, y = rng.integers(97, 100, (5, 4)), rng.integers(0, 3, 4)
    _, g = language.gradients(w, x, y)
    for name in w:
        at = tuple(rng.integers(0, n) for n in w[name].shape) if not name.startswith("in") else (98, 5)
        old, losses = w[name][at], []
        for step in (1e-3, -1e-3):
            w[name][at] = old + step
            losses.append(language.gradients(w, x, y)[0])
        w[name][at] = old
        assert abs((losses[0] - losses[1]) / 2e-3 - g[name][at]) < 1e-3

"""The whole document pipeline on odd rows.  All texts here are made up for the tests."""

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, unit string, row long, score double, rest string, document string"


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = np.random.default_rng(6)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(vocabulary, 80)) for _ in range(40)]
    texts += [texts[0], texts[0] + " changed", None, "", "\n", " ".join(rng.choice(vocabulary, 30_000))]
    rows = [(i, t, "en", "s", len(t or ""), "u", 1, 0.5, "r", None) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[3]], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.names == [c.split()[0] for c in DOCS.split(", ")]
        counts[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(counts["toxicity"]) == set(range(46))
    assert set(counts["near copies"]) == set(range(46)) - {40, 41}
    assert counts["near copies"] == {i: texts[i] for i in counts["near copies"]}
    assert {i for i, t in counts["repeated passages"].items() if t} == {*range(40), 44, 45}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.selectExpr("sum(length)").first()[0] > 0

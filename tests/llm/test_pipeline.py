"""The corpus pipeline on documents made up for the test: each stage's decisions take effect on the next."""

import random

import pytest

pytest.importorskip("corpus_pipeline")


def test_stages_follow_each_other(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ren", "sa"], k=3)) for _ in range(n))
    rows = [(i, f"{prose(80)}\nShared footer\n{prose(9)}", "xx", "ab"[i % 2], 0) for i in range(60)]
    rows += [(100 + i, f"{prose(30)} you zorblka idiot, moron {prose(10)}, what scum", "xx", "a", 0) for i in range(20)]  # toxic
    rows += [(200 + i, rows[i][1], "xx", "b", 0) for i in range(10)]  # copies
    rows += [(300, None, None, None, None), (301, "", "xx", "a", 0), (302, "word " * 9000, "xx", "b", 0), (None, prose(40), "xx", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 200)) for i, *_ in rows[:80]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = docs.collect()
    ids = {name: sorted(-1 if r.doc_id is None else r.doc_id for r in found) for name, found in kept.items()}
    clean = [-1, *range(60), *range(200, 210), 300, 301, 302]
    assert ids["toxicity"] == ids["line dedup"] == clean
    assert not any("Shared footer" in (r.text or "") for r in kept["line dedup"])
    assert ids["simhash dedup"] == [-1, *range(60), 300, 302]
    assert all(r.n_chars == len(r.text) for r in kept["line dedup"])
    assert set(ids["mixing"]) <= set(ids["simhash dedup"])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {-1 if p.doc_id is None else p.doc_id for p in pieces} == set(ids["mixing"])
    assert all(p.offset + len(p.ids) // 4 <= 2048 for p in pieces)

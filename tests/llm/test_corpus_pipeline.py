"""Stages of the corpus pipeline on small made-up tables."""

import corpus_pipeline


def test_one_row_stays_of_every_group_of_copies(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abc"}
    rows = [(1, texts["a"]), (1, texts["a"]), (2, texts["a"]), (None, texts["b"]), (None, texts["b"]), (3, texts["c"]), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text or "" for r in kept.collect()) == ["", *texts.values()]


def test_mixing_takes_whole_documents(spark):
    rows = [(i, "ab"[i % 2], " ".join(f"w{i}n{k}" for k in range(50 + 7 * i)), 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r.text for r in mixed} <= {r[2] for r in rows}
    words = {s: sum(len(r.text.split()) for r in mixed if r.source == s) for s in "ab"}
    total, longest = sum(len(r[2].split()) for r in rows), 50 + 7 * 39
    assert abs(words["a"] - total * 5 / 7) <= longest / 2 + 64 and abs(words["b"] - total * 2 / 7) <= longest / 2 + 64

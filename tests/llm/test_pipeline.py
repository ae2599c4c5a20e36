"""The corpus pipeline over a small folder of tables."""

import numpy as np

from civitas.llm.mixing import KEEP
from corpus_pipeline import STAGES, run


def test_each_stage_takes_effect(spark, tmp_path):
    r = np.random.default_rng(12)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "ti", "wu", "xe", "pa")]
    texts = [" ".join(r.choice(words, 60)) for _ in range(300)]
    item = " ".join(r.choice(words, 25)) + "? " + " ".join(r.choice(words, 12))
    rows = [(i, t, "en", "web", 5) for i, t in enumerate(texts)]
    rows += [(500, texts[0], "en", "web", 5), (501, texts[1] + " end", "en", "books", 5), (502, "1234 5678", "en", "web", 5), (503, None, None, None, None),
             (504, f"{texts[2][:80]} {item} {texts[3][:80]}", "en", "web", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = run(spark, str(tmp_path))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    ids = [row.doc_id for row in got.collect()]
    assert len(ids) == len(set(ids)) and max(ids) < 500  # all of the planted rows are gone
    assert 0.7 * KEEP * len(texts) < len(ids) < 1.3 * KEEP * len(texts)

    docs = spark.createDataFrame([], schema)
    for _, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0

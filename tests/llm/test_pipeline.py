"""The corpus pipeline end to end on a small table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect_in_order(spark, documents, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["an", "er", "ti", "on", "sh", "le"]) for _ in range(rng.randrange(1, 5)))
    rows = [(i, " ".join(word() + ("%%%" if i % 5 == 0 else "") for _ in range(60)), "abc"[i % 3]) for i in range(300)]
    passage = " ".join(word() for _ in range(30))
    rows[1], rows[2] = (1, f"{rows[1][1]} {passage}", "b"), (2, f"{passage} {rows[2][1]}", "c")
    rows += [(301, rows[4][1], "a"), (302, rows[4][1] + " more", "a"), (303, None, "a"), rows[7]]
    documents(*rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 5 != 0), 0) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = docs.toPandas()
    good = kept["quality classifier"]
    assert (good["doc_id"] % 5 != 0).mean() > 0.97 and len(good) > 230
    single = kept["n-gram Jaccard join"]
    assert single["doc_id"].is_unique and not set(single["doc_id"]) & {301, 302} and {4, 7} <= set(single["doc_id"])
    cut = kept["substring dedup"].set_index("doc_id")["text"]
    assert passage in cut[1] and passage not in cut[2] and len(cut) == len(single)
    assert set(kept["mixing sources to target weights"]["doc_id"]) <= set(cut.index)
    assert kept["best-fit packing"].groupby("sequence_id")["length"].sum().max() <= 2048

"""The classifier learns planted differences and scores every row."""

from __future__ import annotations

import random

from railwatch.llm import quality


def table(documents, count):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["an", "er", "ti", "on", "sh", "le"]) for _ in range(rng.randrange(1, 4)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(rng.randrange(20, 80))]
        if i % 4 == 0:
            words = [w + "%%%" for w in words] if i % 8 else words[:1] * len(words)
        rows.append((i, " ".join(words)))
    return documents(*rows, (count, None), (count + 1, ""), (count + 2, "ok " * 100_000), (3, rows[3][1]))


def test_held_out_accuracy_and_defined_scores(spark, documents):
    docs = table(documents, 600)
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(600)] + [(1, None, 0), (2, 0, 0), (5000, 1, 0)], "doc_id long, quality int, toxic int")
    model = quality.fit(docs, labels.where(~quality.held_out()))
    found = quality.score(docs.withColumn("row", docs.doc_id), model).select("*", quality.held_out().alias("held")).toPandas()
    assert len(found) == docs.count() and found["score"].between(0, 1).all()
    held = found[found["held"] & (found["doc_id"] < 600)]
    right = (held["score"] >= 0.5) == (held["doc_id"] % 4 != 0)
    assert len(held) > 80 and right.mean() > 0.95


def test_scores_do_not_depend_on_what_else_is_scored(documents):
    import numpy as np
    import pyarrow as pa

    vectors = quality.index_vectors()
    texts = ["One two, two", "", None, "É a1 %% x", "WORD word", " "]
    together = quality.pooled(pa.array(texts), vectors)
    for i, text in enumerate(texts):
        assert np.allclose(quality.pooled(pa.array([text], pa.string()), vectors)[0], together[i], atol=1e-6)


def test_without_labels_or_rows(spark, documents):
    docs = documents((1, "a b"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert quality.score(docs, model).first()["score"] == 0.5
    assert quality.score(docs.limit(0), model).count() == 0

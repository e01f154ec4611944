"""Neighbour search against measuring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from railwatch.llm import neighbours
from railwatch.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_recall_and_exact_distances_with_copies(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 16)).astype(np.float32)
    points[100:400] = points[100]
    points[7] = 0
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(points)] + [(9000, None, 0), (9001, [1.0] * 3, 0), (9002, [1.5] * 3, 0)], SCHEMA)
    vectors = usable_vectors(table, zero=False)
    index = neighbours.build_index(vectors, shard_rows=700)
    found = neighbours.search(index, vectors.where("vec_id % 100 = 0 or vec_id = 9001")).toPandas().sort_values(["query_id", "rank"])
    usable = np.array([i for i in range(1500) if i != 7])
    hits = []
    for query, own in found[found["query_id"] < 9000].groupby("query_id"):
        distance = np.sqrt(((points[usable].astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        distance[usable == query] = np.inf
        best = usable[np.lexsort((usable, distance))[:10]]
        hits.append(len(set(best) & set(own["vec_id"])) / 10)
        assert np.allclose(own["score"], distance[np.searchsorted(usable, own["vec_id"])])
        assert own["rank"].tolist() == list(range(1, 11)) and own["score"].is_monotonic_increasing
    assert len(hits) == 15 and np.mean(hits) >= 0.95
    copies = found[found["query_id"] == 200]["vec_id"].tolist()
    assert copies == list(range(100, 110))
    assert found[found["query_id"] == 9001]["vec_id"].tolist() == [9002]


@pytest.mark.parametrize("clusters", [100, 180])
def test_recall_on_many_separate_clusters(spark, clusters):
    rng = np.random.default_rng(clusters)
    points = rng.normal(size=(clusters, 32))[np.arange(8000) % clusters] * 10 + rng.normal(size=(8000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, vector array<double>")
    found = neighbours.search(neighbours.build_index(vectors), vectors.where("vec_id % 37 = 0")).toPandas()
    hits = []
    for query, own in found.groupby("query_id"):
        distance = ((points - points[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits.append(len(set(np.argsort(distance)[:10]) & set(own["vec_id"])) / 10)
    assert len(hits) == 217 and np.mean(hits) >= 0.9


def test_empty_table(spark):
    empty = usable_vectors(spark.createDataFrame([], SCHEMA), zero=False)
    assert neighbours.search(neighbours.build_index(empty), empty).count() == 0

"""Approximate nearest neighbours by greedy search of a neighbour graph.

The graph is built by NN-descent: whoever is near my neighbours is probably
near me. It starts from groups of vectors that fall on the same side of a few
random hyperplanes. In every round a join hands each vector the neighbours of
its neighbours, and it keeps the nearest. Vectors are dealt into shards of
bounded size with a graph each, so one task can hold a shard; a query walks the
graph of every shard and the best finds are merged. Separate clusters have no
links between them, so a walk starts from the nearest of many entries, and every
connected part of the graph has some.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railwatch.llm.storage import read, stored
from railwatch.llm.vectors import matrix, usable_vectors

NEAREST = 10
SHARD_ROWS = 8192
DEGREE = 30
ROUNDS = 2
#: Random trees for the first neighbours, and the largest group at their leaves.
TREES, LEAF = 4, 256
#: Finds that a search keeps open; it ends when all of them have been followed.
BEAM = 160
_STEP = 16
#: One in so many nodes of each connected part is an entry; a walk starts from the nearest STARTS of them.
ENTRY_EVERY, STARTS = 16, 32
_GRAPH = "shard int, node int, links array<int>"


def _nearest_pairs(vectors: np.ndarray, pairs: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Of ``pairs`` (u * n + v), the ``degree`` nearest v of each u; also their squared distances."""
    n, found, far = len(vectors), [], []
    for start in range(0, len(pairs), 1 << 18):
        u, v = np.divmod(pairs[start : start + (1 << 18)], n)
        far.append(((vectors[u] - vectors[v]) ** 2).sum(axis=1))
    distance = np.concatenate(far) if far else np.zeros(0)
    u = pairs // n
    order = np.lexsort((pairs, distance, u))
    place = np.arange(len(order)) - np.searchsorted(u, u[order])
    found = order[place < degree]
    return pairs[found], distance[found]


def _linked(vectors: np.ndarray, pairs: np.ndarray, degree: int) -> pa.Array:
    """Neighbour lists of all vectors: the nearest of ``pairs``, and those they are nearest to."""
    n = len(vectors)
    pairs = np.unique(pairs)
    pairs, _ = _nearest_pairs(vectors, pairs[pairs // n != pairs % n], degree)
    both = np.unique(np.concatenate([pairs, pairs % n * n + pairs // n]))
    # What a crowded vector drops here stays in the lists of the others.
    both = np.sort(_nearest_pairs(vectors, both, 2 * degree)[0])
    return pa.ListArray.from_arrays(np.searchsorted(both, np.arange(n + 1) * n).astype(np.int32), (both % n).astype(np.int32))


def _leaves(vectors: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Groups of at most LEAF vectors, halved again and again between two of their own."""
    groups, done = [np.arange(len(vectors))], []
    while groups:
        rows = groups.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        a, b = vectors[rng.choice(rows, 2, replace=False)]
        order = np.argsort(vectors[rows] @ (a - b), kind="stable")
        groups += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def _graph_table(shard: int, links: pa.Array) -> pa.Table:
    n = len(links)
    return pa.table({"shard": pa.array(np.full(n, shard, np.int32)), "node": pa.array(np.arange(n, dtype=np.int32)), "links": links})


def _first_graph(shard: pa.Table) -> pa.Table:
    vectors = matrix(shard.sort_by("node")["vector"]).astype(np.float32)
    n, rng, pairs = len(vectors), np.random.default_rng(len(vectors)), []
    for _ in range(TREES):
        for rows in _leaves(vectors, rng):
            near = np.add.outer(rows * n, rows).ravel()
            pairs.append(_nearest_pairs(vectors, np.sort(near[near // n != near % n]), DEGREE)[0])
    return _graph_table(shard["shard"][0].as_py(), _linked(vectors, np.concatenate(pairs), DEGREE))


def _next_graph(shard: pa.Table, offers: pa.Table) -> pa.Table:
    """Keep the nearest of what the join offers each vector: its neighbours' neighbours and its own."""
    vectors = matrix(shard.sort_by("node")["vector"]).astype(np.float32)
    lists = offers["links"].combine_chunks()
    node = np.repeat(offers["node"].to_numpy().astype(np.int64), lists.value_lengths().to_numpy())
    pairs = node * len(vectors) + lists.flatten().to_numpy()
    return _graph_table(shard["shard"][0].as_py(), _linked(vectors, pairs, DEGREE))


def build_index(vectors: DataFrame, copies: int = NEAREST + 1, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Neighbour graph of ``vectors`` (vec_id and ``vector``, of any lengths): shard, node, vec_id, vector and links.

    Of equal vectors only the ``copies`` smallest ids are kept: ties go to
    smaller ids, so no answer of fewer rows can hold another.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= copies).drop("_copy")
    kept = stored(kept, "distinct-vectors")
    shards = max(1, -(-kept.count() // shard_rows))
    dealt = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))
    sized = kept.withColumn("shard", F.hash(F.size("vector"), dealt))
    number = F.row_number().over(Window.partitionBy("shard").orderBy("vec_id", "vector")) - 1
    nodes = stored(sized.withColumn("node", number), "nodes")
    graph = stored(nodes.select("shard", "node", "vector").groupBy("shard").applyInArrow(_first_graph, _GRAPH), "graph")
    for _ in range(ROUNDS):
        near = graph.select("shard", "node", F.explode("links").alias("via"))
        offers = near.join(graph.select("shard", F.col("node").alias("via"), "links"), ["shard", "via"])
        offers = offers.select("shard", "node", "links").unionByName(graph)
        both = nodes.select("shard", "node", "vector").groupBy("shard").cogroup(offers.groupBy("shard"))
        graph = stored(both.applyInArrow(_next_graph, _GRAPH), "graph")
    return nodes.join(graph, ["shard", "node"])


def entry_nodes(starts: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Nodes to start from: one in ENTRY_EVERY of each connected part of the graph, and at least one."""
    node = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    part, before = np.arange(len(starts) - 1), None
    while before is None or (part != before).any():
        before = part.copy()
        np.minimum.at(part, node, before[links])
        np.minimum.at(part, links, before[node])
        part = part[part]
    order = np.argsort(part, kind="stable")
    place = np.arange(len(order)) - np.searchsorted(part[order], part[order])
    return order[place % ENTRY_EVERY == 0]


def walk(query: np.ndarray, vectors: np.ndarray, starts: np.ndarray, links: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes found near ``query``, nearest first, and their squared distances.

    Follows the links of the nearest nodes not yet followed until the nearest
    ``beam`` all are.
    """
    seen = np.zeros(len(vectors), bool)
    followed = np.zeros(len(vectors), bool)
    fresh, nodes, distances = entries, np.zeros(0, np.int64), np.zeros(0)
    while len(fresh):
        seen[fresh] = True
        nodes = np.concatenate([nodes, fresh])
        distances = np.concatenate([distances, ((vectors[fresh] - query) ** 2).sum(axis=1)])
        order = np.argsort(distances, kind="stable")[:beam]
        nodes, distances = nodes[order], distances[order]
        fresh = np.zeros(0, np.int64)
        while not len(fresh) and len(follow := nodes[~followed[nodes]][:_STEP]):
            followed[follow] = True
            near = np.unique(np.concatenate([links[starts[i] : starts[i + 1]] for i in follow]))
            fresh = near[~seen[near]]
    return nodes, distances


def search(index: DataFrame, queries: DataFrame, k: int = NEAREST, beam: int = BEAM, block_rows: int = 4096) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id and score (Euclidean distance).

    ``queries`` has vec_id and ``vector``. A query never finds rows with its own id.
    """
    shards = index.groupBy(F.col("shard").alias("own")).agg(F.first(F.size("vector")).alias("size"))
    blocks = max(1, -(-queries.count() // block_rows))
    asked = queries.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    asked = asked.join(shards, "size").withColumn("query_hash", F.xxhash64("vector"))
    asked = asked.withColumnRenamed("own", "shard").drop("size")
    known = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    schema = pa.schema([("query_id", pa.int64()), ("query_hash", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def find(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return schema.empty_table()
        shard = shard.sort_by("node")
        vectors, ids, lists = matrix(shard["vector"]), shard["vec_id"].to_numpy(), shard["links"].combine_chunks()
        starts, links = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]), lists.flatten().to_numpy()
        entries = entry_nodes(starts, links)
        points = vectors[entries]
        lengths = (points**2).sum(axis=1)
        rows = []
        for query_id, code, query in zip(queries["vec_id"].to_numpy(), queries["query_hash"].to_numpy(), matrix(queries["vector"])):
            near = np.argsort(lengths - 2 * (points @ query), kind="stable")[:STARTS]
            nodes, distances = walk(query, vectors, starts, links, entries[near], beam)
            other = ids[nodes] != query_id
            found, far = ids[nodes[other]], np.sqrt(distances[other])
            best = np.lexsort((found, far))[:k]
            rows.append((np.full(len(best), query_id), np.full(len(best), code), found[best], far[best]))
        return pa.table([np.concatenate(c) for c in zip(*rows)], schema=schema)

    found = asked.groupBy("shard", "block").cogroup(known.groupBy("shard", "block")).applyInArrow(
        find, "query_id long, query_hash long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id", "query_hash").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 100th vector of ``folder``, the 10 nearest others that the graph search finds."""
    vectors = stored(usable_vectors(read(spark, folder, "embeddings"), zero=False), "vectors")
    return search(stored(build_index(vectors), "index"), vectors.where("vec_id % 100 = 0"))

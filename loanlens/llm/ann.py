"""Approximate nearest neighbours: a navigable small-world graph per shard, results merged.

Distinct vectors are dealt to shards of bounded size. Each shard builds a layered
graph and keeps it as flat arrays in one row of the index, so the index is a table.
A search walks every shard's graph and merges what the shards found.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from loanlens.session import new_work_dir

#: Vectors in one shard's graph, about.
SHARD_VECTORS = 4096
#: Neighbours of a node above the lowest layer; the lowest holds twice as many.
NEIGHBOURS = 12
#: Candidates kept while a node is added, and while a query is answered.
BUILD_WIDTH, SEARCH_WIDTH = 48, 96
#: Queries that travel together.
QUERY_BLOCK = 256


class Graph:
    """Layers of flat neighbour arrays over ``vectors``; -1 marks an empty place.

    ``layers[i]`` is an array of one row per vector; vectors above their own top
    layer have no neighbours there. The walk starts at ``entry``.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry
        self.norms = np.einsum("ij,ij->i", vectors, vectors)

    def distances(self, query: np.ndarray, norm: float, nodes) -> np.ndarray:
        """Squared distances, less exact than ``exact`` but one product per call."""
        return self.norms[nodes] - 2.0 * (self.vectors[nodes] @ query) + norm

    def walk(self, query: np.ndarray, norm: float, starts: list[tuple[float, int]], layer: int,
             width: int) -> list[tuple[float, int]]:
        """The nearest ``width`` nodes found from ``starts``, nearest first."""
        links = self.layers[layer]
        seen = np.zeros(len(links), bool)
        seen[[node for _, node in starts]] = True
        ahead = list(starts)
        heapq.heapify(ahead)
        found = [(-d, node) for d, node in starts]
        heapq.heapify(found)
        while ahead:
            near, node = heapq.heappop(ahead)
            if near > -found[0][0] and len(found) >= width:
                break
            new = links[node]
            new = new[new >= 0]
            new = new[~seen[new]]
            if not len(new):
                continue
            seen[new] = True
            for d, other in zip(self.distances(query, norm, new).tolist(), new.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (-d, other))
                elif d < -found[0][0]:
                    heapq.heapreplace(found, (-d, other))
                else:
                    continue
                heapq.heappush(ahead, (d, other))
        return sorted((-d, node) for d, node in found)

    def descend(self, query: np.ndarray, norm: float, layer: int) -> list[tuple[float, int]]:
        """The nearest node on the way from the top down to just above ``layer``."""
        near = [(float(self.distances(query, norm, [self.entry])[0]), self.entry)]
        for above in range(len(self.layers) - 1, layer, -1):
            near = self.walk(query, norm, near, above, 1)
        return near

    def search(self, query: np.ndarray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Nodes and exact distances of the ``k`` nearest found."""
        norm = float(query @ query)
        near = self.walk(query, norm, self.descend(query, norm, 0), 0, max(width, k))
        nodes = np.array([node for _, node in near])
        exact = np.sqrt(((self.vectors[nodes] - query) ** 2).sum(axis=1))
        order = np.argsort(exact, kind="stable")[:k]
        return nodes[order], exact[order]


def _spread(graph: Graph, near: list[tuple[float, int]], most: int) -> list[int]:
    """Neighbours in several directions: one nearer to a chosen neighbour than to the node waits."""
    nodes = np.array([node for _, node in near])
    vectors, norms = graph.vectors[nodes], graph.norms[nodes]
    between = norms[:, None] + norms[None, :] - 2.0 * (vectors @ vectors.T)
    chosen, waiting = [], []
    for i, (distance, _) in enumerate(near):
        if len(chosen) == most:
            break
        (waiting if chosen and between[i, chosen].min() < distance else chosen).append(i)
    return nodes[(chosen + waiting)[:most]].tolist()


def build_graph(vectors: np.ndarray, neighbours: int = NEIGHBOURS, width: int = BUILD_WIDTH, seed: int = 0) -> Graph:
    """Add the vectors one by one, each linked to near ones found by a walk."""
    n = len(vectors)
    heights = np.minimum(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(neighbours), 8).astype(int)
    heights[0] = heights.max(initial=0)
    room = [2 * neighbours] + [neighbours] * int(heights[0])
    graph = Graph(vectors, [np.full((n, size), -1, "i4") for size in room], 0)
    for node in range(1, n):
        query, norm, top = vectors[node], float(graph.norms[node]), int(heights[node])
        near = graph.descend(query, norm, top)
        for layer in range(top, -1, -1):
            near = graph.walk(query, norm, near, layer, width)
            links = graph.layers[layer]
            chosen = _spread(graph, near, neighbours)
            links[node, :len(chosen)] = chosen
            for other in chosen:
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = node
                    continue
                all_of = np.append(links[other], node)
                apart = graph.distances(vectors[other], float(graph.norms[other]), all_of)
                order = np.argsort(apart, kind="stable")
                kept = _spread(graph, list(zip(apart[order].tolist(), all_of[order].tolist())), room[layer])
                links[other] = kept + [-1] * (room[layer] - len(kept))
    return graph


def usable(vector: str) -> F.Column:
    """Whether a vector takes part: not null, empty or zero, every component finite."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def build_index(rows: DataFrame, key: str, vector: str, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row per shard: its distinct vectors' smallest keys, the vectors, and the graph.

    Vectors of different length never share a shard. The index is written to the
    shared folder and read from there.
    """
    distinct = (rows.where(usable(vector) & F.col(key).isNotNull())
                .groupBy(F.col(vector).cast("array<double>").alias("vector")).agg(F.min(key).alias("key")))
    folder = new_work_dir(rows.sparkSession, "vectors")
    distinct.write.parquet(folder)
    distinct = rows.sparkSession.read.parquet(folder)
    shards = max(1, -(-distinct.count() // shard_vectors))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key")
        vectors = np.stack(group["vector"].to_list())
        graph = build_graph(vectors)
        return pd.DataFrame({
            "length": [vectors.shape[1]], "shard": [group["shard"].iloc[0]], "keys": [group["key"].to_numpy()],
            "vectors": [vectors.tobytes()], "layers": [[layer.tobytes() for layer in graph.layers]],
            "entry": [graph.entry]})

    built = new_work_dir(rows.sparkSession, "graphs")
    (distinct.withColumn("length", F.size("vector")).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
     .groupBy("length", "shard").applyInPandas(
        build, "length int, shard long, keys array<long>, vectors binary, layers array<binary>, entry int")
     .write.parquet(built))
    return rows.sparkSession.read.parquet(built)


def search_index(index: DataFrame, queries: DataFrame, key: str, vector: str, k: int,
                 width: int = SEARCH_WIDTH) -> DataFrame:
    """The ``k`` nearest distinct vectors each shard finds for each query: query_id, key, score.

    Queries travel in blocks, one copy of a block per shard.
    """
    blocks = (queries.where(usable(vector) & F.col(key).isNotNull())
              .select(F.col(key).alias("query_id"), F.col(vector).cast("array<double>").alias("vector"))
              .withColumn("length", F.size("vector")))
    parts = max(1, -(-blocks.count() // QUERY_BLOCK))
    blocks = (blocks.groupBy("length", F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part"))
              .agg(F.collect_list(F.struct("query_id", "vector")).alias("queries")))
    # Vectors mostly have one length: the shard in the key keeps the join from meeting in one task.
    shards = index.select("length", "shard").distinct()
    blocks = blocks.join(F.broadcast(shards), "length")

    def search(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                vectors = np.frombuffer(row.vectors).reshape(-1, row.length)
                graph = Graph(vectors, [np.frombuffer(x, "i4").reshape(len(vectors), -1) for x in row.layers],
                              row.entry)
                out = []
                for query in row.queries:
                    nodes, scores = graph.search(np.asarray(query["vector"], "f8"), k, width)
                    out.append(pd.DataFrame({"query_id": query["query_id"], "key": np.asarray(row.keys)[nodes],
                                             "score": scores}))
                yield pd.concat(out)

    return (index.join(blocks, ["length", "shard"]).repartition("shard", "part").drop("shard", "part")
            .mapInPandas(search, "query_id long, key long, score double"))


def nearest(rows: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10) -> DataFrame:
    """Each query's ``k`` nearest rows other than itself: query_id, rank, key, score.

    Nearest first by Euclidean distance, ties by the smaller key; fewer if there are
    not so many rows. Null, zero and non-finite vectors take no part, on either side.
    Rows with equal vectors are indexed once and listed again from their smallest keys.
    """
    index = build_index(rows, key, vector)
    found = search_index(index, queries, key, vector, k + 1)
    first = Window.partitionBy("query_id").orderBy("score", "key")
    found = found.withColumn("_at", F.row_number().over(first)).where(F.col("_at") <= k + 1).drop("_at")
    alike = Window.partitionBy("_vector").orderBy("_key")
    members = (rows.where(usable(vector) & F.col(key).isNotNull())
               .select(F.col(key).alias("_key"), F.col(vector).alias("_vector"))
               .withColumn("_at", F.row_number().over(alike)).where(F.col("_at") <= k + 1)
               .withColumn("key", F.min("_key").over(Window.partitionBy("_vector"))).select("key", "_key"))
    ranked = Window.partitionBy("query_id").orderBy("score", "_key")
    return (found.join(members, "key").where(F.col("_key") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("_key").alias(key), "score"))

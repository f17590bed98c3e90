"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample: each node projects its vectors on the
difference of two of them and splits at the median. Every vector is then sent to
its leaf in each tree. A query walks all trees with one shared priority queue: the
subtree whose split the query misses by the least is opened next, until enough
leaves are found. The vectors of those leaves are ranked by exact inner products
in double precision.

Of equal vectors only the ``k + 1`` with the smallest ids can be among the nearest,
so a vector that a third of all rows share is indexed a few times only, and equal
queries are searched once.

Defined cases: vectors that are null, zero, or hold null or non-finite components
take no part, nor do those whose length differs from the sample's most common one;
ties go to the smaller id; with fewer than ``k`` other vectors all are returned; an
empty table gives no rows; of repeated ids each row stands for itself, and an id is
returned once; other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lexiweight.session import materialize
from lexiweight.sources.tables import table_path

K = 20
SAMPLE_ROWS = 20_000
LEAF_ROWS = 256
N_TREES = 8
# Leaves opened per query, over all trees, as a share of one tree's leaves. Vectors
# without any clusters need as many for nine tenths of the true neighbours.
SEARCHED_SHARE = 1.5
BLOCK_ROWS = 4_000
SEED = 5


@dataclass
class Tree:
    """Nodes in arrays; ``left`` and ``right`` hold a child node or, below zero, ``~leaf``."""

    normals: np.ndarray
    cuts: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), dtype=np.int64) if len(self.cuts) else np.full(len(vectors), -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            right = np.einsum("ij,ij->i", vectors[inner], self.normals[node]) > self.cuts[node]
            at[inner] = np.where(right, self.right[node], self.left[node])
        return ~at


def grow_tree(sample: np.ndarray, rng: np.random.Generator, leaf_rows: int = LEAF_ROWS) -> Tree:
    """Split ``sample`` until leaves hold ``leaf_rows`` at most or equal vectors only."""
    normals, cuts, children, n_leaves = [], [], [], 0
    waiting = [(np.arange(len(sample)), -1, 0)]
    while waiting:
        rows, parent, side = waiting.pop()
        name = None
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = a / (np.linalg.norm(a) or 1) - b / (np.linalg.norm(b) or 1)
            projected = sample[rows] @ normal
            cut = np.median(projected)
            right = projected > cut
            if right.any() and not right.all():
                name = len(cuts)
                normals.append(normal / np.linalg.norm(normal))
                cuts.append(cut / np.linalg.norm(normal))
                children.append([0, 0])
                waiting += [(rows[~right], name, 0), (rows[right], name, 1)]
        if name is None:
            name, n_leaves = ~n_leaves, n_leaves + 1
        if parent >= 0:
            children[parent][side] = name
    children = np.array(children, dtype=np.int64).reshape(-1, 2)
    return Tree(np.array(normals).reshape(-1, sample.shape[1]), np.array(cuts), children[:, 0], children[:, 1])


def search_forest(forest: list[Tree], vector: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
    """The ``(tree, leaf)`` places that the shared queue opens first."""
    margins = [tree.normals @ vector - tree.cuts for tree in forest]
    queue = [(0.0, t, 0 if len(tree.cuts) else -1) for t, tree in enumerate(forest)]
    found = []
    while queue and len(found) < n_leaves:
        missed, t, node = heapq.heappop(queue)
        while node >= 0:
            margin, tree = margins[t][node], forest[t]
            near, far = (tree.right, tree.left) if margin > 0 else (tree.left, tree.right)
            heapq.heappush(queue, (missed + margin * margin, t, int(far[node])))
            node = int(near[node])
        found.append((t, ~node))
    return found


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` as doubles, with ``key`` equal for equal vectors."""
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    read = vectors.select(F.col("vec_id").cast("long"), F.transform(vector, lambda x: x + F.lit(0.0)).alias("vector"))
    good = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    return read.filter(F.col("vec_id").isNotNull() & good).withColumn("key", F.md5(F.col("vector").cast("string")))


def _forest(vectors: DataFrame) -> tuple[int, list[Tree]]:
    """The common length of vectors and trees grown on ``SAMPLE_ROWS`` of them, chosen by hash."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(SEED)), "vec_id").limit(SAMPLE_ROWS).select("vector").toPandas()
    lengths = sample["vector"].map(len)
    width = int(lengths.mode().iloc[0]) if len(sample) else 0
    rows = np.array(sample["vector"][lengths == width].tolist(), dtype=np.float64).reshape(-1, max(width, 1))
    rng = np.random.default_rng(SEED)
    return width, [grow_tree(rows, rng) for _ in range(N_TREES)] if len(rows) else []


def nearest(vectors: DataFrame, is_query, k: int = K, searched_share: float = SEARCHED_SHARE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for every row where ``is_query`` holds."""
    spark = vectors.sparkSession
    vectors = materialize(_usable(vectors), "vectors")
    width, forest = _forest(vectors)
    vectors = vectors.filter(F.size("vector") == width)
    n_leaves = max(N_TREES, math.ceil(searched_share * max((len(tree.cuts) + 1 for tree in forest), default=1)))
    shared = spark.sparkContext.broadcast(forest)  # bounded by the sample

    # The rank limit also applies before the shuffle, so a very common vector sends few rows.
    rank = F.row_number().over(W.partitionBy("key").orderBy("vec_id"))
    distinct = vectors.dropDuplicates(["vec_id", "key"]).withColumn("rank", rank).filter(F.col("rank") <= k + 1).drop("rank")
    n_vectors = distinct.count()
    n_blocks = n_vectors * LEAF_ROWS // (SAMPLE_ROWS * BLOCK_ROWS) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.array(batch["vector"].tolist(), dtype=np.float64).reshape(-1, width)
            for t, tree in enumerate(shared.value):
                yield pd.DataFrame(
                    {"place": t * 2**32 + tree.leaves(points), "block": batch["vec_id"] % n_blocks, "vec_id": batch["vec_id"], "vector": batch["vector"]}
                )

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, vector in zip(batch["key"], batch["vector"]):
                places = [t * 2**32 + leaf for t, leaf in search_forest(shared.value, np.asarray(vector), n_leaves)]
                for block in range(n_blocks):
                    yield pd.DataFrame({"place": places, "block": block, "key": key, "vector": [vector] * len(places)})

    def rerank(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame(columns=["key", "vec_id", "score"])
        points = np.array(candidates["vector"].tolist())
        ids = candidates["vec_id"].to_numpy()
        keys, best_ids, best_scores = [], [], []
        for key, vector in zip(queries["key"], queries["vector"]):
            # Summed row by row, so that equal vectors get equal scores.
            scores = np.einsum("ij,j->i", points, vector)
            best = np.lexsort((ids, -scores))[: k + 1]
            keys += [key] * len(best)
            best_ids.append(ids[best])
            best_scores.append(scores[best])
        return pd.DataFrame({"key": keys, "vec_id": np.concatenate(best_ids), "score": np.concatenate(best_scores)})

    queries = vectors.filter(is_query).select("vec_id", "key", "vector").distinct()
    index = distinct.select("vec_id", "vector").mapInPandas(place, "place bigint, block bigint, vec_id bigint, vector array<double>")
    # Searching takes long for few bytes, so adaptive execution must not merge its tasks.
    n_tasks = max(spark.sparkContext.defaultParallelism, n_vectors // 20_000)
    asked = queries.dropDuplicates(["key"]).select("key", "vector").repartition(n_tasks, "key")
    wanted = asked.mapInPandas(look_up, "place bigint, block bigint, key string, vector array<double>")
    found = wanted.groupBy("place", "block").cogroup(index.groupBy("place", "block"))
    found = found.applyInPandas(rerank, "key string, vec_id bigint, score double").groupBy("key", "vec_id").agg(F.max("score").alias("score"))
    nearer = W.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(nearer)).filter(F.col("place") <= k + 1)
    found = materialize(found.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")), "neighbours")
    others = F.filter("found", lambda x: x["vec_id"] != F.col("query_id"))
    answered = queries.select(F.col("vec_id").alias("query_id"), "key").join(found, "key")
    answered = answered.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "other"))
    return answered.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "other.vec_id", "other.score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest other vectors of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 20 == 0)

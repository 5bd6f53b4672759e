"""Nearest vectors by inner product, through few stable projections indexed by a kd-tree.

Vectors get one more coordinate that makes all equally long, so that the largest inner
product is the smallest distance. Random Gaussian projections keep distances: the squared
projected distance over the squared true one follows a chi-square distribution. A query
therefore visits projected neighbours from near to far, measures them in full, and stops
when any vector nearer than its k-th best would, by that distribution, have shown up
already with the wanted probability.

Vectors are dealt into blocks of bounded size, each with its own tree, and the queries,
in blocks too, are put to all of them. Equal vectors are one entry that lists its smallest
ids. Vectors that are null, zero or hold null or non-finite components take no part, and
vectors are compared with those of their own dimension only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8
LEAF = 128
AT_ONCE = 1000  # queries put to a tree together
BLOCK, QUERY_BLOCK = 25_000, 10_000
Z_OF_RECALL = 1.96  # normal quantile of the probability to have met a nearer vector: 0.975


def reach(dimensions: int = PROJECTIONS, z: float = Z_OF_RECALL) -> float:
    """The chi-square quantile, by the cube-root approximation."""
    part = 2 / (9 * dimensions)
    return dimensions * (1 - part + z * part**0.5) ** 3


def leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side."""
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            yield rows
            continue
        box = points[rows]
        order = np.argpartition(box[:, np.argmax(np.ptp(box, axis=0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]


class Tree:
    def __init__(self, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.longest = squares.max()
        last = np.sqrt(np.maximum(0, self.longest - squares))
        self.project = np.random.Generator(np.random.PCG64(3)).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        points = np.column_stack([vectors, last]) @ self.project
        self.rows = list(leaves(points))
        self.vectors = [vectors[rows] for rows in self.rows]
        self.low = np.array([points[rows].min(axis=0) for rows in self.rows])
        self.high = np.array([points[rows].max(axis=0) for rows in self.rows])

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of each query's ``k`` best, or of all if fewer, in no order.

        Each query visits its leaves in rings, 1, 1, 2, 4 and so on, from near to far; the
        queries that a leaf is still open to are multiplied with it at once.
        """
        k = min(k, sum(map(len, self.rows)))
        scale = np.sqrt(self.longest / np.einsum("ij,ij->i", queries, queries))
        points = (queries * scale[:, None]) @ self.project[:-1]
        away = np.zeros((len(queries), len(self.rows)))
        for point, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            away += np.maximum(0, np.maximum(low - point, point - high)) ** 2
        ring = np.frexp(away.argsort(axis=1).argsort(axis=1))[1]
        rows, scores = np.zeros((len(queries), k), np.int64), np.full((len(queries), k), -np.inf)
        for now in range(ring.max() + 1):
            still = 2 * reach() * (self.longest - scale * scores.min(axis=1))
            visits = (ring == now) & (away < still[:, None])
            for leaf in np.flatnonzero(visits.any(axis=0)):
                who = np.flatnonzero(visits[:, leaf])
                found = queries[who] @ self.vectors[leaf].T
                better = found.max(axis=1) > scores[who].min(axis=1)
                who, found = who[better], found[better]
                found = np.hstack([scores[who], found])
                best = np.argpartition(-found, k - 1, axis=1)[:, :k]
                both = np.hstack([rows[who], np.broadcast_to(self.rows[leaf], (len(who), len(self.rows[leaf])))])
                rows[who], scores[who] = np.take_along_axis(both, best, 1), np.take_along_axis(found, best, 1)
        return rows, scores


def usable(vector: str) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Each query row's ``k`` nearest other rows: query_id, rank (from 1), the key and score.

    Ties go to the smaller key. ``is_query`` is a condition on the columns of ``vectors``.
    """
    rows = vectors.where(usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    smallest = Window.partitionBy("v").orderBy("id")
    entries = rows.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
    entries = entries.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    n = vectors.count()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-rows.where("asks").count() // QUERY_BLOCK) or 1

    def dealt(block: Column, query_block: Column, ids: Column, asks: bool, of: DataFrame) -> DataFrame:
        return of.select(F.size("v").alias("size"), block.alias("block"), query_block.alias("query_block"),
                         ids.alias("ids"), "v", F.lit(asks).alias("asks"))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    some = lambda of, n: F.pmod(F.xxhash64(of), F.lit(n)).cast("int")
    both = dealt(some("v", blocks), F.lit(0), F.col("ids"), False, entries).withColumn("query_block", every(query_blocks)).union(
        dealt(F.lit(0), some("id", query_blocks), F.array("id"), True, rows.where("asks")).withColumn("block", every(blocks)))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        entries, queries = group[~group["asks"]], group[group["asks"]]
        found: list[tuple] = []
        if len(entries) and len(queries):
            vectors, members = np.stack(entries["v"]), entries["ids"].to_list()
            tree = Tree(vectors)
            for at in range(0, len(queries), AT_ONCE):
                part = queries.iloc[at:at + AT_ONCE]
                asked = np.stack(part["v"])
                for (query,), vector, rows in zip(part["ids"], asked, tree.nearest(asked, k + 1)[0]):
                    scores = (vectors[rows] * vector).sum(axis=1).tolist()  # the same for a pair in any block
                    ranked = sorted((-s, i) for row, s in zip(rows, scores) for i in members[row] if i != query)
                    found += [(query, i, -s) for s, i in ranked[:k]]
        return pd.DataFrame(found, columns=["query_id", key, "score"])

    found = both.groupBy("size", "block", "query_block").applyInPandas(search, f"query_id long, `{key}` long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", key, "score")

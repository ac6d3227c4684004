"""Nearest vectors through a permutation index.

A vector is represented by its nearest pivots in order of distance, and posted, with its rank
there, in the inverted file of each of them. Near vectors see the pivots in nearly the same order:
a query's own pivots' files yield, by footrule distance between the two orders, the share of
vectors worth comparing, and these are ranked by their true distance. The index lies in blocks of
bounded size, each of which answers blocks of queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 256
LISTED = 64
SHARE = 0.1
LEAST_CANDIDATES = 256
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 4096


def choose_pivots(vectors: DataFrame, most: int = PIVOTS) -> np.ndarray:
    """Up to `most` different vectors, from the 16 times as many ids with the smallest hashes."""
    rows = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(16 * most).select("vector").collect()
    different = dict.fromkeys(tuple(r.vector) for r in rows)
    return np.array(list(different)[:most])


class PermutationIndex:
    """The inverted files of one block; `ids` ascend, so equal footrules favour smaller ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, listed: int = LISTED):
        self.ids, self.vectors, self.pivots = ids, vectors, pivots
        self.listed = min(listed, len(pivots))
        orders = self.orders(vectors)
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.posted, self.ranks = np.divmod(by_pivot, self.listed)
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's nearest pivots, nearest first."""
        distance = (self.pivots**2).sum(1) - 2 * vectors @ self.pivots.T
        return np.argsort(distance, axis=1, kind="stable")[:, : self.listed]

    def candidates(self, order: np.ndarray, most: int) -> np.ndarray:
        """The `most` rows of least footrule distance to a query's order of pivots.

        With absent pivots ranked last, the distance is a constant less twice the sum, over common
        pivots, of how far the later of both ranks is from the end.
        """
        common = np.zeros(len(self.ids), "i4")
        for rank, pivot in enumerate(order):
            file = slice(self.starts[pivot], self.starts[pivot + 1])
            common[self.posted[file]] += self.listed - np.maximum(self.ranks[file], rank)
        return np.argsort(-common, kind="stable")[:most]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> pd.DataFrame:
        found, most = [], max(LEAST_CANDIDATES, int(share * len(self.ids)))
        for query_id, query, order in zip(query_ids, queries, self.orders(queries), strict=True):
            rows = self.candidates(order, most + 1)
            rows = rows[self.ids[rows] != query_id]
            distance = np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))
            best = np.lexsort((self.ids[rows], distance))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": self.ids[rows[best]], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(table: DataFrame, is_query: Column, k: int = 10, share: float = SHARE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest others found for each row where `is_query`.

    `score` is the Euclidean distance in double precision; ties go to the smaller id. `share` of
    every block is compared in full, which sets the recall whatever the table's size. Vectors that
    are null, zero, of another length than most or hold a null or non-finite component take no part. Repeated
    rows of an id are one vector (the first in order, should they differ).
    """
    number = F.col("vector")
    usable = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(usable)
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, total = (lengths[0].length, lengths[0]["count"]) if lengths else (0, 0)
    rows = rows.where(F.size("vector") == length)
    pivots = table.sparkSession.sparkContext.broadcast(choose_pivots(rows))
    blocks, query_blocks = -(-total // VECTORS_PER_BLOCK) or 1, -(-rows.where("is_query").count() // QUERIES_PER_BLOCK) or 1

    in_block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = rows.select("id", "vector", F.lit(False).alias("asks"), in_block(blocks, 0).alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.where("is_query").select("id", "vector", F.lit(True).alias("asks"), every(blocks).alias("block"), in_block(query_blocks, 1).alias("query_block"))

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.assign(order=frame.vector.map(tuple)).sort_values(["id", "order"]).drop_duplicates(["id", "asks"])
        index, queries = frame[~frame.asks], frame[frame.asks]
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        files = PermutationIndex(index.id.to_numpy(), np.vstack(index.vector), pivots.value)
        return files.nearest(queries.id.to_numpy(), np.vstack(queries.vector), k, share)

    found = indexed.unionByName(asked).groupBy("block", "query_block").applyInPandas(answer, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

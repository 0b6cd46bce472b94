"""Exact top-k search by inner product with a ball tree per shard.

Vectors are dealt to shards, each searched by branch and bound: a ball
around ``c`` of radius ``r`` holds no inner product with ``q`` above
``q.c + |q| r``, so balls are visited in the order of that bound and
skipped once it can't beat the current k-th score.  A query first searches
one shard; the k-th score found there goes with it to all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanboard.llm.storage import prepare, stored

K = 5
SHARD_ROWS = 8192
QUERY_ROWS = 4096  # queries that meet a shard in one task
LEAF_ROWS = 256
NONE = np.iinfo(np.int64).max

_HITS = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """A ball tree over integer-valued vectors, rows in ascending id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> dict:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        distance = np.sqrt(((points - centre) ** 2).sum(axis=1))
        node = {"centre": centre, "radius": distance.max() * (1 + 1e-9), "first": self.ids[rows].min(), "rows": rows}
        if len(rows) > LEAF_ROWS and node["radius"] > 0:
            # Split between the point farthest from the centre and the one farthest from it.
            a = points[distance.argmax()]
            b = points[((points - a) ** 2).sum(axis=1).argmax()]
            order = np.argsort(points @ (b - a), kind="stable")
            half = len(rows) // 2
            node["children"] = [self._build(np.sort(rows[order[:half]])), self._build(np.sort(rows[order[half:]]))]
        return node

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of each query's best ``k`` rows scoring at least ``floor``; missing ones have id ``NONE``."""
        best_ids = np.full((len(queries), k), NONE)
        best = np.full((len(queries), k), -np.inf)
        norms = np.sqrt((queries ** 2).sum(axis=1))

        def bound(node: dict, q: np.ndarray) -> np.ndarray:
            top = queries[q] @ node["centre"] + norms[q] * node["radius"]
            return np.floor(top + 1e-9 * np.abs(top) + 1e-6)  # scores are whole numbers

        def open_to(node: dict, q: np.ndarray, top: np.ndarray) -> np.ndarray:
            last = best[q, -1]
            return (top >= floor[q]) & ((top > last) | ((top == last) & (node["first"] < best_ids[q, -1])))

        def visit(node: dict, q: np.ndarray) -> None:
            q = q[open_to(node, q, bound(node, q))]
            if len(q) == 0:
                return
            if "children" in node:
                one, two = node["children"]
                nearer = bound(one, q) >= bound(two, q)
                for child, chosen in ((one, nearer), (two, ~nearer), (two, nearer), (one, ~nearer)):
                    visit(child, q[chosen])
                return
            for low in range(0, len(node["rows"]), LEAF_ROWS):
                rows = node["rows"][low:low + LEAF_ROWS]
                scores = queries[q] @ self.vectors[rows].T
                scores[query_ids[q][:, None] == self.ids[rows][None, :]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, top, axis=1)
                ids = np.where(found > -np.inf, self.ids[rows][top], NONE)
                found, ids = np.hstack([best[q], found]), np.hstack([best_ids[q], ids])
                order = np.lexsort((ids, -found), axis=1)[:, :k]
                best[q], best_ids[q] = np.take_along_axis(found, order, axis=1), np.take_along_axis(ids, order, axis=1)

        visit(self.root, np.arange(len(queries)))
        return best_ids, best


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table[column].combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if len(vectors) == 0 or len(queries) == 0:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    vectors = vectors.sort_by("vec_id")
    ids, matrix = vectors["vec_id"].to_numpy(), _matrix(vectors, "vector")
    again = np.zeros(len(ids), bool)
    again[1:] = (ids[1:] == ids[:-1]) & (matrix[1:] == matrix[:-1]).all(axis=1)
    asked = queries["query_id"].to_numpy()
    found, scores = BallTree(ids[~again], matrix[~again]).search(asked, _matrix(queries, "vector"), queries["floor"].to_numpy(), k)
    hit = found != NONE
    return pa.table({"query_id": np.repeat(asked, hit.sum(axis=1)), "vec_id": found[hit], "score": scores[hit].astype(np.int64)})


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """Each query's ``k`` highest inner products among all vectors but its own.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; ``queries`` has ``query_id`` and ``vector``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``, and fewer rows return if there are fewer
    vectors.  A query meets only vectors of its length.  Repeated rows
    count once; rows without id or vector take no part.
    """
    spark = vectors.sparkSession
    prepare(spark)
    length = F.size("vector").alias("length")
    vectors = stored(vectors.where("vec_id is not null and vector is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", length), "vectors")
    queries = stored(queries.where("query_id is not null and vector is not null").select(
        F.col("query_id").cast("long").alias("query_id"), "vector", length).distinct(), "queries")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    home = F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    dealt = vectors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    keys = ["length", "shard", "block"]

    def search(asked: DataFrame) -> DataFrame:
        return (dealt.groupBy(*keys).cogroup(asked.groupBy(*keys))
                .applyInArrow(lambda v, q: _search(v, q, k), _HITS))

    first = stored(search(queries.select("*", home.alias("shard"), block, F.lit(float("-inf")).alias("floor"))), "first_hits")
    floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != home)
    rest = (queries.join(floors, "query_id", "left")
            .select("query_id", "vector", "length", F.explode(others).alias("shard"), block,
                    F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))
    return _best(first.unionByName(search(rest)), k).select("query_id", "rank", "vec_id", "score")


def quantised(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def nearest_embeddings(spark: SparkSession, sf_dir: str, every: int = 50) -> DataFrame:
    """The five highest integer inner products of every 50th vector of the ``embeddings`` table."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    queries = vectors.where(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "query_id")
    return top_products(vectors, queries)

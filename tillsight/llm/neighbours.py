"""Approximate nearest neighbours by inner product, from balanced posting lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import store_for_reuse

NEAREST = 20
#: Vectors that a posting list holds, about.
LIST_SIZE = 500
#: Vectors that the clusters are learned from, at most, and so 1/8 as many lists.
SAMPLE = 32_768
SAMPLE_PER_LIST = 8
#: A vector also goes to the lists whose centroid is at most so many times as far as its nearest, up to COPIES lists.
BOUNDARY = 1.08
COPIES = 3
#: A query reads the lists whose centroid is at most so many times as far as its nearest, up to PROBES lists.
PRUNE = 1.25
PROBES = 32
#: Vectors and queries of one list that one task compares; longer lists are split.
BLOCK = 20_000


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def balanced_clusters(points: np.ndarray, lists: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Centroids of ``lists`` clusters of about equal size.

    K-means in which a cluster that is fuller than average appears farther off in the next round.
    """
    draw = np.random.default_rng(seed)
    centres = points[draw.choice(len(points), lists, replace=False)]
    load = np.ones(lists)
    for _ in range(rounds):
        far = squared_distances(points, centres)
        own = np.argmin(far * load, axis=1)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        filled = sizes > 0
        centres[filled] = sums[filled] / sizes[filled, None]
        centres[~filled] = points[draw.choice(len(points), int((~filled).sum()))]
        load *= np.clip(sizes * lists / len(points), 0.5, 2) ** 0.1
    return centres


class CentroidGraph:
    """Centroids linked to their nearest ones, searched from link to link."""

    def __init__(self, centres: np.ndarray, degree: int = 24, seed: int = 7):
        self.centres = centres
        near = [np.argsort(squared_distances(centres[i : i + 512], centres), axis=1)[:, 1 : degree + 1] for i in range(0, len(centres), 512)]
        far = np.random.default_rng(seed).integers(0, len(centres), (len(centres), 4))
        self.links = np.concatenate([np.concatenate(near), far], axis=1)
        self.entries = np.unique(np.linspace(0, len(centres) - 1, 64).astype(int))

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` near centroids of each point, nearest first, and their distances; missing ones are infinitely far."""
        width = min(width, len(self.centres))
        found = np.tile(self.entries, (len(points), 1))
        far = np.sqrt(squared_distances(points, self.centres[self.entries]))
        found, far = self._best(found, far, width)
        while True:
            onward = self.links[found].reshape(len(points), -1)
            gaps = np.sqrt(np.maximum((points**2).sum(1)[:, None] - 2 * np.einsum("pd,pnd->pn", points, self.centres[onward]) + (self.centres[onward] ** 2).sum(2), 0))
            better, gaps = self._best(np.concatenate([found, onward], axis=1), np.concatenate([far, gaps], axis=1), width)
            if better.shape == found.shape and (better == found).all():
                return found, far
            found, far = better, gaps

    @staticmethod
    def _best(found: np.ndarray, far: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(found, axis=1, kind="stable")
        found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1).copy()
        far[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors on the unit sphere with one more dimension, where the nearest have the largest inner product."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
    return np.concatenate([scaled, rest[:, None]], axis=1)


def _lists_of(graph: CentroidGraph, longest: float | None, most: int, ratio: float):
    """Lists of each vector as stored, or, without ``longest``, of each vector as a query."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
                points = _lifted(vectors, longest or 1.0) if longest else np.pad(vectors / np.linalg.norm(vectors, axis=1)[:, None], ((0, 0), (0, 1)))
                found, far = graph.nearest(points, most)
                row, column = np.nonzero(np.isfinite(far) & (far <= ratio * np.maximum(far[:, :1], 1e-9)))
                yield part.iloc[row].assign(list=found[row, column], turn=column)

    return deal


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, in double precision, added up one dimension after the other: equal vectors score the same."""
    total = np.zeros((len(queries), len(vectors)))
    for i in range(queries.shape[1]):
        total += queries[:, i, None] * vectors[None, :, i]
    return total


def _compare(nearest: int):
    def best(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asked):
            stored = stored.sort_values("vec_id")
            ids = stored["vec_id"].to_numpy()
            vectors = np.stack(stored["vector"].to_numpy()).astype(np.float64)
            queries = np.stack(asked["vector"].to_numpy()).astype(np.float64)
            rows = max(2_000_000 // len(ids), 1)
            for at in range(0, len(queries), rows):
                scores = inner_products(queries[at : at + rows], vectors)
                part = asked.iloc[at : at + rows]
                for query, known, score in zip(part["vec_id"].to_numpy(), part["floor"].to_numpy(), scores):
                    score[ids == query] = -np.inf
                    floor = np.partition(score, -nearest)[-nearest] if len(score) > nearest else -np.inf
                    close = np.flatnonzero((score >= max(floor, known)) & (score > -np.inf))
                    close = close[np.argsort(-score[close], kind="stable")][:nearest]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[close], "score": score[close]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return best


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")


def _all_blocks(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def _compared(posted: DataFrame, probes: DataFrame, nearest: int) -> DataFrame:
    """The ``nearest`` vectors in each list that a query reads, without those that score below its ``floor``."""
    sizes = posted.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("stored_blocks"))
    loads = probes.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("asked_blocks"))
    grid = F.broadcast(sizes.join(loads, "list"))  # a row a list, of which the sample bounds the number
    left = posted.join(grid, "list").withColumn("s", _own_block("stored_blocks")).withColumn("q", _all_blocks("asked_blocks"))
    right = probes.join(grid, "list").withColumn("q", _own_block("asked_blocks")).withColumn("s", _all_blocks("stored_blocks"))
    keys = ["list", "s", "q"]
    return (
        left.select(*keys, "vec_id", "vector")
        .groupBy(*keys)
        .cogroup(right.select(*keys, "vec_id", "vector", "floor").groupBy(*keys))
        .applyInPandas(_compare(nearest), "query_id long, vec_id long, score double")
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding", list_size: int = LIST_SIZE) -> DataFrame:
    """The ``nearest`` stored vectors found for each query: ``query_id, rank, vec_id, score``.

    ``score`` is the inner product; a query does not find its own id.  Ties go to the lesser id.

    Clusters are learned from at most ``SAMPLE`` vectors, and every vector is
    stored in the list of its nearest centroid and, near a boundary, in a few more.
    A query reads the lists whose centroids are about as near as the
    nearest.  Its nearest list comes first; the others return only what can
    still displace a vector found there.  A query that has found fewer than ``nearest`` vectors
    then reads its ``PROBES`` nearest lists however far they are, and if need be all lists.  Lists and their queries are cut into blocks of bounded size, each pair of which is one task's work.
    Null vectors, zero vectors, vectors with null or non-finite components and
    vectors of another length than most take no part, stored or asked.
    """

    def usable(rows: DataFrame) -> DataFrame:
        whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col(id_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0)).select(
            F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")
        )

    stored, asked = usable(vectors), usable(queries)
    schema = "query_id long, rank int, vec_id long, score double"
    usual = stored.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    stored, asked = (rows.where(F.size("vector") == usual["size"]) for rows in (stored, asked))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    count, longest = stored.agg(F.count("*"), F.max(norm)).first()
    sample = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    points = _lifted(np.stack(sample["vector"].to_numpy()).astype(np.float64), longest)
    lists = max(min(count // list_size, len(points) // SAMPLE_PER_LIST), 1)
    graph = CentroidGraph(balanced_clusters(points, lists))

    columns = f"vec_id long, vector {stored.schema['vector'].dataType.simpleString()}, list long, turn int"
    posted = store_for_reuse(stored.mapInPandas(_lists_of(graph, longest, COPIES, BOUNDARY), columns).drop("turn"), "posting-lists")
    probes = store_for_reuse(asked.mapInPandas(_lists_of(graph, None, PROBES, PRUNE), columns), "list-probes")
    first = probes.where("turn = 0").withColumn("floor", F.lit(float("-inf")))
    first = store_for_reuse(_compared(posted, first, nearest).distinct(), "first-neighbours")
    floors = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.get(F.sort_array(F.collect_list("score"), asc=False), nearest - 1).alias("floor")
    )
    others = probes.where("turn > 0").join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = store_for_reuse(first.unionByName(_compared(posted, others, nearest)), "found-neighbours")
    every_list = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lists - 1).cast("long")))
    for widest in (False, True):
        served = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("found")).where(F.col("found") >= nearest)
        lonely = store_for_reuse(asked.join(served, F.col("vec_id") == F.col("query_id"), "left_anti"), "lonely-queries")
        if lonely.isEmpty():
            break
        wider = lonely.withColumn("list", every_list) if widest else lonely.mapInPandas(_lists_of(graph, None, PROBES, np.inf), columns)
        wider = store_for_reuse(wider.withColumn("floor", F.lit(float("-inf"))), "wider-probes")
        found = store_for_reuse(found.unionByName(_compared(posted, wider, nearest)), "found-neighbours")
    ranked = found.distinct().groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, nearest).alias("best")
    )
    return ranked.select("query_id", F.posexplode("best").alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.far")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth id, among all embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))

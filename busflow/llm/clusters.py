"""Centroid clustering of whole-number vectors with exact, incrementally updated distances.

The squared distance of a vector x to a centroid c is x.x - 2 x.c + c.c.  Every vector
keeps its products x.c from round to round.  When a centroid moves, only the components
that changed are multiplied again and added to the product, so late rounds, in which few
centroids move, cost little.  All numbers are whole, so distances, ties and means are exact
and don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busflow.llm.stored import discard, stored_at
from busflow.session import run_dir, ship_package

MAX_NORM = 1 << 61
STATE = "struct<products:array<bigint>,cluster:int,distance:bigint>"


@dataclass
class Clusters:
    """``rows`` holds ``row``, ``cluster`` and ``distance`` (squared) of every vector."""

    rows: DataFrame
    centroids: list[list[int]]


def first_centroids(vectors: DataFrame, count: int, order: Column, vector: str = "vector") -> list[list[int]]:
    """The vectors of the first ``count`` rows by ``order``; rows that tie are taken by their vectors."""
    first = vectors.select(order.alias("order"), F.col(vector).alias("vector")).orderBy(F.col("order").asc_nulls_last(), "vector")
    return [list(row["vector"]) for row in first.limit(count).collect()]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a list array, all of them ``width`` long."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def moved(products: np.ndarray, vectors: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The products of ``vectors`` with the centroids ``after``, from those with ``before``."""
    products = products.copy()
    for k in np.flatnonzero((before != after).any(axis=1)):
        changed = np.flatnonzero(before[k] != after[k])
        products[:, k] += vectors[:, changed] @ (after[k] - before[k])[changed]
    return products


def nearest(products: np.ndarray, vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, its squared distance); the smallest number of a tie."""
    own, norms = (vectors * vectors).sum(axis=1), (centroids * centroids).sum(axis=1)
    rest = norms - 2 * products
    best = rest.argmin(axis=1)
    return best, own + rest[np.arange(len(best)), best]


def _assigned(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` with products, cluster and distance for the centroids ``after``."""

    @F.arrow_udf(STATE)
    def assign(vectors: pa.Array, products: pa.Array) -> pa.Array:
        rows = _matrix(vectors, after.shape[1])
        if max(np.abs(rows).max(initial=0), np.abs(after).max(initial=0)).item() ** 2 * after.shape[1] >= MAX_NORM:
            raise ValueError("the vectors' numbers are too large for squared distances of 64 bits")
        known = moved(_matrix(products, len(after)), rows, before, after)
        cluster, distance = nearest(known, rows, after)
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(after))
        lists = pa.ListArray.from_arrays(offsets, pa.array(known.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array(cluster, pa.int32()), pa.array(distance)], ["products", "cluster", "distance"])

    return state.select("row", "vector", assign("vector", "products").alias("state")).select("row", "vector", "state.*")


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; a cluster without vectors keeps its centroid."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(str(i)) for i in range(centroids.shape[1])]
    out = centroids.copy()
    # One row a centroid comes back.
    for cluster, count, *totals in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        out[cluster] = [total // count for total in totals]
    return out


def cluster_vectors(vectors: DataFrame, centroids: list[list[int]], rounds: int, carry: list[str], vector: str = "vector") -> Clusters:
    """Move ``centroids`` for ``rounds`` rounds, then assign every vector to the nearest.

    ``vector`` names an array of whole numbers, none null and all as long as the
    centroids.  ``carry`` names the columns to return in ``row``.  Every row comes back
    once, repeated ones too; without centroids (an empty table) there are no rows.

    Each round is written to the shared folder before the next one reads it, and the
    round before it is removed then, so there are never more than two on disk.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    row = F.struct(*[vectors[c] for c in carry]).alias("row")
    if not centroids:
        return Clusters(vectors.limit(0).select(row, F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), [])
    after = np.array(centroids, np.int64)
    before = np.zeros_like(after)
    state = vectors.select(row, vectors[vector].alias("vector"), F.array_repeat(F.lit(0).cast("bigint"), len(after)).alias("products"))
    path = None
    for turn in range(rounds + 1):
        last, path = path, run_dir(spark, "clusters")
        state = stored_at(_assigned(state, before, after), path)
        if last:
            discard(spark, last)
        before, after = after, _means(state, after) if turn < rounds else after
        if np.array_equal(before, after):
            break
    return Clusters(state.select("row", "cluster", "distance"), after.tolist())

"""Cluster vectors around centroids, with a vector-approximation file in front of the vectors.

Each component is also kept as the number of the cell it lies in, 16 cells a dimension, two in
a byte. For a set of centroids, lookup tables give the least and the greatest distance of every
cell to each of them. Adding these up bounds a vector's distance to every centroid. Only where
another centroid's interval overlaps the nearest one's is the full vector fetched and measured.
All arithmetic is on integers, so the result depends neither on partitions nor on the cells.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.support import stored

CELLS = 16
#: Inner cell borders, in deviations from a dimension's mean.
BORDERS = np.linspace(-2.1, 2.1, CELLS - 1)
RESULT = "vec_id long, cluster int, distance long"


def integer_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down. Rows go whose vector is null, has
    another number of components, or one that is null, not finite, or so large that a squared
    distance may not fit a long."""
    largest = math.isqrt((1 << 62) // dims) // 2
    usable = (F.size("embedding") == dims) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < largest, F.lit(False)))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A batch's column of integer arrays of equal length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _packed_rows(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """A batch's column of binary values of equal length, as rows over its buffer: nothing is copied
    before rows are taken."""
    first = np.frombuffer(column.buffers()[1], np.int32)[column.offset]
    size = len(column) * width * np.dtype(kind).itemsize
    return np.frombuffer(column.buffers()[2], np.uint8)[first:first + size].view(kind).reshape(-1, width)


def cell_borders(vectors: DataFrame, dims: int) -> np.ndarray:
    """For each dimension the first value of every cell, and the greatest value plus one."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("vector"), dims).astype(np.float64)
                yield pa.record_batch({"dim": pa.array(range(dims), pa.int32()), "n": pa.array([len(values)] * dims), "total": values.sum(0),
                                       "squares": (values ** 2).sum(0), "low": values.min(0), "high": values.max(0)})

    sums = (vectors.select("vector").mapInArrow(each, "dim int, n long, total double, squares double, low double, high double")
            .groupBy("dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
                                F.min("low").alias("low"), F.max("high").alias("high")).orderBy("dim").collect())
    borders = np.zeros((dims, CELLS + 1), np.int64)
    for row in sums:
        mean = row["total"] / row["n"]
        inner = mean + BORDERS * math.sqrt(max(row["squares"] / row["n"] - mean ** 2, 0))
        borders[row["dim"]] = [row["low"], *np.clip(np.ceil(inner), row["low"], row["high"] + 1), row["high"] + 1]
    return borders


def approximated(vectors: DataFrame, borders: np.ndarray) -> DataFrame:
    """(vec_id, cells, vector) with the cells of two dimensions in each byte."""
    dims = len(borders)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("vector"), dims)
            cells = np.zeros((len(values), dims + dims % 2), np.uint8)
            for dim in range(dims):
                cells[:, dim] = np.searchsorted(borders[dim, 1:-1], values[:, dim], "right")
            pairs = cells[:, ::2] * np.uint8(CELLS) + cells[:, 1::2]
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cells": pa.array([row.tobytes() for row in pairs], pa.binary()),
                                   "vector": pa.array([row.astype(np.int32).tobytes() for row in values], pa.binary())})

    return vectors.mapInArrow(each, "vec_id long, cells binary, vector binary")


class Nearest:
    """Finds the nearest of some centroids for batches of approximated vectors."""

    def __init__(self, borders: np.ndarray, centroids: np.ndarray):
        self.centroids = centroids
        low, high = borders[:, :-1, None], borders[:, 1:, None] - 1
        at = centroids.T[:, None, :]
        least = np.maximum(np.maximum(low - at, at - high), 0) ** 2
        greatest = np.maximum(np.abs(low - at), np.abs(high - at)) ** 2
        self.least, self.greatest = self._in_pairs(least), self._in_pairs(greatest)

    @staticmethod
    def _in_pairs(table: np.ndarray) -> np.ndarray:
        if len(table) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        return (table[::2, :, None] + table[1::2, None, :]).reshape(len(table) // 2, CELLS * CELLS, -1)

    def __call__(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest centroid of each row, the smaller one of equals."""
        least, greatest = (sum(table[pair][cells[:, pair]] for pair in range(len(table))) for table in (self.least, self.greatest))
        open_ = least <= greatest.min(1, keepdims=True)
        nearest = open_.argmax(1)
        doubtful = np.flatnonzero(open_.sum(1) > 1)
        if len(doubtful):
            fetched = vectors[doubtful].astype(np.int64)
            distances = np.full((len(doubtful), len(self.centroids)), np.iinfo(np.int64).max)
            for number, centroid in enumerate(self.centroids):
                rows = np.flatnonzero(open_[doubtful, number])
                distances[rows, number] = ((fetched[rows] - centroid) ** 2).sum(1)
            nearest[doubtful] = distances.argmin(1)
        return nearest


def moved_centroids(table: DataFrame, nearest: Nearest) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; those without any stay."""
    dims = nearest.centroids.shape[1]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(nearest.centroids), np.zeros(len(nearest.centroids), np.int64)
        for batch in batches:
            vectors = _packed_rows(batch.column("vector"), dims, np.int32)
            found = nearest(_packed_rows(batch.column("cells"), (dims + 1) // 2, np.uint8), vectors)
            for number in np.unique(found):
                sums[number] += vectors[found == number].sum(0, dtype=np.int64)
            counts += np.bincount(found, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.record_batch({"cluster": pa.array(np.repeat(used, dims), pa.int32()), "dim": pa.array(np.tile(np.arange(dims), len(used)), pa.int32()),
                               "total": sums[used].ravel(), "n": np.repeat(counts[used], dims)})

    centroids = nearest.centroids.copy()
    totals = table.mapInArrow(each, "cluster int, dim int, total long, n long").groupBy("cluster", "dim")
    for row in totals.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        centroids[row["cluster"], row["dim"]] = int(row["total"]) // row["n"]
    return centroids


def assigned(table: DataFrame, nearest: Nearest) -> DataFrame:
    """The cluster of each vector and its squared distance to the centroid."""
    dims = nearest.centroids.shape[1]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _packed_rows(batch.column("vector"), dims, np.int32)
            found = nearest(_packed_rows(batch.column("cells"), (dims + 1) // 2, np.uint8), vectors)
            distances = ((vectors - nearest.centroids[found]) ** 2).sum(1)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": pa.array(found, pa.int32()), "distance": distances})

    return table.mapInArrow(each, RESULT)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign each usable vector (vec_id, embedding) to one of ``clusters`` centroids.

    The first centroids are the vectors whose id has the smallest hash with ``seed``; a null id
    counts as empty, and a repeated one gives several centroids. Fewer vectors than clusters
    give as many clusters as vectors, an empty table gives no rows. ``integer_vectors`` tells
    which vectors are usable. Other columns have no part.

    Returns vec_id, cluster, distance (squared), the sums of these over the cluster and over all,
    and the SHA-256 of the cluster's final centroid.
    """
    whole = integer_vectors(vectors, dims, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(clusters).collect()
    result = f"{RESULT}, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], result)
    borders = cell_borders(whole, dims)
    table = stored(approximated(whole, borders), "approximated-vectors")
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = moved_centroids(table, Nearest(borders, centroids))
    found = stored(assigned(table, Nearest(borders, centroids)), "clusters")
    sums = {row["cluster"]: row["s"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    about = vectors.sparkSession.createDataFrame([(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()],
                                                 "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

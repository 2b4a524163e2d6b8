"""Clusters of made-up vectors against a version that measures every distance."""

import hashlib
import math

import numpy as np

from panelforge.llm.clustering import Nearest, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds, dims):
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    ids, vectors = list(kept), np.array(list(kept.values()))
    first = sorted(ids, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = np.array([kept[i] for i in first])
    nearest = lambda: ((vectors[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        found = nearest().argmin(1)
        centroids = np.array([vectors[found == c].sum(0) // (found == c).sum() if (found == c).any() else old for c, old in enumerate(centroids)])
    distances = nearest()
    return {i: (int(d.argmin()), int(d.min()), hashlib.sha256(",".join(map(str, centroids[d.argmin()])).encode()).hexdigest()) for i, d in zip(ids, distances)}


def test_clusters_equal_those_of_all_distances(spark):
    rng = np.random.default_rng(4)
    for dims, spread in ((64, 0.3), (5, 0.01)):
        centres = rng.normal(size=(9, dims))
        vectors = (centres[rng.integers(9, size=700)] + rng.normal(scale=spread, size=(700, dims))).astype(np.float32).tolist()
        vectors += [vectors[0]] * 200  # copies tie everywhere
        rows = list(enumerate(vectors)) + [(9001, None), (9002, []), (9003, [0.0] * (dims - 1)), (9004, [math.nan] * dims),
                                           (9005, [math.inf] * dims), (9006, [None] + [0.0] * (dims - 1)), (9007, [900.0] * dims)]
        want = plain(rows, 12, 3, dims)
        got = cluster_vectors(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5), clusters=12, rounds=3, dims=dims).collect()
        assert {row["vec_id"]: (row["cluster"], row["distance"], row["centroid_sha256"]) for row in got} == want and len(got) == len(want)
        assert {row["inertia"] for row in got} == {sum(distance for _, distance, _ in want.values())}
        for row in got:
            assert row["cluster_inertia"] == sum(distance for cluster, distance, _ in want.values() if cluster == row["cluster"])


def test_full_vectors_are_fetched_only_where_intervals_overlap():
    borders = np.tile(np.arange(-80, 81, 10), (4, 1))
    nearest = Nearest(borders, np.array([[-70] * 4, [70] * 4]))
    cells = np.array([[0x00, 0x00], [0xFF, 0xFF]], np.uint8)
    assert nearest(cells, None).tolist() == [0, 1]


def test_few_and_repeated_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0], "x"), (1, [1.0, 2.0], "x"), (None, [5.0, 5.0], "x")], SCHEMA), dims=2).collect()
    assert sorted((row["vec_id"] or 0, row["distance"]) for row in rows) == [(0, 0), (1, 0), (1, 0)]

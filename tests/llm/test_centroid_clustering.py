"""Centroid clustering against a plain statement of its rounds."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from riskloom.llm.centroid_clustering import LARGEST, CentroidTree, cluster_vectors, embedding_clusters


def plain_clusters(rows: list[tuple[int, list[float]]], k: int, rounds: int, scale: int) -> tuple[dict[int, tuple[int, int]], list[list[int]]]:
    """Lloyd's rounds in Python's whole numbers."""
    points = {i: [min(max(math.floor(x * scale), -LARGEST), LARGEST) for x in vector] for i, vector in rows}
    drawn = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in drawn[:k]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for point in points.values():
            members[nearest(point)[1]].append(point)
        centroids = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else old for m, old in zip(members, centroids, strict=True)]
    return {i: nearest(point)[::-1] for i, point in points.items()}, centroids


@pytest.mark.parametrize("k", [1, 3, 8, 40])
def test_clusters_equal_plain_rounds(spark, k):
    rng = random.Random(k)
    rows = [(i, [rng.choice([-1.0, 0.0, 1.0, 0.5, rng.random()]) for _ in range(3)]) for i in range(200)]
    rows += [(200 + i, rows[i][1]) for i in range(20)]  # repeated vectors
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0]), (903, [1.0, float("nan"), 0.0]), (904, [float("inf"), 0.0, 0.0]), (905, [])]
    df = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found, centroids = cluster_vectors(df, k=k, rounds=4, width=3, scale=16)
    wanted, wanted_centroids = plain_clusters(rows, k, 4, 16)
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found.collect()} == wanted
    assert centroids.tolist() == wanted_centroids


def test_tree_finds_the_smallest_number_among_equal_distances():
    rng = np.random.default_rng(1)
    for size in (1, 5, 30, 300):
        centroids = rng.integers(-3, 4, (size, 4))  # many are equal or equally far
        vectors = rng.integers(-4, 5, (500, 4))
        squared = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        cluster, distance = CentroidTree(centroids).nearest(vectors)
        assert (cluster == squared.argmin(axis=1)).all() and (distance == squared.min(axis=1)).all()


def test_huge_components_and_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 0.5]), (3, [0.0, 0.0])]
    found, _ = cluster_vectors(spark.createDataFrame(rows, schema), k=2, width=2)
    wanted, _ = plain_clusters([(i, [max(min(x, 1e9), -1e9) for x in v]) for i, v in rows], 2, 10, 1024)
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found.collect()} == wanted
    found, centroids = cluster_vectors(spark.createDataFrame([], schema))
    assert found.count() == 0 and len(centroids) == 0


def test_embedding_clusters_of_a_table(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(64)]) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    wanted, centroids = plain_clusters(rows, 8, 10, 1024)
    found = embedding_clusters(spark, str(tmp_path)).collect()
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found} == wanted
    for row in found:
        assert row["inertia"] == sum(d for _, d in wanted.values())
        assert row["cluster_inertia"] == sum(d for c, d in wanted.values() if c == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()

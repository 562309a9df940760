"""Centroid clustering in whole numbers, with a vantage-point tree over the centroids.

Vectors become whole numbers first, so that distances, sums and means are exact and the clusters do not depend on how
the rows are dealt out. Each round builds a tree over the present centroids and broadcasts it. Every vector searches
the tree for its nearest centroid, best branch first, and leaves out branches that lie farther away than the best
distance so far; a branch that could hold an equal distance is searched, as ties go to the smaller number. The tasks
send back one sum for each cluster and component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

#: Components beyond this many units count as this many, so that squared distances fit 64 bits.
LARGEST = 1 << 24
LEAF_CENTROIDS = 4
#: Vectors times tree nodes that are searched at once.
CELLS = 1 << 21


@dataclass
class Node:
    """A leaf with its centroids, or a vantage centroid and the ranges of distance from it to its two branches."""

    centroids: np.ndarray
    branches: list[tuple[int, float, float]] = field(default_factory=list)


class CentroidTree:
    """A vantage-point tree over centroids that are vectors of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[Node] = []
        self._build(np.arange(len(centroids)))

    def _build(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF_CENTROIDS:
            self.nodes.append(Node(np.sort(members)))
            return number
        vantage, others = members[:1], members[1:]
        self.nodes.append(Node(vantage))
        distance = np.sqrt(squared_distances(self.centroids[others], self.centroids[vantage])[:, 0].astype(float))
        order = np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            self.nodes[number].branches.append((self._build(others[half]), distance[half].min(), distance[half].max()))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest centroid, the smaller on a tie, and the squared distance."""
        rows = max(CELLS // len(self.nodes), 1)
        parts = [self._search(vectors[begin : begin + rows]) for begin in range(0, len(vectors), rows)]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        every = np.arange(len(vectors))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        cluster = np.full(len(vectors), len(self.centroids))
        bound = np.full((len(vectors), len(self.nodes)), np.inf)  # the least distance that an open branch can hold
        bound[:, 0] = 0
        while True:
            chosen = bound.argmin(axis=1)
            searching = bound[every, chosen] <= np.sqrt(best.astype(float))
            if not searching.any():
                return cluster, best
            for number in np.unique(chosen[searching]):
                at = every[searching & (chosen == number)]
                node, low = self.nodes[number], bound[at, number]
                bound[at, number] = np.inf
                squared = squared_distances(vectors[at], self.centroids[node.centroids])
                first = squared.argmin(axis=1)  # members of a leaf ascend, so the first is the smallest
                found, name = squared[np.arange(len(at)), first], node.centroids[first]
                better = (found < best[at]) | ((found == best[at]) & (name < cluster[at]))
                best[at[better]], cluster[at[better]] = found[better], name[better]
                if node.branches:
                    away = np.sqrt(squared[:, 0].astype(float))
                    slack = 1e-9 * (1 + away)  # a rounded root must not cut off an equal distance
                    for branch, nearest, farthest in node.branches:
                        bound[at, branch] = np.maximum(low, np.maximum(nearest - away, away - farthest) - slack)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors, one column for each centroid."""
    largest = max(int(np.abs(vectors).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * largest * largest * vectors.shape[1] < 1 << 53:  # sums of whole numbers below 2**53 are exact in a double
        a, b = vectors.astype(float), centroids.astype(float)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The last column of a batch, lists of ``width`` whole numbers, as a table."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def _next_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: the mean, rounded down, of the vectors nearest to each centroid; a centroid without any stays."""
    spark, (k, width) = rows.sparkSession, centroids.shape
    tree = spark.sparkContext.broadcast(CentroidTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                vectors = _vectors(batch, width)
                cluster, _ = tree.value.nearest(vectors)
                order = np.argsort(cluster, kind="stable")
                present, begins = np.unique(cluster[order], return_index=True)
                total[present, :width] += np.add.reduceat(vectors[order], begins, axis=0)
                total[:, width] += np.bincount(cluster, minlength=k)
        cluster, component = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(component), pa.array(total[cluster, component])], names=["cluster", "component", "total"])

    found = rows.select("vector").mapInArrow(sums, "cluster long, component long, total long")
    total = np.zeros((k, width + 1), np.int64)
    for row in found.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():  # k * (width + 1) rows at most
        total[row["cluster"], row["component"]] = row["total"]
    tree.unpersist()
    count = total[:, width:]
    return np.where(count > 0, total[:, :width] // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: float = 1024.0, seed: int = 3,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The cluster and squared distance of every vector, and the final centroids.

    A component x becomes ``floor(scale * x)``. Vectors without exactly ``width`` components, or with a null or
    non-finite one, are left out. The ``k`` vectors with the smallest SHA-256 of ``seed:id`` are the first centroids, in
    that order; with fewer vectors there are fewer clusters. After ``rounds`` rounds the vectors are assigned once more.
    Equal distances go to the smaller cluster. Repeated rows count each time; other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "centroid-clustering")
    values = F.col(vector_col).cast("array<double>")
    usable = (F.size(values) == width) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    unit = F.transform(values, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = scratch.keep(vectors.filter(usable).select(F.col(id_col).alias("id"), unit.alias("vector")), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.select(drawn.alias("drawn"), "vector").orderBy("drawn", "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(rows, centroids)
    tree = spark.sparkContext.broadcast(CentroidTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = tree.value.nearest(_vectors(batch, width))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=[id_col, "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(assign, f"`{id_col}` {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster, squared distance, the sums of these distances and a digest of its centroid."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    found = Scratch(spark, "embedding-clusters").keep(found, "assigned")
    most = F.lit((1 << 63) - 1)

    def inertia(name: str):
        return F.least(F.sum(F.col("distance").cast("decimal(38,0)")), most).cast("long").alias(name)

    lines = [(number, ",".join(map(str, centroid.tolist()))) for number, centroid in enumerate(centroids)]
    digests = spark.createDataFrame(lines, "cluster int, line string").select("cluster", F.sha2("line", 256).alias("centroid_sha256"))
    clusters = found.groupBy("cluster").agg(inertia("cluster_inertia")).join(digests, "cluster").crossJoin(found.agg(inertia("inertia")))
    # One row for each of the few clusters.
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""Exact top-k search by inner product in three phases with a uniform threshold.

A vector's components are cut into a few lists; a pair's score is the sum of its partial scores, one from each
list. First every list names its best candidates, and their full scores give a cutoff that at least k candidates
reach. Then the cutoff goes out, and each list collects the candidates whose partial score is at least the
cutoff divided by the number of lists: a candidate that is in no such collection cannot reach the cutoff. Last,
the collected candidates are scored in full.

Vectors travel in blocks of bounded size, and the queries meet every block of candidates, so that the work is
spread over (queries x candidates) block pairs and no pair of single rows is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.scratch import Scratch
from riskloom.session import ship_package
from riskloom.sources.tables import read_table

LISTS = 4
BLOCK_ROWS = 2048
QUERY_ROWS = 1024
#: Candidate blocks that are joined with one copy of the queries.
BLOCKS_PER_SLOT = 4
#: Copies of the queries for each core: enough to keep all cores busy, so that the copies grow no faster than the queries.
SLOTS_PER_CORE = 4
_PACKED = "block long, n long, width int, owns binary, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch], scale: float, rows_per_block: int) -> Iterator[pa.RecordBatch]:
    """Blocks of scaled, floored vectors; a vector without an id or with a null or non-finite component is left out."""
    first = TaskContext.get().partitionId() << 32
    count = 0
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            part = batch.slice(start, rows_per_block)
            rows = []
            for vec_id, vector in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                values = vector.values
                if vec_id is None or values is None or values.null_count:
                    continue
                values = np.floor(values.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                if np.isfinite(values).all():
                    rows.append((vec_id, values))
            if rows:
                yield _block(first + count, np.arange(len(rows)) + ((first + count) << 11), *zip(*rows, strict=True))
                count += 1


def _block(number: int, owns: np.ndarray, ids: tuple[int, ...], vectors: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    width = max(map(len, vectors))
    table = np.zeros((len(ids), width))
    for row, vector in zip(table, vectors, strict=True):
        row[: len(vector)] = vector
    return pa.RecordBatch.from_pylist([{
        "block": number, "n": len(ids), "width": width, "owns": owns.astype(np.int64).tobytes(),
        "ids": np.array(ids, np.int64).tobytes(), "vectors": table.tobytes(),
    }], schema=pa.schema([("block", pa.int64()), ("n", pa.int64()), ("width", pa.int32()), ("owns", pa.binary()), ("ids", pa.binary()), ("vectors", pa.binary())]))


def _pack_queries(batches: Iterator[pa.RecordBatch], every: int) -> Iterator[pa.RecordBatch]:
    """The packed vectors whose id is divisible by ``every``, in blocks of at most ``QUERY_ROWS``."""
    first = TaskContext.get().partitionId() << 32
    count, waiting = 0, []

    def flush():
        nonlocal count, waiting
        own, ids, vectors = zip(*waiting, strict=True)
        waiting, count = [], count + 1
        return _block(first + count, np.array(own), ids, vectors)

    for batch in batches:
        for row in batch.to_pylist():
            owns, ids, vectors = _unpack(row)
            for k in np.flatnonzero(ids % every == 0):
                waiting.append((owns[k], ids[k], vectors[k]))
                if len(waiting) == QUERY_ROWS:
                    yield flush()
    if waiting:
        yield flush()


def _unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = np.frombuffer(row[prefix + "vectors"]).reshape(row[prefix + "n"], row[prefix + "width"])
    return np.frombuffer(row[prefix + "owns"], np.int64), np.frombuffer(row[prefix + "ids"], np.int64), vectors


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """The partial score of every pair in each list; sums of whole numbers below 2**53 are exact."""
    width = min(queries.shape[1], candidates.shape[1])
    return [queries[:, part] @ candidates[:, part].T for part in np.array_split(np.arange(width), LISTS)]


def _first_cutoffs(pairs: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Phase 1. Per query: a score that k candidates of this block reach, found among the lists' best."""
    for batch in pairs:
        for row in batch.to_pylist():
            owns, _, queries = _unpack(row, "q_")
            candidate_owns, _, candidates = _unpack(row)
            if len(candidate_owns) <= k:
                continue
            partial = _partial_scores(queries, candidates)
            named = np.concatenate([np.argpartition(-p, k, axis=1)[:, : k + 1] for p in partial], axis=1)
            named.sort(axis=1)
            scores = sum(np.take_along_axis(p, named, axis=1) for p in partial)
            scores[:, 1:][named[:, 1:] == named[:, :-1]] = -np.inf
            scores[candidate_owns[named] == owns[:, None]] = -np.inf
            cutoff = np.partition(scores, -k, axis=1)[:, -k]
            known = np.flatnonzero(np.isfinite(cutoff))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(known), row["q_block"])), pa.array(known), pa.array(cutoff[known])], names=["q_block", "at", "cutoff"]
            )


def _collect(pairs: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Phases 2 and 3. The candidates that some list collects under the cutoff, scored in full; k at most for each query."""
    for batch in pairs:
        for row in batch.to_pylist():
            owns, query_ids, queries = _unpack(row, "q_")
            candidate_owns, ids, candidates = _unpack(row)
            cutoff = np.full(len(owns), -np.inf)
            for known in row["cutoffs"] or []:
                cutoff[known["at"]] = known["cutoff"]
            partial = _partial_scores(queries, candidates)
            collected = partial[0] >= cutoff[:, None] / LISTS
            for p in partial[1:]:
                collected |= p >= cutoff[:, None] / LISTS
            query, candidate = np.nonzero(collected)
            score = sum(p[query, candidate] for p in partial)
            fits = (score >= cutoff[query]) & (owns[query] != candidate_owns[candidate])
            query, candidate, score = query[fits], candidate[fits], score[fits]
            order = np.lexsort((ids[candidate], -score, query))
            query, candidate, score = query[order], candidate[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, candidate, score = query[best], candidate[best], np.clip(score[best], -(2.0**63), 2.0**63 - 1024)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owns[query]), pa.array(query_ids[query]), pa.array(ids[candidate]), pa.array(score.astype(np.int64))],
                names=["own", "query_id", "vec_id", "score"],
            )


def top_k_search(vectors: DataFrame, k: int = 5, every: int = 50, scale: float = 256.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best other rows for each row whose id is divisible by ``every``: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)`` and the score is their inner product; ties go to the smaller id. With
    fewer than ``k`` other rows, all are returned. Rows without an id, without a vector, or with a null or
    non-finite component take no part; missing components of a shorter vector count as 0. Rows that repeat an id
    are rows of their own, as queries and as candidates. Scores beyond 2**53 have a double's precision.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "vector-search")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    blocks = scratch.keep(rows.mapInArrow(lambda b: _pack(b, scale, BLOCK_ROWS), _PACKED), "blocks")
    queries = scratch.keep(blocks.mapInArrow(lambda b: _pack_queries(b, every), _PACKED), "queries")
    slots = min(max(blocks.count() // BLOCKS_PER_SLOT, 1), SLOTS_PER_CORE * spark.sparkContext.defaultParallelism)

    def meet(queries: DataFrame) -> DataFrame:
        """Every block of candidates beside every block of queries; a slot of candidates has its own copy of the queries.

        Spark judges the queries by their size before they are copied and would send all copies through its driver.
        """
        copies = queries.select(*[F.col(c).alias(c if c == "cutoffs" else f"q_{c}") for c in queries.columns],
                                F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"))
        return blocks.withColumn("slot", F.pmod(F.xxhash64("block"), F.lit(slots)).cast("int")).join(copies.hint("merge"), "slot").drop("slot")

    cutoffs = (
        meet(queries).mapInArrow(lambda b: _first_cutoffs(b, k), "q_block long, at long, cutoff double")
        .groupBy("q_block", "at").agg(F.max("cutoff").alias("cutoff"))
        .groupBy("q_block").agg(F.collect_list(F.struct("at", "cutoff")).alias("cutoffs"))
    )
    informed = queries.join(cutoffs.hint("merge"), queries["block"] == cutoffs["q_block"], "left").drop("q_block")
    found = meet(informed).mapInArrow(lambda b: _collect(b, k), "own long, query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("own").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", ranked).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k_search(read_table(spark, tables_dir, "embeddings"))

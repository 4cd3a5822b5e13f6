"""Exact search for the vectors of highest inner product, by columnar branch and bound.

Vectors lie dimension by dimension. The products with a query are summed one block of
dimensions after the other; what the remaining dimensions can still add is bounded by
the lengths of both rests, and candidates that can no longer reach the best are
dropped before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table

#: Dimensions summed between two rounds of dropping.
DIMENSIONS = 16
#: Queries and candidates compared in one task.
QUERIES, CANDIDATES = 1024, 8192


def as_columns(vectors: list, scale: float) -> np.ndarray:
    """Vectors as the columns of a matrix, each entry scaled and rounded down; short ones end in zeros."""
    matrix = np.zeros((max(map(len, vectors), default=0), len(vectors)))
    for k, vector in enumerate(vectors):
        matrix[:len(vector), k] = vector
    return np.floor(matrix * scale)


def rest_lengths(matrix: np.ndarray) -> np.ndarray:
    """Length of what is left of each column from each block of dimensions on, rounded up a little."""
    squares = np.add.reduceat(matrix ** 2, np.arange(0, max(1, len(matrix)), DIMENSIONS), 0)
    return np.sqrt(np.cumsum(squares[::-1], 0)[::-1]) * (1 + 1e-9)


def best_columns(query: np.ndarray, rest: np.ndarray, matrix: np.ndarray, rests: np.ndarray, alive: np.ndarray, k: int):
    """Columns of ``matrix`` among ``alive`` that may be in the ``k`` best for ``query``, and their products."""
    total = np.zeros(len(alive))
    part, left = matrix[:, alive] if len(alive) < matrix.shape[1] else matrix, rests[:, alive]
    for block, first in enumerate(range(0, len(matrix), DIMENSIONS)):
        total = total + query[first:first + DIMENSIONS] @ part[first:first + DIMENSIONS]
        if len(total) <= k:
            continue
        slack = rest[block + 1] * left[block + 1] if block + 1 < len(rest) else 0
        least = np.partition(total - slack, -k)[-k]
        keep = total + slack >= least - 1e-6
        if keep.mean() < 0.7 or block + 1 == len(rest):
            alive, total, part, left = alive[keep], total[keep], part[:, keep], left[:, keep]
    return alive, total


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 1.0) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, from all of ``vectors``.

    Both have ``vec_id`` and ``embedding``. Entries are multiplied by ``scale`` and
    rounded down to whole numbers. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query never finds vectors of its own id.
    Vectors without an id, null, or with a null or non-finite entry take no part. A
    shorter vector counts as zero beyond its end. Products are exact up to 2**53.
    """
    usable = ("vec_id is not null and embedding is not null and "
              "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors, queries = (df.where(usable).select("vec_id", "embedding") for df in (vectors, queries))
    # Every block of queries meets every block of candidates in a task of its own.
    across = max(1, -(-queries.count() // QUERIES))
    down = max(1, -(-vectors.count() // CANDIDATES))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.withColumn("a", block(across)).withColumn("b", every(down))
    there = vectors.withColumn("b", block(down)).withColumn("a", every(across))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(there):
            ids, own = there.column("vec_id").to_numpy(), asked.column("vec_id").to_numpy()
            both = as_columns([x.values.to_numpy() for t in (there, asked) for x in t.column("embedding")], scale)
            # Dimensions with the most mass come first, so that little is left soon.
            both = both[np.argsort(-(both ** 2).sum(1), kind="stable")]
            rests = rest_lengths(both)
            matrix, left = np.ascontiguousarray(both[:, :len(ids)]), rests[:, :len(ids)]
            everyone = np.arange(len(ids))
            for q in range(len(own)):
                at, score = best_columns(both[:, len(ids) + q], rests[:, len(ids) + q], matrix, left,
                                         everyone[ids != own[q]], k)
                best = np.lexsort((ids[at], -score))[:k]
                found["query_id"].append(np.full(len(best), own[q]))
                found["vec_id"].append(ids[at[best]])
                found["score"].append(score[best].astype(np.int64))
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in found.items()})

    ship_package(vectors.sparkSession)
    found = asked.groupBy("a", "b").cogroup(there.groupBy("a", "b")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), scale=64)

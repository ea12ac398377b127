"""Exact nearest neighbours by integer inner product.

Vectors are scaled to whole numbers, so scores are exact and ties are real. Queries
go out in blocks of bounded size. Every task multiplies a block with one tile of
its candidates after another and keeps each query's best; the short lists of all
tasks are then merged in two steps, first within groups of tasks, then per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import prepare, save

# Bytes of query vectors sent to every executor at once.
BLOCK_BYTES = 16 << 20
# Queries multiplied with a tile at once; their scores take 8 bytes per query and candidate.
QUERIES_AT_ONCE = 512
SCALE = 1024


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``v`` (doubles, floor of 1024 times the input) of rows without null or non-finite parts."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .select(F.col(id_col).cast("long").alias("id"), scaled.alias("v")))


def best_of_tile(queries: np.ndarray, tile: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query index, id, score) of each query's ``k`` best vectors in a tile, ties to smaller ids.

    ``own`` holds the queries' ids: a query is no candidate of its own.
    """
    order = np.argsort(ids, kind="stable")
    tile, ids = tile[order], ids[order]
    reach = np.abs(queries).max(initial=0.0) * np.abs(tile).max(initial=0.0) * max(1, queries.shape[1])
    if reach < 2.0 ** 53:
        scores = (queries @ tile.T).astype(np.int64)
    else:  # beyond the exact range of doubles
        exact = queries.astype(object) @ tile.T.astype(object)
        scores = np.array([[max(-(2 ** 63) + 1, min(2 ** 63 - 1, int(s))) for s in row] for row in exact], np.int64).reshape(exact.shape)
    for q, row in enumerate(scores):
        others = np.flatnonzero(ids != own[q])
        row = row[others]
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            above = np.flatnonzero(row > least)
            # Candidates are in id order, so the first of those at the limit win.
            chosen = np.concatenate([above, np.flatnonzero(row == least)[: k - len(above)]])
        else:
            chosen = np.arange(len(row))
        for c in chosen:
            yield q, int(ids[others[c]]), int(row[c])


def _best(df: DataFrame, k: int, *keys: str) -> DataFrame:
    ranked = Window.partitionBy("query_id", *keys).orderBy(F.desc("score"), "id")
    return df.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Vectors that are null, or hold null or non-finite parts, take no part. Only
    vectors of the query's length are compared. An id never matches itself; an id on
    several rows is a candidate on each of them.
    """
    spark = prepare(vectors.sparkSession)
    candidates = usable_vectors(vectors, id_col, vector_col)
    asked = save(usable_vectors(queries, id_col, vector_col).withColumn("length", F.size("v")), "queries")
    found = None
    for length, count in sorted(tuple(r) for r in asked.groupBy("length").agg(F.count(F.lit(1))).collect()):
        per_block = max(1, BLOCK_BYTES // (8 * length + 8))
        blocks = -(-count // per_block)
        for block in range(blocks):
            part = asked.where((F.col("length") == length) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).toPandas()
            sent = spark.sparkContext.broadcast((part["id"].to_numpy(np.int64), np.array(part["v"].tolist(), float).reshape(len(part), length)))
            lists = candidates.where(F.size("v") == length).mapInPandas(_searcher(sent, k), "query_id long, id long, score long, task int")
            found = lists if found is None else found.union(lists)
    if found is None:
        found = spark.createDataFrame([], "query_id long, id long, score long, task int")
    merged = _best(_best(found.withColumn("task", F.col("task") % 16), k, "task"), k)
    return merged.select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def _searcher(sent, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        own, queries = sent.value
        best = pd.DataFrame({"q": [], "id": [], "score": []}, dtype=np.int64)
        for tile in _tiles(batches):
            vectors, ids = np.array(tile["v"].tolist(), float), tile["id"].to_numpy(np.int64)
            new = [(lo + q, i, s) for lo in range(0, len(own), QUERIES_AT_ONCE)
                   for q, i, s in best_of_tile(queries[lo:lo + QUERIES_AT_ONCE], vectors, ids, own[lo:lo + QUERIES_AT_ONCE], k)]
            best = (pd.concat([best, pd.DataFrame(new, columns=["q", "id", "score"], dtype=np.int64)]).sort_values(["q", "score", "id"], ascending=[True, False, True], kind="stable")
                    .groupby("q", sort=False).head(k))
        yield pd.DataFrame({"query_id": own[best["q"].to_numpy(np.int64)], "id": best["id"], "score": best["score"],
                            "task": TaskContext.get().partitionId()})

    return search


def _tiles(batches: Iterator[pd.DataFrame], rows: int = 4096) -> Iterator[pd.DataFrame]:
    """Join small batches into tiles worth a matrix product."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)

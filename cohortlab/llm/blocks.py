"""Comparing a set of query vectors with all rows of a vector table, block by block.

Rows and queries are dealt into blocks by hash; every block of rows meets every block of queries in
one group, whose size is bounded. Each group returns its best rows per query, and the best of those
are the result. The work is (rows x queries), which is what the caller asks for; what is shuffled
is each block once per block of the other side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


def clean_vectors(table: DataFrame, vec_id: str, vector: str, zero: bool = False) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared, each different row once.

    Left out: null ids, null or empty vectors, those with a null, NaN or infinite component, and,
    unless ``zero``, vectors of zeros. Where lengths differ, the most common one counts (the smaller,
    if tied) and the other vectors are left out.
    """
    inf = F.lit(float("inf"))

    def good(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf)

    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", good))
    if not zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (common["n"] if common else 0)).distinct()


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, width))


def compare_blocks(
    rows: DataFrame,
    queries: DataFrame,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """``compare(queries, rows)`` for every pair of blocks of the given sizes."""
    row_blocks = max(1, -(-rows.count() // rows_per_block))
    query_blocks = max(1, -(-queries.count() // queries_per_block))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        hashed = F.pmod(F.xxhash64(F.lit("block"), *table.columns), F.lit(blocks).cast("long"))
        return table.withColumn(own, hashed).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    left = dealt(queries, "_q", query_blocks, "_r", row_blocks).groupBy("_q", "_r")
    right = dealt(rows, "_r", row_blocks, "_q", query_blocks).groupBy("_q", "_r")
    return left.cogroup(right).applyInPandas(lambda q, r: compare(q, r), schema)


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank``, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def as_frame(parts: Iterator[tuple[int, np.ndarray, np.ndarray]] | list, score: str) -> pd.DataFrame:
    """Rows (query_id, vec_id, score) from (query id, ids, scores) triples."""
    parts = list(parts)
    return pd.DataFrame(
        {
            "query_id": np.repeat(np.array([p[0] for p in parts], np.int64), [len(p[1]) for p in parts]),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *(p[1] for p in parts)]),
            "score": np.concatenate([np.zeros(0, score), *(p[2] for p in parts)]),
        }
    )

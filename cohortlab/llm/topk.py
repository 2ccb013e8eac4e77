"""Exact top-k by integer inner product with the three-phase uniform threshold algorithm.

The dimensions of a vector are dealt into slices, and a score is the sum of its slices' scores, so
each slice has a score list of its own. Phase one takes the first entries of every slice's list and
their whole scores; the k-th best whole score is a safe cutoff t, as k rows reach it. Phase two
collects, for every query, the entries with at least t / slices in some slice: a row that stays
below that everywhere can't reach t. Phase three works out the whole scores of what was collected
and keeps the best.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.blocks import as_frame, best, clean_vectors, compare_blocks, matrix, top_rows
from cohortlab.storage import write_side_table

SLICES = 2
#: Queries whose slice scores are held at once.
STRIPE = 256


def _exact(q: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles if every sum of products is exact in them, else as 64-bit integers."""
    most = np.abs(q).max(initial=0) * np.abs(x).max(initial=0) * x.shape[1]
    return (q, x) if most < 2**53 else (q.astype(np.int64), x.astype(np.int64))


def _lists(queries: pd.DataFrame, rows: pd.DataFrame, k: int, with_cutoff: bool) -> pd.DataFrame:
    """Phase one, or two and three once queries have a ``cutoff``, within a block of rows."""
    found = []
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy()
        x = matrix(rows["vector"], 0)
        q, x = _exact(matrix(queries["vector"], 0), x)
        slices = np.array_split(np.arange(x.shape[1]), min(SLICES, x.shape[1]))
        for begin in range(0, len(q), STRIPE):
            part = q[begin : begin + STRIPE]
            each = [part[:, s] @ x[:, s].T for s in slices]
            for i, own in enumerate(queries["vec_id"].to_numpy()[begin : begin + STRIPE]):
                lists = [scores[i] for scores in each]
                if with_cutoff:
                    cutoff = queries["cutoff"].iat[begin + i]
                    enough = np.logical_or.reduce([s * len(slices) >= cutoff for s in lists])
                else:
                    enough = np.zeros(len(ids), bool)
                    for s in lists:
                        enough[np.argpartition(s, max(0, len(s) - k - 1))[max(0, len(s) - k - 1) :]] = True
                at = np.flatnonzero(enough & (ids != own))
                whole = sum(s[at] for s in lists).astype(np.int64)
                if with_cutoff:
                    at, whole = at[whole >= cutoff], whole[whole >= cutoff]
                kept = top_rows(whole, ids[at], k)
                found.append((own, ids[at][kept], whole[kept]))
    return as_frame(found, "int64")


def top_k(table: DataFrame, is_query: str, k: int, scale: float = 64, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest score for each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components become floor(scale * x) and the score is their integer inner product. ``is_query`` is a
    condition on ``vec_id``. A query isn't compared with rows of its own id; with fewer than ``k`` other
    rows, all are returned. For rows left out see :func:`~cohortlab.llm.blocks.clean_vectors`; scores
    must fit 64 bits.
    """
    spark = table.sparkSession
    rows = clean_vectors(table, vec_id, vector, zero=True)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))
    rows = spark.read.parquet(write_side_table(spark, rows, "top-k-rows"))
    queries = rows.filter(is_query)
    schema = "query_id long, vec_id long, score long"
    first = best(compare_blocks(rows, queries, partial(_lists, k=k, with_cutoff=False), schema), k)
    cutoffs = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("cutoff"))
    lowest = F.lit(-(2**63)).cast("long")
    queries = queries.join(cutoffs.withColumnRenamed("query_id", "_id"), F.col("vec_id") == F.col("_id"), "left").drop("_id")
    queries = queries.withColumn("cutoff", F.coalesce("cutoff", lowest))
    queries = spark.read.parquet(write_side_table(spark, queries, "top-k-queries"))
    return best(compare_blocks(rows, queries, partial(_lists, k=k, with_cutoff=True), schema), k)

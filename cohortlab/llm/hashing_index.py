"""Nearest neighbours by multi-index hashing over learned binary codes.

Codes are the signs of rotated vectors; each rotation is fitted so that vectors lie close to the
corners their signs name. A code is cut into substrings of eight bits, and an index per substring
holds, for each of its 256 values, which rows have it. If two codes differ in at most r bits, then by
the pigeonhole principle some substring differs in no more than its share of r, so looking up all
values within that share finds every code within radius r. Those rows are then ranked by the inner
product of the original vectors.

The radius is measured when the codes are fitted: it is wide enough for nearly all neighbours of a
sample. Neighbours in the whole table are nearer than those in a sample, so it suits larger tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.blocks import as_frame, best, clean_vectors, compare_blocks, matrix, top_rows
from cohortlab.storage import write_side_table

BITS = 256
FITTED_ROWS = 8_192
FITTED_QUERIES = 256
#: Share of a sample's true neighbours that the radius covers.
COVERED = 0.98

_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass(frozen=True)
class Codes:
    """Rotations side by side (``planes``), the longest norm of the rows, and the search radius in bits."""

    planes: np.ndarray
    norm: float
    radius: int

    def lifted(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Vectors of equal length whose angles order inner products: rows get the length they lack as one more component."""
        lacking = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, self.norm**2 - (x * x).sum(1)))
        return np.column_stack([x, lacking])

    def encode(self, x: np.ndarray, query: bool) -> np.ndarray:
        """One byte per substring."""
        return np.packbits(self.lifted(x, query) @ self.planes > 0, axis=1)


def fit_rotation(x: np.ndarray, seed: int, rounds: int = 25) -> np.ndarray:
    """A rotation that brings vectors close to the sign corners, from a random start: signs and rotation are fitted in turn."""
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
        turn = (u @ v).T
    return turn


def fit_codes(x: np.ndarray, norm: float, k: int, bits: int = BITS) -> Codes:
    """Codes and radius from a sample of rows."""
    raw = Codes(np.zeros((0, 0)), norm, 0)
    rows = raw.lifted(x, query=False)
    planes = np.hstack([fit_rotation(rows, seed) for seed in range(-(-bits // rows.shape[1]))])[:, :bits]
    codes = Codes(planes, norm, 0)
    own, asked = codes.encode(x, query=False), codes.encode(x[:FITTED_QUERIES], query=True)
    apart = []
    for i, code in enumerate(asked):
        scores = x @ x[i]
        scores[i] = -np.inf
        near = np.argsort(-scores)[: min(k, len(x) - 1)]
        apart.append(np.bitwise_count(own[near] ^ code).sum(1))
    radius = int(np.quantile(np.concatenate(apart), COVERED)) if len(x) > 1 else bits
    return Codes(planes, norm, radius)


class SubstringIndex:
    """For each substring and value, the rows with that value, as a bitmap."""

    def __init__(self, codes: np.ndarray):
        self.codes, (self.n, self.substrings) = codes, codes.shape
        self.words = np.ascontiguousarray(np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))).view(np.uint64)
        self.bitmaps = np.zeros((self.substrings, 256, -(-self.n // 8)), np.uint8)
        row = np.arange(self.n)
        for s in range(self.substrings):
            np.bitwise_or.at(self.bitmaps[s], (codes[:, s], row >> 3), np.uint8(128) >> (row & 7).astype(np.uint8))
        self.balls: dict[tuple[int, int, int], np.ndarray] = {}

    def ball(self, substring: int, value: int, radius: int) -> np.ndarray:
        """Rows whose substring differs from ``value`` in at most ``radius`` bits."""
        key = substring, value, radius
        if key not in self.balls:
            self.balls[key] = np.bitwise_or.reduce(self.bitmaps[substring][_NEAR[value] <= radius])
        return self.balls[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        With radius = substrings * share + rest, substrings up to ``rest`` are searched to ``share``
        and the others to one less: were all of them further off, the codes would differ in more.
        """
        share, rest = divmod(radius, self.substrings)
        reach = [share - (s > rest) for s in range(self.substrings)]
        balls = [self.ball(s, int(v), r) for s, (v, r) in enumerate(zip(code, reach)) if r >= 0]
        rows = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(balls), count=self.n))
        own = np.pad(code, (0, -len(code) % 8)).view(np.uint64)
        return rows[np.bitwise_count(self.words[rows] ^ own).sum(1) <= radius]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The best ``k`` of a block's rows within the radius; it widens for queries that find fewer."""
    found = []
    if len(queries) and len(rows):
        ids, x, q = rows["vec_id"].to_numpy(), matrix(rows["vector"], 0), matrix(queries["vector"], 0)
        index = SubstringIndex(codes.encode(x, query=False))
        bits = codes.planes.shape[1]
        for own, vector, code in zip(queries["vec_id"].to_numpy(), q, codes.encode(q, query=True)):
            radius = codes.radius
            near = index.within(code, radius)
            near = near[ids[near] != own]
            while len(near) < k and radius < bits:
                radius = min(bits, radius + bits // 16 + 1)
                near = index.within(code, radius)
                near = near[ids[near] != own]
            scores = (x[near] * vector).sum(1)
            kept = top_rows(scores, ids[near], k)
            found.append((own, ids[near][kept], scores[kept]))
    return as_frame(found, "float64")


def nearest(table: DataFrame, is_query: str, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query row's ``k`` nearest rows by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id``. Codes are fitted on at most :data:`FITTED_ROWS` rows;
    all rows are indexed. Some true neighbours may be missed, but a query gets ``k`` rows wherever
    there are as many of another id. Which rows take part is told at
    :func:`~cohortlab.llm.blocks.clean_vectors`.
    """
    spark = table.sparkSession
    rows = spark.read.parquet(write_side_table(spark, clean_vectors(table, vec_id, vector), "index-rows"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    norm = rows.agg(F.sqrt(F.max(squares)).alias("norm")).first()["norm"] or 0.0
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ROWS).select("vector").toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = fit_codes(matrix(sample, 0), norm, k)
    found = compare_blocks(rows, rows.filter(is_query), lambda q, r: search_block(q, r, codes, k), "query_id long, vec_id long, score double")
    return best(found, k)

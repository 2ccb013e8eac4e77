"""Whitening vectors: uncorrelated components of unit variance along the leading directions.

Sums and products of the integer vectors are added up exactly, so the covariance has no rounding
error however far the vectors lie from zero. Its eigenvectors are found in float32, which is fast,
and refined in extended precision by the iteration of Ogita and Aishima: a few matrix products tell
how far the vectors are from being orthogonal and from diagonalising the covariance, and correct
first the one and then the other, doubling the right digits each time. Directions whose eigenvalues lie too close together to be
told apart that way are separated by solving the small problem within their span, shifted by their
mean eigenvalue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.storage import write_side_table

#: Share of the total variance below which a direction counts as having none.
NO_VARIANCE = 1e-15


def integer_rows(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    """A column of equally long lists of integers as a matrix."""
    lists = batch.column(column)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def exact_products(y: np.ndarray) -> np.ndarray:
    """``y.T @ y`` of 64-bit integers as Python integers, without overflow or rounding.

    Numbers are cut into digits small enough for the products of a stretch of rows to be exact as doubles.
    """
    total = np.zeros((y.shape[1],) * 2, object)
    for begin in range(0, len(y), 1 << 16):
        digits, rest = [], y[begin : begin + (1 << 16)]
        while len(rest) and max(int(rest.max()), -int(rest.min())) >= 1 << 18:
            digits.append((rest & 0xFFFF).astype(float))
            rest = rest >> 16
        digits.append(rest.astype(float))
        for i, a in enumerate(digits):
            for j, b in enumerate(digits):
                total += (a.T @ b).astype(np.int64).astype(object) << 16 * (i + j)
    return total


def refined(a: np.ndarray, x: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of the symmetric ``a`` from approximate eigenvectors ``x``, in the precision of ``a``."""
    unit = np.eye(len(a), dtype=a.dtype)
    size = np.sqrt((a * a).sum())
    for _ in range(rounds):
        for _ in range(2):
            x = x + x @ (unit - x.T @ x) / 2
        seen = x.T @ a @ x
        values = np.diag(seen)
        mixed = seen - np.diag(values)
        if np.abs(mixed).max() <= 4 * len(a) * np.finfo(a.dtype).eps * size:
            break
        unsure = 2 * np.sqrt((mixed * mixed).sum())
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unsure
        x = x + x @ np.where(apart, mixed / np.where(apart, gap, 1), 0)
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for near in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > unsure) + 1):
            if len(near) > 1:
                x[:, near] = separated(a, x[:, near], values[near].mean())
    order = np.argsort(-values)
    return values[order], x[:, order]


def separated(a: np.ndarray, x: np.ndarray, shift: float) -> np.ndarray:
    """The span ``x`` of close eigenvectors, turned so that each one is an eigenvector within it."""
    within = x.T @ (a @ x - shift * x)
    within = (within + within.T) / 2
    size = np.abs(within).max()
    return x @ np.linalg.eigh((within / size).astype(float))[1].astype(a.dtype) if size else x


@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors, their whole-number ``centre`` and what their sums exceed n times the centre by (``excess``),
    unit ``axes`` (columns), their ``variances``, falling, and the ``total`` variance."""

    n: int
    centre: np.ndarray
    excess: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of integer vectors; NaN along directions without variance."""
        y = (x - self.centre) - np.array([float(e) / self.n for e in self.excess])
        spread = np.where(self.variances > NO_VARIANCE * self.total, self.variances, np.nan)
        return y @ self.axes / np.sqrt(spread)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Sum over dimensions of (n * x - S) ** 2 with S the sums of the fitted vectors, exactly."""
        y = x - self.centre
        most = self.n * int(np.abs(y).max(initial=0)) + max(map(abs, self.excess), default=0)
        if most**2 * max(1, x.shape[1]) < 2**63:
            return [Decimal(int(v)) for v in ((self.n * y - np.array(self.excess, np.int64)) ** 2).sum(1)]
        return [Decimal(v) for v in ((self.n * y.astype(object) - np.array(self.excess, object)) ** 2).sum(1)]


def whole_vectors(table: DataFrame, keep: list[str], vector: str, scale: float) -> DataFrame:
    """Columns ``keep`` and ``x``, the components times ``scale`` rounded down, of rows whose vector is complete and finite.

    Null and empty vectors and those with a null, NaN or infinite component are left out. Where lengths
    differ, the most common one counts (the smaller, if tied).
    """
    values = F.col("_vector")
    good = F.forall(values, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = table.select(*keep, F.col(vector).cast("array<double>").alias("_vector")).filter((F.size(values) > 0) & good)
    common = rows.groupBy(F.size(values).alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size(values) == (common["n"] if common else 0))
    return rows.select(*keep, F.transform(values, lambda c: F.floor(c * F.lit(float(scale))).cast("long")).alias("x"))


def summed(fitted: DataFrame, partial, dimensions: int) -> np.ndarray:
    """Exact sums over all rows of the matrices that ``partial`` makes of a batch of them, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                made = partial(integer_rows(batch))
                total = made if total is None else total + made
        if total is not None:
            rows = pa.array([[Decimal(int(v)) for v in row] for row in total], pa.list_(pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), rows], names=["i", "row"])

    parts = fitted.select("x").mapInArrow(run, "i int, row array<decimal(38,0)>")
    cells = parts.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").cast("decimal(38,0)").alias("v")).collect()
    result = np.zeros((max((c["i"] for c in cells), default=-1) + 1, dimensions), object)
    for c in cells:
        result[c["i"], c["j"]] = int(c["v"])
    return result


def fit_whitening(fitted: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of ``fitted`` (column ``x``); None if there are none. Only sums reach the driver."""
    first = fitted.first()
    if first is None:
        return None
    d = len(first["x"])
    n = fitted.count()
    sums = summed(fitted, lambda x: x.astype(object).sum(0)[None, :] if np.abs(x).max() >= 1 << 40 else x.sum(0)[None, :].astype(object), d)[0]
    centre = np.array([s // n for s in sums], np.int64)
    products = summed(fitted, lambda x: exact_products(x - centre), d)
    excess = [int(s - n * int(c)) for s, c in zip(sums, centre)]
    exact = n * products - np.outer(np.array(excess, object), np.array(excess, object))
    covariance = np.array([[np.longdouble(v) for v in row] for row in exact]) / np.longdouble(n) ** 2
    total = np.trace(covariance)
    scaled = covariance / total if total else covariance
    start = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.longdouble)
    values, axes = refined(scaled, start)
    return Whitening(n, centre, excess, axes[:, :components].astype(float), (values[:components] * total).astype(float), float(total))


def identity_error(fitted: DataFrame, model: Whitening) -> float | None:
    """Largest difference between the covariance of the whitened ``fitted`` rows and the identity; None without variance."""
    live = np.flatnonzero(model.variances > NO_VARIANCE * model.total)
    if not len(live):
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                z = model.project(integer_rows(batch))[:, live]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in z.T], names=[f"z{i}" for i in range(len(live))])

    z = fitted.select("x").mapInArrow(run, ", ".join(f"z{i} double" for i in range(len(live))))
    pairs = [(i, j) for i in range(len(live)) for j in range(i + 1)]
    row = z.agg(*[F.covar_pop(f"z{i}", f"z{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(row[f"c{i}_{j}"] - (i == j)) for i, j in pairs)


def whiten(table: DataFrame, components: int = 4, scale: float = 256, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per complete vector and component: ``vec_id``, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    The whitening is fitted on every different vector once; repeated rows don't weigh more but all get
    their result, rows without an id too. A component without variance has a null ``whitened`` and
    explains 0. ``deviation`` (decimal) is the exact squared distance from the mean, times n squared.
    Which rows take part is told at :func:`whole_vectors`; scaled components must stay below 2 ** 62,
    sums of their products within 38 digits.
    """
    spark = table.sparkSession
    rows = whole_vectors(table, [vec_id], vector, scale)
    fitted = spark.read.parquet(write_side_table(spark, rows.select("x").distinct(), "fitted-vectors"))
    model = fit_whitening(fitted, components)
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(fitted, model)
    shown = len(model.variances)
    explained = np.where(model.variances > NO_VARIANCE * model.total, model.variances, 0) / (model.total or 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, m = integer_rows(batch, 1), len(batch) * shown
            z = model.project(x).ravel()
            each = np.repeat(np.arange(len(batch)), shown)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(m, model.n)),
                    pa.array(model.deviations(x), pa.decimal128(38, 0)).take(pa.array(each)),
                    pa.array(z, mask=np.isnan(z)),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array([error] * m, pa.float64()),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select(F.col(vec_id).cast("long").alias("vec_id"), "x").mapInArrow(run, schema)

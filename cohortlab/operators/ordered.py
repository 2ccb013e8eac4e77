"""Exact running totals and positions over an ordered key, without a one-task window.

A window partitioned only by a few group keys (a class, a site) puts all of a group's rows into
one task. Instead, each group's key range is cut into ordered buckets; the window runs inside
each (group, bucket), and the totals of earlier buckets are added from a small per-bucket table
whose size is bounded by the bucket count, not by the data. Rows with equal keys always share a
bucket, so ties are never split across buckets. Buckets only balance the work and never change
results.

Two bucketings are offered: a fixed grid over the unit interval for probabilities (no extra pass
over the data), and quantile bounds from ``percentile_approx`` for keys of any range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Grid buckets for keys in [0, 1]: fine enough that no bucket holds a large share of a group
# unless its rows share almost the same score, and small enough that the per-bucket offsets of a
# group fit one task.
UNIT_BUCKETS = 1 << 14
#: Rows of a quantile bucket, about; there are as many buckets as the largest group needs.
QUANTILE_ROWS = 100_000


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns.

    The right side here is always a per-group summary; adaptive execution broadcasts it when its
    measured size is under the broadcast threshold and uses a sort-merge join otherwise.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def unit_bucket(key: Column, descending: bool = False, n_buckets: int = UNIT_BUCKETS) -> Column:
    """Order-preserving bucket of a key in [0, 1]; values outside are clamped, which keeps the
    order (only balance suffers)."""
    k = key.cast("double")
    b = F.floor(k * n_buckets)
    b = F.least(F.greatest(b, F.lit(0)), F.lit(n_buckets - 1))
    return (F.lit(n_buckets - 1) - b) if descending else b


def bounds_below(bounds: str, key: str, most: int) -> Column:
    """How many entries of the ascending array ``bounds``, which holds up to ``most``, lie below ``key``: a binary search."""
    steps = [1 << i for i in reversed(range(most.bit_length()))]

    def forward(found: Column, step: Column) -> Column:
        return F.when(F.try_element_at(bounds, found + step) < F.col(key), found + step).otherwise(found)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), forward)


def quantile_bucket(df: DataFrame, group: Sequence[str], sort_key: str, rows: int = QUANTILE_ROWS) -> DataFrame:
    """Add ``_bucket`` from approximate quantiles of ``sort_key`` within each group, so that a bucket
    holds about ``rows`` rows. Only the size of the largest group reaches the driver."""
    largest = df.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    buckets = math.ceil(largest / rows)
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group).agg(F.percentile_approx(sort_key, qs, max(1000, 10 * buckets)).alias("_bounds"))
    b = join_on(df, bounds, list(group))
    return b.withColumn("_bucket", bounds_below("_bounds", sort_key, len(qs))).drop("_bounds")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    key: Column,
    values: dict[str, Column],
    *,
    descending: bool = False,
    tie_break: Sequence[Column] = (),
    inclusive: bool = True,
    bucket: Column | str = "quantile",
) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that value over the rows ordered before
    the current row within ``by`` (and the current row too when ``inclusive``).

    Ordering is ``key`` (descending when asked), then ``tie_break``. Rows equal on the whole
    ordering are counted one by one, so pass a unique ``tie_break`` when positions matter, or
    aggregate equal keys first when ties must be merged. ``bucket`` is 'quantile', or a column
    that is non-decreasing in the sort order (such as :func:`unit_bucket`).
    """
    by = list(by)
    group = by or ["_grp"]
    keyed = df if by else df.withColumn("_grp", F.lit(0))
    keyed = keyed.withColumn("_key", (-key.cast("double")) if descending else key.cast("double"))
    for name, v in values.items():
        keyed = keyed.withColumn(f"_v_{name}", v)
    if isinstance(bucket, str):
        b = quantile_bucket(keyed, group, "_key")
    else:
        b = keyed.withColumn("_bucket", bucket)

    frame_end = Window.currentRow if inclusive else -1
    w = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(F.col("_key"), *tie_break)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    for name in values:
        b = b.withColumn(f"_local_{name}", F.coalesce(F.sum(f"_v_{name}").over(w), F.lit(0)))

    offsets = bucket_offsets(
        b.groupBy(*group, "_bucket").agg(*[F.sum(f"_v_{n}").alias(n) for n in values]), group, list(values)
    )
    out = join_on(b, offsets.select(*group, "_bucket", *[F.col(n).alias(f"_off_{n}") for n in values]), group + ["_bucket"])
    for name in values:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.coalesce(F.col(f"_off_{name}"), F.lit(0)))
    drop = ["_key", "_bucket"] + [f"_{p}_{n}" for n in values for p in ("v", "local", "off")]
    if not by:
        drop.append("_grp")
    return out.drop(*drop)


def bucket_offsets(totals: DataFrame, group: Sequence[str], names: Sequence[str]) -> DataFrame:
    """For a per-(group, ``_bucket``) table of totals, replace each total by the sum over the
    group's earlier buckets. The table is bounded by the bucket count per group."""
    wb = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(*group, "_bucket", *[F.coalesce(F.sum(n).over(wb), F.lit(0)).alias(n) for n in names])


def positions(
    df: DataFrame,
    by: Sequence[str],
    key: Column,
    tie_break: Sequence[Column],
    *,
    descending: bool = False,
    name: str = "position",
    bucket: Column | str = "quantile",
) -> DataFrame:
    """1-based position of each row within ``by`` under (key, tie_break) order; consecutive and
    independent of partitioning when the tie-break is unique."""
    return running_totals(
        df, by, key, {name: F.lit(1).cast("long")}, descending=descending, tie_break=tie_break, bucket=bucket
    )

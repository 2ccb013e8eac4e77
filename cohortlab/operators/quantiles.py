"""Exact percentiles per group without holding a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation buffer; this
version counts each distinct value (a partial aggregate), numbers the values with bucketed
running totals, and picks the order statistics around each requested rank. The result equals
linear interpolation between order statistics (numpy's default):
``q(p) = v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])`` with ``h = p * (n - 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ordered import join_on, running_totals


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: dict[str, float],
) -> DataFrame:
    """(by, n, one column per entry of ``probs``) over the non-null values of ``value``.

    Groups without a value are absent; left-join the result to keep them.
    """
    by = list(by)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_totals(counts, by, F.col(value), {"_end": F.col("_c")})
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    ranked = join_on(ranked, sizes, by)
    start = F.col("_end") - F.col("_c")
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        aggs.append(F.max(F.when((start <= lo) & (lo < F.col("_end")), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((start <= hi) & (hi < F.col("_end")), F.col(value))).alias(f"_hi_{name}"))
    picked = ranked.groupBy(*by).agg(*aggs)
    out = [*by, F.col("n").cast("long").alias("n")]
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("n") - 1)
        frac = h - F.floor(h)
        out.append((F.col(f"_lo_{name}") + frac * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name))
    return picked.select(*out)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_features(df: DataFrame, ids: Sequence[str], features: Sequence[str], value: str = "value") -> DataFrame:
    """Long form (ids..., feature, value) with one row per input row and feature; nulls kept."""
    return df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        list(ids), list(features), "feature", value
    )


def moments(long: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Count, mean, sample SD, min, max and bias-corrected skewness and kurtosis per group.

    Spark's ``skewness`` and ``kurtosis`` are the population g1 and excess g2; the corrections
    ``g1 * sqrt(n(n-1)) / (n-2)`` and ``((n+1) g2 + 6)(n-1) / ((n-2)(n-3))`` give the sample
    statistics. Both are null below 3 (4) values or with zero variance.
    """
    v = F.col(value)
    agg = long.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.var_pop(v).alias("_var"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
    )
    n = F.col("n").cast("double")
    var_ok = F.col("_var") > 0
    skew = F.when((F.col("n") >= 3) & var_ok, F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((F.col("n") >= 4) & var_ok, ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return agg.select(
        *by, "n", "rows", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min", "max",
        skew.alias("skew"), kurt.alias("kurtosis"),
    )


def pct_diff(obs: Column, ref: Column) -> Column:
    """100 * (obs - ref) / ref; with a zero reference 0 when obs is 0, else +/-Infinity by the
    sign of obs; null when obs is null."""
    return (
        F.when(obs.isNull() | ref.isNull(), F.lit(None).cast("double"))
        .when(ref != 0, (obs - ref) * 100.0 / ref)
        .when(obs == 0, F.lit(0.0))
        .when(obs > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )

"""Feature preparation fitted on one table and applied to another: median imputation, standard
and robust scaling, and the one-way ANOVA F statistic.

Fitting is a distributed aggregate over the long (feature, value) form; the fitted parameters
are one or two numbers per feature (model-sized), read once and applied as literals, so applying
a fitted step is a projection with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import finite, monocyte_percent
from cohortlab.operators.quantiles import exact_percentiles, unpivot_features


def with_model_features(df: DataFrame, features: Sequence[str] = spec.MODEL10) -> DataFrame:
    """Features as finite doubles (NaN and infinity as null), Monocytes_percent derived."""
    cols = []
    for f in features:
        cols.append((monocyte_percent() if f == "Monocytes_percent" and f not in df.columns else finite(f)).alias(f))
    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, *cols)


@dataclass(frozen=True)
class Fitted:
    """Per-feature parameters of a fitted step."""

    center: dict[str, float | None]
    scale: dict[str, float | None]


def fit_medians(df: DataFrame, features: Sequence[str] = spec.MODEL10) -> dict[str, float | None]:
    """Exact median of each feature's finite values (mean of the two middle values for even counts)."""
    long = unpivot_features(with_model_features(df, features), [], features)
    rows = exact_percentiles(long, ["feature"], "value", {"median": 0.5}).collect()
    got = {r["feature"]: r["median"] for r in rows}
    return {f: got.get(f) for f in features}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Null features replaced by the fitted medians (a feature without a median stays null)."""
    return df.select(
        *[c for c in df.columns if c not in medians],
        *[(F.coalesce(F.col(f), F.lit(m)) if m is not None else F.col(f)).alias(f) for f, m in medians.items()],
    )


def fit_standard(filled: DataFrame, features: Sequence[str] = spec.MODEL10) -> Fitted:
    """Mean and population SD per feature; an SD of 0 (or missing) counts as 1."""
    row = filled.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    center = {f: row[f"m_{f}"] for f in features}
    scale = {f: (row[f"s_{f}"] if row[f"s_{f}"] else 1.0) for f in features}
    return Fitted(center, scale)


def fit_robust(df: DataFrame, features: Sequence[str]) -> Fitted:
    """Median and interquartile range per feature (exact); an IQR of 0 counts as 1."""
    long = unpivot_features(df, [], features)
    rows = exact_percentiles(long, ["feature"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()
    got = {r["feature"]: r for r in rows}
    center = {f: (got[f]["median"] if f in got else None) for f in features}
    scale = {}
    for f in features:
        iqr = (got[f]["q3"] - got[f]["q1"]) if f in got else None
        scale[f] = iqr if iqr else 1.0
    return Fitted(center, scale)


def transform(df: DataFrame, fitted: Fitted) -> DataFrame:
    """(x - center) / scale per fitted feature."""
    def z(f: str) -> Column:
        c = fitted.center[f]
        return ((F.col(f) - F.lit(c)) / F.lit(fitted.scale[f])) if c is not None else F.lit(None).cast("double")

    return df.select(*[c for c in df.columns if c not in fitted.center], *[z(f).alias(f) for f in fitted.center])


def anova_f(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """One-way ANOVA F per feature across the classes in ``label``:
    (SSB / (K - 1)) / (SSW / (N - K)) from per-class counts, means and variances (one aggregate)."""
    long = unpivot_features(df, [label], features).filter(F.col("value").isNotNull())
    per = long.groupBy("feature", label).agg(
        F.count("value").alias("n"), F.avg("value").alias("m"), F.var_pop("value").alias("v")
    )
    tot = per.groupBy("feature").agg(
        F.sum("n").alias("_N"), F.count(F.lit(1)).alias("_K"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("grand"),
    )
    j = per.join(tot, "feature")
    agg = j.groupBy("feature").agg(
        F.first("_N").alias("_N"), F.first("_K").alias("_K"),
        F.sum(F.col("n") * F.pow(F.col("m") - F.col("grand"), 2)).alias("ssb"),
        F.sum(F.col("n") * F.col("v")).alias("ssw"),
    )
    f = F.when((F.col("_K") > 1) & (F.col("_N") > F.col("_K")) & (F.col("ssw") > 0),
               (F.col("ssb") / (F.col("_K") - 1)) / (F.col("ssw") / (F.col("_N") - F.col("_K"))))
    return agg.select("feature", F.col("_N").alias("n"), F.col("_K").cast("int").alias("groups"), f.alias("f_stat"))

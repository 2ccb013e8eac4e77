"""Feature analysis over scored samples: median imputation, standard and robust scaling, ANOVA
feature ranking and principal components.

Covariances are one distributed aggregate (``covar_samp`` per feature pair); only the d x d
matrix (d = 10 or 9) reaches the driver for the eigendecomposition, and the loadings go back as
literals in a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import distinct_rows, finite
from cohortlab.operators import preprocess as pp
from cohortlab.operators.quantiles import unpivot_features

RAW10 = tuple(f for f in spec.MODEL10 if f != "Monocytes_percent")


def model_rows(df: DataFrame, key: str, extra: Sequence[str] = ()) -> DataFrame:
    """Rows once with the MODEL10 features as finite doubles (Monocytes_percent derived)."""
    cols = [key, *extra, *RAW10, "WBC_G_L"]
    return pp.with_model_features(distinct_rows(df, key, cols)).drop("WBC_G_L")


def impute_median(scored: DataFrame, batch: DataFrame) -> DataFrame:
    medians = pp.fit_medians(model_rows(scored, "sample_id"))
    return pp.impute(model_rows(batch, "submission_id"), medians).select("submission_id", *spec.MODEL10)


def _long(df: DataFrame, key: str, value: str) -> DataFrame:
    return unpivot_features(df, [key], list(spec.MODEL10), value)


def scale_standard(scored: DataFrame, batch: DataFrame) -> DataFrame:
    fit_rows = model_rows(scored, "sample_id")
    medians = pp.fit_medians(fit_rows)
    fitted = pp.fit_standard(pp.impute(fit_rows, medians))
    z = pp.transform(pp.impute(model_rows(batch, "submission_id"), medians), fitted)
    return _long(z.select("submission_id", *spec.MODEL10), "submission_id", "z")


def robust_scaled(scored: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    rows = model_rows(scored, "sample_id", extra)
    filled = pp.impute(rows, pp.fit_medians(rows))
    return pp.transform(filled, pp.fit_robust(filled, spec.MODEL10))


def scale_robust(scored: DataFrame) -> DataFrame:
    return _long(robust_scaled(scored).select("sample_id", *spec.MODEL10), "sample_id", "scaled")


def anova_select(scored: DataFrame, k: int | None = None) -> DataFrame:
    rows = model_rows(scored.filter(F.col("label").isNotNull()), "sample_id", ["label"])
    filled = pp.impute(rows, pp.fit_medians(rows))
    f = pp.anova_f(filled, "label", spec.MODEL10)
    w = Window.orderBy(F.col("f_stat").desc_nulls_last(), F.col("feature"))
    out = f.select("feature", "f_stat", F.row_number().over(w).cast("int").alias("rank"))
    return out if k is None else out.filter(F.col("rank") <= k)


def covariance(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sample covariance of every feature pair (and counts) per group, as one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(features):
        aggs.append(F.avg(a).alias(f"mean_{a}"))
        for b in features[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov_{a}__{b}"))
    return df.groupBy(*by).agg(*aggs)


def _components(row, features: Sequence[str], n_comp: int = 2) -> tuple[np.ndarray, np.ndarray]:
    d = len(features)
    c = np.zeros((d, d))
    for i, a in enumerate(features):
        for j in range(i, d):
            v = row[f"cov_{a}__{features[j]}"] or 0.0
            c[i, j] = c[j, i] = v
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    total = vals.sum()
    return vecs[:, :n_comp], (vals[:n_comp] / total if total > 0 else np.full(n_comp, np.nan))


def pca_project(scored: DataFrame) -> DataFrame:
    """Coordinates on the two leading components of the median-filled, robust-scaled features."""
    return on_two_components(robust_scaled(scored.filter(F.col("label").isNotNull()), ["label"]), ["sample_id", "label"], spec.MODEL10)


def on_two_components(rows: DataFrame, keep: Sequence[str], features: Sequence[str]) -> DataFrame:
    """``keep`` with each row's coordinates on the two leading components of ``features`` and their explained shares."""
    feats = list(features)
    row = covariance(rows, feats).first()
    vecs, explained = _components(row, feats)
    centred = {f: F.col(f) - F.lit(row[f"mean_{f}"]) for f in feats}
    pcs = [sum((centred[f] * F.lit(float(vecs[i, k])) for i, f in enumerate(feats)), F.lit(0.0)) for k in range(2)]
    return rows.select(
        *keep, pcs[0].alias("pc1"), pcs[1].alias("pc2"),
        F.lit(float(explained[0])).alias("explained1"), F.lit(float(explained[1])).alias("explained2"),
    )


def pca_by_class(scored: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per label, unscaled PCA of the nine labs on complete rows: loadings and explained share."""
    feats = list(spec.LAB9)
    df = distinct_rows(scored.filter(F.col("label").isNotNull()), "sample_id", ["label", *feats])
    df = df.select("label", *[finite(f).alias(f) for f in feats]).na.drop(subset=feats)
    rows = covariance(df, feats, ["label"]).filter(F.col("_n") >= min_rows).collect()
    out = []
    for r in rows:
        vecs, explained = _components(r, feats)
        for k in range(2):
            for i, f in enumerate(feats):
                out.append((r["label"], k + 1, f, float(vecs[i, k]), float(explained[k])))
    spark = scored.sparkSession
    return spark.createDataFrame(out, "label string, component int, feature string, loading double, explained double")

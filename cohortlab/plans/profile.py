"""Descriptive statistics, missing-value profiles and drift against reference statistics.

Features are unpivoted into a long (group, feature, value) table so that every feature and
group is one key of a single aggregate. Quartiles and medians are exact and distributed
(:func:`cohortlab.operators.quantiles.exact_percentiles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import finite, missing_count, monocyte_percent
from cohortlab.operators.ordered import join_on
from cohortlab.operators.quantiles import QUARTILES, exact_percentiles, moments, pct_diff, unpivot_features
from cohortlab.plans.prepared import clean_scored

DRIFT_FEATURES = tuple(dict.fromkeys(spec.MODEL10 + ("age",) + spec.LAB9))


def _stats(long: DataFrame, by: Sequence[str], probs: dict[str, float] = QUARTILES) -> DataFrame:
    """Moments plus exact percentiles per group; groups with no values keep null percentiles."""
    m = moments(long, by)
    q = exact_percentiles(long, by, "value", probs).drop("n")
    return join_on(m, q, list(by))


def describe_features(scored: DataFrame, features: Sequence[str] = spec.DESCRIBE_FEATURES) -> DataFrame:
    df = clean_scored(scored, ["label", *features])
    df = df.withColumn("group", F.explode(F.array(F.col("label"), F.lit("all")))).filter(F.col("group").isNotNull())
    s = _stats(unpivot_features(df, ["group"], features), ["group", "feature"])
    return s.select("group", "feature", F.col("n").alias("count"), "mean", "sd", "min", "q1", "median", "q3", "max")


def feature_moments(scored: DataFrame, features: Sequence[str] = spec.DESCRIBE_FEATURES) -> DataFrame:
    df = clean_scored(scored, ["site", *features])
    s = _stats(unpivot_features(df, ["site"], features), ["site", "feature"], {"median": 0.5})
    return s.select(
        "site", "feature", "n", "mean", "sd", "median", "skew", "kurtosis",
        ((F.col("rows") - F.col("n")) / F.col("rows")).alias("missing_share"),
    )


PROFILE_DOUBLES = ("age",) + spec.LAB9 + ("neutrophils_per_ul", "neutrophil_ratio") + tuple(
    f"{p}{c}" for p in ("p_", "p_base_") for c in spec.CLASSES
)
PROFILE_TEXT = ("sex", "label")


def missing_profile(scored: DataFrame, doubles: Sequence[str] = PROFILE_DOUBLES, text: Sequence[str] = PROFILE_TEXT) -> DataFrame:
    """Null and non-finite counts per column, for 'all' and each label: one wide aggregate
    (partial counts per task), stacked into rows afterwards."""
    from cohortlab.functions.columns import distinct_rows

    df = distinct_rows(scored, "sample_id", [*doubles, *[t for t in text if t != "label"], "label"])
    df = df.withColumn("group", F.explode(F.array(F.col("label"), F.lit("all")))).filter(F.col("group").isNotNull())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in doubles:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.count_if(F.isnan(c) | (F.abs(c) == float("inf"))).alias(f"f_{c}")]
    for c in text:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n_{c}"), F.lit(0).cast("long").alias(f"f_{c}")]
    wide = df.groupBy("group").agg(*aggs)
    cols = [*doubles, *text]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("nulls"), F.col(f"f_{c}").alias("non_finite")) for c in cols])
    )
    return wide.select("group", "rows", stacked.alias("_s")).select(
        "group", "_s.column", "rows", "_s.nulls", "_s.non_finite",
        ((F.col("_s.nulls") + F.col("_s.non_finite")) * 100.0 / F.col("rows")).alias("missing_pct"),
    )


POOLED = "__pooled__"


def site_vs_pooled(scored: DataFrame, features: Sequence[str] = spec.DESCRIBE_FEATURES) -> DataFrame:
    df = clean_scored(scored, ["site", *features])
    df = df.withColumn("site", F.explode(F.array(F.col("site"), F.lit(POOLED))))
    s = _stats(unpivot_features(df, ["site"], features), ["site", "feature"], {"median": 0.5})
    site = s.filter(F.col("site") != POOLED).select("site", "feature", F.col("mean").alias("site_mean"), F.col("median").alias("site_median"))
    pooled = s.filter(F.col("site") == POOLED).select("feature", F.col("mean").alias("pooled_mean"), F.col("median").alias("pooled_median"))
    out = join_on(site, pooled, ["feature"])

    def diff(a, b):
        return F.when((F.col(b) != 0) & F.col(a).isNotNull(), (F.col(a) - F.col(b)) * 100.0 / F.col(b))

    return out.select(
        "site", "feature", "site_mean", "site_median", "pooled_mean", "pooled_median",
        diff("site_mean", "pooled_mean").alias("mean_diff_pct"), diff("site_median", "pooled_median").alias("median_diff_pct"),
    )


def _drift_long(scored: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Long (ids, class, feature, value) over the drift features, with Monocytes_percent derived."""
    raw = [f for f in DRIFT_FEATURES if f != "Monocytes_percent"]
    df = clean_scored(scored, ["site", "label", *raw]).filter(F.col("label").isNotNull())
    df = df.withColumn("Monocytes_percent", monocyte_percent()).withColumnRenamed("label", "class")
    return unpivot_features(df, [*ids, "class"], DRIFT_FEATURES)


def class_drift(scored: DataFrame, reference: DataFrame) -> DataFrame:
    """Observed statistics per (class, feature) of the reference table, and their percent
    difference from the reference values. The reference table picks the features (a broadcast
    semi join), so no feature list is fixed here."""
    ref = reference.select("class", "feature", F.col("mean").alias("ref_mean"), F.col("sd").alias("ref_sd"), F.col("median").alias("ref_median"))
    long = _drift_long(scored, []).join(ref.select("class", "feature"), ["class", "feature"], "left_semi")
    s = _stats(long, ["class", "feature"])
    out = join_on(ref, s, ["class", "feature"])
    return out.select(
        "class", "feature", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "mean", "sd", "median", "q1", "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        pct_diff(F.col("mean"), F.col("ref_mean")).alias("mean_diff_pct"),
        pct_diff(F.col("sd"), F.col("ref_sd")).alias("sd_diff_pct"),
        pct_diff(F.col("median"), F.col("ref_median")).alias("median_diff_pct"),
    )


def site_drift(scored: DataFrame, reference: DataFrame, min_rows: int = spec.MIN_DRIFT_ROWS) -> DataFrame:
    """As :func:`class_drift` per (site, class, feature), for (site, class) groups of at least
    ``min_rows`` rows (rows with a null feature count)."""
    ref = reference.select("class", "feature", F.col("mean").alias("ref_mean"), F.col("sd").alias("ref_sd"), F.col("median").alias("ref_median"))
    long = _drift_long(scored, ["site"]).join(ref.select("class", "feature"), ["class", "feature"], "left_semi")
    s = _stats(long, ["site", "class", "feature"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).filter(F.col("rows") >= min_rows)
    out = s.join(ref, ["class", "feature"])
    return out.select(
        "site", "class", "feature", F.col("rows").cast("long").alias("rows"), "n", "mean", "sd", "median",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        pct_diff(F.col("mean"), F.col("ref_mean")).alias("mean_diff_pct"),
        pct_diff(F.col("median"), F.col("ref_median")).alias("median_diff_pct"),
        "ref_sd",
    )


def drift_alerts(scored: DataFrame, reference: DataFrame) -> DataFrame:
    ref_sd = reference.select("class", "feature", F.col("sd").alias("ref_sd"))
    pooled = join_on(class_drift(scored, reference), ref_sd, ["class", "feature"]).select(
        F.lit("all").alias("site"), "class", "feature", "mean_diff_pct", "sd", "ref_sd"
    )
    per_site = site_drift(scored, reference).select("site", "class", "feature", "mean_diff_pct", "sd", "ref_sd")
    both = pooled.unionByName(per_site)
    d = F.col("mean_diff_pct")
    mean_alert = F.coalesce(~F.isnan(d) & (F.abs(d) != float("inf")) & (F.abs(d) > 50), F.lit(False))
    sd_alert = F.coalesce(F.col("sd") > 2 * F.col("ref_sd"), F.lit(False))
    return both.select("*", mean_alert.alias("mean_alert"), sd_alert.alias("sd_alert")).filter(F.col("mean_alert") | F.col("sd_alert"))


def box_stats(scored: DataFrame, features: Sequence[str] = spec.DESCRIBE_FEATURES) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outside counts per (label, sex, feature); sex 'all' pools
    both sexes and a null sex shows as 'unknown'."""
    df = clean_scored(scored, ["label", "sex", *features]).filter(F.col("label").isNotNull())
    df = df.withColumn("sex", F.explode(F.array(F.coalesce(F.col("sex"), F.lit("unknown")), F.lit("all"))))
    long = unpivot_features(df, ["label", "sex"], features).filter(F.col("value").isNotNull())
    keys = ["label", "sex", "feature"]
    q = exact_percentiles(long, keys, "value", QUARTILES)
    fences = q.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    v = F.col("value")
    w = join_on(long, fences, keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_outside"),
    )
    return join_on(q, w, keys).select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outside")


GRID_POINTS = 200


def feature_density(scored: DataFrame, features: Sequence[str] = spec.LAB9, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per (label, feature) on a grid of ``points`` from the feature's
    pooled minimum to maximum, bandwidth sd * n^(-1/5).

    Values are first counted per distinct value, so the grid is evaluated once per distinct value
    and weighted, then summed per grid point with partial aggregation.
    """
    df = clean_scored(scored, ["label", *features]).filter(F.col("label").isNotNull())
    long = unpivot_features(df, ["label"], features).filter(F.col("value").isNotNull())
    m = moments(long, ["label", "feature"]).filter((F.col("n") >= 2) & (F.col("sd") > 0)).select(
        "label", "feature", "n", (F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).alias("h")
    )
    rng = long.groupBy("feature").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    counts = long.groupBy("label", "feature", "value").agg(F.count(F.lit(1)).alias("_c"))
    grid = join_on(join_on(counts, m, ["label", "feature"], "inner"), rng, ["feature"])
    grid = grid.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("_min") + F.col("point") * (F.col("_max") - F.col("_min")) / float(points - 1)
    z = (x - F.col("value")) / F.col("h")
    kern = F.exp(-z * z / 2.0) / (F.col("h") * float((2 * 3.141592653589793) ** 0.5))
    dens = grid.groupBy("label", "feature", "point").agg(
        F.first(x).alias("x"), (F.sum(F.col("_c") * kern) / F.first("n")).alias("density")
    )
    return dens.select("label", "feature", F.col("point").cast("int"), "x", "density")


def cohort_flow(scored: DataFrame, adult_age: float = spec.ADULT_AGE) -> DataFrame:
    """Study flow: counts by sex, age group and class, at the start and after the
    missing-value exclusion (at most 2 missing of the model features plus sex and label)."""
    raw = [f for f in spec.MODEL10 if f != "Monocytes_percent"] + ["WBC_G_L"]
    df = clean_scored(scored, ["sex", "label", *raw]).withColumn("Monocytes_percent", monocyte_percent())
    missing = missing_count(spec.MODEL10) + F.col("sex").isNull().cast("int") + F.col("label").isNull().cast("int")
    age = finite("age")
    df = df.select(
        F.coalesce(F.col("sex"), F.lit("unknown")).alias("sex"),
        F.when(age < adult_age, "child").when(age >= adult_age, "adult").otherwise("unknown").alias("age_group"),
        F.coalesce(F.col("label"), F.lit("unknown")).alias("label"),
        (missing <= 2).alias("_kept"),
    )
    df = df.withColumn("stage", F.explode(F.when(F.col("_kept"), F.array(F.lit("start"), F.lit("after_missing"))).otherwise(F.array(F.lit("start")))))
    dims = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("sex", "age_group", "label")],
        F.struct(F.lit("total").alias("dimension"), F.lit("all").alias("value")),
    )
    counts = df.select("stage", F.explode(dims).alias("_d")).groupBy("stage", "_d.dimension", "_d.value").agg(F.count(F.lit(1)).alias("n"))
    return _with_total(counts)


def _with_total(counts: DataFrame) -> DataFrame:
    total = counts.filter((F.col("stage") == "start") & (F.col("dimension") == "total")).select(
        F.lit(1).alias("_k"), F.col("n").alias("_total")
    )
    out = join_on(counts.withColumn("_k", F.lit(1)), total, ["_k"])
    return out.select("stage", "dimension", "value", "n", (F.col("n") * 100.0 / F.col("_total")).alias("pct"))


def demographics(scored: DataFrame) -> DataFrame:
    df = clean_scored(scored, ["site", "sex", "age"])
    df = df.withColumn("site", F.explode(F.array(F.col("site"), F.lit("all"))))
    df = df.withColumn("sex", F.explode(F.array(F.coalesce(F.col("sex"), F.lit("unknown")), F.lit("all"))))
    long = df.select("site", "sex", F.lit("age").alias("feature"), F.col("age").alias("value"))
    s = _stats(long, ["site", "sex"], {"median": 0.5})
    site_rows = s.filter(F.col("sex") == "all").select("site", F.col("rows").alias("_site_rows"))
    out = join_on(s, site_rows, ["site"])
    return out.select(
        "site", "sex", F.col("rows").cast("long").alias("n"), (F.col("rows") * 100.0 / F.col("_site_rows")).alias("pct"),
        F.col("mean").alias("age_mean"), F.col("sd").alias("age_sd"), F.col("median").alias("age_median"),
        F.col("min").alias("age_min"), F.col("max").alias("age_max"),
    )


def characteristics_table(scored: DataFrame, reference: DataFrame) -> DataFrame:
    """Feature x class table of reference and observed 'mean (SD)', 'median [q1-q3]' and
    'missing n (p%)' text, with the observed mean and SD as numbers."""
    from cohortlab.functions.formatting import fixed, mean_sd

    drift = class_drift(scored, reference)
    ref = reference.select("class", "feature", F.col("mean").alias("ref_mean"), F.col("sd").alias("ref_sd"))
    long = _drift_long(scored, [])
    miss = long.groupBy("class", "feature").agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("value").isNull()).alias("_miss"))
    t = join_on(join_on(drift, ref, ["class", "feature"]), miss, ["class", "feature"])
    median_iqr = F.when(
        F.col("median").isNull(), F.lit("-")
    ).otherwise(F.concat(fixed(F.col("median"), 2), F.lit(" ["), fixed(F.col("q1"), 2), F.lit("-"), fixed(F.col("q3"), 2), F.lit("]")))
    pct = F.when(F.col("_rows") > 0, F.col("_miss") * 100.0 / F.col("_rows"))
    missing = F.when(F.col("_rows").isNull(), F.lit("-")).otherwise(
        F.concat(F.col("_miss").cast("string"), F.lit(" ("), fixed(pct, 1), F.lit("%)"))
    )
    return t.select(
        "feature", "class", mean_sd(F.col("ref_mean"), F.col("ref_sd")).alias("reference"),
        mean_sd(F.col("mean"), F.col("sd")).alias("observed"), median_iqr.alias("median_iqr"), missing.alias("missing"),
        "mean", "sd",
    )


def site_comparison_table(scored: DataFrame, reference: DataFrame, cls: str = "AML", min_rows: int = spec.MIN_DRIFT_ROWS) -> DataFrame:
    """For one class: 'mean (SD)' of each model feature per site, for all sites combined and
    from the reference; '-' for sites under ``min_rows`` rows of the class."""
    from cohortlab.functions.formatting import mean_sd

    sites = scored.select("site").distinct()
    long = _drift_long(scored.filter(F.col("label") == cls), ["site"]).drop("class")
    long = long.filter(F.col("feature").isin(*spec.MODEL10))
    both = long.withColumn("site", F.explode(F.array(F.col("site"), F.lit("Combined"))))
    m = moments(both, ["site", "feature"])
    grid = sites.unionByName(sites.sparkSession.createDataFrame([("Combined",)], "site string")).select(
        "site", F.explode(F.array(*[F.lit(f) for f in spec.MODEL10])).alias("feature")
    )
    g = join_on(grid, m, ["site", "feature"])
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    ok = (rows >= min_rows) & (F.col("n") > 0)
    obs = g.select(
        "feature", F.col("site").alias("column"), rows.alias("rows"),
        F.when(ok, mean_sd(F.col("mean"), F.col("sd"))).otherwise(F.lit("-")).alias("value"),
    )
    ref = reference.filter((F.col("class") == cls) & F.col("feature").isin(*spec.MODEL10)).select(
        "feature", F.lit("Reference").alias("column"), F.lit(None).cast("long").alias("rows"),
        mean_sd(F.col("mean"), F.col("sd")).alias("value"),
    )
    return obs.unionByName(ref)

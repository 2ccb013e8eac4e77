"""The evaluation grid: classifier metrics per age cohort, confidence cutoff and class.

Cohort, cutoff and class are grouping keys of one plan, not loops: the cutoff sets are made by
exploding each row into the sets it belongs to, and every metric is a grouped aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import finite
from cohortlab.operators.filters import cohort_eval, cutoff_top_class, keep_cohorts, keep_groups, prune_missing, with_prediction
from cohortlab.operators.bootstrap import count_scores, replicate_counts
from cohortlab.operators import trees
from cohortlab.operators.metrics import one_vs_rest_long, ovr_metrics, rate_columns
from cohortlab.plans.prepared import EVAL_COLUMNS, clean_scored, with_all_group

GRID_KEYS = ("cohort", "cutoff")


def evaluation_rows(
    scored: DataFrame,
    columns: Sequence[str] = spec.PRUNE_COLUMNS,
    cutoffs: Sequence[str] = ("overall", "confident"),
    min_class_rows: int = spec.MIN_CLASS_ROWS,
    per_site: bool = False,
) -> DataFrame:
    """Rows of every (cohort, cutoff) set, after the class drop; with ``per_site`` of every site and of the pool, site 'all'.

    Steps: repeats once, NaN as null; rows need age, label and p_ALL; cohort child (< 18) or
    adult; cohorts below their minimum size are dropped; rows with more than 20% missing over
    ``columns`` are dropped; predicted class and top probability; cutoff 'none' keeps all, the
    named cutoffs keep rows whose top probability reaches the predicted class's cutoff; finally a
    class with fewer than ``min_class_rows`` labelled rows in its (cohort, cutoff) is removed with
    all its rows, so it no longer counts as a negative for the other classes.
    """
    df = scored.filter(finite("age").isNotNull() & F.col("label").isin(*spec.CLASSES) & finite("p_ALL").isNotNull())
    df = clean_scored(df, EVAL_COLUMNS)
    df = with_all_group(df) if per_site else df
    by = ["site"] if per_site else []
    df = df.withColumn("cohort", cohort_eval("age"))
    df = keep_cohorts(df, by=by)
    df = prune_missing(df, columns)
    df = with_prediction(df)
    df = cutoff_top_class(df, cutoffs, include_none=True)
    return keep_groups(df, [*by, *GRID_KEYS, "label"], min_class_rows, strict=False)


def evaluation_grid(scored: DataFrame, per_site: bool = False) -> DataFrame:
    """(cohort, cutoff, class, n, positives, auc, accuracy, precision, recall, f1) for each class
    that remains in its (cohort, cutoff) set. With ``per_site`` the same for each ``site`` by itself and
    for the pool of all, site 'all'; the minimum sizes hold within each, and one plan serves them all."""
    by = ["site"] if per_site else []
    rows = evaluation_rows(scored, per_site=per_site)
    m = ovr_metrics(rows, [*by, *GRID_KEYS], min_class_rows=None)
    return m.filter(F.col("positives") > 0).select(
        *by, "cohort", "cutoff", "class", "n", "positives", "auc", "accuracy", "precision", "recall", "f1"
    )


def score_samples(samples: DataFrame, nodes: DataFrame, model_id: str = "base", key: str = "sheet_row") -> DataFrame:
    """Harmonised samples with the model's class probabilities, rounded to six places, in the form of scored samples."""
    probabilities = [F.round(f"p_{c}", 6).alias(f"p_{c}") for c in spec.CLASSES]
    found = trees.score(samples, nodes.filter(F.col("model_id") == model_id), key, keep=["site", "age", "sex", "label", *spec.LAB9])
    return found.select(F.col(key).alias("sample_id"), "site", "age", "sex", "label", *spec.LAB9, *probabilities)


METRICS = ("auc", "accuracy", "precision", "recall", "f1")


def bootstrap_replicates(
    scored: DataFrame, replicates: int = spec.BOOTSTRAP_REPLICATES, seed: int = 7, min_class_rows: int = spec.MIN_CLASS_ROWS
) -> DataFrame:
    """Metrics per (cohort, cutoff, class, replicate) on Poisson-weighted resamples of the
    evaluation rows; a class with under ``min_class_rows`` weighted rows in a replicate has null
    metrics."""
    rows = evaluation_rows(scored)
    long = one_vs_rest_long(rows, GRID_KEYS, predicted="predicted")
    present = keep_groups(long.filter("pos = 1"), [*GRID_KEYS, "class"], 1, strict=False).select(*GRID_KEYS, "class").distinct()
    long = long.join(present, [*GRID_KEYS, "class"], "left_semi")
    keys = [*GRID_KEYS, "class"]
    reps = replicate_counts(count_scores(long, keys, seed), keys, replicates)
    tn = F.col("n") - F.col("fp")
    fn = F.col("p") - F.col("tp")
    rates = rate_columns(F.col("tp"), F.col("fp"), fn, tn)
    ok = F.col("p") >= min_class_rows
    auc = F.when((F.col("p_auc") > 0) & (F.col("n_auc") > 0), F.col("num") / (F.col("p_auc") * F.col("n_auc")))
    return reps.select(
        *GRID_KEYS, "class", "replicate",
        F.when(ok, auc).alias("auc"), *[F.when(ok, v).alias(k) for k, v in rates.items()],
    )


def bootstrap_evaluation(
    scored: DataFrame, replicates: int = spec.BOOTSTRAP_REPLICATES, seed: int = 7, z: float = spec.Z_95
) -> DataFrame:
    """Per (cohort, cutoff, class, metric): bootstrap mean, population SD, the Monte Carlo band
    mean -/+ z * sd / sqrt(B) (mc_low, mc_high), the 2.5% and 97.5% percentile interval (ci_low,
    ci_high) and the number of replicates with a value. Each group holds at most B values, so the
    exact percentile here is bounded."""
    reps = bootstrap_replicates(scored, replicates, seed)
    stacked = reps.select(
        *GRID_KEYS, "class",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS])).alias("_m"),
    ).select(*GRID_KEYS, "class", "_m.metric", "_m.value")
    s = stacked.groupBy(*GRID_KEYS, "class", "metric").agg(
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("sd"),
        F.percentile("value", [0.025, 0.975]).alias("_ci"),
        F.count("value").alias("replicates"),
    )
    band = F.lit(z) * F.col("sd") / math.sqrt(replicates)
    return s.select(
        *GRID_KEYS, "class", "metric", "mean", "sd",
        (F.col("mean") - band).alias("mc_low"), (F.col("mean") + band).alias("mc_high"),
        F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"), "replicates",
    )

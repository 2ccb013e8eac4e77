"""Row-level jobs over scored samples: cleaning, derived columns, tags and filters.

None of these shuffles except where repeats are removed (a shuffle on the sample key only) or a
group size is needed (a partial aggregate joined back as a small table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import class_score, distinct_rows, monocyte_percent, rule_labels, sanitize_nonfinite, score_columns
from cohortlab.operators.filters import (
    cohort_analysis,
    cohort_eval,
    confidence_roles,
    cutoff_any_class as any_class_filter,
    cutoff_top_class as top_class_filter,
    eligible,
    keep_groups,
    prune_missing as prune_missing_rows,
    with_prediction,
)
from cohortlab.plans.prepared import clean_scored, has_scores, labelled_scored, with_all_group


def sanitized(scored: DataFrame) -> DataFrame:
    """Every double column with NaN and +/-Infinity replaced by null; repeats kept."""
    return sanitize_nonfinite(scored)


def monocyte_percentages(scored: DataFrame) -> DataFrame:
    return scored.select("sample_id", "Monocytes_G_L", "WBC_G_L", monocyte_percent().alias("Monocytes_percent"))


def clinical_rule_flags(df: DataFrame, key: str = "sample_id") -> DataFrame:
    """Fired clinical plausibility rules per row, joined by '; ', and a 0/1 flag."""
    labels, flagged = rule_labels()
    return df.select(key, labels.alias("rule_labels"), flagged.cast("int").alias("flagged"))


def predicted_classes(scored: DataFrame) -> DataFrame:
    return with_prediction(scored).select("sample_id", "predicted", "top_p")


def eligible_samples(scored: DataFrame) -> DataFrame:
    """Rows passing the plausibility bounds; the bounds test finite values, but the rows are
    returned exactly as read."""
    return eligible(distinct_rows(scored, "sample_id")).select(*scored.columns)


def pruned_samples(scored: DataFrame) -> DataFrame:
    return prune_missing_rows(clean_scored(scored)).select("sample_id", "site", F.col("missing").cast("int"))


def top_class_cutoffs(scored: DataFrame) -> DataFrame:
    df = with_prediction(clean_scored(scored).filter(has_scores()))
    return top_class_filter(df).select("sample_id", "cutoff", "predicted", "top_p")


def any_class_cutoffs(scored: DataFrame) -> DataFrame:
    df = clean_scored(scored).filter(has_scores())
    return any_class_filter(df).select("sample_id", "cutoff", F.col("classes_over").cast("int"))


def confidence_split(scored: DataFrame, threshold: float = spec.CONFIDENCE_THRESHOLD) -> DataFrame:
    df = with_prediction(labelled_scored(scored))
    roles = confidence_roles(threshold)
    return df.select("sample_id", "label", "predicted", "top_p", *[v.alias(k) for k, v in roles.items()])


def prediction_outcomes(scored: DataFrame) -> DataFrame:
    df = with_prediction(labelled_scored(scored))
    return df.select(
        "sample_id",
        "site",
        "label",
        "predicted",
        F.when(F.col("predicted") == F.col("label"), "true_positive").otherwise("false_negative").alias("outcome"),
        class_score("label", score_columns()).alias("own_score"),
    )


def age_cohorts(scored: DataFrame) -> DataFrame:
    df = clean_scored(scored).filter(F.col("age").isNotNull())
    return df.select("sample_id", "site", "age", cohort_eval().alias("cohort_eval"), cohort_analysis().alias("cohort_analysis"))


def large_sites(scored: DataFrame, min_rows: int = spec.MIN_SITE_ROWS) -> DataFrame:
    """Rows of sites with more than ``min_rows`` rows left after the age and missing-value filters."""
    df = prune_missing_rows(clean_scored(scored).filter(F.col("age").isNotNull()))
    return keep_groups(df, ["site"], min_rows, strict=True, count_name="site_rows").select(
        "sample_id", "site", F.col("site_rows").cast("long")
    )


def class_distribution(scored: DataFrame) -> DataFrame:
    """Count and percentage of each true class per site, plus the pooled site 'all'."""
    df = with_all_group(clean_scored(scored).filter(F.col("label").isNotNull()))
    counts = df.groupBy("site", "label").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("site").agg(F.sum("n").alias("_site_n"))
    return counts.join(totals, "site").select(
        "site", "label", "n", (F.col("n") * 100.0 / F.col("_site_n")).alias("pct")
    )


def rule_flag_counts(batch: DataFrame) -> DataFrame:
    """Hits per clinical rule (all rules, zeros included) and 'any', with the share of rows."""
    from cohortlab.functions.columns import rule_hits

    hits = rule_hits()
    wide = batch.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(h).alias(f"_h{i}") for i, h in enumerate(hits)],
        F.count_if(F.greatest(*[h.cast("int") for h in hits]) == 1).alias("_any"),
    )
    labels = [*spec.RULE_LABELS, "any"]
    cols = [f"_h{i}" for i in range(len(hits))] + ["_any"]
    arr = F.array(*[F.struct(F.lit(lbl).alias("label"), F.col(c).alias("hits")) for lbl, c in zip(labels, cols)])
    return wide.select("_n", F.explode(arr).alias("_r")).select(
        "_r.label", "_r.hits", F.when(F.col("_n") > 0, F.col("_r.hits") / F.col("_n")).alias("share")
    )

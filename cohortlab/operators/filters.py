"""Row filters and tags for scored samples: eligibility, age cohorts, missing-value pruning,
probability cutoffs, confidence roles and minimum group sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import argmax_class, cutoff_lookup, finite, missing_count, monocyte_percent, score_columns
from cohortlab.operators.ordered import join_on


def with_prediction(df: DataFrame, prefix: str = "p_", classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """Add ``predicted`` (argmax class, ties to the earlier class) and ``top_p``."""
    pred, top = argmax_class(score_columns(prefix, classes), classes)
    return df.withColumn("predicted", pred).withColumn("top_p", top)


def eligible(df: DataFrame, max_age: float = 100.0, max_mcv: float = 130.0, classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """Plausibility bounds and required keys: id, label and a finite age in [0, max_age); MCV null
    or below ``max_mcv`` (NaN fails)."""
    age = finite("age")
    mcv = F.col("MCV_fL")
    mcv_ok = mcv.isNull() | (~F.isnan(mcv) & (mcv < max_mcv))
    return df.filter(
        F.col("sample_id").isNotNull()
        & F.col("label").isin(*classes)
        & age.isNotNull()
        & (age >= 0)
        & (age < max_age)
        & mcv_ok
    )


def cohort_eval(age: str | Column = "age", adult_age: float = spec.ADULT_AGE) -> Column:
    """Evaluation rule: child below 18, adult from 18; null age gives null."""
    a = finite(age if isinstance(age, Column) else F.col(age))
    return F.when(a < adult_age, F.lit("child")).when(a >= adult_age, F.lit("adult"))


def cohort_analysis(
    age: str | Column = "age",
    site: str = "site",
    adult_age: float = spec.ADULT_AGE,
    excluded_adult_sites: Sequence[str] = spec.ANALYSIS_ADULT_EXCLUDED_SITES,
) -> Column:
    """Analysis rule: child up to and including 18; adults of the excluded sites are left out."""
    a = finite(age if isinstance(age, Column) else F.col(age))
    return F.when(a <= adult_age, F.lit("child")).when(
        (a > adult_age) & ~F.col(site).isin(*excluded_adult_sites), F.lit("adult")
    )


def keep_groups(df: DataFrame, by: Sequence[str], min_rows: int, strict: bool = True, count_name: str | None = None) -> DataFrame:
    """Keep rows of groups with more than (``strict``) or at least ``min_rows`` rows.

    Group sizes come from a partial + final aggregate; the small size table is joined back
    (broadcast by adaptive execution when small), never through a one-task window.
    """
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_group_rows"))
    sizes = sizes.filter(F.col("_group_rows") > min_rows if strict else F.col("_group_rows") >= min_rows)
    out = join_on(df, sizes, list(by), how="inner")
    return out.withColumnRenamed("_group_rows", count_name) if count_name else out.drop("_group_rows")


def keep_cohorts(
    df: DataFrame, cohort: str = "cohort", child_min: int = spec.MIN_CHILD_ROWS, adult_min: int = spec.MIN_ADULT_ROWS, by: Sequence[str] = ()
) -> DataFrame:
    """Children kept with more than ``child_min`` rows, adults with at least ``adult_min``, within each group of ``by``."""
    sizes = df.groupBy(*by, cohort).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.filter(
        ((F.col(cohort) == "child") & (F.col("_n") > child_min)) | ((F.col(cohort) == "adult") & (F.col("_n") >= adult_min))
    )
    return join_on(df, sizes, [*by, cohort], how="inner").drop("_n")


def with_missing(df: DataFrame, columns: Sequence[str] = spec.PRUNE_COLUMNS, name: str = "missing") -> DataFrame:
    """Add the count of missing values (null, NaN, infinite) over ``columns``; derives
    Monocytes_percent first when it is asked for and absent."""
    if "Monocytes_percent" in columns and "Monocytes_percent" not in df.columns:
        df = df.withColumn("Monocytes_percent", monocyte_percent())
    return df.withColumn(name, missing_count(columns))


def prune_missing(df: DataFrame, columns: Sequence[str] = spec.PRUNE_COLUMNS, max_share: float = 0.2) -> DataFrame:
    """Keep rows whose share of missing values over ``columns`` is at most ``max_share``."""
    allowed = int(max_share * len(columns) + 1e-9)
    return with_missing(df, columns).filter(F.col("missing") <= allowed)


def cutoff_top_class(df: DataFrame, cutoffs: Sequence[str] = ("overall", "confident"), include_none: bool = False) -> DataFrame:
    """One row per (row, cutoff) kept: the top probability reaches the predicted class's cutoff
    (equality keeps). ``include_none`` adds cutoff 'none' keeping every row. Needs ``predicted``
    and ``top_p``."""
    names = (["none"] if include_none else []) + list(cutoffs)
    out = df.withColumn("cutoff", F.explode(F.array(*[F.lit(n) for n in names])))
    keep = None
    for n in cutoffs:
        cond = (F.col("cutoff") == n) & (F.col("top_p") >= cutoff_lookup(n, F.col("predicted")))
        keep = cond if keep is None else keep | cond
    if include_none:
        keep = (F.col("cutoff") == "none") | keep
    return out.filter(keep)


def classes_over(name: str, prefix: str = "p_", classes: Sequence[str] = spec.CLASSES) -> Column:
    """Number of classes whose probability is strictly above that class's own ``name`` cutoff."""
    table = spec.CUTOFFS[name]
    return sum(((finite(f"{prefix}{c}") > table[c]).cast("int") for c in classes), F.lit(0))


def cutoff_any_class(df: DataFrame, cutoffs: Sequence[str] = ("overall", "confident"), include_none: bool = False, prefix: str = "p_") -> DataFrame:
    """One row per (row, cutoff) kept: any class probability strictly above its own cutoff.
    Adds ``classes_over``; cutoff 'none' (when asked) keeps every row."""
    names = (["none"] if include_none else []) + list(cutoffs)
    out = df.withColumn("cutoff", F.explode(F.array(*[F.lit(n) for n in names])))
    over = F.lit(None).cast("int")
    for n in cutoffs:
        over = F.when(F.col("cutoff") == n, classes_over(n, prefix)).otherwise(over)
    out = out.withColumn("classes_over", over)
    return out.filter((F.col("cutoff") == "none") | (F.col("classes_over") > 0))


def confidence_roles(threshold: float = spec.CONFIDENCE_THRESHOLD) -> dict[str, Column]:
    """Training roles: 'train' when confident (top_p >= threshold) and correct, else 'test';
    ``role_strict`` uses top_p > threshold; ``role_low`` marks only low-confidence rows as test."""
    correct = F.col("predicted") == F.col("label")
    train = (F.col("top_p") >= threshold) & correct
    train_strict = (F.col("top_p") > threshold) & correct
    return {
        "role": F.when(train, F.lit("train")).otherwise(F.lit("test")),
        "role_strict": F.when(train_strict, F.lit("train")).otherwise(F.lit("test")),
        "role_low": F.when(train, F.lit("train")).when(F.col("top_p") < threshold, F.lit("test")),
    }

"""Shared preparation of scored samples: one row per sample, non-finite values as null, and the
standard row filters used before any metric."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import distinct_rows, finite, sanitize_nonfinite, score_columns


def clean_scored(df: DataFrame, columns: Sequence[str] | None = None, key: str = "sample_id") -> DataFrame:
    """Exact repeats once (rows equal in the key are copies) and NaN / infinity as null.

    Pass ``columns`` to read and de-duplicate only those columns (plus the key).
    """
    return sanitize_nonfinite(distinct_rows(df, key, columns))


def has_scores(prefix: str = "p_", classes: Sequence[str] = spec.CLASSES):
    cols = score_columns(prefix, classes)
    cond = None
    for c in classes:
        ok = finite(cols[c]).isNotNull()
        cond = ok if cond is None else cond & ok
    return cond


def labelled_scored(
    df: DataFrame, prefix: str = "p_", classes: Sequence[str] = spec.CLASSES, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean rows with a class label and every class score present.

    The filters run before de-duplication (copies are identical, so the order does not change
    the result), which lets them reach the Parquet scan and shrinks the shuffle.
    """
    kept = df.filter(F.col("label").isin(*classes) & has_scores(prefix, classes))
    return clean_scored(kept, columns)


SCORE_COLUMNS = tuple(f"p_{c}" for c in spec.CLASSES)
METRIC_COLUMNS = ("sample_id", "site", "age", "label") + SCORE_COLUMNS
EVAL_COLUMNS = METRIC_COLUMNS + spec.LAB9


def with_all_group(df: DataFrame, column: str = "site", name: str = "all") -> DataFrame:
    """Each row twice: once under its own ``column`` value and once under ``name``, so per-group
    and pooled figures come out of one aggregate (like grouping sets, without a null key)."""
    return df.withColumn(column, F.explode(F.array(F.col(column), F.lit(name))))

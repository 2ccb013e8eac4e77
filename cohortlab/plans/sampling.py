"""Seeded splits, caps and draws, and consecutive identifiers.

Randomness is a 64-bit hash of (seed, key), so a choice never depends on partitioning or task
order. Exact counts ("floor(0.8 n) rows", "ceil(p m) per class") come from positions in hash
order, computed with bucketed running totals (no one-task window); small per-group caps use a
row_number filter, which Spark plans as a group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import distinct_rows, hash_unit, missing_count, monocyte_percent
from cohortlab.operators.filters import cohort_analysis, keep_groups
from cohortlab.operators.ordered import positions, unit_bucket


def _hash_positions(df: DataFrame, by: Sequence[str], key: str, seed: int) -> DataFrame:
    """1-based position of each row in (hash(seed, key), key) order within ``by``."""
    u = hash_unit(F.lit(seed), F.col(key))
    df = df.withColumn("_u", u)
    out = positions(df, by, F.col("_u"), [F.col(key)], name="_pos", bucket=unit_bucket(F.col("_u")))
    return out.drop("_u")


def split_by_patient(scored: DataFrame, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Exactly floor(ratio * n) of the n distinct samples are 'train', chosen uniformly by seed."""
    ids = scored.select("sample_id").distinct()
    n = ids.count()
    cut = int(ratio * n)
    pos = _hash_positions(ids, [], "sample_id", seed)
    return pos.select("sample_id", F.when(F.col("_pos") <= cut, "train").otherwise("validation").alias("split"))


def split_by_prefix(scored: DataFrame, prefixes: Sequence[str] = ("NOR", "EAS"), ratio: float = 0.8, tolerance: float = 0.3) -> DataFrame:
    """'validation' for identifiers with one of the prefixes; fails unless the validation share
    is at most ``ratio`` and the train share at most ``ratio + tolerance``."""
    ids = scored.select("sample_id").distinct()
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | F.col("sample_id").startswith(p)
    out = ids.select("sample_id", F.when(hit, "validation").otherwise("train").alias("split"))
    shares = out.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "validation").alias("v")).first()
    n = shares["n"] or 0
    val = shares["v"] / n if n else 0.0
    if val > ratio or (1.0 - val) > ratio + tolerance:
        raise ValueError(f"split shares out of bounds: validation {val:.3f}, train {1 - val:.3f}")
    return out


def split_stratified(scored: DataFrame, p: float = 0.8, seed: int = 42) -> DataFrame:
    """Per label with m rows exactly ceil(p * m) rows 'train', chosen uniformly by seed."""
    df = distinct_rows(scored.filter(F.col("label").isNotNull()), "sample_id", ["label"])
    pos = _hash_positions(df, ["label"], "sample_id", seed)
    sizes = df.groupBy("label").agg(F.count(F.lit(1)).alias("_m"))
    pos = pos.join(sizes, "label")
    return pos.select(
        "sample_id", "label", F.when(F.col("_pos") <= F.ceil(F.col("_m") * p), "train").otherwise("test").alias("split")
    )


def stratified_folds(rows: DataFrame, folds: int = 5, seed: int = 42, label: str = "label", key: str = "sample_id") -> DataFrame:
    """``rows`` (one per ``key``) with a ``fold`` from 1 to ``folds``: each label's rows are dealt in hash order, so
    its counts per fold differ by at most one and the order of the rows plays no part."""
    dealt = _hash_positions(rows, [label], key, seed)
    return dealt.withColumn("fold", (F.pmod(F.col("_pos") - 1, F.lit(folds)) + 1).cast("int")).drop("_pos")


def cap_per_stratum(rows: DataFrame, by: Sequence[str] = ("label", "site"), k: int = 5, seed: int = 42, key: str = "sample_id") -> DataFrame:
    """At most ``k`` rows per stratum, uniformly by seed. ``row_number() <= k`` is planned as a
    group limit, so every map task forwards at most k rows per stratum."""
    w = Window.partitionBy(*by).orderBy(hash_unit(F.lit(seed), F.col(key)), F.col(key))
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def match_class_counts(rows: DataFrame, seed: int = 42, adult_age: float = spec.ADULT_AGE) -> DataFrame:
    """Per label, as many adult draws as there are child rows: distinct adults when there are
    enough, otherwise draws with replacement (uniform index by hash of (seed, label, draw)). A
    child row's number within its label is its draw's number."""
    df = rows.withColumn("_child", F.col("age") < adult_age)
    counts = df.groupBy("label").agg(F.count_if("_child").alias("c"), F.count_if(~F.col("_child")).alias("a"))
    adults = _hash_positions(df.filter(~F.col("_child")).select("label", "sample_id"), ["label"], "sample_id", seed)
    children = _hash_positions(df.filter("_child").select("label", "sample_id"), ["label"], "sample_id", seed)
    draws = children.select("label", F.col("_pos").alias("draw")).join(counts.filter("a > 0"), "label")
    idx = F.when(F.col("a") >= F.col("c"), F.col("draw")).otherwise(
        F.floor(hash_unit(F.lit(seed), F.col("label"), F.col("draw")) * F.col("a")) + 1
    )
    draws = draws.withColumn("_pos", idx.cast("long"))
    out = draws.join(adults, ["label", "_pos"])
    return out.select("label", F.col("draw").cast("long"), "sample_id")


def assign_row_ids(batch: DataFrame, prefix: str = "COHORT_") -> DataFrame:
    """Consecutive ids in (submitted_at, submission_id) order, zero-padded to six digits."""
    df = distinct_rows(batch, "submission_id", ["submitted_at"])
    key = F.unix_micros(F.col("submitted_at")).cast("double")
    pos = positions(df, [], key, [F.col("submission_id")], name="seq")
    return pos.select("submission_id", "seq", F.format_string(f"{prefix}%06d", F.col("seq")).alias("row_id"))


def pool_cohorts(scored: DataFrame, cohorts: Sequence[str] = ("child", "adult"), min_site_rows: int = spec.MIN_SITE_ROWS) -> DataFrame:
    """Prepared per-site cohorts stacked (analysis age rule, at most 2 missing model features,
    sites with more than ``min_site_rows`` rows per cohort); repeated rows are kept."""
    raw = [f for f in spec.MODEL10 if f != "Monocytes_percent"] + ["WBC_G_L"]
    df = scored.select("sample_id", "site", "age", "label", *[c for c in raw if c not in ("age",)])
    df = df.withColumn("Monocytes_percent", monocyte_percent()).withColumn("cohort", cohort_analysis())
    df = df.filter(F.col("cohort").isin(*cohorts) & (missing_count(spec.MODEL10) <= 2))
    df = keep_groups(df, ["cohort", "site"], min_site_rows, strict=True)
    suffix = F.when(F.col("cohort") == "child", " (children)").otherwise(" (adults)")
    label = F.concat(F.initcap(F.regexp_replace("site", "_", " ")), suffix)
    return df.select("sample_id", "site", label.alias("site_label"), "age", "label")

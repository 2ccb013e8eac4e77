"""Classifier metrics grouped by any keys: exact one-vs-rest AUC, ROC points, confusion counts and
the accuracy / precision / recall / F1 family.

Every function takes ``by`` (grouping columns), so one plan covers every site, cohort, cutoff and
model at once instead of a loop of small jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import finite, score_columns
from cohortlab.operators.ordered import join_on, quantile_bucket, running_totals, unit_bucket


def one_vs_rest_long(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    scores: dict[str, str] | None = None,
    classes: Sequence[str] = spec.CLASSES,
    weight: Column | None = None,
    predicted: str | None = None,
) -> DataFrame:
    """One row per (input row, class): ``by``, class, score (that class's probability), pos (1 if
    the row's label is the class), w (row weight, 1 by default) and, with ``predicted``, hit (1 if
    the row's predicted class is the class)."""
    scores = scores or score_columns()
    w = weight if weight is not None else F.lit(1).cast("long")
    pairs = F.array(*[F.struct(F.lit(c).alias("class"), finite(scores[c]).alias("score")) for c in classes])
    pred = F.col(predicted) if predicted else F.lit(None).cast("string")
    return df.select(*by, F.col(label).alias("_label"), pred.alias("_pred"), w.alias("w"), F.explode(pairs).alias("_p")).select(
        *by,
        F.col("_p.class").alias("class"),
        F.col("_p.score").alias("score"),
        (F.col("_label") == F.col("_p.class")).cast("int").alias("pos"),
        F.coalesce((F.col("_pred") == F.col("_p.class")).cast("int"), F.lit(0)).alias("hit"),
        "w",
    )


def ovr_summary(long: DataFrame, by: Sequence[str], bucket: str = "unit") -> DataFrame:
    """Counts and exact AUC per (by, class) from :func:`one_vs_rest_long` rows, in one pipeline.

    Returns (by, class, n, positives, negatives, tp, fp, fn, tn, auc). AUC is
    P(score of a positive > score of a negative) + half the ties, null when a side is empty;
    rows with a null score count in the confusion counts but not in the AUC.

    Rows are first reduced to one per distinct score (with map-side partial aggregation). Scores
    are cut into ordered buckets (a fixed grid over [0, 1] for probabilities, or quantiles); a
    window inside each bucket gives the negatives below each score, and a window over the
    bucket totals (bounded by the bucket count) gives the negatives in lower buckets, so no task
    ever holds a whole group and nothing is joined back to the rows.
    """
    keys = list(by) + ["class"]
    per_score = long.groupBy(*keys, "score").agg(
        F.sum(F.col("pos") * F.col("w")).alias("p"),
        F.sum((1 - F.col("pos")) * F.col("w")).alias("n"),
        F.sum(F.col("pos") * F.col("hit") * F.col("w")).alias("tp"),
        F.sum((1 - F.col("pos")) * F.col("hit") * F.col("w")).alias("fp"),
    )
    scored = F.col("score").isNotNull()
    if bucket == "unit":
        b = per_score.withColumn("_bucket", F.when(scored, unit_bucket(F.col("score"))).otherwise(F.lit(-1)))
    else:
        b = quantile_bucket(per_score.withColumn("_k", F.col("score")), keys, "_k").drop("_k")
        b = b.withColumn("_bucket", F.when(scored, F.col("_bucket")).otherwise(F.lit(-1)))
    within = Window.partitionBy(*keys, "_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_below", F.coalesce(F.sum("n").over(within), F.lit(0)))
    per_bucket = b.groupBy(*keys, "_bucket").agg(
        F.sum("p").alias("_p"),
        F.sum("n").alias("_n"),
        F.sum("tp").alias("_tp"),
        F.sum("fp").alias("_fp"),
        F.sum(F.when(scored, F.col("p") * (F.col("_below") + F.col("n") / 2.0))).alias("_num_local"),
        F.sum(F.when(scored, F.col("p"))).alias("_p_auc"),
        F.sum(F.when(scored, F.col("n"))).alias("_n_auc"),
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_n_off", F.coalesce(F.sum("_n_auc").over(earlier), F.lit(0)))
    out = per_bucket.groupBy(*keys).agg(
        F.sum("_p").alias("positives"),
        F.sum("_n").alias("negatives"),
        F.sum("_tp").alias("tp"),
        F.sum("_fp").alias("fp"),
        F.sum(F.coalesce(F.col("_num_local"), F.lit(0.0)) + F.coalesce(F.col("_p_auc"), F.lit(0)) * F.col("_n_off")).alias("_num"),
        F.coalesce(F.sum("_p_auc"), F.lit(0)).alias("_pa"),
        F.coalesce(F.sum("_n_auc"), F.lit(0)).alias("_na"),
    )
    return out.select(
        *keys,
        (F.col("positives") + F.col("negatives")).alias("n"),
        "positives",
        "negatives",
        "tp",
        "fp",
        (F.col("positives") - F.col("tp")).alias("fn"),
        (F.col("negatives") - F.col("fp")).alias("tn"),
        F.when((F.col("_pa") > 0) & (F.col("_na") > 0), F.col("_num") / (F.col("_pa").cast("double") * F.col("_na"))).alias("auc"),
    )


def auc_from_long(long: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by, class, positives, negatives, auc) over rows with a score."""
    s = ovr_summary(long.filter(F.col("score").isNotNull()), by)
    return s.select(*by, "class", "positives", "negatives", "auc")


def ovr_auc(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    scores: dict[str, str] | None = None,
    classes: Sequence[str] = spec.CLASSES,
) -> DataFrame:
    """(by, class, positives, negatives, auc) for every class of ``classes`` in every group."""
    return auc_from_long(one_vs_rest_long(df, by, label, scores, classes), by)


def confusion_counts(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    predicted: str = "predicted",
    classes: Sequence[str] = spec.CLASSES,
) -> DataFrame:
    """(by, class, n, tp, fp, fn, tn) one-vs-rest, for every class in every group, in one pass."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in classes:
        lab, pred = F.col(label) == c, F.col(predicted) == c
        aggs += [
            F.count_if(lab & pred).alias(f"tp_{c}"),
            F.count_if(~lab & pred).alias(f"fp_{c}"),
            F.count_if(lab & ~pred).alias(f"fn_{c}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    per_class = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("class"),
                    F.col(f"tp_{c}").alias("tp"),
                    F.col(f"fp_{c}").alias("fp"),
                    F.col(f"fn_{c}").alias("fn"),
                )
                for c in classes
            ]
        )
    )
    return wide.select(*by, "n", per_class.alias("_c")).select(
        *by,
        F.col("_c.class").alias("class"),
        "n",
        F.col("_c.tp").alias("tp"),
        F.col("_c.fp").alias("fp"),
        F.col("_c.fn").alias("fn"),
        (F.col("n") - F.col("_c.tp") - F.col("_c.fp") - F.col("_c.fn")).alias("tn"),
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def rate_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    return {
        "accuracy": safe_ratio(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall)),
    }


def ovr_metrics(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    predicted: str = "predicted",
    scores: dict[str, str] | None = None,
    classes: Sequence[str] = spec.CLASSES,
    min_class_rows: int | None = spec.MIN_CLASS_ROWS,
) -> DataFrame:
    """(by, class, n, positives, tp, fp, fn, tn, auc, accuracy, precision, recall, f1).

    Counts and AUC come from one pass (:func:`ovr_summary`). Zero denominators give 0. With
    ``min_class_rows``, a class with fewer rows in its group has all five metrics null while its
    counts are kept.
    """
    s = ovr_summary(one_vs_rest_long(df, by, label, scores, classes, predicted=predicted), by)
    ok = F.lit(True) if min_class_rows is None else F.col("positives") >= min_class_rows
    rates = rate_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return s.select(
        *by,
        "class",
        "n",
        "positives",
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(ok, F.col("auc")).alias("auc"),
        *[F.when(ok, v).alias(k) for k, v in rates.items()],
    )


def roc_points(
    df: DataFrame,
    by: Sequence[str],
    label: str = "label",
    scores: dict[str, str] | None = None,
    classes: Sequence[str] = spec.CLASSES,
) -> DataFrame:
    """ROC curve per (by, class): one point per distinct score t plus the origin (t = +Infinity),
    with tpr = P(score >= t | positive), fpr likewise for negatives, and the trapezoid area of the
    whole curve on every row."""
    keys = list(by) + ["class"]
    long = one_vs_rest_long(df, by, label, scores, classes).filter(F.col("score").isNotNull())
    per_score = long.groupBy(*keys, "score").agg(
        F.sum("pos").alias("p"), F.sum(1 - F.col("pos")).alias("n")
    )
    cum = running_totals(
        per_score, keys, F.col("score"), {"cp": F.col("p"), "cn": F.col("n")}, descending=True,
        bucket=unit_bucket(F.col("score"), descending=True),
    )
    totals = per_score.groupBy(*keys).agg(F.sum("p").alias("_P"), F.sum("n").alias("_N"))
    pts = join_on(cum, totals, keys).select(
        *keys,
        F.col("score").alias("threshold"),
        F.when(F.col("_N") > 0, F.col("cn") / F.col("_N")).alias("fpr"),
        F.when(F.col("_P") > 0, F.col("cp") / F.col("_P")).alias("tpr"),
        (F.col("cn") - F.col("n")).alias("_cn_prev"),
        (F.col("cp") - F.col("p")).alias("_cp_prev"),
        "_P",
        "_N",
    )
    # Trapezoid between this point and the previous one (previous = all strictly higher scores).
    seg = F.when(
        (F.col("_N") > 0) & (F.col("_P") > 0),
        (F.col("fpr") - F.col("_cn_prev") / F.col("_N")) * (F.col("tpr") + F.col("_cp_prev") / F.col("_P")) / 2.0,
    )
    pts = pts.withColumn("_seg", seg)
    area = pts.groupBy(*keys).agg(F.when(F.count_if(F.col("_seg").isNull()) == 0, F.sum("_seg")).alias("area"))
    origin = totals.select(
        *keys,
        F.lit(float("inf")).alias("threshold"),
        F.when(F.col("_N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("_P") > 0, F.lit(0.0)).alias("tpr"),
    )
    curve = pts.select(*keys, "threshold", "fpr", "tpr").unionByName(origin)
    return join_on(curve, area, keys)


def roc_on_grid(long: DataFrame, by: Sequence[str], steps: int = 100) -> DataFrame:
    """(by, class, roc): each group's ROC curve at score thresholds that are multiples of 1 / ``steps``.

    ``long`` has the rows of :func:`one_vs_rest_long`. ``roc`` lists (threshold, fpr, tpr) from the origin down;
    thresholds at which nothing changes are left out, so it has ``steps`` + 2 points at most, however many rows there
    are. Rates are null where the class has no such rows.
    """
    keys = [*by, "class"]
    step = F.floor(F.round(F.col("score") * steps, 6)).alias("_step")
    counts = long.filter(F.col("score").isNotNull()).groupBy(*keys, step).agg(F.sum("pos").alias("p"), F.sum(1 - F.col("pos")).alias("n"))
    down = Window.partitionBy(*keys).orderBy(F.col("_step").desc())
    whole = Window.partitionBy(*keys)

    def rate(side: str) -> Column:
        total = F.sum(side).over(whole)
        return F.when(total > 0, F.sum(side).over(down) / total)

    points = counts.select(*keys, (-F.col("_step")).alias("_order"), (F.col("_step") / steps).alias("threshold"), rate("n").alias("fpr"), rate("p").alias("tpr"))
    listed = points.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_order", "threshold", "fpr", "tpr"))).alias("_points"))
    first = F.col("_points")[0]
    zero = [F.when(first[r].isNotNull(), F.lit(0.0)).alias(r) for r in ("fpr", "tpr")]
    origin = F.array(F.struct(F.lit(float("inf")).alias("threshold"), *zero))
    rest = F.transform("_points", lambda x: F.struct(x["threshold"].alias("threshold"), x["fpr"].alias("fpr"), x["tpr"].alias("tpr")))
    return listed.select(*keys, F.concat(origin, rest).alias("roc"))


def running_rates(
    df: DataFrame,
    by: Sequence[str],
    id_col: str,
    label: str = "label",
    scores: dict[str, str] | None = None,
    classes: Sequence[str] = spec.CLASSES,
) -> DataFrame:
    """Per (by, class) and row: rank by score descending (ties by id ascending, not merged), and
    running tpr / fpr over ranks 1..rank; 0 when the denominator is 0."""
    keys = list(by) + ["class"]
    scores = scores or score_columns()
    pairs = F.array(*[F.struct(F.lit(c).alias("class"), finite(scores[c]).alias("score")) for c in classes])
    long = df.select(*by, id_col, F.col(label).alias("_label"), F.explode(pairs).alias("_p")).select(
        *by,
        id_col,
        F.col("_p.class").alias("class"),
        F.col("_p.score").alias("score"),
        (F.col("_label") == F.col("_p.class")).alias("is_positive"),
    )
    ranked = running_totals(
        long,
        keys,
        F.col("score"),
        {
            "rank": F.lit(1).cast("long"),
            "_tp": F.col("is_positive").cast("long"),
            "_fp": (~F.col("is_positive")).cast("long"),
        },
        descending=True,
        tie_break=[F.col(id_col).asc()],
        bucket=unit_bucket(F.col("score"), descending=True),
    )
    totals = long.groupBy(*keys).agg(
        F.count_if(F.col("is_positive")).alias("_P"), F.count_if(~F.col("is_positive")).alias("_N")
    )
    out = join_on(ranked, totals, keys)
    return out.select(
        *keys,
        id_col,
        "rank",
        "score",
        "is_positive",
        F.when(F.col("_P") > 0, F.col("_tp") / F.col("_P")).otherwise(0.0).alias("tpr"),
        F.when(F.col("_N") > 0, F.col("_fp") / F.col("_N")).otherwise(0.0).alias("fpr"),
    )


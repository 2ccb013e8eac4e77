"""Classifier reports over scored samples: AUC, ROC curves, confusion matrices, averaged and
per-class metrics, and model comparison. Each is grouped by site (plus a pooled 'all' group) in
one plan; nothing loops over sites or classes on the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import distinct_rows, finite, monocyte_percent, score_columns
from cohortlab.operators.filters import cohort_eval, cutoff_any_class, keep_groups, with_prediction
from cohortlab.operators.metrics import confusion_counts, ovr_auc, ovr_metrics, rate_columns, roc_points, running_rates, safe_ratio
from cohortlab.operators.ordered import join_on
from cohortlab.plans.prepared import METRIC_COLUMNS, clean_scored, has_scores, labelled_scored, with_all_group


def site_ovr_auc(scored: DataFrame) -> DataFrame:
    df = with_all_group(labelled_scored(scored, columns=METRIC_COLUMNS))
    return ovr_auc(df, ["site"]).select("site", "class", "positives", "negatives", "auc")


def site_ovr_metrics(scored: DataFrame) -> DataFrame:
    df = with_all_group(with_prediction(labelled_scored(scored, columns=METRIC_COLUMNS)))
    m = ovr_metrics(df, ["site"], min_class_rows=spec.MIN_CLASS_ROWS)
    return m.select("site", "class", "tp", "fp", "fn", "tn", "auc", "accuracy", "precision", "recall", "f1")


def site_auc(scored: DataFrame) -> DataFrame:
    """Per site and class: total, positives and AUC, plus a 'macro' row with the mean of the
    site's defined AUCs."""
    a = ovr_auc(labelled_scored(scored, columns=METRIC_COLUMNS), ["site"])
    per_class = a.select("site", "class", (F.col("positives") + F.col("negatives")).alias("total"), "positives", "auc")
    macro = per_class.groupBy("site").agg(
        F.first("total").alias("total"), F.avg("auc").alias("auc")
    ).select("site", F.lit("macro").alias("class"), "total", F.lit(None).cast("long").alias("positives"), "auc")
    return per_class.unionByName(macro)


def roc_curves(scored: DataFrame) -> DataFrame:
    """ROC points and area per class, for all rows and under each any-class cutoff."""
    df = cutoff_any_class(labelled_scored(scored, columns=METRIC_COLUMNS), include_none=True)
    return roc_points(df, ["cutoff"]).select("cutoff", "class", "threshold", "fpr", "tpr", "area")


def roc_per_sample(scored: DataFrame) -> DataFrame:
    return running_rates(labelled_scored(scored, columns=METRIC_COLUMNS), [], "sample_id").select(
        "class", "sample_id", "rank", "score", "is_positive", "tpr", "fpr"
    )


def confusion_matrix(scored: DataFrame, min_rows: int = spec.MIN_CLASS_ROWS, classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """All 3 x 3 (label, predicted) counts per group, zeros included, with the row share."""
    df = with_prediction(labelled_scored(scored, columns=METRIC_COLUMNS))
    df = keep_groups(df, ["site"], min_rows, strict=False).unionByName(df.withColumn("site", F.lit("all")))
    counts = df.groupBy("site", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    pairs = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted")) for a in classes for b in classes])
    grid = counts.select("site").distinct().select("site", F.explode(pairs).alias("_p")).select(
        "site", "_p.label", "_p.predicted"
    )
    full = join_on(grid, counts, ["site", "label", "predicted"]).withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    label_rows = counts.groupBy("site", "label").agg(F.sum("n").alias("_label_n"))
    out = join_on(full, label_rows, ["site", "label"])
    return out.select("site", "label", "predicted", "n", F.when(F.col("_label_n") > 0, F.col("n") / F.col("_label_n")).alias("share"))


def _averages(per_class: DataFrame, by: Sequence[str], extra: dict | None = None) -> DataFrame:
    """macro / weighted / micro rows from per-class (tp, fp, fn, support, precision, recall, f1)."""
    extra = extra or {}
    agg = per_class.groupBy(*by).agg(
        F.avg("precision").alias("m_p"),
        F.avg("recall").alias("m_r"),
        F.avg("f1").alias("m_f"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("w_p"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("w_r"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("w_f"),
        F.sum("tp").alias("s_tp"),
        F.sum("fp").alias("s_fp"),
        F.sum("fn").alias("s_fn"),
        F.sum("support").alias("s_support"),
        *[v.alias(k) for k, v in extra.items()],
    )
    micro = rate_columns(F.col("s_tp"), F.col("s_fp"), F.col("s_fn"), F.lit(0))
    rows = F.array(
        F.struct(F.lit("macro").alias("average"), F.col("m_p").alias("precision"), F.col("m_r").alias("recall"), F.col("m_f").alias("f1")),
        F.struct(F.lit("weighted").alias("average"), F.col("w_p").alias("precision"), F.col("w_r").alias("recall"), F.col("w_f").alias("f1")),
        F.struct(F.lit("micro").alias("average"), micro["precision"].alias("precision"), micro["recall"].alias("recall"), micro["f1"].alias("f1")),
    )
    return agg.select(*by, "s_support", *extra.keys(), F.explode(rows).alias("_a")).select(
        *by, "s_support", *extra.keys(), "_a.average", "_a.precision", "_a.recall", "_a.f1"
    )


def averaged_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy plus macro, micro and weighted precision, recall and F1 per site and pooled.
    Classes that occur neither as a label nor as a prediction in a group are left out."""
    df = with_all_group(with_prediction(labelled_scored(scored, columns=METRIC_COLUMNS)))
    cc = confusion_counts(df, ["site"])
    per_class = cc.filter(F.col("tp") + F.col("fn") + F.col("fp") > 0)
    rates = rate_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    per_class = per_class.select(
        "site", "tp", "fp", "fn", "n", (F.col("tp") + F.col("fn")).alias("support"),
        rates["precision"].alias("precision"), rates["recall"].alias("recall"), rates["f1"].alias("f1"),
    )
    # Accuracy is the share of rows with predicted = label: the summed true positives over n.
    out = _averages(per_class, ["site"], {"accuracy": F.sum("tp") / F.first("n")})
    return out.select("site", "average", "accuracy", "precision", "recall", "f1")


def classification_report(scored: DataFrame, classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """Per site: precision, recall, F1 and support of each class present as a label there, with
    the prediction taken only over those present classes; plus macro and weighted averages."""
    df = labelled_scored(scored, columns=METRIC_COLUMNS)
    present = df.groupBy("site").agg(F.collect_set("label").alias("_present"))
    df = join_on(df, present, ["site"])
    cols = score_columns()
    vals = [F.when(F.array_contains("_present", c), finite(cols[c])) for c in classes]
    top = F.greatest(*vals)
    pred = None
    for c, v in zip(classes, vals):
        pred = F.when(v == top, F.lit(c)) if pred is None else pred.when(v == top, F.lit(c))
    df = df.withColumn("predicted", pred)
    cc = confusion_counts(df, ["site"], classes=classes)
    cc = join_on(cc, present, ["site"]).filter(F.array_contains("_present", F.col("class")))
    rates = rate_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    per_class = cc.select(
        "site", "class", "tp", "fp", "fn", (F.col("tp") + F.col("fn")).alias("support"),
        rates["precision"].alias("precision"), rates["recall"].alias("recall"), rates["f1"].alias("f1"),
    )
    avgs = _averages(per_class, ["site"]).filter(F.col("average") != "micro").select(
        "site",
        F.concat(F.col("average"), F.lit(" avg")).alias("class"),
        "precision",
        "recall",
        "f1",
        F.col("s_support").alias("support"),
    )
    return per_class.select("site", "class", "precision", "recall", "f1", F.col("support").cast("long")).unionByName(
        avgs.withColumn("support", F.col("support").cast("long"))
    )


def compare_models(scored: DataFrame) -> DataFrame:
    """Base and current model on the same rows, per cohort, model and class; auc_delta is the
    current AUC minus the base AUC."""
    df = scored.filter(
        F.col("label").isin(*spec.CLASSES) & finite("age").isNotNull() & has_scores("p_") & has_scores("p_base_")
    )
    df = clean_scored(df, METRIC_COLUMNS + tuple(f"p_base_{c}" for c in spec.CLASSES))
    df = df.withColumn("cohort", cohort_eval())
    models = F.array(
        *[
            F.struct(F.lit(m).alias("model"), *[F.col(f"{prefix}{c}").alias(f"s_{c}") for c in spec.CLASSES])
            for m, prefix in (("current", "p_"), ("base", "p_base_"))
        ]
    )
    long = df.select("sample_id", "cohort", "label", F.explode(models).alias("_m")).select(
        "sample_id", "cohort", "label", "_m.*"
    )
    long = with_prediction(long, prefix="s_")
    m = ovr_metrics(long, ["cohort", "model"], scores=score_columns("s_"), min_class_rows=None)
    small = F.col("positives") < spec.MIN_CLASS_ROWS
    m = m.select("cohort", "model", "class", "auc", *[F.when(~small, F.col(k)).alias(k) for k in ("accuracy", "precision", "recall", "f1")])
    current = m.filter(F.col("model") == "current").select("cohort", "class", F.col("auc").alias("_cur"))
    base = m.filter(F.col("model") == "base").select("cohort", "class", F.col("auc").alias("_base"))
    delta = join_on(current, base, ["cohort", "class"]).select("cohort", "class", (F.col("_cur") - F.col("_base")).alias("auc_delta"))
    return join_on(m, delta, ["cohort", "class"]).select(
        "cohort", "model", "class", "auc", "accuracy", "precision", "recall", "f1", "auc_delta"
    )


def cutoff_retention(scored: DataFrame) -> DataFrame:
    """Rows kept, dropped and percent kept per (rule, cutoff, true class and 'all') under the
    top-class rule (>= cutoff of the predicted class) and the any-class rule (> own cutoff)."""
    from cohortlab.functions.columns import cutoff_lookup
    from cohortlab.operators.filters import classes_over

    df = with_all_group(with_prediction(labelled_scored(scored, columns=METRIC_COLUMNS)), "label")
    flags = {}
    for name in ("overall", "confident"):
        flags[("top_class", name)] = F.col("top_p") >= cutoff_lookup(name, F.col("predicted"))
        flags[("any_class", name)] = classes_over(name) > 0
    wide = df.groupBy(F.col("label").alias("class")).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(f"{r}__{n}") for (r, n), c in flags.items()]
    )
    rows = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(n).alias("cutoff"), F.col(f"{r}__{n}").alias("kept")) for (r, n) in flags
    ]))
    out = wide.select("class", "total", rows.alias("_r")).select("_r.rule", "_r.cutoff", "class", "total", "_r.kept")
    return out.select(
        "rule", "cutoff", "class", "total", "kept", (F.col("total") - F.col("kept")).alias("dropped"),
        (F.col("kept") * 100.0 / F.col("total")).alias("pct_kept"),
    )


def rank_sites_by_score(scored: DataFrame, min_rows: int = 5) -> DataFrame:
    """Per (label, outcome), sites with more than ``min_rows`` rows ranked by mean own-class
    score: correct predictions descending, missed ones ascending; ties by site."""
    from cohortlab.functions.columns import class_score

    df = with_prediction(labelled_scored(scored, columns=METRIC_COLUMNS))
    df = df.select(
        "label", "site", F.when(F.col("predicted") == F.col("label"), "true_positive").otherwise("false_negative").alias("outcome"),
        class_score("label", score_columns()).alias("own_score"),
    )
    g = df.groupBy("label", "outcome", "site").agg(F.count(F.lit(1)).alias("n"), F.avg("own_score").alias("mean_score"))
    g = g.filter(F.col("n") > min_rows)
    key = F.when(F.col("outcome") == "true_positive", -F.col("mean_score")).otherwise(F.col("mean_score"))
    w = Window.partitionBy("label", "outcome").orderBy(key, F.col("site"))
    return g.select("label", "outcome", "site", "n", "mean_score", F.row_number().over(w).cast("int").alias("rank"))


def rank_sites_by_metric(scored: DataFrame, anchor: str = "AML") -> DataFrame:
    """Sites ordered by the anchor class's AUC (descending, ties by name), sites without it last."""
    a = ovr_auc(labelled_scored(scored, columns=METRIC_COLUMNS), ["site"])
    per_site = a.groupBy("site").agg(F.max(F.when(F.col("class") == anchor, F.col("auc"))).alias("anchor_auc"))
    w = Window.orderBy(F.col("anchor_auc").desc_nulls_last(), F.col("site"))
    return per_site.select("site", "anchor_auc", F.row_number().over(w).cast("int").alias("position"))


def complete_rows(scored: DataFrame) -> DataFrame:
    """Rows once with label, age and all six scores present (current and base model)."""
    df = scored.filter(
        F.col("label").isin(*spec.CLASSES) & finite("age").isNotNull() & has_scores("p_") & has_scores("p_base_")
    )
    return clean_scored(df, METRIC_COLUMNS + tuple(f"p_base_{c}" for c in spec.CLASSES))


def balanced_comparison(scored: DataFrame, seed: int = 42) -> DataFrame:
    """Metrics of the current model for children, adults, and adults drawn to the children's
    class counts (repeated draws count as often as they are drawn)."""
    from cohortlab.plans.sampling import match_class_counts

    rows = with_prediction(complete_rows(scored))
    child = rows.filter(F.col("age") < spec.ADULT_AGE).withColumn("cohort", F.lit("children"))
    adult = rows.filter(F.col("age") >= spec.ADULT_AGE).withColumn("cohort", F.lit("adults"))
    draws = match_class_counts(complete_rows(scored), seed).select("sample_id")
    matched = draws.join(rows, "sample_id").withColumn("cohort", F.lit("adults_matched"))
    cols = ["cohort", "label", "predicted", *[f"p_{c}" for c in spec.CLASSES]]
    allrows = child.select(*cols).unionByName(adult.select(*cols)).unionByName(matched.select(*cols))
    m = ovr_metrics(allrows, ["cohort"], min_class_rows=spec.MIN_CLASS_ROWS)
    return m.select("cohort", "class", "n", "positives", "auc", "accuracy", "precision", "recall", "f1")


NODE_SCHEMA = (
    "model_id string, class_index int, class string, tree int, node int, feature string, threshold double, "
    "yes int, no int, missing int, leaf double, cover double"
)


def retrain_and_compare(scored: DataFrame, adult_age: float = spec.ADULT_AGE, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Retrain a softmax boosted-tree model on children (age < ``adult_age``) and compare it with
    the current model's scores on the held-out 20%.

    The labelled children are split 80/20 per class; trees (learning rate 0.1, depth 6, row and
    column sampling 0.8) are fitted on the 80% and stop when the held-out log-loss has not
    improved for 10 rounds, keeping the best round count. Per model ('current', 'retrained') and
    class: rows, positives, AUC, accuracy, precision, recall and F1 on the held-out rows, with the
    rounds kept and the held-out log-loss at that round.
    """
    from cohortlab.operators import boosting
    from cohortlab.storage import write_side_table
    from cohortlab.plans.sampling import split_stratified

    feats = list(spec.FULL11)
    raw = [f for f in feats if f != "Monocytes_percent"]
    df = labelled_scored(scored, columns=METRIC_COLUMNS + tuple(f for f in raw if f != "age"))
    df = df.filter(F.col("age") < adult_age).withColumn("Monocytes_percent", monocyte_percent())
    code = F.lit(None).cast("int")
    for c, i in spec.CLASS_CODE.items():
        code = F.when(F.col("label") == c, F.lit(i)).otherwise(code)
    df = df.withColumn("_y", code)
    split = split_stratified(df.select("sample_id", "label"), p=0.8, seed=seed).select(
        "sample_id", F.when(F.col("split") == "train", "train").otherwise("valid").alias("_role")
    )
    rows = df.join(split, "sample_id").checkpoint()
    fitted, losses, best = boosting.train_softmax(rows, "sample_id", "_y", "_role", feats, len(spec.CLASSES), rounds=rounds, seed=seed)
    # The fitted model is kept as a node table (the layout imported models use) beside the job's
    # other side outputs, so it can be scored again or compared later.
    spark = scored.sparkSession
    nodes = boosting.node_table(fitted, feats, spec.CLASSES, "retrained")
    if len(nodes):
        write_side_table(spark, spark.createDataFrame(nodes, NODE_SCHEMA), "retrained_model")
    held = rows.filter(F.col("_role") == "valid")
    new = boosting.predict_proba(held.select("sample_id", "label", *feats), fitted, feats, spec.CLASSES).select(
        "sample_id", "label", F.lit("retrained").alias("model"), *[f"s_{c}" for c in spec.CLASSES]
    )
    old = held.select("sample_id", "label", F.lit("current").alias("model"), *[F.col(f"p_{c}").alias(f"s_{c}") for c in spec.CLASSES])
    long = with_prediction(old.unionByName(new), prefix="s_")
    m = ovr_metrics(long, ["model"], scores=score_columns("s_"), min_class_rows=None)
    loss = losses[best - 1] if losses else None
    return m.select(
        "model", "class", "n", "positives", "auc", "accuracy", "precision", "recall", "f1",
        F.lit(best).alias("rounds_kept"), F.lit(len(losses)).alias("rounds_run"), F.lit(loss).cast("double").alias("valid_logloss"),
    )


def retrain_cross_validation(scored: DataFrame, folds: int = 5, adult_age: float = spec.ADULT_AGE, rounds: int = 100, seed: int = 42) -> DataFrame:
    """Scores of every labelled child by a retrained model that never saw it (``p_<class>``), with its ``fold``.

    The model of fold i is fitted on all other folds but the next one, whose log-loss stops it early; settings are
    those of :func:`retrain_and_compare`. All models train in the same passes over the samples, so the number of
    Spark jobs doesn't grow with the folds. Null, NaN and infinite inputs are missing. Needs three folds or more.
    """
    from cohortlab.operators import boosting
    from cohortlab.plans.sampling import stratified_folds

    if folds < 3:
        raise ValueError("a fold to score, one to stop early by and one to fit on are needed")
    feats = list(spec.FULL11)
    raw = [f for f in feats if f != "Monocytes_percent"]
    known = scored.filter(F.col("label").isin(*spec.CLASSES) & (finite("age") < adult_age))
    rows = distinct_rows(known, "sample_id", ["label", *raw]).select(
        "sample_id", "label", *[finite(f).alias(f) for f in raw], monocyte_percent().alias("Monocytes_percent")
    )
    rows = stratified_folds(rows, folds, seed).checkpoint()
    number = F.create_map(*[F.lit(x) for pair in spec.CLASS_CODE.items() for x in pair])
    fold = F.col("fold")
    roles = {i: F.when(fold == i % folds + 1, "valid").when(fold != i, "train") for i in range(1, folds + 1)}
    fitted = boosting.train_softmax_models(
        rows.withColumn("_y", F.try_element_at(number, F.col("label"))), "sample_id", "_y", roles, feats, len(spec.CLASSES), rounds=rounds, seed=seed
    )
    trees = {i: model[0] for i, model in fitted.items()}
    judged = boosting.predict_by_model(rows, trees, "fold", feats, spec.CLASSES, prefix="p_")
    return judged.select("sample_id", "label", "fold", *[f"p_{c}" for c in spec.CLASSES])

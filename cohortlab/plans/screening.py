"""Outlier screening of scored samples and triage submissions.

Detectors are fitted on confident, correct training rows (top probability >= 0.9 and predicted
= label), at most five random rows per (class, site), with a shared median imputer and standard
scaler fitted on those rows; each class gets an isolation forest and a novelty LOF. Rows are
then screened under every class's detectors in one pass, and the triage decision combines the
detectors of the predicted class with the clinical plausibility rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import distinct_rows, rule_labels
from cohortlab.operators import outliers as od
from cohortlab.operators import preprocess as pp
from cohortlab.operators import trees
from cohortlab.plans import features as feat
from cohortlab.plans import samples
from cohortlab.plans.sampling import cap_per_stratum
from cohortlab.storage import write_side_table

FEATURES = list(spec.MODEL10)
#: Rows of a site that one task screens, about.
SCREENED_ROWS = 50_000


class Screen:
    """Fitted imputer, scaler and per-class detectors."""

    def __init__(self, medians: dict, scaler: pp.Fitted, models: dict[str, dict], train_rows: dict[str, int]):
        self.medians, self.scaler, self.models, self.train_rows = medians, scaler, models, train_rows

    def prepare(self, df: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
        rows = pp.with_model_features(df.select(key, *keep, *feat.RAW10, "WBC_G_L")).drop("WBC_G_L")
        return pp.transform(pp.impute(rows, self.medians), self.scaler)

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """(key, group, iso_score, lof_score, iso_outlier, lof_outlier, outlier) per class."""
        return od.score_rows(self.prepare(df, key), self.models, key, FEATURES)


def training_rows(scored: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    roles = samples.confidence_split(scored).filter(F.col("role") == "train").select("sample_id", "label")
    rows = feat.model_rows(scored, "sample_id", ["site"]).join(roles, "sample_id")
    return cap_per_stratum(rows, ("label", "site"), k, seed)


def fit_screen(scored: DataFrame, k: int = 5, seed: int = 7) -> Screen:
    spark = scored.sparkSession
    train = spark.read.parquet(write_side_table(spark, training_rows(scored, k), "detector-training"))
    medians = pp.fit_medians(train)
    filled = pp.impute(train, medians)
    scaler = pp.fit_standard(filled)
    prepared = pp.transform(filled, scaler)
    models = od.fit_detectors(prepared, "label", "sample_id", FEATURES, seed)
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    return Screen(medians, scaler, models, counts)


def detector_summary(spark, screen: Screen) -> DataFrame:
    rows = []
    for g in sorted(screen.models):
        m = screen.models[g]
        rows.append((g, int(screen.train_rows.get(g, 0)), int(len(m["forest"]["roots"])) if m["forest"] else 0,
                     int(m["forest"]["psi"]) if m["forest"] else 0, int(m["lof"]["k"]) if m["lof"] else 0))
    return spark.createDataFrame(rows, "class string, train_rows int, forest_trees int, forest_sample int, lof_k int")


def own_class_outliers(scored: DataFrame, screen: Screen) -> DataFrame:
    """Each labelled sample under its own class's detectors (no detectors: not an outlier),
    with the clinical rule labels."""
    base = scored.select("sample_id", "label", "WBC_G_L", "Platelets_G_L", "neutrophil_ratio", "neutrophils_per_ul").distinct()
    base = base.filter(F.col("label").isNotNull())
    s = screen.score(scored.filter(F.col("label").isNotNull()).dropDuplicates(["sample_id"]), "sample_id")
    j = base.join(s, (base["sample_id"] == s["sample_id"]) & (base["label"] == s["group"]), "left").drop(s["sample_id"])
    labels, flagged = rule_labels()
    return j.select(
        "sample_id", "label", "iso_score", "lof_score",
        F.coalesce("iso_outlier", F.lit(False)).alias("iso_outlier"), F.coalesce("lof_outlier", F.lit(False)).alias("lof_outlier"),
        F.coalesce("outlier", F.lit(False)).alias("outlier"), labels.alias("rule_labels"), flagged.cast("int").alias("rule_flag"),
    )


def all_class_outliers(
    df: DataFrame, key: str, screen: Screen, classes: Sequence[str] = spec.CLASSES, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input row, with the columns ``keep``: scores and flags under every class, outlier if any class flags it."""
    scored = od.score_columns(screen.prepare(df, key, keep), screen.models, FEATURES, classes)

    def flag(c: str) -> Column:
        low = F.coalesce(F.col(f"iso_{c}") < spec.FOREST_THRESHOLD, F.lit(False)) | F.coalesce(F.col(f"lof_{c}") < spec.LOF_THRESHOLD, F.lit(False))
        return low if c in screen.models else F.lit(None).cast("boolean")

    flagged = scored.select("*", *[flag(c).alias(f"outlier_{c}") for c in classes])
    any_flag = F.coalesce(F.greatest(*[F.col(f"outlier_{c}").cast("int") for c in classes]), F.lit(0)) == 1
    per_class = [f"{kind}_{c}" for c in classes for kind in ("iso", "lof", "outlier")]
    return flagged.select(key, *keep, *per_class, any_flag.alias("outlier_any"))


def triage(batch: DataFrame, scored: DataFrame, nodes: DataFrame, model_id: str = "base", screen: Screen | None = None,
           classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """Prediction from the stored model, screening under every class, clinical rules, and the
    final flag: outlier for the predicted class, or any rule hit, with a reason. ``batch`` holds
    each submission once; it is read in one pass, without a join."""
    screen = screen or fit_screen(scored)
    labels, flagged = rule_labels()
    rows = batch.withColumns({"rule_labels": labels, "rule_flag": flagged.cast("int")})
    about = ["site", "category", "rule_labels", "rule_flag"]
    model = nodes.filter(F.col("model_id") == model_id)
    probs = trees.score(rows, model, "submission_id", keep=[*about, *feat.RAW10, "WBC_G_L"])
    vals = [F.col(f"p_{c}") for c in classes]
    top = F.greatest(*vals)
    pred = None
    for c, v in zip(classes, vals):
        pred = F.when(v == top, F.lit(c)) if pred is None else pred.when(v == top, F.lit(c))
    probs = probs.withColumns({"predicted": pred, "confidence": top})
    j = all_class_outliers(probs, "submission_id", screen, classes, [*about, "predicted", "confidence"])
    has_model = F.col("predicted").isin(*[c for c in classes if c in screen.models])
    own = F.coalesce(*[F.when(F.col("predicted") == c, F.col(f"outlier_{c}")) for c in classes], F.lit(False))
    model_flag = has_model & own
    start = (
        F.when(~has_model, F.concat(F.lit("No_model_for_"), F.col("predicted")))
        .when(model_flag, F.concat(F.lit("Outlier_for_predicted_class_"), F.col("predicted")))
        .otherwise(F.concat(F.lit("Normal_for_predicted_class_"), F.col("predicted")))
    )
    rule = F.col("rule_flag") == 1
    reason = (
        F.when(rule & model_flag, F.concat(start, F.lit("; PostFilter:"), F.col("rule_labels")))
        .when(rule, F.concat(F.lit("PostFilter:"), F.col("rule_labels")))
        .otherwise(start)
    )
    return j.select(
        "submission_id", "site", "category", "predicted", "confidence",
        *[F.col(f"iso_{c}") for c in classes], *[F.col(f"lof_{c}") for c in classes],
        *[F.coalesce(F.col(f"outlier_{c}"), F.lit(False)).alias(f"outlier_{c}") for c in classes],
        F.coalesce(F.col("outlier_any"), F.lit(False)).alias("outlier_any"),
        model_flag.alias("outlier_predicted"), "rule_labels", "rule_flag",
        (model_flag | rule).alias("final_flag"), reason.alias("reason"),
    )


def triage_summary(result: DataFrame, classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """Per predicted class (and 'all'): rows, flags by origin (model only, rule only, both),
    final flags, and how many rows each single class's detectors would flag if used for all."""
    df = result.withColumn("predicted", F.explode(F.array(F.col("predicted"), F.lit("all"))))
    m, r = F.col("outlier_predicted"), F.col("rule_flag") == 1
    return df.groupBy("predicted").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(m & ~r).alias("model_only"), F.count_if(~m & r).alias("rule_only"), F.count_if(m & r).alias("both"),
        F.count_if(F.col("final_flag")).alias("flagged"),
        *[F.count_if(F.col(f"outlier_{c}")).alias(f"flagged_by_{c}_models") for c in classes],
    )


def outlier_rate_by(result: DataFrame, columns: Sequence[str] = ("category", "site"), classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """Per column and non-null value with more than one row: outlier rate, mean confidence and
    predicted-class counts."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    df = result.select("final_flag", "confidence", "predicted", F.explode(arr).alias("_k")).select("_k.*", "final_flag", "confidence", "predicted")
    df = df.filter(F.col("value").isNotNull())
    out = df.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("final_flag").cast("double")).alias("outlier_rate"),
        F.avg("confidence").alias("mean_confidence"),
        *[F.count_if(F.col("predicted") == c).alias(f"predicted_{c}") for c in classes],
    )
    return out.filter(F.col("n") > 1)


def filter_audit(flags: DataFrame, outlier_col: str = "outlier") -> DataFrame:
    """How many correct and wrong predictions the filter removed, per class and overall."""
    df = flags.withColumn("label", F.explode(F.array(F.col("label"), F.lit("all"))))
    o = F.col(outlier_col)
    return df.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("correct")).alias("correct"), F.count_if(~F.col("correct")).alias("wrong"),
        F.count_if(o & F.col("correct")).alias("correct_removed"), F.count_if(o & ~F.col("correct")).alias("wrong_removed"),
    ).select(
        "label", "rows", "correct", "wrong", "correct_removed", "wrong_removed",
        F.when(F.col("correct") > 0, F.col("correct_removed") / F.col("correct")).alias("correct_removed_share"),
        F.when(F.col("wrong") > 0, F.col("wrong_removed") / F.col("wrong")).alias("wrong_removed_share"),
    )


def lof_novelty(scored: DataFrame, threshold: float = spec.LOF_THRESHOLD) -> DataFrame:
    """Novelty LOF of each test row (confidence split) against the train rows of its predicted
    class, on median-filled, standardised model features fitted on all train rows. The fitted
    set grows with the table, so each class's neighbour search is the distributed exact one."""
    from cohortlab.operators.neighbours import lof_novelty as novelty

    roles = samples.confidence_split(scored).select("sample_id", "label", "predicted", "role")
    rows = feat.model_rows(scored, "sample_id").join(roles, "sample_id")
    train = rows.filter(F.col("role") == "train")
    medians = pp.fit_medians(train)
    scaler = pp.fit_standard(pp.impute(train, medians))
    prepared = pp.transform(pp.impute(rows, medians), scaler).checkpoint()
    test = prepared.filter(F.col("role") == "test")
    parts = []
    for c in spec.CLASSES:
        fit_c = prepared.filter((F.col("role") == "train") & (F.col("label") == c))
        parts.append(novelty(fit_c, test.filter(F.col("predicted") == c), "sample_id", FEATURES, spec.LOF_NEIGHBOURS, threshold))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    j = test.select("sample_id", "predicted").join(scores, "sample_id", "left")
    return j.select("sample_id", "predicted", "score", F.coalesce("outlier", F.lit(False)).alias("outlier"))


def lof_filter_audit(scored: DataFrame, threshold: float = spec.LOF_THRESHOLD) -> DataFrame:
    """Test rows kept and removed by the novelty LOF filter: one row per true class and correctness
    of the prediction, and one for all (class 'all', correct null)."""
    truth = samples.confidence_split(scored).select("sample_id", F.col("label").alias("class"))
    rows = lof_novelty(scored, threshold).join(truth, "sample_id").withColumn("correct", F.col("predicted") == F.col("class"))
    counted = (F.count(F.lit(1)).alias("total"), F.count_if("outlier").alias("removed"))
    parts = rows.groupBy("class", "correct").agg(*counted)
    whole = parts.agg(F.sum("total").alias("total"), F.sum("removed").alias("removed")).filter("total > 0")
    every = parts.unionByName(whole.select(F.lit("all").alias("class"), F.lit(None).cast("boolean").alias("correct"), "total", "removed"))
    return every.select(
        "class", "correct", "total", "removed", (F.col("total") - F.col("removed")).alias("kept"),
        (100 * F.col("removed") / F.col("total")).alias("removed_pct"),
    )


def predicted_class_outliers(scored: DataFrame, screen: Screen) -> DataFrame:
    """Labelled samples with their predicted class and whether that class's detectors flag them
    (routing by the predicted class, so the true label never picks the detector)."""
    from cohortlab.operators.filters import with_prediction
    from cohortlab.plans.prepared import METRIC_COLUMNS, labelled_scored

    rows = with_prediction(labelled_scored(scored, columns=METRIC_COLUMNS))
    s = screen.score(scored.filter(F.col("label").isin(*spec.CLASSES)).dropDuplicates(["sample_id"]), "sample_id")
    s = s.select("sample_id", F.col("group").alias("predicted"), "outlier")
    j = rows.join(s, ["sample_id", "predicted"], "left")
    return j.withColumn("outlier", F.coalesce("outlier", F.lit(False)))


def before_after_metrics(scored: DataFrame, screen: Screen, min_rows: int = spec.MIN_CLASS_ROWS) -> DataFrame:
    """Per group ('all' and sites with at least ``min_rows`` rows), stage (before / after
    removing outliers) and class: rows, positives, AUC, the share of the group's rows kept and the
    ROC curve at thresholds in hundredths."""
    from cohortlab.operators.filters import keep_groups
    from cohortlab.operators.metrics import auc_from_long, one_vs_rest_long, roc_on_grid

    rows = predicted_class_outliers(scored, screen)
    per_site = keep_groups(rows, ["site"], min_rows, strict=False)
    both = per_site.unionByName(rows.withColumn("site", F.lit("all")))
    staged = both.withColumn(
        "stage", F.explode(F.when(F.col("outlier"), F.array(F.lit("before"))).otherwise(F.array(F.lit("before"), F.lit("after"))))
    )
    scores = one_vs_rest_long(staged, ["site", "stage"])
    auc = auc_from_long(scores, ["site", "stage"]).join(roc_on_grid(scores, ["site", "stage"]), ["site", "stage", "class"])
    sizes = staged.groupBy("site", "stage").agg(F.count(F.lit(1)).alias("rows"))
    before = sizes.filter(F.col("stage") == "before").select("site", F.col("rows").alias("_before"))
    sizes = sizes.join(before, "site").withColumn("retained", F.col("rows") / F.col("_before")).drop("_before")
    return auc.join(sizes, ["site", "stage"]).select("site", "stage", "class", "rows", "positives", "negatives", "auc", "retained", "roc")


def pca_outlier_free(scored: DataFrame, screen: Screen) -> DataFrame:
    """Coordinates on two principal components of the test rows (confidence split) that their own class's detectors
    don't flag, median-filled and scaled like the detectors' training rows. A class without detectors flags nothing."""
    tested = samples.confidence_split(scored).filter(F.col("role") == "test").select("sample_id", "label")
    rows = screen.prepare(distinct_rows(scored, "sample_id", [*feat.RAW10, "WBC_G_L"]).join(tested, "sample_id"), "sample_id", ["label"])
    rows = rows.checkpoint()  # read for the scores, the components and the result
    flagged = od.score_rows(rows, screen.models, "sample_id", FEATURES).filter("outlier").select("sample_id", F.col("group").alias("label"))
    kept = rows.join(flagged, ["sample_id", "label"], "left_anti").checkpoint()
    return feat.on_two_components(kept, ["sample_id", "label"], FEATURES).select("sample_id", "label", "pc1", "pc2")


def complete_rows(scored: DataFrame, features: Sequence[str] = spec.FULL11) -> DataFrame:
    """Distinct samples whose (unscaled) features are all present and finite, with their scores."""
    from cohortlab.functions.columns import finite, monocyte_percent, score_columns

    raw = [f for f in features if f != "Monocytes_percent"]
    keep = ["site", "label", *score_columns().values()]
    rows = distinct_rows(scored, "sample_id", [*keep, *dict.fromkeys([*raw, "WBC_G_L"])])
    typed = rows.select(
        "sample_id", *keep, *[finite(f).alias(f) for f in raw],
        *([monocyte_percent().alias("Monocytes_percent")] if "Monocytes_percent" in features else []),
    )
    return typed.dropna(subset=list(features))


def lof_in_sample(scored: DataFrame, k: int = spec.LOF_NEIGHBOURS, threshold: float = spec.LOF_THRESHOLD) -> DataFrame:
    """In-sample LOF of every complete sample among all other complete samples (unscaled)."""
    from cohortlab.operators.neighbours import lof_in_sample as lof

    return lof(complete_rows(scored), "sample_id", spec.FULL11, k, threshold)


def pooled_outlier_filter(scored: DataFrame, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """Complete samples kept for evaluation: rows flagged by a pooled isolation forest (lowest
    ``contamination`` share of scores) or by in-sample LOF are dropped, as are incomplete rows."""
    from cohortlab.operators.quantiles import exact_percentiles

    rows = complete_rows(scored).checkpoint()
    iso = od.pooled_forest_scores(rows, "sample_id", list(spec.FULL11), seed)
    from cohortlab.operators.neighbours import lof_in_sample as lof

    cut = exact_percentiles(iso.withColumn("_g", F.lit(0)), ["_g"], "iso_score", {"q": contamination}).first()["q"]
    iso_flag = iso.select("sample_id", "iso_score", (F.col("iso_score") < F.lit(cut)).alias("iso_outlier"))

    lof_flag = lof(rows, "sample_id", spec.FULL11).select("sample_id", F.col("score").alias("lof_score"), F.col("outlier").alias("lof_outlier"))
    flagged = rows.join(iso_flag, "sample_id").join(lof_flag, "sample_id")
    return flagged.filter(~F.col("iso_outlier") & ~F.col("lof_outlier")).drop("iso_outlier", "lof_outlier")


def _fit_fold(pdf, features: Sequence[str], seed: int):
    """Median imputer, standard scaler (population SD, 0 -> 1) and per-class detectors of one fold."""
    import numpy as np

    x = pdf[list(features)].to_numpy(dtype=np.float64)
    with np.errstate(all="ignore"):
        med = np.nanmedian(x, axis=0)
    med = np.where(np.isnan(med), 0.0, med)
    x = np.where(np.isnan(x), med, x)
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd = np.where(sd > 0, sd, 1.0)
    z = (x - mean) / sd
    keys = pdf["sample_id"].to_numpy()
    models = {}
    for c in sorted(pdf["label"].unique()):
        rows = np.flatnonzero(pdf["label"].to_numpy() == c)
        order = rows[np.argsort(keys[rows], kind="stable")]
        forest = od.build_forest(z[order], od.FOREST_TREES, od.FOREST_SAMPLE, od._seed(seed, pdf["fold"].iloc[0], c))
        models[c] = {"forest": forest, "lof": od.fit_lof(z[order], keys[order])}
    return {"median": med, "mean": mean, "scale": sd, "models": models}


def leave_one_site_out(scored: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Per held-out site and class ('all' for the whole site): rows, outliers, and correct and wrong
    predictions before and removed. Each site is screened by detectors fitted on the other sites'
    correctly predicted rows (any confidence), at most ``k`` per (class, site), with the imputer
    and scaler of that fold; every row is judged by its own class's detectors."""
    import base64
    import pickle

    import numpy as np
    import pandas as pd
    from pyspark.sql.types import StringType, StructField, StructType

    from cohortlab.operators.filters import with_prediction
    from cohortlab.plans.prepared import labelled_scored

    labelled = with_prediction(labelled_scored(scored)).select("sample_id", "site", "label", "predicted")
    rows = feat.model_rows(scored, "sample_id").join(labelled, "sample_id")
    correct = rows.filter(F.col("predicted") == F.col("label"))
    train = cap_per_stratum(correct, ("label", "site"), k, seed=123)
    sites = sorted(r["site"] for r in labelled.select("site").distinct().collect())
    folds = train.withColumn("fold", F.explode(F.filter(F.array(*[F.lit(x) for x in sites]), lambda f: f != F.col("site"))))
    schema = StructType([StructField("fold", StringType()), StructField("blob", StringType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        fitted = _fit_fold(pdf.sort_values("sample_id"), FEATURES, seed)
        return pd.DataFrame([{"fold": pdf["fold"].iloc[0], "blob": base64.b64encode(pickle.dumps(fitted)).decode()}])

    fitted = folds.groupBy("fold").applyInPandas(fit, schema).checkpoint()

    # A site's rows meet only the detectors of its own fold, in groups of bounded size.
    sizes = labelled.groupBy("site").agg(F.ceil(F.count(F.lit(1)) / SCREENED_ROWS).alias("_parts"))
    salted = rows.select("sample_id", "site", "label", *FEATURES).join(sizes, "site")
    salted = salted.withColumn("_part", F.pmod(F.xxhash64("sample_id"), F.col("_parts"))).drop("_parts")
    models = sizes.join(fitted.withColumnRenamed("fold", "site"), "site").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    )

    def screen(pdf: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        out = np.zeros(len(pdf), dtype=bool)
        f = pickle.loads(base64.b64decode(model["blob"].iloc[0])) if len(model) else {"models": {}}
        for label, idx in pdf.groupby("label").indices.items():
            if label in f["models"]:
                x = pdf[FEATURES].to_numpy(dtype=np.float64)[idx]
                z = (np.where(np.isnan(x), f["median"], x) - f["mean"]) / f["scale"]
                m = f["models"][label]
                lof = od.lof_scores(m["lof"], z) < spec.LOF_THRESHOLD if m["lof"] is not None else np.zeros(len(idx), bool)
                out[idx] = (od.forest_scores(m["forest"], z) < -0.5) | lof
        return pd.DataFrame({"sample_id": pdf["sample_id"], "outlier": out})

    judged = salted.groupBy("site", "_part").cogroup(models.groupBy("site", "_part")).applyInPandas(
        screen, "sample_id string, outlier boolean"
    )
    flagged = labelled.join(judged, "sample_id").withColumn("correct", F.col("predicted") == F.col("label"))
    stats = [
        F.count(F.lit(1)).alias("rows"), F.count_if("outlier").alias("outliers"),
        F.count_if("correct").alias("correct"), F.count_if(F.col("correct") & F.col("outlier")).alias("correct_removed"),
        F.count_if(~F.col("correct")).alias("wrong"), F.count_if(~F.col("correct") & F.col("outlier")).alias("wrong_removed"),
    ]
    per_class = flagged.groupBy("site", F.col("label").alias("class")).agg(*stats)
    per_site = flagged.groupBy("site").agg(*stats).withColumn("class", F.lit("all"))
    return per_class.unionByName(per_site).withColumn("train_sites", F.lit(len(sites) - 1))

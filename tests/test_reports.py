"""Reports over eight made-up samples whose figures are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.operators import metrics
from cohortlab.plans import classifier, profile, samples

LABS = ", ".join(f"{lab} double" for lab in spec.LAB9)
SCHEMA = (
    f"sample_id string, site string, age double, sex string, label string, {LABS}, "
    "p_ALL double, p_AML double, p_APL double, p_base_ALL double, p_base_AML double, p_base_APL double"
)
NAN = float("nan")


@pytest.fixture(scope="module")
def scored(spark):
    """s2 and s4 are predicted wrongly; s1 is repeated; s7 has no label; s8 lacks a score, its age and two labs."""
    labs, base = [1.0] * len(spec.LAB9), [0.3, 0.3, 0.3]
    gaps = [None, 1.0, NAN, *labs[3:]]
    rows = [
        ("s1", "x", 10.0, "Male", "ALL", *labs, 0.8, 0.1, 0.1, *base),
        ("s1", "x", 10.0, "Male", "ALL", *labs, 0.8, 0.1, 0.1, *base),
        ("s2", "x", 20.0, "Male", "ALL", *labs, 0.3, 0.6, 0.1, *base),
        ("s3", "x", 30.0, "Female", "AML", *labs, 0.2, 0.7, 0.1, *base),
        ("s4", "x", 60.0, "Male", "AML", *labs, 0.5, 0.4, 0.1, *base),
        ("s5", "y", 40.0, "Female", "APL", *labs, 0.1, 0.2, 0.7, *base),
        ("s6", "y", 80.0, None, "AML", *labs, 0.1, 0.8, 0.1, *base),
        ("s7", "z", None, "Male", None, *labs, 0.5, 0.5, 0.0, *base),
        ("s8", "z", NAN, "Male", "ALL", *gaps, NAN, 0.5, 0.0, *base),
    ]
    return spark.createDataFrame(rows, SCHEMA).cache()


def by(df, *keys):
    found = {tuple(r[k] for k in keys): r for r in df.collect()}
    assert len(found) == df.count()
    return found


def test_auc_per_site_and_pooled(scored):
    found = {k: r.auc for k, r in by(classifier.site_ovr_auc(scored), "site", "class").items()}
    assert found["all", "ALL"] == pytest.approx(7 / 8) and found["all", "AML"] == pytest.approx(8 / 9) and found["all", "APL"] == 1
    assert found["x", "ALL"] == found["x", "AML"] == 0.75 and found["x", "APL"] is None and found["y", "ALL"] is None


def test_site_auc_has_the_mean_of_defined_values(scored):
    found = by(classifier.site_auc(scored), "site", "class")
    assert found["x", "macro"].auc == 0.75 and found["y", "macro"].auc == 1 and found["x", "ALL"].positives == 2


def test_small_classes_have_counts_but_no_rates(scored):
    r = by(classifier.site_ovr_metrics(scored), "site", "class")["all", "AML"]
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 1, 1, 2) and r.auc is None and r.precision is None


def test_confusion_matrix_shows_empty_cells(scored):
    found = by(classifier.confusion_matrix(scored, min_rows=4), "site", "label", "predicted")
    assert {k[0] for k in found} == {"all", "x"} and len(found) == 18
    assert [found["all", "AML", c].n for c in spec.CLASSES] == [1, 2, 0]
    assert found["all", "AML", "AML"].share == pytest.approx(2 / 3) and found["x", "APL", "APL"].share is None


def test_averages(scored):
    found = by(classifier.averaged_metrics(scored), "site", "average")
    assert found["all", "macro"].precision == pytest.approx((1 / 2 + 2 / 3 + 1) / 3)
    assert found["all", "weighted"].recall == found["all", "micro"].f1 == found["all", "macro"].accuracy == pytest.approx(4 / 6)


def test_report_predicts_only_classes_of_the_site(scored):
    found = by(classifier.classification_report(scored), "site", "class")
    assert ("y", "ALL") not in found and found["y", "AML"].f1 == 1 and found["y", "macro avg"].support == 2
    assert (found["x", "ALL"].precision, found["x", "ALL"].recall, found["x", "ALL"].support) == (0.5, 0.5, 2)


def test_roc_curve_merges_ties(scored):
    rows = classifier.roc_curves(scored).filter("cutoff = 'none' and class = 'APL'").collect()
    assert sorted((r.threshold, r.fpr, r.tpr, r.area) for r in rows) == [(0.1, 1, 1, 1), (0.7, 0, 1, 1), (float("inf"), 0, 0, 1)]


def test_roc_per_sample_ranks_ties_by_id(scored):
    rows = classifier.roc_per_sample(scored).filter("class = 'ALL'").orderBy("rank").collect()
    assert [r.sample_id for r in rows] == ["s1", "s4", "s2", "s3", "s5", "s6"]
    assert [(r.tpr, r.fpr) for r in rows[:3]] == [(0.5, 0), (0.5, 0.25), (1, 0.25)]


def test_site_rankings(scored):
    found = by(classifier.rank_sites_by_score(scored, min_rows=0), "label", "outcome", "site")
    assert found["AML", "true_positive", "y"].rank == 1 and found["AML", "true_positive", "x"].rank == 2
    assert found["AML", "false_negative", "x"].mean_score == pytest.approx(0.4)
    order = classifier.rank_sites_by_metric(scored).orderBy("position").collect()
    assert [(r.site, r.anchor_auc) for r in order] == [("y", 1.0), ("x", 0.75)]


def test_model_comparison(scored, spark):
    adults = scored.na.fill({"age": 40.0}).replace(10.0, 40.0, "age")
    found = by(classifier.compare_models(adults), "cohort", "model", "class")
    assert found["adult", "base", "ALL"].auc == 0.5 and found["adult", "current", "ALL"].auc == pytest.approx(7 / 8)
    assert {found["adult", m, "ALL"].auc_delta for m in ("base", "current")} == {0.375}


def test_cutoffs(scored):
    kept = {k: r.kept for k, r in by(classifier.cutoff_retention(scored), "rule", "cutoff", "class").items()}
    assert kept["top_class", "overall", "all"] == kept["any_class", "overall", "all"] == 6
    assert kept["top_class", "confident", "all"] == kept["any_class", "confident", "AML"] == 0
    top = by(samples.top_class_cutoffs(scored), "sample_id", "cutoff")
    assert {k for k in top} == {(f"s{i}", "overall") for i in range(1, 8)} and top["s7", "overall"].predicted == "ALL"
    over = by(samples.any_class_cutoffs(scored), "sample_id", "cutoff")
    assert set(over) == set(top) and {r.classes_over for r in over.values()} == {1}


def test_only_large_sites_stay(scored):
    found = samples.large_sites(scored, min_rows=3).collect()
    assert sorted(r.sample_id for r in found) == ["s1", "s2", "s3", "s4"] and {r.site_rows for r in found} == {4}


def test_site_statistics(scored):
    r = by(profile.feature_moments(scored, ["age"]), "site", "feature")["x", "age"]
    assert (r["mean"], r["median"]) == (30, 25)
    r = by(profile.site_vs_pooled(scored, ["age"]), "site", "feature")["x", "age"]
    assert (r.pooled_mean, r.pooled_median, r.mean_diff_pct) == (40, 35, -25) and r.median_diff_pct == pytest.approx(-1000 / 35)


def test_missing_values_are_told_from_non_finite_ones(scored):
    found = by(profile.missing_profile(scored, ["age"], ["sex", "label"]), "group", "column")
    r = found["all", "age"]
    assert (r.rows, r.nulls, r.non_finite, r.missing_pct) == (8, 1, 1, 25)
    assert found["AML", "sex"].nulls == 1 and found["all", "label"].nulls == 1


def test_box_statistics(scored):
    r = by(profile.box_stats(scored, ["age"]), "label", "sex", "feature")["AML", "all", "age"]
    assert (r.n, r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outside) == (3, 45, 60, 70, 30, 80, 0)


def test_density_peaks_among_the_values(scored):
    rows = profile.feature_density(scored, ["age"], points=71).filter("label = 'AML'").orderBy("point").collect()
    assert [rows[0].x, rows[-1].x] == [10, 80] and len(rows) == 71
    assert 0.6 < sum(r.density for r in rows) < 1 and 30 < max(rows, key=lambda r: r.density).x < 80


def test_demographics_and_flow(scored):
    found = by(profile.demographics(scored), "site", "sex")
    r = found["x", "all"]
    assert (r.n, r.pct, r.age_mean, r.age_median, r.age_min, r.age_max) == (4, 100, 30, 25, 10, 60)
    assert found["x", "Male"].pct == 75 and found["y", "unknown"].n == 1
    flow = {k: r.n for k, r in by(profile.cohort_flow(scored), "stage", "dimension", "value").items()}
    assert flow["start", "total", "all"] == 8 and flow["after_missing", "total", "all"] == 7
    assert flow["start", "age_group", "child"] == 1 and flow["start", "age_group", "unknown"] == 2


def test_drift_alerts_need_a_wide_spread_or_a_far_mean(scored, spark):
    rows = [("AML", "age", 60.0, 1.0, 60.0), ("ALL", "age", 15.0, 10.0, 15.0), ("APL", "age", 10.0, 90.0, 10.0)]
    reference = spark.createDataFrame(rows, "class string, feature string, mean double, sd double, median double")
    found = by(profile.drift_alerts(scored, reference), "site", "class")
    assert {k: (r.mean_alert, r.sd_alert) for k, r in found.items()} == {("all", "AML"): (False, True), ("all", "APL"): (True, False)}


def test_roc_curve_on_a_grid_holds_points_of_the_exact_curve(scored):
    rows = scored.dropDuplicates(["sample_id"]).filter("label is not null and not isnan(p_ALL)")
    grid = by(metrics.roc_on_grid(metrics.one_vs_rest_long(rows, ["site"]), ["site"]), "site", "class")
    assert [tuple(p) for p in grid["x", "ALL"].roc] == [(float("inf"), 0, 0), (0.8, 0, 0.5), (0.5, 0.5, 0.5), (0.3, 0.5, 1), (0.2, 1, 1)]
    assert [p.tpr for p in grid["x", "APL"].roc] == [None, None]
    every = metrics.one_vs_rest_long(rows.withColumn("site", F.lit("all")), ["site"])
    exact = {(r["class"], r.threshold, r.fpr, r.tpr) for r in metrics.roc_points(rows.withColumn("site", F.lit("all")), ["site"]).collect()}
    assert {(r["class"], *p) for r in metrics.roc_on_grid(every, ["site"]).collect() for p in r.roc} == exact

"""Ready-to-run jobs: each takes a session and the folder holding the input tables and returns
the result as a lazy DataFrame. They read the tables, hand them to the operators and plans, and
add nothing of their own."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import distinct_rows, finite
from cohortlab.operators import outliers as outlier_ops
from cohortlab.operators import trees
from cohortlab.plans import classifier, cohort, detectors, evaluation, features, loading, profile, results, samples, sampling, screening
from cohortlab.plans import labs as lab_ops
from cohortlab.plans import patients as patient_ops
from cohortlab.sources import fhir
from cohortlab.sources.tables import (
    fhir_resources,
    lab_observations,
    read_table,
    reference_stats,
    result_cells,
    scored_samples,
    sheet_cells,
    table_path,
    tree_nodes,
    triage_batch,
    triage_columns,
)
from cohortlab.session import ensure_checkpoint_dir
from cohortlab.streaming import jobs as stream_jobs
from cohortlab.storage import fresh_folder, write_side_table


def evaluation_grid(spark: SparkSession, base: str) -> DataFrame:
    """AUC, accuracy, precision, recall and F1 per age cohort, confidence cutoff and class."""
    return evaluation.evaluation_grid(scored_samples(spark, base))


def sanitize_nonfinite(spark: SparkSession, base: str) -> DataFrame:
    return samples.sanitized(scored_samples(spark, base))


def monocyte_percent(spark: SparkSession, base: str) -> DataFrame:
    return samples.monocyte_percentages(scored_samples(spark, base))


def clinical_rule_flags(spark: SparkSession, base: str) -> DataFrame:
    return samples.clinical_rule_flags(scored_samples(spark, base))


def predicted_class(spark: SparkSession, base: str) -> DataFrame:
    return samples.predicted_classes(scored_samples(spark, base))


def eligible_samples(spark: SparkSession, base: str) -> DataFrame:
    return samples.eligible_samples(scored_samples(spark, base))


def prune_missing(spark: SparkSession, base: str) -> DataFrame:
    return samples.pruned_samples(scored_samples(spark, base))


def cutoff_top_class(spark: SparkSession, base: str) -> DataFrame:
    return samples.top_class_cutoffs(scored_samples(spark, base))


def cutoff_any_class(spark: SparkSession, base: str) -> DataFrame:
    return samples.any_class_cutoffs(scored_samples(spark, base))


def confidence_split(spark: SparkSession, base: str) -> DataFrame:
    return samples.confidence_split(scored_samples(spark, base))


def prediction_outcome(spark: SparkSession, base: str) -> DataFrame:
    return samples.prediction_outcomes(scored_samples(spark, base))


def age_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return samples.age_cohorts(scored_samples(spark, base))


def min_group_size(spark: SparkSession, base: str) -> DataFrame:
    return samples.large_sites(scored_samples(spark, base))


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return samples.class_distribution(scored_samples(spark, base))


def ovr_auc(spark: SparkSession, base: str) -> DataFrame:
    return classifier.site_ovr_auc(scored_samples(spark, base))


def ovr_metrics(spark: SparkSession, base: str) -> DataFrame:
    return classifier.site_ovr_metrics(scored_samples(spark, base))


def site_auc(spark: SparkSession, base: str) -> DataFrame:
    return classifier.site_auc(scored_samples(spark, base))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return classifier.roc_curves(scored_samples(spark, base))


def roc_per_sample(spark: SparkSession, base: str) -> DataFrame:
    return classifier.roc_per_sample(scored_samples(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return classifier.confusion_matrix(scored_samples(spark, base))


def averaged_metrics(spark: SparkSession, base: str) -> DataFrame:
    return classifier.averaged_metrics(scored_samples(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return classifier.classification_report(scored_samples(spark, base))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    return classifier.compare_models(scored_samples(spark, base))


def describe_features(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_features(scored_samples(spark, base))


def feature_moments(spark: SparkSession, base: str) -> DataFrame:
    return profile.feature_moments(scored_samples(spark, base))


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.missing_profile(scored_samples(spark, base))


def site_vs_pooled(spark: SparkSession, base: str) -> DataFrame:
    return profile.site_vs_pooled(scored_samples(spark, base))


def class_drift(spark: SparkSession, base: str) -> DataFrame:
    return profile.class_drift(scored_samples(spark, base), reference_stats(spark, base))


def site_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per site, class and model feature: statistics and percent difference from the reference."""
    return profile.site_drift(scored_samples(spark, base), reference_stats(spark, base)).drop("ref_sd")


def drift_alerts(spark: SparkSession, base: str) -> DataFrame:
    return profile.drift_alerts(scored_samples(spark, base), reference_stats(spark, base))


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return profile.box_stats(scored_samples(spark, base))


def feature_density(spark: SparkSession, base: str) -> DataFrame:
    return profile.feature_density(scored_samples(spark, base))


def cohort_flow(spark: SparkSession, base: str) -> DataFrame:
    return profile.cohort_flow(scored_samples(spark, base))


def demographics(spark: SparkSession, base: str) -> DataFrame:
    return profile.demographics(scored_samples(spark, base))


def bootstrap_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """Bootstrap means and intervals of the evaluation grid metrics, 2000 resamples."""
    return evaluation.bootstrap_evaluation(scored_samples(spark, base))


def fhir_flatten_conditions(spark: SparkSession, base: str) -> DataFrame:
    return fhir.flatten_conditions(fhir_resources(spark, base))


def fhir_flatten_patients(spark: SparkSession, base: str) -> DataFrame:
    """Typed Patient columns; malformed Patient lines are written to a rejects table."""
    raw = fhir_resources(spark, base)
    write_side_table(spark, fhir.rejects(raw.filter(F.col("resource_type") == "Patient")), "patient_rejects")
    return fhir.patients(raw).drop("deceased_flag")


def latest_resource_version(spark: SparkSession, base: str) -> DataFrame:
    return fhir.latest_versions(fhir_resources(spark, base))


def earliest_condition(spark: SparkSession, base: str) -> DataFrame:
    first = cohort.earliest_conditions(fhir.conditions(fhir_resources(spark, base)))
    return first.filter("recorded_date is not null").select(
        "patient_id", "condition_id", "encounter_id", "recorded_date", "condition_codes"
    )


def earliest_observation(spark: SparkSession, base: str) -> DataFrame:
    labs = lab_observations(spark, base).filter(F.col("effective_date").isNotNull())
    return lab_ops.earliest(labs.select(*lab_ops.LAB_COLUMNS)).select(
        "encounter_id", "code", "observation_id", "effective_date", "value", "unit"
    )


def fallback_lab_codes(spark: SparkSession, base: str) -> DataFrame:
    labs = lab_ops.dated(lab_observations(spark, base))
    return lab_ops.with_fallbacks(labs).select("observation_id", "encounter_id", "code", "effective_date", "value", "from_fallback")


def convert_lab_units(spark: SparkSession, base: str) -> DataFrame:
    return lab_ops.convert_units(lab_observations(spark, base))


def pivot_labs(spark: SparkSession, base: str) -> DataFrame:
    return lab_ops.pivot_labs(lab_observations(spark, base))


def label_from_codes(spark: SparkSession, base: str) -> DataFrame:
    c = fhir.conditions(fhir_resources(spark, base))
    code = cohort.collapse_codes(F.col("condition_codes"))
    return c.select("condition_id", code.alias("code"), cohort.label_from_code(code).alias("label"))


def collapse_condition_codes(spark: SparkSession, base: str) -> DataFrame:
    c = fhir.conditions(fhir_resources(spark, base))
    return c.select(
        "condition_id",
        F.size("condition_codes").cast("int").alias("n_codes"),
        cohort.collapse_codes(F.col("condition_codes"), "smallest").alias("code_smallest"),
        cohort.collapse_codes(F.col("condition_codes"), "none").alias("code_none"),
    )


def exclude_procedure_encounters(spark: SparkSession, base: str) -> DataFrame:
    """Conditions without an excluded procedure; the encounter counts before, excluded and
    after are written as a side table."""
    raw = fhir_resources(spark, base)
    c = fhir.conditions(raw)
    excluded = cohort.excluded_encounters(fhir.procedures(raw))
    kept = cohort.without_excluded(c, excluded)
    write_side_table(spark, cohort.exclusion_counts(c, excluded), "exclusion_counts")
    return kept.select("condition_id", "patient_id", "encounter_id")


def key_overlap(spark: SparkSession, base: str) -> DataFrame:
    raw = fhir_resources(spark, base)
    c = fhir.conditions(raw)
    excluded = cohort.excluded_encounters(fhir.procedures(raw))
    return cohort.key_overlap(c, lab_observations(spark, base), excluded)


def patient_age_at_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    raw = fhir_resources(spark, base)
    return cohort.age_at_first_condition(fhir.conditions(raw), fhir.patients(raw))


def fhir_cohort_build(spark: SparkSession, base: str) -> DataFrame:
    """One labelled sample per patient from FHIR resources and lab results.

    Side outputs: a rejects table of malformed lines and a null-count validation report per
    stage. The samples are written partitioned by site and read back, which also cuts the plan.
    """
    raw = fhir_resources(spark, base)
    labs = lab_observations(spark, base)
    write_side_table(spark, fhir.rejects(raw), "fhir_rejects")
    samples = cohort.cohort_samples(raw, labs)
    path = write_side_table(spark, samples, "samples", partition_by="site")
    written = spark.read.schema(samples.schema).parquet(path)
    report = cohort.validation_report(
        {"conditions": fhir.conditions(raw), "labs": labs, "samples": written},
        {
            "conditions": ["condition_id", "patient_id", "encounter_id", "recorded_date"],
            "labs": ["observation_id", "encounter_id", "code", "effective_date", "value"],
            "samples": ["patient_id", "encounter_id", "site", "age", "sex", "label"],
        },
    )
    write_side_table(spark, report, "validation_report")
    return written.select("patient_id", "encounter_id", "site", "age", "sex", "label", *spec.LAB9)


def scan_result_cells(spark: SparkSession, base: str) -> DataFrame:
    return results.decode(result_cells(spark, base))


def performance_table(spark: SparkSession, base: str) -> DataFrame:
    return results.performance_table(result_cells(spark, base))


def site_performance_table(spark: SparkSession, base: str) -> DataFrame:
    return results.site_performance_table(result_cells(spark, base))


def tree_model_import(spark: SparkSession, base: str) -> DataFrame:
    return trees.tree_structure(tree_nodes(spark, base))


def score_trees(spark: SparkSession, base: str) -> DataFrame:
    """Class probabilities from both stored models for each triage submission (the model
    table is validated first and rejected on any structural defect)."""
    batch = distinct_rows(triage_batch(spark, base), "submission_id", triage_columns())
    return trees.score(batch, tree_nodes(spark, base), "submission_id")


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    return features.impute_median(scored_samples(spark, base), triage_batch(spark, base))


def scale_standard(spark: SparkSession, base: str) -> DataFrame:
    return features.scale_standard(scored_samples(spark, base), triage_batch(spark, base))


def scale_robust(spark: SparkSession, base: str) -> DataFrame:
    return features.scale_robust(scored_samples(spark, base))


def anova_select(spark: SparkSession, base: str) -> DataFrame:
    return features.anova_select(scored_samples(spark, base))


def pca_project(spark: SparkSession, base: str) -> DataFrame:
    return features.pca_project(scored_samples(spark, base))


def pca_by_class(spark: SparkSession, base: str) -> DataFrame:
    return features.pca_by_class(scored_samples(spark, base))


def split_by_patient(spark: SparkSession, base: str) -> DataFrame:
    return sampling.split_by_patient(scored_samples(spark, base))


def split_by_prefix(spark: SparkSession, base: str) -> DataFrame:
    return sampling.split_by_prefix(scored_samples(spark, base))


def split_stratified(spark: SparkSession, base: str) -> DataFrame:
    return sampling.split_stratified(scored_samples(spark, base))


def cap_per_stratum(spark: SparkSession, base: str) -> DataFrame:
    """At most five random confident-and-correct training rows per (label, site)."""
    roles = samples.confidence_split(scored_samples(spark, base)).filter(F.col("role") == "train")
    sites = scored_samples(spark, base).select("sample_id", "site").distinct()
    train = roles.select("sample_id", "label").join(sites, "sample_id")
    return sampling.cap_per_stratum(train).select("sample_id", "label", "site")


def match_class_counts(spark: SparkSession, base: str) -> DataFrame:
    rows = classifier.complete_rows(scored_samples(spark, base))
    return sampling.match_class_counts(rows)


def assign_row_ids(spark: SparkSession, base: str) -> DataFrame:
    return sampling.assign_row_ids(triage_batch(spark, base))


def pool_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return sampling.pool_cohorts(scored_samples(spark, base))


def rank_sites_by_score(spark: SparkSession, base: str) -> DataFrame:
    return classifier.rank_sites_by_score(scored_samples(spark, base))


def rank_sites_by_metric(spark: SparkSession, base: str) -> DataFrame:
    return classifier.rank_sites_by_metric(scored_samples(spark, base))


def cutoff_retention(spark: SparkSession, base: str) -> DataFrame:
    return classifier.cutoff_retention(scored_samples(spark, base))


def rule_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    batch = distinct_rows(triage_batch(spark, base), "submission_id", triage_columns())
    return samples.rule_flag_counts(batch)


def export_samples_by_site(spark: SparkSession, base: str) -> DataFrame:
    return loading.export_by_site(spark, scored_samples(spark, base))


def incremental_site_load(spark: SparkSession, base: str) -> DataFrame:
    """Site-partitioned load of scored samples into a run-versioned table under the checkpoint
    folder, adding only sites not loaded before. Each input folder has a table of its own."""
    source = hashlib.sha1(base.encode()).hexdigest()[:12]
    table = os.path.join(ensure_checkpoint_dir(spark), f"scored_samples_by_site-{source}")
    return loading.incremental_site_load(spark, scored_samples(spark, base), table)


def frequent_diagnosis_codes(spark: SparkSession, base: str) -> DataFrame:
    return cohort.frequent_codes(fhir.conditions(fhir_resources(spark, base)))


def normalize_encounter_times(spark: SparkSession, base: str) -> DataFrame:
    return cohort.encounter_times(fhir.encounters(fhir_resources(spark, base)))


def encounter_lab_window(spark: SparkSession, base: str) -> DataFrame:
    labs = lab_ops.dated(lab_observations(spark, base))
    return cohort.labs_in_encounter(fhir.encounters(fhir_resources(spark, base)), labs)


def fhir_lab_extract(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Lab rows of the cohort's lab codes for encounters that carry a Condition, optionally
    within [start, end] (dates, inclusive)."""
    labs = lab_observations(spark, base).filter(F.col("code").isin(*spec.LAB_CODES))
    if start or end:
        d = F.to_date(F.col("effective_date"))
        if start:
            labs = labs.filter(d >= F.lit(start).cast("date"))
        if end:
            labs = labs.filter(d <= F.lit(end).cast("date"))
    labs = labs.join(cohort.condition_encounters(fhir_resources(spark, base)), "encounter_id", "left_semi")
    cols = ["observation_id", "encounter_id", "code", "display", "unit", "effective_date", "value", "ingested_at"]
    return distinct_rows(labs, "observation_id", cols).select(*cols)


def fhir_validation_report(spark: SparkSession, base: str) -> DataFrame:
    conds = fhir.flatten_conditions(fhir_resources(spark, base))
    labs = distinct_rows(lab_observations(spark, base), "observation_id", lab_ops.LAB_COLUMNS)
    labs = labs.withColumn("value", finite("value"))
    return cohort.null_report(
        {
            "conditions": (conds, ["condition_id", "patient_id", "encounter_id", "recorded_date", "birth_date", "sex"]),
            "labs": (labs, ["observation_id", "encounter_id", "code", "effective_date", "value", "unit"]),
        },
        {"conditions": ["encounter_id"], "labs": ["encounter_id", "value"]},
    )


def lab_ingest_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lab rows with their quarantine reason, read from the two tables that are written: the
    quarantined rows and the clean lab table (clean and late rows)."""
    labs, rejected = lab_observations(spark, base), lab_ops.rejected()
    quarantine = write_side_table(spark, lab_ops.quarantine_reasons(labs.filter(rejected)), "lab_quarantine")
    clean = write_side_table(spark, lab_ops.quarantine_reasons(labs.filter(~rejected)), "lab_clean")
    return spark.read.parquet(quarantine, clean)


def fit_outlier_detectors(spark: SparkSession, base: str) -> DataFrame:
    """Per class: training rows, forest size and LOF neighbours of the fitted detectors."""
    return screening.detector_summary(spark, screening.fit_screen(scored_samples(spark, base)))


def outliers_by_class(spark: SparkSession, base: str) -> DataFrame:
    scored = scored_samples(spark, base)
    return screening.own_class_outliers(scored, screening.fit_screen(scored))


def outliers_all_classes(spark: SparkSession, base: str) -> DataFrame:
    batch = distinct_rows(triage_batch(spark, base), "submission_id", triage_columns())
    return screening.all_class_outliers(batch, "submission_id", screening.fit_screen(scored_samples(spark, base)))


def screen_with_saved_detectors(spark: SparkSession, base: str) -> DataFrame:
    """Triage submissions under every class's detectors, which are fitted and saved first and then only read."""
    folder = fresh_folder(spark, "detectors")
    detectors.save_screen(spark, screening.fit_screen(scored_samples(spark, base)), folder)
    batch = distinct_rows(triage_batch(spark, base), "submission_id", triage_columns())
    return detectors.screen_submissions(batch, detectors.load_screen(spark, folder))


def batch_outlier_triage(spark: SparkSession, base: str) -> DataFrame:
    """Prediction, per-class outlier screening, clinical rules and final flag with a reason for
    each triage submission."""
    batch = distinct_rows(triage_batch(spark, base), "submission_id", triage_columns())
    return screening.triage(batch, scored_samples(spark, base), tree_nodes(spark, base))


def triage_summary(spark: SparkSession, base: str) -> DataFrame:
    return screening.triage_summary(batch_outlier_triage(spark, base))


def outlier_rate_by(spark: SparkSession, base: str) -> DataFrame:
    return screening.outlier_rate_by(batch_outlier_triage(spark, base))


def filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """Correct and wrong predictions removed by the own-class outlier filter, among test rows: those
    that no detector was fitted on."""
    scored = scored_samples(spark, base)
    flags = screening.own_class_outliers(scored, screening.fit_screen(scored))
    tested = samples.confidence_split(scored).filter("role = 'test'").select("sample_id", (F.col("predicted") == F.col("label")).alias("correct"))
    return screening.filter_audit(flags.join(tested, "sample_id"))


def lof_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """Correct and wrong predictions removed by the novelty LOF filter alone."""
    return screening.lof_filter_audit(scored_samples(spark, base))


def isolation_forest_scores(spark: SparkSession, base: str, contamination: float = 0.1) -> DataFrame:
    """Pooled isolation forest over all samples: score, fixed-threshold flag (< -0.5) and the
    flag for the lowest ``contamination`` share (exact quantile of the scores)."""
    rows = features.robust_scaled(scored_samples(spark, base))
    s = outlier_ops.pooled_forest_scores(rows, "sample_id", list(spec.MODEL10))
    from cohortlab.operators.quantiles import exact_percentiles

    cut = exact_percentiles(s.withColumn("_g", F.lit(0)), ["_g"], "iso_score", {"q": contamination}).first()["q"]
    return s.select(
        "sample_id", F.col("iso_score").alias("score"), (F.col("iso_score") < -0.5).alias("outlier_fixed"),
        (F.col("iso_score") < F.lit(cut)).alias("outlier_contamination"),
    )


def lof_novelty(spark: SparkSession, base: str) -> DataFrame:
    return screening.lof_novelty(scored_samples(spark, base))


def characteristics_table(spark: SparkSession, base: str) -> DataFrame:
    return profile.characteristics_table(scored_samples(spark, base), reference_stats(spark, base))


def site_comparison_table(spark: SparkSession, base: str) -> DataFrame:
    return profile.site_comparison_table(scored_samples(spark, base), reference_stats(spark, base))


def triage_stream_rule_flags(spark: SparkSession, base: str) -> DataFrame:
    return stream_jobs.triage_rule_flags(spark, table_path(base, "triage_batch"))


def triage_stream_scores(spark: SparkSession, base: str) -> DataFrame:
    return stream_jobs.triage_scores(spark, table_path(base, "triage_batch"), tree_nodes(spark, base))


def lab_stream_earliest(spark: SparkSession, base: str) -> DataFrame:
    return stream_jobs.lab_earliest(spark, table_path(base, "lab_observations"))


def gated_prediction_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streamed triage submissions: prediction withheld only when every class's detectors
    flag the submission, with warnings. The detectors are fitted on the scored samples when the stream
    first starts and saved beside its progress, so a restarted stream answers as before."""
    path = table_path(base, "triage_batch")
    screen = detectors.first_screen(spark, stream_jobs.detector_folder(spark, path), scored_samples(spark, base))
    return stream_jobs.gated_predictions(spark, path, tree_nodes(spark, base), screen)


def balanced_comparison(spark: SparkSession, base: str) -> DataFrame:
    return classifier.balanced_comparison(scored_samples(spark, base))


def before_after_metrics(spark: SparkSession, base: str) -> DataFrame:
    scored = scored_samples(spark, base)
    return screening.before_after_metrics(scored, screening.fit_screen(scored))


def pca_outlier_free(spark: SparkSession, base: str) -> DataFrame:
    """Two principal components of the held-out samples that the per-class detectors leave."""
    scored = scored_samples(spark, base)
    return screening.pca_outlier_free(scored, screening.fit_screen(scored))


def tree_shap(spark: SparkSession, base: str) -> DataFrame:
    batch = distinct_rows(triage_batch(spark, base), "submission_id", triage_columns())
    return trees.shap_values(batch, tree_nodes(spark, base), "submission_id")


def shap_importance(spark: SparkSession, base: str, top: int = 12) -> DataFrame:
    """Mean attribution per (class, feature) and features ranked by summed absolute class means."""
    phi = tree_shap(spark, base)
    per = phi.groupBy("class", "feature").agg(F.avg("phi").alias("mean_phi"), F.avg(F.abs("phi")).alias("mean_abs_phi"))
    imp = per.groupBy("feature").agg(F.sum(F.abs("mean_phi")).alias("importance"))
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    ranked = imp.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= top)
    return per.join(ranked, "feature").select("class", "feature", "mean_phi", "mean_abs_phi", "importance", "rank")


def reconcile_patients(spark: SparkSession, base: str) -> DataFrame:
    """Linked patient records merged into agreed demographics, one row per member; groups with
    conflicting birth or death dates go to a rejects table."""
    members, rejects = patient_ops.reconcile(fhir_resources(spark, base))
    write_side_table(spark, rejects, "patient_group_rejects")
    return members


def person_level_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Each person once, with the earliest leukemia condition of all their linked records. Rejected
    persons are written with their members and a reason."""
    raw = fhir_resources(spark, base)
    members, agreed, rejected = patient_ops.persons(raw.unionByName(read_table(spark, base, "patient_links")))
    write_side_table(spark, rejected, "rejected_persons")
    return patient_ops.person_cohort(members, agreed, fhir.conditions(raw))


def lof_in_sample(spark: SparkSession, base: str) -> DataFrame:
    """Local outlier factor of every complete sample within the pooled table, itself excluded."""
    return screening.lof_in_sample(scored_samples(spark, base))


def pooled_outlier_filter(spark: SparkSession, base: str) -> DataFrame:
    """Complete samples left for evaluation after a pooled isolation forest (10% contamination)
    and in-sample LOF drop the rows they flag."""
    return screening.pooled_outlier_filter(scored_samples(spark, base))


def leave_one_site_out(spark: SparkSession, base: str) -> DataFrame:
    """Per site: outlier audit of its samples under detectors fitted on all other sites."""
    return screening.leave_one_site_out(scored_samples(spark, base))


def retrain_and_compare(spark: SparkSession, base: str) -> DataFrame:
    """Children-only boosted-tree retraining with early stopping, compared with the current
    model's scores on the held-out rows."""
    return classifier.retrain_and_compare(scored_samples(spark, base))


def retrain_cross_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled child scored by a retrained model that was fitted without it."""
    return classifier.retrain_cross_validation(scored_samples(spark, base))


def bootstrap_replicates(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of every bootstrap replicate per cohort, cutoff and class (2000 resamples)."""
    return evaluation.bootstrap_replicates(scored_samples(spark, base))


def top_labels(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The most frequent diagnosis codes of the Condition resources, ranked, with shares."""
    return cohort.top_labels(fhir.conditions(fhir_resources(spark, base)), top)


def filter_date_range(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Flattened conditions recorded within [start, end] (inclusive dates), sorted by date."""
    return cohort.in_date_range(fhir.flatten_conditions(fhir_resources(spark, base)), "recorded_date", start, end)


def patient_window(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Each patient's conditions, encounters and lab results in the first ``days`` days from the
    earliest dated condition, [start, end)."""
    raw = fhir_resources(spark, base)
    labs = lab_observations(spark, base).filter(F.col("effective_date").isNotNull())
    timeline = cohort.patient_timeline(raw, distinct_rows(labs, "observation_id", ["encounter_id", "effective_date"]))
    return cohort.rows_in_windows(timeline, cohort.diagnosis_windows(fhir.conditions(raw), days))


def coalesce_equivalents(spark: SparkSession, base: str) -> DataFrame:
    """Labs pivoted one column per code, then each alternative code merged into its primary lab
    column where that is missing: the wide route to the same per-encounter lab table."""
    return lab_ops.merged_lab_codes(lab_observations(spark, base))

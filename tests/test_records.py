"""Resources, lab rows, sheets and feature preparation on small made-up rows, with results worked out by hand."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortlab import queries
from cohortlab.operators import preprocess
from cohortlab.plans import cohort, labs, sampling
from cohortlab.sources import fhir

LAB_ROWS = "observation_id string, encounter_id string, code string, effective_date timestamp, value double, unit string"


def day(n, hour=0):
    return datetime(2021, 7, n, hour)


@pytest.fixture(scope="module")
def raw(spark):
    """Two versions of c1, a resent copy of c2, a line that is no JSON, and a condition without anything."""
    def line(kind, resource, version, /, **body):
        return kind, resource, version, day(version), "f", day(9), json.dumps(body)

    def condition(name, version, patient, encounter, *codes):
        return line("Condition", name, version, subject={"reference": f"Patient/{patient}"}, encounter={"reference": f"Encounter/{encounter}"},
                    recordedDate="2021-07-01T10:00:00+02:00", code={"coding": [{"code": c} for c in codes]})

    rows = [
        condition("c1", 1, "p1", "e1", "old"), condition("c1", 2, "p1", "e1", "C91.00", "B"),
        condition("c2", 1, "p2", "e2", "B"), condition("c2", 1, "p2", "e2", "B"), line("Condition", "c3", 1),
        ("Condition", "c4", 1, day(1), "f", day(9), "{broken"),
        line("Patient", "p1", 1, gender="female", birthDate="1990-02-28", name=[{"family": "Made", "given": ["U", "P"]}]),
        line("Patient", "p2", 1, gender="male", birthDate="1990", deceasedDateTime="2021-08-01"),
        line("Encounter", "e1", 1, period={"start": "2021-07-01T10:00:00Z", "end": "2021-07-03T10:00:00Z"}, serviceProvider={"display": "x"}),
        line("Encounter", "e2", 1, period={"start": "2021-07-05T10:00:00Z", "end": "2021-07-04T10:00:00Z"}),
        line("Procedure", "q1", 1, encounter={"reference": "Encounter/e2"}, code={"coding": [{"code": "8-860"}]}),
    ]
    schema = "resource_type string, resource_id string, version_id int, last_updated timestamp, export_file string, exported_at timestamp, body string"
    return spark.createDataFrame(rows, schema).cache()


@pytest.fixture(scope="module")
def observed(spark):
    rows = [
        ("o1", "e1", "zMON#", day(2), 1.0, "G/L"), ("o2", "e1", "zMONOMA", day(1), 9.0, "G/L"), ("o3", "e1", "zMCHC", day(2), 33.0, "g/dl"),
        ("o4", "e2", "zMONOMA", day(2), 5.0, "G/L"), ("o5", "e2", "zMONOMA", day(1), 4.0, "G/L"), ("o6", "e3", "other", day(3, 10), 7.0, "u"),
        ("o7", "e1", "zMCHC", day(2), 34.0, "g/dl"), ("o8", "e1", "other", day(3, 10), 7.0, "u"),
    ]
    return spark.createDataFrame(rows, LAB_ROWS).cache()


def test_conditions_take_the_newest_version(raw):
    found = {r.condition_id: r for r in fhir.flatten_conditions(raw).collect()}
    assert set(found) == {"c1", "c2", "c3"} and found["c1"].condition_codes == ["C91.00", "B"] and found["c3"].condition_codes == []
    assert found["c1"].recorded_date == day(1, 8) and found["c1"].site == "x" and found["c1"].patient_name_given == ["U", "P"]
    assert found["c2"].birth_date is None and found["c2"].sex == "male" and found["c3"].patient_id is None


def test_patients_keep_partial_birth_dates_apart(raw):
    found = {r.patient_id: r for r in fhir.patients(raw).collect()}
    assert (found["p2"].birth_date, found["p2"].birth_precision, found["p2"].deceased) == (None, "year", True)
    assert found["p1"].birth_precision == "day" and found["p1"].deceased is None and found["p1"].linked_ids == []


def test_versions_are_counted(raw):
    found = {r.resource_id: r for r in fhir.latest_versions(raw).collect()}
    assert (found["c1"].version_id, found["c1"].versions, found["c2"].versions) == (2, 2, 1) and len(found) == 9
    assert [r.resource_id for r in fhir.rejects(raw).collect()] == ["c4"]


def test_excluded_encounters_and_shared_keys(raw, observed):
    conditions, excluded = fhir.conditions(raw), cohort.excluded_encounters(fhir.procedures(raw))
    assert [r.encounter_id for r in excluded.collect()] == ["e2"]
    assert {r.condition_id for r in cohort.without_excluded(conditions, excluded).collect()} == {"c1", "c3"}
    assert cohort.exclusion_counts(conditions, excluded).first()[:] == (2, 1, 1)
    found = {r.stage: r[1:] for r in cohort.key_overlap(conditions, observed, excluded).collect()}
    assert found == {"before": (2, 3, 2, 0, 1), "after": (1, 3, 1, 0, 2)}


def test_frequent_codes(raw):
    found = {r.code: r for r in cohort.frequent_codes(fhir.conditions(raw), 0.4).collect()}
    assert set(found) == {"B"} and found["B"].share == pytest.approx(2 / 3) and found["B"].mean_codes == 1


def test_encounter_times_and_labs_inside(raw, observed):
    encounters = fhir.encounters(raw)
    found = {r.encounter_id: r for r in cohort.encounter_times(encounters).collect()}
    assert found["e1"].start_local == day(1, 12) and found["e1"].valid_period and not found["e2"].valid_period
    inside = cohort.labs_in_encounter(encounters, observed).collect()
    assert {r.observation_id for r in inside} == {"o1", "o3", "o7"}  # o2 lies before the start, o8 on the end


def test_units_and_fallback_codes(observed):
    found = {r.observation_id: r for r in labs.convert_units(observed).collect()}
    assert (found["o3"].column, found["o3"].si_value, found["o3"].si_unit) == ("MCHC_g_L", 330, "g/L")
    assert (found["o6"].column, found["o6"].si_value, found["o6"].si_unit) == (None, 7, "u")
    kept = {r.observation_id: (r.code, r.from_fallback) for r in labs.with_fallbacks(observed).collect()}
    assert kept["o5"] == ("zMON#", True) and kept["o1"] == ("zMON#", False) and not {"o2", "o4"} & set(kept)


def test_earliest_lab_breaks_ties_by_id(observed):
    found = {(r.encounter_id, r.code): r.observation_id for r in labs.earliest(observed).collect()}
    assert found["e1", "zMCHC"] == "o3" and found["e2", "zMONOMA"] == "o5" and len(found) == 6


def test_late_and_broken_labs_are_named(spark):
    rows = [("a", day(1), 1.0, day(2)), ("b", None, 1.0, day(2)), ("c", day(1), None, day(2)), ("d", day(1), float("nan"), day(2)), ("e", day(1), 1.0, day(20))]
    df = spark.createDataFrame(rows, "observation_id string, effective_date timestamp, value double, ingested_at timestamp")
    df = df.withColumns({"encounter_id": F.lit("e"), "code": F.lit("k"), "unit": F.lit(" G/L ")})
    found = {r.observation_id: r.reason for r in labs.quarantine_reasons(df).collect()}
    assert found == {"a": None, "b": "no_time", "c": "no_value", "d": "non_finite", "e": "late"}


def test_ingested_labs_come_from_the_clean_and_the_quarantine_table(spark, tmp_path):
    rows = [("a", day(1), 1.0), ("a", day(1), 1.0), ("b", None, None), ("c", day(1), None), ("d", day(1), float("-inf")), ("e", day(1), float("nan")), ("f", day(2), -0.0)]
    df = spark.createDataFrame(rows, "observation_id string, effective_date timestamp, value double")
    df = df.withColumns({"encounter_id": F.lit("e"), "code": F.lit(None).cast("string"), "unit": F.lit(None).cast("string"), "ingested_at": F.lit(day(9))})
    df.write.parquet(str(tmp_path / "lab_observations.parquet"))
    found = queries.lab_ingest_quarantine(spark, str(tmp_path))
    table = F.regexp_extract(F.input_file_name(), "/(lab_[a-z]+)-[^/]*/[^/]*$", 1)
    assert sorted(tuple(r) for r in found.select("observation_id", F.coalesce("reason", F.lit("")), table).collect()) == [
        ("a", "late", "lab_clean"), ("b", "no_time", "lab_quarantine"), ("c", "no_value", "lab_quarantine"),
        ("d", "non_finite", "lab_quarantine"), ("e", "non_finite", "lab_quarantine"), ("f", "", "lab_clean"),
    ]


def test_features_are_filled_and_scaled(spark):
    df = spark.createDataFrame([(1.0, "a"), (3.0, "a"), (None, "b"), (8.0, "b"), (float("nan"), "b")], "age double, label string")
    medians = preprocess.fit_medians(df, ["age"])
    assert medians == {"age": 3.0}
    clean = preprocess.with_model_features(df, ["age"])
    filled = preprocess.impute(clean, medians)
    assert sorted(r.age for r in filled.collect()) == [1, 3, 3, 3, 8]
    fitted = preprocess.fit_standard(filled, ["age"])
    assert (fitted.center["age"], fitted.scale["age"]) == (pytest.approx(3.6), pytest.approx(5.44**0.5))
    robust = preprocess.fit_robust(filled, ["age"])
    assert (robust.center["age"], robust.scale["age"]) == (3, 1)  # quartiles 3 and 3: a range of 0 counts as 1
    r = preprocess.anova_f(filled, "label", ["age"]).first()
    assert r.f_stat == pytest.approx((2 * 1.6**2 + 3 * (14 / 3 - 3.6) ** 2) / ((2 + 50 / 3) / 3)) and (r.n, r.groups) == (5, 2)


def test_split_by_prefix_checks_its_shares(spark):
    ids = spark.createDataFrame([("NOR1",), ("A1",), ("A2",), ("A2",)], "sample_id string")
    found = {r.sample_id: r.split for r in sampling.split_by_prefix(ids).collect()}
    assert found == {"NOR1": "validation", "A1": "train", "A2": "train"}
    with pytest.raises(ValueError):
        sampling.split_by_prefix(ids, ("NOR", "A"))


def test_row_ids_follow_time_then_id(spark):
    rows = [("b", day(2)), ("a", day(2)), ("c", day(1)), ("c", day(1))]
    found = sampling.assign_row_ids(spark.createDataFrame(rows, "submission_id string, submitted_at timestamp"), "R_").collect()
    assert {r.submission_id: r.row_id for r in found} == {"c": "R_000001", "a": "R_000002", "b": "R_000003"}

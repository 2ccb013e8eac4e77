"""Patient reconciliation on hand-built Patient resources (made-up ids and dates for the test)."""

import datetime as dt
import json

from cohortlab import queries
from cohortlab.plans.patients import person_cohort, persons, reconcile
from cohortlab.sources import fhir


def _patient(pid, birth=None, gender=None, died=None, links=(), system="urn:test:a", version=1):
    body = {"resourceType": "Patient", "id": pid, "identifier": [{"system": system, "value": pid.upper()}]}
    if birth:
        body["birthDate"] = birth
    if gender:
        body["gender"] = gender
    if died:
        body["deceasedDateTime"] = died
    if links:
        body["link"] = [{"other": {"reference": f"Patient/{x}"}} for x in links]
    t = dt.datetime(2020, 1, 1)
    return (pid, "Patient", version, t, t, "f1.ndjson", json.dumps(body))


def test_reconcile_groups_chains_and_rejects_conflicts(spark):
    rows = [
        # a - b - c is one group through a chain of links; c exists only as a link target of b.
        _patient("a", "1970-05-01", "male", links=("b",)),
        _patient("b", "1970-05-01", "female", "2020-01-03T00:00:00Z", links=("c",), system="urn:test:b"),
        _patient("b", "1999-01-01", "male", version=0),  # older version, ignored
        # d and e disagree on the birth date.
        _patient("d", "1980-01-01", "male", links=("e",)),
        _patient("e", "1981-01-01", "male"),
        # f and g die more than three days apart.
        _patient("f", "1950", "other", "2010-01-01T00:00:00Z", links=("g",)),
        _patient("g", "1950", None, "2010-01-05T00:00:00Z"),
        # h alone, year-month birth date; i dies before birth; j has no birth date.
        _patient("h", "1990-07", "female"),
        _patient("i", "2000-01-01", "male", "1999-01-01T00:00:00Z"),
        _patient("j", None, "male"),
        (  # a truncated line, skipped
            "k", "Patient", 1, dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), "f1.ndjson", '{"resourceType": "Pat',
        ),
    ]
    raw = spark.createDataFrame(
        rows,
        "resource_id string, resource_type string, version_id int, last_updated timestamp, exported_at timestamp, "
        "export_file string, body string",
    )
    members, rejects = reconcile(raw)
    got = {r["patient_id"]: r for r in members.collect()}
    assert sorted(got) == ["a", "b", "c", "h"]
    for p in "abc":
        assert got[p]["group_id"] == "a" and got[p]["group_size"] == 3
        assert got[p]["birth_date"] == dt.date(1970, 5, 1)
        assert got[p]["sex"] == "unknown"
        assert got[p]["deceased_date"] == dt.date(2020, 1, 3)
        assert got[p]["identifier_systems"] == "urn:test:a,urn:test:b"
    assert got["h"]["birth_date"] == dt.date(1990, 7, 1) and got["h"]["sex"] == "female" and got["h"]["group_size"] == 1
    bad = {r["group_id"]: r["reason"] for r in rejects.collect()}
    assert bad == {
        "d": "several birth dates",
        "f": "death dates more than three days apart",
        "i": "death before birth",
        "j": "no birth date",
    }


def test_top_labels_counts_every_code_and_ranks_ties_by_code(spark):
    from cohortlab.plans.cohort import top_labels

    rows = [("c1", ["C92.00", "C91.00"]), ("c2", ["C92.00"]), ("c3", []), ("c4", ["C91.00", "Z00", "C92.00"]), ("c5", ["Z00"])]
    df = spark.createDataFrame(rows, "condition_id string, condition_codes array<string>")
    got = [(r["rank"], r["code"], r["n"]) for r in top_labels(df, top=2).orderBy("rank").collect()]
    assert got == [(1, "C92.00", 3), (2, "C91.00", 2)]
    r = top_labels(df, top=5).filter("code = 'Z00'").first()
    assert r["share"] == 2 / 7 and r["mean_codes"] == 7 / 5


def test_date_range_is_closed_drops_undated_and_sorts(spark):
    import datetime as dt

    from cohortlab.plans.cohort import in_date_range

    t = dt.datetime
    rows = [("b", t(2020, 1, 5, 12)), ("a", t(2020, 1, 1)), ("c", None), ("d", t(2020, 1, 6)), ("e", t(2019, 12, 31, 23))]
    df = spark.createDataFrame(rows, "id string, recorded_date timestamp")
    got = [r["id"] for r in in_date_range(df, "recorded_date", "2020-01-01", "2020-01-05").collect()]
    assert got == ["a", "b"]
    assert [r["id"] for r in in_date_range(df, "recorded_date").collect()] == ["e", "a", "b", "d"]


def test_rows_in_windows_half_open_with_open_bounds(spark):
    import datetime as dt

    from cohortlab.plans.cohort import rows_in_windows

    t = dt.datetime
    timeline = spark.createDataFrame(
        [("p1", "Condition", "c1", t(2020, 1, 1)), ("p1", "Observation", "o1", t(2020, 1, 31)),
         ("p1", "Observation", "o2", t(2020, 1, 30, 23)), ("p2", "Encounter", "e1", t(2019, 1, 1)),
         ("p3", "Encounter", "e2", t(2021, 1, 1))],
        "patient_id string, resource string, resource_id string, at timestamp",
    )
    windows = spark.createDataFrame(
        [("p1", t(2020, 1, 1), t(2020, 1, 31)), ("p2", None, t(2019, 1, 2))], "patient_id string, start timestamp, end timestamp"
    )
    assert sorted(r["resource_id"] for r in rows_in_windows(timeline, windows).collect()) == ["c1", "e1", "o2"]
    got = rows_in_windows(timeline, windows, start_inclusive=False, end_inclusive=True).collect()
    assert sorted(r["resource_id"] for r in got) == ["e1", "o1", "o2"]


RESOURCES = (
    "resource_id string, resource_type string, version_id int, last_updated timestamp, exported_at timestamp, "
    "export_file string, body string"
)


def _condition(cid, patient, code, recorded=None):
    body = {"resourceType": "Condition", "id": cid, "subject": {"reference": f"Patient/{patient}"}, "code": {"coding": [{"code": code}]}}
    t = dt.datetime(2020, 1, 1)
    return (cid, "Condition", 1, t, t, "f1.ndjson", json.dumps(body | ({"recordedDate": recorded} if recorded else {})))


def test_each_person_counts_once(spark):
    rows = [
        # a, b and c are one person whose partial birth dates agree; "gone" has no record, so it doesn't join a and d.
        _patient("c", "1946", "male", links=("b", "gone")),
        _patient("b", "1946-05-03", None, "2021-03-01T10:00:00Z"),
        _patient("a", None, "male", "2021-03-04T10:00:00Z", links=("b",)),
        _patient("d", "1980-02", "female", links=("gone",)),
        # e and f disagree in the month, g has no date, h and i die too far apart, j dies before birth.
        _patient("e", "1950-01", links=("f",)),
        _patient("f", "1950-02-01"),
        _patient("g"),
        _patient("h", "1950", None, "2021-03-01T10:00:00Z", links=("i",)),
        _patient("i", "1950", None, "2021-03-04T10:00:01Z"),
        _patient("j", "2000-01-02", None, "2000-01-01T23:59:59Z"),
        _patient("k", "1990-01-01", "male", links=("l",)),
        _patient("l", "1990-01-01", "female"),
        _condition("1", "a", "C92.40"), _condition("2", "c", "C91.00", "2020-05-02T00:00:00Z"), _condition("3", "b", "I10", "2001-01-01T00:00:00Z"),
        _condition("4", "d", "C92.00"), _condition("5", "e", "C92.00"), _condition("6", "k", "I10"),
    ]
    raw = spark.createDataFrame(rows, RESOURCES)
    members, agreed, rejected = persons(raw)
    found = {r.person_id: r for r in person_cohort(members, agreed, fhir.conditions(raw)).collect()}
    assert sorted(found) == ["a", "d"]
    a, d = found["a"], found["d"]
    assert (a.records, a.birth_date, a.sex, a.condition_id, a.label, a.age) == (3, dt.date(1946, 5, 3), "male", "2", "ALL", 73)
    assert (d.records, d.birth_date, d.sex, d.condition_id, d.recorded_date, d.label, d.age) == (1, None, "female", "4", None, "AML", None)
    assert {r.person_id: r.sex for r in agreed.collect()}["k"] == "unknown"
    assert {(r.person_id, r.patient_id, r.reason) for r in rejected.collect()} == {
        ("e", "e", "birth dates disagree"), ("e", "f", "birth dates disagree"), ("g", "g", "no birth date"), ("j", "j", "death before birth"),
        ("h", "h", "deaths more than three days apart"), ("h", "i", "deaths more than three days apart"),
    }


def test_persons_of_the_whole_tables(spark, small):
    found = queries.person_level_cohort(spark, small)
    assert found.count() == found.select("person_id").distinct().count() > 0
    assert found.filter("records > 1").count() > 0

"""Exported FHIR files, with broken lines and entries made up for the test."""

import datetime
import json

import pytest

from cohortlab.sources.fhir_files import SMALL_FILE, intact_entries, observations, read_exports

PATIENT = {"resourceType": "Patient", "id": "p1", "meta": {"lastUpdated": "2020-03-01T12:00:00+02:00"}, "name": [{"family": "Müller, {x}"}]}
RESULT = {
    "resourceType": "Observation",
    "id": "o1",
    "code": {"coding": [{"code": "zMCV", "display": " MCV "}, {"code": "other"}]},
    "effectiveDateTime": "2020-03-01T10:00:00.123456",
    "valueQuantity": {"value": 0.30000000000000004, "unit": "fl"},
    "encounter": {"reference": "Encounter/e1"},
}
BARE = {"resourceType": "Observation", "id": "o2"}


@pytest.fixture
def exports(tmp_path):
    lines, bundles = tmp_path / "lines", tmp_path / "bundles"
    (lines / "day").mkdir(parents=True)
    bundles.mkdir()
    whole = json.dumps(PATIENT, ensure_ascii=False)
    (lines / "day" / "a.ndjson").write_text("\n".join([whole, whole[:50], '{"resourceType": "Patient"}', "[1]", whole]) + "\n", encoding="utf-8")
    entries = [{"fullUrl": "x", "resource": RESULT}, {"resource": {"id": "untyped"}}, {"resource": BARE}]
    good = json.dumps({"resourceType": "Bundle", "entry": entries}, indent=1)
    (bundles / "good.json").write_text(good)
    broken = json.dumps({"resourceType": "Bundle", "entry": [{"resource": RESULT | {"id": i}} for i in ("o3", "o4", "o5", "o6")]})
    broken = broken.replace('"id": "o4"', '"id": o4"')  # a lost quotation mark in the second entry
    (bundles / "broken.json").write_text(broken[:-40])  # and the file is cut off in the last
    (bundles / "none.json").write_text("not a Bundle")
    return str(lines), str(bundles)


@pytest.mark.parametrize("store", [False, True])
def test_one_bad_line_or_entry_never_loses_its_neighbours(spark, exports, store):
    resources, malformed = read_exports(spark, *exports, store=store)
    rows = resources.collect()
    assert sorted((r.format, r.resource_type, r.resource_id) for r in rows) == [
        *[("bundle", "Observation", o) for o in ("o1", "o2", "o3", "o5")], *[("ndjson", "Patient", "p1")] * 2,
    ]
    assert all(json.loads(r.body) in (PATIENT, BARE) or json.loads(r.body) == RESULT | {"id": r.resource_id} for r in rows)
    moment = spark.sql("select timestamp'2020-03-01T10:00:00Z'").first()[0]
    assert {r.last_updated for r in rows if r.format == "ndjson"} == {moment}
    bad = malformed.collect()
    assert sorted(r.file.rsplit("/", 1)[1] for r in bad) == ["a.ndjson"] * 3 + ["broken.json"] * 2 + ["good.json", "none.json"]
    texts = [r.text for r in bad]
    assert "[1]" in texts and "not a Bundle" in texts and any('"id": o4"' in t and "o5" not in t for t in texts)


def test_stored_exports_are_not_read_again(spark, exports):
    old = PATIENT | {"id": "p0", "meta": {"lastUpdated": "1500-01-01T00:00:00Z"}}
    with open(f"{exports[0]}/old.ndjson", "w") as out:
        out.write(json.dumps(old))
    direct, stored = read_exports(spark, *exports), read_exports(spark, *exports, store=True)
    for a, b in zip(direct, stored):
        assert sorted(map(str, a.drop("v").collect())) == sorted(map(str, b.drop("v").collect()))
        assert all("/export-texts-" in f for f in b.inputFiles())
    assert sorted(map(str, observations(direct[0]).collect())) == sorted(map(str, observations(stored[0]).collect()))


def test_small_bundle_files_share_tasks_and_large_ones_do_not(spark, tmp_path):
    for i in range(64):
        (tmp_path / f"{i}.json").write_text(json.dumps({"entry": [{"resource": BARE | {"id": f"small{i}"}}]}))
    for i in range(3):
        (tmp_path / f"large{i}.json").write_text(json.dumps({"entry": [{"resource": BARE | {"id": f"large{i}", "note": "x" * SMALL_FILE}}]}))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")  # each file is planned as a task
    try:
        resources = read_exports(spark, bundles=str(tmp_path))[0]
        assert resources.rdd.getNumPartitions() == 64 // 16 + 3
        assert sorted(r.resource_id for r in resources.select("resource_id").collect()) == sorted([f"small{i}" for i in range(64)] + [f"large{i}" for i in range(3)])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_whole_resources_are_not_built_to_look_at_type_and_id(spark, exports):
    for rows in read_exports(spark, bundles=exports[1]):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if "Filter" in line and "resourceType" in line]
        assert filters and not any("VariantType" in line for line in filters)


def test_bundles_without_entries_and_with_odd_ones(spark, tmp_path):
    # Made up for the test: no entries, no list of entries, an entry that is null and one that comes twice.
    for name, entries in {"empty": [], "text": "none", "odd": [None, {"resource": BARE}, {"resource": BARE}, 7]}.items():
        (tmp_path / f"{name}.json").write_text(json.dumps({"entry": entries}))
    resources, malformed = read_exports(spark, bundles=str(tmp_path))
    assert [r.resource_id for r in resources.collect()] == ["o2", "o2"]
    assert sorted((r.file.rsplit("/", 1)[1], r.text) for r in malformed.collect()) == [
        ("odd.json", "7"), ("odd.json", "null"), ("text.json", '{"entry": "none"}'),
    ]


def test_observations_become_typed_rows(spark, exports):
    rows = {r.observation_id: r for r in observations(read_exports(spark, bundles=exports[1])[0]).collect()}
    assert tuple(rows["o1"]) == ("o1", "zMCV", " MCV ", datetime.datetime(2020, 3, 1, 10, 0, 0, 123456), 0.30000000000000004, "fl", "e1")
    assert tuple(rows["o2"]) == ("o2", *[None] * 6)


def test_intact_entries_of_broken_text():
    assert intact_entries('{"entry": [') == [] and intact_entries("") == [""]
    text = '{"entry": [{"resource": {"a": 1}}, {"resource": {"b": {"resource": 2}, }}, {"resource": {"c": 3}'
    assert intact_entries(text) == ['{"resource": {"a": 1}}', '{"resource": {"b": {"resource": 2}, }}', '{"resource": {"c": 3}']


def test_a_place_to_read_is_needed(spark):
    with pytest.raises(ValueError):
        read_exports(spark)

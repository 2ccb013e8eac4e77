"""Jobs on small hand-made rows whose results are worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cohortlab import queries
from cohortlab.operators import trees
from cohortlab.operators.graph import connected_components
from cohortlab.plans import cohort, loading, results, sampling, screening


def test_long_chain_is_one_component(spark):
    edges = [(i, i + 1) for i in range(1, 700)] + [(1000, 1001), (1002, 1002), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.vertex: r.component for r in found} == {**{i: 1 for i in range(1, 701)}, 1000: 1000, 1001: 1000, 1002: 1002}


def test_earliest_condition_may_lack_a_date_but_no_later_one_replaces_it(spark):
    rows = [("a", "c1", "e1", None), ("b", "c2", None, "2020-01-01"), ("b", "c3", "e3", "2021-01-01"), ("c", "c5", "e5", "2020-01-01"), ("c", "c4", "e4", "2020-01-01")]
    df = spark.createDataFrame(rows, "patient_id string, condition_id string, encounter_id string, d string")
    found = cohort.earliest_conditions(df.withColumn("recorded_date", F.to_timestamp("d"))).collect()
    assert sorted((r.patient_id, r.condition_id) for r in found) == [("a", "c1"), ("c", "c4")]


SAMPLES = "sample_id string, site string, age double, label string"


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_by_site_reads_back_unchanged(spark, fmt):
    rows = [("s1", "x", 1.5, "ALL"), ("s1", "x", 1.5, "ALL"), ("s2", "y", None, None)]
    back = loading.export_by_site(spark, spark.createDataFrame(rows, SAMPLES), fmt)
    assert back.columns == ["sample_id", "site", "age", "label"]
    assert sorted(map(tuple, back.collect())) == rows


def test_incremental_load_keeps_input_folders_apart(spark, tmp_path):
    for folder, ids in (("one", ["a", "a", "b"]), ("two", ["c", "d", "e"])):
        rows = [(i, "x", 1.0, "ALL") for i in ids]
        spark.createDataFrame(rows, SAMPLES).write.parquet(str(tmp_path / folder / "scored_samples.parquet"))
    found = [{r.sample_id for r in queries.incremental_site_load(spark, str(tmp_path / f)).collect()} for f in ("one", "two", "one")]
    assert found == [{"a", "b"}, {"c", "d", "e"}, {"a", "b"}]


def test_site_loads_keep_names_and_read_current_runs_only(spark, tmp_path):
    def load(rows, rerun=False):
        found = loading.incremental_site_load(spark, spark.createDataFrame(rows, SAMPLES), str(tmp_path / "t"), rerun)
        assert found.columns == ["sample_id", "site", "age", "label", "load_run"]
        return sorted((r.sample_id, r.site, r.age) for r in found.collect())

    assert load([]) == []
    assert load([("a", "007", 1.0, "ALL")] * 2) == [("a", "007", 1.0)]
    assert load([("a", "007", 9.0, "ALL"), ("b", "12", 2.0, None)]) == [("a", "007", 1.0), ("b", "12", 2.0)]
    assert load([("a", "007", 9.0, "ALL"), ("b", "12", 3.0, None)], rerun=True) == [("a", "007", 9.0), ("b", "12", 3.0)]
    assert loading.current_runs(spark, str(tmp_path / "t")).select("load_run").distinct().count() == 1
    files = loading.loaded_table(spark, str(tmp_path / "t"), spark.createDataFrame([], SAMPLES).schema).inputFiles()
    assert len({f.split("run=")[1].split("/")[0] for f in files}) == 1


def test_site_performance_takes_cohorts_from_the_cells(spark):
    value = "{'AUC': [0.91, 0.9, 0.92]}"
    rows = [("f1", "x", "overall - infants", "ALL", value), ("f2", "x", "overall - infants", "ALL", "nan"), ("f1", "y", "no cutoff - adults", "AML", None)]
    found = results.site_performance_table(spark.createDataFrame(rows, "file_name string, site string, column_header string, class string, cell string"))
    table = {(r.site, r.cohort, r["class"], r.metric): (r.overall, r.has_results) for r in found.collect()}
    assert len(table) == 2 * 2 * 2 * 5
    assert table["x", "infants", "ALL", "AUC"] == ("0.91 [0.90-0.92]", True)
    assert table["x", "infants", "AML", "AUC"] == ("N/A", True) and table["y", "adults", "AML", "F1"] == ("N/A", False)


def node(tree, n, feature=None, yes=None, no=None, missing=None, leaf=None):
    return ("m", 0, "ALL", tree, n, feature, 1.0 if feature else None, yes, no, missing, leaf, 1.0)


def test_tree_defects_keep_a_depth_that_is_defined(spark):
    """Made-up broken trees: a leaf without value, a split without default side, a cycle."""
    rows = [node(0, 0, "a", 1, 2, 1), node(0, 1, leaf=0.1), node(0, 2, "b", 3, 4, 3), node(0, 3), node(0, 4, leaf=0.1)]
    rows += [node(1, 0, "a", 1, 2, None), node(1, 1, leaf=0.1), node(1, 2, leaf=0.1)]
    rows += [node(2, 0, "a", 1, 2, 1), node(2, 1, "a", 0, 2, 0), node(2, 2, leaf=0.1)]
    schema = ("model_id string, class_index int, class string, tree int, node int, feature string, threshold double, "
              "yes int, no int, missing int, leaf double, cover double")
    found = {r.tree: (r.defect, r.depth) for r in trees.tree_structure(spark.createDataFrame(rows, schema)).collect()}
    assert found == {0: ("leaf_without_value", 2), 1: ("bad_missing", 1), 2: ("cycle", None)}


def test_class_counts_are_matched(spark):
    rows = [(f"c{i}", 5.0, "ALL") for i in range(7)] + [(f"a{i}", 50.0, "ALL") for i in range(3)]
    rows += [(f"d{i}", 5.0, "AML") for i in range(2)] + [(f"b{i}", 50.0, "AML") for i in range(9)] + [("e", 5.0, "APL")]
    found = sampling.match_class_counts(spark.createDataFrame(rows, "sample_id string, age double, label string")).collect()
    by = {label: sorted((r.draw, r.sample_id) for r in found if r.label == label) for label in ("ALL", "AML", "APL")}
    assert [d for d, _ in by["ALL"]] == list(range(1, 8)) and {s for _, s in by["ALL"]} <= {"a0", "a1", "a2"}
    assert [d for d, _ in by["AML"]] == [1, 2] and len({s for _, s in by["AML"]}) == 2 and not by["APL"]


def test_lof_audit_counts_the_test_rows(spark, small):
    scored = spark.read.parquet(f"{small}/scored_samples.parquet")
    rows = queries.lof_filter_audit(spark, small).collect()
    flags = {r.sample_id: r.outlier for r in screening.lof_novelty(scored).collect()}
    (whole,) = [r for r in rows if r["class"] == "all"]
    assert whole.correct is None and (whole.total, whole.removed) == (len(flags), sum(flags.values()))
    assert sum(r.total for r in rows) == 2 * whole.total
    assert all(r.kept == r.total - r.removed and r.removed_pct == pytest.approx(100 * r.removed / r.total) for r in rows)

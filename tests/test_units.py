"""Small hand-built inputs with odd rows, checked against brute-force or closed-form results."""

import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cohortlab.functions.columns import argmax_class, rule_labels, sanitize_nonfinite
from cohortlab.functions.formatting import fixed
from cohortlab.operators.quantiles import exact_percentiles
from cohortlab.operators import trees
from cohortlab.plans.cohort import collapse_codes, completed_years, label_from_code


def test_exact_percentiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(1)
    vals = {g: [float(x) for x in rng.integers(0, 7, size=n)] for g, n in (("a", 1), ("b", 2), ("c", 57))}
    rows = [(g, v) for g, vs in vals.items() for v in vs] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for g, vs in vals.items():
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(float(np.percentile(vs, p * 100)))
        assert got[g]["n"] == len(vs)


def test_formatting_rounds_half_away_from_the_exact_value(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,), (None,), (float("nan"),), (1e-9,)], "x double")
    got = [r[0] for r in df.select(fixed(F.col("x"), 2)).collect()]
    assert got == ["2.67", "0.13", "-0.13", "-", "-", "0.00"]


def test_argmax_ties_go_to_the_earlier_class_and_nan_is_null(spark):
    df = spark.createDataFrame(
        [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (float("nan"), 0.3, 0.1), (None, None, None)], "a double, b double, c double"
    )
    pred, top = argmax_class({"ALL": "a", "AML": "b", "APL": "c"})
    got = [(r[0], r[1]) for r in df.select(pred, top).collect()]
    assert got == [("ALL", 0.4), ("AML", 0.4), ("AML", 0.3), (None, None)]


def test_clinical_rules_fire_null_safe_and_in_order(spark):
    # Made-up lab values chosen to hit rule boundaries.
    rows = [
        Row(WBC_G_L=25.0, Platelets_G_L=100.0, neutrophil_ratio=0.9, neutrophils_per_ul=30000.0),
        Row(WBC_G_L=12.0, Platelets_G_L=151.0, neutrophil_ratio=None, neutrophils_per_ul=500.0),
        Row(WBC_G_L=None, Platelets_G_L=None, neutrophil_ratio=None, neutrophils_per_ul=None),
        Row(WBC_G_L=2.0, Platelets_G_L=100.0, neutrophil_ratio=60.0, neutrophils_per_ul=float("nan")),
    ]
    df = spark.createDataFrame(rows)
    labels, flagged = rule_labels()
    got = [(r[0], r[1]) for r in df.select(labels, flagged).collect()]
    assert got[0] == ("WBC>20_Neut>20%:less_likely_leukemia; Neut>80%:not_acute_leukemia_Sepsis; NeutAbs>20.5:unlikely_leukemia", 1)
    assert got[1] == ("WBC_12-18_Plt>150:likely_infection_not_AL; NeutAbs<1.0_Plt>150:unlikely_AL", 1)
    assert got[2] == ("", 0)
    assert got[3] == ("WBC<4_Neut>40%:less_likely_leukemia", 1)


def test_sanitize_is_idempotent_and_leaves_no_non_finite(spark):
    df = spark.createDataFrame([(float("inf"), "x"), (float("nan"), None), (1.5, "y")], "v double, s string")
    once = sanitize_nonfinite(df)
    twice = sanitize_nonfinite(once)
    assert [tuple(r) for r in once.collect()] == [(None, "x"), (None, None), (1.5, "y")]
    assert once.collect() == twice.collect()


def test_codes_labels_and_completed_years(spark):
    df = spark.createDataFrame([([],), (["C92.40"],), (["C92.00", "C91.00"],), (["c92.40"],)], "codes array<string>")
    got = [tuple(r) for r in df.select(collapse_codes(F.col("codes")), collapse_codes(F.col("codes"), "none"),
                                        label_from_code(collapse_codes(F.col("codes")))).collect()]
    assert got == [(None, None, None), ("C92.40", "C92.40", "APL"), ("C91.00", None, "ALL"), ("c92.40", "c92.40", None)]
    ages = spark.createDataFrame([("2000-02-29", "2001-02-28"), ("2000-02-29", "2001-03-01"), ("1990-06-15", "2020-06-14")], "b string, a string")
    got = [r[0] for r in ages.select(completed_years(F.to_date("b"), F.to_date("a"))).collect()]
    assert got == [0, 1, 29]


def _route(rows, x):
    """Brute-force margin of one tree for a dict of feature values (None = missing)."""
    node = rows[0]
    while node["feature"] is not None:
        v = x.get(node["feature"])
        if v is None or (isinstance(v, float) and math.isnan(v)):
            nxt = node["missing"]
        else:
            nxt = node["yes"] if np.float32(v) < np.float32(node["threshold"]) else node["no"]
        node = rows[nxt]
    return node["leaf"]


def test_tree_scoring_matches_brute_force_routing_with_missing_and_float32(spark):
    # A made-up two-class-tree model; the threshold 0.1 is not exact in float32.
    nodes = [
        ("m", 0, "ALL", 0, 0, "a", 0.1, 1, 2, 2, None, 10.0), ("m", 0, "ALL", 0, 1, None, None, None, None, None, 0.5, 4.0),
        ("m", 0, "ALL", 0, 2, None, None, None, None, None, -0.5, 6.0),
        ("m", 1, "AML", 0, 0, "b", 2.0, 1, 2, 1, None, 10.0), ("m", 1, "AML", 0, 1, None, None, None, None, None, 0.25, 5.0),
        ("m", 1, "AML", 0, 2, None, None, None, None, None, -0.25, 5.0),
        ("m", 2, "APL", 0, 0, None, None, None, None, None, 0.0, 10.0),
    ]
    schema = ("model_id string, class_index int, class string, tree int, node int, feature string, threshold double, "
              "yes int, no int, missing int, leaf double, cover double")
    node_df = spark.createDataFrame(nodes, schema)
    rows = [("r1", 0.1, 1.0), ("r2", 0.09999999, 3.0), ("r3", None, None), ("r4", float("nan"), 2.0)]
    df = spark.createDataFrame(rows, "id string, a double, b double")
    got = {r["id"]: r for r in trees.score(df, node_df, "id").collect()}
    by_class = {}
    for n in nodes:
        by_class.setdefault(n[1], {})[n[4]] = dict(zip(["feature", "threshold", "yes", "no", "missing", "leaf"], n[5:11]))
    for rid, a, b in rows:
        margins = [_route(by_class[c], {"a": a, "b": b}) for c in range(3)]
        e = np.exp(np.array(margins) - max(margins))
        p = e / e.sum()
        for c, name in enumerate(("ALL", "AML", "APL")):
            assert got[rid][f"margin_{name}"] == pytest.approx(margins[c])
            assert got[rid][f"p_{name}"] == pytest.approx(p[c])


def test_tree_structure_reports_defects(spark):
    # Made-up broken trees: a dangling child, a missing root, a bad missing branch.
    nodes = [
        ("m", 0, "ALL", 0, 0, "a", 1.0, 1, 5, 1, None, 1.0), ("m", 0, "ALL", 0, 1, None, None, None, None, None, 0.1, 1.0),
        ("m", 0, "ALL", 1, 1, None, None, None, None, None, 0.1, 1.0),
        ("m", 0, "ALL", 2, 0, "a", 1.0, 1, 2, 3, None, 1.0), ("m", 0, "ALL", 2, 1, None, None, None, None, None, 0.1, 1.0),
        ("m", 0, "ALL", 2, 2, None, None, None, None, None, 0.1, 1.0), ("m", 0, "ALL", 2, 3, None, None, None, None, None, 0.1, 1.0),
        ("m", 0, "ALL", 3, 0, "a", 1.0, 1, 2, 1, None, 1.0), ("m", 0, "ALL", 3, 1, None, None, None, None, None, 0.1, 1.0),
        ("m", 0, "ALL", 3, 2, None, None, None, None, None, 0.2, 1.0),
    ]
    schema = ("model_id string, class_index int, class string, tree int, node int, feature string, threshold double, "
              "yes int, no int, missing int, leaf double, cover double")
    got = {r["tree"]: (r["defect"], r["depth"]) for r in trees.tree_structure(spark.createDataFrame(nodes, schema)).collect()}
    assert got == {0: ("dangling_child", 1), 1: ("no_root", None), 2: ("bad_missing", 1), 3: (None, 1)}
    with pytest.raises(ValueError):
        trees.validated_model(spark.createDataFrame(nodes, schema))

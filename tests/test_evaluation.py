import pytest
from pyspark.sql import Row

from cohortlab import queries
from cohortlab.operators.metrics import ovr_auc
from cohortlab.sql import reference_sql
from conftest import assert_same, duck


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_evaluation_grid_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same(queries.evaluation_grid(spark, base), duck(base), reference_sql("evaluation_grid"))


def brute_auc(rows):
    pos = [s for s, y in rows if y]
    neg = [s for s, y in rows if not y]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_matches_pair_count_with_ties_and_odd_rows(spark):
    # Scores with ties, a class with no positives and a group with one row.
    data = [
        ("g1", "ALL", 0.9, 0.1, 0.0), ("g1", "AML", 0.9, 0.05, 0.05), ("g1", "ALL", 0.2, 0.7, 0.1),
        ("g1", "AML", 0.2, 0.8, 0.0), ("g1", "AML", 0.5, 0.5, 0.0), ("g1", "ALL", 0.5, 0.4, 0.1),
        ("g2", "ALL", 0.3, 0.3, 0.4),
    ]
    df = spark.createDataFrame([Row(g=g, label=l, p_ALL=a, p_AML=b, p_APL=c) for g, l, a, b, c in data])
    got = {(r["g"], r["class"]): r["auc"] for r in ovr_auc(df, ["g"]).collect()}
    for g in ("g1", "g2"):
        for k, c in enumerate(("ALL", "AML", "APL")):
            rows = [(d[2 + k], d[1] == c) for d in data if d[0] == g]
            want = brute_auc(rows)
            assert (got[(g, c)] is None) == (want is None)
            if want is not None:
                assert got[(g, c)] == pytest.approx(want, abs=1e-12)


def test_auc_negated_scores_give_complement(spark):
    data = [(f"s{i}", ("ALL", "AML", "APL")[i % 3], (i * 37 % 11) / 11, (i * 13 % 7) / 7, (i * 5 % 3) / 3) for i in range(60)]
    df = spark.createDataFrame(data, "sample_id string, label string, p_ALL double, p_AML double, p_APL double")
    neg = df.selectExpr("sample_id", "label", "1 - p_ALL AS p_ALL", "1 - p_AML AS p_AML", "1 - p_APL AS p_APL")
    a = {r["class"]: r["auc"] for r in ovr_auc(df, []).collect()}
    b = {r["class"]: r["auc"] for r in ovr_auc(neg.repartition(7), []).collect()}
    for c in a:
        assert a[c] + b[c] == pytest.approx(1.0, abs=1e-12)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_wide_route_with_merged_codes_equals_the_lab_pivot(spark, folder, request):
    base = request.getfixturevalue(folder)
    a = queries.coalesce_equivalents(spark, base)
    b = queries.pivot_labs(spark, base).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

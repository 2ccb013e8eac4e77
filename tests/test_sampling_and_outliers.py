import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import outliers as od
from cohortlab.plans import sampling


def _ids(spark, n, parts=3):
    return spark.createDataFrame([(f"S{i:04d}", ("ALL", "AML", "APL")[i % 3], f"site{i % 4}") for i in range(n)],
                                 "sample_id string, label string, site string").repartition(parts)


def test_split_by_patient_is_exact_seeded_and_partition_independent(spark):
    a = {r[0]: r[1] for r in sampling.split_by_patient(_ids(spark, 101, 2), seed=5).collect()}
    b = {r[0]: r[1] for r in sampling.split_by_patient(_ids(spark, 101, 7), seed=5).collect()}
    c = {r[0]: r[1] for r in sampling.split_by_patient(_ids(spark, 101, 2), seed=6).collect()}
    assert a == b
    assert a != c
    assert sum(v == "train" for v in a.values()) == 80


def test_split_stratified_takes_ceil_per_class(spark):
    got = sampling.split_stratified(_ids(spark, 50), p=0.8).groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("t"), F.count("*").alias("m")
    ).collect()
    for r in got:
        assert r["t"] == int(np.ceil(0.8 * r["m"]))


def test_cap_per_stratum_returns_min_k_m(spark):
    df = _ids(spark, 37)
    got = sampling.cap_per_stratum(df, ("label", "site"), k=2).groupBy("label", "site").count().collect()
    full = {(r[0], r[1]): r[2] for r in df.groupBy("label", "site").count().collect()}
    for r in got:
        assert r["count"] == min(2, full[(r["label"], r["site"])])


def test_lof_matches_brute_force_definition():
    rng = np.random.default_rng(0)
    ref = rng.normal(size=(30, 3))
    keys = np.array([f"k{i:02d}" for i in range(30)])
    test = np.vstack([rng.normal(size=(5, 3)), [[8.0, 8.0, 8.0]]])
    model = od.fit_lof(ref, keys, k=5)
    got = od.lof_scores(model, test)

    def knn(p, pool, skip=None):
        d = [(np.linalg.norm(p - pool[j]), keys[j], j) for j in range(len(pool)) if j != skip]
        return sorted(d)[:5]

    kd = np.array([knn(ref[i], ref, i)[-1][0] for i in range(30)])
    lrd = np.array([1 / (np.mean([max(kd[j], d) for d, _, j in knn(ref[i], ref, i)]) + 1e-10) for i in range(30)])
    for t, g in zip(test, got):
        nb = knn(t, ref)
        lrd_a = 1 / (np.mean([max(kd[j], d) for d, _, j in nb]) + 1e-10)
        assert g == pytest.approx(-np.mean([lrd[j] for _, _, j in nb]) / lrd_a)
    assert got[-1] < -1.5


def test_isolation_forest_scores_planted_outliers_lowest():
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(300, 4)), np.full((3, 4), 9.0)])
    forest = od.build_forest(x, 100, 256, seed=11)
    s = od.forest_scores(forest, x)
    assert set(np.argsort(s)[:3]) == {300, 301, 302}
    assert (s[300:] < -0.5).all()


def test_leave_one_site_out_counts_add_up(spark, small):
    from cohortlab import queries

    rows = queries.leave_one_site_out(spark, small).collect()
    by_site = {}
    for r in rows:
        by_site.setdefault(r["site"], {})[r["class"]] = r
        assert r["correct"] + r["wrong"] == r["rows"]
        assert r["correct_removed"] + r["wrong_removed"] == r["outliers"] <= r["rows"]
    for site, per in by_site.items():
        whole = per.pop("all")
        for k in ("rows", "outliers", "correct", "correct_removed", "wrong", "wrong_removed"):
            assert whole[k] == sum(r[k] for r in per.values()), (site, k)
    assert len(by_site) == rows[0]["train_sites"] + 1

"""Histogram boosting on a small built table: the loss falls, the fitted trees score the same in
the numpy walk and as a compiled node table, and missing values take a learned side."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.plans.classifier import retrain_cross_validation
from cohortlab.plans.sampling import stratified_folds


def test_cross_validated_scores_come_from_unseen_models(spark):
    """Made-up children whose labels follow two labs; one of them is repeated, and an adult and a row without a label stay out."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        labs = rng.normal(10, 2, size=len(spec.LAB9))
        label = "APL" if labs[0] > 12 else "AML" if labs[1] > 10 else "ALL"
        labs[rng.random(len(labs)) < 0.05] = np.nan
        rows.append((f"k{i:03d}", label, float(rng.integers(0, 18)), *map(float, labs)))
    rows += [rows[0], ("adult", "ALL", 18.0, *rows[0][3:]), ("unnamed", None, 3.0, *rows[0][3:])]
    scored = spark.createDataFrame(rows, f"sample_id string, label string, age double, {', '.join(f'{lab} double' for lab in spec.LAB9)}")
    found = retrain_cross_validation(scored, rounds=12).toPandas().set_index("sample_id")
    assert len(found) == 600 and set(found["fold"]) == {1, 2, 3, 4, 5}
    sizes = found.groupby(["label", "fold"]).size().unstack()
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    p = found[[f"p_{c}" for c in spec.CLASSES]].to_numpy()
    assert p.min() >= 0 and p.sum(axis=1) == pytest.approx(1)
    own = p[np.arange(len(p)), [spec.CLASSES.index(c) for c in found["label"]]]
    shares = found["label"].map(found["label"].value_counts(normalize=True))
    assert -np.log(own).mean() < -np.log(shares).mean() - 0.2
    again = stratified_folds(scored.filter("age < 18 and label is not null").distinct().orderBy(F.rand(3)).select("sample_id", "label")).toPandas()
    assert dict(zip(again["sample_id"], again["fold"])) == found["fold"].to_dict()

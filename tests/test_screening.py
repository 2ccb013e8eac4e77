"""Screening of scored samples by fitted detectors, over the small tables."""

import numpy as np
import pytest

from cohortlab import spec
from cohortlab.plans import samples, screening
from cohortlab.sources.tables import scored_samples


@pytest.fixture(scope="module")
def scored(spark, small):
    return scored_samples(spark, small)


@pytest.fixture(scope="module")
def screen(scored):
    return screening.fit_screen(scored)


def test_components_of_rows_that_no_detector_flags(scored, screen):
    found = screening.pca_outlier_free(scored, screen).toPandas()
    own = screening.own_class_outliers(scored, screen).filter("not outlier").select("sample_id")
    tested = samples.confidence_split(scored).filter("role = 'test'").select("sample_id", "label")
    want = {r.sample_id: r.label for r in tested.join(own, "sample_id").collect()}
    assert dict(zip(found["sample_id"], found["label"])) == want and len(found) == len(want) > 100
    spread = np.cov(found["pc1"], found["pc2"])
    assert np.abs(found[["pc1", "pc2"]].mean()).max() < 1e-9 and abs(spread[0, 1]) < 1e-9 * spread[0, 0] and spread[0, 0] >= spread[1, 1]


def test_a_class_without_detectors_keeps_all_its_rows(scored, screen):
    none = screening.Screen(screen.medians, screen.scaler, {}, {})
    assert screening.pca_outlier_free(scored, none).count() == samples.confidence_split(scored).filter("role = 'test'").count()


def test_metrics_before_and_after_removal(scored, screen):
    """The curves' ends and their area on a grid of hundredths agree with the exact area."""
    found = {(r.site, r.stage, r["class"]): r for r in screening.before_after_metrics(scored, screen).collect()}
    rows = screening.predicted_class_outliers(scored, screen).select("label", "outlier").toPandas()
    for c in spec.CLASSES:
        before, after = found["all", "before", c], found["all", "after", c]
        assert (before.rows, before.retained, after.rows) == (len(rows), 1, int((~rows["outlier"]).sum()))
        assert after.retained == after.rows / before.rows and after.positives == int((~rows["outlier"] & (rows["label"] == c)).sum())
        for r in (before, after):
            fpr, tpr = np.array([p.fpr for p in r.roc]), np.array([p.tpr for p in r.roc])
            assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0, 0, 1, 1) and len(fpr) <= 102
            assert np.trapezoid(tpr, fpr) == pytest.approx(r.auc, abs=0.02)

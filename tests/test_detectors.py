"""Saved outlier detectors: the same answers after loading, and none that depend on later training data."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cohortlab import queries
from cohortlab.functions.columns import distinct_rows
from cohortlab.plans import detectors, screening
from cohortlab.sources.tables import scored_samples, triage_batch, triage_columns


@pytest.fixture(scope="module")
def fitted(spark, small):
    return screening.fit_screen(scored_samples(spark, small))


@pytest.fixture(scope="module")
def batch(spark, small):
    return distinct_rows(triage_batch(spark, small), "submission_id", triage_columns()).cache()


def answers(df):
    return sorted(tuple(r) for r in df.collect())


def test_loaded_detectors_score_as_before(spark, fitted, batch, tmp_path):
    folder = str(tmp_path / "saved")
    version = detectors.save_screen(spark, fitted, folder)
    before = answers(detectors.screen_submissions(batch, fitted))
    assert answers(detectors.screen_submissions(batch, detectors.load_screen(spark, folder))) == before
    assert len(before) == batch.count() * len(fitted.models)
    assert all(-1 <= f <= 0 and out == (f < -0.5 or lof < -1.5) for _, _, f, lof, out in before)
    one = batch.limit(1)
    assert set(answers(detectors.screen_submissions(one, detectors.load_screen(spark, folder, version)))) <= set(before)


def test_versions(spark, fitted, batch, tmp_path):
    folder = str(tmp_path / "saved")
    with pytest.raises(FileNotFoundError):
        detectors.load_screen(spark, folder)
    first = detectors.save_screen(spark, fitted, folder)
    none = screening.Screen(fitted.medians, fitted.scaler, {}, {})
    second = detectors.save_screen(spark, none, folder)
    os.makedirs(f"{folder}/run=99990101")  # a version whose writer was stopped
    assert detectors.saved_versions(spark, folder) == [first, second]
    assert detectors.load_screen(spark, folder).models == {}
    assert detectors.screen_submissions(batch, detectors.load_screen(spark, folder)).count() == 0
    assert set(detectors.first_screen(spark, folder, None).models) == set(fitted.models)
    with pytest.raises(FileNotFoundError):
        detectors.load_screen(spark, folder, "other")


def test_a_restarted_stream_keeps_its_detectors(spark, small, tmp_path):
    base = tmp_path / "tables"
    (base / "triage_batch.parquet").mkdir(parents=True)
    shutil.copy(f"{small}/tree_nodes.parquet", base)
    shutil.copy(f"{small}/scored_samples.parquet", base)
    shutil.copy(f"{small}/triage_batch.parquet", base / "triage_batch.parquet" / "one.parquet")
    before = {r.submission_id: tuple(r) for r in queries.gated_prediction_stream(spark, str(base)).collect()}
    samples = scored_samples(spark, small).limit(2000).withColumn("LDH_UI_L", F.col("LDH_UI_L") * 50)
    samples.write.mode("overwrite").parquet(str(base / "changed"))
    os.replace(base / "scored_samples.parquet", base / "earlier.parquet")
    os.replace(base / "changed", base / "scored_samples.parquet")
    again = spark.read.parquet(f"{small}/triage_batch.parquet").withColumn("submission_id", F.concat(F.lit("again-"), "submission_id"))
    again.coalesce(1).write.parquet(str(tmp_path / "again"))
    (part,) = (tmp_path / "again").glob("part-*.parquet")
    shutil.copy(part, base / "triage_batch.parquet" / "two.parquet")
    after = {r.submission_id: tuple(r) for r in queries.gated_prediction_stream(spark, str(base)).collect()}
    assert len(after) == 2 * len(before)
    assert all(after[i] == row and after[f"again-{i}"][1:] == row[1:] for i, row in before.items())

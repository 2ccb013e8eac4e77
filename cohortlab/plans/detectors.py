"""Fitted outlier detectors as versioned tables, so that screening needs no training data.

A version is one Parquet table: a row for each class with its isolation forest and the reference rows
of its local outlier factor, and a row without a class for the medians and scales of the features. It
counts once Spark has committed it; saving never touches earlier versions. Doubles are stored as they
are, so loaded detectors give exactly the scores they gave before.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.preprocess import Fitted
from cohortlab.plans.screening import Screen, fit_screen
from cohortlab.storage import committed_runs, new_run_id, write_table

_SCHEMA = """
    class string, train_rows long,
    forest struct<feature: array<int>, split: array<double>, left: array<int>, right: array<int>, size: array<double>, roots: array<int>, psi: int>,
    lof struct<ref: array<array<double>>, keys: array<string>, kdist: array<double>, lrd: array<double>, k: int>,
    features array<struct<feature: string, median: double, center: double, scale: double>>
"""
_TYPES = {"feature": np.int32, "left": np.int32, "right": np.int32, "roots": np.int32, "keys": object}


def _plain(model: dict | None) -> dict | None:
    return model and {k: v.tolist() if isinstance(v, np.ndarray) else int(v) for k, v in model.items()}


def _arrays(row) -> dict | None:
    return row and {k: np.array(v, _TYPES.get(k, np.float64)) if isinstance(v, list) else v for k, v in row.asDict().items()}


def save_screen(spark: SparkSession, screen: Screen, folder: str) -> str:
    """Store the detectors as a new version in ``folder``; returns its name."""
    scaler = screen.scaler
    features = [(f, m, scaler.center[f], scaler.scale[f]) for f, m in screen.medians.items()]
    rows = [(None, None, None, None, features)]
    rows += [(c, int(screen.train_rows.get(c, 0)), _plain(m["forest"]), _plain(m["lof"]), None) for c, m in sorted(screen.models.items())]
    version = new_run_id()
    write_table(spark.createDataFrame(rows, _SCHEMA), os.path.join(folder, f"run={version}"))
    return version


def saved_versions(spark: SparkSession, folder: str) -> list[str]:
    """Complete versions in ``folder``, oldest first."""
    return committed_runs(spark, folder)


def load_screen(spark: SparkSession, folder: str, version: str | None = None) -> Screen:
    """The detectors of a version, the newest one unless named."""
    versions = saved_versions(spark, folder)
    if not versions or version not in (None, *versions):
        raise FileNotFoundError(f"no saved detectors{f' of version {version}' if version else ''} in {folder}")
    rows = spark.read.schema(_SCHEMA).parquet(os.path.join(folder, f"run={version or versions[-1]}")).collect()
    features = next(r["features"] for r in rows if r["class"] is None)
    classes = sorted((r for r in rows if r["class"] is not None), key=lambda r: r["class"])
    return Screen(
        {f["feature"]: f["median"] for f in features},
        Fitted({f["feature"]: f["center"] for f in features}, {f["feature"]: f["scale"] for f in features}),
        {r["class"]: {"forest": _arrays(r["forest"]), "lof": _arrays(r["lof"])} for r in classes},
        {r["class"]: r["train_rows"] for r in classes},
    )


def first_screen(spark: SparkSession, folder: str, scored: DataFrame) -> Screen:
    """The first version saved in ``folder``; only where there is none, detectors are fitted on ``scored`` and saved."""
    versions = saved_versions(spark, folder) or [save_screen(spark, fit_screen(scored), folder)]
    return load_screen(spark, folder, versions[0])


def screen_submissions(batch: DataFrame, screen: Screen, key: str = "submission_id") -> DataFrame:
    """One row per submission and class with detectors: ``forest_score``, ``lof_score`` and ``outlier``.

    ``batch`` holds each submission once. A score is null where a class has too few training rows for that detector.
    """
    return screen.score(batch, key).select(
        key, F.col("group").alias("class"), F.col("iso_score").alias("forest_score"), F.col("lof_score"), "outlier"
    )

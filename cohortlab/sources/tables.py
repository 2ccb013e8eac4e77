"""Readers for the input tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base, name))


def scored_samples(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scored_samples")


def triage_batch(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "triage_batch")


def lab_observations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lab_observations")


def fhir_resources(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fhir_resources")


def sheet_cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_cells")


def result_cells(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "result_cells")


def tree_nodes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tree_nodes")


def reference_stats(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reference_stats")


TRIAGE_FEATURES = (
    "age",
    "MCV_fL",
    "PT_percent",
    "LDH_UI_L",
    "MCHC_g_L",
    "WBC_G_L",
    "Fibrinogen_g_L",
    "Monocytes_G_L",
    "Platelets_G_L",
    "Lymphocytes_G_L",
    "neutrophils_per_ul",
    "neutrophil_ratio",
)


def triage_columns() -> list[str]:
    """Columns of a triage submission used by scoring and screening."""
    return ["submission_id", "site", "collected_at", "submitted_at", "sex", "category", *TRIAGE_FEATURES]

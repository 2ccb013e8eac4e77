"""Writing scored samples as site-partitioned tables, in full or incrementally by site.

The incremental table is run-versioned: each load run writes the sites it loads into its own
folder ``run=<id>/site=<site>`` and then a manifest, which names the current run of every site loaded
so far. A run counts once its manifest is complete (Spark's ``_SUCCESS`` marker), so a site is never
half-visible and a stopped run is simply redone by the next one. Readers need the newest manifest and
the folders it names, however many runs there were. A rerun replaces sites by newer copies; nothing is
deleted or overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortlab.storage import committed_runs, fresh_folder, new_run_id, write_table

SAMPLE_KEY = "sample_id"


def export_by_site(spark: SparkSession, scored: DataFrame, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Write every row (repeats included) partitioned by site and read the table back with the
    identifier first and the other columns in input order."""
    if fmt not in ("parquet", "json", "csv"):
        raise ValueError(f"unsupported table format: {fmt}")
    target = path or fresh_folder(spark, "samples_by_site")
    write_table(scored, target, partition_by="site", fmt=fmt)
    order = [SAMPLE_KEY, *[c for c in scored.columns if c != SAMPLE_KEY]]
    reader = spark.read.schema(scored.schema)
    back = reader.option("header", fmt == "csv").format(fmt).load(target)
    return back.select(*order)


def current_runs(spark: SparkSession, table: str) -> DataFrame:
    """``site`` and ``load_run`` of every loaded site, from the newest manifest."""
    folder = os.path.join(table, "manifests")
    runs = committed_runs(spark, folder)
    if not runs:
        return spark.createDataFrame([], "site string, load_run string")
    return spark.read.schema("site string, load_run string").parquet(os.path.join(folder, f"run={runs[-1]}"))


def loaded_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows of every site's current run, with ``schema`` (types are never guessed from folder names) and ``load_run``."""
    current = current_runs(spark, table)
    runs = [r["load_run"] for r in current.select("load_run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], StructType([*schema, StructField("load_run", StringType())]))
    reader = spark.read.schema(StructType([*schema, StructField("run", StringType())])).option("basePath", table)
    rows = reader.parquet(*[os.path.join(table, f"run={r}") for r in sorted(runs)]).withColumnRenamed("run", "load_run")
    return rows.join(current, ["site", "load_run"], "left_semi").select(*schema.names, "load_run")


def incremental_site_load(spark: SparkSession, scored: DataFrame, table: str, rerun: bool = False) -> DataFrame:
    """Load the sites not yet in ``table`` (all sites when ``rerun``), each as its distinct
    rows, in one committed run; return the table's content after the run."""
    current = current_runs(spark, table)
    rows = scored.distinct() if rerun else scored.join(current, "site", "left_anti").distinct()
    if not rows.isEmpty():
        run = new_run_id()
        written = write_table(rows.select(*scored.columns), os.path.join(table, f"run={run}"), partition_by="site")
        loaded = spark.read.schema(scored.schema).parquet(written).select("site").distinct().withColumn("load_run", F.lit(run))
        write_table(current.join(loaded, "site", "left_anti").union(loaded).coalesce(1), os.path.join(table, "manifests", f"run={run}"))
    return loaded_table(spark, table, scored.schema)

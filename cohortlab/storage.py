"""Writing tables a job produces: side outputs (rejects, reports) and stage tables.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster names a shared file system; each write takes a fresh sub-folder, so no earlier output is
overwritten or deleted. Reading a written table back also cuts the lineage of long plans.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import ensure_checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: str | list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path`` (a new folder), optionally partitioned; returns the path."""
    if fmt not in ("parquet", "csv", "json"):
        raise ValueError(f"unsupported table format: {fmt}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if fmt == "csv":
        w = w.option("header", "true")
    w.format(fmt).save(path)
    return path


def write_side_table(spark: SparkSession, df: DataFrame, name: str, partition_by: str | list[str] | None = None) -> str:
    """Write a side output of a job to a fresh folder under the checkpoint folder."""
    return write_table(df, fresh_folder(spark, name), partition_by)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_runs(spark: SparkSession, table: str) -> list[str]:
    """Run folders (``run=<id>``) of a run-versioned table that finished their commit, oldest first."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    runs = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("run=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            runs.append(name[len("run="):])
    return sorted(runs)


def new_run_id() -> str:
    """Sortable id of a load run: UTC time, then a random suffix."""
    import datetime

    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]

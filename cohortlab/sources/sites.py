"""Per-site exports: one folder per site holding CSV files whose headers differ between sites.

Each site folder is read on its own (one header layout each) with every column as text, tagged
with the site taken from the folder name (``site=<name>`` or ``<name>``), and the sites are
stacked by column name, a column missing at a site being null there. A site whose files cannot
be read is reported and skipped rather than failing the load. Declared columns are then typed
from text with a decimal-comma-tolerant parse, so ``NA``, empty cells and junk become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.sheets import parse_number


def site_folders(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(site, folder) for every sub-folder of ``root``, sorted by site."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(path):
        if st.isDirectory():
            name = st.getPath().getName()
            if name.startswith((".", "_")):
                continue
            out.append((name.split("=", 1)[1] if name.startswith("site=") else name, st.getPath().toString()))
    return sorted(out)


def scan_sites(spark: SparkSession, root: str) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """(rows of every readable site as text plus ``site``, [(site, reason)] of skipped sites)."""
    frames, skipped = [], []
    for site, folder in site_folders(spark, root):
        try:
            df = spark.read.option("header", "true").option("inferSchema", "false").csv(folder)
            if not df.columns:
                skipped.append((site, "no columns"))
                continue
        except Exception as exc:
            skipped.append((site, type(exc).__name__))
            continue
        frames.append(df.select(*[F.col(f"`{c}`").alias(c.strip()) for c in df.columns]).withColumn("site", F.lit(site)))
    if not frames:
        return None, skipped
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out, skipped


def typed(df: DataFrame, numeric: list[str], text: list[str] = (), thousands_sites: Sequence[str] = ()) -> DataFrame:
    """Declared numeric columns parsed from text (missing columns become null), text columns
    trimmed with ``NA`` and empty as null; other columns are kept as they are. Sites listed in
    ``thousands_sites`` write a point as thousands separator (and a comma as decimal mark)."""
    def col_or_null(c: str):
        return F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string")

    nums = [parse_number(col_or_null(c), F.col("site"), thousands_sites).alias(c) for c in numeric]
    txt = [
        F.when(~F.trim(col_or_null(c)).isin("", "NA"), F.trim(col_or_null(c))).alias(c) for c in text
    ]
    rest = [F.col(f"`{c}`") for c in df.columns if c not in set(numeric) | set(text)]
    return df.select(*rest, *txt, *nums)

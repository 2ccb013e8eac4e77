"""Exported FHIR files: newline-delimited resources and Bundles, read into one table of resources.

Newline-delimited files are read line by line, so large ones are split between tasks. A Bundle is
read whole; its entries are taken from Spark's Variant. A Bundle that is no valid JSON, cut off in
transfer for instance, is searched entry by entry, so what is intact is kept. Whatever is not a
resource with a type and an id goes to a report with its file and text.
"""

from __future__ import annotations

import json
import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from cohortlab.sources.fhir import strip_ref, text, utc_time
from cohortlab.storage import write_side_table

#: Files below this many bytes share tasks. So many planned tasks of them become one: at under a sixteenth of
#: what Spark counts for each file, they hold no more together than one task of large files.
SMALL_FILE, PLANNED_TOGETHER = 256 * 1024, 16

_ENTRIES = re.compile(r'"entry"\s*:\s*\[')
_ENTRY = re.compile(r'\{\s*"(?:fullUrl|resource|search|request|response|link)"\s*:')


def intact_entries(bundle: str) -> list[str]:
    """The entries of a broken Bundle's text, each as it stands there; a broken one reaches up to the next that begins.

    Text in which no list of entries begins is returned as a whole.
    """
    begin = _ENTRIES.search(bundle)
    if begin is None:
        return [bundle]
    found, at, reader = [], begin.end(), json.JSONDecoder()
    while True:
        while at < len(bundle) and bundle[at] in ", \t\r\n":
            at += 1
        if at >= len(bundle) or bundle[at] == "]":
            return found
        try:
            end = reader.raw_decode(bundle, at)[1]
        except (ValueError, RecursionError):
            following = _ENTRY.search(bundle, at + 1)
            while following and not bundle[:following.start()].rstrip().endswith(","):
                following = _ENTRY.search(bundle, following.end())
            end = following.start() if following else len(bundle)
        found.append(bundle[at:end].rstrip(", \t\r\n"))
        at = end


@F.pandas_udf(ArrayType(StringType()))
def _intact_entries(bundles: pd.Series) -> pd.Series:
    return bundles.map(intact_entries, na_action="ignore")


def resource_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows (format, file, text, v, resource_type, resource_id) for the lines of newline-delimited files; ``v`` is null where a line is no JSON."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    lines = lines.select(F.lit("ndjson").alias("format"), _file(), F.col("value").alias("text"), F.try_parse_json("value").alias("v"))
    return lines.withColumns({"resource_type": text("v", "$.resourceType"), "resource_id": text("v", "$.id")})


def bundle_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (file, value) for whole Bundle files; small files share tasks.

    Spark plans a file as 4 MB at least, so tasks of small files hold next to nothing and cost more to
    start than to run. Large files stay as planned.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    files = files.select(_file(), "value", F.col("_metadata.file_size").alias("size"))
    small, large = files.filter(F.col("size") < SMALL_FILE), files.filter(F.col("size") >= SMALL_FILE)
    tasks = max(1, small.rdd.getNumPartitions() // PLANNED_TOGETHER)
    return small.coalesce(tasks).union(large).select("file", "value")


def bundle_entries(spark: SparkSession, path: str) -> DataFrame:
    """Rows (format, file, text, v, resource_type, resource_id) for the entries of Bundle files; ``v`` is the entry's resource.

    Type and id come straight from the entry, so filters on them don't have to build the resource first.
    """
    listed = F.try_variant_get(F.try_parse_json("value"), "$.entry", "array<variant>")
    nothing, no_entry = F.lit(None).cast("string"), F.lit(None).cast("variant")
    # Entries are separate rows before Python sees them, as rows wait in memory for its answer.
    parts = F.coalesce(
        F.transform(listed, lambda e: F.struct(e.alias("entry"), nothing.alias("broken"))),
        F.array(F.struct(no_entry.alias("entry"), F.col("value").alias("broken"))),
    )
    each = bundle_files(spark, path).select("file", F.explode(parts).alias("p")).select("file", "p.entry", "p.broken")
    entries = F.coalesce(
        F.transform(_intact_entries("broken"), lambda t: F.struct(F.try_parse_json(t).alias("entry"), t.alias("text"))),
        F.array(F.struct("entry", nothing.alias("text"))),
    )
    each = each.select("file", F.explode(entries).alias("e"))
    resource = F.try_variant_get("e.entry", "$.resource", "variant")
    return each.select(
        F.lit("bundle").alias("format"),
        "file",
        F.coalesce("e.text", F.to_json("e.entry")).alias("text"),
        resource.alias("v"),
        text("e.entry", "$.resource.resourceType").alias("resource_type"),
        text("e.entry", "$.resource.id").alias("resource_id"),
    )


def _file() -> Column:
    return F.col("_metadata.file_path").alias("file")


def read_exports(
    spark: SparkSession, lines: str | None = None, bundles: str | None = None, store: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Resources (format, file, resource_type, resource_id, last_updated, body, v) and malformed texts (format, file, text).

    ``lines`` and ``bundles`` name folders or patterns of newline-delimited and of Bundle files; they are
    searched with their sub-folders. Repeated lines stay repeated. Type and id are those that the JSON
    states, ``body`` is its content and ``v`` the same parsed. Each result reads the files when it is used;
    where both are wanted, ``store`` reads them once, into a table that serves both.
    """
    parts = [read(spark, path) for read, path in ((resource_lines, lines), (bundle_entries, bundles)) if path]
    if not parts:
        raise ValueError("name a folder of newline-delimited or of Bundle files")
    whole = F.col("resource_type").isNotNull() & F.col("resource_id").isNotNull()
    body = F.when(whole & (F.col("format") == "bundle"), F.to_json("v")).otherwise(F.col("text"))
    updated = utc_time("v", "$.meta.lastUpdated")
    found = reduce(DataFrame.union, parts).withColumns({"last_updated": updated, "text": body})
    if store:
        found = spark.read.parquet(write_side_table(spark, found.drop("v"), "export-texts")).withColumn("v", F.try_parse_json("text"))
    resources = found.filter(whole).select("format", "file", "resource_type", "resource_id", "last_updated", F.col("text").alias("body"), "v")
    return resources, found.filter(~whole).select("format", "file", "text")


def observations(resources: DataFrame) -> DataFrame:
    """One typed row per Observation; absent elements are null, and repeated Observations stay repeated."""
    coding = F.try_variant_get("v", "$.code.coding[0]", "struct<code:string,display:string>")
    return resources.filter("resource_type = 'Observation'").select(
        F.col("resource_id").alias("observation_id"),
        coding["code"].alias("code"),
        coding["display"].alias("display"),
        utc_time("v", "$.effectiveDateTime").alias("effective_date"),
        F.try_variant_get("v", "$.valueQuantity.value", "double").alias("value"),
        text("v", "$.valueQuantity.unit").alias("unit"),
        strip_ref(text("v", "$.encounter.reference"), "Encounter/").alias("encounter_id"),
    )

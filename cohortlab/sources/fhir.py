"""Exported FHIR resources (one JSON resource per line) as typed tables.

Bodies are parsed once into Spark's Variant type (``try_parse_json``), so a malformed line
becomes null instead of failing the job and lands in a rejects table. Paths are read with
``try_variant_get`` into typed columns; reference prefixes such as ``Patient/`` are stripped.
Per resource only the newest version counts: the highest version_id, then the latest
last_updated, then the latest exported_at. Lines that still tie are resent copies, and one of them
stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import col_


def parsed(raw: DataFrame, resource_type: str | None = None) -> DataFrame:
    """Rows of ``resource_type`` (all when None) with the parsed body ``v`` (null if malformed)."""
    df = raw if resource_type is None else raw.filter(F.col("resource_type") == resource_type)
    return df.withColumn("v", F.try_parse_json("body"))


def rejects(raw: DataFrame) -> DataFrame:
    """Lines whose body is not valid JSON."""
    return parsed(raw).filter(F.col("v").isNull()).select(
        "resource_type", "resource_id", "version_id", "export_file", "exported_at", "body"
    )


def newest(df: DataFrame, keys: tuple[str, ...] = ("resource_type", "resource_id"), last: str = "body") -> DataFrame:
    """One row per resource: the newest version (see module notes), the smallest ``last`` if all else is equal. Each key holds a handful of
    versions, so the window partitions are small; ``row_number() = 1`` is planned as a
    per-partition group limit."""
    w = Window.partitionBy(*keys).orderBy(
        F.col("version_id").desc(), F.col("last_updated").desc(), F.col("exported_at").desc(), F.col(last).asc()
    )
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def text(v: str | Column, path: str) -> Column:
    return F.try_variant_get(col_(v), path, "string")


def strip_ref(c: Column, prefix: str) -> Column:
    """Reference without its resource prefix (``Patient/123`` -> ``123``)."""
    return F.regexp_replace(c, f"^{prefix}", "")


def utc_time(v: str | Column, path: str) -> Column:
    """ISO-8601 text as a timestamp; without an offset it is UTC, whatever the session's zone. Bad text gives null."""
    t = text(v, path)
    start = F.concat(t, F.lit("T00:00:00Z"))
    return F.try_to_timestamp(F.when(t.rlike(r"[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"), F.concat(t, F.lit("Z"))).when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), start).otherwise(t))


def full_date(c: Column) -> Column:
    """A YYYY-MM-DD text as a date; partial dates (year, year-month) and bad text give null."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def date_precision(c: Column) -> Column:
    return (
        F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), "day")
        .when(c.rlike(r"^\d{4}-\d{2}$"), "month")
        .when(c.rlike(r"^\d{4}$"), "year")
    )


def codes(v: str | Column, path: str = "$.code.coding") -> Column:
    """All coding codes in order; an empty list when there are none."""
    arr = F.try_variant_get(col_(v), path, "array<struct<code:string>>")
    return F.coalesce(F.transform(arr, lambda x: x["code"]), F.array().cast("array<string>"))


def latest_typed(raw: DataFrame, resource_type: str, **columns: Column) -> DataFrame:
    """``columns``, read from the parsed body ``v``, of the newest version among the parsable lines of one
    resource type. They are read before the versions are compared, so no JSON text is shuffled."""
    found = parsed(raw, resource_type).filter(F.col("v").isNotNull())
    typed = found.select(
        "resource_id", F.col("version_id"), "last_updated", "exported_at", F.xxhash64("body").alias("_body"),
        F.struct(*[c.alias(name) for name, c in columns.items()]).alias("_typed"),
    )
    return newest(typed, ("resource_id",), "_body").select("_typed.*")


def conditions(raw: DataFrame) -> DataFrame:
    return latest_typed(
        raw, "Condition",
        condition_id=F.col("resource_id"),
        patient_id=strip_ref(text("v", "$.subject.reference"), "Patient/"),
        encounter_id=strip_ref(text("v", "$.encounter.reference"), "Encounter/"),
        recorded_date=utc_time("v", "$.recordedDate"),
        condition_codes=codes("v"),
    )


NAME_TYPE = "array<struct<family:string,given:array<string>>>"


def patients(raw: DataFrame) -> DataFrame:
    birth = text("v", "$.birthDate")
    names = F.try_variant_get(F.col("v"), "$.name", NAME_TYPE)
    dec_bool = F.try_variant_get(F.col("v"), "$.deceasedBoolean", "boolean")
    dec_time = text("v", "$.deceasedDateTime")
    ident = F.try_variant_get(F.col("v"), "$.identifier", "array<struct<value:string>>")
    links = F.try_variant_get(F.col("v"), "$.link", "array<struct<other:struct<reference:string>>>")
    none = F.array().cast("array<string>")
    return latest_typed(
        raw, "Patient",
        patient_id=F.col("resource_id"),
        version_id=F.col("version_id").cast("int"),
        birth_date=full_date(birth),
        birth_precision=date_precision(birth),
        sex=text("v", "$.gender"),
        deceased=F.coalesce(dec_bool, F.when(dec_time.isNotNull(), F.lit(True))),
        deceased_at=F.try_to_timestamp(dec_time),
        family=F.coalesce(F.transform(names, lambda n: n["family"]), none),
        given=F.coalesce(F.flatten(F.transform(names, lambda n: F.coalesce(n["given"], none))), none),
        identifiers=F.coalesce(F.transform(ident, lambda i: i["value"]), none),
        linked_ids=F.coalesce(F.transform(links, lambda x: strip_ref(x["other"]["reference"], "Patient/")), none),
        deceased_flag=dec_bool,
    )


def encounters(raw: DataFrame) -> DataFrame:
    return latest_typed(
        raw, "Encounter",
        encounter_id=F.col("resource_id"),
        patient_id=strip_ref(text("v", "$.subject.reference"), "Patient/"),
        encounter_start=utc_time("v", "$.period.start"),
        encounter_end=utc_time("v", "$.period.end"),
        start_text=text("v", "$.period.start"),
        end_text=text("v", "$.period.end"),
        site=text("v", "$.serviceProvider.display"),
    )


def procedures(raw: DataFrame, latest_only: bool = False) -> DataFrame:
    """Procedure lines (every parsable version unless ``latest_only``) with their encounter and codes."""
    df = parsed(raw, "Procedure").filter(F.col("v").isNotNull())
    if latest_only:
        df = newest(df)
    return df.select(
        F.col("resource_id").alias("procedure_id"),
        strip_ref(text("v", "$.encounter.reference"), "Encounter/").alias("encounter_id"),
        codes("v").alias("procedure_codes"),
    )


def flatten_conditions(raw: DataFrame) -> DataFrame:
    """One row per condition with its patient's and encounter's attributes (left joins on id)."""
    c = conditions(raw)
    p = patients(raw).select(
        "patient_id", "sex", "birth_date", F.col("deceased_flag").alias("patient_deceased"),
        F.col("family").alias("patient_name_family"), F.col("given").alias("patient_name_given"),
    )
    e = encounters(raw).select("encounter_id", "encounter_start", "encounter_end", "site")
    out = c.join(p, "patient_id", "left").join(e, "encounter_id", "left")
    return out.select(
        "condition_id", "patient_id", "encounter_id", "recorded_date", "condition_codes", "sex", "birth_date",
        "patient_deceased", "patient_name_family", "patient_name_given", "encounter_start", "encounter_end", "site",
    )


def latest_versions(raw: DataFrame) -> DataFrame:
    """Newest row per resource (without parsing) and the number of distinct versions seen."""
    keys = ("resource_type", "resource_id")
    versions = F.size(F.collect_set("version_id").over(Window.partitionBy(*keys)))
    out = newest(raw.withColumn("versions", versions.cast("long")), keys)
    return out.select(
        "resource_type", "resource_id", F.col("version_id").cast("int"), "last_updated", "export_file", "body", "versions"
    )

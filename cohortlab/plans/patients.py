"""Patient reconciliation: records joined by ``link`` references are one person.

Linked records form groups (connected components of the link graph, both directions). Each group
agrees on one birth date, a death date within three days of the earliest one, a sex, and the
identifier systems that know the person. A group with several birth dates, none, a death date
more than three days from the earliest, or a death before birth is rejected as a whole.

Every group-level value is a partial aggregate (count of distinct dates, min/max, flags, the small
set of identifier systems), so a very large group is still summed map-side; the member list is
represented by the group id (smallest member id) and its size rather than a joined text of all
members, which would grow with the square of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.graph import connected_components
from cohortlab.plans.cohort import collapse_codes, completed_years, label_from_code
from cohortlab.sources import fhir
from cohortlab.storage import write_side_table

DEATH_TOLERANCE_DAYS = 3


def patient_records(raw: DataFrame) -> DataFrame:
    """Newest version of each Patient: id, birth day, sex, death day, identifier systems, links.

    A partial birth date counts as its first day (``1946`` -> 1946-01-01, ``1946-05`` -> 1946-05-01).
    """
    birth = fhir.text("v", "$.birthDate")
    systems = F.try_variant_get(F.col("v"), "$.identifier", "array<struct<system:string>>")
    links = F.try_variant_get(F.col("v"), "$.link", "array<struct<other:struct<reference:string>>>")
    birth_day = (
        F.when(birth.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(birth, "yyyy-MM-dd"))
        .when(birth.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(birth, F.lit("-01")), "yyyy-MM-dd"))
        .when(birth.rlike(r"^\d{4}$"), F.try_to_date(F.concat(birth, F.lit("-01-01")), "yyyy-MM-dd"))
    )
    return fhir.latest_typed(
        raw, "Patient",
        patient_id=F.col("resource_id"),
        birth_date=birth_day,
        sex=F.lower(fhir.text("v", "$.gender")),
        deceased_date=F.to_date(fhir.utc_time("v", "$.deceasedDateTime")),
        systems=F.coalesce(F.transform(systems, lambda s: s["system"]), F.array().cast("array<string>")),
        linked_ids=F.coalesce(
            F.transform(links, lambda x: fhir.strip_ref(x["other"]["reference"], "Patient/")), F.array().cast("array<string>")
        ),
    )


def patient_groups(records: DataFrame) -> DataFrame:
    """(patient_id, group_id) for every record and every link target; unlinked records are their own group."""
    edges = records.select(F.col("patient_id").alias("src"), F.explode("linked_ids").alias("dst"))
    comp = connected_components(edges).withColumnRenamed("vertex", "patient_id").withColumnRenamed("component", "group_id")
    alone = records.select("patient_id").join(comp, "patient_id", "left_anti").withColumn("group_id", F.col("patient_id"))
    return comp.unionByName(alone)


def reconcile(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, rejects): one row per member of each agreed group, and one row per rejected group."""
    records = patient_records(raw)
    groups = patient_groups(records)
    joined = groups.join(records, "patient_id", "left")
    per_group = joined.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.count_distinct("birth_date").alias("_births"),
        F.min("birth_date").alias("birth_date"),
        F.min("deceased_date").alias("_d_min"),
        F.max("deceased_date").alias("_d_max"),
        F.max((F.col("sex") == "male").cast("int")).alias("_male"),
        F.max((F.col("sex") == "female").cast("int")).alias("_female"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("systems")))).alias("_systems"),
    )
    reason = (
        F.when(F.col("_births") > 1, "several birth dates")
        .when(F.col("_births") == 0, "no birth date")
        .when(F.datediff("_d_max", "_d_min") > DEATH_TOLERANCE_DAYS, "death dates more than three days apart")
        .when(F.col("_d_min") < F.col("birth_date"), "death before birth")
    )
    sex = (
        F.when((F.col("_male") == 1) & (F.col("_female") == 1), "unknown")
        .when(F.col("_male") == 1, "male")
        .when(F.col("_female") == 1, "female")
        .otherwise("other")
    )
    judged = per_group.select(
        "group_id", "group_size", "birth_date", F.col("_d_min").alias("deceased_date"), sex.alias("sex"),
        F.array_join("_systems", ",").alias("identifier_systems"), reason.alias("reason"),
    )
    good = judged.filter(F.col("reason").isNull()).drop("reason")
    members = groups.join(good, "group_id").select(
        "patient_id", "group_id", "group_size", "birth_date", "sex", "deceased_date", "identifier_systems"
    )
    rejects = judged.filter(F.col("reason").isNotNull()).select("group_id", "group_size", "reason")
    return members, rejects


def linked_persons(records: DataFrame) -> DataFrame:
    """``patient_id`` and ``person_id`` (smallest id of the linked records) of every record. Links to ids without a record join nothing."""
    known = records.select(F.col("patient_id").alias("dst"))
    links = records.select(F.col("patient_id").alias("src"), F.explode("linked_ids").alias("dst")).join(known, "dst", "left_semi")
    joined = connected_components(links).select(F.col("vertex").alias("patient_id"), F.col("component").alias("person_id"))
    return records.select("patient_id").join(joined, "patient_id", "left").select("patient_id", F.coalesce("person_id", "patient_id").alias("person_id"))


def persons(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """People behind linked Patient records: (members, agreed persons, rejected members with a reason).

    Birth dates may be partial: texts agree if each is a prefix of the longest one, so "1946" and
    "1946-05-03" do. A person is rejected without any birth date, with birth dates that disagree, with
    deaths more than three days apart or a death before birth. Only sums and extremes are kept per
    person, so a person may have any number of records.
    """
    links = F.try_variant_get(F.col("v"), "$.link", "array<struct<other:struct<reference:string>>>")
    records = fhir.latest_typed(
        raw, "Patient",
        patient_id=F.col("resource_id"),
        birth=fhir.text("v", "$.birthDate"),
        sex=F.lower(fhir.text("v", "$.gender")),
        deceased_at=fhir.utc_time("v", "$.deceasedDateTime"),
        linked_ids=F.coalesce(F.transform(links, lambda x: fhir.strip_ref(x["other"]["reference"], "Patient/")), F.array().cast("array<string>")),
    )
    spark = raw.sparkSession
    records = spark.read.parquet(write_side_table(spark, records, "patient-records"))
    members = spark.read.parquet(write_side_table(spark, linked_persons(records), "person-members"))
    rows = records.drop("linked_ids").join(members, "patient_id")
    longest = rows.groupBy("person_id").agg(F.max_by("birth", F.struct(F.length("birth"), "birth")).alias("longest"))
    judged = rows.join(longest, "person_id").groupBy("person_id").agg(
        F.count("*").alias("records"),
        F.first("longest").alias("longest"),
        F.bool_and(F.startswith("longest", "birth")).alias("_agree"),
        F.min("deceased_at").alias("_first"),
        F.max("deceased_at").alias("_last"),
        F.bool_or(F.col("sex") == "male").alias("_male"),
        F.bool_or(F.col("sex") == "female").alias("_female"),
    )
    born = fhir.full_date(F.col("longest"))
    midnight = F.try_to_timestamp(F.concat(F.col("longest"), F.lit("T00:00:00Z")))
    reason = (
        F.when(F.col("longest").isNull(), "no birth date")
        .when(~F.col("_agree"), "birth dates disagree")
        .when(F.col("_last") > F.col("_first") + F.expr(f"interval {DEATH_TOLERANCE_DAYS} days"), "deaths more than three days apart")
        .when(born.isNotNull() & (F.col("_first") < midnight), "death before birth")
    )
    male, female = F.coalesce("_male", F.lit(False)), F.coalesce("_female", F.lit(False))
    sex = F.when(male & female, "unknown").when(male, "male").when(female, "female").otherwise("other")
    judged = judged.select("person_id", "records", born.alias("birth_date"), sex.alias("sex"), reason.alias("reason"))
    judged = spark.read.parquet(write_side_table(spark, judged, "persons"))
    rejected = members.join(judged.filter("reason is not null").select("person_id", "reason"), "person_id")
    return members, judged.filter("reason is null").drop("reason"), rejected


def person_cohort(members: DataFrame, agreed: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each agreed person's earliest condition with a leukemia class, over all records, and the age then; others are left out."""
    label = label_from_code(collapse_codes(F.col("condition_codes")))
    found = conditions.select("patient_id", "condition_id", "recorded_date", label.alias("label")).filter("label is not null")
    order = F.struct(F.col("recorded_date").isNull(), "recorded_date", "condition_id")
    first = found.join(members, "patient_id").groupBy("person_id").agg(F.min_by(F.struct("condition_id", "recorded_date", "label"), order).alias("c"))
    on = F.to_date(F.to_utc_timestamp("recorded_date", F.current_timezone()))
    return agreed.join(first, "person_id").select(
        "person_id", "records", "birth_date", "sex", "c.condition_id", "c.recorded_date", "c.label"
    ).withColumn("age", completed_years(F.col("birth_date"), on))

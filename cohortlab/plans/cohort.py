"""Building labelled samples from FHIR resources and lab results.

Steps: newest version of each resource; earliest condition per patient (dropped, not replaced,
when it lacks an encounter or date); one diagnosis code per condition; class from the code
table; encounters with an excluded procedure removed; earliest valid SI labs per encounter with
fallback codes; completed years of age at diagnosis. Shuffles are by patient (earliest
condition) and by encounter (labs, exclusion); the code table and cutoffs are literal maps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.plans.labs import pivot_labs
from cohortlab.sources import fhir


def collapse_codes(codes: Column, mode: str = "smallest") -> Column:
    """One code from a list: null when empty, the element when single; with several the
    smallest by string order (``smallest``), null (``none``) or the list kept (``keep``)."""
    n = F.size(codes)
    several = {"smallest": F.array_min(codes), "none": F.lit(None).cast("string")}[mode]
    return F.when(n == 0, F.lit(None).cast("string")).when(n == 1, codes[0]).otherwise(several)


def label_from_code(code: Column, table: dict[str, Sequence[str]] = spec.DIAGNOSIS_CODES) -> Column:
    """Class of a diagnosis code by exact match against the code table; null when unmapped."""
    m = F.create_map(*[x for cls, codes in table.items() for c in codes for x in (F.lit(c), F.lit(cls))])
    return F.try_element_at(m, code)


def earliest_conditions(conditions: DataFrame) -> DataFrame:
    """Per patient the condition with the smallest recorded_date (nulls last, ties by id); the
    winner is dropped afterwards if it lacks an encounter, so the patient has no row.

    A patient holds few conditions, so the window partitions stay small, and
    ``row_number() = 1`` is planned as a group limit before the shuffle.
    """
    w = Window.partitionBy("patient_id").orderBy(F.col("recorded_date").asc_nulls_last(), F.col("condition_id"))
    first = conditions.filter(F.col("patient_id").isNotNull()).withColumn("_rn", F.row_number().over(w))
    return first.filter((F.col("_rn") == 1) & F.col("encounter_id").isNotNull()).drop("_rn")


def excluded_encounters(procedures: DataFrame, codes: Sequence[str] = spec.EXCLUDED_PROCEDURES) -> DataFrame:
    """Distinct encounters carrying any excluded procedure code."""
    hit = F.exists("procedure_codes", lambda c: c.isin(*codes))
    return procedures.filter(hit & F.col("encounter_id").isNotNull()).select("encounter_id").distinct()


def without_excluded(conditions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Conditions whose encounter is not excluded (a null encounter is kept)."""
    return conditions.join(excluded, "encounter_id", "left_anti")


def completed_years(birth: Column, as_of: Column) -> Column:
    """Age in completed years: year difference, less one before the birthday; a 29 February
    birthday is reached on 1 March in non-leap years."""
    before = (F.month(as_of) < F.month(birth)) | ((F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    return (F.year(as_of) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def cohort_samples(raw: DataFrame, labs: DataFrame) -> DataFrame:
    """One labelled sample per patient (see module notes)."""
    conds = fhir.conditions(raw)
    first = earliest_conditions(conds)
    first = first.withColumn("label", label_from_code(collapse_codes(F.col("condition_codes")))).filter(F.col("label").isNotNull())
    first = without_excluded(first, excluded_encounters(fhir.procedures(raw)))
    patients = fhir.patients(raw).select("patient_id", "birth_date", "sex")
    enc = fhir.encounters(raw).select("encounter_id", "site")
    wide = pivot_labs(labs)
    out = first.join(wide, "encounter_id", "inner").join(patients, "patient_id", "left").join(enc, "encounter_id", "left")
    age = completed_years(F.col("birth_date"), F.to_date(F.col("recorded_date")))
    return out.select(
        "patient_id", "encounter_id", "site", age.alias("age"), "sex", "label", *spec.LAB9
    )


def validation_report(tables: dict[str, DataFrame], required: dict[str, Sequence[str]], warn_share: float = 0.0, error_share: float = 0.5) -> DataFrame:
    """Null counts per (table, field), graded 'pass' (no nulls), 'warning' (share up to
    ``error_share``) or 'error' (above it, or the field absent). One aggregate per table."""
    parts = []
    for name, df in tables.items():
        fields = list(required.get(name, df.columns))
        present = [f for f in fields if f in df.columns]
        aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(F.col(f).isNull()).alias(f"n_{f}") for f in present]
        wide = df.agg(*aggs)
        rows = F.array(
            *[F.struct(F.lit(f).alias("field"), F.col(f"n_{f}").alias("nulls"), F.lit(True).alias("present")) for f in present],
            *[F.struct(F.lit(f).alias("field"), F.lit(None).cast("long").alias("nulls"), F.lit(False).alias("present")) for f in fields if f not in present],
        )
        parts.append(wide.select(F.lit(name).alias("table"), "rows", F.explode(rows).alias("_f")).select("table", "rows", "_f.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    share = F.col("nulls") / F.col("rows")
    grade = (
        F.when(~F.col("present"), "error")
        .when(F.col("nulls") == 0, "pass")
        .when(share > error_share, "error")
        .when(share > warn_share, "warning")
        .otherwise("pass")
    )
    return out.select("table", "field", "rows", "nulls", F.when(F.col("rows") > 0, share).alias("null_share"), grade.alias("grade"))


def exclusion_counts(conditions: DataFrame, excluded: DataFrame) -> DataFrame:
    """Distinct condition encounters before and after the exclusion, and how many were excluded."""
    enc = conditions.filter(F.col("encounter_id").isNotNull()).select("encounter_id").distinct()
    flagged = enc.join(excluded.withColumn("_x", F.lit(True)), "encounter_id", "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(F.col("_x").isNotNull()).alias("excluded"),
        F.count_if(F.col("_x").isNull()).alias("after"),
    )


def key_overlap(conditions: DataFrame, labs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Condition and lab encounter keys, shared and one-sided counts, before and after the
    procedure exclusion. A full outer join of two distinct key sets (each de-duplicated with
    partial aggregation, so the lab table's skewed encounter is one row)."""
    cond = conditions.filter(F.col("encounter_id").isNotNull()).select("encounter_id").distinct()
    cond = cond.join(excluded.withColumn("_excluded", F.lit(True)), "encounter_id", "left").select(
        "encounter_id", F.coalesce("_excluded", F.lit(False)).alias("_excluded"), F.lit(True).alias("_c")
    )
    lab = labs.select("encounter_id").distinct().withColumn("_l", F.lit(True))
    both = cond.join(lab, "encounter_id", "full")
    c, l, x = F.col("_c").isNotNull(), F.col("_l").isNotNull(), F.coalesce(F.col("_excluded"), F.lit(False))
    stats = both.agg(
        F.count_if(c).alias("c0"), F.count_if(c & ~x).alias("c1"), F.count_if(l).alias("l"),
        F.count_if(c & l).alias("s0"), F.count_if(c & ~x & l).alias("s1"),
    )
    rows = F.array(
        F.struct(F.lit("before").alias("stage"), F.col("c0").alias("condition_keys"), F.col("s0").alias("shared")),
        F.struct(F.lit("after").alias("stage"), F.col("c1").alias("condition_keys"), F.col("s1").alias("shared")),
    )
    return stats.select("l", F.explode(rows).alias("_r")).select(
        "_r.stage", "_r.condition_keys", F.col("l").alias("lab_keys"), "_r.shared",
        (F.col("_r.condition_keys") - F.col("_r.shared")).alias("condition_only"),
        (F.col("l") - F.col("_r.shared")).alias("lab_only"),
    )


def age_at_first_condition(conditions: DataFrame, patients: DataFrame) -> DataFrame:
    """Completed years of each patient on the UTC date of their earliest condition."""
    w = Window.partitionBy("patient_id").orderBy(F.col("recorded_date").asc_nulls_last(), F.col("condition_id"))
    first = conditions.filter(F.col("patient_id").isNotNull()).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    out = first.join(patients.select("patient_id", "birth_date"), "patient_id", "left")
    as_of = F.to_date(F.col("recorded_date"))
    return out.select("patient_id", "birth_date", as_of.alias("as_of"), completed_years(F.col("birth_date"), as_of).alias("age"))


def frequent_codes(conditions: DataFrame, cutoff: float = 0.005) -> DataFrame:
    """Codes whose share of all (condition, code) pairs exceeds ``cutoff`` (a code counts once
    per condition), with the mean list size over all conditions. The two totals are single
    numbers read from one aggregate."""
    totals = conditions.agg(
        F.sum(F.size(F.array_distinct("condition_codes"))).alias("pairs"), F.avg(F.size("condition_codes")).alias("mean")
    ).first()
    pairs = totals["pairs"] or 0
    counts = conditions.select(F.explode(F.array_distinct("condition_codes")).alias("code")).groupBy("code").agg(
        F.count(F.lit(1)).alias("n")
    )
    share = F.col("n") / F.lit(float(pairs)) if pairs else F.lit(None).cast("double")
    out = counts.select("code", "n", share.alias("share"), F.lit(totals["mean"]).cast("double").alias("mean_codes"))
    return out.filter(F.col("share") > cutoff)


def top_labels(conditions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent diagnosis codes over all conditions (each code of a list counts,
    repeats too), ties by code, with each code's share of all codes and the mean number of codes
    per condition. A ranked report: the limit is the point of it."""
    totals = conditions.agg(F.sum(F.size("condition_codes")).alias("codes"), F.avg(F.size("condition_codes")).alias("mean")).first()
    counts = conditions.select(F.explode("condition_codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("code"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    codes = float(totals["codes"] or 0)
    return ranked.select(
        "rank", "code", "n", (F.col("n") / F.lit(codes) if codes else F.lit(None).cast("double")).alias("share"),
        F.lit(totals["mean"]).cast("double").alias("mean_codes"),
    )


def in_date_range(df: DataFrame, column: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows whose ``column`` date lies in the closed interval [start, end] (either bound may be
    open), rows without a date dropped, sorted by that date."""
    d = F.to_date(F.col(column))
    out = df.filter(d.isNotNull())
    if start:
        out = out.filter(d >= F.lit(start).cast("date"))
    if end:
        out = out.filter(d <= F.lit(end).cast("date"))
    return out.orderBy(F.col(column), *[c for c in df.columns if c != column][:1])


def patient_timeline(raw: DataFrame, labs: DataFrame) -> DataFrame:
    """(patient_id, resource, resource_id, at): every dated Condition, Encounter and lab result of
    each patient; lab rows reach their patient through their encounter."""
    enc = fhir.encounters(raw)
    cond = fhir.conditions(raw).select(
        "patient_id", F.lit("Condition").alias("resource"), F.col("condition_id").alias("resource_id"), F.col("recorded_date").alias("at")
    )
    encs = enc.select("patient_id", F.lit("Encounter").alias("resource"), F.col("encounter_id").alias("resource_id"),
                      F.col("encounter_start").alias("at"))
    obs = labs.join(enc.select("encounter_id", "patient_id"), "encounter_id").select(
        "patient_id", F.lit("Observation").alias("resource"), F.col("observation_id").alias("resource_id"), F.col("effective_date").alias("at")
    )
    return cond.unionByName(encs).unionByName(obs).filter(F.col("patient_id").isNotNull() & F.col("at").isNotNull())


def rows_in_windows(timeline: DataFrame, windows: DataFrame, start_inclusive: bool = True, end_inclusive: bool = False) -> DataFrame:
    """Timeline rows inside their patient's window(s) (patient_id, start, end): [start, end) by
    default, a null bound is open. An equi-join on the patient with a range condition."""
    lo = (F.col("at") >= F.col("start")) if start_inclusive else (F.col("at") > F.col("start"))
    hi = (F.col("at") <= F.col("end")) if end_inclusive else (F.col("at") < F.col("end"))
    j = timeline.join(windows.select("patient_id", "start", "end"), "patient_id")
    return j.filter((F.col("start").isNull() | lo) & (F.col("end").isNull() | hi))


def diagnosis_windows(conditions: DataFrame, days: int = 30) -> DataFrame:
    """Per patient the window from the earliest dated condition to ``days`` days later."""
    first = conditions.filter(F.col("patient_id").isNotNull() & F.col("recorded_date").isNotNull()).groupBy("patient_id").agg(
        F.min("recorded_date").alias("start")
    )
    return first.withColumn("end", F.col("start") + F.make_interval(days=F.lit(days)))


def encounter_times(encounters: DataFrame, local_zone: str = "Europe/Berlin") -> DataFrame:
    """Period ends as UTC instants and as local wall-clock time without zone; valid_period says
    whether end >= start when both are present."""
    def local(c):
        return F.from_utc_timestamp(c, local_zone).cast("timestamp_ntz")

    s, e = F.col("encounter_start"), F.col("encounter_end")
    return encounters.select(
        "encounter_id", s.alias("start_utc"), e.alias("end_utc"), local(s).alias("start_local"), local(e).alias("end_local"),
        F.when(s.isNotNull() & e.isNotNull(), e >= s).alias("valid_period"),
    )


def labs_in_encounter(encounters: DataFrame, labs: DataFrame) -> DataFrame:
    """Lab rows inside their encounter's period [start, end) (open-ended without an end).

    An equi-join on encounter_id with a range condition; the lab side can hold one very large
    encounter, which adaptive execution's skew-join handling splits across tasks."""
    enc = encounters.select("encounter_id", "patient_id", "encounter_start", "encounter_end").filter(F.col("encounter_start").isNotNull())
    j = labs.join(enc, "encounter_id")
    inside = (F.col("effective_date") >= F.col("encounter_start")) & (
        F.col("encounter_end").isNull() | (F.col("effective_date") < F.col("encounter_end"))
    )
    return j.filter(inside).select("patient_id", "encounter_id", "observation_id", "code", "effective_date", "value")


def condition_encounters(raw: DataFrame) -> DataFrame:
    """Distinct encounters referenced by any parsable Condition line (any version)."""
    cond = fhir.parsed(raw, "Condition").filter(F.col("v").isNotNull())
    enc = fhir.strip_ref(fhir.text("v", "$.encounter.reference"), "Encounter/")
    return cond.select(enc.alias("encounter_id")).filter(F.col("encounter_id").isNotNull()).distinct()


def null_report(tables: dict[str, tuple[DataFrame, Sequence[str]]], critical: dict[str, Sequence[str]]) -> DataFrame:
    """Null counts per (table, field): 'error' when a critical field has nulls, 'warning' for
    nulls elsewhere, else 'pass'. One aggregate per table."""
    parts = []
    for name, (df, fields) in tables.items():
        wide = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f).isNull()).alias(f"n_{f}") for f in fields])
        arr = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"n_{f}").alias("nulls")) for f in fields])
        parts.append(wide.select(F.lit(name).alias("table"), "rows", F.explode(arr).alias("_f")).select("table", "_f.field", "rows", "_f.nulls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    crit = F.lit(False)
    for t, fs in critical.items():
        crit = crit | ((F.col("table") == t) & F.col("field").isin(*fs))
    grade = F.when((F.col("nulls") > 0) & crit, "error").when(F.col("nulls") > 0, "warning").otherwise("pass")
    return out.select("table", "field", "rows", "nulls", grade.alias("grade"))

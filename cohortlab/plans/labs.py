"""Lab results in long form: unit conversion, earliest value per encounter and code, fallback
codes and the pivot to one wide row per encounter.

One quality-control encounter can hold a large share of all rows. Every per-encounter step is
therefore an aggregate (``min_by`` with map-side partial aggregation) rather than a window or a
join keyed by encounter over raw rows, so that encounter never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import spec
from cohortlab.functions.columns import coalesce_equivalents, distinct_rows, finite

LAB_COLUMNS = ("observation_id", "encounter_id", "code", "effective_date", "value", "unit")


def _lookup(table: dict[str, object], key: Column) -> Column:
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, key)


def si_column(code: str | Column = "code") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return _lookup({k: v[0] for k, v in spec.LAB_CODES.items()}, c)


def si_factor(code: str | Column = "code") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return _lookup({k: float(v[1]) for k, v in spec.LAB_CODES.items()}, c)


def si_unit(code: str | Column = "code") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    return _lookup({k: v[2] for k, v in spec.LAB_CODES.items()}, c)


def convert_units(labs: DataFrame) -> DataFrame:
    """Target column, SI value and SI unit per row from the code alone; unmapped codes keep
    their value and unit. A literal map lookup: no join, no shuffle."""
    factor = si_factor()
    return labs.select(
        "observation_id",
        "code",
        si_column().alias("column"),
        F.when(factor.isNotNull(), F.col("value") * factor).otherwise(F.col("value")).alias("si_value"),
        F.coalesce(si_unit(), F.col("unit")).alias("si_unit"),
    )


def dated(labs: DataFrame) -> DataFrame:
    """Exact repeats once, rows with a time only (filter first, so it reaches the scan)."""
    return distinct_rows(labs.filter(F.col("effective_date").isNotNull()), "observation_id", LAB_COLUMNS)


def earliest(labs: DataFrame, keys: Sequence[str] = ("encounter_id", "code")) -> DataFrame:
    """Per key the row with the smallest effective_date, ties by the smaller observation_id.
    Times must be non-null (a null would sort first in ``min_by``)."""
    order = F.struct("effective_date", "observation_id")
    rest = [c for c in labs.columns if c not in keys]
    picked = labs.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def with_fallbacks(labs: DataFrame, pairs: dict[str, str] = spec.FALLBACK_CODES) -> DataFrame:
    """Alternative codes used only where an encounter has no row of the primary code: its
    earliest alternative row is relabelled to the primary code (``from_fallback`` true); every
    other alternative row is dropped.

    Only the (small) set of alternative rows is joined against the distinct encounters that
    have a primary row; the primary-row set is de-duplicated with partial aggregation first.
    """
    alt_to_primary = {a: p for p, a in pairs.items()}
    primary_of_alt = _lookup(alt_to_primary, F.col("code"))
    is_alt = F.col("code").isin(*alt_to_primary)
    keep = labs.filter(~is_alt | F.col("code").isNull()).withColumn("from_fallback", F.lit(False))
    have_primary = labs.filter(F.col("code").isin(*pairs)).select("encounter_id", F.col("code").alias("_primary")).distinct()
    alts = labs.filter(is_alt).withColumn("_primary", primary_of_alt)
    alts = alts.join(have_primary, ["encounter_id", "_primary"], "left_anti")
    chosen = earliest(alts, ("encounter_id", "_primary")).withColumn("code", F.col("_primary")).drop("_primary")
    chosen = chosen.withColumn("from_fallback", F.lit(True))
    return keep.unionByName(chosen.select(*keep.columns))


def pivot_labs(labs: DataFrame, columns: Sequence[str] = spec.LAB9) -> DataFrame:
    """One row per encounter with the earliest valid SI value of each lab column.

    Valid rows have a time and a finite value. A fallback code fills its column only when the
    encounter has no valid primary row. The pivot is a conditional aggregate per encounter with
    a fixed column list (no extra pass to find the codes).
    """
    # Copies are identical, so min_by needs no de-duplication first; the filters reach the scan.
    valid = labs.filter(F.col("effective_date").isNotNull() & finite("value").isNotNull() & F.col("code").isin(*spec.LAB_CODES))
    first = earliest(valid.select(*LAB_COLUMNS))
    first = first.withColumn("_si", F.col("value") * si_factor()).withColumn("_col", si_column())
    fallback = set(spec.FALLBACK_CODES.values())
    aggs = []
    for col in columns:
        codes = [c for c, v in spec.LAB_CODES.items() if v[0] == col]
        main = [c for c in codes if c not in fallback]
        alt = [c for c in codes if c in fallback]
        main_v = F.max(F.when(F.col("code").isin(*main), F.col("_si")))
        if alt:
            alt_v = F.max(F.when(F.col("code").isin(*alt), F.col("_si")))
            aggs.append(F.coalesce(main_v, alt_v).alias(col))
        else:
            aggs.append(main_v.alias(col))
    return first.groupBy("encounter_id").agg(*aggs)


LATE_AFTER_DAYS = 7


def wide_lab_codes(labs: DataFrame) -> DataFrame:
    """One row per encounter, one column per lab code: the earliest valid SI value. Primary codes
    are named by their SI column, alternative codes keep their code as the column name."""
    valid = labs.filter(F.col("effective_date").isNotNull() & finite("value").isNotNull() & F.col("code").isin(*spec.LAB_CODES))
    first = earliest(valid.select(*LAB_COLUMNS)).withColumn("_si", F.col("value") * si_factor())
    fallback = set(spec.FALLBACK_CODES.values())
    cols = [
        F.max(F.when(F.col("code") == c, F.col("_si"))).alias(c if c in fallback else target)
        for c, (target, _, _) in spec.LAB_CODES.items()
    ]
    return first.groupBy("encounter_id").agg(*cols)


def merged_lab_codes(labs: DataFrame) -> DataFrame:
    """The wide per-code table with each alternative code merged into its primary lab column."""
    pairs = {spec.LAB_CODES[p][0]: alt for p, alt in spec.FALLBACK_CODES.items()}
    return coalesce_equivalents(wide_lab_codes(labs), pairs).select("encounter_id", *spec.LAB9)


def rejected() -> Column:
    """Lab rows without a time or a finite value, which belong in quarantine; never null."""
    return F.col("effective_date").isNull() | finite("value").isNull()


def quarantine_reasons(labs: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Rows once with the first quarantine reason (no_time, no_value, non_finite, late) or null,
    and the unit trimmed and lower-cased. Clean and late rows belong in the lab table."""
    cols = [*LAB_COLUMNS, "ingested_at"]
    df = distinct_rows(labs, "observation_id", cols)
    v = F.col("value")
    late = F.col("ingested_at") > F.col("effective_date") + F.make_dt_interval(F.lit(late_days))
    reason = (
        F.when(F.col("effective_date").isNull(), "no_time")
        .when(v.isNull(), "no_value")
        .when(F.isnan(v) | (F.abs(v) == float("inf")), "non_finite")
        .when(late, "late")
    )
    unit = F.lower(F.regexp_replace(F.col("unit"), r"(?U)^\s+|\s+$", ""))
    return df.select("observation_id", "encounter_id", "code", "effective_date", "value", unit.alias("unit_norm"), reason.alias("reason"))

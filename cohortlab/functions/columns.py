"""Column expressions shared by the operators. All are JVM-side built-ins, so they stay in
whole-stage generated code; none of them is a Python UDF."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from cohortlab import spec

INF = float("inf")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """The value when it is a finite number, otherwise null (NaN and +/-Infinity become null).

    Spark orders NaN above every number, so ``NaN > 20`` is true; clean values before comparing.
    """
    c = col_(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def is_missing(c: str | Column) -> Column:
    """True when a double is null, NaN or infinite."""
    return finite(c).isNull()


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def sanitize_nonfinite(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN and +/-Infinity with null in the given (default: every double) column."""
    cols = set(double_columns(df) if columns is None else columns)
    return df.select(*[finite(f.name).alias(f.name) if f.name in cols else F.col(f.name) for f in df.schema.fields])


def distinct_rows(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Exact repeated rows once.

    The input tables promise that rows equal in their key are copies, so any projection that
    keeps the key can be de-duplicated as a whole: ``select(columns).distinct()`` is a hash
    aggregate with map-side partial de-duplication and reads only ``columns``. Without
    ``columns`` it falls back to de-duplicating on the key alone.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        cols = list(dict.fromkeys([*keys, *columns]))
        return df.select(*cols).distinct()
    return df.dropDuplicates(keys)


def monocyte_percent(mono: str | Column = "Monocytes_G_L", wbc: str | Column = "WBC_G_L") -> Column:
    """Monocytes as a percentage of white cells; null unless both are finite and WBC > 0."""
    m, w = finite(mono), finite(wbc)
    return F.when(m.isNotNull() & (w > 0), m * 100.0 / w)


def missing_count(columns: Sequence[str]) -> Column:
    """Number of the given columns that are null, NaN or infinite."""
    return sum((is_missing(c).cast("int") for c in columns), F.lit(0))


def argmax_class(score_cols: dict[str, str | Column], classes: Sequence[str] = spec.CLASSES) -> tuple[Column, Column]:
    """(predicted class, top probability) over per-class score columns.

    Ties go to the earliest class in ``classes``; NaN counts as null; both are null when every
    score is null.
    """
    vals = [finite(score_cols[c]) for c in classes]
    top = F.greatest(*vals) if len(vals) > 1 else vals[0]
    pred = None
    for c, v in zip(classes, vals):
        pred = F.when(v == top, F.lit(c)) if pred is None else pred.when(v == top, F.lit(c))
    return pred, top


def score_columns(prefix: str = "p_", classes: Sequence[str] = spec.CLASSES) -> dict[str, str]:
    return {c: f"{prefix}{c}" for c in classes}


def class_score(label: str | Column, score_cols: dict[str, str], classes: Sequence[str] = spec.CLASSES) -> Column:
    """The score of the class named in ``label`` (paired by name, never by position)."""
    label = col_(label)
    out = None
    for c in classes:
        out = F.when(label == c, finite(score_cols[c])) if out is None else out.when(label == c, finite(score_cols[c]))
    return out


def cutoff_lookup(name: str, predicted: str | Column, cutoffs: dict | None = None) -> Column:
    """The named cutoff of the class in ``predicted``, as a literal map lookup (no join)."""
    table = (cutoffs or spec.CUTOFFS)[name]
    m = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.try_element_at(m, col_(predicted))


def neutrophil_pct(ratio: str = "neutrophil_ratio", per_ul: str = "neutrophils_per_ul", wbc: str = "WBC_G_L") -> Column:
    """Neutrophil share in percent: the ratio (times 100 when it is a fraction), else derived
    from the absolute count and WBC."""
    r, n, w = finite(ratio), finite(per_ul), finite(wbc)
    from_ratio = F.when(r <= 1, r * 100.0).otherwise(r)
    derived = F.when(w > 0, n / (w * 1000.0) * 100.0)
    return F.when(r.isNotNull(), from_ratio).otherwise(derived)


def rule_hits(
    wbc: str = "WBC_G_L",
    platelets: str = "Platelets_G_L",
    ratio: str = "neutrophil_ratio",
    per_ul: str = "neutrophils_per_ul",
) -> list[Column]:
    """Boolean column per clinical rule, in rule order. A rule with a null input is false."""
    w, p = finite(wbc), finite(platelets)
    pct = neutrophil_pct(ratio, per_ul, wbc)
    anc = finite(per_ul) / 1000.0
    conds = [
        (w > 20) & (pct > 20),
        pct > 80,
        anc > 20.5,
        (w >= 12) & (w <= 18) & (p > 150),
        (w < 3) & (pct > 50),
        (anc < 1) & (p > 150),
    ]
    return [F.coalesce(c, F.lit(False)) for c in conds]


def rule_labels(**cols: str) -> tuple[Column, Column]:
    """(labels joined by '; ' in rule order, '' if none; 1 if any rule fired else 0)."""
    hits = rule_hits(**cols)
    labels = F.array_compact(F.array(*[F.when(h, F.lit(lbl)) for h, lbl in zip(hits, spec.RULE_LABELS)]))
    flagged = F.greatest(*[h.cast("int") for h in hits])
    return F.array_join(labels, "; "), flagged


def hash_unit(*parts: Column | str) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the parts; deterministic and independent
    of partitioning, so seeded sampling gives the same rows on any cluster layout."""
    h = F.xxhash64(*[col_(p) for p in parts])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def coalesce_equivalents(df: DataFrame, pairs: dict[str, str]) -> DataFrame:
    """Fill each column from its one equivalent column where it is null, then drop the
    equivalents (``pairs`` maps column -> equivalent column)."""
    alternates = set(pairs.values())
    return df.select(
        *[F.coalesce(F.col(c), F.col(pairs[c])).alias(c) if c in pairs else F.col(c) for c in df.columns if c not in alternates]
    )

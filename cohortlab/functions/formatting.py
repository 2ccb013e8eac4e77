"""Display formatting for report tables.

Numbers are rounded half away from zero from the exact binary value of the double, so 2.675
(stored as 2.67499999...) prints as 2.67 and 0.125 (exact) prints as 0.13. Spark's own
``round`` and ``format_string`` round the shortest decimal form instead, so the text is made by
an Arrow-batched pandas UDF using Python's exact ``Decimal``. It only ever runs on report rows
(one per group of an aggregate), never on input rows.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fixed_text(values: pd.Series, digits: pd.Series) -> pd.Series:
    out = []
    for v, d in zip(values, digits):
        if v is None or pd.isna(v) or v in (float("inf"), float("-inf")):
            out.append(None)
            continue
        q = Decimal(1).scaleb(-int(d))
        r = Decimal(float(v)).quantize(q, rounding=ROUND_HALF_UP)
        if r == 0:
            r = abs(r)
        out.append(f"{r:.{int(d)}f}")
    return pd.Series(out, dtype=object)


def fixed_text(values: Column, digits: Column) -> Column:
    """Arrow-batched text of ``values`` with ``digits`` decimals (null stays null)."""
    return F.pandas_udf(_fixed_text, StringType())(values, digits)


def fixed(x: Column, digits: int | Column, missing: str = "-") -> Column:
    """Fixed-point text of x with ``digits`` decimals (exact half-away rounding), ``missing``
    when x is null or not finite."""
    d = F.lit(digits) if isinstance(digits, int) else digits
    return F.coalesce(fixed_text(x.cast("double"), d.cast("int")), F.lit(missing))


def mean_sd(mean: Column, sd: Column, digits: int = 2) -> Column:
    """'m (s)', or '-' when the mean is missing; a missing SD prints as '-' inside."""
    return F.when(mean.isNull(), F.lit("-")).otherwise(F.concat(fixed(mean, digits), F.lit(" ("), fixed(sd, digits), F.lit(")")))

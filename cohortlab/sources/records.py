"""Sample records exported as CSV or JSON text, typed on read.

Every declared column is read as text under an explicit schema (no inference pass over the
data), then cast: numbers with ``try_cast`` after trimming, so ``NA``, empty strings and junk
become null instead of failing the load; text columns are trimmed with ``NA`` and empty as null.
Undeclared columns are not read at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

MISSING = ("", "NA")


def read_records(spark: SparkSession, path: str, columns: dict[str, str], fmt: str = "csv") -> DataFrame:
    """Rows of the ``fmt`` ('csv' with a header row, or 'json' lines) files at ``path`` with the
    ``columns`` (name -> Spark type name) typed from text."""
    if fmt not in ("csv", "json"):
        raise ValueError(f"unsupported record format: {fmt}")
    schema = StructType([StructField(c, StringType()) for c in columns])
    reader = spark.read.schema(schema)
    df = reader.option("header", "true").csv(path) if fmt == "csv" else reader.json(path)

    def typed(c: str, t: str):
        v = F.trim(F.col(c))
        v = F.when(~v.isin(*MISSING), v)
        return (v if t == "string" else v.try_cast(t)).alias(c)

    return df.select(*[typed(c, t) for c, t in columns.items()])

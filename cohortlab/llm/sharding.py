"""Placing records into weighted shards by rendezvous hashing of their keys.

Every shard draws a number for every key from a hash of both, stretched by the shard's weight, and
the lowest one wins. A shard's draw doesn't depend on the others, so a new shard takes records only
into itself and a removed one gives away only its own. No state is kept and nothing is shuffled to
place a record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records that one task numbers at a time, about.
NUMBERED_ROWS = 50_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of ``key``; each gets keys in proportion to its weight, above 0.

    -ln(u) / weight is an exponential draw whose rate is the weight, so shard i wins with
    probability weight_i / sum of weights. Null is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    name = F.coalesce(key.cast("string"), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(name, key.isNull(), F.lit(shard)), 11)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights)]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(rows: DataFrame, group: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Adds ``name``: the place of each row in its ``group``, from 0 and without gaps, at any group size.

    Rows are split by a hash of ``order`` into parts of about :data:`NUMBERED_ROWS`; a part's first
    number is the count of rows in the parts before it. Rows equal in ``group`` and ``order`` are
    counted first and then repeated, so a row that occurs often doesn't fill one part. ``rows`` may
    hold these columns only.
    """
    alike = rows.groupBy(group, *order).agg(F.count("*").alias("_n"))
    parts = F.greatest(F.lit(1), F.ceil(F.lit(rows.count() / NUMBERED_ROWS))).cast("int")
    alike = alike.withColumn("_part", F.pmod(F.xxhash64(*order), parts))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = alike.groupBy(group, "_part").agg(F.sum("_n").alias("_size"))
    sizes = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        alike.withColumn("_offset", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn("_start", F.col("_first") + F.col("_offset"))
    )
    return placed.select(group, *order, F.explode(F.sequence("_start", F.col("_start") + F.col("_n") - 1)).alias(name))


def shard_documents(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row by its ``doc_id``: returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1 and ``slot`` the row's place in its shard.
    ``grown_shard`` is where the row goes once one more shard, of the mean weight, is added. A null text counts as empty;
    rows with the same id, null included, share a shard and have slots of their own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    )
    rows = rows.withColumn("shard", rendezvous_shard(F.col("doc_id"), weights)).withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), grown)
    )
    order = ["doc_id", "size", "text_crc32", "grown_shard"]
    return number_within(rows, "shard", order).select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")

"""Mixing sources to target weights by Pareto order sampling.

A source's target is its share of all words, by weight, but never more than a fixed number of times
its own words; what it can't take is dealt to the others. Within a source a longer document is
expected to be taken more often than a shorter one. The whole part of that expectation is taken for
certain. The rest p is the document's inclusion probability: documents are ranked by the odds of a
random number divided by the odds of p, and taken in that order until the words of the sample are
reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.storage import write_side_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a stretch of the sampling order that is ranked one by one, about.
RANKED_ROWS = 2_000
#: How much more often a text is expected in the mix when it is twice as long.
LEAN = 0.1


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from each source's size (columns ``source``, ``source_size``).

    Sources in code point order, null last, get the weights in turn. Filling stops at ``most`` times
    a source's size. Sources are filled up in order of size per weight; from the first one that
    stays below its limit on, all share what is left by weight.
    """
    place = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(place) - 1, F.lit(len(weights))) + 1)
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.col("all") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    shared = (
        sizes.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("all", F.sum("source_size").over(every))
        .withColumn("level", level)
        .withColumn("own", F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level")))
        .withColumn("final", F.max("own").over(every))
    )
    target = F.least(F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit")))
    return shared.select("source", "source_size", target.alias("target"))


def expected_copies(sizes: DataFrame, targets: DataFrame, most: float, lean: float) -> DataFrame:
    """``source``, ``length_class`` and ``copies``: how often a document of that class is expected in the mix.

    Copies are proportional to 2 ** (lean * length_class) and at most ``most``; the factor is chosen
    so that the source's expected words are its target. The longest classes reach the limit first.
    """
    appeal = F.pow(F.lit(2.0), F.col("length_class") * F.lit(float(lean)))
    longest = Window.partitionBy("source").orderBy(F.desc("length_class"))
    before = longest.rowsBetween(Window.unboundedPreceding, -1)
    rest = longest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    factor = (F.col("target") - most * F.coalesce(F.sum("words").over(before), F.lit(0))) / F.sum(F.col("words") * F.col("appeal")).over(rest)
    return (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("appeal", appeal)
        .withColumn("factor", factor)
        .withColumn("fits", F.when(F.col("factor") * F.col("appeal") <= most, F.col("factor")))
        .withColumn("chosen", F.max("fits").over(Window.partitionBy("source")))
        .select(
            "source", "length_class", "source_size", "target",
            F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.coalesce(F.col("chosen") * F.col("appeal"), F.lit(float(most))))).alias("copies"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lean: float = LEAN,
    row: str | None = None,
) -> DataFrame:
    """How often each document is taken: ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies``, with ``source``, ``text_hash`` and ``row``.

    Sizes are in words. The random numbers come from hashes of id and text, so reruns agree. Null
    texts have size 0 and are never taken; null is a source of its own. Rows equal in id and text
    follow each other in the sampling order, told apart by ``row``: a column of numbers that differ, or
    numbers given here. So the sample may end among them, and their number alone decides how many of
    them it takes. Long texts count whole. The table of sizes is written to the checkpoint folder once, so texts are
    read a single time.
    """
    spark = docs.sparkSession
    measured = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.xxhash64(text).alias("text_hash"), word_count(F.col(text)).alias("size"),
        (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
    )
    rows = spark.read.parquet(write_side_table(spark, measured, "mix-sizes"))
    rows = rows.withColumn("length_class", F.floor(F.log2(F.greatest(F.col("size"), F.lit(1)))).cast("int"))

    classes = rows.groupBy("source", "length_class").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    per_source = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = expected_copies(classes.filter("words > 0"), source_targets(per_source, weights, most), most, lean)
    counts = classes.groupBy("source").agg(F.sum("n").alias("rows")).withColumnRenamed("source", "_source")
    plan = plan.join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = spark.read.parquet(write_side_table(spark, plan, "mix-plan"))

    whole = F.floor(F.col("copies") + F.lit(1e-12))
    part = F.greatest(F.col("copies") - whole, F.lit(0.0))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text_hash"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    odds = (u / (1 - u)) / (F.col("part") / (1 - F.col("part")))
    sources = plan.select(F.col("source").alias("_source"), F.col("length_class").alias("_class"), "source_size", "target", "copies", "rows")
    ranked = (
        rows.join(sources, F.col("source").eqNullSafe(F.col("_source")) & (F.col("length_class") == F.col("_class")), "left")
        .withColumns({"whole": F.coalesce(whole, F.lit(0)).cast("long"), "part": F.coalesce(part, F.lit(0.0))})
        .withColumn("order", F.when((F.col("part") > 0) & (F.col("size") > 0), odds / (1 + odds)))
        .withColumn("stretches", F.ceil(F.col("rows") / RANKED_ROWS))
        .withColumn("stretch", F.floor(F.col("order") * F.col("stretches")))
        .drop("_source", "_class")
    )
    cuts = spark.read.parquet(write_side_table(spark, sample_cuts(ranked), "mix-cuts"))
    cuts = cuts.select(F.col("source").alias("_source"), "cut")
    drawn = F.coalesce(F.struct("order", "doc_id", "text_hash", "row") <= F.col("cut"), F.lit(False)).cast("long")
    totals = plan.groupBy(F.col("source").alias("_of")).agg(F.first("source_size").alias("_size"), F.first("target").alias("_target"))
    return (
        ranked.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .join(totals, F.col("source").eqNullSafe(F.col("_of")), "left")
        .select(
            "doc_id", "source", "text_hash", "row", "size",
            F.coalesce("_size", F.lit(0)).cast("long").alias("source_size"),
            F.coalesce("_target", F.lit(0.0)).alias("target"),
            F.when(F.col("size") > 0, F.col("whole") + drawn).otherwise(0).alias("copies"),
        )
    )


def sample_cuts(ranked: DataFrame) -> DataFrame:
    """For each source the last document of its sample, as ``cut`` (order, doc_id, text_hash, row).

    The sample's words are those expected: sum(part * size). Words are summed for stretches of the
    order first; only the stretch in which the sum is reached is gone through row by row. Ranks meet
    that sum near the middle of the order, where a stretch holds a bounded number of rows.
    """
    waiting = ranked.filter(F.col("order").isNotNull())
    stretches = waiting.groupBy("source", "stretch").agg(
        F.sum("size").alias("words"), F.sum(F.col("part") * F.col("size")).alias("expected"), F.first("stretches").alias("stretches")
    )
    along = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = (
        stretches.withColumn("upto", F.sum("words").over(along))
        .withColumn("wanted", F.sum("expected").over(Window.partitionBy("source")))
        .withColumn("open", F.col("wanted") - F.col("upto") + F.col("words"))
        .filter((F.col("open") > 0) & (F.col("open") <= F.col("words")))
        .select(F.col("source").alias("_source"), F.col("stretch").alias("_stretch"), "open")
    )
    last = waiting.join(reached, F.col("source").eqNullSafe(F.col("_source")) & (F.col("stretch") == F.col("_stretch")))
    one_by_one = Window.partitionBy("source").orderBy("order", "doc_id", "text_hash", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nearer_with = F.sum("size").over(one_by_one) - F.col("size") / 2 <= F.col("open")
    none_of_them = F.struct((F.col("stretch") / F.col("stretches")).alias("order"), F.lit(None).alias("doc_id"), F.lit(None).alias("text_hash"), F.lit(None).alias("row"))
    return (
        last.withColumn("taken", nearer_with)
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("taken"), F.struct("order", "doc_id", "text_hash", "row"))), F.first(none_of_them)).alias("cut"))
    )

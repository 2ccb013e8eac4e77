"""Connected components of an undirected edge table by alternating star operations.

A large star hangs every neighbour above a vertex on the smallest vertex near it; a small star does
so with the vertex and its neighbours below it. Alternating them halves long chains again and
again, so even a chain of thousands of links settles in a few passes, and the number of edges never
grows. Each pass is checkpointed, which keeps plans short. Passes go on until no edge changes: then
every vertex hangs on the smallest one of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir


def _hang(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Edges (high, low) from each ``b`` of ``edges`` to the target ``m`` of its ``a``, without loops."""
    return (
        edges.join(targets, "a")
        .filter(F.col("b") != F.col("m"))
        .select(F.greatest("b", "m").alias("high"), F.least("b", "m").alias("low"))
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; component = smallest vertex id in it.

    Edges with a null end are ignored. A vertex that is only linked to itself is a component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    ends = ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    vertices = ends.select(F.col("high").alias("vertex")).union(ends.select("low")).distinct()
    links = ends.filter("high != low")
    before = None
    while True:
        down = links.select(F.col("high").alias("a"), F.col("low").alias("b"))
        both = down.union(links.select("low", "high"))
        near = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = _hang(both.filter("b > a"), near).distinct()

        down = links.select(F.col("high").alias("a"), F.col("low").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        links = _hang(down, lowest).union(lowest.select("a", "m")).distinct().checkpoint()
        state = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == before:
            break
        before = state
    hung = links.withColumnRenamed("high", "vertex")
    return vertices.join(hung, "vertex", "left").select("vertex", F.coalesce("low", "vertex").alias("component"))

"""Bootstrap replicates of one-vs-rest metrics, without materialising rows x replicates in Spark.

Resampling with replacement is done with Poisson weights (the standard large-data bootstrap): a row
has weight Poisson(1) in each replicate. Rows of a group that agree in score, label and prediction
are interchangeable, so they are counted first and their total weight, Poisson(count), is drawn at
once: the work follows the distinct scores, not the rows. Draws come from a 64-bit hash of the
counted values and the replicate, so results do not depend on partitioning.

Counts per replicate (P, N, TP, FP) are weighted sums. The AUC numerator needs, for every positive,
the weight of negatives with a lower score, which is order dependent. Scores of each group are cut
into quantile buckets of bounded size; a vectorised kernel works out the pairs inside a bucket for a
block of replicates, and pairs across buckets come from a window over per-bucket totals.

The kernel runs in ``applyInPandas`` over Arrow batches; only per-(bucket, replicate) sums leave it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cohortlab.operators.ordered import quantile_bucket

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
CELLS = 4096
TARGET_BUCKET_ROWS = 20000
#: Weights held at a time by the kernel; few enough to stay in the processor's cache.
WEIGHT_CELLS = 200_000
#: Replicates that one task works out for a bucket.
REPLICATE_BLOCK = 250


@lru_cache(maxsize=1024)
def _poisson_steps(mean: int) -> tuple[int, np.ndarray, np.ndarray]:
    """For K ~ Poisson(mean): the smallest count worth considering, P(K <= k) from there on, and the count
    for each of 4,096 equal cells of the unit interval, NaN where a step falls into the cell."""
    spread = 12 * math.sqrt(mean) + 20
    least = max(0, math.floor(mean - spread))
    logs = [k * math.log(mean) - mean - math.lgamma(k + 1) for k in range(least, math.ceil(mean + spread))]
    steps = np.cumsum(np.exp(logs))
    steps /= steps[-1]
    edges = np.arange(CELLS + 1) / CELLS
    low, high = np.searchsorted(steps, edges[:-1], side="right"), np.searchsorted(steps, edges[1:], side="left")
    return least, steps, np.where(low == high, least + low, np.nan)


def _mix64(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser over uint64 arrays (wrapping arithmetic)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def poisson_weights(row_hash: np.ndarray, replicates: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    """Poisson(count) weights (rows x replicates) from 64-bit row hashes and replicate ids; counts are 1 by default."""
    h = row_hash.astype(np.int64).view(np.uint64)[:, None]
    r = (replicates.astype(np.uint64) + np.uint64(1))[None, :]
    with np.errstate(over="ignore"):
        x = _mix64(h + r * GOLDEN)
    u = (x >> np.uint64(11)).astype(np.float64) * (1.0 / (1 << 53))
    counts = np.ones(len(h), dtype=np.int64) if counts is None else counts
    weights = np.empty(u.shape)
    for count in np.unique(counts):
        least, steps, cells = _poisson_steps(int(count))
        rows = np.flatnonzero(counts == count)
        part = u if len(rows) == len(u) else u[rows]
        found = cells[(part * CELLS).astype(np.intp)]
        unsure = np.isnan(found)
        found[unsure] = least + np.searchsorted(steps, part[unsure], side="right")
        weights[rows] = found
    return weights


def replicate_sums_schema(keys: Sequence[tuple[str, object]]) -> StructType:
    fields = [StructField(k, t, True) for k, t in keys]
    fields += [
        StructField("replicate", IntegerType(), False),
        StructField("p", DoubleType(), False),
        StructField("n", DoubleType(), False),
        StructField("tp", DoubleType(), False),
        StructField("fp", DoubleType(), False),
        StructField("num_local", DoubleType(), False),
    ]
    return StructType(fields)


def _kernel(key_names: Sequence[str], replicates: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        score, h, rows = pdf["score"].to_numpy(), pdf["h"].to_numpy(), pdf["rows"].to_numpy()
        pos, hit = pdf["pos"].to_numpy() == 1, pdf["hit"].to_numpy() == 1
        marks = np.stack([pos, ~pos, pos & hit, ~pos & hit]).astype(np.float64)
        positives, negatives = np.flatnonzero(pos), np.flatnonzero(~pos)
        negatives = negatives[np.argsort(score[negatives], kind="stable")]
        below = np.searchsorted(score[negatives], score[positives], side="left")
        upto = np.searchsorted(score[negatives], score[positives], side="right")
        first = int(pdf["_block"].iloc[0]) * REPLICATE_BLOCK
        last = min(replicates, first + REPLICATE_BLOCK)
        step = max(1, WEIGHT_CELLS // len(score))
        out = []
        for begin in range(first, last, step):
            reps = np.arange(begin, min(last, begin + step))
            w = poisson_weights(h, reps, rows)
            passed = np.zeros((len(negatives) + 1, len(reps)))
            np.cumsum(w[negatives], axis=0, out=passed[1:])
            sums = dict(zip(("p", "n", "tp", "fp"), marks @ w))
            pairs = np.einsum("ij,ij->j", w[positives], passed[below] + passed[upto]) / 2.0
            out.append(pd.DataFrame({"replicate": reps.astype(np.int32), **sums, "num_local": pairs}))
        res = pd.concat(out, ignore_index=True)
        for k in key_names:
            res.insert(0, k, pdf[k].iloc[0])
        return res[[*key_names, "replicate", "p", "n", "tp", "fp", "num_local"]]

    return run


def count_scores(long: DataFrame, group: Sequence[str], seed: int) -> DataFrame:
    """One row per distinct (``group``, score, pos, hit) with its number of rows, ``rows``, and the
    hash ``h`` that its weights are drawn from."""
    alike = [*group, "score", "pos", "hit"]
    counted = long.groupBy(*alike).agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("h", F.xxhash64(F.lit(seed), *alike))


def replicate_counts(counted: DataFrame, group: Sequence[str], replicates: int, *, bucket_rows: int = TARGET_BUCKET_ROWS) -> DataFrame:
    """Per (group, replicate): weighted p, n, tp, fp and the exact weighted AUC numerator.

    ``counted`` comes from :func:`count_scores`. Rows without a score count in p, n, tp and fp only.
    """
    group = list(group)
    scored = F.col("score").isNotNull()
    cut = quantile_bucket(counted, group, "score", rows=bucket_rows)
    cut = cut.withColumn("_bucket", F.when(scored, F.col("_bucket")).otherwise(F.lit(-1)).cast("int"))
    cut = cut.withColumn("score", F.coalesce(F.col("score"), F.lit(0.0)))
    blocks = math.ceil(replicates / REPLICATE_BLOCK)
    cut = cut.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    types = {f.name: f.dataType for f in cut.schema.fields}
    key_names = [*group, "_bucket", "_block"]
    schema = replicate_sums_schema([(c, types[c]) for c in key_names])
    # Little data but much work per row: a set number of partitions keeps adaptive execution from merging them.
    tasks = 4 * int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = (
        cut.select(*key_names, "score", "pos", "hit", "rows", "h")
        .repartition(tasks, *key_names)
        .groupBy(*key_names)
        .applyInPandas(_kernel(key_names, replicates), schema)
    )
    auc_rows = F.col("_bucket") >= 0
    sums = sums.withColumn("_n_auc", F.when(auc_rows, F.col("n")).otherwise(F.lit(0.0)))
    earlier = Window.partitionBy(*group, "replicate").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_n_below", F.coalesce(F.sum("_n_auc").over(earlier), F.lit(0.0)))
    return sums.groupBy(*group, "replicate").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum("tp").alias("tp"), F.sum("fp").alias("fp"),
        F.sum(F.when(auc_rows, F.col("num_local") + F.col("p") * F.col("_n_below")).otherwise(F.lit(0.0))).alias("num"),
        F.sum(F.when(auc_rows, F.col("p")).otherwise(F.lit(0.0))).alias("p_auc"),
        F.sum("_n_auc").alias("n_auc"),
    )

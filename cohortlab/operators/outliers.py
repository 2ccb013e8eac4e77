"""Outlier detectors: isolation forests and local outlier factors, fitted per group and applied
to any number of rows.

Fitting works on bounded training sets (a per-stratum cap, or a hash subsample of at most psi
rows per tree), one ``applyInPandas`` group per detector. The fitted detectors are small arrays
whose total size is checked before they are broadcast; scoring is a ``mapInPandas`` pass over
Arrow batches with vectorised tree walks and nearest-neighbour search, so the rows being
screened are never shuffled.

Isolation forest (Liu, Ting and Zhou, 2008): trees on psi = min(256, n) rows, depth limit
ceil(log2 psi), a random feature and a uniform split; path length is depth + c(leaf size) with
c(n) = 2(ln(n - 1) + gamma) - 2(n - 1)/n, c(2) = 1, c(1) = 0; score = -2^(-mean path / c(psi)).
LOF (Breunig et al., 2000): k = min(20, n - 1) neighbours, Euclidean, reach(a, b) =
max(kdist(b), d(a, b)), lrd = 1 / (mean reach + 1e-10), score = -mean(lrd(b)) / lrd(a);
distance ties are broken by the reference row's key.
"""

from __future__ import annotations

import base64
import math
import pickle
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

EULER = 0.5772156649015329
FOREST_TREES = 100
FOREST_SAMPLE = 256
LOF_NEIGHBOURS = 20
MAX_BROADCAST_VALUES = 20_000_000


def c_factor(n: np.ndarray | float) -> np.ndarray:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def _seed(*parts) -> int:
    return zlib.crc32("|".join(map(str, parts)).encode()) & 0x7FFFFFFF


def build_forest(x: np.ndarray, trees: int, sample: int, seed: int) -> dict:
    """Isolation trees as flat arrays: per node feature (-1 at leaves), split value, children
    and leaf size. Deterministic for a given seed."""
    rng = np.random.default_rng(seed)
    n, d = x.shape
    psi = min(sample, n)
    limit = max(1, math.ceil(math.log2(psi))) if psi > 1 else 0
    feat, split, left, right, size, tree_root = [], [], [], [], [], []

    def grow(rows: np.ndarray, depth: int) -> int:
        idx = len(feat)
        feat.append(-1), split.append(0.0), left.append(-1), right.append(-1), size.append(len(rows))
        if depth >= limit or len(rows) <= 1:
            return idx
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return idx
        q = int(rng.choice(usable))
        p = float(rng.uniform(lo[q], hi[q]))
        go_left = sub[:, q] < p
        feat[idx], split[idx] = q, p
        left[idx] = grow(rows[go_left], depth + 1)
        right[idx] = grow(rows[~go_left], depth + 1)
        return idx

    for _ in range(trees):
        rows = rng.choice(n, size=psi, replace=False) if n > psi else np.arange(n)
        tree_root.append(grow(rows, 0))
    return {
        "feature": np.array(feat, dtype=np.int32), "split": np.array(split), "left": np.array(left, dtype=np.int32),
        "right": np.array(right, dtype=np.int32), "size": np.array(size, dtype=np.float64),
        "roots": np.array(tree_root, dtype=np.int32), "psi": psi,
    }


def forest_scores(forest: dict, x: np.ndarray) -> np.ndarray:
    """-2^(-mean path length / c(psi)) for each row of x (no missing values)."""
    n = x.shape[0]
    total = np.zeros(n)
    feat, split, left, right, size = forest["feature"], forest["split"], forest["left"], forest["right"], forest["size"]
    for root in forest["roots"]:
        node = np.full(n, root, dtype=np.int32)
        depth = np.zeros(n)
        active = feat[node] >= 0
        while active.any():
            a = np.flatnonzero(active)
            f = feat[node[a]]
            go_left = x[a, f] < split[node[a]]
            node[a] = np.where(go_left, left[node[a]], right[node[a]])
            depth[a] += 1
            active = feat[node] >= 0
        total += depth + c_factor(size[node])
    mean = total / len(forest["roots"])
    return -np.power(2.0, -mean / max(c_factor(np.array([forest["psi"]]))[0], 1e-12))


def _knn(ref: np.ndarray, keys: np.ndarray, x: np.ndarray, k: int, exclude_self: bool) -> tuple[np.ndarray, np.ndarray]:
    """Indices and distances of the k nearest reference rows of each row of x, ties by key."""
    d = np.sqrt(((x[:, None, :] - ref[None, :, :]) ** 2).sum(axis=2))
    if exclude_self:
        np.fill_diagonal(d, np.inf)
    rank_key = np.argsort(np.argsort(keys, kind="stable"), kind="stable")
    order = np.lexsort((np.broadcast_to(rank_key, d.shape), d), axis=1)[:, :k]
    return order, np.take_along_axis(d, order, axis=1)


def fit_lof(ref: np.ndarray, keys: np.ndarray, k: int = LOF_NEIGHBOURS) -> dict | None:
    """k-distance and local reachability density of every reference row (itself excluded)."""
    n = ref.shape[0]
    if n < 2:
        return None
    k = min(k, n - 1)
    idx, dist = _knn(ref, keys, ref, k, exclude_self=True)
    kdist = dist[:, -1]
    reach = np.maximum(kdist[idx], dist)
    lrd = 1.0 / (reach.mean(axis=1) + 1e-10)
    return {"ref": ref, "keys": keys, "k": k, "kdist": kdist, "lrd": lrd}


def lof_scores(model: dict, x: np.ndarray, block: int = 2048) -> np.ndarray:
    """Novelty LOF score of each row of x against the fitted reference rows."""
    out = np.empty(x.shape[0])
    for s in range(0, x.shape[0], block):
        xb = x[s : s + block]
        idx, dist = _knn(model["ref"], model["keys"], xb, model["k"], exclude_self=False)
        reach = np.maximum(model["kdist"][idx], dist)
        lrd_a = 1.0 / (reach.mean(axis=1) + 1e-10)
        out[s : s + block] = -model["lrd"][idx].mean(axis=1) / lrd_a
    return out


FIT_SCHEMA = StructType([StructField("group", StringType()), StructField("kind", StringType()), StructField("blob", StringType())])


def fit_detectors(train: DataFrame, group: str, key: str, features: Sequence[str], seed: int = 7,
                  trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE, k: int = LOF_NEIGHBOURS,
                  forests: bool = True) -> dict[str, dict]:
    """A forest and a LOF model per value of ``group``, fitted in one ``applyInPandas`` group
    each. ``train`` must be bounded per group (capped or subsampled); the fitted models are
    returned to the driver, checked against a size bound, for broadcasting."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf[group].iloc[0]
        pdf = pdf.sort_values(key)
        x = pdf[list(features)].to_numpy(dtype=np.float64)
        keys = pdf[key].to_numpy()
        forest = build_forest(x, trees, sample, _seed(seed, g)) if forests and len(x) else None
        out = {"forest": forest, "lof": fit_lof(x, keys, k)}
        blob = base64.b64encode(pickle.dumps(out)).decode()
        return pd.DataFrame([{"group": str(g), "kind": "detectors", "blob": blob}])

    rows = train.select(group, key, *features).groupBy(group).applyInPandas(fit, FIT_SCHEMA).collect()
    models = {r["group"]: pickle.loads(base64.b64decode(r["blob"])) for r in rows}
    values = sum(
        (m["lof"]["ref"].size if m["lof"] else 0) + (m["forest"]["feature"].size * 5 if m["forest"] else 0) for m in models.values()
    )
    if values > MAX_BROADCAST_VALUES:
        raise ValueError(f"fitted detectors hold {values} values, over the broadcast bound {MAX_BROADCAST_VALUES}")
    return models


def score_rows(df: DataFrame, models: dict[str, dict], key: str, features: Sequence[str],
               forest_threshold: float = -0.5, lof_threshold: float = -1.5) -> DataFrame:
    """(key, group, iso_score, lof_score, iso_outlier, lof_outlier, outlier) for every row and
    every fitted group: the broadcast models score each Arrow batch in place (no shuffle)."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(models)
    groups = sorted(models)
    schema = StructType(
        [
            StructField(key, StringType()), StructField("group", StringType()),
            StructField("iso_score", DoubleType()), StructField("lof_score", DoubleType()),
        ]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ms = bc.value
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=np.float64)
            for g in groups:
                m = ms[g]
                iso = forest_scores(m["forest"], x) if m["forest"] is not None else np.full(len(x), np.nan)
                lof = lof_scores(m["lof"], x) if m["lof"] is not None else np.full(len(x), np.nan)
                yield pd.DataFrame({key: pdf[key].to_numpy(), "group": g, "iso_score": iso, "lof_score": lof})

    scored = df.select(key, *features).mapInPandas(run, schema)
    none = F.lit(None).cast("double")
    iso, lof = F.nanvl(F.col("iso_score"), none), F.nanvl(F.col("lof_score"), none)
    return scored.select(
        key, "group", iso.alias("iso_score"), lof.alias("lof_score"),
        F.coalesce(iso < forest_threshold, F.lit(False)).alias("iso_outlier"),
        F.coalesce(lof < lof_threshold, F.lit(False)).alias("lof_outlier"),
    ).withColumn("outlier", F.col("iso_outlier") | F.col("lof_outlier"))


def score_columns(df: DataFrame, models: dict[str, dict], features: Sequence[str], groups: Sequence[str]) -> DataFrame:
    """``df`` without ``features`` but with ``iso_<group>`` and ``lof_<group>`` for each of ``groups``:
    one pass over Arrow batches, no shuffle. A group without a detector gives nulls."""
    held = df.sparkSession.sparkContext.broadcast(models)
    keep = [f for f in df.schema.fields if f.name not in features]
    names = [f"{kind}_{g}" for g in groups for kind in ("iso", "lof")]
    schema = StructType([*keep, *(StructField(n, DoubleType()) for n in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False).astype(np.float64) for f in features])
            scores = []
            for g in groups:
                m = held.value.get(g) or {"forest": None, "lof": None}
                for model, score in ((m["forest"], forest_scores), (m["lof"], lof_scores)):
                    found = score(model, x) if model is not None else np.full(len(x), np.nan)
                    scores.append(pa.array(found, pa.float64(), mask=np.isnan(found)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in keep), *scores], names=schema.names)

    return df.mapInArrow(run, schema)


def hash_subsample(df: DataFrame, key: str, trees: int, sample: int, seed: int) -> DataFrame:
    """Rows for ``trees`` trees of at most ``sample`` rows each, chosen by hash of (seed, tree,
    key). A threshold on the hash keeps about twice the needed rows per tree before an exact
    per-tree limit, so no window ever sees more than a few times ``sample`` rows."""
    n = df.count()
    keep = min(1.0, 2.0 * sample / max(n, 1) + 1e-9)
    t = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    t = t.withColumn("_u", u).filter(F.col("_u") < keep)
    w = Window.partitionBy("tree").orderBy("_u", key)
    return t.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= sample).drop("_rn", "_u")


def pooled_forest_scores(df: DataFrame, key: str, features: Sequence[str], seed: int = 7,
                         trees: int = FOREST_TREES, sample: int = FOREST_SAMPLE) -> DataFrame:
    """One forest over all rows (each tree on its own hash subsample), then every row scored."""
    sub = hash_subsample(df.select(key, *features), key, trees, sample, seed)
    schema = StructType([StructField("tree", IntegerType()), StructField("blob", StringType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(key)
        forest = build_forest(pdf[list(features)].to_numpy(dtype=np.float64), 1, sample, _seed(seed, "pooled", t))
        return pd.DataFrame([{"tree": t, "blob": base64.b64encode(pickle.dumps(forest)).decode()}])

    parts = [pickle.loads(base64.b64decode(r["blob"])) for r in sub.groupBy("tree").applyInPandas(fit, schema).orderBy("tree").collect()]
    forest = _merge_forests(parts)
    return score_rows(df, {"all": {"forest": forest, "lof": None}}, key, features).select(key, "iso_score")


def _merge_forests(parts: list[dict]) -> dict:
    """One flat forest from single-tree forests (node ids shifted)."""
    feat, split, left, right, size, roots = [], [], [], [], [], []
    offset = 0
    for p in parts:
        feat.append(p["feature"]), split.append(p["split"]), size.append(p["size"])
        left.append(np.where(p["left"] >= 0, p["left"] + offset, -1))
        right.append(np.where(p["right"] >= 0, p["right"] + offset, -1))
        roots.append(p["roots"] + offset)
        offset += len(p["feature"])
    return {
        "feature": np.concatenate(feat), "split": np.concatenate(split), "left": np.concatenate(left).astype(np.int32),
        "right": np.concatenate(right).astype(np.int32), "size": np.concatenate(size), "roots": np.concatenate(roots),
        "psi": max(p["psi"] for p in parts),
    }

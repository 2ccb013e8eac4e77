"""Boosted-tree models stored as node tables, and scoring with them.

A model is a table of nodes (model_id, class_index, tree, node, feature, threshold, yes, no,
missing, leaf, cover). Its size is bounded by the model (rounds x classes x nodes per tree), not
by the data, so a validated model is read once and compiled into nested CASE expressions: one
per tree, summed per class. Scoring is then a projection inside whole-stage generated code: no
shuffle, no Python, and the rows never leave the JVM. A split sends a null value to ``missing``,
otherwise to ``yes`` when float32(value) < float32(threshold), else to ``no``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from cohortlab import spec
from cohortlab.functions.columns import finite

TREE_KEYS = ("model_id", "class_index", "tree")
STRUCTURE_SCHEMA = StructType(
    [
        StructField("model_id", StringType()),
        StructField("class_index", IntegerType()),
        StructField("tree", IntegerType()),
        StructField("nodes", LongType()),
        StructField("leaves", LongType()),
        StructField("depth", IntegerType()),
        StructField("defect", StringType()),
    ]
)


def _depth(nodes: dict) -> int | None:
    """Edges on the longest way from node 0 to a leaf via yes and no; children that are absent are
    passed over. None without a root or if a node leads back to itself."""
    deepest, done, stack = {}, object(), [(0, False)]
    while stack:
        node, left = stack.pop()
        r = nodes.get(node)
        if r is None:
            continue
        kids = [] if pd.isna(r.feature) else [int(k) for k in (r.yes, r.no) if not pd.isna(k) and int(k) in nodes]
        if left:
            deepest[node] = max((deepest[k] + 1 for k in kids), default=0)
        elif node not in deepest:
            deepest[node] = done
            stack.append((node, True))
            if any(deepest.get(k) is done for k in kids):
                return None
            stack += [(k, False) for k in kids if k not in deepest]
    return deepest.get(0)


def _check_tree(pdf: pd.DataFrame) -> pd.DataFrame:
    """Size, leaves, depth and the first structural defect of one tree (a bounded group)."""
    nodes = {int(r.node): r for r in pdf.itertuples(index=False)}
    leaves = int(pdf["feature"].isna().sum())
    splits = [r for r in nodes.values() if not pd.isna(r.feature)]
    defect = None
    if 0 not in nodes:
        defect = "no_root"
    elif any(not pd.isna(k) and int(k) not in nodes for r in splits for k in (r.yes, r.no, r.missing)) or any(
        pd.isna(r.yes) or pd.isna(r.no) for r in splits
    ):
        defect = "dangling_child"
    elif any(pd.isna(r.missing) or int(r.missing) not in (int(r.yes), int(r.no)) for r in splits):
        defect = "bad_missing"
    elif any(pd.isna(r.feature) and pd.isna(r.leaf) for r in nodes.values()):
        defect = "leaf_without_value"
    depth = _depth(nodes)
    if defect is None and depth is None:
        defect = "cycle"
    first = pdf.iloc[0]
    return pd.DataFrame(
        [{
            "model_id": first["model_id"], "class_index": int(first["class_index"]), "tree": int(first["tree"]),
            "nodes": len(pdf), "leaves": leaves, "depth": depth, "defect": defect,
        }]
    )


def tree_structure(nodes: DataFrame) -> DataFrame:
    """One row per tree: nodes, leaves, depth (edges from the root via yes/no) and the first
    defect of no_root, dangling_child, bad_missing, leaf_without_value, cycle (null if valid).
    Each tree is one bounded group of ``applyInPandas``."""
    cols = ["model_id", "class_index", "tree", "node", "feature", "yes", "no", "missing", "leaf"]
    df = nodes.select(*cols).dropDuplicates(["model_id", "class_index", "tree", "node"])
    return df.groupBy(*TREE_KEYS).applyInPandas(_check_tree, STRUCTURE_SCHEMA)


def _f32(x: float) -> float:
    """The float32 value nearest to x, as a Python float."""
    import numpy as np

    return float(np.float32(x))


def _tree_expr(rows: dict[int, dict], node: int, inputs: dict[str, Column]) -> Column:
    r = rows[node]
    if r["feature"] is None:
        return F.lit(float(r["leaf"]))
    x = inputs[r["feature"]]
    yes = _tree_expr(rows, int(r["yes"]), inputs)
    no = _tree_expr(rows, int(r["no"]), inputs)
    miss = yes if int(r["missing"]) == int(r["yes"]) else no
    return F.when(x.isNull(), miss).when(x.cast("float") < F.lit(_f32(r["threshold"])).cast("float"), yes).otherwise(no)


def validated_model(nodes: DataFrame) -> list[dict]:
    """The node rows of a model table after the structural check; raises on any defect.
    The table is model-sized, so its rows are read to build expressions."""
    bad = tree_structure(nodes).filter(F.col("defect").isNotNull()).limit(5).collect()
    if bad:
        raise ValueError(f"model table has structural defects: {[tuple(r) for r in bad]}")
    cols = ["model_id", "class_index", "tree", "node", "feature", "threshold", "yes", "no", "missing", "leaf"]
    return [r.asDict() for r in nodes.select(*cols).dropDuplicates(["model_id", "class_index", "tree", "node"]).collect()]


def margin_columns(model_rows: list[dict], inputs: dict[str, Column]) -> dict[tuple[str, int], Column]:
    """Summed leaf value per (model_id, class_index) as a column expression."""
    trees: dict[tuple, dict[int, dict]] = {}
    for r in model_rows:
        trees.setdefault((r["model_id"], r["class_index"], r["tree"]), {})[int(r["node"])] = r
    out: dict[tuple[str, int], Column] = {}
    for (model, cls, _tree), rows in sorted(trees.items()):
        e = _tree_expr(rows, 0, inputs)
        out[(model, cls)] = e if (model, cls) not in out else out[(model, cls)] + e
    return out


def model_inputs(df: DataFrame, features: Sequence[str]) -> dict[str, Column]:
    """Feature columns by name with NaN as null; Monocytes_percent is derived when absent."""
    from cohortlab.functions.columns import monocyte_percent

    cols = {}
    for f in features:
        if f in df.columns:
            cols[f] = finite(f)
        elif f == "Monocytes_percent":
            cols[f] = monocyte_percent()
        else:
            raise ValueError(f"input has no feature column {f}")
    return cols


def score(df: DataFrame, nodes: DataFrame, key: str, classes: Sequence[str] = spec.CLASSES, keep: Sequence[str] = ()) -> DataFrame:
    """(key, keep..., model_id, margin_<class>, p_<class>) for every row and model of the node
    table: margins compiled from the validated model, probabilities by softmax. Works on
    streaming input as well (a projection only)."""
    keep = [c for c in keep if c != key]
    rows = validated_model(nodes)
    features = sorted({r["feature"] for r in rows if r["feature"] is not None})
    margins = margin_columns(rows, model_inputs(df, features))
    models = sorted({m for m, _ in margins})
    # One column per (model, class) first, so each margin is its own generated method; the
    # per-model rows are then made from column references only.
    names = {(m, i): f"_m{mi}_{i}" for mi, m in enumerate(models) for i in range(len(classes))}
    wide = df.select(key, *keep, *[margins.get(k, F.lit(0.0)).alias(v) for k, v in names.items()])
    per_model = [
        F.struct(F.lit(m).alias("model_id"), *[F.col(names[(m, i)]).alias(f"margin_{c}") for i, c in enumerate(classes)])
        for m in models
    ]
    out = wide.select(key, *keep, F.explode(F.array(*per_model)).alias("_m")).select(key, *keep, "_m.*")
    top = F.greatest(*[F.col(f"margin_{c}") for c in classes])
    exps = {c: F.exp(F.col(f"margin_{c}") - top) for c in classes}
    total = sum(exps.values(), F.lit(0.0))
    return out.select(
        key, *keep, "model_id", *[f"margin_{c}" for c in classes], *[(exps[c] / total).alias(f"p_{c}") for c in classes]
    )


def _tree_arrays(rows: dict[int, dict], features: Sequence[str]) -> dict:
    """One tree as arrays indexed by node id (feature index -1 at leaves)."""
    size = max(rows) + 1
    fi = {f: i for i, f in enumerate(features)}
    feat = np.full(size, -1, dtype=np.int64)
    thr = np.zeros(size, dtype=np.float32)
    yes, no, miss = (np.zeros(size, dtype=np.int64) for _ in range(3))
    leaf, cover = np.zeros(size), np.zeros(size)
    for n, r in rows.items():
        cover[n] = r["cover"] or 0.0
        if r["feature"] is None:
            leaf[n] = r["leaf"]
        else:
            feat[n], thr[n] = fi[r["feature"]], np.float32(r["threshold"])
            yes[n], no[n], miss[n] = int(r["yes"]), int(r["no"]), int(r["missing"])
    return {"feat": feat, "thr": thr, "yes": yes, "no": no, "miss": miss, "leaf": leaf, "cover": cover}


def shapley_weights(m: int) -> np.ndarray:
    """|S|! (m - |S| - 1)! / m! for |S| = 0 .. m - 1."""
    from math import factorial

    return np.array([factorial(s) * factorial(m - s - 1) / factorial(m) for s in range(m)])


def leaf_attributions(t: dict) -> list[tuple]:
    """For each leaf of a tree: the features on its path, each one's (node, child) steps, the leaf's
    attributions per pattern of features whose steps a row takes, and its expected value.

    A leaf counts fully for a feature in the subset if the row takes that feature's steps, not at all if
    it doesn't, and by its share of the cover if the feature is left out. Only features on the path
    matter, so the table has 2 ** (features on the path) rows.
    """
    leaves, stack = [], [(0, {}, {})]
    while stack:
        node, share, steps = stack.pop()
        f = int(t["feat"][node])
        if f >= 0:
            children = int(t["yes"][node]), int(t["no"][node])
            total = t["cover"][node] or t["cover"][list(children)].sum() or 1.0
            for child in children:
                part = share.get(f, 1.0) * t["cover"][child] / total
                stack.append((child, {**share, f: part}, {**steps, f: [*steps.get(f, []), (node, child)]}))
            continue
        k = len(share)
        subsets = ((np.arange(1 << k)[:, None] >> np.arange(k)[None, :]) & 1).astype(bool)
        value = np.full((1 << k, 1 << k), t["leaf"][node])  # taken steps x subset
        for i, part in enumerate(share.values()):
            value *= np.where(subsets[None, :, i], subsets[:, None, i], part)
        table, weights = np.zeros((1 << k, k)), shapley_weights(k)
        for i in range(k):
            without = np.flatnonzero(~subsets[:, i])
            table[:, i] = (value[:, without | (1 << i)] - value[:, without]) @ weights[subsets[without].sum(axis=1)]
        leaves.append((list(share), list(steps.values()), table, value[0, 0]))
    return leaves


def tree_attributions(t: dict, leaves: list[tuple], x: np.ndarray) -> np.ndarray:
    """Shapley values (rows x features) of one tree, looked up per leaf."""
    phi = np.zeros(x.shape)
    child = {}
    for node in np.flatnonzero(t["feat"] >= 0):
        col = x[:, t["feat"][node]]
        yes = np.where(np.isnan(col), t["miss"][node] == t["yes"][node], col.astype(np.float32) < t["thr"][node])
        child[node] = np.where(yes, t["yes"][node], t["no"][node])
    for features, steps, table, _ in leaves:
        taken = np.zeros(len(x), dtype=np.int64)
        for i, path in enumerate(steps):
            taken |= np.logical_and.reduce([child[n] == c for n, c in path]).astype(np.int64) << i
        phi[:, features] += table[taken]
    return phi


def shap_values(df: DataFrame, nodes: DataFrame, key: str, model_id: str = "base", features: Sequence[str] = spec.MODEL10,
                classes: Sequence[str] = spec.CLASSES) -> DataFrame:
    """Exact Shapley attributions (key, class, feature, phi, base_value) in margin space, with
    cover-weighted expectations. Each leaf's attributions are worked out once and broadcast; rows
    look them up in Arrow batches by ``mapInPandas``."""
    rows = [r for r in validated_model(nodes) if r["model_id"] == model_id]
    cover = {(r["class_index"], r["tree"], int(r["node"])): 0.0 for r in rows}
    covers = nodes.filter(F.col("model_id") == model_id).select("class_index", "tree", "node", "cover").collect()
    for c in covers:
        cover[(c["class_index"], c["tree"], int(c["node"]))] = float(c["cover"])
    per_tree: dict[tuple, dict[int, dict]] = {}
    for r in rows:
        r = dict(r, cover=cover[(r["class_index"], r["tree"], int(r["node"]))])
        per_tree.setdefault((r["class_index"], r["tree"]), {})[int(r["node"])] = r
    arrays = {k: _tree_arrays(v, features) for k, v in per_tree.items()}
    bc = df.sparkSession.sparkContext.broadcast({k: (t, leaf_attributions(t)) for k, t in arrays.items()})
    schema = StructType(
        [StructField(key, StringType()), StructField("class", StringType()), StructField("feature", StringType()),
         StructField("phi", DoubleType()), StructField("base_value", DoubleType())]
    )
    inputs = model_inputs(df, features)

    def run(batches):
        for pdf in batches:
            x = pdf[list(features)].to_numpy(dtype=np.float64)
            out = []
            for ci, cname in enumerate(classes):
                own = [fitted for (cls, _), fitted in bc.value.items() if cls == ci]
                phi = sum((tree_attributions(t, leaves, x) for t, leaves in own), np.zeros(x.shape))
                base = float(sum(leaf[3] for _, leaves in own for leaf in leaves))
                for j, fname in enumerate(features):
                    out.append(pd.DataFrame({key: pdf[key].to_numpy(), "class": cname, "feature": fname, "phi": phi[:, j], "base_value": base}))
            yield pd.concat(out, ignore_index=True)

    prepared = df.select(key, *[inputs[f].cast("double").alias(f) for f in features])
    return prepared.mapInPandas(run, schema)

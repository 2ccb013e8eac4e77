"""Boosted-tree models saved as XGBoost JSON, read into the node-table layout used for scoring.

The JSON holds one document per model: per tree, parallel arrays of children, split features,
split values (the leaf value at a leaf), default directions and hessian sums, and per tree the
class it scores. ``posexplode`` turns the trees, then the zipped node arrays, into one row per
node; the model is one multi-line document, so its size is that of the model, not of any data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NODE_COLUMNS = ("model_id", "class_index", "class", "tree", "node", "feature", "threshold", "yes", "no", "missing", "leaf", "cover")


def read_xgboost_json(spark: SparkSession, path: str, model_id: str, classes: Sequence[str]) -> DataFrame:
    """Node rows (model_id, class_index, class, tree, node, feature, threshold, yes, no, missing,
    leaf, cover) of the XGBoost JSON model at ``path``; ``tree`` is the boosting round."""
    doc = spark.read.option("multiLine", "true").json(path)
    learner = F.col("learner")
    model = learner["gradient_booster"]["model"]
    k = learner["learner_model_param"]["num_class"].cast("int")
    trees = doc.select(
        learner["feature_names"].alias("names"), model["tree_info"].alias("info"), F.greatest(k, F.lit(1)).alias("k"),
        F.posexplode(model["trees"]).alias("pos", "t"),
    )
    nodes = trees.select(
        "names", (F.col("pos") / F.col("k")).cast("int").alias("tree"), F.col("info")[F.col("pos")].cast("int").alias("class_index"),
        F.posexplode(F.arrays_zip(
            F.col("t.left_children").alias("l"), F.col("t.right_children").alias("r"), F.col("t.split_indices").alias("f"),
            F.col("t.split_conditions").alias("v"), F.col("t.default_left").alias("dl"), F.col("t.sum_hessian").alias("h"),
        )).alias("node", "z"),
    )
    leaf = F.col("z.l") < 0
    name = F.lit(None).cast("string")
    for i, c in enumerate(classes):
        name = F.when(F.col("class_index") == i, F.lit(c)).otherwise(name)
    return nodes.select(
        F.lit(model_id).alias("model_id"), "class_index", name.alias("class"), "tree", F.col("node").cast("int").alias("node"),
        F.when(~leaf, F.col("names")[F.col("z.f").cast("int")]).alias("feature"),
        F.when(~leaf, F.col("z.v").cast("double")).alias("threshold"),
        F.when(~leaf, F.col("z.l").cast("int")).alias("yes"), F.when(~leaf, F.col("z.r").cast("int")).alias("no"),
        F.when(~leaf, F.when(F.col("z.dl").cast("int") == 1, F.col("z.l")).otherwise(F.col("z.r")).cast("int")).alias("missing"),
        F.when(leaf, F.col("z.v").cast("double")).alias("leaf"), F.col("z.h").cast("double").alias("cover"),
    )

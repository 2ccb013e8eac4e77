"""Structured Streaming versions of the per-submission jobs and of the earliest-lab state.

Each job reads its table as a file stream, runs with a checkpoint (so a stopped run resumes
where it left off and never emits a committed batch twice) and writes to an exactly-once file
sink. The final result is read back from the sink; resent copies of a row are identical, so
de-duplicating that read by key gives the same rows as the batch job.

The lab job keeps per-(encounter, code) state: the earliest valid row seen so far, updated by
every micro-batch however late a row arrives (no watermark, so late rows are never dropped).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from cohortlab import spec
from cohortlab.functions.columns import argmax_class, finite, rule_labels
from cohortlab.operators import outliers as od
from cohortlab.operators import trees
from cohortlab.session import ensure_checkpoint_dir


def _folders(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """Stable checkpoint and sink folders for (job, source) under the checkpoint folder, so a
    restarted run finds its progress."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    base = os.path.join(ensure_checkpoint_dir(spark), "streams", f"{job}-{tag}")
    return os.path.join(base, "checkpoint"), os.path.join(base, "output")


def detector_folder(spark: SparkSession, source: str, model_id: str = "base") -> str:
    """Where the detectors of the gated stream over ``source`` are saved, beside its progress."""
    return os.path.join(os.path.dirname(_folders(spark, f"gated_{model_id}", source)[0]), "detectors")


def file_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The table at ``path`` (a folder of files, or one file) as a stream of its files, with
    the schema taken from the table. A single file is streamed from its folder with a file-name
    filter, since a stream source is a folder. A micro-batch takes all new files, or ``max_files``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def run_to_sink(stream: DataFrame, checkpoint: str, output: str) -> None:
    """Append the stream to a parquet sink until the source is drained, then stop."""
    q = (
        stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output)
        .outputMode("append").trigger(availableNow=True).start()
    )
    q.awaitTermination()


def triage_rule_flags(spark: SparkSession, path: str) -> DataFrame:
    """Clinical rule labels and flag per submission, computed on the stream."""
    ck, out = _folders(spark, "triage_rule_flags", path)
    labels, flagged = rule_labels()
    s = file_stream(spark, path).select("submission_id", "site", "submitted_at", labels.alias("rule_labels"), flagged.cast("int").alias("flagged"))
    run_to_sink(s, ck, out)
    return spark.read.parquet(out).dropDuplicates(["submission_id"])


def triage_scores(spark: SparkSession, path: str, nodes: DataFrame, model_id: str = "base", warn_at: float = spec.MULTI_CLASS_WARNING) -> DataFrame:
    """Probabilities of the stored model per submission as they arrive, with the predicted class,
    its probability and a warning when two or more classes exceed ``warn_at``."""
    ck, out = _folders(spark, f"triage_scores_{model_id}", path)
    stream = file_stream(spark, path)
    probs = trees.score(stream, nodes.filter(F.col("model_id") == model_id), "submission_id", keep=["submitted_at"])
    pred, top = argmax_class({c: f"p_{c}" for c in spec.CLASSES})
    over = sum(((F.col(f"p_{c}") > warn_at).cast("int") for c in spec.CLASSES), F.lit(0))
    s = probs.select(
        "submission_id", "submitted_at", *[f"p_{c}" for c in spec.CLASSES], pred.alias("predicted"), top.alias("top_p"),
        (over >= 2).alias("multi_warning"),
    )
    run_to_sink(s, ck, out)
    return spark.read.parquet(out).dropDuplicates(["submission_id"])


def lab_earliest(spark: SparkSession, path: str) -> DataFrame:
    """Earliest valid lab row per (encounter, code), kept as streaming state."""
    ck, out = _folders(spark, "lab_earliest", path)
    s = file_stream(spark, path).filter(F.col("effective_date").isNotNull() & finite("value").isNotNull())
    unit = F.lower(F.regexp_replace(F.col("unit"), r"(?U)^\s+|\s+$", ""))
    best = s.groupBy("encounter_id", "code").agg(
        F.min_by(F.struct("observation_id", "effective_date", "value", unit.alias("unit")), F.struct("effective_date", "observation_id")).alias("_r")
    )
    flat = best.select("encounter_id", "code", "_r.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    q = (
        flat.writeStream.outputMode("update").option("checkpointLocation", ck).foreachBatch(write)
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    # Each batch wrote the keys it changed; the newest state of a key is its earliest row.
    final = spark.read.parquet(out).groupBy("encounter_id", "code").agg(
        F.min_by(F.struct("observation_id", "effective_date", "value", "unit"), F.struct("effective_date", "observation_id")).alias("_r")
    )
    return final.select("encounter_id", "code", "_r.*")


def gated_predictions(spark: SparkSession, path: str, nodes: DataFrame, screen, model_id: str = "base",
                      classes: Sequence[str] = spec.CLASSES, warn_at: float = spec.MULTI_CLASS_WARNING) -> DataFrame:
    """Stream of predictions withheld only when every class's detectors flag the submission,
    with a warning when the predicted class flags it or several classes exceed ``warn_at``."""
    ck, out = _folders(spark, f"gated_{model_id}", path)
    stream = file_stream(spark, path)
    raw = [f for f in spec.MODEL10 if f != "Monocytes_percent"] + ["WBC_G_L"]
    probs = trees.score(stream, nodes.filter(F.col("model_id") == model_id), "submission_id", keep=raw)
    prepared = screen.prepare(probs, "submission_id", keep=[f"p_{c}" for c in classes])
    groups = sorted(screen.models)
    bc = spark.sparkContext.broadcast(screen.models)
    feats = list(spec.MODEL10)
    schema = StructType(
        [StructField("submission_id", StringType()), *[StructField(f"p_{c}", DoubleType()) for c in classes],
         *[StructField(f"outlier_{g}", BooleanType()) for g in groups]]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ms = bc.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64)
            res = {"submission_id": pdf["submission_id"].to_numpy()}
            for c in classes:
                res[f"p_{c}"] = pdf[f"p_{c}"].to_numpy()
            for g in groups:
                m = ms[g]
                iso = od.forest_scores(m["forest"], x) < -0.5 if m["forest"] is not None else np.zeros(len(x), bool)
                lof = od.lof_scores(m["lof"], x) < -1.5 if m["lof"] is not None else np.zeros(len(x), bool)
                res[f"outlier_{g}"] = iso | lof
            yield pd.DataFrame(res)

    flagged = prepared.select("submission_id", *[f"p_{c}" for c in classes], *feats).mapInPandas(run, schema)
    pred, top = argmax_class({c: f"p_{c}" for c in classes})
    all_flag = F.lit(True)
    for c in classes:
        all_flag = all_flag & (F.coalesce(F.col(f"outlier_{c}"), F.lit(False)) if c in groups else F.lit(False))
    own = F.coalesce(*[F.when(pred == c, F.col(f"outlier_{c}")) for c in groups], F.lit(False))
    over = sum(((F.col(f"p_{c}") > warn_at).cast("int") for c in classes), F.lit(0))
    s = flagged.select(
        "submission_id", F.when(~all_flag, pred).alias("predicted"), F.when(~all_flag, top).alias("confidence"),
        all_flag.alias("withheld"), own.alias("predicted_class_outlier"), (over >= 2).alias("multi_warning"),
        *[F.col(f"outlier_{g}") for g in groups],
    )
    run_to_sink(s, ck, out)
    return spark.read.parquet(out).dropDuplicates(["submission_id"])

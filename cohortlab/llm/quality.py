"""Text quality by Bradley-Terry ranking: which of two documents is the better one.

Every document has a strength, a linear function of what its letters, words and lines look like. In
a pair, the better one wins with the logistic of the difference in strength, so fitting on preference
pairs is logistic regression on differences of features. A labelled collection gives such pairs: each
good document against poor ones. Strengths have no natural zero; the line between good and poor is
the quantile of all documents' strengths that leaves the labelled share of poor ones below it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from cohortlab.llm.batches import map_texts
from cohortlab.llm.near_duplicates import word_hashes
from cohortlab.storage import write_side_table

#: Labelled documents that the ranking is fitted on, about, and preference pairs drawn from them.
FITTED_ROWS = 8_000
PAIRS = 40_000
#: Bins per measure; a document's features are the bins its measures fall into.
BINS = 12
#: Score at the line between good and poor.
LINE = 0.7

_CLASSES = np.zeros((256, 6), np.float32)
for _b in range(256):
    _c = chr(_b)
    _CLASSES[_b] = (
        _b < 128 and _c.isupper(),
        _b < 128 and _c.isdigit(),
        _b <= 32,
        _c == "\n",
        _c in ".,;:?'\"()-",
        33 <= _b < 127 and not _c.isalnum() and _c not in ".,;:?'\"()-",
    )


def measures(texts: Sequence[str | None]) -> np.ndarray:
    """One row per text: shares of kinds of characters, length and number of words, repeated words."""
    raw = [(t or "").encode() + b" " for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(x) for x in raw])
    text = np.repeat(np.arange(len(raw)), sizes)
    seen = np.bincount(text * 256 + data, minlength=len(raw) * 256).reshape(len(raw), 256)
    kinds = seen @ _CLASSES / sizes[:, None]
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(counts)), counts)
    follows = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][follows], minlength=len(counts))
    keys = np.sort(words ^ (owner.astype(np.uint64) << np.uint64(40)))
    order = np.lexsort((words, owner))
    new = np.append(True, (words[order][1:] != words[order][:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
    different = np.bincount(owner[new], minlength=len(counts))
    n = np.maximum(counts, 1)
    return np.column_stack([kinds, np.log1p(counts), sizes / n, repeats / n, different / np.sqrt(n), different / n]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Edges of each measure's bins, and the strength each bin adds."""

    edges: np.ndarray
    weights: np.ndarray

    def strengths(self, x: np.ndarray) -> np.ndarray:
        return self.weights[binned(x, self.edges)].sum(1)


def binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each measure the position of its bin in one list of all bins."""
    return np.column_stack([np.searchsorted(e, x[:, i], "right") + i * (len(e) + 1) for i, e in enumerate(edges)])


def fit_pairs(better: np.ndarray, worse: np.ndarray, bins: int, rounds: int = 300, rate: float = 2.0, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the bins by logistic loss on differences: ``better`` and ``worse`` hold each pair's bins."""
    w = np.zeros(bins)
    for _ in range(rounds):
        lost = 1 / (1 + np.exp(w[better].sum(1) - w[worse].sum(1)))
        pull = np.repeat(lost, better.shape[1])
        step = np.bincount(better.ravel(), pull, bins) - np.bincount(worse.ravel(), pull, bins)
        w += rate * (step / len(better) - penalty * w)
    return w


def fit_quality(labelled: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text", most: int = FITTED_ROWS) -> QualityModel | None:
    """Fit on about ``most`` documents labelled 1 or 0, chosen by a hash of the id; None if one of the labels is absent."""
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(label).alias("label"), F.col(text).alias("text")).filter("label in (0, 1)")
    n = rows.count()
    draw = F.pmod(F.xxhash64(F.lit("quality"), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = map_texts(
        rows.filter(draw < F.lit(most / max(n, 1))),
        ["id", "label"],
        "text",
        [StructField("x", BinaryType())],
        lambda texts: [pa.array([row.tobytes() for row in measures(texts)], pa.binary())],
    ).toPandas().sort_values(["id", "x"])
    good, poor = (np.flatnonzero(sample["label"] == v) for v in (1, 0))
    if not len(good) or not len(poor):
        return None
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(len(sample), -1)
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
    bins = binned(x, edges)
    pick = np.random.default_rng(7)
    weights = fit_pairs(bins[pick.choice(good, PAIRS)], bins[pick.choice(poor, PAIRS)], len(edges) * BINS)
    return QualityModel(edges, weights)


def rank_quality(docs: DataFrame, model: QualityModel | None, poor_share: float, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep``, ``strength`` and ``score`` of every row, from its whole text alone.

    ``score`` is from 0 to 1 and reaches :data:`LINE` where the strength reaches the quantile
    ``poor_share`` of all rows' strengths. Empty and null texts are scored like any other. Without a
    model every score is the line itself. Strengths are written once, so texts are read a single time.
    """
    spark = docs.sparkSession

    def compute(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array(model.strengths(measures(texts)) if model else np.zeros(len(texts)), pa.float64())]

    found = map_texts(docs, list(keep), text, [StructField("strength", DoubleType())], compute)
    found = spark.read.parquet(write_side_table(spark, found, "strengths"))
    line = found.agg(F.percentile_approx("strength", F.lit(float(poor_share)), F.lit(100_000)).alias("line")).first()["line"] or 0.0
    offset = float(np.log(LINE / (1 - LINE)))
    return found.withColumn("score", 1 / (1 + F.exp(-(F.col("strength") - F.lit(line)) - F.lit(offset))))

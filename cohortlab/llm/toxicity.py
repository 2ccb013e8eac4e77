"""Toxicity by compression distance: text is closer to the dictionary that shortens it more.

One zstandard dictionary is trained on ordinary text and one on toxic text. A text is cut into
windows of a few words. Each window is compressed with the ordinary dictionary alone and with the
toxic one behind it; what the second saves is the window's gain. Windows that gain are looked at
again word by word, so that chance resemblance across words counts less.

Most of a toxic document is ordinary, and copies of documents repeat ordinary words too. The toxic
dictionary is therefore trained on words that toxic documents use after many different words, and
that ordinary ones hardly use. How many gains of which size make a document toxic is calibrated on
labelled documents by logistic regression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from cohortlab.llm.batches import map_texts
from cohortlab.storage import write_side_table

#: Labelled documents of each class that the model is fitted on, about.
FITTED_ROWS = 2_000
#: Different ordinary words that the ordinary dictionary is trained on, at most.
FITTED_WORDS = 100_000
#: Toxic words that the toxic dictionary is trained on, at most: the most telling ones.
TOXIC_WORDS = 2_000
ORDINARY_BYTES, TOXIC_BYTES = 1 << 14, 1 << 11
WINDOW_WORDS = 8
#: A word is telling if it follows at least so many different words in toxic documents, and does so
#: so many times as often as in ordinary ones.
CONTEXTS, TIMES = 4, 10
#: Gains, in bytes, whose windows and words are counted.
WINDOW_GAINS = (3, 4, 5, 6, 7, 8, 10)
WORD_GAINS = (1, 3, 4, 5)

#: The compressor looks up no match that begins in the last bytes of a dictionary.
_UNSEEN = b"\n" * 8
_WORD = re.compile(r"\w{1,24}")


def words(text: str | None) -> list[str]:
    """Runs of letters and digits in lower case; longer runs are cut into pieces."""
    return _WORD.findall((text or "").lower())


@lru_cache(maxsize=8)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=64, dict_size=len(dictionary), write_content_size=False, write_dict_id=False, write_checksum=False
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def compressed_sizes(windows: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    """Length of every window after compression with the dictionary."""
    if not windows:
        return np.zeros(0, np.int64)
    sizes = np.array([len(w) for w in windows], np.uint64)
    places = np.column_stack([np.cumsum(sizes) - sizes, sizes]).astype(np.uint64).tobytes()
    made = compressor(dictionary).multi_compress_to_buffer(zstandard.BufferWithSegments(b"".join(windows), places), threads=1)
    return np.fromiter((len(made[i]) for i in range(len(made))), np.int64, len(made))


def trained(samples: list[bytes], size: int) -> bytes:
    """A dictionary of ``size`` bytes; samples too few to train on are the dictionary themselves."""
    groups = [b"".join(samples[i : i + 20]) for i in range(0, len(samples), 20)]
    if sum(map(len, samples)) > 8 * size:
        try:
            return zstandard.train_dictionary(size, groups).as_bytes() + _UNSEEN
        except zstandard.ZstdError:
            pass
    return b"".join(dict.fromkeys(samples))[:size] + _UNSEEN


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weight of each count; ``weights`` ends with the constant."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def gains(self, windows: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window."""
        return compressed_sizes(windows, self.ordinary) - compressed_sizes(windows, self.ordinary + self.toxic)

    def distances(self, windows: list[bytes]) -> np.ndarray:
        """By how much each window is nearer to the toxic dictionary than to the ordinary one."""
        return compressed_sizes(windows, self.ordinary) - compressed_sizes(windows, self.toxic)

    def counts(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text: how many windows and words reach each gain, and the number of windows, as logarithms."""
        runs, owner = [], []
        for i, text in enumerate(texts):
            found = words(text)
            begins = range(0, len(found), WINDOW_WORDS)
            runs += [found[b : b + WINDOW_WORDS] for b in begins]
            owner += [i] * len(begins)
        owner = np.array(owner, np.int64)
        gains = self.gains([f" {' '.join(run)} ".encode() for run in runs])
        near = np.flatnonzero(gains >= WINDOW_GAINS[0])
        single = [f" {word} ".encode() for i in near for word in runs[i]]
        of = np.repeat(owner[near], [len(runs[i]) for i in near]) if len(near) else near
        alone = self.distances(single)
        count = [np.bincount(owner[gains >= g], minlength=len(texts)) for g in WINDOW_GAINS]
        count += [np.bincount(of[alone >= g], minlength=len(texts)) for g in WORD_GAINS]
        return np.log1p(np.column_stack([*count, np.bincount(owner, minlength=len(texts))]))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(counts @ self.weights[:-1] + self.weights[-1], -500, 500)))


def fit_weights(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Logistic regression with weighted rows by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w, held = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    weight = weight / weight.sum()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + held * w
        bend = (x * (weight * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + np.diag(held)
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text", most: int = FITTED_ROWS
) -> ToxicityModel | None:
    """Fit on the texts of about ``most`` documents of each label (1 or 0); None if one of the labels is absent.

    ``labels`` has a label per ``doc_id``. The sample is chosen by a hash of the id before texts are
    looked up, so it is small enough to send to every task and no other text moves. Only words, counts
    and gains reach the driver, never texts.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).filter("id is not null and label in (0, 1)")
    number = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(number) < 2:
        return None
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("label") == 1, most / number[1]).otherwise(most / number[0])
    sample = F.broadcast(known.filter(draw < share).dropDuplicates(["id"]))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = spark.read.parquet(write_side_table(spark, texts.join(sample, "id"), "toxicity-sample"))

    def follow(texts: list[str | None]) -> list[pa.Array]:
        pairs = [list({f"{a} {b}" for a, b in zip(["", *w], w)}) for w in map(words, texts)]
        return [pa.array(pairs, pa.list_(pa.string()))]

    pairs = map_texts(rows, ["label"], "text", [StructField("pairs", ArrayType(StringType()))], follow)
    pairs = pairs.select("label", F.explode("pairs").alias("pair")).distinct()
    used = pairs.groupBy(F.split_part("pair", F.lit(" "), F.lit(2)).alias("word")).agg(
        F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("ordinary")
    )
    used = spark.read.parquet(write_side_table(spark, used, "toxicity-words"))
    total = used.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    telling = F.col("toxic") * (total["ordinary"] or 1) > TIMES * (F.col("ordinary") + 0.5) * (total["toxic"] or 1)
    toxic = used.filter((F.col("toxic") >= CONTEXTS) & telling).orderBy(F.desc("toxic"), "word").limit(TOXIC_WORDS).collect()
    ordinary = used.filter("ordinary > 0").orderBy(F.xxhash64("word"), "word").limit(FITTED_WORDS).collect()
    pick = np.random.default_rng(11)

    def samples(found: list, column: str, most_times: int) -> list[bytes]:
        times = np.minimum([r[column] for r in found], most_times) if found else []
        order = pick.permutation(np.repeat(np.arange(len(found)), times))
        return [f" {found[i]['word']} ".encode() for i in order]

    model = ToxicityModel(trained(samples(ordinary, "ordinary", 5), ORDINARY_BYTES), trained(samples(toxic, "toxic", 1 << 30), TOXIC_BYTES), np.zeros(0))
    seen = map_texts(rows, ["label"], "text", [StructField("counts", ArrayType(DoubleType()))], lambda t: [pa.array(list(model.counts(t)), pa.list_(pa.float64()))])
    seen = seen.toPandas()
    if seen["label"].nunique() < 2:
        return None
    x, y = np.stack(seen["counts"]), seen["label"].to_numpy()
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    return ToxicityModel(model.ordinary, model.toxic, fit_weights(x, y, np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep``, ``windows`` (number of windows) and ``score`` (0 to 1) of every row, from its whole text.

    Null texts and texts without a letter or digit have no window and get the score that fits none.
    Equal texts get equal scores. Long texts are taken window by window. Without a model every score is 0.
    """

    def compute(texts: list[str | None]) -> list[pa.Array]:
        if model is None:
            return [pa.array([-(-len(words(t)) // WINDOW_WORDS) for t in texts], pa.int64()), pa.array(np.zeros(len(texts)))]
        counts = model.counts(texts)
        return [pa.array(np.rint(np.expm1(counts[:, -1])).astype(np.int64)), pa.array(model.scores(counts))]

    return map_texts(docs, list(keep), text, [StructField("windows", LongType()), StructField("score", DoubleType())], compute)

"""Language identification in two steps: first the language family, then the language within it.

A text is described by the hashed counts of its three-byte sequences, letters only. Linear support
vector machines, one per family against the rest, choose the family. Within it every two languages
have a machine of their own, and the language with the largest summed margins is the answer, so close
relatives are told apart by exactly what differs between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType, StructField

from cohortlab.llm.batches import map_texts

#: Families by language code. A language not named here is a family of its own.
FAMILIES: Mapping[str, Sequence[str]] = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNDETERMINED = "und"
FEATURES = 2_048
#: Documents per language that the machines are fitted on, about.
FITTED_PER_LANGUAGE = 1_000

#: A text is in none of the languages if it is less like its own than this share of what the least
#: typical labelled texts of its size are. Sizes with fewer labelled texts than this set no limit.
LIKENESS, LEAST_TYPICAL, FEWEST = 0.75, 0.01, 20

_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigrams(texts: Sequence[str | None]) -> np.ndarray:
    """One row per text: square roots of its hashed trigram counts, scaled to length 1."""
    raw = [b" %b  " % (t or "").lower().encode() for t in texts]
    data = np.append(_LETTER[np.frombuffer(b"".join(raw), np.uint8)], np.uint32([32, 32]))
    key = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    spot = (key * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    sizes = np.array([len(x) for x in raw])
    text = np.repeat(np.arange(len(raw)), sizes)
    used = (key & np.uint32(0xFFFF)) != 0x2020
    used[np.cumsum(sizes) - 1] = False
    counts = np.bincount(text[used] * FEATURES + spot[used], minlength=len(raw) * FEATURES).reshape(len(raw), FEATURES)
    x = np.sqrt(counts, dtype=np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, rounds: int = 200) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine with squared hinge loss; both sides weigh the same."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32) * cost
    w = ahead = np.zeros(x.shape[1], np.float32)
    step = 1 / (1 + 4 * cost)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ahead - 2 * x.T @ (share * y * short))
        w, ahead = new, new + i / (i + 3) * (new - w)
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the families and of every pair of languages within a family."""

    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    pairs: tuple[tuple[int, str, str], ...]
    pair_weights: np.ndarray
    profiles: Mapping[str, np.ndarray]
    limits: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, how sure it is (the logistic of the smallest margin that decided it), and whether
        the text is foreign: unlike every language, its own included."""
        x = grams = trigrams(texts)
        x = np.column_stack([x, np.ones(len(x), np.float32)])
        family_margins = x @ self.family_weights.T
        chosen = family_margins.argmax(1)
        margin = family_margins.max(1)
        duels = x @ self.pair_weights.T
        languages = np.array([self.families[f][0] for f in chosen], object)
        for f, members in enumerate(self.families):
            at = np.flatnonzero(chosen == f)
            if len(members) < 2 or not len(at):
                continue
            wins, least = np.zeros((len(at), len(members))), np.full((len(at), len(members)), np.inf)
            for p, (_, a, b) in [x for x in enumerate(self.pairs) if x[1][0] == f]:
                for name, lead in ((a, duels[at, p]), (b, -duels[at, p])):
                    i = members.index(name)
                    wins[:, i] += np.tanh(lead)
                    least[:, i] = np.minimum(least[:, i], lead)
            best = wins.argmax(1)
            languages[at] = np.array(members, object)[best]
            margin[at] = np.minimum(margin[at], least[np.arange(len(at)), best])
        scores = 1 / (1 + np.exp(-4 * margin.astype(float)))
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts], bool)
        foreign = ~lettered | (likeness(grams, languages, self.profiles) < self.limits[size_classes(grams)])
        return np.where(lettered, languages, UNDETERMINED).tolist(), np.where(lettered, scores, 0.0), foreign


def size_classes(x: np.ndarray) -> np.ndarray:
    """Size of each text by its number of different trigrams, doubling from class to class."""
    return np.log2(np.maximum(1, (x > 0).sum(1))).astype(int)


def likeness(x: np.ndarray, names: np.ndarray, profiles: Mapping[str, np.ndarray]) -> np.ndarray:
    """Cosine of each text's trigrams with the mean of the language named for it."""
    return np.einsum("ij,ij->i", x, np.stack([profiles[n] for n in names])) if len(x) else np.zeros(0)


def fit_profiles(x: np.ndarray, names: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Mean trigrams of each language, and for each size class the likeness below which a text is foreign."""
    profiles = {name: x[names == name].mean(0) for name in sorted(set(names))}
    profiles = {name: p / max(np.linalg.norm(p), 1e-9) for name, p in profiles.items()}
    alike, sizes = likeness(x, names, profiles), size_classes(x)
    limits = np.zeros(FEATURES.bit_length())
    for size in range(len(limits)):
        own = alike[sizes == size]
        limits[size] = LIKENESS * np.quantile(own, LEAST_TYPICAL) if len(own) >= FEWEST else limits[size - 1] if size else 0.0
    return profiles, limits


def fit_languages(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    doc_id: str = "doc_id",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = FITTED_PER_LANGUAGE,
) -> LanguageModel | None:
    """Fit on about ``per_language`` labelled documents of each language, chosen by a hash of id and text.

    Rows without a label aren't used. Without any labelled row there is no model (None).
    """
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit("language"), "id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, per_language / n))])
    sample = map_texts(
        labelled.filter(draw < share[F.col("lang")]),
        ["id", "lang"],
        "text",
        [StructField("x", BinaryType())],
        lambda texts: [pa.array([row.tobytes() for row in trigrams(texts)], pa.binary())],
    ).toPandas()
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, FEATURES)
    names = sample["lang"].to_numpy()
    family_of = {name: family for family, members in families.items() for name in members}
    groups: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        groups.setdefault(family_of.get(name, name), []).append(name)
    members = tuple(map(tuple, groups.values()))
    family_weights = np.array([fit_machine(x, np.isin(names, m)) for m in members])
    pairs = tuple((f, a, b) for f, m in enumerate(members) for a, b in combinations(m, 2))
    duels = [fit_machine(x[(names == a) | (names == b)], names[(names == a) | (names == b)] == a) for _, a, b in pairs]
    return LanguageModel(members, family_weights, pairs, np.array(duels).reshape(-1, FEATURES + 1), *fit_profiles(x, names))


def predict_languages(docs: DataFrame, model: LanguageModel | None, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``keep``, ``lang_pred``, ``score`` (0 to 1) and ``foreign`` of every row, from its whole text alone.

    ``foreign`` marks texts in none of the learned languages; they still get the nearest one. A text that
    is null or has no letter is ``und`` with score 0 and foreign, as is every text without a model.
    """

    def compute(texts: list[str | None]) -> list[pa.Array]:
        names, scores, foreign = model.predict(texts) if model else ([UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(foreign, pa.bool_())]

    return map_texts(docs, list(keep), text, [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("foreign", BooleanType())], compute)

"""Finding secrets in texts: known key formats, and strings whose characters look random.

Known formats are credential assignments, cloud access keys and long hexadecimal strings. For
anything else, each string of at least a window's length is passed over by a sliding window, once
for each character class (hexadecimal digits; letters and digits; base64 with its symbols, plain or
URL-safe). The window's Shannon entropy follows from counts of its characters; moving on by one
character changes two counts. Windows at or above the class's entropy join into spans, and spans
that match the allow-list are left out.

Paths, identifiers and hyphenated words have as many different characters as a base64 key. What
tells them apart is that whole words stand between their symbols, so no window of the class with
symbols reaches over such a word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cohortlab.llm.batches import map_texts

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGNMENT_HINTS = ("passw", "secret", "token", "api")
LEAST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that may hold an access key, a long hexadecimal string or a random one.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Character classes with the entropy in bits per character from which a window counts as random.
ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
CLASSES = (("0123456789abcdefABCDEF", 3.0), (ALPHANUMERIC, 3.75), (ALPHANUMERIC + "+/-_", 3.75))
#: UUIDs, and words or long numbers that stand alone between symbols.
PLAIN = re.compile(
    r"(?<![A-Za-z0-9])(?:[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|(?=[A-Za-z0-9]{4})(?:(?:[A-Z]?[a-z]{2,})+[0-9]*|[A-Z]+[0-9]*|[0-9]+))(?![A-Za-z0-9])"
)
#: Strings that are no secrets however they look: words, numbers, UUIDs and keys made for examples.
ALLOWED = (
    r"[A-Za-z]?[a-z]+|[A-Z]+",
    r"[0-9]+",
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r".*EXAMPLE.*",
)

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("begin", LongType()), StructField("end", LongType())]))


def random_windows(run: str, alphabet: frozenset[str], least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Joined spans of the windows within ``alphabet`` whose entropy is at least ``least``.

    With counts c the entropy is log2(w) - sum(c log2 c) / w; the sum is kept up to date.
    """
    weigh = [0.0, *(c * math.log2(c) for c in range(1, window + 1))]
    most = (math.log2(window) - least) * window + 1e-9
    counts: dict[str, int] = {}
    total, held, begin, end = 0.0, 0, -1, -1
    for i, c in enumerate(run):
        if c not in alphabet:
            counts, total, held = {}, 0.0, 0
            continue
        if held == window:
            n = counts[run[i - window]]
            counts[run[i - window]] = n - 1
            total += weigh[n - 1] - weigh[n]
            held -= 1
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += weigh[n + 1] - weigh[n]
        held += 1
        if held == window and total <= most:
            if i - window + 1 > end:
                if end > begin:
                    yield begin, end
                begin = i - window + 1
            end = i + 1
    if end > begin:
        yield begin, end


class Scanner:
    """Finds the spans of secrets in a text, as (start, kind, end) in code points."""

    def __init__(self, classes: Sequence[tuple[str, float]] = CLASSES, allowed: Sequence[str] = ALLOWED, window: int = WINDOW):
        self.classes = [(frozenset(letters), least, not letters.isalnum()) for letters, least in classes]
        self.allowed = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)", re.S)
        self.window = window

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Sorted (start, position of the kind in KINDS, end)."""
        found = []
        lower = text.lower()
        if any(hint in lower for hint in ASSIGNMENT_HINTS):
            found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_VALUE]
        for m in CANDIDATE.finditer(text):
            run, at = m[0], m.start()
            found += [(at + x.start(), 1, at + x.end()) for x in ACCESS_KEY.finditer(run)]
            found += [(at + x.start(), 2, at + x.end()) for x in LONG_HEX.finditer(run)]
            found += [(at + a, 3, at + b) for a, b in self.random(run)]
        return sorted(found)

    def random(self, run: str) -> list[tuple[int, int]]:
        """Random-looking spans of all classes, joined where they meet, without those on the allow-list."""
        joined: list[tuple[int, int]] = []
        cut = PLAIN.sub(lambda m: " " * len(m[0]), run)
        windows = (random_windows(cut if symbols else run, letters, least, self.window) for letters, least, symbols in self.classes)
        for begin, end in sorted(x for spans in windows for x in spans):
            if joined and begin <= joined[-1][1]:
                joined[-1] = joined[-1][0], max(end, joined[-1][1])
            else:
                joined.append((begin, end))
        return [(a, b) for a, b in joined if not self.allowed.fullmatch(run[a:b])]

    def mask(self, text: str, sign: str = "[secret]") -> str:
        """The text with each span, or each group of overlapping ones, replaced by ``sign``."""
        parts, done = [], 0
        for begin, _, end in self.spans(text):
            if begin >= done:
                parts += [text[done:begin], sign]
            done = max(done, end)
        return "".join([*parts, text[done:]])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scanner: Scanner | None = None) -> DataFrame:
    """Each row's ``doc_id`` with ``spans``: an array of (kind, begin, end), in order of begin and kind.

    Positions count code points, ``end`` excluded. A null or empty text has an empty array; every
    row is kept, repeated ones and null ids too.
    """
    own = scanner or Scanner()

    def compute(texts: list[str | None]) -> list[pa.Array]:
        found = [[{"kind": KINDS[k], "begin": a, "end": b} for a, k, b in own.spans(t)] if t else [] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])
        return [pa.array(found, pa.list_(kind))]

    return map_texts(docs, [doc_id], text, [StructField("spans", SPANS)], compute)


def mask_secrets(docs: DataFrame, text: str = "text", scanner: Scanner | None = None, sign: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``sign``; rows, other columns and clean texts stay as they are."""
    own = scanner or Scanner()
    others = [c for c in docs.columns if c != text]

    def compute(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([t and own.mask(t, sign) for t in texts], pa.string())]

    return map_texts(docs, others, text, [StructField(text, StringType())], compute).select(*docs.columns)

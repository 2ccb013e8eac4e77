"""Near-duplicate texts by order MinHash, verified by banded alignment.

A text is a sequence of words; its k-mers are runs of five words, and a k-mer that occurs again is
told apart by its occurrence number. Each sketch keeps the few labelled k-mers with the smallest
hashes and joins them in the order in which they stand in the text, so texts share a sketch only if
the same passages follow each other: the chance follows edit similarity and not just shared content.

Exact copies are one text from the start. Texts that share a sketch are first compared with two texts of
that group, so a group of near copies costs two comparisons per member. A member that matched neither
may only share a template with them and have its near copies elsewhere in the group. So each text is
then compared with every text of its groups that is still in another class: no link between texts that
share a sketch is lost. These comparisons are made where the texts of a group lie together, and only the
links that join two classes leave the task, fewer than the group has texts. Counts of words by hash rule
out most unlike pairs before any text is moved. An alignment within a band around the diagonal keeps the
links whose word edit similarity is high enough, and linked texts form a class.

Words are runs between white space; in scripts written without spaces every character is a word.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from cohortlab.llm.batches import map_texts
from cohortlab.operators.graph import connected_components
from cohortlab.storage import write_side_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 32
KMERS_PER_SKETCH = 2
#: Counts in the profile of a text's words.
PROFILE = 128
#: Texts of one sketch that a task compares at a time with as many others.
BLOCK = 4096
#: Texts of one sketch that a task aligns at a time with as many others; long texts count for more.
ALIGNED_TEXTS = 4096
#: Words by which a text counts for one more.
ALIGNED_WORDS = 500
#: Edits up to which an alignment goes edit by edit and not column by column.
FEW_EDITS = 40

#: Thai to Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"
_SPLIT_ELSEWHERE = re.compile(f"[\x00-\x08\x0e-\x1f\x7f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000{_UNSPACED}]")
_SPACED_WORD = re.compile(f"[{_UNSPACED}]|[^\\s\x00-\x1f\x7f{_UNSPACED}]+")

_ODD = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.iinfo(np.uint64).max


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers whose bits all depend on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


#: Masks for the first 0 to 8 bytes of a little-endian integer.
_FIRST = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
_PLACES = mixed(np.arange(1 << 10, 1 << 11, dtype=np.uint64)) | np.uint64(1)


def spaced(text: str | None) -> str:
    """The text in lower case with its words parted by ASCII white space."""
    text = (text or "").lower()
    return " ".join(_SPACED_WORD.findall(text)) if _SPLIT_ELSEWHERE.search(text) else text


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, case ignored, and the number of words of each text."""
    raw = [spaced(t).encode() for t in texts]
    data = np.frombuffer(b" ".join([*raw, bytes(8)]), np.uint8)
    inside = data > 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.append(0, edges) if inside[0] else edges
    begins, sizes = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = np.zeros(len(begins), np.uint64)
    more = np.arange(len(begins))
    for done in range(0, int(sizes.max(initial=0)), 8):
        more = more[sizes[more] > done]
        letters = eight[begins[more] + done] & _FIRST[np.minimum(sizes[more] - done, 8)]
        hashes[more] = mixed(hashes[more] * _ODD + letters)
    text_ends = np.cumsum([len(x) + 1 for x in raw])
    upto = np.searchsorted(begins, text_ends)
    return hashes, np.diff(upto, prepend=0)


def labelled_kmers(words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the k-mers of each text, labelled by occurrence, and their number; a shorter text is one k-mer."""
    kmers = np.maximum(counts - k + 1, (counts > 0).astype(int))
    first = np.repeat(np.cumsum(counts) - counts, kmers)
    at = first + np.arange(len(first)) - np.repeat(np.cumsum(kmers) - kmers, kmers)
    stop = np.repeat(np.cumsum(counts), kmers)
    total = np.zeros(len(at), np.uint64)
    for j in range(k if len(at) else 0):
        word = words[np.minimum(at + j, len(words) - 1)] * _PLACES[j]
        word[at + j >= stop] = _ODD
        total += word
    same = mixed(total + np.repeat(np.arange(len(kmers), dtype=np.uint64), kmers) * _ODD)
    order = np.argsort(same)
    repeat = same[order[1:]] == same[order[:-1]]
    again = np.sort(order[np.append(repeat, False) | np.append(False, repeat)]) if len(order) else order
    occurrence = np.zeros(len(total), np.uint64)
    if len(again):
        order = again[np.argsort(same[again], kind="stable")]
        run = np.flatnonzero(np.append(True, same[order[1:]] != same[order[:-1]]))
        occurrence[order] = np.arange(len(order)) - np.repeat(run, np.diff(np.append(run, len(order))))
    return mixed(total + occurrence * _ODD), kmers


def sketches(texts: list[str | None], k: int, number: int, kept: int) -> tuple[np.ndarray, np.ndarray]:
    """``number`` order MinHash sketches of each text that has words (one row each), and the texts' numbers of words."""
    words, counts = word_hashes(texts)
    kmers, sizes = labelled_kmers(words, counts, k)
    sizes = sizes[sizes > 0]
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes)), sizes)
    found = np.zeros((len(sizes), number), np.uint64)
    if not len(sizes):
        return found, counts
    for s in range(number):
        drawn = kmers * _PLACES[s]
        drawn ^= drawn >> np.uint64(29)
        drawn *= _PLACES[~s]
        least = np.full((len(sizes), kept), _TOP)
        place = np.full((len(sizes), kept), np.iinfo(np.int64).max)
        for j in range(kept):
            low = np.minimum.reduceat(drawn, begins)
            at = np.flatnonzero(drawn == np.repeat(low, sizes))
            at = at[low[text[at]] < _TOP]
            drawn[at] = _TOP
            least[text[at], j], place[text[at], j] = low[text[at]], at
        order = np.argsort(place, axis=1, kind="stable")
        for j in range(kept):
            found[:, s] = mixed(found[:, s] + least[np.arange(len(sizes)), order[:, j]])
        found[:, s] = mixed(found[:, s] + np.uint64(s))
    return found, counts


def profiles(texts: list[str | None]) -> np.ndarray:
    """One row per text: how many of its words have each of ``PROFILE`` hashes, 255 at most."""
    words, counts = word_hashes(texts)
    spot = np.repeat(np.arange(len(counts)), counts) * PROFILE + (words % np.uint64(PROFILE)).astype(np.int64)
    return np.minimum(np.bincount(spot, minlength=len(counts) * PROFILE), 255).astype(np.uint8).reshape(-1, PROFILE)


def may_be_similar(one: np.ndarray, other: np.ndarray, words: np.ndarray, similarity: float) -> np.ndarray:
    """Whether texts with these profiles (a pair per row) may be similar, given the ``words`` of the longer one.

    An edit raises one count and lowers one at most, so the profiles bound the edits from below.
    """
    one, other = one.astype(np.int64), other.astype(np.int64)
    apart = np.abs(one - other).sum(1) + np.abs(one.sum(1) - other.sum(1))
    return apart <= 2 * ((1 - similarity) * words + 1e-9)


def edits_within(a: list[str], b: list[str], band: int) -> int | None:
    """Word edits (insert, delete, replace) from ``a`` to ``b`` if there are at most ``band``, else None.

    Only the cells up to ``band`` off the diagonal are computed, a column at a time. The differences
    between neighbouring cells of a column are the bits of two integers as wide as the band, so a
    column costs a few integer operations.
    """
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    m, n = len(a), len(b)
    if abs(m - n) > band:
        return None
    where: dict[str, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    bottom = 2 * band
    every = (1 << bottom + 1) - 1
    rising, falling = every ^ (1 << band) - 1, 0
    edits = min(m, band)
    for j, word in enumerate(b, 1):
        seen = where.get(word, 0)
        seen = (seen >> j - band - 1 if j > band else seen << band + 1 - j) & every
        level = ((((seen & rising) + rising) ^ rising) | seen | falling) & every
        right = falling | every & ~(level | rising)
        left = level & rising
        row = m - j + band
        if row >= bottom:
            edits += not level >> bottom & 1
            if edits > 2 * band + n - m:
                return None
        else:
            edits += (right >> row & 1) - (left >> row & 1)
        rising = left | every & ~(level >> 1 | right)
        falling = level >> 1 & right
    return edits if edits <= band else None


def few_edits(a: list[str], b: list[str], most: int) -> int | None:
    """Like :func:`edits_within`, faster for texts that differ little.

    For each number of edits it keeps how far into ``a`` every diagonal of the band gets; equal words
    are passed for nothing, many at a time.
    """
    m, n = len(a), len(b)
    if abs(m - n) > most:
        return None
    number: dict[str, int] = {}
    x, y = (np.array([number.setdefault(w, len(number)) for w in words], np.int64) for words in (a, b))
    unlike: dict[int, np.ndarray] = {}

    def passed(i: int, diagonal: int) -> int:
        """The first place from ``i`` on where the texts differ on this diagonal."""
        if i >= m or i + diagonal >= n or a[i] != b[i + diagonal]:
            return i
        if diagonal not in unlike:
            low, high = max(0, -diagonal), min(m, n - diagonal)
            unlike[diagonal] = np.append(np.flatnonzero(x[low:high] != y[low + diagonal : high + diagonal]) + low, high)
        places = unlike[diagonal]
        return int(places[places.searchsorted(i)])

    far = {0: passed(0, 0)}
    for edits in range(most + 1):
        if far.get(n - m) == m:
            return edits
        reached = {}
        for d in range(-edits - 1, edits + 2):
            i = max(far.get(d, -2) + 1, far.get(d - 1, -1), far.get(d + 1, -2) + 1)
            if i >= 0 and i + d >= 0:
                reached[d] = passed(min(i, m, n - d), d)
        far = reached
    return None


def similar(one: str, other: str, least: float = SIMILARITY) -> bool:
    """Whether 1 - edits / words of the longer text is at least ``least``; white space and case don't count.

    Words that only one text has need an edit each, which rules out most unlike texts.
    """
    a, b = spaced(one).split(), spaced(other).split()
    return similar_words(a, b, Counter(a), Counter(b), least)


def similar_words(a: list[str], b: list[str], counts_a: Counter[str], counts_b: Counter[str], least: float) -> bool:
    """Like :func:`similar` for texts that are split and counted already."""
    longer = max(len(a), len(b))
    allowed = int((1 - least) * longer + 1e-9)
    if longer - (counts_a & counts_b).total() > allowed:
        return False
    if few_edits(a, b, min(FEW_EDITS, allowed)) is not None:
        return True
    return allowed > FEW_EDITS and edits_within(a, b, allowed) is not None


def near_duplicate_classes(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    k: int = SHINGLE_WORDS,
    number: int = SKETCHES,
    kept: int = KMERS_PER_SKETCH,
) -> DataFrame:
    """One row per row of ``docs``: its ``doc_id``, ``class_id`` (smallest id in its class) and ``class_texts``.

    ``class_texts`` counts the different texts of the class. Copies are always in one class. Texts
    without a word, null ones too, are each alone. Rows without an id take part; a class that has no
    id at all has a null ``class_id``.
    """

    def compute(texts: list[str | None]) -> list[pa.Array]:
        found, counts = sketches(texts, k, number, kept)
        offsets = np.concatenate([[0], np.cumsum((counts > 0) * number)]).astype(np.int32)
        listed = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel().view(np.int64)))
        return [pa.array(counts, pa.int64()), listed, pa.array([x.tobytes() for x in profiles(texts)], pa.binary())]

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.md5(F.col(text).cast("binary")).alias("copy"), F.col(text).alias("text"))
    fields = [StructField("words", LongType()), StructField("sketches", ArrayType(LongType())), StructField("profile", BinaryType())]
    rows_seen = stored(map_texts(rows, ["doc_id", "copy"], "text", fields, compute), "sketches")
    worded = rows_seen.filter("words > 0")
    texts = worded.groupBy("copy").agg(F.min("doc_id").alias("first_id"), *[F.first(f.name).alias(f.name) for f in fields])
    texts = stored(texts.withColumn("id", F.monotonically_increasing_id()), "texts")
    classes = linked_texts(rows, texts, similarity)
    placed = texts.select("id", "copy", "first_id").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = placed.groupBy("component").agg(F.min("first_id").alias("class_id"), F.count("*").alias("class_texts"))
    named = placed.join(named, "component").select("copy", "class_id", "class_texts")
    alone = rows_seen.filter("words = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_texts"))
    return worded.select("doc_id", "copy").join(named, "copy").select("doc_id", "class_id", "class_texts").union(alone)


def stored(df: DataFrame, name: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_side_table(df.sparkSession, df, name))


def linked_texts(rows: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``id`` and ``component`` of every text that is linked to another that it shares a sketch with, directly or not."""
    shown = texts.select("id", "words", F.explode("sketches").alias("sketch"))
    groups = shown.groupBy("sketch").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low != high")
    shared = stored(shown.join(groups, "sketch"), "shared-sketches")
    good = verified_links(rows, texts, plausible_pairs(comparisons(shared), texts, similarity), similarity)
    classes = stored(connected_components(good, "one", "other").withColumnRenamed("vertex", "id"), "components")
    links = links_across_classes(rows, texts, shared.select("sketch", "id", "words"), classes, similarity)
    joined = stored(connected_components(links, "class_one", "class_other"), "components")
    known = classes.union(joined.join(classes, F.col("vertex") == F.col("id"), "left_anti").select("vertex", "vertex"))
    whole = joined.select("vertex", F.col("component").alias("whole"))
    known = known.join(whole, F.col("component") == F.col("vertex"), "left")
    return known.select("id", F.coalesce("whole", "component").alias("component"))


def in_blocks(placed: DataFrame, weight: Column, most: int) -> DataFrame:
    """Rows (sketch, id, words, class) dealt to blocks (a, b) in which all texts of a sketch and of different classes meet.

    Texts of a group's largest class need not meet each other, so the others ask and all answer. Those that ask and
    those that answer are dealt to parts that weigh ``most``, and every part of the one meets every part of the other.
    """
    sizes = placed.groupBy("sketch", "class").agg(F.sum(weight).alias("size"))
    groups = sizes.groupBy("sketch").agg(F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("classes"))
    parts = groups.filter("classes > 1").select(
        "sketch",
        F.col("main.class").alias("main"),
        F.ceil((F.col("size") - F.col("main.size")) / most).alias("asking"),
        F.ceil(F.col("size") / most).alias("answering"),
    )
    drawn = F.xxhash64("id")
    a, b = F.pmod(drawn, "asking"), F.pmod(drawn, "answering")

    def place(asks: Column, answers: Column, a: Column, b: Column) -> Column:
        return F.struct(asks.alias("asks"), answers.alias("answers"), a.alias("a"), b.alias("b"))

    yes, no = F.lit(True), F.lit(False)
    answers = F.transform(F.sequence(F.lit(0).cast("long"), F.col("asking") - 1), lambda i: place(no, yes, i, b))
    asks = F.transform(F.sequence(F.lit(0).cast("long"), F.col("answering") - 1), lambda i: place(yes, i == b, a, i))
    dealt = F.when(F.col("class") == F.col("main"), answers).otherwise(F.concat(asks, F.filter(answers, lambda x: x["a"] != a)))
    return placed.join(parts, "sketch").select("sketch", "id", "words", "class", (F.col("class") == F.col("main")).alias("main"), F.explode(dealt).alias("at")).select("*", "at.*").drop("at")


def likely_partners(block: pa.Table, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each asking row of a block with the answering rows of other classes that may be similar to it, likest first.

    Where both texts ask, the one with the smaller id does. The block is sorted by ``words``.
    """
    words, ids, kind, main = (block[c].to_numpy() for c in ("words", "id", "class", "main"))
    profile = np.frombuffer(b"".join(block["profile"].to_pylist()), np.uint8).reshape(-1, PROFILE)
    totals = profile.sum(1, dtype=np.int64)
    place = np.flatnonzero(block["answers"].to_numpy())
    lengths, counts = words[place], profile[place]
    for i in np.flatnonzero(block["asks"].to_numpy()):
        near = slice(*np.searchsorted(lengths, (words[i] * similarity - 1e-6, words[i] / similarity + 1e-6)))
        others = place[near]
        apart = np.maximum(totals[others], totals[i]) - np.minimum(counts[near], profile[i]).sum(1, dtype=np.int64)
        good = (kind[others] != kind[i]) & (main[others] | (ids[others] > ids[i]))
        good = np.flatnonzero(good & (apart <= (1 - similarity) * np.maximum(lengths[near], words[i]) + 1e-9))
        yield i, others[good[np.argsort(apart[good], kind="stable")]]


def links_across_classes(rows: DataFrame, texts: DataFrame, shared: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links (class_one, class_other) that join all classes with similar texts that share a sketch.

    All texts of a sketch in ``shared`` (sketch, id, words) meet those of other classes: first their profiles, then the
    texts themselves where a profile found a partner. Texts that share many sketches are aligned for one of them only.
    """
    placed = shared.join(classes, "id", "left").select("sketch", "id", "words", F.coalesce("component", "id").alias("class"))

    def with_partners(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("words")
        found = np.zeros(len(block), bool)
        for i, partners in likely_partners(block, similarity):
            found[partners] = True
            found[i] |= len(partners) > 0
        return block.select(["sketch", "id", "words", "class"]).filter(pa.array(found))

    def align(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("words")
        ids, sketch = block["id"].to_numpy(), block["sketch"][0].as_py() if len(block) else 0
        sketches = block["sketches"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        names, whole = np.unique(block["class"].to_numpy(), return_inverse=True)
        kind = whole.copy()
        turns = np.arange(sketches.shape[1])
        split: dict[int, tuple[list[str], Counter[str]]] = {}

        def words(i: int) -> tuple[list[str], Counter[str]]:
            if i not in split:
                listed = [sys.intern(word) for word in spaced(block["text"][i].as_py()).split()]
                split[i] = listed, Counter(listed)
            return split[i]

        links = []
        for i, partners in likely_partners(block, similarity):
            turn = ((ids[i] + ids[partners])[:, None] + turns) % len(turns)
            first = np.take_along_axis(sketches[partners] == sketches[i], turn, 1).argmax(1)
            mine = sketches[i][turn[np.arange(len(partners)), first]] == sketch
            for j in partners[mine]:
                if whole[i] != whole[j]:
                    (a, counts_a), (b, counts_b) = words(i), words(j)
                    if similar_words(a, b, counts_a, counts_b, similarity):
                        whole[whole == whole[j]] = whole[i]
                        links.append((names[kind[i]], names[kind[j]]))
        one, other = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"class_one": one, "class_other": other})

    members = in_blocks(placed, F.lit(1), BLOCK).join(texts.select("id", "profile"), "id")
    likely = members.groupBy("sketch", "a", "b").applyInArrow(with_partners, "sketch long, id long, words long, class long")
    likely = stored(likely.distinct(), "likely-texts")
    members = in_blocks(likely, 1 + F.floor(F.col("words") / ALIGNED_WORDS), ALIGNED_TEXTS).join(texts.select("id", "profile", "sketches"), "id")
    members = members.join(texts_of(rows, texts, likely.select("id")), "id")
    return members.groupBy("sketch", "a", "b").applyInArrow(align, "class_one long, class_other long")


def plausible_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` whose texts may be similar by their profiles."""
    schema = pairs.schema
    for end in ("one", "other"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.struct("profile", "words").alias(f"text_{end}")), end)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (batch.column(len(schema) + i).flatten() for i in (0, 1))
            if len(batch):
                counts = [np.frombuffer(b"".join(x[0].to_pylist()), np.uint8).reshape(-1, PROFILE) for x in (one, other)]
                near = may_be_similar(*counts, np.maximum(one[1].to_numpy(), other[1].to_numpy()), similarity)
                yield batch.select(schema.names).filter(pa.array(near))

    return pairs.select("one", "other", "text_one", "text_other").mapInArrow(choose, schema)


def comparisons(shared: DataFrame) -> DataFrame:
    """Every text that shares a sketch with others, beside two of them, from rows (id, sketch, low, high): pairs (one, other).

    The two are the ends of one order of all texts, so a group that shares many sketches has the same ends
    in most of them and few different pairs. :func:`links_across_classes` compares the texts with all others.
    """
    pairs = shared.select("id", F.explode(F.array("low", "high")).alias("end")).filter("id != end")
    return pairs.select(F.least("id", "end").alias("one"), F.greatest("id", "end").alias("other")).distinct()


def texts_of(rows: DataFrame, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``text`` of every text in ``ids``, stored."""
    needed = ids.distinct().join(texts, "id").select("id", F.col("copy").alias("_copy"), "first_id")
    found = rows.join(needed, (F.col("copy") == F.col("_copy")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    return stored(found.select("id", "text"), "paired-texts").dropDuplicates(["id"])


def verified_links(rows: DataFrame, texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts align well enough. Only texts that stand in a pair are moved, once each."""
    pairs = stored(pairs, "pairs")
    paired = texts_of(rows, texts, pairs.select(F.explode(F.array("one", "other")).alias("id")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                good = [similar(a, b, similarity) for a, b in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield part.select(["one", "other"]).filter(pa.array(good, pa.bool_()))

    return (
        pairs.join(paired.select(F.col("id").alias("one"), F.col("text").alias("text_one")), "one")
        .join(paired.select(F.col("id").alias("other"), F.col("text").alias("text_other")), "other")
        .select("one", "other", "text_one", "text_other")
        .mapInArrow(align, "one long, other long")
    )

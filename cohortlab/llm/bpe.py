"""Byte-level BPE: encoding texts to token ids by a rank file, and decoding ids to bytes.

A text is cut by the split pattern of the vocabulary. Inside a piece, a segment tree over the byte
positions holds the rank of the token pair that starts at each position; its root is the leftmost
pair of the lowest rank. Joining that pair changes three leaves (the joined token, the one before
it and the position that vanished), so each merge costs a logarithmic number of steps and a piece
of any length is encoded whole.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField

from cohortlab.llm.batches import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A run of white space, or a word with the space before it: the split pattern never cuts across these.
WORDS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+").findall
#: Words whose ids a worker remembers; the memory is emptied when full.
REMEMBERED_WORDS = 600_000
#: Pieces of at most so many bytes are merged many at a time.
SHORT = 32


def read_ranks(path: str) -> bytes:
    """The rank file's content: on each line a token in base64 and its rank."""
    with open(path, "rb") as f:
        return f.read()


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: the adjacent pair of lowest rank is joined, leftmost first, until none is known."""
    n = len(piece)
    if piece in ranks:
        return [ranks[piece]]
    bits = (n - 1).bit_length()
    size = 1 << bits
    none = len(ranks) + 1 << bits + 32
    known = ranks.get
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = known(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank << bits | i
    for node in range(size - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def put(leaf: int, value: int) -> None:
        node = size + leaf
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            least = value if value < other else other
            node >>= 1
            if tree[node] == least:
                return
            tree[node] = value = least

    end = list(range(1, n + 1))
    before = list(range(-1, n))
    while (top := tree[1]) != none:
        at = top & size - 1
        gone = end[at]
        stop = end[at] = end[gone]
        before[stop] = at
        put(gone, none)
        rank = known(piece[at : end[stop]]) if stop < n else None
        put(at, none if rank is None else rank << bits | at)
        if (left := before[at]) >= 0:
            rank = known(piece[left:stop])
            put(left, none if rank is None else rank << bits | left)
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PairRanks:
    """Rank of the token that two tokens make when joined, looked up for whole arrays of pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.keys, self.ranks = np.append(table[:, 0], np.iinfo(np.int64).max), np.append(table[:, 1], -1)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The joined token's rank, or -1."""
        key = first << 32 | second
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], -1)


def merge_many(pieces: list[bytes], single: np.ndarray, joined: PairRanks) -> list[bytes]:
    """What :func:`merge` finds for each of many short pieces, as little-endian 32-bit ids.

    Each piece has its own segment tree, a row of one array; a step merges one pair in every piece.
    ``single`` has the ids of the 256 bytes.
    """
    lengths = np.array([len(x) for x in pieces])
    width = 1 << max(1, int(lengths.max() - 1).bit_length())
    places = np.arange(width)
    own = places < lengths[:, None]
    token = np.full((len(pieces), width + 1), -1, np.int64)
    token[:, :width][own] = single[np.frombuffer(b"".join(pieces), np.uint8)]
    after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
    before = np.tile(np.arange(-1, width + 1), (len(pieces), 1))
    none = np.int64(1) << 60

    def leaf(first: np.ndarray, second: np.ndarray, place: np.ndarray) -> np.ndarray:
        rank = joined(first, second)
        return np.where((first < 0) | (second < 0) | (rank < 0), none, rank * width + place)

    tree = np.full((len(pieces), 2 * width), none)
    tree[:, width:] = leaf(token[:, :-1], token[:, 1:], places)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    rows = np.flatnonzero(tree[:, 1] < none)
    while len(rows):
        top = tree[rows, 1]
        at = top % width
        gone = after[rows, at]
        stop = after[rows, gone]
        token[rows, at] = now = top // width
        token[rows, gone] = -1
        after[rows, at] = stop
        before[rows, stop] = at
        left = before[rows, at]
        has_left = left >= 0
        changed = [
            (rows, gone, np.full(len(rows), none)),
            (rows, at, leaf(now, token[rows, np.minimum(stop, width)], at)),
            (rows[has_left], left[has_left], leaf(token[rows, left], now, left)[has_left]),
        ]
        for row, place, value in changed:
            node = width + place
            tree[row, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        rows = rows[tree[rows, 1] < none]
    live = token[:, :width] >= 0
    ids = token[:, :width][live].astype("<u4").tobytes()
    ends = np.cumsum(live.sum(1)) * 4
    return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Coder:
    """Encodes and decodes texts; the ids of words met before are remembered."""

    def __init__(self, rank_file: bytes, pattern: str):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.joined = PairRanks(self.ranks)
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)])
        self.pieces = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}
        tokens = {rank: token for token, rank in self.ranks.items()}
        each = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.flat = np.frombuffer(b"".join(each), np.uint8)
        self.sizes = np.array([len(x) for x in each])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def learn(self, words: set[str]) -> None:
        """Work out the ids of words that aren't remembered."""
        cut = {word: self.pieces(word) for word in words}
        todo = {x for pieces in cut.values() for x in pieces}.difference(self.words)
        raw = sorted(((x.encode(), x) for x in todo), key=lambda x: len(x[0]))
        many = [x for x in raw if len(x[0]) <= SHORT and x[0] not in self.ranks]
        self.words |= {x: np.array(merge(b, self.ranks), "<u4").tobytes() for b, x in raw if len(b) > SHORT or b in self.ranks}
        for few in (many[i : i + 4096] for i in range(0, len(many), 4096)):
            self.words.update(zip([x for _, x in few], merge_many([b for b, _ in few], self.single, self.joined)))
        for word, pieces in cut.items():
            if len(pieces) > 1:
                self.words[word] = b"".join([self.words[x] for x in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        cut = [WORDS(t) for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words = {}
        self.learn(set().union(*cut).difference(self.words))
        return [b"".join([self.words[word] for word in words]) for words in cut]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens, gathered from one array that holds the vocabulary."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[tokens] - (ends - sizes), sizes)
        return self.flat[shift + np.arange(len(shift))].tobytes()


@functools.lru_cache(maxsize=2)
def coder(rank_file: bytes, pattern: str) -> Coder:
    """One coder for each vocabulary and worker, kept from task to task."""
    return Coder(rank_file, pattern)


def encode(
    docs: DataFrame,
    rank_path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    decoded: bool = False,
) -> DataFrame:
    """Encode every whole text; returns ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the layout of most
    tokenised training files. With ``decoded`` a further column has the bytes that the ids decode
    to. A null or empty text has no tokens; a null id stays null; repeated rows are each encoded.
    Text that looks like a special token is ordinary text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        own = coder(vocabulary.value, pattern)
        ids = own.encode([t or "" for t in texts])
        columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
        return [*columns, pa.array(map(own.decode, ids), pa.binary())] if decoded else columns

    fields = [StructField("n_tokens", LongType()), StructField("token_ids", BinaryType())]
    return map_texts(docs, [doc_id], text, [*fields, *[StructField("decoded", BinaryType())] * decoded], compute)

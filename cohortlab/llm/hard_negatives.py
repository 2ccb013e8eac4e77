"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Candidates are put in the order of a Hilbert curve through the space of the vectors, label by label,
so neighbours in the order are neighbours in space. Stretches of that order are stored as blocks,
one Parquet row each, with a zone map: the least and greatest value in every dimension. Interval
arithmetic on a zone map bounds the scores that any row of the block can have with an anchor. A
block's vectors are read only for anchors whose score windows those bounds reach.

Anchors travel in packs along the same curve, so the anchors of a pack need much the same blocks.
A pack meets a few blocks at a time and keeps only the best rows of each window among them, so neither
the memory of a task nor the rows it returns depend on the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.blocks import compare_blocks, top_rows
from cohortlab.llm.whitening import whole_vectors
from cohortlab.storage import write_side_table

#: Rows in a block of candidates and anchors in a pack, at most; fewer where vectors are long.
BLOCK_ROWS = 2_048
BLOCK_VALUES = 1 << 20
#: Zone maps and packs that meet in one task, and blocks that a pack reads together.
ZONES_TOGETHER, PACKS_TOGETHER, BLOCKS_TOGETHER = 1_024, 1, 32
#: Windows whose score bounds are held at once.
STRIPE = 1_024
#: Bits of each dimension that the curve follows, and bytes of its position that are sorted by.
CURVE_BITS, CURVE_BYTES = 4, 64

_PACKED = "block long, n int, label string, labels array<string>, ids array<long>, vectors binary, low array<double>, high array<double>"


def curve_positions(x: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with ``bits``-bit coordinates (one row each), as rows of bytes, highest first."""
    axes = np.ascontiguousarray(x.T.astype(np.uint8))
    for bit in range(bits - 1, 0, -1):
        lower = np.uint8((1 << bit) - 1)
        for axis in axes:
            upper_half = axis >> np.uint8(bit) & np.uint8(1) == 1
            swap = np.where(upper_half, 0, (axes[0] ^ axis) & lower).astype(np.uint8)
            axes[0] ^= np.where(upper_half, lower, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    turn = np.zeros(axes.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> np.uint8(bit) & np.uint8(1) == 1, np.uint8((1 << bit) - 1), np.uint8(0))
    axes ^= turn
    planes = np.concatenate([axes >> np.uint8(bit) & np.uint8(1) for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes, axis=0).T


def packed(x: np.ndarray) -> bytes:
    """Integers in the smallest type that holds them all."""
    most = max(int(x.max(initial=0)), -int(x.min(initial=0)) - 1)
    return x.astype("<i2" if most < 1 << 15 else "<i4" if most < 1 << 31 else "<i8").tobytes()


def unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{len(data) // (rows * width)}").reshape(rows, width).astype(np.int64)


def along_curve(rows: DataFrame) -> DataFrame:
    """``rows`` (vec_id, label, x) with ``place``, the start of their position on the curve."""
    edge = rows.agg(F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high")).first()
    low, wide = edge["low"] or 0, max(1, (edge["high"] or 0) - (edge["low"] or 0) + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                cells = np.minimum((x - low) / wide * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1).astype(np.uint8)
                places = [p.tobytes() for p in curve_positions(cells)[:, :CURVE_BYTES]]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.binary())], names=["vec_id", "label", "x", "place"])

    return rows.select("vec_id", "label", "x").mapInArrow(run, "vec_id long, label string, x array<long>, place binary")


def in_blocks(placed: DataFrame, by_label: bool) -> DataFrame:
    """Blocks of neighbouring rows with their zone maps; with ``by_label`` each holds a single label. Repeated rows count once."""
    order = [*(["label"] if by_label else []), "place", "vec_id"]
    columns = ["vec_id", "label", "x"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, last = TaskContext.get().partitionId() << 32, None
        for batch in batches:
            if not len(batch):
                continue
            ids, labels = batch.column(0).to_numpy(zero_copy_only=False), np.array(batch.column(1).to_pylist(), object)
            x = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            same = np.append(False, (ids[1:] == ids[:-1]) & (labels[1:] == labels[:-1]) & (x[1:] == x[:-1]).all(1))
            same[0] = last is not None and last[:2] == (ids[0], labels[0]) and (last[2] == x[0]).all()
            last = ids[-1], labels[-1], x[-1]
            ids, labels, x = ids[~same], labels[~same], x[~same]
            size = max(1, min(BLOCK_ROWS, BLOCK_VALUES // x.shape[1]))
            cuts = np.append(0, np.flatnonzero(labels[1:] != labels[:-1]) + 1) if by_label else [0]
            made = []
            for begin, end in zip(cuts, [*cuts[1:], len(ids)]):
                for b in range(begin, end, size):
                    part = slice(b, min(end, b + size))
                    low, high = x[part].min(0).astype(float), x[part].max(0).astype(float)
                    made.append((block, part.stop - b, labels[b], labels[part].tolist() if not by_label else [], ids[part], packed(x[part]), low, high))
                    block += 1
            if made:
                kinds = [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.float64())] * 2]
                names = ["block", "n", "label", "labels", "ids", "vectors", "low", "high"]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*made), kinds)], names=names)

    return placed.repartitionByRange(*order).sortWithinPartitions(*order, "label", "x").select(*columns).mapInArrow(run, _PACKED)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high`` (one row per zone)."""
    a = anchors.astype(float)
    up, down = np.maximum(a, 0), np.minimum(a, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    size = np.abs(a) @ np.maximum(np.abs(low), np.abs(high)).T
    slack = np.where(size < 2**53, 0, size * a.shape[1] * 2.0**-52)
    return least - slack, most + slack


def inner_products(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact products of whole numbers; by way of doubles where those are exact."""
    if not len(a) or not len(x):
        return np.zeros((len(a), len(x)), np.int64)
    most = float(np.abs(a).max()) * float(np.abs(x).max()) * x.shape[1]
    return (a.astype(float) @ x.T.astype(float)).astype(np.int64) if most < 2**53 else a @ x.T


class Windows:
    """What the anchors of a pack look for: score ranges, each with the anchor it belongs to.

    Without positives an anchor has one open window on its own label. With them it has a window on
    the other labels for every positive, from ``lowest`` to ``highest`` per cent of its score.
    """

    def __init__(self, pack, k: int, lowest: int, highest: int):
        self.k, self.ids, self.labels = k, np.asarray(pack.ids), np.array(list(pack.labels), object)
        self.vectors = unpacked(pack.vectors, len(self.ids), len(pack.low))
        positives = getattr(pack, "positives", None)
        self.same = positives is None
        if self.same:
            self.anchor = np.arange(len(self.ids))
            self.positive = self.score = np.zeros(len(self.ids), np.int64)
            self.least, self.most = np.full(len(self.ids), -(2**63)), np.full(len(self.ids), 2**63 - 1)
        else:
            place = {int(v): i for i, v in enumerate(self.ids)}
            self.anchor = np.array([place[p["anchor_id"]] for p in positives], np.int64)
            self.positive = np.array([p["positive_id"] for p in positives], np.int64)
            self.score = np.array([p["score"] for p in positives], np.int64)
            self.least = np.array([-(-lowest * int(s) // 100) for s in self.score], np.int64)
            self.most = np.array([highest * int(s) // 100 for s in self.score], np.int64)
        self.found: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def reached(self, zones: pd.DataFrame) -> np.ndarray:
        """Whether each window must read each zone's block.

        Where a whole block is sure to lie in a window and holds enough rows, blocks below it are not needed.
        """
        all_least, all_most = score_bounds(self.vectors, np.stack(zones["low"]), np.stack(zones["high"]))
        reached = np.zeros((len(self.anchor), len(zones)), bool)
        for begin in range(0, len(self.anchor), STRIPE):
            part = slice(begin, begin + STRIPE)
            anchor, lowest, highest = self.anchor[part], self.least[part], self.most[part, None]
            least, most = all_least[anchor], all_most[anchor]
            fits = (self.labels[anchor][:, None] == zones["label"].to_numpy()) == self.same
            sure = fits & (least >= lowest[:, None]) & (most <= highest) & (zones["n"].to_numpy() > self.k)
            cutoff = np.where(sure, least, -np.inf).max(1, initial=-np.inf)
            reached[part] = fits & (most >= np.maximum(lowest, cutoff)[:, None]) & (least <= highest)
        return reached

    def look(self, wanted: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        """Keep the best rows of the ``wanted`` windows among those found before and those of a block.

        A window with enough rows goes on from the score of its last one.
        """
        used, row = np.unique(self.anchor[wanted], return_inverse=True)
        scores = inner_products(self.vectors[used], x)
        for w, r in zip(wanted.tolist(), row):
            s = scores[r]
            at = np.flatnonzero((s >= self.least[w]) & (s <= self.most[w]) & (ids != self.ids[self.anchor[w]]))
            if len(at):
                near, near_scores = ids[at], s[at]
                if w in self.found:
                    near, near_scores = np.append(self.found[w][0], near), np.append(self.found[w][1], near_scores)
                kept = top_rows(near_scores, near, self.k)
                self.found[w] = near[kept], near_scores[kept]
                if len(kept) == self.k:
                    self.least[w] = near_scores[kept[-1]]

    def best(self) -> pd.DataFrame:
        """The rows found: anchor, positive and its score, and each row with its score."""
        windows = np.fromiter(self.found, np.int64, len(self.found))
        w = np.repeat(windows, [len(ids) for ids, _ in self.found.values()])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in self.found.values())]) for i in (0, 1))
        columns = [self.ids[self.anchor[w]], self.positive[w], self.score[w], ids, scores]
        return pd.DataFrame(dict(zip(["anchor_id", "positive_id", "positive_score", "vec_id", "score"], columns)))


def search(packs: DataFrame, blocks: DataFrame, k: int, lowest: int, highest: int) -> tuple[DataFrame, DataFrame]:
    """The ``k`` best rows of every window, and which blocks were chosen: (pack, chosen block, windows)."""
    spark = blocks.sparkSession

    def choose(held: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(zones):
            for pack in held.itertuples():
                needed = Windows(pack, k, lowest, highest).reached(zones)
                found += [(pack.block, b, np.flatnonzero(w).astype(np.int32)) for b, w in zip(zones["block"], needed.T) if w.any()]
        return pd.DataFrame(found, columns=["pack", "chosen", "windows"])

    zones = blocks.select("block", "label", "n", "low", "high")
    chosen = compare_blocks(zones, packs, choose, "pack long, chosen long, windows array<int>", ZONES_TOGETHER, PACKS_TOGETHER)
    chosen = spark.read.parquet(write_side_table(spark, chosen, "chosen-blocks"))

    def read(held: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        found = []
        for pack in held.itertuples() if len(near) else []:
            windows = Windows(pack, k, lowest, highest)
            for row in near.itertuples():
                x = unpacked(row.candidate_vectors, len(row.candidates), len(pack.low))
                windows.look(np.asarray(row.windows), np.asarray(row.candidates), x)
            found.append(windows.best())
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    groups = max(1, -(-blocks.count() // BLOCKS_TOGETHER))
    data = blocks.select(F.col("block").alias("chosen"), F.col("ids").alias("candidates"), F.col("vectors").alias("candidate_vectors"))
    data = chosen.join(data, "chosen").withColumn("group", F.pmod(F.xxhash64("chosen"), F.lit(groups)).cast("int"))
    held = packs.withColumnRenamed("block", "pack").drop("n", "label", "high").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = held.groupBy("pack", "group").cogroup(data.groupBy("pack", "group")).applyInPandas(read, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k), chosen


def hard_negatives(
    table: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 10,
    lowest: int = 30,
    highest: int = 90,
    scale: float = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components become floor(scale * x); a score is the integer inner product with the anchor, ties go to
    the smaller id. An anchor (``is_anchor`` is a condition on ``vec_id``) has its best ``positives`` rows
    of the same label, and for each of them the best ``negatives`` rows of other labels that score from
    ``lowest`` to ``highest`` per cent of it. Fewer are returned where there are fewer.

    Left out: rows without id or label and those named at :func:`~cohortlab.llm.whitening.whole_vectors`.
    Rows equal in id, label and vector count once; an anchor never meets rows of its own id. Scores must
    fit 64 bits.
    """
    spark = table.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_side_table(spark, df, name))

    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("_values"))
    rows = whole_vectors(rows.filter("vec_id is not null and label is not null"), ["vec_id", "label"], "_values", scale)
    placed = along_curve(rows)
    blocks = stored(in_blocks(placed, by_label=True), "candidate-blocks")
    packs = stored(in_blocks(placed.filter(is_anchor), by_label=False), "anchor-packs")
    near = stored(search(packs, blocks, positives, lowest, highest)[0], "positives")
    mine = packs.select("block", F.explode("ids").alias("anchor_id")).distinct().join(near, "anchor_id")
    mine = mine.groupBy("block").agg(F.collect_list(F.struct("anchor_id", F.col("vec_id").alias("positive_id"), "score")).alias("positives"))
    found, _ = search(packs.join(mine, "block"), blocks, negatives, lowest, highest)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

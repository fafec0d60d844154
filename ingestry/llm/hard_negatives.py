"""Hard negatives: for an anchor and one of its nearest rows of the same label,
rows of other labels that are nearly as near.

Every row is compared with every anchor, but hardly any in full.  Vectors are
rotated at random and written as a few one-bit codes: the signs of what the
codes before it left over, with the step at which they fit best.  An anchor's
vector is cut into bit planes, so counting common bits estimates the product of
both.  What the codes and planes leave over is known in length, so the
Cauchy-Schwarz inequality bounds the error, and only rows whose interval reaches
a wanted score are scored, in integers.  No row that counts is ever lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ingestry.llm.tables import saved

#: One-bit codes of a vector; each leaves about 0.6 of the length before it.
CODES = 4
#: Bit planes of an anchor's vector.
PLANES = 6
#: Components are scored as whole numbers, so many to 1.
SCALE = 256
#: Rows and anchors that meet in one task.
ROWS = 16_384
ANCHORS = 4_096
#: Anchors looked at together, to bound a task's memory.
_SLICE = 64
#: A row with a component of this size or more can't be scored exactly.
_TOO_LARGE = 262_144.0

_CODED = "id long, label long, row long, numbers binary, codes binary, steps binary, held double, rest double"


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(12).standard_normal((size, size)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis as 64-bit words."""
    room = -bits.shape[-1] % 64
    packed = np.packbits(np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, room)]), axis=-1)
    return np.ascontiguousarray(packed).view(np.uint64)


def one_bit_codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, steps, held, rest) of rotated vectors: the signs of each code as
    words, the step that each sign stands for, and the lengths of what all codes
    hold together and of what they leave over."""
    rest, codes, steps = turned.copy(), [], []
    for _ in range(CODES):
        sign = rest >= 0
        step = np.abs(rest).mean(axis=1)
        rest -= np.where(sign, step[:, None], -step[:, None])
        codes.append(_packed(sign))
        steps.append(step)
    return np.stack(codes, 1), np.stack(steps, 1), np.linalg.norm(turned - rest, axis=1), np.linalg.norm(rest, axis=1)


class Block:
    """Coded rows of one task."""

    def __init__(self, table: pa.Table, size: int):
        def numbers(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        n = table.num_rows
        self.size = size
        self.id, self.label = (table[c].to_numpy().astype(np.int64) for c in ("id", "label"))
        self.numbers = numbers("numbers", np.int32).reshape(n, size).astype(np.int64)
        self.codes = numbers("codes", np.uint64).reshape(n, CODES, -1)
        self.steps = numbers("steps", np.float64).reshape(n, CODES)
        self.held, self.rest = table["held"].to_numpy(), table["rest"].to_numpy()
        self.ones = np.bitwise_count(self.codes).sum(axis=2, dtype=np.int64)

    def intervals(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(estimates, most they can be off) of the product of each given vector
        (a row) with each row of the block (a column)."""
        turned = vectors @ rotation(self.size)
        most = np.maximum(np.abs(turned).max(axis=1, keepdims=True), 1e-9)
        step = 2 * most / ((1 << PLANES) - 1)
        level = np.rint((turned + most) / step).astype(np.int64)
        lost = np.linalg.norm(turned - (level * step - most), axis=1)
        planes = [_packed((level >> i & 1).astype(bool)) for i in range(PLANES)]
        estimate = np.zeros((len(vectors), len(self.id)))
        for k in range(CODES):
            common = np.zeros(estimate.shape, np.int64)
            for i, plane in enumerate(planes):
                for word in range(plane.shape[1]):
                    common += np.bitwise_count(self.codes[:, k, word] & plane[:, word, None]).astype(np.int64) << i
            signed = step * (2 * common - level.sum(axis=1, keepdims=True)) - most * (2 * self.ones[:, k] - self.size)
            estimate += self.steps[:, k] * signed
        length = np.linalg.norm(turned, axis=1)
        off = np.outer(lost, self.held) + np.outer(length, self.rest)
        return estimate, off * (1 + 1e-6) + 1e-9 * np.outer(length, self.held) + 1e-3  # and what floats lose


def _first(score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:count]


def nearest_of_label(block: Block, anchors: Block, count: int) -> Iterator[tuple]:
    """(anchor, anchor's own number, row, score) of the block's first `count` rows of each
    anchor's label, without those of its id."""
    for begin in range(0, len(anchors.id), _SLICE):
        some = slice(begin, begin + _SLICE)
        estimate, off = block.intervals(anchors.numbers[some])
        for i, anchor in enumerate(range(len(anchors.id))[some]):
            own = np.flatnonzero((block.label == anchors.label[anchor]) & (block.id != anchors.id[anchor]))
            if len(own) > count:
                # No row comes first that can't reach the least of `count` true scores.
                tried = own[np.argpartition(-estimate[i, own], count)[:count]]
                least = (block.numbers[tried] @ anchors.numbers[anchor]).min()
                own = own[estimate[i, own] + off[i, own] >= least]
            score = block.numbers[own] @ anchors.numbers[anchor]
            for at in _first(score, block.id[own], count):
                yield anchors.id[anchor], score[at], block.id[own[at]], score[at]


def nearly_as_near(block: Block, anchors: Block, limits: list[list[int]], count: int, least: int) -> Iterator[tuple]:
    """(anchor, limit, row, score) of the block's first `count` rows of other
    labels for each limit of an anchor: scores up to it, from `least` percent."""
    for begin in range(0, len(anchors.id), _SLICE):
        some = slice(begin, begin + _SLICE)
        estimate, off = block.intervals(anchors.numbers[some])
        for i, anchor in enumerate(range(len(anchors.id))[some]):
            wanted = [x for x in limits[anchor] if x >= 0]  # else no score lies between
            if not wanted:
                continue
            near = (estimate[i] + off[i] >= least * min(wanted) / 100) & (estimate[i] - off[i] <= max(wanted))
            own = np.flatnonzero(near & (block.label != anchors.label[anchor]))
            score = block.numbers[own] @ anchors.numbers[anchor]
            order = _first(score, block.id[own], len(own))
            own, score = own[order], score[order]
            for limit in wanted:
                for at in np.flatnonzero((score <= limit) & (100 * score >= least * limit))[:count]:
                    yield anchors.id[anchor], limit, block.id[own[at]], score[at]


def _coded(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, label, vector) with their codes, in the shared folder.  Vectors
    shorter than `size` end in zeros."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                vectors = np.zeros((part.num_rows, size))
                length = part["vector"].value_lengths().to_numpy(zero_copy_only=False)
                vectors[np.arange(size) < length[:, None]] = part["vector"].flatten().to_numpy(zero_copy_only=False)
                whole = np.floor(SCALE * vectors).astype(np.int32)
                codes, steps, held, rest = one_bit_codes(whole @ turn)
                binary = [pa.array([x.tobytes() for x in column], pa.binary()) for column in (whole, codes, steps)]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("id", "label", "row")), *binary, pa.array(held), pa.array(rest)],
                                                 ["id", "label", "row", "numbers", "codes", "steps", "held", "rest"])

    return saved(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(code, _CODED), "coded-vectors")


def _meet(rows: DataFrame, anchors: DataFrame, found: Callable[[pa.Table, pa.Table], Iterator[tuple]]) -> DataFrame:
    """`found` for every block of anchors with every block of rows, as (anchor,
    limit, id, score).  Blocks have about ROWS and ANCHORS rows, whatever the size
    of the tables."""
    across, down = (max(1, -(-frame.count() // size)) for frame, size in ((anchors, ANCHORS), (rows, ROWS)))

    def score(near: pa.Table, far: pa.Table) -> pa.Table:
        columns = zip(*found(near, far)) if near.num_rows and far.num_rows else ()
        return pa.table([pa.array(np.array(c, np.int64)) for c in columns] or [pa.array([], pa.int64())] * 4,
                        ["anchor", "limit", "id", "score"])

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
        return frame.withColumn(own, F.pmod("row", F.lit(parts))).withColumn(other, F.explode(every))

    left = dealt(rows, "down", down, "across", across).groupBy("across", "down")
    right = dealt(anchors, "across", across, "down", down).groupBy("across", "down")
    return left.cogroup(right).applyInArrow(score, "anchor long, limit long, id long, score long")


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The first `count` rows of each group by falling score, then id, ranked."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, least: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    for every row where `anchor` is true.

    A score is the product of the whole numbers floor(256 * x) of two vectors; ties
    go to the smaller id.  Positives are the first `positives` other rows of the
    anchor's integer label.  Each gets the first `negatives` rows of other labels that
    score up to its score, but at least `least` percent of it.

    Rows with a null id, label, vector or component take no part, nor do components
    that aren't finite or are 262,144 or more.  A shorter vector counts as filled up with
    zeros.  Repeated rows count as often as they occur, but are one anchor.
    """
    each = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchor, F.lit(False)).alias("chosen"))
    fit = F.forall("vector", lambda x: F.coalesce(F.abs(x) < _TOO_LARGE, F.lit(False)))  # NaN is larger than any number
    each = each.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & fit)
    size = max(1, each.agg(F.max(F.size("vector"))).first()[0] or 1)
    coded = _coded(each.drop("chosen"), size)
    chosen = each.filter("chosen").select("id").distinct()
    once = coded.join(chosen, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "row", "numbers", "codes", "steps", "held", "rest")).alias("x"))
    anchors = saved(once.select("id", "x.*"), "anchors")

    def near(block: pa.Table, own: pa.Table) -> Iterator[tuple]:
        return nearest_of_label(Block(block, size), Block(own, size), positives)

    def hard(block: pa.Table, own: pa.Table) -> Iterator[tuple]:
        return nearly_as_near(Block(block, size), Block(own, size), own["limits"].to_pylist(), negatives, least)

    best = saved(_best(_meet(coded, anchors, near), ["anchor"], positives).select("anchor", F.col("id").alias("positive"), "score"), "positives")
    limits = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("limits"))
    found = _best(_meet(coded, anchors.join(limits, "id"), hard), ["anchor", "limit"], negatives)
    pairs = best.withColumnRenamed("score", "limit").join(found, ["anchor", "limit"])
    return pairs.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))


def hard_negative_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.  One label in seven is moved to
    the next one, so that near copies with another label are found too."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)

"""Finding the few texts and places that can hold a repeated passage.

Every window of a text picks the smallest hash among its shorter parts.  The
places picked are the text's anchors: about two in every (window - part + 2)
positions.  Equal windows pick equal parts, so a window can only be repeated
if its anchor is.  One narrow count of anchors therefore rules out most of a
corpus before any text is moved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestry.llm import rolling
from ingestry.llm.tables import saved

KEY, TEXT, ID = "_text_key", "_text", "_id"


@dataclass(frozen=True)
class Unit:
    """What a window counts: words, or bytes."""

    words: bool
    window: int
    part: int

    def open(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash sums, text bounds) of a block, in units."""
        sums = rolling.byte_sums(data)
        if not self.words:
            return sums, offsets
        starts, stops, bounds = rolling.word_spans(data, offsets)
        return rolling.prefix_sums(rolling.span_hash(sums, starts, stops)), bounds


def part_hashes(sums: np.ndarray, unit: Unit) -> np.ndarray:
    """Hash of the part at each place; never 0, which stands for none."""
    return np.maximum(rolling.window_hash(sums, unit.part), np.uint64(1))


def picked(parts: np.ndarray, bounds: np.ndarray, unit: Unit) -> np.ndarray:
    """The hash that the window at each place picks; 0 where no whole window
    of one text begins."""
    width = unit.window - unit.part + 1
    if len(parts) < width:
        return np.zeros(0, np.uint64)
    least = rolling.sliding(parts, width, np.minimum)
    for stop, size in zip(bounds[1:].tolist(), np.diff(bounds).tolist()):
        least[max(stop - size, stop - unit.window + 1):stop] = 0
    return least


def anchor_places(parts: np.ndarray, least: np.ndarray, unit: Unit) -> np.ndarray:
    """Places whose part is picked by some window."""
    if not len(least):
        return np.zeros(0, np.int64)
    edge = np.zeros(unit.window - unit.part, np.uint64)
    return np.flatnonzero(parts == rolling.sliding(np.concatenate([edge, least, edge]), len(edge) + 1, np.maximum))


def lists(counts: list[np.ndarray], values: list[np.ndarray] | list[dict[str, pa.Array]]) -> pa.ListArray:
    """One list per text from the counts and values of each block."""
    ends = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), values)


def anchors_of(unit: Unit):
    """A column function: text -> hashes of its anchors."""

    @F.arrow_udf("array<long>")
    def anchors(texts: pa.Array) -> pa.Array:
        counts, found = [], [np.zeros(0, np.uint64)]
        for _, data, offsets in rolling.blocks(texts):
            sums, bounds = unit.open(data, offsets)
            parts = part_hashes(sums, unit)
            places = anchor_places(parts, picked(parts, bounds, unit), unit)
            counts.append(np.diff(np.searchsorted(places, bounds)))
            found.append(parts[places])
        return lists(counts, pa.array(np.concatenate(found).view(np.int64)))

    return anchors


def text_key(text: Column) -> Column:
    """Sixteen bytes that stand for a text."""
    return F.unhex(F.md5(text))


def keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, text (null: empty) and text key under the names used here."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # No key is null; saying so here gives every join on it the same input, so
    # that Spark shuffles the texts once for all of them.
    return df.select(F.col(id_col).alias(ID), text.alias(TEXT), text_key(text).alias(KEY)).filter(F.col(KEY).isNotNull())


@dataclass(frozen=True)
class Suspects:
    """texts: one row for each different text with a repeated anchor, with
    `_row`, a number that stands for it, and `_anchors`, the repeated ones and
    how often each occurs.
    """

    rows: DataFrame
    texts: DataFrame
    members: DataFrame

    def marked(self, marks: DataFrame) -> DataFrame:
        """Every input row with `_copied`, whether other rows have its text,
        and for other rows the columns of `marks`, which has them by `_row`."""
        mine = self.members.join(marks, "_row", "left").drop("_row")
        return self.rows.join(mine, same_row(self.rows, mine)).drop("_member_id", "_member_key")


def same_row(rows: DataFrame, members: DataFrame) -> Column:
    # Both joins of the texts use these keys, so that Spark shuffles the texts
    # once; with the id among them, a much copied text is no hot key.
    return rows[ID].eqNullSafe(members["_member_id"]) & (rows[KEY] == members["_member_key"])


def suspects(rows: DataFrame, unit: Unit) -> Suspects:
    """The texts of `keyed` rows that can hold a repeated window.

    Rows with one text are looked at once, as all their windows repeat.  The
    row with the smallest id stands for them.
    """
    narrow = saved(rows.select(ID, KEY, anchors_of(unit)(TEXT).alias("_anchors"),
                               F.monotonically_increasing_id().alias("_row")), "anchors")
    places = narrow.select("_row", F.explode("_anchors").alias("_anchor"))
    # Written first, so that Spark can split the rows of a very common anchor.
    often = saved(places.groupBy("_anchor").agg(F.count(F.lit(1)).alias("_times")).filter("_times > 1"), "anchor-counts")
    held = places.join(often, "_anchor").groupBy("_row").agg(
        F.collect_set(F.struct("_anchor", "_times")).alias("_anchors"))
    keys = narrow.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct(F.col(ID).alias("_member_id"), "_row")).alias("_first"))
    # An anchor found once in each copy of a text is nowhere else.
    shared = F.filter("_anchors", lambda x: x["_times"] > F.col("_copies"))
    chosen = (held.join(keys.select(F.col(KEY).alias("_member_key"), "_copies", "_first.*"), "_row")
              .withColumn("_anchors", shared).filter(F.size("_anchors") > 0).drop("_copies"))
    texts = rows.join(chosen, same_row(rows, chosen)).select("_row", TEXT, "_anchors")
    once = F.col("_copies") == 1
    members = narrow.select(F.col(ID).alias("_member_id"), KEY).distinct().join(
        keys.select(KEY, (~once).alias("_copied"), F.when(once, F.col("_first._row")).alias("_row")), KEY)
    return Suspects(rows, texts, members.withColumnRenamed(KEY, "_member_key"))

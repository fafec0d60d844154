"""Removing word passages that occur more than once in a corpus.

Level-wise doubling: windows are counted at a short length first.  Those
repeated at one length alone are extended to twice that length, up to the
window asked for or until no candidates survive.  Windows of the shortest
length are counted only where a longer one would pick them (see `anchors`), so
the first level is a narrow table and later ones hold little but true repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.llm import rolling
from ingestry.llm.anchors import ID, TEXT, Unit, keyed, lists, part_hashes, picked, suspects
from ingestry.llm.tables import saved

WINDOW_WORDS = 35


def first_unit(window: int) -> Unit:
    """The first two lengths: the window and half of it, rounded up.  Beyond
    twice WINDOW_WORDS they start lower, and more doublings follow."""
    length = window
    while length > 2 * WINDOW_WORDS:
        length = -(-length // 2)
    return Unit(True, length, -(-length // 2))


def _extended(unit: Unit, first: bool):
    """Column function: windows of `unit.window` words whose parts are all
    known to repeat, as (picked part, hash of the window, first word); the two
    hashes have 96 bits together.

    On the first level, `known` holds repeated anchors; later it holds the
    first words of the repeated windows of `unit.part` words.
    """

    @F.arrow_udf("array<struct<part: int, hash: long, at: int>>")
    def extended(texts: pa.Array, known: pa.Array) -> pa.Array:
        counts, part, whole, at = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, data, offsets in rolling.blocks(texts):
            sums, bounds = unit.open(data, offsets)
            parts = part_hashes(sums, unit)
            least = picked(parts, bounds, unit)
            mine = known.slice(row, len(bounds) - 1)
            values = mine.flatten().to_numpy(zero_copy_only=False)
            if first:
                good = np.isin(least, values.view(np.uint64)) & (least > 0)
            else:
                repeated = np.zeros(len(parts) + 1, bool)
                repeated[values + np.repeat(bounds[:-1], np.diff(_ends(mine)))] = True
                good = (least > 0) & repeated[:len(least)] & repeated[unit.window - unit.part:][:len(least)]
            places = np.flatnonzero(good)
            ends = np.searchsorted(places, bounds)
            counts.append(np.diff(ends))
            part.append(least[places])
            whole.append(rolling.window_hash(sums, unit.window)[places])
            at.append(places - np.repeat(bounds[:-1], np.diff(ends)))
        return lists(counts, pa.StructArray.from_arrays(
            [pa.array(np.concatenate(part).astype(np.uint32).view(np.int32)), pa.array(np.concatenate(whole).view(np.int64)),
             pa.array(np.concatenate(at).astype(np.int32))], ["part", "hash", "at"]))

    return extended


def _ends(values: pa.ListArray) -> np.ndarray:
    return values.offsets.to_numpy()


def repeated_windows(texts: DataFrame, unit: Unit, window: int) -> DataFrame:
    """`_row` and `_starts`, the places where its repeated windows start, for
    texts with any.  `texts` are the suspects of `unit`."""
    known = texts.select("_row", TEXT, F.transform("_anchors", lambda x: x["_anchor"]).alias("_known"))
    first = True
    while True:
        found = known.select("_row", F.explode(_extended(unit, first)(TEXT, "_known")).alias("w")).select("_row", "w.*")
        often = found.groupBy("part", "hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
        starts = found.join(often, ["part", "hash"]).groupBy("_row").agg(F.collect_list("at").alias("_starts"))
        if unit.window == window:
            return starts
        starts = saved(starts, "windows")
        if starts.isEmpty():
            return starts
        known = texts.select("_row", TEXT).join(starts.withColumnRenamed("_starts", "_known"), "_row")
        unit, first = Unit(unit.words, min(window, 2 * unit.window), unit.window), False


def _keep_words(window: int):
    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def keep(texts: pa.Array, copied: pa.Array, starts: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for row, data, offsets in rolling.blocks(texts):
            begins, ends, bounds = rolling.word_spans(data, offsets)
            size = np.diff(bounds)
            mine = starts.slice(row, len(size)).fill_null([])
            change = np.zeros(len(begins) + 1, np.int64)
            places = mine.flatten().to_numpy(zero_copy_only=False) + np.repeat(bounds[:-1], np.diff(_ends(mine)))
            np.add.at(change, places, 1)
            np.add.at(change, places + window, -1)
            gone = np.cumsum(change)[:-1] > 0
            gone |= np.repeat(copied.slice(row, len(size)).fill_null(False).to_numpy(zero_copy_only=False) & (size >= window), size)
            # A kept word takes its bytes and one space after it.
            length = np.where(gone, 0, ends - begins + 1)
            stops = np.concatenate([[0], np.cumsum(length)])
            text = np.full(stops[-1], 0x20, np.uint8)
            alive = np.flatnonzero(~gone)
            inside = np.zeros(len(data) + 1, np.int8)
            inside[begins[alive]] = 1
            inside[ends[alive]] -= 1
            bytes_kept = data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
            spaces = np.zeros(len(text), bool)
            spaces[stops[1:][alive] - 1] = True
            text[~spaces] = bytes_kept
            text = text.tobytes()
            cuts = stops[bounds].tolist()
            kept += [text[a:max(a, b - 1)].decode() for a, b in zip(cuts, cuts[1:])]
            total.append(size)
            removed.append(np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([np.zeros(0, np.int64), *total])), pa.array(np.concatenate([np.zeros(0, np.int64), *removed])),
             pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])

    return keep


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, `n_words`, `n_removed` and `kept_text`: the words that no
    repeated window of `window` words covers, joined by single spaces.

    A window is repeated if its word sequence starts anywhere else, in the same
    text or another row.  Windows are judged on the input.  Null and empty
    texts have no words; texts shorter than a window are kept whole; rows that
    repeat an id or a text each count.  Other columns are not read.
    """
    unit = first_unit(window)
    found = suspects(keyed(docs, id_col, text_col), unit)
    out = found.marked(repeated_windows(found.texts, unit, window)).select(F.col(ID).alias(id_col), _keep_words(window)(TEXT, "_copied", "_starts").alias("w"))
    return out.select(id_col, "w.n_words", "w.n_removed", F.col("w.kept").alias("kept_text"))


def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many repeated passages of 35 words cover,
    and a digest of what stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = remove_repeated_words(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

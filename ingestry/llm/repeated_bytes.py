"""Removing byte strings that occur more than once in a corpus, by sorted suffixes.

Only suffixes that start at a repeated anchor (see `anchors`) are sorted: every
repeated string of the window's length holds one, at the same distance from its
start.  Each task orders its suffixes, and the reversed bytes before them, by
deep-shallow sorting.  Neighbours' common prefixes then tell for every suffix
how far a repeated window around its anchor can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.llm import rolling
from ingestry.llm.anchors import ID, TEXT, Unit, anchor_places, keyed, lists, part_hashes, picked, suspects
from ingestry.llm.repeated_words import repeated_windows
from ingestry.llm.suffix_order import deep_shallow_order

WINDOW_BYTES = 200
#: Anchors that occur more often are counted window by window instead, which
#: needs no group of theirs in one task.
MAX_SORTED_GROUP = 50_000
#: Suffixes sorted at once, rounded up to whole groups.
_SORT_ROWS = 16_384


def _suffixes(unit: Unit):
    """Column function: the places of repeated anchors in a text, each with
    the suffix from there and the reversed bytes before it, as far as a window
    around the anchor can reach."""
    before = unit.window - unit.part

    @F.arrow_udf("array<struct<anchor: long, at: int, suffix: binary, before: binary>>")
    def suffixes(texts: pa.Array, known: pa.Array) -> pa.Array:
        counts, anchor, at, ahead, behind = [], [np.zeros(0, np.uint64)], [], [], []
        for row, data, offsets in rolling.blocks(texts):
            sums, bounds = unit.open(data, offsets)
            parts = part_hashes(sums, unit)
            places = anchor_places(parts, picked(parts, bounds, unit), unit)
            wanted = known.slice(row, len(bounds) - 1).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            places = places[np.isin(parts[places], wanted)]
            ends = np.searchsorted(places, bounds)
            counts.append(np.diff(ends))
            anchor.append(parts[places])
            text = data.tobytes()
            texts_of = np.repeat(np.arange(len(bounds) - 1), np.diff(ends))
            for place, first, stop in zip(places.tolist(), bounds[:-1][texts_of].tolist(), bounds[1:][texts_of].tolist()):
                at.append(place - first)
                ahead.append(text[place:min(stop, place + unit.window)])
                behind.append(text[max(first, place - before):place][::-1])
        return lists(counts, pa.StructArray.from_arrays(
            [pa.array(np.concatenate(anchor).view(np.int64)), pa.array(at, pa.int32()),
             pa.array(ahead, pa.binary()), pa.array(behind, pa.binary())], ["anchor", "at", "suffix", "before"]))

    return suffixes


def reach(suffixes: list[bytes], before: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix, the least and the largest number of bytes before it
    with which a repeated window starts; (window, -1) if none does.

    Two places hold the same window, starting b bytes before each, if they
    share b reversed bytes before and window - b bytes of their suffixes.
    Sorted neighbours' common prefixes cut each order into such classes.
    """
    count = len(suffixes)
    least, most = np.full(count, window), np.full(count, -1)
    orders = [deep_shallow_order(suffixes), deep_shallow_order(before)]
    sizes = [np.array([len(x) for x in each]) for each in (suffixes, before)]

    def classes(side: int, depth: int) -> np.ndarray:
        order, prefixes = orders[side]
        found = np.empty(count, np.int64)
        found[order] = np.cumsum(prefixes < depth)
        return found

    for back in range(int(sizes[1].max(initial=-1)) + 1):
        able = np.flatnonzero((sizes[0] >= window - back) & (sizes[1] >= back))
        pair = (classes(0, window - back) * (count + 1) + classes(1, back))[able]
        order = np.argsort(pair, kind="stable")
        same = pair[order][1:] == pair[order][:-1]
        hit = able[order[np.r_[same, False] | np.r_[False, same]]] if len(able) else able
        least[hit] = np.minimum(least[hit], back)
        most[hit] = back
    return least, most


def _sorted_spans(window: int):
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(rows: pa.Table) -> pa.RecordBatch:
            least, most = reach(rows["suffix"].to_pylist(), rows["before"].to_pylist(), window)
            hit = np.flatnonzero(most >= 0)
            at = rows["at"].to_numpy()[hit]
            # All these windows hold the anchor, so they cover one span.
            return pa.RecordBatch.from_arrays(
                [rows["_row"].combine_chunks().take(pa.array(hit)), pa.array((at - most[hit]).astype(np.int32)),
                 pa.array((at - least[hit] + window).astype(np.int32))], ["_row", "start", "stop"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= _SORT_ROWS:
                rows = pa.Table.from_batches(held)
                anchors = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
                if whole:
                    yield solved(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
        if held:
            yield solved(pa.Table.from_batches(held))

    return spans


def repeated_spans(texts: DataFrame, unit: Unit, max_group: int = MAX_SORTED_GROUP) -> DataFrame:
    """`_row`, `start` and `stop` of byte spans that repeated windows cover;
    spans of one text may overlap."""
    def anchors(often: bool) -> DataFrame:
        chosen = F.filter("_anchors", lambda x: (x["_times"] > max_group) == F.lit(often))
        return texts.withColumn("_anchors", chosen).filter(F.size("_anchors") > 0)

    few = anchors(False).select("_row", F.explode(_suffixes(unit)(
        TEXT, F.transform("_anchors", lambda x: x["_anchor"]))).alias("s")).select("_row", "s.*")
    spans = (few.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_sorted_spans(unit.window), "_row long, start int, stop int"))
    counted = repeated_windows(anchors(True), unit, unit.window).select("_row", F.explode("_starts").alias("start"))
    return spans.unionByName(counted.withColumn("stop", F.col("start") + unit.window))


def _cut(window: int):
    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, kept: binary>")
    def cut(texts: pa.Array, copied: pa.Array, spans: pa.Array) -> pa.Array:
        out: list[tuple[int, int, int, bytes]] = []
        for text, whole, found in zip(texts.cast(pa.binary()).to_pylist(), copied.to_pylist(), spans.to_pylist()):
            size = len(text)
            if whole and size >= window:
                found = [{"start": 0, "stop": size}]
            kept, done, runs = [], 0, 0
            for span in sorted(found or (), key=lambda x: x["start"]):
                if span["start"] > done or not runs:
                    kept.append(text[done:span["start"]])
                    runs += 1
                done = max(done, span["stop"])
            rest = b"".join([*kept, text[done:]])
            out.append((size, size - len(rest), runs, rest))
        columns = list(zip(*out)) or [(), (), (), ()]
        return pa.StructArray.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, max_group: int = MAX_SORTED_GROUP,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, `n_bytes`, `n_removed`, `n_spans` and `kept_bytes`: the
    UTF-8 bytes that no repeated string of `window` bytes covers.

    A string is repeated if it also starts anywhere else, in the same text or
    another row; strings never cross texts and are judged on the input.  A cut
    may split a character, so what stays is binary.  Null texts are empty;
    texts shorter than the window are kept whole; rows that repeat an id or a
    text each count.  Other columns are not read.
    """
    unit = Unit(False, window, window // 2)
    found = suspects(keyed(docs, id_col, text_col), unit)
    spans = repeated_spans(found.texts, unit, max_group).groupBy("_row").agg(
        F.collect_list(F.struct("start", "stop")).alias("_spans"))
    out = found.marked(spans).select(F.col(ID).alias(id_col), _cut(window)(TEXT, "_copied", "_spans").alias("b"))
    return out.select(id_col, "b.n_bytes", "b.n_removed", "b.n_spans", F.col("b.kept").alias("kept_bytes"))


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document, how many repeated strings of 200 bytes cover, in
    how many runs, and a digest of what stays."""
    out = remove_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))

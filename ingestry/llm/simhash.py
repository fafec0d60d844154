"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Meet-in-the-middle ball hashing: every different fingerprint emits all
variants within half the radius, rounded up, and is shuffled by them.  Two
fingerprints within the radius of each other meet at a variant between them, so
no banding table is needed and no pair is missed.  Fingerprints that meet are
checked once and linked; linked ones form groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestry.llm import rolling
from ingestry.llm.components import components
from ingestry.llm.tables import saved

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def fingerprint_of(shingle: int = SHINGLE_WORDS):
    """Column function: text -> 64-bit SimHash, as a long.

    Words are runs without space, tab or line breaks, with A-Z lowered.  A bit
    is 1 if it is set in more than half of the shingles' XXH64 hashes; repeated
    shingles count each time.  Fewer words than a shingle are one shingle; no
    words give 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        digest = xxhash.xxh64_intdigest
        out = [np.zeros(0, np.int64)]
        for _, data, offsets in rolling.blocks(texts):
            starts, stops, bounds = rolling.word_spans(data, offsets)
            # The words with one space after each, so that a shingle is a slice.
            inside = np.zeros(len(data) + 1, bool)
            inside[:-1] = ~rolling.IS_SPACE[data]
            length = stops - starts + 1
            ends = np.cumsum(length)
            text = np.full(int(length.sum()), 0x20, np.uint8)
            gaps = np.zeros(len(text), bool)
            gaps[ends - 1] = True
            text[~gaps] = _LOWER[data[inside[:-1]]]
            joined = text.tobytes()
            size = np.diff(bounds)
            last = np.minimum(np.arange(len(starts)) + shingle, np.repeat(bounds[1:], size))
            full = np.arange(len(starts)) + shingle <= np.repeat(bounds[1:], size)
            # A text of fewer words keeps its first place only.
            full[bounds[:-1][(size > 0) & (size < shingle)]] = True
            first = np.flatnonzero(full)
            hashes = np.fromiter(
                (digest(joined[a:b], SEED) for a, b in zip((ends - length)[first].tolist(), (ends[last[first] - 1] - 1).tolist())),
                np.uint64, len(first))
            cuts = np.searchsorted(first, bounds)
            out.append(_majority(hashes, cuts))
        return pa.array(np.concatenate(out))

    return fingerprint


def _majority(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each run of hashes, the bits set in more than half of it."""
    found = np.zeros(len(cuts) - 1, np.uint64)
    half = np.diff(cuts) // 2
    for bit in range(64):
        counts = np.concatenate([[0], np.cumsum((hashes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        found |= (np.diff(counts[cuts]) > half).astype(np.uint64) << np.uint64(bit)
    return found.view(np.int64)


def _flips(bits: int) -> list[int]:
    """Every 64-bit mask with at most `bits` ones, as signed longs."""
    masks = [sum(1 << i for i in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst): links between the different `fingerprint`s of a table.

    Fingerprints reach each other through these links exactly if they do
    through steps of `max_bits` or fewer differing bits.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in _flips((max_bits + 1) // 2)])
    variants = prints.select("fingerprint", F.explode(F.transform(masks, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("variant"))
    # No more fingerprints meet at a variant than there are masks, so one shuffle
    # brings them together.  Spark takes the variants for no larger than the
    # fingerprints: in a join it would send all of them to the driver.
    if max_bits % 2 == 0:
        # All that meet at a variant are within the radius of each other, so a
        # link to the least is enough.
        low = F.min("fingerprint").over(Window.partitionBy("variant"))
        pairs = variants.select(low.alias("src"), F.col("fingerprint").alias("dst")).filter("src < dst")
    else:
        near = variants.groupBy("variant").agg(F.collect_set("fingerprint").alias("near")).filter("size(near) > 1")
        pairs = near.select(F.explode("near").alias("src"), "near").select("src", F.explode("near").alias("dst")).filter("src < dst")
    return pairs.distinct().filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)


def near_duplicate_groups(prints: DataFrame, id_col: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """`prints` (id and `fingerprint`) with `component_id`, the smallest id
    reachable through links, the row's own included.

    Rows with one fingerprint are linked.  Null ids count for nothing: a group
    with null ids only has a null `component_id`.
    """
    heads = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("_head")), "fingerprints")
    found = components(links(heads.select("fingerprint"), max_bits)).select(F.col("node").alias("fingerprint"), "root")
    roots = heads.join(found, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = roots.groupBy("root").agg(F.min("_head").alias("component_id"))
    named = roots.join(least, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint")


def keep_one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row left of each group of near duplicates: the one with
    the smallest id, and of rows that repeat it, the first.  Null ids come last."""
    numbered = saved(docs.select("*", fingerprint_of(shingle)(text_col).alias("_fingerprint"),
                                 F.monotonically_increasing_id().alias("_row")), "numbered")
    prints = numbered.select(F.struct(F.col(id_col).isNull().alias("late"), F.col(id_col).alias("id"), "_row").alias("_place"),
                             F.col("_fingerprint").alias("fingerprint"))
    groups = near_duplicate_groups(prints, "_place", max_bits)
    kept = groups.filter(F.col("_place") == F.col("component_id")).select(F.col("_place._row").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").drop("_fingerprint", "_row")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    prints = saved(docs.select("doc_id", fingerprint_of()("text").alias("fingerprint")), "prints")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

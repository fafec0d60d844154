"""Language identification by bit-sliced Bloom filters of character n-grams.

One filter holds all languages: every slot is a mask with a bit for each
language, so looking up an n-gram is the AND of a few slots and returns all
languages that contain it.  For a text, the number of n-grams is counted for
each language and corrected for the filter's false positives; the largest
count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.llm import rolling
from ingestry.llm.tables import saved

UNKNOWN = "und"
GRAM = 4
#: Slots of the filter, as a power of two, and how many an n-gram sets.
SLOT_BITS = 21
PROBES = 2
#: About so many labelled texts of each language are learned from.
MAX_TEXTS = 2_000
#: An n-gram belongs to a language if it is at least this frequent there,
#: compared with the language where it is most frequent.
MIN_SHARE = 0.25
#: A text is in no learned language if its score is below this; texts that were
#: learned from score over 0.5, and those in another script about 0 ...
MIN_SCORE = 0.05
#: ... but with fewer n-grams than this, a text is too short to tell.
MIN_GRAMS = 20


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(characters, bounds) of a block: letters in lower case, and each run of
    other characters as one space."""
    points = _folded(np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32))
    bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letter = points != 0x20
    keep = letter | np.concatenate([[True], letter[:-1]])
    keep[bounds[:-1][bounds[:-1] < len(points)]] = True
    return points[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


_pages: dict[int, np.ndarray] = {}


def _folded(points: np.ndarray) -> np.ndarray:
    """The lower case of each letter, and a space for other code points.  They
    are looked up by pages of 256, made when first met."""
    found = np.empty(len(points), np.uint32)
    pages = points >> 8
    for page in np.unique(pages).tolist():
        if page not in _pages:
            own = [chr(page << 8 | low) for low in range(256)]
            _pages[page] = np.array([ord(c.lower()[0]) if c.isalpha() else 0x20 for c in own], np.uint32)
        here = pages == page
        found[here] = _pages[page][points[here] & 0xFF]
    return found


def grams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, bounds, letters): the n-grams of each text of a block, and its
    number of letters.  N-grams may start or end at a word's edge, but hold no
    space inside."""
    points, ends = _characters(data, offsets)
    space = points == 0x20
    letters = np.diff(np.concatenate([[0], np.cumsum(~space)])[ends])
    count = max(0, len(points) - size + 1)
    hashes = np.zeros(count, np.uint64)
    good = np.ones(count, bool)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + points[i:i + count]
        if 0 < i < size - 1:
            good &= ~space[i:i + count]
    cuts = np.minimum(ends, count)
    for edge in ends[1:-1].tolist():  # none reaches into the next text
        good[max(0, edge - size + 1):edge] = False
    places = np.flatnonzero(good)
    return rolling.mix(hashes[places]), np.searchsorted(places, cuts), letters


def _slots(hashes: np.ndarray, bits: int, probes: int) -> Iterator[np.ndarray]:
    for i in range(probes):
        yield ((hashes >> np.uint64(i * bits)) & np.uint64((1 << bits) - 1)).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """languages, the most frequent first; one mask word for every 64 of them;
    and for each the share of n-grams that it holds by accident."""

    languages: list[str]
    masks: np.ndarray  # words x slots
    by_accident: np.ndarray
    gram: int
    slot_bits: int
    probes: int

    @classmethod
    def build(cls, languages: list[str], words: np.ndarray, slots: np.ndarray, bits: np.ndarray, gram: int = GRAM,
              slot_bits: int = SLOT_BITS, probes: int = PROBES) -> LanguageFilter:
        """From the mask `bits` of each slot of each mask word that has any."""
        masks = np.zeros((max(1, -(-len(languages) // 64)), 1 << slot_bits), np.uint64)
        masks[words, slots] = bits
        full = [np.mean((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, masks, np.array(full) ** probes, gram, slot_bits, probes)

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of the language, score, number of n-grams) of each text in a
        block; the language is -1 if it has no letter.  The score is the share of its n-grams found in the
        language, less what would be found by accident.  A text without known
        n-grams gets the most frequent language, with score 0."""
        hashes, bounds, letters = grams(data, offsets, self.gram)
        total = np.diff(bounds)
        best, score = np.full(len(total), -1), np.zeros(len(total))
        if not self.languages:
            return best, score, total
        best[letters > 0] = 0
        for word, masks in enumerate(self.masks):
            held = np.full(len(hashes), ~np.uint64(0))
            for slots in _slots(hashes, self.slot_bits, self.probes):
                held &= masks[slots]
            for i in range(word * 64, min(len(self.languages), word * 64 + 64)):
                ones = np.concatenate([[0], np.cumsum((held >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
                share = np.diff(ones[bounds]) / np.maximum(total, 1)
                share = np.clip((share - self.by_accident[i]) / (1 - min(0.99, self.by_accident[i])), 0, 1)
                better = (share > score) & (letters > 0)
                best[better], score[better] = i, share[better]
        return best, score, total


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = MAX_TEXTS,
        gram: int = GRAM) -> LanguageFilter:
    """A filter from labelled texts.  Rows without text or language teach nothing.

    Learning is bounded: about `max_texts` texts of each language are taken by
    a hash of the text.  All their n-grams count; what reaches the driver is one
    mask for each slot of the filter.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda name: (-sizes[name], name))
    if not languages:
        return LanguageFilter.build([], *[np.zeros(0, np.int64)] * 3, gram)
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = F.lit(False)
    number = F.lit(None).cast("int")
    for i, name in enumerate(languages):
        chosen = chosen | ((F.col("lang") == name) & (part < int(1_000_000 * max_texts / sizes[name]) + 1))
        number = F.when(F.col("lang") == name, i).otherwise(number)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language = batch["lang"].to_numpy(zero_copy_only=False)
            for i in np.unique(by_language).tolist():
                texts = batch["text"].filter(pa.array(by_language == i))
                for _, data, offsets in rolling.blocks(texts):
                    hashes, times = np.unique(grams(data, offsets, gram)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(hashes), i, np.int32)), pa.array(hashes.view(np.int64)), pa.array(times)],
                        ["lang", "gram", "times"])

    counts = saved(known.filter(chosen).select("text", number.alias("lang")).mapInArrow(
        counted, "lang int, gram long, times long").groupBy("lang", "gram").agg(F.sum("times").alias("times")), "gram-counts")
    masks = _masks(counts, len(languages)).toPandas()
    return LanguageFilter.build(languages, masks["word"].to_numpy(np.int64), masks["slot"].to_numpy(np.int64),
                                masks["bits"].to_numpy(np.int64).view(np.uint64), gram)


def _masks(counts: DataFrame, languages: int) -> DataFrame:
    """`word`, `slot` and `bits` of the filter that holds, for each language, the
    n-grams that are not rare there compared with the language where they are
    most frequent."""
    totals = {r["lang"]: r["total"] for r in counts.groupBy("lang").agg(F.sum("times").alias("total")).collect()}
    rate = F.col("times") / F.get(F.array(*[F.lit(float(totals.get(i, 1))) for i in range(languages)]), F.col("lang"))
    each = counts.withColumn("rate", rate).groupBy("gram").agg(
        F.max("rate").alias("most"), F.collect_list(F.struct("lang", "rate")).alias("held"))
    typical = F.filter("held", lambda x: x["rate"] >= MIN_SHARE * F.col("most"))
    slots = [F.shiftrightunsigned("gram", i * SLOT_BITS).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)) for i in range(PROBES)]
    marks = each.select(F.explode(typical).alias("x"), F.array(*slots).alias("slots")).select(
        F.floor(F.col("x.lang") / 64).alias("word"), F.expr("shiftleft(1L, x.lang % 64)").alias("bit"), F.explode("slots").alias("slot"))
    return marks.groupBy("word", "slot").agg(F.bit_or("bit").alias("bits"))


def predict(model: LanguageFilter):
    """Column function: text -> struct of `lang`, `score` (0 to 1) and the
    number of n-grams, `grams`.  Texts that are null or have no letter are `und`
    with score 0."""
    # The filter's size is fixed by its parameters: 16 MB for up to 64 languages.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, grams: long>")
    def predicted(texts: pa.Array) -> pa.Array:
        best, score, total = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]
        for _, data, offsets in rolling.blocks(texts):
            each = shared.value.judge(data, offsets)
            best.append(each[0])
            score.append(each[1])
            total.append(each[2])
        names = pa.array([*shared.value.languages, UNKNOWN])  # -1 is the last
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate(best) % len(names))), pa.array(np.concatenate(score)),
             pa.array(np.concatenate(total).astype(np.int64))], ["lang", "score", "grams"])

    return predicted


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from learning: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def drop_unknown_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """`docs` without texts that have no language: null, empty or without any
    letter, or long enough to tell and with a score below MIN_SCORE in every
    language of the labelled rows.  Without labelled rows no language is known,
    and all texts with letters stay."""
    model = fit(docs, text_col, lang_col)
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    told = (F.col("_found.score") >= MIN_SCORE) | (F.col("_found.grams") < MIN_GRAMS)
    return docs.withColumn("_found", predict(model)(text_col)).filter((F.col("_found.lang") != UNKNOWN) & told).drop("_found")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document.  Documents kept from learning tell
    how good the prediction is."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs.filter(~held_out()))
    out = docs.select("doc_id", held_out().alias("held_out"), predict(model)("text").alias("p"))
    return out.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")

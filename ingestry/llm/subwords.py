"""A text classifier of learned word and character n-gram vectors.

Every word, pair of neighbouring words and run of three to five bytes of a text
is hashed to a bucket, and every bucket has a learned vector.  The mean of a
text's vectors goes through a linear layer and a softmax.  Vectors and layer are
learned together by stochastic gradient descent, on a bounded sample.

In a pair, a word that repeats the one before it is written as a mark, so that
repetition looks alike in all texts, whatever is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.llm import rolling

#: Vectors, as a power of two, and their length.
BUCKET_BITS = 18
SIZE = 8
#: Lengths of the runs of bytes.
RUNS = (3, 4, 5)
#: About so many labelled texts are learned from; the choice is by a hash of
#: their ids.  Texts of more characters teach nothing.
MAX_TEXTS = 3_000
MAX_CHARS = 200_000
#: Texts looked at in all, each again and again if the sample is small, and the
#: size of the first step; it falls to 0.
LOOKS = 12_000
STEP = 2.0

_REPEAT = np.uint64(1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(buckets, starts, stops) for each kind of part of a block's texts: those
    of text i are buckets[starts[i]:stops[i]]."""
    def of(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)

    sums = rolling.byte_sums(data)
    for size in RUNS:
        yield of(rolling.window_hash(sums, size)), offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - size + 1)
    starts, stops, bounds = rolling.word_spans(data, offsets)
    words = rolling.span_hash(sums, starts, stops)
    yield of(rolling.mix(words + _PAIR)), bounds[:-1], bounds[1:]
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[bounds[:-1][bounds[:-1] < len(words)]] = False
    marked = np.where(again, _REPEAT, words)
    yield of(rolling.mix(marked[:-1] * _PAIR + marked[1:])), bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - 1)


def bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets, and the share of its parts in each."""
    for _, data, offsets in rolling.blocks(texts):
        kinds = list(buckets(data, offsets))
        for i in range(len(offsets) - 1):
            parts = np.concatenate([found[starts[i]:stops[i]] for found, starts, stops in kinds])
            own, times = np.unique(parts, return_counts=True)
            yield own, (times / max(1, len(parts))).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class TextClassifier:
    """labels, and what each bucket (a row) and every text (bias) adds to the
    score of each label, that is the buckets' vectors times the linear layer."""

    labels: list[int]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, labels: list[int], samples: list[tuple[np.ndarray, np.ndarray, int]], looks: int = LOOKS,
              step: float = STEP) -> TextClassifier:
        """From (buckets, shares, number of the label) of each text, in order."""
        rng = np.random.default_rng(13)
        vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (1 << BUCKET_BITS, SIZE)).astype(np.float32)
        layer, bias = np.zeros((SIZE, len(labels)), np.float32), np.zeros(len(labels), np.float32)
        passes = -(-looks // max(1, len(samples)))
        order = np.concatenate([rng.permutation(len(samples)) for _ in range(passes)]) if samples else []
        for done, at in enumerate(order):
            own, share, label = samples[at]
            rate = np.float32(step * (1 - done / len(order)))
            mean = share @ vectors[own]
            off = _softmax(mean @ layer + bias)
            off[label] -= 1
            vectors[own] -= np.outer(share, rate * (layer @ off))
            layer -= rate * np.outer(mean, off)
            bias -= rate * off
        return cls(labels, vectors @ layer, bias)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of each label (columns) for each text of a block."""
        total, parts = np.zeros((len(offsets) - 1, len(self.labels))), np.zeros(len(offsets) - 1)
        for found, starts, stops in buckets(data, offsets):
            parts += stops - starts
            for label in range(len(self.labels)):
                sums = np.concatenate([[0], np.cumsum(self.weights[:, label][found], dtype=float)])
                total[:, label] += sums[np.minimum(stops, len(found))] - sums[np.minimum(starts, len(found))]
        return _softmax(total / np.maximum(parts, 1)[:, None] + self.bias)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
        max_texts: int = MAX_TEXTS, max_chars: int = MAX_CHARS) -> TextClassifier:
    """A classifier of the texts of `docs`, from their integer labels in `labels`.

    Rows without text, id or label teach nothing; a repeated row teaches as often
    as it occurs.  About `max_texts` labels are used, chosen by a hash of the id,
    so neither the sample nor the task that learns from it grows with the corpus.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = int(1_000_000 * max_texts / max(1, known.count())) + 1
    chosen = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share).collect()
    names = sorted({r["label"] for r in chosen})
    if not names:
        return TextClassifier([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32))
    sample = spark.createDataFrame(chosen, known.schema)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.length("text") <= max_chars)

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            order = zip(batch["order"].to_pylist(), batch["label"].to_pylist(), bags(batch["text"]))
            rows += [(key, names.index(label), bag) for key, label, bag in order]
        rows.sort(key=lambda row: row[:2])  # rows arrive in any order
        model = TextClassifier.train(names, [(*bag, label) for _, label, bag in rows])
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias.tobytes()])], ["weights", "bias"])

    # The sample is small by `max_texts`: a broadcast for the join, and one task to learn.
    found = (texts.join(F.broadcast(sample), "id").select(F.xxhash64("id", "text").alias("order"), "label", "text")
             .repartition(1).mapInArrow(learned, "weights binary, bias binary").first())
    weights, bias = (np.frombuffer(bytes(found[c]), np.float32) for c in ("weights", "bias"))
    return TextClassifier(names, weights.reshape(-1, len(names)), bias)


def probability(model: TextClassifier, label: int, text: Column | str) -> Column:
    """How likely each text has the label, from 0 to 1.  Null and empty texts
    get its share among the learned texts, about; a label that was not learned has
    0, and 0.5 if none was."""
    # The model's size is fixed: a megabyte for each label.
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        own = shared.value
        if label not in own.labels:
            return pa.array(np.full(len(texts), 0.0 if own.labels else 0.5))
        found = [own.score(data, offsets)[:, own.labels.index(label)] for _, data, offsets in rolling.blocks(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return scored(text)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


#: Texts are good if they are at least so likely of quality 1: a doubtful text stays.
GOOD = 0.3


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels
    table.  Documents kept from learning tell how good the scores are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    score = probability(fit(docs, labels, label_col="quality"), 1, "text")
    out = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return out.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))

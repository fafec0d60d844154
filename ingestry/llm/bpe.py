"""Byte-level BPE encoding and decoding with a given vocabulary.

Lookup has two tiers.  A minimal perfect hash resolves the pre-tokens that are
in the vocabulary as they are.  The others are merged pair by pair: their bytes
form a linked list, and a heap yields the pair of the lowest rank.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestry.llm import rolling

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
_CONTRACTIONS = [(b"'s", 2), (b"'t", 2), (b"'re", 3), (b"'ve", 3), (b"'m", 2), (b"'ll", 3), (b"'d", 2)]
#: Pre-tokens of more bytes are neither hashed nor remembered.
_MAX_HASHED = 64
#: Merged pre-tokens of late that a worker remembers, and as many older ones.
_MAX_REMEMBERED = 400_000

LETTER, NUMBER, OTHER, SPACE = 1, 2, 3, 0


class MinimalPerfectHash:
    """Numbers 0..n-1 for n different 64-bit keys, without gaps.

    Keys are put in small buckets; each bucket stores a seed that sends all its
    keys to free places.  `find` gives the place of every key, or -1.
    """

    def __init__(self, keys: np.ndarray):
        self.count = len(keys)
        self.buckets = max(1, self.count // 4)
        self.seeds = np.zeros(self.buckets, np.uint64)
        self.keys = np.zeros(max(1, self.count), np.uint64)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        free = np.ones(max(1, self.count), bool)
        for b in np.argsort(-np.diff(cuts), kind="stable").tolist():
            mine = keys[order[cuts[b]:cuts[b + 1]]]
            if not len(mine):
                break
            seed = 0
            while True:
                seeds = np.arange(seed, seed + 64, dtype=np.uint64)
                places = self._place(mine[None, :], seeds[:, None])
                good = free[places].all(1)
                for i in np.flatnonzero(good).tolist():
                    if len(set(places[i].tolist())) == len(mine):
                        break
                else:
                    seed += 64
                    continue
                break
            self.seeds[b] = seeds[i]
            free[places[i]] = False
            self.keys[places[i]] = mine

    def _place(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (rolling.mix(keys ^ (seeds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(max(1, self.count))).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        places = self._place(keys, self.seeds[(keys % np.uint64(self.buckets)).astype(np.int64)])
        return np.where(self.keys[places] == keys, places, -1) if self.count else np.full(len(keys), -1)


def merge_bytes(text: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: always the pair of the lowest rank is merged
    first, the leftmost of equals."""
    size = len(text)
    after = list(range(1, size + 2))  # where the piece that starts here ends
    before = list(range(-1, size))  # where the piece before it starts
    # A heap entry is one number: rank, then start and end of the pair.
    bits = (size + 1).bit_length()
    mask, high = (1 << bits) - 1, 2 * bits
    rank_of = ranks.get
    heap = [rank << high | i << bits | i + 2 for i in range(size - 1) if (rank := rank_of(text[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        entry = heapq.heappop(heap)
        start, stop = entry >> bits & mask, entry & mask
        middle = after[start]
        if not start < middle < stop or after[middle] != stop:
            continue  # one of the two pieces has changed since
        after[middle] = 0  # it starts no piece any more
        after[start] = stop
        if stop < size:
            before[stop] = start
            if (rank := rank_of(text[start:after[stop]])) is not None:
                heapq.heappush(heap, rank << high | start << bits | after[stop])
        if start and (rank := rank_of(text[before[start]:stop])) is not None:
            heapq.heappush(heap, rank << high | before[start] << bits | stop)
    out, at = [], 0
    while at < size:
        out.append(ranks[text[at:after[at]]])
        at = after[at]
    return out


_classes: dict[int, np.ndarray] = {}


def _class_page(page: int) -> np.ndarray:
    text = "".join(chr(page << 8 | low) if page not in range(0xD8, 0xE0) else "?" for low in range(256))
    found = np.full(256, OTHER, np.uint8)
    for value, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found[[m.start() for m in regex.finditer(pattern, text)]] = value
    return found


def split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in a block where pre-tokens start.

    The split: contractions ('s 't 're 've 'm 'll 'd); runs of letters, of
    numbers and of other characters, each with one space before it if there is
    one; and runs of white space, of which the last character is left to what
    follows.
    """
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = np.empty(len(points), np.uint8)
    pages = points >> 8
    for page in np.unique(pages).tolist():
        if page not in _classes:
            _classes[page] = _class_page(page)
        here = pages == page
        kind[here] = _classes[page][points[here] & 0xFF]
    count = len(points)
    if not count:
        return heads
    first = np.zeros(count + 1, bool)
    first[np.searchsorted(heads, offsets)] = True
    space = kind == SPACE
    # A run of one kind starts a pre-token, at the blank before it if any.
    begins = first[:-1] | np.concatenate([[True], kind[1:] != kind[:-1]])
    blank = (points == 0x20) & np.concatenate([~space[1:] & ~first[1:-1], [False]])
    follows = np.concatenate([[False], blank[:-1]])
    begins[follows] = False
    begins |= blank
    # The last of several white-space characters before other text stands alone.
    begins |= space & np.concatenate([~space[1:] & ~first[1:-1], [False]])
    for i in np.flatnonzero((points == 0x27) & begins).tolist():
        at = heads[i]
        for text, size in _CONTRACTIONS:
            if data[at:at + size].tobytes() == text and not first[i + 1:i + size].any():
                # Letters after it form a pre-token of their own.
                begins[i + 1:i + size] = False
                if i + size < count:
                    begins[i + size] = begins[i + size] or kind[i + size] == LETTER
                break
    return heads[begins]


class Encoder:
    """Encodes blocks of text; one lives in each Python worker."""

    def __init__(self, vocabulary: list[bytes]):
        self.ranks = {text: i for i, text in enumerate(vocabulary)}
        short = [i for i, text in enumerate(vocabulary) if len(text) <= _MAX_HASHED]
        data = np.frombuffer(b"".join(vocabulary[i] for i in short), np.uint8)
        ends = np.cumsum([len(vocabulary[i]) for i in short])
        starts = np.concatenate([[0], ends[:-1]])
        keys = rolling.span_hash(rolling.byte_sums(data), starts, ends)
        self.whole = MinimalPerfectHash(keys)
        self.ids = np.zeros(max(1, len(short)), np.int32)
        self.ids[self.whole.find(keys)] = short
        # Merged pre-tokens: those of late, and the ones before them.
        self.merged: dict[int, list[int]] = {}
        self.older: dict[int, list[int]] = {}

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds) of the texts in a block."""
        starts = split_points(data, offsets)
        stops = np.append(starts[1:], len(data))[:len(starts)]
        keys = rolling.span_hash(rolling.byte_sums(data), starts, stops)
        places = self.whole.find(keys)
        ids = self.ids[places]
        sizes = np.ones(len(starts), np.int64)
        text = data.tobytes()
        long = stops - starts > _MAX_HASHED
        missed = np.flatnonzero((places < 0) | long)
        if not len(missed):
            return ids, np.searchsorted(starts, offsets)
        keys = keys[missed]
        keys[long[missed]] = missed[long[missed]]  # each on its own
        different, where, which = np.unique(keys, return_index=True, return_inverse=True)
        where = missed[where]
        if len(self.merged) > _MAX_REMEMBERED:
            self.merged, self.older = {}, self.merged
        pieces = []
        for key, start, stop in zip(different.tolist(), starts[where].tolist(), stops[where].tolist()):
            if stop - start > _MAX_HASHED:
                whole = self.ranks.get(text[start:stop])
                found = merge_bytes(text[start:stop], self.ranks) if whole is None else [whole]
            elif (found := self.merged.get(key)) is None:
                found = self.older.get(key) or merge_bytes(text[start:stop], self.ranks)
                self.merged[key] = found
            pieces.append(found)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter((i for piece in pieces for i in piece), np.int32, int(length.sum()))
        begins = np.cumsum(length) - length
        sizes[missed] = length[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        out = np.repeat(ids, sizes)
        # Where each merged pre-token goes, and where its ids lie in `flat`.
        step = np.arange(int(sizes[missed].sum())) - np.repeat(np.cumsum(sizes[missed]) - sizes[missed], sizes[missed])
        out[np.repeat(ends[missed], sizes[missed]) + step] = flat[np.repeat(begins[which], sizes[missed]) + step]
        return out, ends[np.searchsorted(starts, offsets)]


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens by id from a file of base64 tokens and ranks, one pair a line.
    Ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in filter(None, map(bytes.split, lines)))
    if [rank for rank, _ in tokens] != list(range(len(tokens))):
        raise ValueError(f"ranks of {path} don't run from 0 without gaps")
    return [token for _, token in tokens]


#: The worker's encoder and the vocabulary it is for.
_encoders: dict = {}


def encode_texts(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    """Ids of each text; null and empty texts have none."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, data, offsets in rolling.blocks(texts):
        found, bounds = encoder.encode(data, offsets)
        ids.append(found)
        sizes.append(np.diff(bounds))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)), pa.array(np.concatenate(ids)))


def decode_ids(tokens: pa.Array, lists: pa.ListArray) -> pa.Array:
    """The bytes that each list of ids stands for; null has none."""
    out = []
    for row in range(0, len(lists), 256):  # some texts at a time, to bound memory
        some = lists.slice(row, 256).fill_null([])
        text = tokens.take(some.flatten())
        ends = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int32)
        data = text.buffers()[2].to_pybytes() if len(text) else b""
        cuts = ends[some.offsets.to_numpy() - some.offsets[0].as_py()].tolist()
        out += [data[a:b] for a, b in zip(cuts, cuts[1:])]
    return pa.array(out, pa.binary())


def _encoder(vocabulary: list[bytes]) -> Encoder:
    """The worker's encoder, made anew only for another vocabulary."""
    if _encoders.get("of") is not vocabulary:
        _encoders.update(of=vocabulary, is_=Encoder(vocabulary))
    return _encoders["is_"]


class Tokenizer:
    """Column functions `encode` (text -> ids), `decode` (ids -> bytes) and
    `round_trip` (text -> both).

    `path` names a rank file on the machine of the driver.  A vocabulary has a
    fixed size, a megabyte or so, and is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = spark.sparkContext.broadcast(read_vocabulary(path))

    def encode(self, text: Column | str) -> Column:
        """Ids of each text, without special tokens; null and empty texts have
        none."""
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            return encode_texts(_encoder(vocabulary.value), texts)

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that ids stand for; null has none."""
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decoded(lists: pa.Array) -> pa.Array:
            return decode_ids(pa.array(vocabulary.value, pa.binary()), lists)

        return decoded(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Struct of `token_ids` and `decoded`, the bytes decoded from them.
        Spark would encode each text twice for `encode` beside a `decode` of it."""
        vocabulary = self._vocabulary

        @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
        def both(texts: pa.Array) -> pa.Array:
            ids = encode_texts(_encoder(vocabulary.value), texts)
            return pa.StructArray.from_arrays([ids, decode_ids(pa.array(vocabulary.value, pa.binary()), ids)], ["token_ids", "decoded"])

        return both(text)


def with_tokens(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """`docs` with `token_ids`, and `decoded`, the bytes they stand for; columns
    of these names are replaced."""
    both = Tokenizer(docs.sparkSession, path).round_trip(text_col)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    return docs.select(*kept, both.alias("_tokens")).select(*kept, "_tokens.token_ids", "_tokens.decoded")


def token_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, and digests of the ids and of what
    they decode to.  `tokenizer_dir` holds the rank file; its default is the
    environment variable TOKENIZER_DIR."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = with_tokens(docs, rank_file(tokenizer_dir))
    return out.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the default rank file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)

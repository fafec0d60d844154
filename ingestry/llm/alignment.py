"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes, and every offset where both cut ends a group
of tokens.  Each token of the one is linked with each token of the other in its
group.  The links of a stretch of the corpus are kept as an inverted index: for
every pair of ids a bitmap of the documents where it is linked, without its empty
bytes, and as many planes of the same shape as the number of its links in a
document has bits.  Counting ones gives the number of documents and of links of a
pair; the planes then carry a pair's score back to its documents.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from ingestry.llm.tables import saved

#: Text of one stretch of the corpus, and its documents at most.
STRETCH_BYTES = 2 << 20
STRETCH_ROWS = 1 << 16
#: How a byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bits of a token id, and of a document's place in its stretch.
_ID, _PLACE = 20, 16
_MASK = (1 << _ID) - 1

_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups string"
_POSTING = "a int, b int, stretch long, documents long, links long, places binary, bits binary, planes binary"


def _byte_level() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if it is visible, else one after the 256th, in order."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of `times` of each."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _end_to_end(values: pa.Array, chosen: np.ndarray) -> memoryview:
    """The chosen values, one after the other."""
    data = values.take(pa.array(chosen)).buffers()[2] if len(chosen) else None
    return memoryview(b"" if data is None else data)


class TokenPair:
    """Two tokenizers, and the bytes of each one's ids."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self._file, self._b = byte_level, SentencePieceProcessor(model_proto=pieces)
        own, found = _byte_level(), json.loads(byte_level)
        special = {token["id"] for token in found["added_tokens"]}
        ranks = {bytes(own[c] for c in token): i for token, i in found["model"]["vocab"].items() if i not in special}
        self._a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a[i] = token
        b = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(b)]
        self._bytes = [pa.array(tokens, pa.large_binary()) for tokens in (a, b)]
        self._size = [np.array([len(token) for token in tokens]) for tokens in (a, b)]
        self._most = max(len(a), len(b))
        written = [f"{i}{mark}".encode() for mark in (",", "|", ";", "") for i in range(self._most)]
        self._written, self._length = pa.array(written, pa.large_binary()), np.array([len(x) for x in written])

    def _first(self, text: str) -> np.ndarray | list[int]:
        try:
            return self._a.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # it can't split a run of a million blanks
            return self._slow.encode(text, add_special_tokens=False).ids

    @cached_property
    def _slow(self) -> Tokenizer:
        slow = Tokenizer.from_buffer(self._file)
        slow.encode_special_tokens = True
        return slow

    def _ids(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each tokenizer the ids of all texts, end to end, and how many each
        text has.  A text has none if its tokens don't spell a space and the text."""
        some = [text for text in texts if text]
        wanted = [b" " + text.encode() for text in some]
        lists = [self._first(" " + text) for text in some], self._b.encode(some, num_threads=1)
        good, flat, counts = np.ones(len(some), bool), [], []
        for tokens, size, found in zip(self._bytes, self._size, lists):
            counts.append(np.array([len(x) for x in found], np.int64))
            flat.append(np.concatenate([np.zeros(0, np.int64), *(np.array(x, np.int64) for x in found)]))
            spelt = _end_to_end(tokens, flat[-1])
            ends = np.concatenate([[0], np.cumsum(size[flat[-1]])])[np.concatenate([[0], np.cumsum(counts[-1])])].tolist()
            good &= np.array([bytes(spelt[x:y]) == text for x, y, text in zip(ends, ends[1:], wanted)], bool)
        ids = [x[np.repeat(good, n)] for x, n in zip(flat, counts)]
        each = np.zeros((2, len(texts)), np.int64)
        each[:, np.array([bool(text) for text in texts], bool)] = np.array(counts) * good
        return ids, list(each)

    def align(self, texts: list[str]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
        """(measures, groups, links, times) of some texts: numbers of tokens, groups
        and links; the groups written down; and the distinct links, as ids and
        place of the text in one key, with how often each occurs."""
        (a, b), (n_a, n_b) = self._ids(texts)
        ends = [np.cumsum(size[ids]) for size, ids in zip(self._size, (a, b))]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group_a, group_b = (np.searchsorted(cuts, end) for end in ends)
        in_a, in_b = (np.bincount(group, minlength=len(cuts)) for group in (group_a, group_b))
        text = np.repeat(np.arange(len(texts)), n_a)[np.cumsum(in_a) - 1] if len(cuts) else np.zeros(0, np.int64)
        n_groups = np.bincount(text, minlength=len(texts))
        n_links = np.bincount(text, in_a * in_b, minlength=len(texts)).astype(np.int64)

        # An id that a group repeats is linked once, with how often it occurs.
        own_a, times_a = _counted(group_a << _ID | a, np.ones(len(a), np.int64))
        own_b, times_b = _counted(group_b << _ID | b, np.ones(len(b), np.int64))
        group, partners = own_a >> _ID, np.bincount(own_b >> _ID, minlength=len(cuts))
        many = partners[group]
        at = np.arange(many.sum()) + np.repeat((np.cumsum(partners) - partners)[group] - np.cumsum(many) + many, many)
        pair = np.repeat(own_a & _MASK, many) << _ID | own_b[at] & _MASK
        links, times = _counted(pair << _PLACE | text[np.repeat(group, many)], np.repeat(times_a, many) * times_b[at])
        return [n_a, n_b, n_groups, n_links], self._groups(a, b, group_a, group_b, in_a, in_b, n_a + n_b), links, times

    def _groups(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, in_a: np.ndarray,
                in_b: np.ndarray, tokens: np.ndarray) -> list[str]:
        """`a1,a2|b1;a3|b2,b3` of each text: both sides' ids of every group."""
        before = np.concatenate([[0], np.cumsum(in_a + in_b)])
        mark = np.zeros(before[-1], np.int64)
        mark[before[:-1] + in_a - 1] = 1
        mark[before[1:] - 1] = 2
        ends = np.cumsum(tokens)
        mark[ends[tokens > 0] - 1] = 3
        ids = np.empty(len(mark), np.int64)
        ids[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a
        ids[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b
        found = mark * self._most + ids
        size = np.concatenate([[0], np.cumsum(self._length[found])])
        whole = _end_to_end(self._written, found)
        cut = size[np.concatenate([[0], ends])].tolist()
        return [str(whole[x:y], "ascii") for x, y in zip(cut, cut[1:])]


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values cut from an array, each up to its end."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def postings(links: np.ndarray, times: np.ndarray, stretch: int) -> pa.StructArray:
    """The inverted index of a stretch.  A pair's `places` number the bytes of
    its document bitmap that aren't empty, `bits` are these bytes, and plane i of
    `planes` has a document's bit if bit i of its number of links is set."""
    byte = links >> 3
    word = np.flatnonzero(np.concatenate([[True], byte[1:] != byte[:-1]])[:len(links)])
    bit = (1 << (links & 7)).astype(np.uint8)
    pairs = byte[word] >> (_PLACE - 3)
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[:len(pairs)])
    words = np.diff(np.concatenate([first, [len(pairs)]]))
    own = np.repeat(np.arange(len(first)), words)
    depth = np.maximum.reduceat(times, word[first]) if len(first) else times[:0]
    depth = np.ceil(np.log2(depth + 1)).astype(np.int64)
    start = np.cumsum(depth * words) - depth * words
    planes = np.zeros((depth * words).sum(), np.uint8)
    for i in range(depth.max(initial=0)):
        has = depth[own] > i
        at = start[own] + i * words[own] + np.arange(len(own)) - first[own]
        planes[at[has]] = np.bitwise_or.reduceat(np.where(times >> i & 1, bit, 0).astype(np.uint8), word)[has]
    bits = np.bitwise_or.reduceat(bit, word) if len(word) else bit
    total = lambda x, at: np.add.reduceat(x.astype(np.int64), at) if len(at) else np.zeros(0, np.int64)
    pair = pairs[first]
    columns = [pa.array((pair >> _ID).astype(np.int32)), pa.array((pair & _MASK).astype(np.int32)), pa.array(np.full(len(first), stretch)),
               pa.array(total(np.bitwise_count(bits), first)), pa.array(total(times, word[first])),
               _binary((byte[word] & ((1 << _PLACE - 3) - 1)).astype(np.uint16), np.cumsum(words)), _binary(bits, np.cumsum(words)),
               _binary(planes, np.cumsum(depth * words))]
    return pa.StructArray.from_arrays(columns, ["a", "b", "stretch", "documents", "links", "places", "bits", "planes"])


def _returned(index: pa.Table) -> pa.Table:
    """What the pairs of a stretch give its documents: the sum of the documents
    of each link's pair, and how many links are the best of their first id."""
    flat = lambda name, kind: np.frombuffer(b"".join(index[name].to_pylist()), kind)
    words = np.array([len(x) for x in index["bits"].to_pylist()], np.int64)
    planes, places = flat("planes", np.uint8), flat("places", np.uint16).astype(np.int64)
    depth = np.array([len(x) for x in index["planes"].to_pylist()], np.int64) // np.maximum(words, 1)
    own = np.repeat(np.arange(len(words)), words)
    within = np.arange(len(own)) - (np.cumsum(words) - words)[own]
    start = np.cumsum(depth * words) - depth * words
    score, best = index["score"].to_numpy(), index["best"].to_numpy(zero_copy_only=False)
    gained = np.zeros((2, (int(places.max(initial=0)) + 1) * 8), np.int64)
    for i in range(depth.max(initial=0)):
        has = np.flatnonzero(depth[own] > i)
        bits = np.unpackbits(planes[start[own[has]] + i * words[own[has]] + within[has]][:, None], axis=1, bitorder="little")
        row, bit = np.nonzero(bits)
        for total, value in zip(gained, (score, best)):
            np.add.at(total, places[has[row]] * 8 + bit, value[own[has[row]]].astype(np.int64) << i)
    place = np.flatnonzero(gained[0])
    stretch = index["stretch"][0].as_py()
    return pa.table([pa.array(np.full(len(place), stretch)), pa.array(place), pa.array(gained[1][place]), pa.array(gained[0][place])],
                    ["stretch", "place", "n_best", "count_sum"])


@lru_cache(maxsize=1)
def _pair(byte_level: bytes, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def _stretches(texts: list[str]) -> Iterator[tuple[int, int]]:
    begin = size = 0
    for i, text in enumerate(texts):
        if i > begin and (size + len(text) > STRETCH_BYTES or i - begin == STRETCH_ROWS):
            yield begin, i
            begin, size = i, 0
        size += len(text)
    if texts:
        yield begin, len(texts)


class Alignment:
    """The aligned texts of `docs`, kept in the shared folder.

    `byte_level` names a byte-level BPE file and `pieces` a piece model, on the
    machine of Spark's driver; special tokens in texts are plain text.  Texts that are
    null or empty, or that either tokenizer changes, have no tokens.  With `digest`
    the written groups are replaced by their SHA-256, as they are longer than the texts.
    """

    def __init__(self, docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False):
        files = []
        for path in (byte_level, pieces):
            with open(path, "rb") as file:
                files.append(file.read())
        shared = docs.sparkSession.sparkContext.broadcast(tuple(files))  # two megabytes

        def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stretch = TaskContext.get().partitionId() << 32
            for batch in batches:
                texts = ["" if text is None else text for text in batch["text"].to_pylist()]
                for begin, end in _stretches(texts):
                    measures, groups, links, times = _pair(*shared.value).align(texts[begin:end])
                    if digest:
                        groups = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]
                    document = pa.StructArray.from_arrays(
                        [batch["id"].slice(begin, end - begin), pa.array(np.full(end - begin, stretch)), pa.array(np.arange(end - begin)),
                         *map(pa.array, measures), pa.array(groups, pa.string())],
                        ["id", "stretch", "place", "n_a", "n_b", "n_groups", "n_links", "groups"])
                    index = postings(links, times, stretch)
                    yield pa.RecordBatch.from_arrays([document, pa.nulls(len(document), index.type)], ["document", "posting"])
                    yield pa.RecordBatch.from_arrays([pa.nulls(len(index), document.type), index], ["document", "posting"])
                    stretch += 1

        each = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        document = f"struct<id {each.schema['id'].dataType.simpleString()}, stretch long, place long, {_MEASURES}>"
        found = saved(each.mapInArrow(align, f"document {document}, posting struct<{_POSTING}>"), "alignment")
        self.documents = found.filter("document IS NOT NULL").select("document.*")
        self.postings = found.filter("posting IS NOT NULL").select("posting.*")

    def pairs(self) -> DataFrame:
        """(a, b, documents, links): in how many documents each pair of ids is
        linked, and how often."""
        return self.postings.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))

    def scored_documents(self) -> DataFrame:
        """Each document with `n_best`, its links whose pair is in the most documents
        of all pairs with that first id, and `count_sum`, the documents of each link's
        pair, summed over its links."""
        # An id has no more partners than the other vocabulary has ids.
        score = F.col("documents")
        scores = self.pairs().select("a", "b", score.alias("score"), (score == F.max(score).over(Window.partitionBy("a"))).alias("best"))
        gained = (self.postings.select("a", "b", "stretch", "places", F.col("bits"), "planes").join(scores, ["a", "b"])
                  .groupBy("stretch").applyInArrow(_returned, "stretch long, place long, n_best long, count_sum long"))
        out = self.documents.join(gained, ["stretch", "place"], "left").drop("stretch", "place")
        return out.fillna(0, ["n_best", "count_sum"])


def alignment_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in each document, and how
    usual its links are in the whole corpus.  `tokenizer_dir` holds both files; its
    default is the environment variable TOKENIZER_DIR."""
    home = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = Alignment(docs, os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model"), digest=True).scored_documents()
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))

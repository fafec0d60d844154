"""Rolling fingerprints over Arrow string columns, computed with numpy.

Texts are handled in blocks of about a megabyte.  Every function works on the
UTF-8 bytes of a block laid end to end, with the offset of each text, so no
Python loop runs per character, word or window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Bytes that separate words: space and tab to carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2**64."""
    if n >= len(_tables.get("up", ())):
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, value in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, value, np.uint64)
            table[0] = 1
            _tables[name] = np.multiply.accumulate(table)
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole word (in place)."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about
    `block_bytes`; a longer text is a block of its own.  Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else pa.large_string()
    texts = pc.fill_null(texts.cast(kind), b"" if kind == pa.large_binary() else "")
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        stop = min(stop, n)
        yield row, raw[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hash` takes the hash of any span."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * _powers(len(values))[0][:len(values)], out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_CODES[data])


def span_hash(sums: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal spans give equal hashes."""
    return mix((sums[stop] - sums[start]) * _powers(len(sums))[1][start])


def window_hash(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` consecutive values."""
    count = max(0, len(sums) - size)
    return mix((sums[size:] - sums[:count]) * _powers(len(sums))[1][:count])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, stops) of the words in a block, and for every text the number
    of words before it, with the total last."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edge[cuts] = True
    last[cuts] = True
    starts = np.flatnonzero(edge)
    return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over every run of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:len(values) - step], values[step:])
        done += step
    return values

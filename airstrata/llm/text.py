"""Words and rolling hashes of Arrow text columns, computed with numpy for many rows at once.

Texts stay in their UTF-8 bytes. A word is a maximal run of bytes other than the six
ASCII white-space characters. A hash of any byte range comes from prefix sums, so
every n-gram or word costs a few vector operations instead of a Python string.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in pieces of about so many bytes; a longer text is a piece of its own.
PIECE_BYTES = 1 << 20
#: No piece has more rows than fit in so many bits.
ROW_BITS = 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the table grows by doubling and is kept."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 2**64))])
    _powers[base] = have if len(have) <= 4 * PIECE_BYTES else _powers[base]
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Piece(NamedTuple):
    """Consecutive rows of a text column: `data[bounds[i]:bounds[i+1]]` is the text of row first+i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def rows(self) -> int:
        return len(self.bounds) - 1


def pieces(texts: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The rows of a string column in order, nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        stop = min(stop, len(texts), start + (1 << ROW_BITS) - 1)
        yield Piece(start, data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start])
        start = stop


class Words(NamedTuple):
    """Byte spans of the words of a piece and the row (within the piece) each stands in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def words(piece: Piece) -> Words:
    n = len(piece.data)
    black = ~SPACE[piece.data]
    edge = np.zeros(n + 1, bool)
    edge[piece.bounds] = True
    before = np.r_[False, black[:-1]] & ~edge[:-1] if n else black
    after = np.r_[black[1:], False] & ~edge[1:] if n else black
    start = np.flatnonzero(black & ~before)
    end = np.flatnonzero(black & ~after) + 1
    return Words(start, end, np.searchsorted(piece.bounds, start, "right") - 1)


def prefix_sums(items: np.ndarray) -> np.ndarray:
    """Sums from which `range_hash` takes the hash of any range of bytes or of 64-bit items."""
    out = np.zeros(len(items) + 1, np.uint64)
    np.cumsum((_BYTE[items] if items.dtype == np.uint8 else items) * _power(_BASE, len(items)), out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of data[start:end], equal for equal bytes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start])


def gram_hash(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n consecutive items of a sequence of hashes, order included."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n):
        out = (out + hashes[i : i + count]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out)


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every position of the given ranges, with the index of the range it belongs to."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def joined_words(piece: Piece, found: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space; rows without any get an empty text."""
    kept = np.flatnonzero(keep)
    start, size, row = found.start[kept], (found.end - found.start)[kept], found.row[kept]
    followed = np.r_[row[1:] == row[:-1], False] if len(kept) else np.zeros(0, bool)
    size = size + followed
    places, _ = spans(start, start + size)
    out = piece.data[places] if len(places) else np.zeros(0, np.uint8)
    out[np.cumsum(size)[followed] - 1] = 0x20
    sizes = np.bincount(row, size, piece.rows()).astype(np.int64)
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.StringArray.from_buffers(piece.rows(), pa.py_buffer(offsets), pa.py_buffer(out))


def release_memory() -> None:
    """Give freed memory back to the system, that of the tables of powers too."""
    _powers.update({base: np.ones(1, np.uint64) for base in _powers})
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`run`, after which memory goes back to the system: Spark's Python workers outlive their tasks.

    By then everything that `run` held is free, its last batch and its own tables included."""

    @wraps(run)
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return whole

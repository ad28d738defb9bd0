"""NumPy views of Arrow text columns: bytes, words, word hashes and shingles of whole batches.

Texts stay in the UTF-8 buffer in which Arrow delivers them. Batches are walked in runs of whole
documents of about ``RUN_BYTES`` so that the working arrays stay small next to the batch itself.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 18

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the ``n + 1`` offsets of its texts; nulls are empty.

    ``lower`` lower-cases A-Z only.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = memoryview(data)[offsets[0] : offsets[-1]] if data else b""
    raw = bytes(raw).translate(_LOWER) if lower else raw
    return np.frombuffer(raw, np.uint8), offsets - offsets[0]


def _return_free_memory() -> None:
    """Give memory that is free again back to the system; allocators keep it, and Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def document_runs(offsets: np.ndarray, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents holding about ``run_bytes`` each (a longer document is a run of its own).

    After the last of them, free memory goes back to the system.
    """
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        yield first, end
        first = end
    _return_free_memory()


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points, and offsets of the texts among them."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    return codes, np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]  # one begins at each byte that doesn't continue one


def mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and its inverse up to ``n``; tables for an unusually long text are not kept."""
    global _powers
    if len(_powers[0]) > n:
        return _powers
    found = tuple(np.cumprod(np.r_[np.uint64(1), np.full(max(n, RUN_BYTES), b, np.uint64)]) for b in (_BASE, _BASE_INVERSE))
    if n <= RUN_BYTES:
        _powers = found
    return found


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space (0x20, 0x09-0x0D): 64-bit hashes, starts, ends, and word offsets by document.

    ``between`` says for each of the 256 byte values whether it separates words.
    """
    inside = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # a word never spans two documents
    before = np.r_[False, inside]
    after = np.r_[inside, False]
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles and their offsets by document.

    A document with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    counts = np.diff(bounds)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.r_[0, np.cumsum(n)]
    first = np.repeat(bounds[:-1] - out_bounds[:-1], n) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), n)
    padded = np.r_[words, np.zeros(size, np.uint64)]
    out = length.astype(np.uint64)
    for j in range(size):
        out = mixed(out * np.uint64(_BASE) + np.where(j < length, padded[first + j], np.uint64(0)))
    return out, out_bounds


def gathered(flat: np.ndarray, bounds: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items' slices of ``flat``, one after another, and the offsets of the slices."""
    sizes = np.diff(bounds)[items]
    out = np.r_[0, np.cumsum(sizes)]
    return flat[np.repeat(bounds[:-1][items] - out[:-1], sizes) + np.arange(out[-1])], out


def same_slices(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the different contents of the (not empty) slices of ``values`` between ``ends``.

    Returns each slice's number, and for each number one slice that has that content. Hashes find equal
    slices; a slice that differs from the one it was matched with gets a number of its own.
    """
    sizes = np.diff(ends)
    inside = np.arange(len(values)) - np.repeat(ends[:-1], sizes)
    marks = (values.astype(np.uint64) + np.uint64(1)) * _power_tables(int(sizes.max(initial=1)))[0][inside]
    which, _ = pd.factorize(mixed(np.add.reduceat(marks, ends[:-1])))
    first = np.zeros(which.max() + 1, np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    partner = np.minimum(np.repeat(ends[first[which]], sizes) + inside, len(values) - 1)
    other = (sizes != sizes[first[which]]) | np.logical_or.reduceat(values != values[partner], ends[:-1])
    which[other] = len(first) + np.arange(other.sum())
    return which, np.r_[first, np.flatnonzero(other)]

"""Words and word windows of Arrow text columns, hashed a whole batch at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Everything here works on the UTF-8 buffer of an Arrow string array with
numpy, so the cost per word is a few array operations and never a Python call.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\v\f\r"
#: Text bytes worked on at once; temporary arrays take some fifteen times as much.
SLICE_BYTES = 4 << 20
#: Longer words are hashed one by one.
LONG_WORD = 1024

_IS_BLANK = np.isin(np.arange(256), list(BLANKS))
_LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), range(65, 91)).astype(np.uint8)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_ODD_A, _ODD_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Words(NamedTuple):
    """Words of some texts: where text i's words begin (one entry more than there are texts),
    each word's first byte and the byte after its last in ``data``, and its hash."""

    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits; one-to-one."""
    x = (x ^ (x >> _HALF)) * _ODD_B
    x ^= x >> _HALF
    x *= _ODD_B
    x ^= x >> _HALF
    return x


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string array into runs of about ``limit`` bytes; a longer text stands alone."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(size, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield texts.slice(a, b - a)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; null counts as empty.

    ``lower`` folds A to Z first. Hashes have 64 bits and are the same on every machine.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = (int(bounds[0]), int(bounds[-1])) if len(texts) else (0, 0)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[low:high]
    data = np.zeros(high - low + 8, np.uint8)
    data[:-8] = _LOWER[raw] if lower else raw
    bounds = bounds - low
    inside = ~_IS_BLANK[data[:-8]]
    edge = inside[1:] != inside[:-1]
    is_begin, is_end = np.zeros(high - low + 1, bool), np.zeros(high - low + 1, bool)
    is_begin[1:-1], is_end[1:-1] = edge & inside[1:], edge & inside[:-1]
    if high > low:
        cuts = bounds[bounds < high - low]
        is_begin[cuts] = inside[cuts]
        cuts = bounds[bounds > 0]
        is_end[cuts] = inside[cuts - 1]
    begin, end = np.flatnonzero(is_begin), np.flatnonzero(is_end)
    return Words(np.searchsorted(begin, bounds), begin, end, _hash_spans(data, begin, end), data)


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words of every text; null counts as empty."""
    out = []
    for piece in text_slices(texts):
        # A blank before each text keeps its first word apart from the text before.
        piece = pc.binary_join_element_wise("", pc.fill_null(piece, ""), " ").cast(pa.large_string())
        bounds = np.frombuffer(piece.buffers()[1], np.int64)[piece.offset : piece.offset + len(piece) + 1]
        inside = ~_IS_BLANK[np.frombuffer(piece.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]]
        begins = np.concatenate([[False], inside[1:] & ~inside[:-1]])
        out.append(np.add.reduceat(begins, bounds[:-1] - bounds[0], dtype=np.int64))
    return np.concatenate([np.zeros(0, np.int64), *out])


def _hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; ``data`` has eight spare bytes at its end."""
    length = end - begin
    eights = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    out = mix(eights[begin] & _FIRST_BYTES[np.minimum(length, 8)]) ^ (length.astype(np.uint64) * _ODD_A)
    at, done = np.flatnonzero((length > 8) & (length <= LONG_WORD)), 8
    while len(at):
        rest = np.minimum(length[at] - done, 8)
        out[at] = mix(out[at] * _ODD_A + (eights[begin[at] + done] & _FIRST_BYTES[rest]))
        done += 8
        at = at[length[at] > done]
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(data[begin[i] : end[i]], digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return mix(out)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each ``size`` consecutive entries, whatever text they belong to.

    Runs of 1, 2, 4, ... entries are joined pairwise, so the work grows with log(size).
    ``seed`` gives an independent function.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    run, length, out, done = mix(hashes + np.uint64(seed)), 1, None, 0
    while True:
        if size & length:
            part = run[done : done + count]
            out = part if out is None else mix(out * _ODD_A + part)
            done += length
        if 2 * length > size:
            return out
        run, length = mix(run[:-length] * _ODD_A + run[length:]), 2 * length


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Positions at which ``size`` words of one text begin."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    return np.repeat(first[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
